"""Per-user session state on a live stream, closed by the wall clock.

Each record, in log order, joins its user's open session or opens one, counts
as a view or a click, and moves the session's deadline to its own event time plus
the gap, even backwards. When the wall clock reaches the deadline, the session is
emitted and its state cleared, whether or not another record comes. Where
sessions split therefore depends on when records are read; the event-time jobs
are the deterministic counterpart.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adpulse.functions.time import duration_us

OUTPUT_SCHEMA = ("user_id string, session_start timestamp, session_end timestamp, "
                 "view_count long, click_count long")
STATE_SCHEMA = "start_us long, deadline_us long, views long, clicks long"


def _session(user: str, state: tuple) -> pd.DataFrame:
    start_us, deadline_us, views, clicks = state
    return pd.DataFrame({"user_id": [user], "session_start": [pd.Timestamp(start_us, unit="us", tz="UTC")],
                         "session_end": [pd.Timestamp(deadline_us, unit="us", tz="UTC")],
                         "view_count": [views], "click_count": [clicks]})


def _expiry(gap_us: int, ahead_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = state.get if state.exists else None
        if not state.hasTimedOut:
            # Rows of a batch come in any order and in several frames.
            first, last, views, clicks = None, None, 0, 0
            for rows in batches:
                if len(rows):
                    low, ends = rows["event_type"].str.lower(), rows["seq"].agg(["idxmin", "idxmax"])
                    views, clicks = views + int((low == "view").sum()), clicks + int((low == "click").sum())
                    at = [(int(rows["seq"][k]), int(rows["event_us"][k])) for k in ends]
                    first, last = min(first or at[0], at[0]), max(last or at[1], at[1])
            if last:
                start_us, _, old_views, old_clicks = current or (first[1], 0, 0, 0)
                current = start_us, last[1] + gap_us, old_views + views, old_clicks + clicks
        left_us = current[1] - ahead_us - time.time_ns() // 1000 if current else 0
        if current and left_us <= 0:
            if state.exists:
                state.remove()
            yield _session(key[0], current)
        elif current:
            state.update(current)
            state.setTimeoutDuration(max(1, left_us // 1000))
    return step


def live_sessions(events: DataFrame, gap: str = "30 minutes", ahead_us: int = 0) -> DataFrame:
    """Sessions emitted when the wall clock reaches ``gap`` after the event time of their last record.

    ``events`` is a stream of typed session events (seq, user_id, event_type,
    event_us). To replay a log whose times this machine's clock has not reached,
    ``ahead_us`` moves the clock forward.
    """
    return (events.select("seq", "user_id", "event_type", "event_us").groupBy("user_id")
            .applyInPandasWithState(_expiry(duration_us(gap), ahead_us), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.ProcessingTimeTimeout))


def wait_until_closed(query: StreamingQuery, max_wait_s: float) -> bool:
    """Wait until the query has read its input and no session is open.

    Returns false if sessions are still open ``max_wait_s`` after the input was read.
    The first batch without input may be one that a stopped run left, so the
    input counts as read from the second one on.
    """
    read_at, idle = None, set()
    while query.isActive:
        progress = query.lastProgress
        if progress and progress["numInputRows"] == 0:
            idle.add(progress["batchId"])
        if len(idle) > 1:
            if sum(op["numRowsTotal"] for op in progress["stateOperators"]) == 0:
                return True
            read_at = read_at or time.monotonic()
            if time.monotonic() - read_at > max_wait_s:
                return False
        time.sleep(0.2)
    raise query.exception() or RuntimeError("the query was stopped")
