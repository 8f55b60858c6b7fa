"""Run a job and its DuckDB statement over the same tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from adpulse.plans._common import sql_text

TABLE_NAMES = ("ad_events", "log_records", "metric_increments", "metric_requests", "campaigns",
               "ad_spend")

def expand_sql(name: str) -> str:
    """The statement ``name`` with its ``{{other}}`` references expanded."""
    return sql_text(name)


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A comparable form of one value: timestamps as UTC epoch microseconds,
    dates as ISO text, maps as sorted pairs."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return (a is not None and b is not None
                and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Equal multisets of rows, floats compared with a relative tolerance of 1e-9."""
    if len(got) != len(want):
        return False
    return all(len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w))
               for g, w in zip(got, want))


def compare(spark_df, sql: str, data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Rows of the Spark result and of the DuckDB statement, normalised and sorted."""
    columns = spark_df.columns
    got = [tuple(norm(r[c]) for c in columns) for r in spark_df.collect()]
    names, raw = duck_rows(sql, data_dir)
    missing = [c for c in columns if c not in names]
    assert not missing, f"statement lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    want = [tuple(norm(r[i]) for i in idx) for r in raw]
    return _sorted(got), _sorted(want)
