"""Which documents hold the same codes, found on rows in global order.

Rows are sorted by code and document over all tasks. A code that a large part
of the corpus holds then spreads over several tasks, and each task only looks
at neighbouring rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _batch(code: np.ndarray, doc: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a) for a in (code, doc, *more)],
                                      ["code", "doc_id", "edge"][:2 + len(more)])


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order, those whose code a neighbour has too, without repeated rows.

    A task's first and last row may have neighbours in other tasks, so they stay.
    """
    last, held = None, []
    for batch in batches:
        code, doc = (batch.column(c).to_numpy() for c in ("code", "doc_id"))
        if last is not None:
            code, doc = np.append(last[0], code), np.append(last[1], doc)
        fresh = np.append(last is None, (code[1:] != code[:-1]) | (doc[1:] != doc[:-1]))
        own = np.flatnonzero(fresh[:len(code)])
        if not len(own):
            continue
        same = code[own] == np.append(code[0], code[own[:-1]])
        keep = same | np.append(same[1:], False)
        if held and same[0]:
            yield _batch(*held)
        if keep.any():
            yield _batch(code[own[keep]], doc[own[keep]])
        end = own[-1:]
        held = [] if keep[-1] else [code[end], doc[end]]
        last = code[end], doc[end]
    if held:
        yield _batch(*held)


def _later(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order, those whose code a smaller document has (edge 0), and the task's
    first row (edge 1) and last row (edge 2), which other tasks may have to settle."""
    last = None
    for batch in batches:
        code, doc = (batch.column(c).to_numpy() for c in ("code", "doc_id"))
        if not len(code):
            continue
        if last is None:
            yield _batch(code[:1], doc[:1], np.ones(1, np.int32))
            last = code[:1], doc[:1]
        code, doc = np.append(last[0], code), np.append(last[1], doc)
        starts = np.append(True, code[1:] != code[:-1])
        smallest = doc[np.maximum.accumulate(np.where(starts, np.arange(len(code)), 0))]
        keep = doc > smallest
        keep[1:] &= (doc[1:] != doc[:-1]) | starts[1:]
        keep[0] = False
        if keep.any():
            yield _batch(code[keep], doc[keep], np.zeros(int(keep.sum()), np.int32))
        last = code[-1:], smallest[-1:]
    if last is not None:
        yield _batch(*last, np.full(1, 2, np.int32))


def _in_order(rows: DataFrame, code: str) -> DataFrame:
    rows = rows.select(F.col(code).alias("code"), "doc_id")
    return rows.repartitionByRange("code", "doc_id").sortWithinPartitions("code", "doc_id")


def shared_codes(rows: DataFrame, code: str) -> DataFrame:
    """The distinct (code, doc_id) rows whose code occurs in several documents.

    A few codes of one document only may come along, at most two for each task.
    """
    return _in_order(rows, code).mapInArrow(_shared, "code long, doc_id long").withColumnRenamed("code", code)


def held_before(rows: DataFrame, code: str) -> DataFrame:
    """The (code, doc_id) rows whose code a document with a smaller id has too."""
    found = _in_order(rows, code).mapInArrow(_later, "code long, doc_id long, edge int")
    first = F.min("doc_id").over(Window.partitionBy("code"))
    edges = found.filter("edge > 0").withColumn("first", first).filter("edge = 1 and doc_id > first")
    return (found.filter("edge = 0").select("code", "doc_id").union(edges.select("code", "doc_id"))
            .withColumnRenamed("code", code))
