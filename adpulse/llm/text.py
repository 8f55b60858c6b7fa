"""Vectorised word and shingle fingerprints of whole texts, for use inside Spark tasks.

A word is a run of bytes other than space and the control characters 9-13.
Fingerprints are 64-bit and depend on nothing but the text, so every task and
every retry gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from adpulse.session import work_path

BLOCK_BYTES = 4 << 20
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = np.array(values, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    steps = np.full(_PIECE + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of several texts: ``start`` and ``end`` bytes, ``code`` (the
    fingerprint) and ``first``, the index of each text's first word (with a
    closing entry)."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, offsets = buffer_of(texts)
        solid = ~_SPACE[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        edges = offsets[(offsets > 0) & (offsets < len(solid))]
        begins[edges] = solid[edges]
        ends[edges - 1] = solid[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.code = self._codes(_FOLDED if fold_case else _BYTES)

    def _codes(self, table: np.ndarray) -> np.ndarray:
        """Polynomial fingerprints by running sums, over pieces of bounded size."""
        codes, at = np.empty(len(self.start), np.uint64), 0
        while at < len(codes):
            base = self.start[at]
            stop = int(np.searchsorted(self.end, base + _PIECE, "right"))
            if stop == at:
                codes[at] = self._long_word(table, base, self.end[at])
                at += 1
                continue
            piece = table[self.data[base:self.end[stop - 1]]]
            piece *= _POWER[:len(piece)]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece, out=sums[1:])
            begin, end = self.start[at:stop] - base, self.end[at:stop] - base
            codes[at:stop] = (sums[end] - sums[begin]) * _INVERSE[begin]
            at = stop
        return mix(codes)

    def _long_word(self, table: np.ndarray, start: int, end: int) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for at in range(start, end, _PIECE):
            piece = table[self.data[at:min(end, at + _PIECE)]]
            total = mix(total) + np.sum(piece * _POWER[:len(piece)], dtype=np.uint64)
        return total[0]

    def windows(self, width: int) -> np.ndarray:
        """A fingerprint of the ``width`` words from each word on.

        Values whose words would run into the next text mean nothing.
        """
        codes = np.concatenate([self.code, np.zeros(width - 1, np.uint64)])
        out = np.zeros(len(self.code), np.uint64)
        for k in range(width):
            out += codes[k:k + len(out)] * _POWER[k + 1]
        return mix(out)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Sorted distinct shingles of each text.

        A text with fewer words than ``width`` has its whole word sequence as
        its one shingle; a text without words has none.
        """
        all_windows, sets = self.windows(width), []
        for a, b in zip(self.first[:-1], self.first[1:], strict=True):
            if b - a >= width:
                sets.append(np.unique(all_windows[a:b - width + 1]))
            elif b > a:
                whole = np.sum(self.code[a:b] * _POWER[1:b - a + 1], dtype=np.uint64)
                sets.append(mix(whole.reshape(1) + np.uint64(b - a)))
            else:
                sets.append(np.empty(0, np.uint64))
        return sets


def ragged(parts: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    """A list column from one array for each row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.empty(0, np.int64)
    if flat.dtype == np.uint64:
        flat = flat.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh folder under the shared checkpoint folder and read them back.

    This cuts the lineage: later steps survive the loss of executors without
    repeating earlier ones.
    """
    path = work_path(spark, name)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
