"""Removal of passages that an earlier document already holds.

Anchors narrow the search: of the short word sequences in each window, the one
with the smallest fingerprint. Documents that share a window share its anchor,
so windows whose anchor only one document has are left out. Repeats are then
the other windows with equal fingerprints, found by sorting them over all
documents; overlapping ones grow together to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.runs import held_before, shared_codes
from adpulse.llm.text import Words, ragged, text_blocks

ANCHOR_WORDS = 5


def _rows(codes: list[np.ndarray], ids: pa.Array) -> pa.RecordBatch:
    line = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    flat = np.concatenate(codes) if codes else np.empty(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), ids.take(pa.array(line))],
                                      ["code", "doc_id"])


class _Windows:
    """Fingerprints of all windows of a block of texts, and each window's anchor."""

    def __init__(self, texts: pa.Array, length: int):
        self.words = Words(texts)
        self.code = self.words.windows(length)
        short = min(ANCHOR_WORDS, length)
        anchors = np.append(self.words.windows(short), np.full(length - short, 2**64 - 1, np.uint64))
        self.anchor = anchors[:len(self.code)].copy()
        for k in range(1, length - short + 1):
            np.minimum(self.anchor, anchors[k:k + len(self.code)], out=self.anchor)
        first = self.words.first
        self.spans = [(a, max(a, b - length + 1)) for a, b in zip(first[:-1], first[1:], strict=True)]


def _anchors(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            windows = _Windows(block.column("text"), length)
            yield _rows([np.unique(windows.anchor[a:b]) for a, b in windows.spans], block.column("doc_id"))
    return run


def _extended(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            windows, found = _Windows(block.column("text"), length), []
            for (a, b), seeds in zip(windows.spans, _lists(block.column("seeds")), strict=True):
                hit = np.isin(windows.anchor[a:b], seeds) if len(seeds) else slice(0, 0)
                found.append(np.unique(windows.code[a:b][hit]))
            yield _rows(found, block.column("doc_id"))
    return run


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    valid = column.is_valid().to_numpy(False)
    for a, b, ok in zip(offsets[:-1], offsets[1:], valid, strict=True):
        yield values[a:b] if ok else values[:0]


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            windows = _Windows(block.column("text"), length)
            words, data = windows.words, windows.words.data.tobytes()
            sizes, starts, ends, texts = [], [], [], []
            for k, copied in enumerate(_lists(block.column("copied"))):
                a, b = windows.spans[k]
                first, last = words.first[k], words.first[k + 1]
                change = np.zeros(last - first + 1, np.int32)
                if len(copied) and b > a:
                    hit = np.flatnonzero(np.isin(windows.code[a:b], copied))
                    change[hit] += 1
                    change[hit + length] -= 1
                covered = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                sizes.append(last - first)
                starts.append(edges[::2])
                ends.append(edges[1::2])
                kept = first + np.flatnonzero(~covered)
                texts.append(b" ".join([data[i:j] for i, j in zip(
                    words.start[kept].tolist(), words.end[kept].tolist(), strict=True)]).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), ragged(starts), ragged(ends),
                 pa.array(texts, pa.string())],
                ["doc_id", "n_words", "starts", "ends", "kept_text"])
    return run


def cut_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Take out each passage of at least ``length`` words that a smaller doc_id also holds.

    Returns for each row: doc_id, n_words, the maximal repeats as word
    positions ``starts`` and ``ends`` (exclusive), and ``kept_text``, the other
    words joined by single spaces. Repeats are judged on the input, not on what
    is left. Null texts have no words. Repeats inside one document stay, as do
    those between rows of one id. Rows without an id keep all words and serve
    no other row. Word sequences are compared by 64-bit fingerprints.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = rows.filter("doc_id is not null")
    seeds = shared_codes(named.mapInArrow(_anchors(length), "code long, doc_id long"), "code")
    seeds = seeds.groupBy("doc_id").agg(F.collect_list("code").alias("seeds"))
    windows = (rows.join(seeds, "doc_id", "left")
               .mapInArrow(_extended(length), "code long, doc_id long").filter("doc_id is not null"))
    copied = held_before(windows, "code").groupBy("doc_id").agg(F.collect_set("code").alias("copied"))
    return rows.join(copied, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_words long, starts array<long>, ends array<long>, kept_text string")


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 13 words known from earlier ones."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"),
                          lambda total, span: total + span["ends"] - span["starts"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2("kept_text", 256).alias("kept_sha256"))
