"""Language-model scores of texts: cross-entropy difference of two matched n-gram models.

One model is counted on target texts, one on the whole corpus. Both are
interpolated bigram models over one vocabulary and smoothed alike. A text's
score is its mean loss per word under the target model minus that under the
background model: lower means closer to the target.

Each word and word pair has a count of its own under its 64-bit code; a word also
has the number of words that follow it.
The counts stay in a table, cut into ranges of codes. Texts are scored in parts
of bounded size: a part asks each range once for its distinct codes, so a
frequent word costs no range more than one row for each part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import Words, mix, text_blocks

PART_BYTES = 4 << 20
STEP = 1 << 16
PRIOR = 20
SMALL_LABELS = 1_000_000
VOCABULARY_STEP = 1 << 20
#: For both models, how often a code occurs and how many words follow it.
COUNTS = ("target", "background", "after_target", "after_background")
_BINARIES = ", ".join(f"{name} binary" for name in COUNTS)
_ONE = np.uint64(1)


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, of the word before each and of both as a pair, and the first word of each text.

    Only words have odd codes. A text's first word follows a start mark, 0.
    """
    found = Words(texts, fold_case=True)
    word = found.code | _ONE
    before = np.append(np.zeros(1, np.uint64), word[:-1])[:len(word)]
    before[found.first[:-1][found.first[:-1] < found.first[1:]]] = 0
    return np.stack([word, before, mix(mix(before) + word) & ~_ONE]), found.first


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and how often each occurs."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[starts], np.diff(starts, append=len(codes)).astype(np.uint32)


def _times(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How often each of the known codes, which are in order, occurs."""
    found, times = _distinct(codes)
    out = np.zeros(len(known), np.uint32)
    out[np.searchsorted(known, found)] = times
    return out


def _packed(values: np.ndarray) -> bytes:
    """Values compressed with their first bytes together, then their second and so on.

    Most counts are very small, which the codec of shuffles makes little use of.
    """
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_codes(codes: np.ndarray) -> bytes:
    return _packed(np.diff(codes, prepend=np.uint64(0)))


def _unpacked_codes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _ranges(codes: np.ndarray, number: int) -> Iterator[tuple[int, slice]]:
    """Where each of ``number`` equal ranges of codes lies in codes in order; empty ones are left out."""
    edges = np.searchsorted(codes, np.array([(k << 64) // number for k in range(number)], np.uint64))
    for k, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(codes)), strict=True)):
        if a < b:
            yield k, slice(a, b)


def _size(docs: DataFrame) -> int:
    """The number of parts of about ``PART_BYTES`` that the texts make up."""
    return 1 + (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // PART_BYTES


def _parts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, target) with the number of their part; without targets, none is one."""
    target = F.col("target") if "target" in docs.columns else F.lit(False)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_size(docs)))
    return docs.select("doc_id", "text", target.alias("target"), part.alias("part"))


def _counts(parts: DataFrame, ranges: int) -> DataFrame:
    """The counts of each part's distinct codes, one row for each part and range of codes."""
    def count(rows: pa.Table) -> pa.Table:
        codes, first = _codes(rows["text"].combine_chunks())
        chosen = np.repeat(rows["target"].to_numpy().astype(bool), np.diff(first))
        known, _ = _distinct(codes.ravel())
        counts = [_times(known, some.ravel()) for some in (
            codes[::2, chosen], codes[::2], codes[1, chosen], codes[1])]
        found = [(k, _packed_codes(known[at]), *(_packed(c[at]) for c in counts)) for k, at in _ranges(known, ranges)]
        columns = {name: pa.array([row[k] for row in found], pa.binary() if k else pa.int64())
                   for k, name in enumerate(("range", "codes", *COUNTS))}
        return pa.table({"part": pa.array([rows["part"][0].as_py()] * len(found), pa.int64()), **columns})

    return parts.groupBy("part").applyInArrow(count, f"part long, range long, codes binary, {_BINARIES}")


@dataclass
class Models:
    """Counts of both models: a table of codes by ranges, worked out when texts are scored.

    ``words`` has the number of words of the target and of all texts,
    ``vocabulary`` that of distinct words, with one more for all unseen words.
    """

    counts: DataFrame
    ranges: int
    words: tuple[int, int]
    vocabulary: int


def _losses(seen: np.ndarray, words: tuple[int, int], vocabulary: int) -> np.ndarray:
    """Loss of each word under the target model minus that under the background model.

    ``seen`` has for both models the counts of each word, its context and its pair.
    """
    share = (seen[:, 0] + 1) / (np.array(words, np.float64)[:, None] + vocabulary)
    logs = np.log((seen[:, 2] + PRIOR * share) / (seen[:, 1] + PRIOR))
    return logs[1] - logs[0]


def train(docs: DataFrame) -> Models:
    """Count both models over all rows of ``docs`` (doc_id, text, target)."""
    ranges = _size(docs)

    def vocabulary(codes: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        rows = [(k, _packed_codes(codes[at])) for k, at in _ranges(codes, ranges)]
        columns = np.zeros((2, len(rows)), np.int64)
        columns[:, :1] = sizes[:, None]
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.int64()), pa.array([c for _, c in rows], pa.binary()),
             *map(pa.array, columns)], ["range", "codes", "target", "background"])

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sizes = np.empty(0, np.uint64), np.zeros(2, np.int64)
        for block in text_blocks(batches, limit=PART_BYTES):
            found = Words(block.column("text"), fold_case=True)
            chosen = np.repeat(block.column("target").to_numpy(False).astype(bool), np.diff(found.first))
            seen, _ = _distinct(np.concatenate([seen, found.code | _ONE]))
            sizes += [chosen.sum(), len(chosen)]
            if len(seen) > VOCABULARY_STEP:
                yield vocabulary(seen, sizes)
                seen, sizes = seen[:0], np.zeros(2, np.int64)
        yield vocabulary(seen, sizes)

    def merge(rows: pa.Table) -> pa.Table:
        codes, _ = _distinct(np.concatenate([_unpacked_codes(c) for c in rows["codes"].to_pylist()]))
        return pa.table({"target": [sum(rows["target"].to_pylist())], "vocabulary": [len(codes)],
                         "background": [sum(rows["background"].to_pylist())]})

    sums = (docs.select("text", "target").mapInArrow(words, "range long, codes binary, target long, background long")
            .groupBy("range").applyInArrow(merge, "target long, vocabulary long, background long")
            .agg(F.sum("target"), F.sum("background"), F.sum("vocabulary")).first())
    target, background, distinct = (n or 0 for n in sums)
    return Models(_counts(_parts(docs), ranges), ranges, (target, background), distinct + 1)


def _answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """The counts over all texts of the codes that each part asks one range for, in the order of the codes."""
    codes = np.concatenate([np.empty(0, np.uint64), *(_unpacked_codes(part.as_py()) for part in counts["codes"])])
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    known = np.append(codes[starts], np.uint64(2**64 - 1))
    found = {}
    for name in COUNTS:
        values = np.concatenate([np.empty(0, np.uint32), *(
            _unpacked(part.as_py(), np.uint32) for part in counts[name])])[order].astype(np.uint64)
        found[name] = np.append(np.add.reduceat(values, starts) if len(starts) else values, np.uint64(0))
    answers = {name: [] for name in found}
    for data in asked["codes"]:
        wanted = _unpacked_codes(data.as_py())
        place = np.searchsorted(known, wanted)
        hit = known[place] == wanted
        for name, values in found.items():
            answers[name].append(_packed(np.where(hit, values[place], np.uint64(0))))
    return pa.table({"part": asked["part"], "range": asked["range"],
                     **{name: pa.array(rows, pa.binary()) for name, rows in answers.items()}})


def score(docs: DataFrame, models: Models) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, loss_difference.

    Null texts and texts without words have no words and no score (null). When
    ``docs`` is what the models were trained on, its codes are shuffled once for both.
    """
    words, vocabulary = models.words, models.vocabulary

    def rate(rows: pa.Table, answers: pa.Table) -> pa.Table:
        codes, first = _codes(rows["text"].combine_chunks())
        codes = codes.ravel()
        order, answers = np.argsort(codes), answers.sort_by("range")
        codes = codes[order]
        place = np.empty(len(codes), np.int32)
        place[order] = np.cumsum(np.append(False, codes[1:] != codes[:-1])[:len(codes)], dtype=np.int32)
        del codes, order
        place = place.reshape(3, -1)
        counts = [np.concatenate([np.empty(0, np.uint64), *(_unpacked(part.as_py()) for part in answers[name])])
                  for name in COUNTS]
        sums = np.zeros(place.shape[1] + 1)
        for at in range(0, place.shape[1], STEP):
            word, before, pair = place[:, at:at + STEP]
            seen = np.array([[own[word], after[before], own[pair]]
                             for own, after in zip(counts[:2], counts[2:], strict=True)], np.float64)
            sums[at + 1:at + STEP + 1] = _losses(seen, words, vocabulary)
        np.cumsum(sums, out=sums)
        sizes = np.diff(first)
        means = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, sizes)
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                         "loss_difference": pa.array(means, mask=sizes == 0)})

    parts = _parts(docs)
    answers = (_counts(parts, models.ranges).groupBy("range").cogroup(models.counts.groupBy("range"))
               .applyInArrow(_answer, f"part long, range long, {_BINARIES}"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        rate, f"doc_id {kind}, n_words long, loss_difference double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; the target texts are those labelled as of good quality and not toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = (spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1 and toxic = 0")
            .select("doc_id").distinct().withColumn("target", F.lit(True)))
    good = F.broadcast(good) if good.count() <= SMALL_LABELS else good
    marked = docs.join(good, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    return score(marked, train(marked))
