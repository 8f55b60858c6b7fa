"""Quality classifier: a linear support vector machine over naive-Bayes-scaled n-grams.

Indicators of byte n-grams are scaled by the log ratio of their counts in the
two classes. A linear model with hinge loss is fitted on them by dual
coordinate descent, on a bounded sample of labelled rows. Every text is scored
whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import buffer_of, ragged, text_blocks

BITS = 18
LENGTHS = (2, 3)
DAMPING = 40.0
SAMPLE_ROWS = 8_000
# Work space is about thirty times as large as a block of text.
BLOCK_BYTES = 512 << 10


class _Grams:
    """Distinct hashed n-grams of texts; one scratch table serves all texts of a task."""

    def __init__(self):
        self.last = np.zeros(1 << BITS, np.int64)

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = buffer_of(texts)
        codes = []
        for length in LENGTHS:
            code = np.zeros(max(0, len(data) - length + 1), np.uint64)
            for k in range(length):
                code |= data[k:k + len(code)].astype(np.uint64) << np.uint64(8 * k)
            code = (code + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
            codes.append((code >> np.uint64(64 - BITS)).astype(np.int32))
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            found = np.concatenate([c[a:max(a, b - n + 1)]
                                    for c, n in zip(codes, LENGTHS, strict=True)])
            order = np.arange(len(found))
            self.last[found] = order
            distinct = found[self.last[found] == order]
            yield np.append(distinct, _repetition(len(distinct), len(found)))


def _repetition(distinct: int, total: int) -> np.int32:
    """One more indicator: how often n-grams repeat, given the text's length."""
    share = int(16 * distinct / max(1, total))
    return np.int32((share * 64 + total.bit_length()) * 2654435761 % (1 << BITS))


def _unit(values: np.ndarray) -> float:
    """The length of a vector of scaled indicators, damped so that short texts stay near the bias."""
    return float(np.sqrt(np.sum(values * values) + DAMPING))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = _Grams()
    for block in text_blocks(batches, limit=BLOCK_BYTES):
        yield pa.RecordBatch.from_arrays(
            [block.column("label"), ragged(list(grams.of(block.column("text"))), pa.int32())],
            ["label", "grams"])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 3.0, passes: int = 12,
        seed: int = 7) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on the grams of each row and labels 0/1: (weights, scale, bias).

    ``scale`` holds the log count ratios; a row's vector is scale over its
    grams, at unit length. With rows of one class only, every weight is zero
    and the bias has that class's sign; without rows the bias is 1.
    """
    scale = np.zeros(1 << BITS)
    weights = np.zeros(1 << BITS)
    if not len(rows) or labels.min() == labels.max():
        return weights, scale, 1.0 if not len(rows) or labels[0] else -1.0
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == k]),
                          minlength=1 << BITS) + 1.0 for k in (0, 1)]
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    vectors = [scale[r] / _unit(scale[r]) for r in rows]
    signs, bias = np.where(labels == 1, 1.0, -1.0), 0.0
    share = np.array([np.mean(labels == 0), np.mean(labels == 1)])
    bound = cost * 0.5 / share[labels.astype(int)]
    dual, random = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            margin = signs[i] * (weights[rows[i]] @ vectors[i] + bias)
            changed = min(max(dual[i] + (1 - margin) / 2, 0.0), bound[i])
            step = (changed - dual[i]) * signs[i]
            if step:
                dual[i] = changed
                weights[rows[i]] += step * vectors[i]
                bias += step
    return weights, scale, float(bias)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
          ) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on at most ``sample_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` has doc_id and label (0 or 1). The bound holds for the fit only.
    """
    chosen = (labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("label").cast("int").alias("label"), "text", "doc_id")
            .mapInArrow(_features, "label int, grams array<int>").toArrow())
    grams = rows.column("grams").combine_chunks()
    found = [grams[i].values.to_numpy() for i in range(len(grams))]
    return fit(found, rows.column("label").to_numpy())


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; higher: label 1 is likelier.

    Null and empty texts are scored like any other: by the bias and their length.
    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(
        ((model[0] * model[1]).astype(np.float32), model[1].astype(np.float32), model[2]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (gain, scale, bias), grams = shared.value, _Grams()
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            margins = np.array([gain[g].sum() / _unit(scale[g]) + bias
                                for g in grams.of(block.column("text"))], np.float64)
            scores = 1 / (1 + np.exp(-3 * np.clip(margins, -100, 100)))
            yield block.append_column("quality_score", pa.array(scores))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, quality_score double")


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept from the fit: crc32 of its id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels of the rows that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that saw no held-out label."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, train(docs, training_labels(spark, data_dir)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
