"""How a chain of quality filters acts in every order in which it can be applied.

Each part of the corpus is reduced to the numbers of documents by the set of
filters that they fail. A decision diagram holds these numbers: one level for
each filter, one branch for passing and one for failing it, equal subdiagrams
stored once, and in each node the weight of all documents below it. Two
neighbouring filters trade places by rebuilding only their two levels, and
swaps of neighbours run through all orders. In each order, the path on which
every filter is passed gives what each step removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.chunks import chunk_lists
from adpulse.llm.text import text_blocks

# Failure conditions, one letter and one bit each (A is bit 0):
#   A  fewer than MIN_WORDS words
#   B  distinct words are less than MIN_DISTINCT percent of all words
#   C  capital letters A-Z are more than MAX_CAPITALS percent of the characters
#   D  holds one of SYMBOLS
#   E  the same text has a smaller doc_id somewhere in the corpus
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 50, 65, 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
COPY = 1 << FILTERS.index("E")

Weight = tuple[int, ...]
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _text_failures(text: str) -> int:
    """The bits of filters A to D that a text fails."""
    data, words, distinct = text.encode(), 0, set()
    for chunks in chunk_lists(text):
        words += len(chunks)
        distinct.update(chunks)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((words < MIN_WORDS) | (100 * len(distinct) < MIN_DISTINCT * words) << 1
            | (100 * capitals > MAX_CAPITALS * len(text)) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = pc.fill_null(block.column("text"), "").to_pylist()
        digests = [hashlib.sha256(t.encode()).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("part"), pa.array(map(_text_failures, texts), pa.int32()),
             pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by the filters they fail: (part, fails, docs, good, toxic).

    ``docs`` has doc_id, text and the ``part`` column; ``labels`` has doc_id,
    quality and toxic. Null texts count as empty, a null part as ''. Of equal
    texts, one row with the smallest doc_id passes filter E; rows without an id
    come last, and repeated rows are copies like any other. A document counts as
    good or toxic if one of its labels says so; without a label it is neither.
    """
    judged = docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    kind = judged.schema["doc_id"].dataType.simpleString()
    judged = judged.mapInArrow(_judge, f"doc_id {kind}, part string, fails int, digest binary")
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "fails", "digest", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("good", "toxic")])
    # Equal texts fail the same filters A to D, so they can be counted together before
    # the first of them is found.
    first = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "good", "toxic")
    texts = rows.groupBy("digest", "fails", "part").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(first).alias("first"))
    texts = texts.withColumn("first", F.min("first").over(Window.partitionBy("digest")))
    own = (F.col("first.part") == F.col("part")).cast("long")

    def both(name: str, value: Column) -> Column:
        return F.array((own * value).alias(name), F.col(name) - own * value)

    split = texts.select("part", "fails", F.posexplode(F.arrays_zip(
        both("docs", F.lit(1)).alias("docs"), both("good", F.col("first.good")).alias("good"),
        both("toxic", F.col("first.toxic")).alias("toxic"))).alias("copy", "n"))
    return (split.where("n.docs > 0")
            .groupBy("part", (F.col("fails") + F.col("copy") * COPY).cast("int").alias("fails"))
            .agg(*[F.sum(f"n.{c}").alias(c) for c in ("docs", "good", "toxic")]))


class Diagram:
    """A decision diagram over sets of failed filters, weighted by document counts.

    A node is a number; ``branches`` has its pass and fail branch and ``weight``
    the summed weights below it. A leaf has no branches.
    """

    def __init__(self, filters: str, counts: dict[int, Weight]):
        self.order, self.branches, self.weight, self.ids = list(filters), [], [], {}
        zero = (0,) * len(next(iter(counts.values()), (0,)))
        level = [self._node(None, counts.get(mask, zero)) for mask in range(1 << len(filters))]
        while len(level) > 1:  # from the last filter, which has the highest bit, up to the first
            half = len(level) // 2
            level = [self._join(a, b) for a, b in zip(level[:half], level[half:], strict=True)]
        self.root = level[0]

    def _node(self, branches: tuple[int, int] | None, weight: Weight) -> int:
        key = branches or weight
        if (branches is None, key) not in self.ids:
            self.ids[branches is None, key] = len(self.branches)
            self.branches.append(branches)
            self.weight.append(weight)
        return self.ids[branches is None, key]

    def _join(self, passed: int, failed: int) -> int:
        return self._node((passed, failed), tuple(
            a + b for a, b in zip(self.weight[passed], self.weight[failed], strict=True)))

    def swap(self, level: int) -> None:
        """Let the filters at ``level`` and the next one trade places."""
        done: dict[int, int] = {}

        def rebuilt(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.branches[node]
                if depth < level:
                    done[node] = self._join(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
                else:
                    (pp, pf), (fp, ff) = self.branches[passed], self.branches[failed]
                    done[node] = self._join(self._join(pp, fp), self._join(pf, ff))
            return done[node]

        self.root = rebuilt(self.root, 0)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Weight, Weight]]:
        """Along the path that passes every filter: the filter, what it removes and what it keeps."""
        node = self.root
        for name in self.order:
            passed, failed = self.branches[node]
            yield name, self.weight[failed], self.weight[passed]
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one lead through all orders of ``n`` things."""
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + 1 if down else step
        down = not down


def audit_part(part: str, counts: dict[int, Weight], filters: str = FILTERS) -> pd.DataFrame:
    """The audit rows of one part from its (docs, good, toxic) by failed filters."""
    diagram, rows = Diagram(filters, counts), []
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k, f in enumerate(filters)}
    alone = {f: counts.get(1 << k, (0,))[0] for k, f in enumerate(filters)}
    shapley = dict.fromkeys(filters, 0)
    for swap in [None, *neighbour_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        for step, (name, removed, kept) in enumerate(diagram.steps(), 1):
            shapley[name] += removed[0]
            rows.append((part, "".join(diagram.order), step, kept[0], removed[0], failing[name] - removed[0],
                         alone[name], removed[1], removed[2]))
    table = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant",
                                        "unique_fails", "good_lost", "toxic_lost"])
    names = [order[step - 1] for order, step in zip(table["filter_order"], table["step"], strict=True)]
    return table.assign(shapley=[shapley[name] for name in names])


def _audit(group: pd.DataFrame) -> pd.DataFrame:
    counts = {row.fails: (row.docs, row.good, row.toxic) for row in group.itertuples()}
    return audit_part(group["part"].iloc[0], counts)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row for each part, order of the filters and step; see :func:`failure_counts` for odd rows.

    ``kept`` documents remain after the step, ``removed`` go at it. ``redundant``
    ones fail its filter but had gone before, ``unique_fails`` fail no other
    filter. ``good_lost`` and ``toxic_lost`` are the labelled ones among the
    removed. ``shapley`` is what the step's filter removes, summed over all
    orders. A part has at most 32 rows here, however large it is. An empty table
    gives no rows.
    """
    return failure_counts(docs, labels, part).groupBy("part").applyInPandas(_audit, AUDIT_SCHEMA)


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of all documents for each source."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
