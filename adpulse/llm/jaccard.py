"""Documents whose word shingles overlap: an exact Jaccard join by partitioned signatures.

Two sets of similar size that reach the threshold differ in few shingles. All
possible shingles are hashed into segments, more of them than such a pair can
have differences. So the pair agrees on whole segments, and each segment's
subset is a signature to meet by. Where the sets are small, some segments also
give the subsets that lack one shingle; such a segment stands for two
differences.

Most documents that meet have only a common phrase or an empty segment to
share. Short sketches tell: their distance is never above the number of
shingles in which two sets differ. Documents whose sketches are close, or are
joined by a chain of close ones, are gathered around one of them, the centre.

Each is compared exactly with its centre, which leaves the short list of
shingles in which it differs. Two documents differ from each other just where
these lists do, so the lists decide on all other pairs.

A signature that very many documents share costs much and says little. Each
document may leave out as many of them as its size band has spare segments:
similar documents still agree on another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adpulse.llm.components import connected_components, smallest_reached
from adpulse.llm.runs import shared_codes
from adpulse.llm.text import Words, mix, ragged, stored, text_blocks

CROWD = 40
BLOCK_ROWS = 1024
SKETCH_BITS = 1 << 17
MARKED_CELLS = 1 << 26
_SMALL_PAIRS = 1_000_000


class Bands:
    """Size bands for a threshold in percent, and how each divides its sets into segments.

    A band ends where its smallest set's largest possible partner does, so
    partners lie in one band or in neighbouring ones.
    """

    def __init__(self, percent: int):
        self.low, self.high, self.segments, self.deletions, self.spare = [], [], [], [], []
        low = 1
        while low < 1 << 31:
            high = low * 100 // percent
            differences = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
            spare = differences // 10
            needed = differences + 1 + spare
            deletions = np.arange(min(needed // 2, 64) + 1)
            segments = needed - deletions
            mean = low / segments
            cost = segments + deletions * mean + 1 * segments * np.exp(-mean) * (1 + mean)
            best = int(np.argmin(cost)) if differences else 0
            for values, value in ((self.low, low), (self.high, high), (self.spare, spare),
                                  (self.segments, segments[best]), (self.deletions, deletions[best])):
                values.append(int(value))
            low = high + 1
        self.table = [np.array(v, np.int64) for v in (self.low, self.high, self.segments, self.deletions)]

    def signatures(self, sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
        """The signatures of each set; the lowest 12 bits hold the band, the next one marks deletions."""
        low, high, segments, deletions = self.table
        sizes = np.array([len(s) for s in sets], np.int64)
        own = np.searchsorted(low, sizes, "right") - 1
        parts: list[list[np.ndarray]] = [[] for _ in sets]
        for band, wanted in ((own, sizes > 0), (own - 1, (own > 0) & (
                sizes <= high[np.maximum(own - 1, 0)] * 100 // percent))):
            rows = np.flatnonzero(wanted)
            if not len(rows):
                continue
            band, count = band[rows], segments[band[rows]]
            line = np.repeat(np.arange(len(rows)), sizes[rows])
            flat = np.concatenate([sets[r] for r in rows])
            segment = ((flat >> np.uint64(20)).astype(np.int64) & 0xFFFFFFFF) % count[line]
            starts = np.cumsum(count) - count
            sums, codes = np.zeros(int(count.sum()), np.uint64), mix(flat ^ np.uint64(0xA5A5))
            np.add.at(sums, starts[line] + segment, codes)
            place = np.repeat(band, count), np.arange(len(sums)) - np.repeat(starts, count)
            whole = self._tagged(sums, *place, place[1] < np.repeat(deletions[band], count))
            some = np.flatnonzero(segment < deletions[band][line])
            less = self._tagged(sums[starts[line[some]] + segment[some]] - codes[some],
                                band[line[some]], segment[some], np.ones(len(some), bool))
            cuts = np.searchsorted(line[some], np.arange(len(rows) + 1))
            for k, row in enumerate(rows):
                parts[row] += [whole[starts[k]:starts[k] + count[k]], less[cuts[k]:cuts[k + 1]]]
        return [np.unique(np.concatenate(p)) if p else np.empty(0, np.uint64) for p in parts]

    @staticmethod
    def _tagged(sums: np.ndarray, band: np.ndarray, segment: np.ndarray,
                deletion: np.ndarray) -> np.ndarray:
        code = mix(sums + mix(band.astype(np.uint64) << np.uint64(40) | segment.astype(np.uint64)))
        tag = band.astype(np.uint64) | deletion.astype(np.uint64) << np.uint64(12)
        return code & ~np.uint64(8191) | tag


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of 2 to 4 cells a shingle, whether it holds an odd number of shingles.

    Very large sets have fewer cells a shingle, which only makes the sketch say less.
    """
    bits = min(max(64, 1 << (2 * len(shingles)).bit_length()), SKETCH_BITS)
    cells = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=bits) & 1).tobytes()


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch brought to ``size`` bytes, as if it had been made with so few cells."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _profiles(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, first = Bands(percent), {}
        for block in text_blocks(batches, limit=2 << 20):
            sets = Words(block.column("text"), fold_case=True).shingle_sets(width)
            ids, twins = block.column("doc_id").to_pylist(), []
            for own, shingles in zip(ids, sets, strict=True):
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                twins.append(first.setdefault(digest, own) if len(shingles) and own is not None else own)
            fresh = [s if t == i and i is not None else s[:0]
                     for s, t, i in zip(sets, twins, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(twins, pa.int64()), ragged(bands.signatures(fresh, percent)),
                 pa.array([_sketch(s) if len(s) else None for s in fresh], pa.binary())],
                ["doc_id", "n_shingles", "twin", "signatures", "sketch"])
    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            sets = Words(block.column("text"), fold_case=True).shingle_sets(width)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), ragged(sets)],
                                             ["doc_id", "shingles"])
    return run


def _met(members: DataFrame, bands: Bands) -> DataFrame:
    """(centre, doc_id): one document for each signature, next to all others that have it.

    Documents leave out crowded signatures if they have few enough of them to spare. From
    the deal by ``doc_id`` on, all rows of a document stay in one task.
    """
    sizes = members.groupBy("signature").agg(
        F.count("*").alias("members"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"))
    crowded = (F.col("members") > CROWD) & (F.col("signature").bitwiseAND(4096) == 0)
    rows = (members.join(sizes.filter("members > 1"), "signature")
            .select("doc_id", "centre", F.col("signature").bitwiseAND(4095).cast("int").alias("band"),
                    crowded.alias("crowded")).repartition("doc_id"))
    crowds = F.sum(F.col("crowded").cast("int")).over(Window.partitionBy("doc_id", "band"))
    spare = F.element_at(F.array(*map(F.lit, bands.spare)), F.col("band") + 1)
    return (rows.withColumn("spared", F.col("crowded") & (crowds <= spare))
            .filter("not spared and doc_id != centre").select("centre", "doc_id").distinct())


def _may_be_similar(percent: int, apart: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (100 + percent) * apart.astype(np.int64) <= (100 - percent) * (size + other)


def _rated(percent: int):
    """Whether each document may be similar to the centre it is listed with."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.zeros(batch.num_rows, np.int64)
            for k, (x, y) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("x", "y")), strict=True)):
                size = min(len(x), len(y))
                apart[k] = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()
            near = _may_be_similar(percent, apart, *(batch.column(c).to_numpy() for c in ("other", "size")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("centre", "doc_id", "size", "y")), pa.array(near)],
                ["centre", "doc_id", "size", "sketch", "near"])
    return run


def _clustered(percent: int):
    """Centres for two blocks of documents, one for all that chains of perhaps similar ones join.

    Documents near the old centre have that one in common, so they are not compared with each other.
    """
    def run(rows: pa.Table) -> pa.Table:
        docs, sizes = rows.column("doc_id").to_numpy(), rows.column("size").to_numpy()
        sketches = rows.column("sketch").to_pylist()
        shortest = min(map(len, sketches))
        cells = np.stack([_folded(s, shortest) for s in sketches])
        near = np.zeros((len(docs), len(docs)), bool)
        for k in np.flatnonzero(~rows.column("near").to_numpy()):
            near[k] = _may_be_similar(percent, np.bitwise_count(cells ^ cells[k]).sum(1), sizes[k], sizes)
        centres, _ = smallest_reached(near | near.T, docs, docs)
        return pa.table({"centre": centres, "doc_id": docs})
    return run


def _in_blocks(rows: DataFrame, crowds: DataFrame) -> DataFrame:
    """Rows of each centre in ``crowds`` (centre, n), dealt so that any two meet in one (centre, low, high)."""
    crowds = crowds.withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)).select("centre", "blocks")
    rows = (rows.join(crowds, "centre").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


def _gathered(met: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """(centre, doc_id) such that similar documents that meet have a centre in common, or one is the other's.

    Documents whose sketch is far from that of all they meet are left out.
    """
    spark = met.sparkSession
    known = profiles.filter("sketch is not null").select("doc_id", "n_shingles", "sketch")
    both = (met.join(known, "doc_id").select("centre", "doc_id", F.col("n_shingles").alias("size"),
                                             F.col("sketch").alias("y"))
            .join(known.alias("c"), F.col("centre") == F.col("c.doc_id"))
            .select("centre", met["doc_id"], "size", "y", F.col("n_shingles").alias("other"),
                    F.col("sketch").alias("x")))
    rated = stored(spark, both.mapInArrow(
        _rated(percent), "centre long, doc_id long, size long, sketch binary, near boolean"), "rated")
    crowds = rated.groupBy("centre").agg(F.count("*").alias("n"), F.bool_and("near").alias("near"))
    more = (_in_blocks(rated, crowds.filter("n > 1 and not near").drop("near"))
            .groupBy("centre", "low", "high").applyInArrow(_clustered(percent), "centre long, doc_id long"))
    found = rated.filter("near").select("centre", "doc_id").union(more)
    return stored(spark, found.filter("doc_id != centre").distinct(), "gathered")


def _sets_of(rows: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """doc_id and shingles of the rows whose id is in ``ids``, and of a few others.

    Texts stay where they are read: a table of marked cells tells which are wanted. Its
    size has a bound; with very many ids more texts come along that are not.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(MARKED_CELLS))
    marks = (ids.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")))
    wanted = (rows.withColumn("cell", cell).withColumn("word", F.expr("cell div 64"))
              .join(F.broadcast(marks), "word").filter("getbit(bits, cast(cell % 64 as int)) = 1"))
    return wanted.select("doc_id", "text").mapInArrow(_sets(width), "doc_id long, shingles array<long>")


def _compared(rows: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document next to its centre: centre, doc_id, size, differences, similar.

    Each set is sent to its centre once; very many pairs are joined with the sets before.
    """
    centres = _sets_of(rows, pairs.select(F.col("centre").alias("doc_id")), width).toDF("centre", "x")
    others = _sets_of(rows, pairs.select("doc_id"), width).withColumnRenamed("shingles", "y")
    both = others.join(F.broadcast(pairs) if pairs.count() <= _SMALL_PAIRS else pairs, "doc_id").join(centres, "centre")
    apart = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    both = both.select("centre", "doc_id", F.size("x").alias("other"), F.size("y").alias("size"),
                       apart.alias("differences"))
    similar = (100 + percent) * F.size("differences").cast("long") <= (100 - percent) * (F.col("other") + F.col("size"))
    return both.withColumn("similar", similar).drop("other")


def _linked_around(percent: int):
    """Links among two blocks of documents that have a centre in common."""
    def run(rows: pa.Table) -> pa.Table:
        docs, blocks = rows.column("doc_id").to_numpy(), rows.column("block").to_numpy()
        sizes, near = rows.column("size").to_numpy(), rows.column("similar").to_numpy()
        lists = rows.column("differences").combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        _, element, holders = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        line = np.repeat(np.arange(len(docs)), counts)[holders[element] > 1]
        element = (np.cumsum(holders > 1) - 1)[element[holders[element] > 1]]
        left, right = (np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max()))
        common = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, int((holders > 1).sum()), 4096):
            part = (element >= at) & (element < at + 4096)
            held = np.zeros((len(docs), 4096), np.float32)
            held[line[part], element[part] - at] = 1
            common += held[left] @ held[right].T
        apart = counts[left, None] + counts[right] - 2 * common.astype(np.int64)
        linked = (100 + percent) * apart <= (100 - percent) * (sizes[left, None].astype(np.int64) + sizes[right])
        linked &= ~(near[left, None] & near[right])
        low, high = smallest_reached(linked, docs[left], docs[right])
        a, b = np.concatenate([docs[left], docs[right]]), np.concatenate([low, high])
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return run


def _links(compared: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) that compared documents have, or others that join the same documents."""
    crowds = compared.groupBy("centre").agg(F.count("*").alias("n"), F.bool_and("similar").alias("joined"))
    rows = _in_blocks(compared, crowds.filter("n > 1 and not joined"))
    more = rows.groupBy("centre", "low", "high").applyInArrow(_linked_around(percent), "a long, b long")
    return compared.filter("similar").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).union(more)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100; A-Z count as lower
    case. A text with fewer words is one shingle; null texts and texts without
    words have none and are linked with nothing. ``component_id`` is the
    smallest id that links lead to. Rows that repeat an id count as one
    document with each of its texts; rows without an id have no component.
    Only the integer ``doc_id`` and ``text`` are read.
    """
    spark, bands = docs.sparkSession, Bands(percent)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(spark, rows.mapInArrow(
        _profiles(width, percent),
        "doc_id long, n_shingles long, twin long, signatures array<long>, sketch binary"), "profiles")
    single = profiles.select(F.explode("signatures").alias("signature"), "doc_id")
    members = stored(spark, shared_codes(single, "signature"), "members")
    pairs = _gathered(_met(members, bands), profiles, percent)
    links = profiles.filter("doc_id != twin").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    compared = stored(spark, _compared(rows, pairs, width, percent), "compared")
    found = connected_components(links.union(_links(compared, percent)))
    return (profiles.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
