"""Near-duplicate embeddings: products of int8 tiles with error bounds, then exact cosines.

Vectors are brought to unit length and rounded to int8. What rounding takes
away has a known length for each vector, so the product of two rounded vectors
bounds their cosine from both sides. Only pairs whose bounds leave open whether
they reach the threshold are computed again in double precision.

Pairs of tiles are formed where they are compared: each task reads two groups of
tiles from the shared folder, so what is written grows with the number of vectors
and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components, smallest_reached
from adpulse.llm.text import stored

TILE_ROWS = 4096
_STRIP = 512


def _tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack valid vectors of equal dimension into tiles of unit vectors."""
    open_tiles: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for batch in batches:
        for key, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
            if key is None or not values.is_valid or values.values.null_count:
                continue
            vector = values.values.to_numpy(False).astype(np.float64)
            largest = np.abs(vector).max(initial=0.0)
            if not np.isfinite(largest) or not largest:
                continue
            vector = vector / largest
            ids, rows = open_tiles.setdefault(len(vector), ([], []))
            ids.append(key)
            rows.append(vector / np.sqrt(vector @ vector))
            if len(ids) == TILE_ROWS:
                yield _tile(*open_tiles.pop(len(vector)))
    for ids, rows in open_tiles.values():
        yield _tile(ids, rows)


def _tile(ids: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([ids], pa.list_(pa.int64())), pa.array([len(rows[0])], pa.int32()),
         pa.array([np.concatenate(rows).tobytes()], pa.binary())], ["ids", "width", "data"])


class _Rounded:
    """A tile with its form rounded to int8 steps and the length of each row's rounding error."""

    def __init__(self, ids: list[int], width: int, data: bytes):
        self.ids = np.array(ids, np.int64)
        self.exact = np.frombuffer(data, np.float64).reshape(len(self.ids), width)
        scale = np.abs(self.exact).max(1, keepdims=True) / 127
        rounded = np.rint(self.exact / scale).astype(np.int8) * scale
        self.error = np.linalg.norm(self.exact - rounded, axis=1)
        self.rounded = rounded.astype(np.float32)


def _links(left: _Rounded, right: _Rounded, same: bool, threshold: float) -> Iterator[pa.RecordBatch]:
    """For strips of rows: linked vectors, their number of links and the smallest id they reach."""
    # A product differs from the cosine by the rounding to int8 and by that of single precision.
    apart = left.error + (1 + left.error) * right.error.max() + 1e-6 + 2e-7 * left.exact.shape[1]
    for at in range(0, len(left.ids), _STRIP):
        strip = slice(at, at + _STRIP)
        product = left.rounded[strip] @ right.rounded.T
        near = product >= (threshold - apart[strip, None]).astype(np.float32)
        if not near.any():
            continue
        linked = product >= (threshold + apart[strip, None]).astype(np.float32)
        row, column = np.nonzero(near & ~linked)
        for k in range(0, len(row), 1 << 16):
            r, c = row[k:k + (1 << 16)], column[k:k + (1 << 16)]
            linked[r, c] = np.einsum("ij,ij->i", left.exact[at + r], right.exact[c]) >= threshold
        if same:
            linked[np.arange(len(linked)), at + np.arange(len(linked))] = False
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        if not len(rows):
            continue
        linked = linked[np.ix_(rows, columns)]
        low, high = smallest_reached(linked, left.ids[at + rows], right.ids[columns])
        yield _found(left.ids[at + rows], low, linked.sum(1))
        yield _found(right.ids[columns], high, linked.sum(0) * (not same))


def _found(ids: np.ndarray, reached: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(reached), pa.array(links.astype(np.int64))],
                                      ["vec_id", "reached", "links"])


def vector_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    All vectors are compared with one another, tile by tile; two are linked
    when their cosine reaches ``threshold``. ``n_links`` counts the vectors
    linked directly, ``component_id`` is the smallest id that links lead to.
    Null and zero vectors and those with null or non-finite components have no
    links, nor have vectors of different dimension with each other. Rows that
    repeat an id count as several vectors and share its sums. Rows without an
    id have no links and no component. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    parts = max(1, -(-rows.count() // TILE_ROWS))
    tiles = stored(spark, rows.repartition(parts).mapInArrow(
        _tiles, "ids array<long>, width int, data binary"), "tiles")
    tiles = stored(spark, tiles.withColumn("tile", F.monotonically_increasing_id()), "numbered-tiles")
    others = tiles.select([F.col(c).alias(f"other_{c}") for c in tiles.columns])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                pair = batch.slice(k, 1).to_pylist()[0]
                left = _Rounded(pair["ids"], pair["width"], pair["data"])
                right = _Rounded(pair["other_ids"], pair["width"], pair["other_data"])
                yield from _links(left, right, pair["tile"] == pair["other_tile"], threshold)

    # Of the two orders of a pair one is taken, as a hash decides, so that tasks get equal shares.
    first, second = F.least("tile", "other_tile"), F.greatest("tile", "other_tile")
    taken = (F.col("tile") == first) == (F.pmod(F.xxhash64(first, second), F.lit(2)) == 0)
    pairs = tiles.join(others.hint("shuffle_replicate_nl"), (F.col("width") == F.col("other_width"))
                       & ((F.col("tile") == F.col("other_tile")) | taken))
    found = stored(spark, pairs.select("tile", "ids", "width", "data", "other_tile", "other_ids", "other_data")
                   .mapInArrow(compare, "vec_id long, reached long, links long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    groups = groups.toDF("vec_id", "component_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all embeddings with cosines of at least 0.95."""
    return vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
