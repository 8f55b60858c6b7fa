"""Exact deduplication of texts with Patricia tries whose leaves know the smallest id.

Texts are compared whole, byte by byte, after each run of white space has been
replaced by one space. Rows are dealt out by length and content hash. Each task
inserts full texts into a compressed radix trie; copies end in the same node,
which keeps the smallest id and counts the rows. Tasks do this once before the
shuffle, so a text with many copies crosses it once per task, and once after it.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_BYTES = 96 << 20
_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "owner", "rows")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.rows = label, {}, None, 0


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Compressed radix trie from full byte strings to (smallest id, number of rows).

    When the strings held exceed ``limit`` bytes, the largest subtree moves to
    a temporary file, as do later strings that belong to it; it is read back
    as a trie of its own, one byte deeper, once the others are done.
    """

    def __init__(self, limit: int = HELD_BYTES, prefix: bytes = b""):
        self.limit, self.prefix, self.held = limit, prefix, 0
        self.trees: dict[bytes, _Node] = {}
        self.sizes: dict[bytes, list[int]] = {}
        self.files: dict[bytes, object] = {}

    def add(self, key: bytes, owner: int | None, rows: int = 1) -> None:
        branch = key[len(self.prefix):len(self.prefix) + 1]
        if branch in self.files:
            pickle.dump((key, owner, rows), self.files[branch])
            return
        root = self.trees.setdefault(branch, _Node(b""))
        if self._insert(root, key, owner, rows):
            size = self.sizes.setdefault(branch, [0, 0])
            size[0] += len(key) + _NODE_BYTES
            size[1] += 1
            self.held += len(key) + _NODE_BYTES
            if self.held > self.limit:
                self._spill()

    def _insert(self, node: _Node, key: bytes, owner: int | None, rows: int) -> bool:
        """Add to the terminal node of ``key``; true if the key is new."""
        at = len(self.prefix)
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = _Node(key[at:])
                node.children[key[at]] = child
            elif not key.startswith(child.label, at):
                same = _common(child.label, key[at:at + len(child.label)])
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = upper
                child = upper
            at += len(child.label)
            node = child
        new = not node.rows
        node.rows += rows
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner
        return new

    def _spill(self) -> None:
        several = [b for b, (_, texts) in self.sizes.items() if texts > 1 and b]
        if not several:
            return
        branch = max(several, key=lambda b: self.sizes[b][0])
        self.files[branch] = TemporaryFile()
        for entry in self._walk(self.trees.pop(branch)):
            pickle.dump(entry, self.files[branch])
        self.held -= self.sizes.pop(branch)[0]

    def _walk(self, root: _Node) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(root, self.prefix)]
        while stack:
            node, before = stack.pop()
            key = before + node.label
            if node.rows:
                yield key, node.owner, node.rows
            stack.extend((child, key) for child in node.children.values())

    def entries(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every distinct key with its smallest id and its number of rows."""
        while self.trees:
            yield from self._walk(self.trees.popitem()[1])
        for branch, file in self.files.items():
            file.seek(0)
            deeper = OwnerTrie(self.limit, self.prefix + branch)
            while True:
                try:
                    deeper.add(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from deeper.entries()


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a task, keyed by its content hash, length and bytes."""
    trie = OwnerTrie()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("code", "text", "owner", "copies")),
                       strict=True):
            code, text, owner, copies = row
            data = text.encode()
            trie.add(code.to_bytes(8, "big", signed=True) + len(data).to_bytes(5, "big") + data,
                     owner, copies)
    rows, held = [], 0
    for key, owner, copies in trie.entries():
        rows.append((int.from_bytes(key[:8], "big", signed=True), len(key) - 13,
                     key[13:].decode(), owner, copies))
        held += len(key)
        if held > 8 << 20:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
        ["code", "size", "text", "owner", "copies"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _merged(batches):
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests), batch.column("owner"), batch.column("copies")],
            ["text_sha256", "keep_id", "group_size"])


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def owners(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: (text_sha256, keep_id, group_size).

    ``docs`` has ``doc_id`` (integer) and ``text``. ``keep_id`` is the smallest
    id of the rows with this text, null only if they all lack an id.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.xxhash64(text).alias("code"), text.alias("text"),
                       F.col("doc_id").cast("long").alias("owner"), F.lit(1).cast("long").alias("copies"))
    merged = rows.mapInArrow(_merged, "code long, size long, text string, owner long, copies long")
    return (merged.repartition("size", "code")
            .mapInArrow(_digests, "text_sha256 string, keep_id long, group_size long"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Null and empty texts are equal to each other. Rows that repeat the
    smallest id of their group are all marked as kept; ``without_copies``
    leaves one of them. Columns other than doc_id and text are not read.
    """
    own = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return (own.join(owners(docs), "text_sha256", "left")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is no copy of a row with a smaller id.

    All columns stay as they are. Of rows that repeat both id and text, one stays.
    """
    found = owners(docs).select(F.col("text_sha256").alias("__text"), F.col("keep_id").alias("__keep"))
    keyed = docs.withColumn("__text", F.sha2(normalised(F.col("text")), 256)).alias("d")
    kept = keyed.join(found.alias("o"), (F.col("d.__text") == F.col("o.__text"))
                      & F.col("d.doc_id").eqNullSafe(F.col("o.__keep"))).select("d.*")
    return kept.dropDuplicates(["doc_id", "__text"]).drop("__text")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, dropped rows included."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
