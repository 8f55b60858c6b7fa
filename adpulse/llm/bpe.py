"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary file.

Each match of the split pattern (a *piece*) is encoded for itself. Pieces that
are no token of their own are laid out as rows of padded matrices, bucketed by
length. In each step every row merges its leftmost pair of minimum rank; the
pairs are looked up in a hash table and the rows are compacted.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import text_blocks

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
_NONE = np.int32(2**31 - 1)
KNOWN_BYTES = 64 << 20
_LONG_CHUNK = 64
_LONG = 128
_SPACES = re.compile(r" (?:\s|$)").search
_CUT = re.compile(r" (?=\S)").split


def _gather(pool: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``codes`` of ``pool`` in a row, and their offsets; slice k ends at ends[k + 1]."""
    sizes = ends[codes + 1] - ends[codes]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pool[np.repeat(ends[codes] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: r for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        bits = max(4, int(len(pairs) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, _NONE, np.int32)
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            self.probes += 1
            free = np.flatnonzero(self.keys[slots] == -1)
            _, one = np.unique(slots[free], return_index=True)
            placed = free[one]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair; the largest integer where there is none."""
        keys = ((left.astype(np.int64) << 32) | right).ravel()
        keys[(left.ravel() < 0) | (right.ravel() < 0)] = -2
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1) & (keys >= 0))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            here = self.keys[slots[open_]]
            hit = open_[here == keys[open_]]
            found[hit] = self.values[slots[hit]]
            open_ = open_[(here != keys[open_]) & (here != -1)]
        return found.reshape(left.shape)


class Codec:
    """Encodes pieces and decodes ids by one vocabulary."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(self.ranks)
        self.split = regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str | tuple[str], int] = {}
        self.pool, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.used = 0

    def merge(self, rows: np.ndarray) -> np.ndarray:
        """Merge padded rows (padding is -1) until no pair is left; returns them compacted."""
        done, where = np.full(rows.shape, -1, np.int32), np.arange(len(rows))
        ranks = self.pairs.ranks(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == _NONE
            if ended.any():
                done[where[ended], :rows.shape[1]] = rows[ended]
                rows, ranks, where = rows[~ended], ranks[~ended], where[~ended]
                at, best = at[~ended], best[~ended]
                if not len(rows):
                    break
            if rows.shape[1] > _LONG:
                rows = self._merge_all(rows, ranks, best)
                ranks = self.pairs.ranks(rows[:, :-1], rows[:, 1:])
                continue
            line, width = np.arange(len(rows)), rows.shape[1]
            columns = np.arange(width - 1)
            source = columns + (columns > at[:, None])
            rows[line, at] = best
            rows = np.take_along_axis(rows, source, 1)
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 2), 1)
            if width == 2:
                done[where, 0] = rows[:, 0]
                break
            for side in (-1, 0):
                k = at + side
                ok = (k >= 0) & (k < width - 2)
                ranks[line[ok], k[ok]] = self.pairs.ranks(rows[line[ok], k[ok]],
                                                          rows[line[ok], k[ok] + 1])
        return done

    def _merge_all(self, rows: np.ndarray, ranks: np.ndarray, best: np.ndarray) -> np.ndarray:
        """One step for long rows: merge all pairs of minimum rank from the left, up to the
        first whose merge makes a pair of still lower rank."""
        hit = ranks == best[:, None]
        column = np.arange(hit.shape[1])
        last_miss = np.maximum.accumulate(np.where(hit, -1, column), axis=1)
        hit &= (column - last_miss) % 2 == 1
        line, at = np.nonzero(hit)
        token = best[line]
        before = np.where(at > 0, rows[line, at - 1], -1)
        after = np.where(at + 2 < rows.shape[1], rows[line, np.minimum(at + 2, rows.shape[1] - 1)], -1)
        lower = (self.pairs.ranks(before, token) < token) | (self.pairs.ranks(token, after) < token)
        lower |= self.pairs.ranks(token, token) < token
        stops = np.full(len(rows), rows.shape[1])
        np.minimum.at(stops, line[lower], at[lower])
        hit &= column <= stops[:, None]
        keep = rows >= 0
        keep[:, 1:] &= ~hit
        rows = np.concatenate([np.where(hit, best[:, None], rows[:, :-1]), rows[:, -1:]], 1)
        out = np.full((len(rows), max(2, int(keep.sum(1).max()))), -1, np.int32)
        line, _ = np.nonzero(keep)
        out[line, (np.cumsum(keep, 1) - 1)[keep]] = rows[keep]
        return out

    def pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row and their number for each piece."""
        sizes, found = np.ones(len(pieces), np.int64), []
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        single = np.full(len(pieces), -1, np.int32)
        for k, piece in enumerate(pieces):
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                single[k] = rank
            else:
                size = len(data)
                buckets.setdefault((size + 3) // 4 if size <= 64 else 16 + size.bit_length(),
                                   []).append((k, data))
        for bucket in buckets.values():
            width = max(len(data) for _, data in bucket)
            step = max(1, (1 << 18) // width)
            for start in range(0, len(bucket), step):
                part = bucket[start:start + step]
                rows = np.full((len(part), width), -1, np.int32)
                lengths = np.array([len(data) for _, data in part])
                rows[np.arange(width) < lengths[:, None]] = self.single[
                    np.frombuffer(b"".join(data for _, data in part), np.uint8)]
                rows = self.merge(rows)
                where = np.array([k for k, _ in part])
                sizes[where] = (rows >= 0).sum(1)
                found.append((where, rows))
        starts = np.cumsum(sizes) - sizes
        flat = np.empty(int(sizes.sum()), np.int32)
        flat[starts[single >= 0]] = single[single >= 0]
        for where, rows in found:
            line, column = np.nonzero(rows >= 0)
            flat[starts[where[line]] + column] = rows[line, column]
        return flat, sizes

    def _learn(self, chunks: list[str | tuple[str]]) -> None:
        """Encode chunks of text that are not known yet and keep their ids."""
        parts = [self.split(c[0] if isinstance(c, tuple) else " " + c) for c in chunks]
        unique = {piece: k for k, piece in enumerate(set().union(*parts))}
        flat, sizes = self.pieces(list(unique))
        flat, ends = _gather(flat, np.concatenate([[0], np.cumsum(sizes)]),
                             np.array([unique[p] for part in parts for p in part], np.int64))
        stops = ends[np.cumsum([len(part) for part in parts])]
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)),
                              strict=True))
        self.ends = np.concatenate([self.ends, stops + len(self.pool)])
        self.pool = np.concatenate([self.pool, flat])

    def _chunks(self, text: str) -> list[str | tuple[str]]:
        """Cut a text before each space that a non-space follows.

        A piece always begins there, so chunks can be split and remembered for
        themselves. All but the first are kept without their leading space.
        """
        chunks: list = text.split(" ") if not _SPACES(text) else _CUT(text)
        chunks[0] = (chunks[0],)
        return chunks

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text.

        Short chunks stay known for later texts, up to about KNOWN_BYTES of them.
        """
        if self.used > KNOWN_BYTES:
            self.forget()
        parts = [self._chunks(text) for text in texts]
        new = [c for c in set().union(*parts) if c not in self.known]
        brief = [c for c in new if isinstance(c, str) and len(c) <= _LONG_CHUNK]
        others = [c for c in new if not isinstance(c, str) or len(c) > _LONG_CHUNK]
        if new:
            self._learn(brief + others)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64,
                            sum(map(len, parts)))
        flat, ends = _gather(self.pool, self.ends, codes)
        for chunk in others:
            del self.known[chunk]
        self.ends = self.ends[:len(self.known) + 1].copy()
        self.pool = self.pool[:self.ends[-1]].copy()
        self.used += sum(map(len, brief)) + 170 * len(brief)
        return flat, ends[np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(int)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once in each Python worker."""
    return Codec(path)


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, text: str = "text", key: str = "doc_id",
           vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text: (key, ids).

    A null text counts as empty and has no ids. Every input row gives one
    output row, repeated and null keys included; other columns are not read.
    ``vocabulary`` must be readable under the same path on every executor.
    """
    path = vocabulary_path(vocabulary)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for block in text_blocks(batches, limit=2 << 20):
            flat, offsets = own.encode([t or "" for t in block.column("text").to_pylist()])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("key"), ids], ["key", "ids"])
        own.forget()  # the worker lives on for other stages

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(tokens: DataFrame, ids: str = "ids", out: str = "decoded",
           vocabulary: str | None = None) -> DataFrame:
    """Add the bytes that token ids stand for as column ``out``.

    Null ids give null, empty ids give no bytes.
    """
    path = vocabulary_path(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                data = [None if not row.is_valid else own.decode(row.values.to_numpy(False))
                        for row in part.column(ids)]
                yield part.append_column("decoded bytes", pa.array(data, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return (tokens.mapInArrow(run, f"{fields}, `decoded bytes` binary")
            .withColumnRenamed("decoded bytes", out))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of both the ids and the decoded bytes.

    ``ids_sha256`` is taken over the decimal ids joined by single spaces.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
