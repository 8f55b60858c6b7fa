"""How many tokens a text has under a byte-level BPE tokenizer file, without its ids.

A piece of text starts as one symbol for each byte, in a linked list. A heap
holds the adjacent pairs that the vocabulary can merge; the pair of lowest rank
(the leftmost, if several) is merged until none is left. Each merge takes one
symbol away, so the count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import text_blocks

TOKENIZER = "byte_bpe_50k.json"
# How this kind of tokenizer splits a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_BYTES = 64 << 20
_LONG_PIECE = 64
_LONG_TEXT = 1 << 20


def _byte_names() -> dict[str, int]:
    """The character by which tokenizer files name each byte: printable Latin-1
    characters stand for themselves, the rest for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Merges:
    """The merges of a vocabulary; ``pairs`` maps two symbols to the rank and the merged symbol."""

    def __init__(self, merges: list):
        symbols = dict(_byte_names())
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made = symbols.setdefault(left + right, 256 + rank)
            self.pairs[symbols[left], symbols[right]] = rank, made

    def count(self, data: bytes) -> int:
        """The number of tokens of one piece."""
        size, pairs = len(data), self.pairs
        symbols, after, before = list(data), list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], at) for at in range(size - 1)
                if (found := pairs.get((symbols[at], symbols[at + 1])))]
        heapify(heap)
        merged = 0
        while heap:
            rank, at = heappop(heap)
            gone = after[at]
            if symbols[at] < 0 or gone == size:
                continue
            found = pairs.get((symbols[at], symbols[gone]))
            if not found or found[0] != rank:
                continue
            merged += 1
            symbols[at], symbols[gone] = found[1], -1
            after[at] = right = after[gone]
            left = before[at]
            if right < size:
                before[right] = at
                if new := pairs.get((symbols[at], symbols[right])):
                    heappush(heap, (new[0], at))
            if left >= 0 and (new := pairs.get((symbols[left], symbols[at]))):
                heappush(heap, (new[0], left))
        return size - merged


class _Known(dict):
    """Token counts of short pieces seen before, forgotten when they take too much memory."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges, self.used = merges, 0

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        found = self.merges.count(data)
        if len(data) <= _LONG_PIECE:
            if self.used > KNOWN_BYTES:
                self.clear()
                self.used = 0
            self.used += 160 + len(data)
            self[piece] = found
        return found


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file.

    Special strings inside a text count as one token each, as is that library's
    default. Files of another kind are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        plain = {"normalizer": parts["normalizer"], "dropout": model.get("dropout"),
                 "ignore_merges": model.get("ignore_merges"),
                 "continuing_subword_prefix": model.get("continuing_subword_prefix"),
                 "end_of_word_suffix": model.get("end_of_word_suffix"),
                 "add_prefix_space": splitter.get("add_prefix_space")}
        odd = [name for name, value in plain.items() if value]
        odd += ["added_tokens" for t in parts["added_tokens"]
                if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]][:1]
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            odd.append("type")
        if odd:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path} ({', '.join(odd)})")
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known = _Known(Merges(model["merges"]))

    def _count_plain(self, text: str) -> int:
        pieces = (PIECES.findall(text) if len(text) < _LONG_TEXT
                  else (match[0] for match in PIECES.finditer(text)))
        return sum(map(self.known.__getitem__, pieces))

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        if not self.special or not self.special.search(text):
            return self._count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Tokens of every text: (key, n_bytes, n_tokens).

    A null text counts as empty and has no tokens. Every input row gives one
    output row, repeated and null keys included; other columns are not read.
    ``tokenizer`` is the path of a tokenizer file, by default that in the folder
    that TOKENIZER_DIR names, and must be readable on every executor.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for block in text_blocks(batches):
            texts = [t or "" for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(map(counter.count, texts), pa.int64())], ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def count_documents(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Token counts of all documents, and whether each exceeds ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
