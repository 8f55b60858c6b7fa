"""Find licence notices in texts: MinHash bands over overlapping windows, then exact containment.

A text is cut into overlapping windows. Windows that agree with a template in
all rows of a MinHash band retrieve it; a template's word shingles must then
really lie in the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.notices import TEXTS
from adpulse.llm.text import Words, mix, text_blocks

#: One-sentence notices by SPDX identifier; ``notices.TEXTS`` has longer ones and other wordings.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}
WIDTH = 2
BANDS = 40
CONTAINED = 0.8


def _signature(shingles: np.ndarray, band: int) -> np.ndarray:
    """One hash function's values for a band of one row."""
    return mix(shingles ^ mix(np.array([band + 1], np.uint64)))


class Templates:
    """Band values and shingles of all templates, grouped by their number of shingles.

    A window of twice a template's length, cut at each template length, holds
    any occurrence whole. It has at least a third of its shingles in common
    with the template, so with 40 bands of one row it is missed with a
    probability below 1e-6. Only windows with enough shingles of any template
    are compared, since no other can contain one.
    """

    def __init__(self, notices: Sequence[tuple[str, str]]):
        names = [name for name, _ in notices]
        sets = Words(pa.array([text for _, text in notices], pa.string()), fold_case=True).shingle_sets(WIDTH)
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known >> np.uint64(48)] = True
        self.by_size: dict[int, list[tuple[str, np.ndarray]]] = {}
        for name, shingles in zip(names, sets, strict=True):
            self.by_size.setdefault(len(shingles), []).append((name, shingles))
        self.by_size.pop(0, None)

    def find(self, texts: pa.Array) -> list[tuple[int, str, int, float]]:
        """(row, name, first word of the window, containment) of each window that holds a template."""
        words, found = Words(texts, fold_case=True), []
        shingles = words.windows(WIDTH)
        if not len(shingles):
            return found
        last = words.first[1:][np.diff(words.first) > 0] - 1
        shingles[last] = mix(last.astype(np.uint64))  # a pair of words never spans two texts
        near = np.flatnonzero(self.maybe[shingles >> np.uint64(48)])
        near = near[np.isin(shingles[near], self.known)]
        for size, templates in self.by_size.items():
            starts = np.arange(0, len(shingles), size)
            own = np.searchsorted(near, np.append(starts, len(shingles)))
            own = np.append(own, own[-1])
            chosen = np.flatnonzero(own[2:] - own[:-2] >= CONTAINED * size)
            hits: set[tuple[int, int]] = set()
            for some in np.array_split(chosen, 1 + len(chosen) * size // (1 << 18)):
                inside = shingles[np.minimum(starts[some, None] + np.arange(2 * size), len(shingles) - 1)]
                for band in range(BANDS if len(some) else 0):
                    low = _signature(inside, band).min(1)
                    for k, (_, template) in enumerate(templates):
                        hits.update((k, int(w)) for w in some[low == _signature(template, band).min()])
            for k, window in sorted(hits):
                name, own = templates[k]
                start = int(starts[window])
                inside = shingles[start:start + 2 * size]
                places = np.flatnonzero(np.isin(inside, own))
                lines = np.searchsorted(words.first, start + places, "right") - 1
                for row in np.unique(lines):
                    here = places[lines == row]
                    share = float(np.isin(own, inside[here]).mean())
                    if share >= CONTAINED:
                        most = np.argmax(np.searchsorted(here, here + size) - np.arange(len(here)))
                        at = start + int(here[most]) - int(words.first[row])
                        found.append((int(row), name, at, share, size))
        return _best(found)


def _best(found: list[tuple[int, str, int, float, int]]) -> list[tuple[int, str, int, float]]:
    """Of templates that match the same place, the one with the most shingles there."""
    kept: dict[int, list[tuple[int, str, int, float, int]]] = {}
    for hit in sorted(set(found), key=lambda h: (-round(h[3] * h[4]), -h[3], h)):
        row, _, at, _, size = hit
        others = kept.setdefault(row, [])
        if all(at + size <= other[2] or other[2] + other[4] <= at for other in others):
            others.append(hit)
    return [hit[:4] for hits in kept.values() for hit in hits]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None) -> DataFrame:
    """Each licence notice in each text: doc_id, license, first_word, containment.

    A notice counts when at least four fifths of its two-word shingles lie
    within twice its length; A-Z count as lower case. ``first_word`` is where
    the match begins. Null texts and texts without a notice give no row;
    where several overlap, the one with the most shingles counts. ``notices`` maps
    names to texts and is sent to every task.
    """
    chosen = [*NOTICES.items(), *TEXTS] if notices is None else list(notices.items())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(chosen)
        for block in text_blocks(batches, limit=1 << 20):
            best: dict[tuple[int, str, int], float] = {}
            for row, name, at, share in templates.find(block.column("text")):
                best[row, name, at] = max(share, best.get((row, name, at), 0.0))
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array([k[0] for k in keys], pa.int64())),
                 pa.array([k[1] for k in keys], pa.string()), pa.array([k[2] for k in keys], pa.int64()),
                 pa.array([best[k] for k in keys], pa.float64())],
                ["doc_id", "license", "first_word", "containment"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, first_word long, containment double")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents: one row for each, with the names found and their number."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scan_licenses(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"), F.count("*").alias("n_notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"))
