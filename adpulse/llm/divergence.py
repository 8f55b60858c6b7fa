"""How the word use of each source differs from other sources of its language.

Texts are factored into chunks between white space. Each document's chunks are
counted, each distinct chunk of a language is cut into terms once, and the terms
are joined back to the chunk counts. Only terms in enough documents count.

A document may hold one term in several chunks ("word", "word,"), so documents
by chunk do not add up to documents by term. They do give bounds: the largest
number of one chunk and the sum over all chunks. Only for terms whose bounds lie
on both sides of the limit are the documents themselves told apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.text import stored, text_blocks

# A term: letters A-Z in any case and all characters beyond ASCII.
TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
_LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIN_DOCS, PRIOR, UNIT, TOP = 30, 5, 1_000_000_000, 50
_BLOCK = 12 << 20
_FILTER_BITS = 25
_CELLS = 1 << 16


class _Block:
    """The distinct (document, chunk) pairs of some documents with their counts, by chunk.

    ``chunks`` has the distinct chunks; ``chunk`` and ``doc`` are numbers from 0 on.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = lists.flatten().dictionary_encode()
        self.chunks = found.dictionary
        pairs = found.indices.to_numpy().astype(np.int64) << 32 | pc.list_parent_indices(lists).to_numpy()
        pairs, self.n = np.unique(pairs, return_counts=True)
        self.chunk, self.doc = pairs >> 32, pairs & 0xFFFFFFFF
        if (empty := pc.index(self.chunks, "").as_py()) >= 0:  # white space at the ends of a text
            some = self.chunk != empty
            self.chunk, self.doc, self.n = self.chunk[some], self.doc[some], self.n[some]


def _groups(block: pa.RecordBatch, names: list[str]) -> tuple[np.ndarray, pd.DataFrame]:
    """A number for each row's group, and the groups' values by number."""
    table = block.select(names).to_pandas()
    codes = table.groupby(names, sort=False, dropna=False).ngroup().to_numpy()
    return codes, table.drop_duplicates().reset_index(drop=True)


def _sums(group: np.ndarray, chunk: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums of ``values`` for each (group, chunk)."""
    keys, where = np.unique(group << 32 | chunk, return_inverse=True)
    return keys >> 32, keys & 0xFFFFFFFF, np.bincount(where, values, len(keys)).astype(np.int64)


def _chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, docs) for blocks of documents."""
    for rows in text_blocks(batches, limit=_BLOCK):
        block = _Block(rows.column("text"))
        codes, groups = _groups(rows, ["lang"])
        lang, chunk, docs = _sums(codes[block.doc], block.chunk, np.ones(len(block.doc)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups["lang"], pa.string()).take(pa.array(lang)), block.chunks.take(pa.array(chunk)),
             pa.array(docs)], ["lang", "chunk", "docs"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, chunk, docs, term, times): each chunk with each of its terms."""
    for batch in batches:
        where, terms, times = [], [], []
        for k, chunk in enumerate(batch.column("chunk").to_pylist()):
            found = TERM.findall(chunk.translate(_LETTERS))
            for term, n in Counter(found).items() if len(found) > 1 else [(t, 1) for t in found]:
                where.append(k)
                terms.append(term)
                times.append(n)
        rows = batch.take(pa.array(where, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(terms, pa.string()), pa.array(times, pa.int64())],
                                         ["lang", "chunk", "docs", "term", "times"])


class _ChunkFilter:
    """Tells which chunks may be in a table, by one bit of their checksum in a bitmap of fixed size."""

    def __init__(self, chunks: DataFrame):
        bit = F.expr(f"shiftright(crc32(cast(chunk AS binary)), {32 - _FILTER_BITS}) + 1")
        parts = (chunks.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
                 .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
        self.bits = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
        for part, bits in parts:
            self.bits[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)

    def has(self, checksums: np.ndarray) -> np.ndarray:
        bit = checksums >> 32 - _FILTER_BITS
        return self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def _chunk_uses(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Occurrences of the ``wanted`` chunks, and of a few others: (lang, chunk, source, n, doc).

    ``source`` and ``n`` are lists. If the chunk has a term that is not ``sure``,
    they have an entry for each document, and ``doc`` a number for each of these;
    otherwise they have one entry for each source.
    """
    filters = docs.sparkSession.sparkContext.broadcast(
        (_ChunkFilter(wanted), _ChunkFilter(wanted.where("NOT sure"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (listed, unsure), start = filters.value, TaskContext.get().partitionId() << 33
        for rows in text_blocks(batches, limit=_BLOCK):
            block = _Block(rows.column("text"))
            sums = np.fromiter((crc32(c.as_buffer()) for c in block.chunks), np.int64, len(block.chunks))
            codes, groups = _groups(rows, ["lang", "source"])
            langs, lang = np.unique(groups["lang"], return_inverse=True)
            alone = unsure.has(sums)[block.chunk]
            summed = listed.has(sums)[block.chunk] & ~alone
            some = _sums(codes[block.doc[summed]], block.chunk[summed], block.n[summed])
            for (group, chunk, n), doc in ((some, None), ((codes[block.doc[alone]], block.chunk[alone], block.n[alone]),
                                                          start + block.doc[alone])):
                key = lang[group] << 32 | chunk
                order = np.argsort(key, kind="stable")
                keys, first = np.unique(key[order], return_index=True)
                ends = pa.array(np.append(first, len(key)), pa.int32())
                source = pa.array(groups["source"], pa.string()).take(pa.array(group[order]))
                lists = [pa.ListArray.from_arrays(ends, v) for v in (source, pa.array(n[order]))]
                lists.append(pa.nulls(len(keys), pa.list_(pa.int64())) if doc is None
                             else pa.ListArray.from_arrays(ends, pa.array(doc[order])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()).take(pa.array(keys >> 32)),
                     block.chunks.take(pa.array(keys & 0xFFFFFFFF)), *lists], ["lang", "chunk", "source", "n", "doc"])
            start += len(rows)

    return docs.mapInArrow(run, "lang string, chunk string, source array<string>, n array<long>, doc array<long>")


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences of every term that at least ``min_docs`` documents of its language hold.

    Returns (lang, source, term, n) for the groups that use the term. Null
    texts, languages and sources count as ''; each row is a document of its
    own, repeated or not.
    """
    spark = docs.sparkSession
    docs = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    chunks = (docs.select("text", "lang").mapInArrow(_chunk_documents, "lang string, chunk string, docs long")
              .groupBy("lang", "chunk").agg(F.sum("docs").alias("docs")))
    terms = stored(spark, chunks.mapInArrow(_cut, "lang string, chunk string, docs long, term string, times long"),
                   "chunk-terms")
    bounds = (terms.groupBy("lang", "term").agg(F.sum("docs").alias("most"), F.max("docs").alias("least"))
              .where(F.col("most") >= min_docs)
              .select("lang", "term", (F.col("least") >= min_docs).alias("sure")))
    wanted = stored(spark, terms.drop("docs").join(bounds, ["lang", "term"]), "chunk-terms-wanted")
    entries = _chunk_uses(docs, wanted).join(wanted, ["lang", "chunk"]).select(
        "lang", "term", "sure", "times", "n", "doc", F.posexplode("source").alias("k", "source"))
    doc = F.when(~F.col("sure"), F.get("doc", F.col("k"))).alias("doc")
    uses = stored(spark, entries.groupBy("lang", "source", "term", "sure", doc).agg(
        F.sum(F.get("n", F.col("k")) * F.col("times")).alias("n")), "term-uses")
    unsure = uses.where("NOT sure")
    enough = (unsure.groupBy("lang", "term").agg(F.count_distinct("doc").alias("docs"))
              .where(F.col("docs") >= min_docs).select("lang", "term"))
    return (uses.where("sure").select("lang", "source", "term", "n")
            .union(unsure.join(enough, ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))))


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of ``total`` occurrences, in units of 1 / UNIT from 1 on; exact at any size."""
    if n.max(initial=0) > 2**62 // UNIT:
        n = n.astype(object)
    return (1 + (n + PRIOR) * UNIT // (total + PRIOR * terms)).astype(np.int64)


def _compare(top: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Differences between the sources of a language over some of its terms.

        Rows without a term name all sources, so that those that do not use the
        terms take part.
        """
        everyone, uses = group[group["term"].isna()], group[group["term"].notna()]
        sources, (term, names) = pd.Index(everyone["source"]), pd.factorize(uses["term"])
        n = np.zeros((len(sources), len(names)), np.int64)
        n[sources.get_indexer(uses["source"]), term] = uses["n"]
        terms = int(everyone["terms"].iloc[0])
        own = _shares(n, everyone["total"].to_numpy()[:, None], terms)
        more = own - _shares(n.sum(0), everyone["all_total"].to_numpy()[:1], terms)
        found = []
        for k, source in enumerate(sources):
            found.append((source, "pair", sources.delete(k), np.delete(np.abs(own - own[k]).sum(1), k)))
            above = np.flatnonzero((n[k] > 0) & (more[k] > 0))
            if len(above) > top:  # ties with the last one stay, to be ranked with other groups' terms
                above = above[more[k, above] >= np.partition(more[k, above], -top)[-top]]
            found.append((source, "term", names[above], more[k, above]))
        return pd.concat([pd.DataFrame({"lang": everyone["lang"].iloc[0], "source": source, "part": part,
                                        "item": np.asarray(items, object), "value": values})
                          for source, part, items, values in found])
    return compare


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Every term that ``min_docs`` documents of a language hold has a share of the
    words of each source and of the whole language. Returns (lang, source, part,
    item, value, rank): part 'pair' has every other source of the language and
    the summed difference of shares, the largest first; part 'term' has the
    ``top`` terms that the source uses more than the language does. Sources
    without terms take part; an empty table gives no rows. See
    :func:`term_counts` for nulls and repeated rows.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    counts = stored(docs.sparkSession, term_counts(docs, min_docs), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("term").alias("terms"))
    groups = (docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
              .fillna(0, ["total", "terms"]))
    langs = stored(docs.sparkSession, groups.groupBy("lang", "terms").agg(
        F.sum("total").alias("all_total"), F.count("source").alias("sources"))
        .withColumn("blocks", F.expr(f"cast(terms * sources / {_CELLS} AS int) + 1")), "languages")
    uses = counts.join(langs, "lang").select(
        "lang", "source", "term", "n", F.expr("cast(pmod(xxhash64(term), blocks) AS int)").alias("block"))
    everyone = groups.drop("terms").join(langs, "lang").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    found = (uses.unionByName(everyone.drop("sources", "blocks"), allowMissingColumns=True).groupBy("lang", "block")
             .applyInPandas(_compare(top), "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), F.col("item").asc())
    return (found.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents`` within their languages."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
