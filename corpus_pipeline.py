"""From raw documents to token ids, in stages that are each written before the next begins.

Each stage takes (spark, docs, data_dir) and returns a table. All but the last
keep the columns of ``docs`` and leave out rows:

1. quality: drops texts that the quality classifier rejects;
2. exact_dedup: keeps one of equal texts;
3. near_dedup: keeps one of each group that shares four fifths of its
   five-word shingles;
4. mixture: keeps the texts of a mixture of sources by weight;
5. encode: gives the token ids of each text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import bpe, exact, jaccard, mixture, quality
from adpulse.llm.text import stored

MIXTURE_SHARE = 0.95


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score at least 0.5; the model is fitted on the labels that are not held out."""
    model = quality.train(docs, quality.training_labels(spark, data_dir))
    return quality.score(docs, model).filter("quality_score >= 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of all with the same text."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies; rows without an id stay."""
    groups = jaccard.similar_groups(docs, width=5, percent=80)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the weighted mixture, each once.

    With a budget of nearly all words, only sources above their weight give any up.
    """
    return mixture.mix_sources(docs, mixture.corpus_levels(), mixture.WEIGHTS, share=MIXTURE_SHARE).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids."""
    return bpe.encode(docs).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixture", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each read back from the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name)
    return docs
