"""Mix the sources of a corpus to target weights within a token budget.

Sources form a tree, such as domain, language, source. Weights split the budget
from the root down. A node that holds too few tokens for its share passes the
shortage on to its siblings; only when all of them are exhausted does it reach
the parent's siblings. Each leaf then takes whole passes over its texts and the
first part of one more pass, every pass in an order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adpulse.llm.text import stored

BUCKETS = 1024
SMALL_LEAVES = 100_000
LEVELS = ("domain", "lang", "source")
SHARE = 0.7
#: Target weights of domains and languages; whatever is not listed weighs 1.
WEIGHTS = {("web",): 0.5, ("curated",): 0.5, ("web", "en"): 2.0, ("curated", "en"): 2.0}


def words(text: Column) -> Column:
    """The number of words of a text, as a measure of its tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(levels: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of a node by its path; 1 where none is given."""
    value = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(levels):
            here = F.lit(True)
            for level, name in zip(levels, path, strict=True):
                here = here & (F.col(level) == name)
            value = F.when(here, float(weight)).otherwise(value)
    return value


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: Column,
                 weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Add ``budget`` to leaves with a column ``supply``, the tokens each can give at most.

    On each level the children of a node are filled in proportion to their
    weights; those whose supply is smaller than that are filled up first.
    """
    granted = leaves.withColumn("budget", budget)
    for depth in range(1, len(levels) + 1):
        parent, node = list(levels[:depth - 1]), list(levels[:depth])
        nodes = (granted.groupBy(*node).agg(F.sum("supply").alias("room"), F.first("budget").alias("total"))
                 .withColumn("weight", _weight(node, weights)).filter("weight > 0"))
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = family.orderBy(F.col("room") / F.col("weight"), levels[depth - 1])
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        nodes = (nodes.withColumn("left", F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0)))
                 .withColumn("heavy", F.sum("weight").over(family)
                             - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
                 .withColumn("full", F.col("left") * F.col("weight") >= F.col("room") * F.col("heavy"))
                 .withColumn("rest", F.col("total") - F.coalesce(
                     F.sum(F.when(F.col("full"), F.col("room"))).over(family), F.lit(0)))
                 .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(family))
                 .withColumn("budget", F.when(F.col("full"), F.col("room").cast("double"))
                             .otherwise(F.col("rest") * F.col("weight") / F.col("open"))))
        granted = granted.drop("budget").join(nodes.select(*node, "budget"), node)
    return granted


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float],
                share: float = SHARE, passes: int = 1, seed: int = 11,
                tokens: Column | None = None) -> DataFrame:
    """The texts of ``docs`` that make up the mixture, each with the number of its ``uses``.

    ``levels`` names the tree's levels from the root down with the columns that
    give them; null is a node of its own, named ``unknown``. ``share`` is the
    budget as a share of all tokens, ``passes`` the most passes over one leaf.
    ``tokens`` measures a text (default: its words). A leaf takes texts until
    its budget is met, so it exceeds it by less than one text; ties in a
    pass's order (rows that repeat an id) are taken together. Texts without
    tokens are taken along with the others. All columns of ``docs`` stay, but
    for one named ``uses``, which is replaced.
    """
    inner = {name: f"__{name}" for name in levels}
    names = list(inner.values())
    size = words(F.col("text")) if tokens is None else tokens
    marked = docs.withColumns({inner[n]: F.coalesce(c.cast("string"), F.lit("unknown"))
                               for n, c in levels.items()})
    sizes = marked.select(*names, "doc_id", size.alias("tokens"))
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("have")).withColumn(
        "supply", F.col("have") * passes)
    total = F.sum("have").over(Window.partitionBy(F.lit(0))) * share
    budgets = (leaf_budgets(leaves, names, total, weights)
               .withColumn("whole", F.least(F.floor(F.col("budget") / F.greatest("have", F.lit(1))),
                                            F.lit(passes)))
               .withColumn("part", F.col("budget") - F.col("whole") * F.col("have"))
               .select(*names, "whole", "part"))

    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    bucket = F.shiftright(place, 54).cast("int") + BUCKETS // 2
    ranked = sizes.join(budgets, names).select(*names, "part", "tokens", place.alias("place"),
                                               bucket.alias("bucket"))
    by_leaf = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = (ranked.groupBy(*names, "bucket").agg(F.sum("tokens").alias("size"), F.first("part").alias("part"))
              .withColumn("before", F.coalesce(F.sum("size").over(by_leaf), F.lit(0)))
              .filter("before < part and before + size >= part").select(*names, "bucket", "before"))
    in_bucket = Window.partitionBy(*names, "bucket").orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = F.col("before") + F.sum("tokens").over(in_bucket)
    cuts = (ranked.join(filled, [*names, "bucket"]).withColumn("reached", reached)
            .filter("reached >= part").groupBy(*names).agg(F.min("place").alias("cut")))
    plan = stored(docs.sparkSession, budgets.join(cuts, names, "left").withColumnsRenamed(
        {c: f"__{c} of leaf" for c in ("whole", "part", "cut")}), "mixture-plan")
    plan = F.broadcast(plan) if plan.count() <= SMALL_LEAVES else plan
    whole, part, cut = (F.col(f"__{c} of leaf") for c in ("whole", "part", "cut"))
    partly = F.when(part > 0, F.coalesce(F.xxhash64(F.lit(seed), whole, "doc_id") <= cut, F.lit(True))).otherwise(False)
    return (marked.join(plan, names).withColumn("uses", whole.cast("int") + partly.cast("int"))
            .filter("uses > 0").select(*[F.col(f"`{c}`") for c in docs.columns if c != "uses"], "uses"))


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the bulk crawl ``src0`` is the web domain."""
    domain = F.when(F.col("source") == "src0", "web").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture of half web, half curated text, with up to four uses each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "text", "lang", "source"), corpus_levels(), WEIGHTS, passes=4)
    return mixed.select("doc_id", "lang", "source", words(F.col("text")).alias("n_words"), "uses")
