"""How many members each pair of groups has in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 64


def shared_members(members: DataFrame, scope: list[str], group: str, member: str,
                   block: int = _BLOCK) -> DataFrame:
    """Pairs of groups within a scope that share members, with their sizes.

    ``members`` has rows (scope, group, member) without nulls; repeated rows count
    once. Returns the scope, ``group_a`` < ``group_b``, ``size_a``, ``size_b`` and
    ``shared``.

    Members in the same groups are counted together before any pair is made, so
    the work follows the distinct combinations of groups. A combination of very
    many groups is cut into blocks, and pairs of blocks are spread over all
    tasks. A group is also paired with itself, which gives its size without
    reading the members again.
    """
    combinations = (members.groupBy(*scope, member).agg(F.sort_array(F.collect_set(group)).alias("_groups"))
                    .groupBy(*scope, "_groups").agg(F.count(F.lit(1)).alias("_members")))
    starts = F.sequence(F.lit(1), F.size("_groups"), F.lit(block))
    blocks = F.transform(starts, lambda at: F.slice("_groups", at, block))
    pairs = (combinations.select(*scope, "_members", blocks.alias("_blocks"))
             .select(*scope, "_members", "_blocks", F.posexplode("_blocks").alias("_at", "_left"))
             .select(*scope, "_members", "_left",
                     F.explode(F.slice("_blocks", F.col("_at") + 1, F.size("_blocks"))).alias("_right"))
             .repartition(*scope, "_left", "_right")
             .select(*scope, "_members", "_right", F.explode("_left").alias("group_a"))
             .select(*scope, "_members", "group_a", F.explode("_right").alias("group_b"))
             .where("group_a <= group_b")
             .groupBy(*scope, "group_a", "group_b").agg(F.sum("_members").alias("shared")))
    itself = F.when(F.col("group_a") == F.col("group_b"), F.col("shared"))
    return (pairs.withColumn("size_a", F.max(itself).over(Window.partitionBy(*scope, "group_a")))
            .withColumn("size_b", F.max(itself).over(Window.partitionBy(*scope, "group_b")))
            .where("group_a < group_b"))
