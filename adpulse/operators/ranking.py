"""Top-k per group without sorting a whole large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          rank_col: str = "rank", spread_by: str | None = None, spread: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    With ``spread_by`` (a column unique within the group), each group is first
    cut into ``spread`` hash slices and only each slice's top k survive; the
    final ranking then sorts at most ``spread * k`` rows per group. The result
    is exact because the global top k is contained in the slices' top k.
    """
    if spread_by is not None:
        sl = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
        df = (df.withColumn("_slice", sl)
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy(*group_cols, "_slice").orderBy(*order)))
              .where(F.col("_r") <= k).drop("_slice", "_r"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
