"""Small tables that one micro-batch leaves for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_carried(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left; nothing before the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/slot={(batch_id - 1) % 2}")


def write_carried(rows: DataFrame, path: str, batch_id: int) -> None:
    """Leave ``rows`` for the next batch.

    Batches take two slots in turn, so a batch that is repeated after a stop
    still finds what the one before it left.
    """
    rows.write.mode("overwrite").parquet(f"{path}/slot={batch_id % 2}")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows under its id; a repeated batch replaces its own rows."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
