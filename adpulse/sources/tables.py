"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``) with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because every
    operator downstream is declarative.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    The table may be one file or a folder of part files. A streaming source
    does not take the path of a single file, but it takes a pattern that
    matches only that file.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
