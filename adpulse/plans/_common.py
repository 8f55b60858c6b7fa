"""Shared helpers for the jobs."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.tables import read_table

SQL_DIR = Path(__file__).parent

GAP = "30 minutes"
WINDOW = "30 minutes"
AS_OF = "2026-05-30"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def sql_text(name: str) -> str:
    """The DuckDB statement stored beside the jobs as ``<name>.sql``.

    ``{{other}}`` inside a statement stands for the text of ``other.sql``.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "\n" + sql_text(m.group(1)) + "\n", text)
