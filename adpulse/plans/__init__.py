"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` plus optional parameters.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(archives, hot tables, quarantines, published logs) put their output in a
fresh folder under the session's ``spark.checkpoint.dir`` and return what they
read back. SQL files beside the modules state the same results for DuckDB and
are used by the test suite.
"""
