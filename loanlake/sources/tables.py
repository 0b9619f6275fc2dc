"""Reading the pipeline's Parquet tables.

Tables live as ``<folder>/<name>.parquet`` (a file or a directory of part files) on any
Hadoop-compatible file system.  A file that vanishes between listing and reading fails
the read; only a reader of a table that another job keeps replacing may ask to skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, ignore_missing: bool = False) -> DataFrame:
    """Read a Parquet table (including a streaming sink's output) at ``path``."""
    return spark.read.option("ignoreMissingFiles", str(ignore_missing).lower()).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str, ignore_missing: bool = False) -> DataFrame:
    """Read table ``name`` of a table folder."""
    return read_parquet(spark, table_path(folder, name), ignore_missing)
