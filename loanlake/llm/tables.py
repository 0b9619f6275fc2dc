"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlake.operators.storage import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under ``spark.checkpoint.dir`` and read back: computed once, whatever executors are lost."""
    df.write.parquet(table := work_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(table)
