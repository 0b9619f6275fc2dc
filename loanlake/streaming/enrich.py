"""Keeping the enriched activity table current while directory messages stream in.

The activity table is large and addresses change a few schools at a time, so no activity
row is ever written again for a new address.  The stream keeps the latest directory row per
school, and the enriched table is the activity joined to it when it is read: a small table
that is broadcast, as long as its size allows.  Every read sees one complete version of the
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlake.layouts import ENRICH_COLUMNS
from loanlake.operators.enrich import enrich
from loanlake.sources.messages import TopicSource
from loanlake.streaming.state import has_version, read_current, start_latest_directory


def start_stream_enrichment(
    spark: SparkSession, source: TopicSource, root: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Start keeping the addresses under ``root`` current with the directory stream."""
    return start_latest_directory(spark, source, root, checkpoint, trigger)


def read_enriched(activity: DataFrame, root: str) -> DataFrame:
    """Each activity row once, with the address that its school has now (NULL while none is known)."""
    spark = activity.sparkSession
    known = read_current(spark, root) if has_version(spark, root) else spark.createDataFrame([], ", ".join(f"{c} string" for c in ENRICH_COLUMNS))
    return enrich(activity, known)
