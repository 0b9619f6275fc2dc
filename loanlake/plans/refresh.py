"""One run of the whole chain, from raw reports and directory messages to stored metrics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.storage import work_folder
from loanlake.plans.activity import quarter_program_totals
from loanlake.plans.enrichment import amounts_by_state, run_enrichment
from loanlake.plans.metrics import store_metric
from loanlake.plans.reports import CELLS, DEFAULT_RUN_TIME, FILES, run_consolidation
from loanlake.sources.messages import TopicSource
from loanlake.sources.tables import read_parquet, read_table
from loanlake.streaming.ingest import start_directory_ingest
from loanlake.streaming.jobs import table_topic


def run_refresh(
    spark: SparkSession, files: DataFrame, cells: DataFrame, source: TopicSource, root: str, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Bring all tables under ``root`` up to date; returns the enriched activity.

    Each stage reads what the one before has published: ``activity`` from the workbooks,
    ``directory`` with the messages that are new since the last run, ``enriched`` and
    ``metrics``.  A table is replaced only by a complete new version, and the previous one goes
    to ``backup``; when a stage fails, the tables after it stay as they were.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    activity, directory, backup = f"{root}/activity", f"{root}/directory", f"{root}/backup"
    run_consolidation(spark, files, cells, activity, f"{backup}/activity", run_time)
    start_directory_ingest(spark, source, directory, f"{root}/directory_checkpoint", trigger=None).awaitTermination()
    enriched = run_enrichment(
        spark, activity, directory, f"{root}/enriched", f"{backup}/enrichment_input", f"{backup}/enriched", run_time
    )
    published = read_parquet(spark, activity)
    metrics = {
        "amounts_by_quarter_program": quarter_program_totals(published),
        "amounts_by_state": amounts_by_state(published, read_parquet(spark, directory)),
    }
    for name, metric in metrics.items():
        store_metric(spark, metric, f"{root}/metrics", name, f"{backup}/metrics", run_time)
    return enriched


def refresh_activity_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the chain over a table folder's workbooks and messages into a fresh work folder."""
    work = work_folder(spark, "refresh_activity_data")
    files, cells = read_table(spark, folder, FILES), read_table(spark, folder, CELLS)
    return run_refresh(spark, files, cells, table_topic(spark, folder), work, DEFAULT_RUN_TIME)
