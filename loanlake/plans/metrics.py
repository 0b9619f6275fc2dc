"""Metrics over the enriched activity table, each stored with a backup of its previous version.

The metric set: loan totals per quarter and program, amounts per state, the
state-by-program rollup, award-year totals per program and activity per school type.
They are computed from the enrichment against the latest directory row per school,
which has exactly one row per activity row, so no directory repeat inflates a sum.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.storage import overwrite_with_backup, publish_verified, snapshot_table, work_folder
from loanlake.plans.activity import activity_by_school_type, award_year_program_totals, quarter_program_totals
from loanlake.plans.enrichment import (
    ACTIVITY,
    DIRECTORY,
    amounts_by_state,
    run_enrichment,
    state_program_totals,
    state_totals,
)
from loanlake.sources.tables import read_parquet, read_table, table_path

# Metric name -> function of the enriched table.
METRICS = {
    "amounts_by_quarter_program": quarter_program_totals,
    "amounts_by_state": state_totals,
    "state_program_rollup": state_program_totals,
    "award_year_program_totals": award_year_program_totals,
    "activity_by_school_type": activity_by_school_type,
}

# Backup name of the registered snapshot run: dfparquet_backup_20241119220000.
SNAPSHOT_RUN_TIME = _dt.datetime(2024, 11, 19, 22, 0, 0, tzinfo=_dt.timezone.utc)


def store_metric(
    spark: SparkSession, df: DataFrame, metrics_dir: str, name: str, backup_dir: str, run_time: _dt.datetime
) -> DataFrame:
    """Replace metric table ``<metrics_dir>/<name>``, backing up its previous version; returns it read back."""
    target = f"{metrics_dir.rstrip('/')}/{name}"
    overwrite_with_backup(spark, df, target, f"{backup_dir.rstrip('/')}/{name}", run_time)
    return read_parquet(spark, target)


def materialize_metrics(
    spark: SparkSession,
    enriched_path: str,
    metrics_dir: str,
    backup_dir: str,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Compute and store every metric of :data:`METRICS` as ``<metrics_dir>/<metric>``; returns (metric, rows)."""
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    enriched = read_parquet(spark, enriched_path)
    summary = []
    for name, build in METRICS.items():
        stored = store_metric(spark, build(enriched), metrics_dir, name, backup_dir, run_time)
        summary.append((name, stored.count()))
    return spark.createDataFrame(summary, "metric string, rows bigint")


# --- entry points ------------------------------------------------------------------------


def materialize_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich against the latest directory, then store every metric in a fresh work folder."""
    work = work_folder(spark, "materialize_metrics")
    run_time = _dt.datetime.now(_dt.timezone.utc)
    run_enrichment(
        spark,
        table_path(folder, ACTIVITY),
        table_path(folder, DIRECTORY),
        f"{work}/result/joined_data",
        f"{work}/databackup",
        f"{work}/backup",
        run_time=run_time,
        latest_directory=True,
    )
    return materialize_metrics(spark, f"{work}/result/joined_data", f"{work}/metrics", f"{work}/metrics_backup", run_time)


def amounts_by_quarter_program_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loan totals per quarter and program, stored as a metric table and read back."""
    work = work_folder(spark, "amounts_by_quarter_program")
    df = quarter_program_totals(read_table(spark, folder, ACTIVITY))
    return store_metric(spark, df, f"{work}/metrics", "amounts_by_quarter_program", f"{work}/backup", _dt.datetime.now(_dt.timezone.utc))


def amounts_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts per directory state, stored as a metric table and read back."""
    work = work_folder(spark, "amounts_by_state")
    df = amounts_by_state(read_table(spark, folder, ACTIVITY), read_table(spark, folder, DIRECTORY))
    return store_metric(spark, df, f"{work}/metrics", "amounts_by_state", f"{work}/backup", _dt.datetime.now(_dt.timezone.utc))


def snapshot_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the activity table as dfparquet_backup_20241119220000; returns the backup read back."""
    work = work_folder(spark, "snapshot_activity")
    dest = snapshot_table(spark, table_path(folder, ACTIVITY), f"{work}/databackup", SNAPSHOT_RUN_TIME)
    return read_parquet(spark, dest)


def publish_activity_verified_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the activity table to a work folder, checking the row count read back."""
    work = work_folder(spark, "publish_activity_verified")
    written, read_back = publish_verified(
        spark, read_table(spark, folder, ACTIVITY), f"{work}/dfparquet", f"{work}/backup", _dt.datetime.now(_dt.timezone.utc)
    )
    return spark.createDataFrame([(written, read_back)], "rows_written bigint, rows_read bigint")
