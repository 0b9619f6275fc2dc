"""The whole chain: workbooks and messages in, enriched activity and metrics out."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanlake.layouts import originated_columns
from loanlake.plans import enrichment, metrics, reports
from loanlake.sources.tables import read_parquet
from loanlake.streaming.ingest import start_directory_ingest
from loanlake.streaming.jobs import table_topic

RUN = dt.datetime(2024, 11, 19, 22, 0, 0, tzinfo=dt.timezone.utc)


def _originated_cents(df):
    total = sum((F.coalesce(F.round(F.col(c) * 100).cast("bigint"), F.lit(0)) for c in originated_columns()), F.lit(0))
    return df.agg(F.sum(total)).first()[0] or 0


def test_workbooks_and_messages_to_metrics(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    files = spark.read.parquet(os.path.join(folder, "report_files.parquet"))
    cells = spark.read.parquet(os.path.join(folder, "report_cells.parquet"))

    written, read_back = reports.run_consolidation(spark, files, cells, f"{scratch}/dfparquet", f"{scratch}/backup", RUN)
    assert written == read_back == reports.consolidate_activity(files, cells, RUN).count()

    start_directory_ingest(
        spark, table_topic(spark, folder), f"{scratch}/dataframes", f"{scratch}/process", trigger=None
    ).awaitTermination()

    enriched = enrichment.run_enrichment(
        spark, f"{scratch}/dfparquet", f"{scratch}/dataframes", f"{scratch}/joined", f"{scratch}/databackup",
        f"{scratch}/joinbackup", RUN, latest_directory=True,
    )
    activity = read_parquet(spark, f"{scratch}/dfparquet")
    assert enriched.count() == activity.count()
    assert os.path.isdir(f"{scratch}/databackup/dfparquet_backup_20241119220000")

    summary = {r["metric"]: r["rows"] for r in metrics.materialize_metrics(
        spark, f"{scratch}/joined", f"{scratch}/metrics", f"{scratch}/metrics_backup", RUN).collect()}
    assert set(summary) == set(metrics.METRICS) and all(n > 0 for n in summary.values())
    by_quarter = read_parquet(spark, f"{scratch}/metrics/amounts_by_quarter_program")
    stored = by_quarter.agg(F.sum(F.round(F.col("amount_originated") * 100).cast("bigint"))).first()[0]
    assert stored == _originated_cents(activity)

    # A second run keeps the previous metric tables as backups.
    later = RUN + dt.timedelta(days=1)
    metrics.materialize_metrics(spark, f"{scratch}/joined", f"{scratch}/metrics", f"{scratch}/metrics_backup", later)
    assert os.path.isdir(f"{scratch}/metrics_backup/amounts_by_state/dfparquet_backup_20241120220000")
