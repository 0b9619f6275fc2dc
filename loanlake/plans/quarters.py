"""Quarterly loan totals kept current as report workbooks arrive.

A run finds the workbooks that are new since the last one and computes only the quarters
that these report.  A workbook reports one quarter, and a row is replaced or repeated only
within its quarter, so the others keep what is stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.layouts import LANDING_FOLDER_PATTERN
from loanlake.operators.storage import materialize, overwrite_with_backup, path_exists
from loanlake.plans.activity import quarter_program_totals
from loanlake.plans.reports import consolidate
from loanlake.plans.revisions import REPLACED_BY, mark_replaced
from loanlake.sources.tables import read_parquet
from loanlake.sources.workbooks import FIRST_DATA_ROW, PERIOD_COLUMNS, clean_reports, report_rows, valid_facts, workbook_facts

_QUARTER = PERIOD_COLUMNS[0]


def quarter_totals(activity: DataFrame) -> DataFrame:
    """Per quarter and program: rows, schools and the sums of the program's measures; a quarter's schools are the same for each program."""
    schools = activity.groupBy(F.col("quarter_start").alias("_start"), F.col("quarter_end").alias("_end")).agg(F.count_distinct("ope_id").alias("schools"))
    same = F.col("quarter_start").eqNullSafe(F.col("_start")) & F.col("quarter_end").eqNullSafe(F.col("_end"))
    joined = quarter_program_totals(activity).join(schools, same)
    return joined.select(
        "quarter_start", "quarter_end", "program", "rows", "schools", "recipients", "loans", "amount_originated", "disbursements", "amount_disbursed"
    )


def refresh_quarters(
    spark: SparkSession, files: DataFrame, cells: DataFrame, root: str, backup_dir: str, run_time: _dt.datetime | None = None, folder_pattern: str = LANDING_FOLDER_PATTERN
) -> DataFrame:
    """Bring the totals at ``root`` up to date with the workbooks and return them; ``refreshed`` marks the quarters computed by this run.

    ``root`` also lists the workbooks that have been counted.  It is written after the totals, so
    that a run that fails in between is repeated by the next.  Previous totals become a backup.
    A run without new workbooks writes nothing.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    totals, counted = f"{root.rstrip('/')}/totals", f"{root.rstrip('/')}/workbooks"
    listing = materialize(files.select("path", "length", "modified"))
    facts = materialize(workbook_facts(listing, cells, folder_pattern))
    reports = valid_facts(facts).join(listing.select("path", "modified"), "path")
    new = reports.join(read_parquet(spark, counted), ["path", "modified"], "left_anti") if path_exists(spark, counted) else reports
    with_rows = report_rows(cells).where(F.col("row_no") >= FIRST_DATA_ROW).select("path").distinct()
    touched = materialize(new.join(with_rows, "path", "left_semi").select(F.col(_QUARTER).alias("_touched")).distinct())
    if touched.limit(1).count() == 0 and path_exists(spark, totals):
        return read_parquet(spark, totals).withColumn("refreshed", F.lit(False))

    own = materialize(facts.join(F.broadcast(touched), F.col(_QUARTER).eqNullSafe(F.col("_touched")), "left_semi"))
    rows = mark_replaced(clean_reports(listing, cells, own), listing).where(F.col(REPLACED_BY).isNull()).drop(REPLACED_BY)
    result = quarter_totals(consolidate(rows, run_time)).withColumn("refreshed", F.lit(True))
    if path_exists(spark, totals):
        kept = read_parquet(spark, totals).join(F.broadcast(touched), F.col("quarter_start").eqNullSafe(F.col("_touched")), "left_anti")
        result = result.unionByName(kept.withColumn("refreshed", F.lit(False)))
    overwrite_with_backup(spark, result, totals, f"{backup_dir.rstrip('/')}/totals", run_time)
    overwrite_with_backup(spark, reports.select("path", "modified"), counted, f"{backup_dir.rstrip('/')}/workbooks", run_time)
    return read_parquet(spark, totals)
