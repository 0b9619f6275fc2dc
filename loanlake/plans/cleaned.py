"""Publishing the activity table from a folder of workbooks that an earlier run has cleaned."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.numbers import parse_count
from loanlake.functions.text import strip_key_suffix
from loanlake.layouts import ID_HEADER, amount_columns, measure_columns
from loanlake.operators.storage import publish_verified, store_skipped, work_folder, written
from loanlake.plans.reports import DEFAULT_RUN_TIME, LOAD_STAMP_FORMAT, PUBLISHED_NAMES
from loanlake.sources.tables import read_parquet, read_table
from loanlake.sources.workbooks import header_names
from loanlake.sources.xlsx import decode_files, decoded_cells, first_sheets

CLEANED_FILES = r"^cleaned/[^/]*\.(xls|xlsx)$"


def published_name(header: str) -> str:
    """Column of the activity table for a workbook's header."""
    return PUBLISHED_NAMES.get(header) or re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def cleaned_rows(files: DataFrame, run_time: _dt.datetime, pattern: str = CLEANED_FILES) -> tuple[DataFrame, DataFrame]:
    """(activity rows, skipped files with the reason) of cleaned workbooks (path, content).

    Columns align by header name; those that a workbook lacks are NULL and further ones are
    kept.  Rows equal in all columns count once across workbooks.
    """
    decoded = written(decode_files(files.where(F.col("path").rlike(pattern))), "decoded_workbooks")
    cells = first_sheets(decoded_cells(decoded))
    headers = cells.where((F.col("row_no") == 1) & F.array_contains("cells", ID_HEADER)).select("path", F.col("cells").alias("header"))
    known = {**{v: k for k, v in PUBLISHED_NAMES.items()}, **{m: m for m in measure_columns()}, "quarter_start": "Quarter_Start", "quarter_end": "Quarter_End"}
    further = {published_name(h): h for h in header_names(headers, "header") if h not in known.values()}
    amounts, measures = set(amount_columns()), set(measure_columns())

    def column(name: str, header: str):
        at = F.array_position("header", F.lit(header)).cast("int")
        cell = F.when(at > 0, F.try_element_at("cells", at))
        if name in measures:
            return (cell.try_cast("double") if name in amounts else parse_count(cell)).alias(name)
        text = F.regexp_replace(cell, r"^(-?[0-9]+)\.0+$", "$1")  # a whole number reads as its digits
        return (strip_key_suffix(text) if name == "ope_id" else text).alias(name)

    body = cells.where(F.col("row_no") > 1).join(headers, "path")
    rows = body.select(*[column(n, h) for n, h in {**known, **further}.items()])
    rows = rows.withColumn("load_stamp", F.lit(run_time.strftime(LOAD_STAMP_FORMAT))).distinct()
    failed = decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    read = decoded.where(F.col("error").isNull()).select("path").distinct()
    no_id = read.join(headers, "path", "left_anti").select("path", F.lit(f"no header {ID_HEADER}").alias("reason"))
    return rows, failed.union(no_id)


def run_consolidate_cleaned(
    spark: SparkSession, files: DataFrame, target: str, backup_dir: str, run_time: _dt.datetime | None = None, pattern: str = CLEANED_FILES
) -> DataFrame:
    """Replace the table at ``target`` by the rows of all cleaned workbooks; returns the skipped files.

    The new table is written and verified first, and the previous one becomes a backup.  A
    folder without a row to load leaves the table alone.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    rows, skipped = cleaned_rows(files, run_time, pattern)
    if rows.limit(1).count():
        publish_verified(spark, rows, target, backup_dir, run_time)
    return skipped


def consolidate_cleaned_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the activity table from the cleaned workbooks of a table folder and returns it."""
    work = work_folder(spark, "consolidate_cleaned")
    files = read_table(spark, folder, "cleaned_workbooks")
    store_skipped(run_consolidate_cleaned(spark, files, f"{work}/dfparquet", f"{work}/backup", DEFAULT_RUN_TIME), f"{work}/skipped")
    return read_parquet(spark, f"{work}/dfparquet")
