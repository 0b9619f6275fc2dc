"""The award-year summary: the report workbooks' second sheet, as a table that joins to the activity."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.text import strip_key_suffix
from loanlake.layouts import ID_HEADER, LANDING_FOLDER_PATTERN
from loanlake.operators.storage import materialize, store_skipped, work_folder
from loanlake.plans.reports import CELLS, DEFAULT_RUN_TIME, FILES, load_stamp
from loanlake.sources.tables import read_table
from loanlake.sources.workbooks import CAUSE_MISSING_ID, CAUSE_MISSING_SHEET, CAUSE_UNREADABLE, accepted_workbooks

SUMMARY_SHEET = "Award Year Summary"
# Header cell of each column; the first one counts where a header repeats.
SUMMARY_COLUMNS = {"ope_id": ID_HEADER, "school_name": "School", "award_year": "Award Year", "total_recipients": "Total Recipients"}


def summary_facts(files: DataFrame, cells: DataFrame, folder_pattern: str = LANDING_FOLDER_PATTERN) -> DataFrame:
    """Per accepted workbook: its summary's header, its last row that isn't blank, and why it can't be loaded (NULL if it can)."""
    is_summary = F.col("sheet") == SUMMARY_SHEET
    filled = F.exists("cells", lambda c: F.coalesce(c != "", F.lit(False)))
    found = cells.groupBy("path").agg(
        F.max(is_summary).alias("has_sheet"),
        F.first(F.when(is_summary & (F.col("row_no") == 1), F.col("cells")), ignorenulls=True).alias("header"),
        F.max(F.when(is_summary & filled, F.col("row_no"))).alias("last_row"),
    )
    has_id = F.coalesce(F.array_contains("header", ID_HEADER), F.lit(False))
    cause = F.when(F.col("has_sheet").isNull(), CAUSE_UNREADABLE).when(~F.col("has_sheet"), CAUSE_MISSING_SHEET).when(~has_id, CAUSE_MISSING_ID)
    return accepted_workbooks(files, folder_pattern).select("path").join(found, "path", "left").select("path", "header", "last_row", cause.alias("cause"))


def award_year_summaries(facts: DataFrame, cells: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """The summary rows of all workbooks that load, each distinct row once.

    ``ope_id`` lacks the campus suffix, as in the activity table.  A total that isn't a whole
    number is NULL.  Blank rows between others are rows; those at the end are not.
    """
    positions = [F.array_position("header", F.lit(h)).cast("int").alias(f"_{c}") for c, h in SUMMARY_COLUMNS.items()]
    sheets = facts.where("cause is null").select("path", "last_row", *positions)
    rows = cells.where((F.col("sheet") == SUMMARY_SHEET) & (F.col("row_no") > 1)).join(sheets, "path").where("row_no <= last_row")
    text = {c: F.when(F.col(f"_{c}") > 0, F.try_element_at("cells", F.col(f"_{c}"))) for c in SUMMARY_COLUMNS}
    total = F.trim(text["total_recipients"])
    number = F.when(total.rlike(r"^[+-]?[0-9]+(\.0)?$"), F.split_part(total, F.lit("."), F.lit(1)).try_cast("bigint"))
    columns = text | {"ope_id": strip_key_suffix(text["ope_id"]), "total_recipients": number}
    return rows.select(*[c.alias(name) for name, c in columns.items()], F.lit(load_stamp(run_time)).alias("load_stamp")).distinct()


def load_award_year_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the summaries of a table folder's workbooks; skipped workbooks are stored in a fresh work folder."""
    files, cells = read_table(spark, folder, FILES), read_table(spark, folder, CELLS)
    facts = materialize(summary_facts(files, cells))
    store_skipped(facts.where("cause is not null").select("path", "cause"), f"{work_folder(spark, 'award_year_summaries')}/skipped")
    return award_year_summaries(facts, cells, DEFAULT_RUN_TIME)


LOAD_AWARD_YEAR_SUMMARIES_SQL = """
WITH s AS (SELECT path, row_no, cells FROM report_cells WHERE sheet = 'Award Year Summary'
             AND regexp_full_match(path, 'landing/ffel/[^/]+/[^/]*[.](xls|xlsx)')),
h AS (SELECT path, cells AS header FROM s WHERE row_no = 1 AND list_contains(cells, 'OPE ID')),
e AS (SELECT path, max(row_no) AS last_row FROM s WHERE len(list_filter(cells, lambda c: c <> '')) > 0 GROUP BY path),
v AS (SELECT s.cells[list_position(header, 'OPE ID')] AS id, s.cells[list_position(header, 'School')] AS school_name,
             s.cells[list_position(header, 'Award Year')] AS award_year, trim(s.cells[list_position(header, 'Total Recipients')], ' ') AS total
      FROM s JOIN h USING (path) JOIN e USING (path) WHERE row_no > 1 AND row_no <= last_row)
SELECT DISTINCT substr(id, 1, greatest(length(id) - 2, 0)) AS ope_id, school_name, award_year,
       CASE WHEN regexp_full_match(total, '[+-]?[0-9]+([.]0)?') THEN TRY_CAST(split_part(total, '.', 1) AS BIGINT) END AS total_recipients,
       '2024-11-19 22:00:00' AS load_stamp
FROM v
"""
