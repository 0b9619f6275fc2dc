"""Single pipeline steps run on their own over a table folder.

The jobs chain these steps; running one alone shows what it does to the real tables:
the workbook scans and header handling, the scalar conversions of keys, periods,
times and payloads, the projections and casts of the enrichment, and the unions.
Each function takes ``(spark, table folder)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.payloads import decode_payload
from loanlake.functions.text import strip_key_suffix
from loanlake.functions.times import epoch_to_timestamp, text_to_epoch, timestamp_to_epoch
from loanlake.layouts import ENRICH_COLUMNS, PERIOD_ROWS, amount_columns, header_mapping
from loanlake.operators.enrich import enrich
from loanlake.operators.storage import overwrite_with_backup, work_folder
from loanlake.operators.transforms import cast_amounts, infer_types, rename_columns, union_by_name
from loanlake.plans.reports import DEFAULT_RUN_TIME, consolidate_activity
from loanlake.sources.directory import directory_rows
from loanlake.sources.messages import TopicSource
from loanlake.sources.tables import read_parquet, read_table
from loanlake.sources.workbooks import (
    accepted_workbooks,
    clean_reports,
    clean_text,
    report_rows,
    sheet_text,
)
from loanlake.streaming.ingest import start_directory_ingest
from loanlake.streaming.jobs import table_topic
from loanlake.streaming.publish import directory_messages

# Send time used when a step encodes directory messages (2024-11-19 22:00:00 UTC).
SEND_TIME = 1732053600.0


def _report_inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "report_files"), read_table(spark, folder, "report_cells")


# --- workbook scans and header handling ---------------------------------------------------


def report_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every valid report under the sheet's own header (repeats numbered), as text."""
    return sheet_text(*_report_inputs(spark, folder))


def directory_sheet_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Directory workbook rows with column types inferred in one pass; codes and ZIPs stay text."""
    rows = directory_rows(read_table(spark, folder, "directory_cells"))
    return infer_types(rows, keep_text=("SchoolCode", "ZipCode", "PostalCode"))


def report_preamble_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preamble rows 2-6 of the report sheet of every accepted workbook."""
    files, cells = _report_inputs(spark, folder)
    accepted = accepted_workbooks(files).select("path")
    rows = report_rows(cells).where(F.col("row_no").between(PERIOD_ROWS[0], PERIOD_ROWS[1]))
    return rows.join(accepted, "path", "left_semi").select("path", "row_no", "cells")


def preamble_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted workbook: the non-NULL preamble cells, in row then cell order, joined by spaces."""
    rows = report_preamble_rows(spark, folder)
    grouped = rows.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("row_no", "cells"))).alias("r"))
    return grouped.select("path", F.array_join(F.flatten(F.transform("r", lambda x: x["cells"])), " ").alias("text"))


def renamed_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with repeated measure headers renamed to ffel_<program>_<measure>."""
    return rename_columns(report_sheet_rows(spark, folder), header_mapping())


def amounts_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed report rows with the eight amount columns as doubles (bad text becomes NULL)."""
    return cast_amounts(renamed_report_rows(spark, folder), amount_columns())


def rows_with_period(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned report rows with their workbook's period attached."""
    return clean_text(*_report_inputs(spark, folder)).select("path", "OPE ID", "Quarter_Start", "Quarter_End")


def rows_with_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cleaned rows with one load stamp for the whole run."""
    stamp = DEFAULT_RUN_TIME.strftime("%Y-%m-%d %H:%M:%S")
    return clean_reports(*_report_inputs(spark, folder)).withColumn("Timestamp", F.lit(stamp))


def distinct_rows_per_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows of each workbook with whole-row repeats removed, before typing."""
    return clean_text(*_report_inputs(spark, folder)).distinct()


def distinct_rows_across_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Published activity rows from all workbooks, repeats across workbooks removed."""
    return consolidate_activity(*_report_inputs(spark, folder), DEFAULT_RUN_TIME)


def stripped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each report row's identifier with its two-character campus suffix removed."""
    rows = clean_text(*_report_inputs(spark, folder))
    return rows.select("path", F.col("OPE ID"), strip_key_suffix("OPE ID").alias("school_code"))


def rounded_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed report amounts rounded to cents."""
    rows = clean_reports(*_report_inputs(spark, folder))
    return rows.select("path", "OPE ID", *[F.round(c, 2).alias(c) for c in amount_columns()])


# --- tables, projections and joins -------------------------------------------------------


def activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """The published activity table as stored."""
    return read_table(spark, folder, "loan_activity")


def landed_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The landed directory, tolerating files that vanish while it is read."""
    return read_table(spark, folder, "school_directory", ignore_missing=True)


def replace_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create, then replace, a Parquet copy of the activity table; returns the final version."""
    work = work_folder(spark, "replace_activity_table")
    activity = read_table(spark, folder, "loan_activity")
    first = _dt.datetime(2024, 11, 19, 22, 0, 0, tzinfo=_dt.timezone.utc)
    overwrite_with_backup(spark, activity, f"{work}/dfparquet", f"{work}/backup", first)
    overwrite_with_backup(spark, activity, f"{work}/dfparquet", f"{work}/backup", first + _dt.timedelta(days=1))
    return read_parquet(spark, f"{work}/dfparquet")


def directory_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The four directory columns the enrichment adds."""
    return read_table(spark, folder, "school_directory").select(*ENRICH_COLUMNS)


def join_keys_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Activity codes and directory codes as text, as the join compares them."""
    activity = read_table(spark, folder, "loan_activity").select(F.col("ope_id").cast("string").alias("code"))
    directory = read_table(spark, folder, "school_directory").select(F.col("SchoolCode").cast("string").alias("code"))
    return activity.withColumn("side", F.lit("activity")).unionByName(directory.withColumn("side", F.lit("directory")))


def enrichment_join(spark: SparkSession, folder: str) -> DataFrame:
    """The left join of activity to every directory row of its code (no table writes)."""
    return enrich(read_table(spark, folder, "loan_activity"), read_table(spark, folder, "school_directory"))


def directory_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The landed directory and the directory workbook rows in one table, aligned by column name."""
    landed = read_table(spark, folder, "school_directory")
    workbook = directory_rows(read_table(spark, folder, "directory_cells"))
    return union_by_name([landed, workbook])


# --- scalar conversions ------------------------------------------------------------------


def load_stamp_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct load stamp of the activity table as whole epoch seconds (UTC)."""
    stamps = read_table(spark, folder, "loan_activity").select("load_stamp").distinct()
    return stamps.select("load_stamp", text_to_epoch("load_stamp").alias("Timestamp_unix"))


def formatted_times(spark: SparkSession, folder: str) -> DataFrame:
    """Directory event times as load-stamp text and as backup-name suffixes (UTC)."""
    d = read_table(spark, folder, "school_directory").select("event_time")
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("event_time").cast("timestamp_ntz"))
    return d.select(
        "event_time",
        F.date_format(utc_wall_clock, "yyyy-MM-dd HH:mm:ss").alias("stamp"),
        F.date_format(utc_wall_clock, "yyyyMMddHHmmss").alias("suffix"),
    )


def send_times(spark: SparkSession, folder: str) -> DataFrame:
    """Directory send times (epoch seconds) as timestamps truncated to microseconds."""
    d = read_table(spark, folder, "school_directory").select("timestamp")
    return d.select("timestamp", epoch_to_timestamp("timestamp").alias("event_time"))


def broker_time_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Broker append times of the topic as fractional epoch seconds."""
    m = read_table(spark, folder, "directory_messages")
    return m.select("partition", "offset", timestamp_to_epoch("timestamp").alias("epoch_seconds"))


def directory_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Directory workbook rows encoded as UTF-8 JSON message values."""
    rows = directory_rows(read_table(spark, folder, "directory_cells"))
    return directory_messages(rows, SEND_TIME).select("value")


def decoded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Message values as text, invalid UTF-8 replaced, broker envelope dropped."""
    m = read_table(spark, folder, "directory_messages")
    return m.select("partition", "offset", decode_payload("value").alias("json_string"))


# --- streams -----------------------------------------------------------------------------


def timed_trigger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest on a one-second processing-time trigger until the topic is drained, then stop."""
    work = work_folder(spark, "timed_trigger_ingest")
    source: TopicSource = table_topic(spark, folder)
    query = start_directory_ingest(spark, source, f"{work}/dataframes", f"{work}/checkpoint", trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_parquet(spark, f"{work}/dataframes")



# --- SQL statements of the steps above, over the same tables ------------------------------

_ACCEPTED = "regexp_full_match(path, '^landing/ffel/[^/]+/[^/]+\\.(xls|xlsx)$')"

REPORT_PREAMBLE_ROWS_SQL = f"""
SELECT path, row_no, cells FROM report_cells
WHERE sheet = 'Quarterly Activity' AND row_no BETWEEN 2 AND 6
  AND path IN (SELECT path FROM report_files WHERE {_ACCEPTED})
"""

PREAMBLE_TEXT_SQL = f"""
WITH r AS ({REPORT_PREAMBLE_ROWS_SQL}),
c AS (SELECT path, row_no, unnest(cells) AS cell, unnest(generate_series(1, len(cells))) AS pos FROM r)
SELECT path, COALESCE(string_agg(cell, ' ' ORDER BY row_no, pos) FILTER (WHERE cell IS NOT NULL), '') AS text
FROM (SELECT path FROM r GROUP BY path) p LEFT JOIN c USING (path) GROUP BY path
"""

LOAD_STAMP_EPOCHS_SQL = """
SELECT load_stamp, CASE WHEN regexp_full_match(load_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN CAST(epoch(try_strptime(load_stamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS Timestamp_unix
FROM (SELECT DISTINCT load_stamp FROM loan_activity)
"""

JOIN_KEYS_AS_TEXT_SQL = """
SELECT CAST(ope_id AS VARCHAR) AS code, 'activity' AS side FROM loan_activity
UNION ALL
SELECT CAST(SchoolCode AS VARCHAR) AS code, 'directory' AS side FROM school_directory
"""
