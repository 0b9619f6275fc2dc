"""Keeping the activity table current as report workbooks arrive.

Each micro-batch decodes the workbooks that are new, once, and lands the rows that the table
doesn't hold yet.  Rows are told apart by a 128-bit hash of their values, so the table is
read for two narrow columns only, and a workbook delivered again under another name adds
nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.layouts import ACTIVITY_COLUMNS, RAW_FOLDER_PATTERN
from loanlake.operators.storage import materialize, path_exists, store_skipped, work_folder, written
from loanlake.plans.cleaned import published_name
from loanlake.plans.reports import DEFAULT_RUN_TIME, load_stamp, published_form
from loanlake.sources.messages import TopicSource
from loanlake.sources.workbooks import accepted_workbooks, clean_reports, workbook_facts
from loanlake.sources.xlsx import decode_failures, decode_files, decoded_cells, relative_path
from loanlake.streaming.jobs import table_topic
from loanlake.streaming.landing import land_batch, landed_batches, read_landed, start_landing

_KEY = ["_h1", "_h2"]


def arriving_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Files that appear under ``root``, as a stream of (path relative to it, content)."""
    files = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(relative_path(root).alias("path"), "content")


def activity_rows(files: DataFrame, pattern: str = RAW_FOLDER_PATTERN) -> tuple[DataFrame, DataFrame]:
    """(published rows without a load stamp, skipped files with the cause) of raw workbooks (path, content)."""
    nothing = F.lit(None).cast("long").alias("length"), F.lit(None).cast("timestamp").alias("modified")
    accepted = accepted_workbooks(files.select("path", *nothing), pattern).select("path", "length", "modified")
    decoded = written(decode_files(files.join(accepted, "path", "left_semi")), "decoded_workbooks")
    listing, cells = materialize(accepted), decoded_cells(decoded)
    facts = materialize(workbook_facts(listing, cells, pattern))
    form = published_form(clean_reports(listing, cells, facts))
    whole = lambda c: F.regexp_replace(c, r"^(-?[0-9]+)\.0+$", "$1")  # a whole number reads as its digits
    text = {f.name for f in form.schema.fields if f.dataType.simpleString() == "string"}
    rows = form.select(*[(whole(F.col(f"`{c}`")) if c in text else F.col(c)).alias(published_name(c)) for c in form.columns])
    skipped = facts.where(F.col("cause").isNotNull()).join(decode_failures(decoded), "path", "left")
    return rows.distinct(), skipped.select("path", F.coalesce("error", "cause").alias("cause"))


def _with_key(rows: DataFrame) -> DataFrame:
    # As JSON, in order of name and without NULLs: a column that only later workbooks have changes no earlier key.
    values = F.to_json(F.struct(*[F.col(c) for c in sorted(rows.columns)]), {"ignoreNullFields": "true"})
    return rows.withColumn("_h1", F.xxhash64(values)).withColumn("_h2", F.xxhash64(F.lit(1), values))


def start_report_stream(
    files: DataFrame,
    root: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    run_time: _dt.datetime | None = None,
    pattern: str = RAW_FOLDER_PATTERN,
) -> StreamingQuery:
    """Start publishing the rows of arriving workbooks (a stream of path and content) under ``root``.

    Rows equal in all columns but the load stamp are kept once, with the stamp of the first
    to arrive: ``run_time``, or the time of its batch.  :func:`read_activity` and
    :func:`read_skipped` give the tables; both may be compacted.
    """
    root = root.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        rows, skipped = activity_rows(batch, pattern)
        rows = materialize(_with_key(rows))
        new = rows
        if path_exists(batch.sparkSession, f"{root}/activity/arrived"):
            # Equal rows have one quarter, and files hold their rows in its order: other quarters are skipped when reading.
            quarters = [quarter for quarter, in rows.select("quarter_start").distinct().collect()]
            near = F.col("quarter_start").isin([q for q in quarters if q is not None]) | F.col("quarter_start").isNull()
            landed = landed_batches(batch.sparkSession, f"{root}/activity").where((F.col("batch") < batch_id) & near)
            new = rows.join(landed.select(*_KEY), _KEY, "left_anti")
        stamp = load_stamp(run_time or _dt.datetime.now(_dt.timezone.utc))
        land_batch(skipped, batch_id, f"{root}/skipped")
        new = new.withColumn("load_stamp", F.lit(stamp)).sortWithinPartitions("quarter_start")
        land_batch(new, batch_id, f"{root}/activity")

    return start_landing(files, land, root, checkpoint, trigger)


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """The activity table: the usual columns, those that only some workbooks have before the load stamp."""
    rows = read_landed(spark, f"{root.rstrip('/')}/activity").drop(*_KEY)
    *usual, stamp = ACTIVITY_COLUMNS
    return rows.select(*usual, *sorted(set(rows.columns) - set(ACTIVITY_COLUMNS)), stamp)


def read_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks that could not be loaded, with the cause."""
    return read_landed(spark, f"{root.rstrip('/')}/skipped")


def stream_report_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams a table folder's raw workbooks into a fresh activity table and returns it."""
    work = work_folder(spark, "stream_report_workbooks")
    source: TopicSource = table_topic(spark, folder, "raw_workbooks")
    reader = spark.readStream.schema("path string, content binary")
    files = (reader.option("pathGlobFilter", source.file_glob) if source.file_glob else reader).parquet(source.folder)
    start_report_stream(files, f"{work}/table", f"{work}/checkpoint", None, DEFAULT_RUN_TIME, r"^raw/").awaitTermination()
    store_skipped(read_skipped(spark, f"{work}/table"), f"{work}/skipped")
    return read_activity(spark, f"{work}/table")
