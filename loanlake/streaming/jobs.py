"""Streaming jobs run over a table folder, each in a fresh work folder.

The directory topic of a table folder is its ``directory_messages`` table, read as a
file transport from the earliest message.  Each job runs to the end of the available
input (``availableNow``) and returns what it published; the continuous versions are
the ``start_*`` functions of the streaming modules with a processing-time trigger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.storage import _fs, _jvm_path, publish_verified, work_folder
from loanlake.sources.directory import directory_rows
from loanlake.sources.messages import TopicSource
from loanlake.sources.tables import read_parquet, read_table, table_path
from loanlake.sources.xlsx import decoded_cells, first_sheets, read_workbook_cells
from loanlake.streaming.enrich import read_enriched, start_stream_enrichment
from loanlake.streaming.ingest import start_directory_ingest, start_quarantine
from loanlake.streaming.publish import publish_directory
from loanlake.streaming.sessions import start_bursts, start_silences
from loanlake.streaming.state import read_current, start_latest_directory, start_message_rate
from loanlake.streaming.unique import read_unique, start_unique_ingest

MESSAGES = "directory_messages"
# Send time of the registered publishing run, epoch seconds (2024-11-19 22:00:00 UTC).
PUBLISH_SEND_TIME = 1732053600.0
TOPIC = "school_directory"


def table_topic(spark: SparkSession, folder: str, name: str = MESSAGES, max_per_trigger: int | None = None) -> TopicSource:
    """A file-transport source over table ``name`` of a table folder (file or folder of parts)."""
    path = table_path(folder, name)
    if _fs(spark, path).isDirectory(_jvm_path(spark, path)):
        return TopicSource(folder=path, max_per_trigger=max_per_trigger)
    return TopicSource(folder=folder, file_glob=path.rsplit("/", 1)[1], max_per_trigger=max_per_trigger)


def ingest_directory_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every directory message as a typed row; returns the landed table."""
    work = work_folder(spark, "ingest_directory_stream")
    query = start_directory_ingest(
        spark, table_topic(spark, folder), f"{work}/dataframes", f"{work}/checkpoint", trigger=None
    )
    query.awaitTermination()
    return read_parquet(spark, f"{work}/dataframes")


def quarantine_bad_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land good messages and quarantine unparseable ones; returns the quarantine table."""
    work = work_folder(spark, "quarantine_bad_messages")
    source = table_topic(spark, folder)
    landing = start_directory_ingest(
        spark, source, f"{work}/dataframes", f"{work}/checkpoint", trigger=None, only_good=True
    )
    quarantine = start_quarantine(spark, source, f"{work}/quarantine", f"{work}/quarantine_checkpoint", trigger=None)
    landing.awaitTermination()
    quarantine.awaitTermination()
    return read_parquet(spark, f"{work}/quarantine")


def directory_message_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and malformed messages per minute of broker time, as a streaming aggregate."""
    work = work_folder(spark, "directory_message_rate")
    query = start_message_rate(spark, table_topic(spark, folder), f"{work}/rates", f"{work}/checkpoint", trigger=None)
    query.awaitTermination()
    return read_current(spark, f"{work}/rates")


def stream_latest_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current directory row per school after the whole stream."""
    work = work_folder(spark, "stream_latest_directory")
    query = start_latest_directory(
        spark, table_topic(spark, folder), f"{work}/latest", f"{work}/checkpoint", trigger=None
    )
    query.awaitTermination()
    return read_current(spark, f"{work}/latest")


def stream_enrich_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The activity table enriched with the directory as it stands after the whole stream."""
    work = work_folder(spark, "stream_enrich_activity")
    start_stream_enrichment(spark, table_topic(spark, folder), f"{work}/addresses", f"{work}/checkpoint", trigger=None).awaitTermination()
    return read_enriched(read_table(spark, folder, "loan_activity"), f"{work}/addresses")


def ingest_directory_without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every directory message once, however often it was delivered; returns the landed table."""
    work = work_folder(spark, "ingest_directory_without_repeats")
    start_unique_ingest(spark, table_topic(spark, folder), f"{work}/dataframes", f"{work}/checkpoint", trigger=None).awaitTermination()
    return read_unique(spark, f"{work}/dataframes")


def directory_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schools sent several times within minutes, after the whole stream."""
    work = work_folder(spark, "directory_bursts")
    start_bursts(spark, table_topic(spark, folder), f"{work}/bursts", f"{work}/checkpoint", trigger=None).awaitTermination()
    return read_current(spark, f"{work}/bursts")


def silent_schools_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schools not sent for over a week, and when they returned, after the whole stream."""
    work = work_folder(spark, "silent_schools")
    start_silences(spark, table_topic(spark, folder), f"{work}/silences", f"{work}/checkpoint", trigger=None).awaitTermination()
    return read_current(spark, f"{work}/silences")


def convert_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directory workbooks as a text table, published (staged and verified) as Parquet."""
    work = work_folder(spark, "convert_directory")
    rows = directory_rows(read_table(spark, folder, "directory_cells"))
    publish_verified(spark, rows, f"{work}/directory", f"{work}/backup", _dt.datetime.now(_dt.timezone.utc))
    return read_parquet(spark, f"{work}/directory")


def run_publish_directory(
    spark: SparkSession,
    workbook_root: str,
    topic: str,
    transport_folder: str | None = None,
    bootstrap_servers: str | None = None,
    send_time: float | None = None,
) -> DataFrame:
    """Entry point: send every row of the directory workbooks under ``workbook_root`` to ``topic``.

    The first sheet of each workbook is read (header in row 1); messages go to Kafka
    or to a file transport in batches of at most 100.  Returns the messages sent.
    """
    cells = first_sheets(decoded_cells(read_workbook_cells(spark, workbook_root)))
    return publish_directory(
        directory_rows(cells), topic, transport_folder=transport_folder,
        bootstrap_servers=bootstrap_servers, send_time=send_time,
    )


def run_convert_directory(spark: SparkSession, workbook_root: str, output: str, backup_dir: str) -> DataFrame:
    """Entry point: the directory workbooks' first sheets as a text table, replacing ``output``."""
    rows = directory_rows(first_sheets(decoded_cells(read_workbook_cells(spark, workbook_root))))
    publish_verified(spark, rows, output, backup_dir, _dt.datetime.now(_dt.timezone.utc))
    return read_parquet(spark, output)


def publish_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every directory workbook row to a file-transport topic; returns key and value as sent."""
    work = work_folder(spark, "publish_directory")
    rows = directory_rows(read_table(spark, folder, "directory_cells"))
    publish_directory(rows, TOPIC, transport_folder=f"{work}/topic", send_time=PUBLISH_SEND_TIME)
    return read_parquet(spark, f"{work}/topic").select("key", "value")
