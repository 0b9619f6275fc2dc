"""Landing the directory topic as an append-only Parquet table with Structured Streaming.

The query reads envelopes from Kafka or the file transport, parses each value against
the fixed message schema and appends every micro-batch to a Parquet file sink.  The
checkpoint records committed offsets, so a restart resumes where the last committed
batch ended and the file sink's log keeps each message landed once.  A checkpoint and
its sink belong together: starting a new checkpoint on a sink that already holds data
would silently skip batches, so it is refused.

The stream is stateless: no watermark, no deduplication; late and repeated messages
land like any other.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.operators.storage import _fs, folder_names, path_exists, read_text, write_text
from loanlake.functions.payloads import payload_problem
from loanlake.sources.messages import TopicSource, bad_envelopes, parse_envelopes, read_topic_stream
from loanlake.sources.tables import read_parquet

# Default trigger interval of a continuously running ingest.
DEFAULT_TRIGGER = "10 seconds"
# How streams write their logs (offsets, commits, files read and files landed).
LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class SinkCheckpointMismatch(RuntimeError):
    """A sink that already holds data was paired with a new checkpoint."""


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stream has planned a batch with this checkpoint, even one that it didn't finish."""
    return path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")


def check_sink_pairing(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint for a file sink that already has committed output."""
    if path_exists(spark, f"{sink.rstrip('/')}/_spark_metadata") and not has_started(spark, checkpoint):
        raise SinkCheckpointMismatch(f"sink {sink} already holds data; resume it with its own checkpoint")


def _start_file(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + ".start.json"


def starting_instant(spark: SparkSession, checkpoint: str, start_at: _dt.datetime | None) -> _dt.datetime | None:
    """Start position of a file-transport stream that starts at 'latest'.

    The instant is stored beside the checkpoint when the stream first starts; once a
    checkpoint exists, its stored instant wins over ``start_at``.
    """
    marker = _start_file(checkpoint)
    if path_exists(spark, marker):
        return _dt.datetime.fromisoformat(json.loads(read_text(spark, marker))["start"])
    if has_started(spark, checkpoint) or start_at is None:
        return None
    if start_at.tzinfo is None:
        start_at = start_at.replace(tzinfo=_dt.timezone.utc)
    write_text(spark, marker, json.dumps({"start": start_at.isoformat()}))
    return start_at


def _envelope_stream(
    spark: SparkSession, source: TopicSource, checkpoint: str, start_latest_at: _dt.datetime | None
) -> DataFrame:
    envelopes = read_topic_stream(spark, source)
    if source.bootstrap_servers is None:
        start = starting_instant(spark, checkpoint, start_latest_at)
        if start is not None:
            envelopes = envelopes.where(F.col("timestamp") >= F.lit(start.astimezone(_dt.timezone.utc)))
    return envelopes


def _writer(df: DataFrame, checkpoint: str, trigger: str | None):
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)


def start_directory_ingest(
    spark: SparkSession,
    source: TopicSource,
    sink: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    keep_position: bool = False,
    start_latest_at: _dt.datetime | None = None,
    only_good: bool = False,
) -> StreamingQuery:
    """Start landing the topic into the Parquet table at ``sink``.

    ``trigger`` is a processing-time interval, or None to process what is available
    and stop.  ``keep_position`` adds the source partition and offset to each row.
    ``start_latest_at`` makes a file-transport stream start at 'latest' as of that
    instant (Kafka uses ``source.starting_offsets``).  ``only_good`` leaves out messages
    that can't be parsed at all, for a quarantine to keep.
    """
    check_sink_pairing(spark, sink, checkpoint)
    envelopes = _envelope_stream(spark, source, checkpoint, start_latest_at)
    if only_good:
        envelopes = envelopes.where(payload_problem("value").isNull())
    rows = parse_envelopes(envelopes, keep_position=True)
    if not keep_position:
        rows = rows.drop("partition", "offset", "kafka_time")
    else:
        rows = rows.drop("kafka_time")
    return _writer(rows, checkpoint, trigger).format("parquet").option("path", sink).start()


@contextmanager
def quick_local_logs(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Let streams that start and end inside write their logs quickly if ``checkpoint`` is on a local disk.

    By default Spark starts several ``readlink`` processes for each log file there, which takes
    longer than a small micro-batch itself.  Plain renames do the same, as long as no two runs
    share a checkpoint at once.  Other file systems, and a choice made already, stay as they are.
    """
    if _fs(spark, checkpoint).getUri().getScheme() != "file" or spark.conf.get(LOG_WRITER, None):
        yield
        return
    spark.conf.set(LOG_WRITER, PLAIN_LOG_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(LOG_WRITER)


def start_parallel_ingest(
    spark: SparkSession, sources: list[TopicSource], sink: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER
) -> list[StreamingQuery]:
    """Start one stream for each part of a topic; :func:`read_parallel_landing` reads what they land.

    Small micro-batches take longer to plan and commit than to run.  Streams side by side
    share that time, while each still takes no more messages at once than its source allows.
    Each has its own place below ``sink`` and ``checkpoint``, in the order of ``sources``.
    """
    return [
        start_directory_ingest(spark, source, f"{sink}/{i}", f"{checkpoint}/{i}", trigger) for i, source in enumerate(sources)
    ]


def read_parallel_landing(spark: SparkSession, sink: str) -> DataFrame:
    """The rows that the streams of :func:`start_parallel_ingest` have landed."""
    return reduce(DataFrame.unionByName, [read_parquet(spark, f"{sink}/{i}") for i in folder_names(spark, sink, "")])


def batch_sizes_in_run_order(queries: list[StreamingQuery]) -> DataFrame:
    """:func:`batch_sizes` of streams that ran side by side, numbered from 0 in the order in which the batches started."""
    ran = [(p["timestamp"], i, p["batchId"], p["numInputRows"]) for i, q in enumerate(queries) for p in q.recentProgress if p["numInputRows"]]
    sizes = [(k, messages) for k, (*_, messages) in enumerate(sorted(ran))]
    return SparkSession.active().createDataFrame(sizes, "batch_id long, messages long")


def batch_sizes(query: StreamingQuery) -> DataFrame:
    """Messages in each micro-batch that a query has run since it started and that had any.

    Spark remembers the last ``spark.sql.streaming.numRecentProgressUpdates`` batches.
    """
    sizes = {p["batchId"]: p["numInputRows"] for p in query.recentProgress if p["numInputRows"]}
    return SparkSession.active().createDataFrame(sorted(sizes.items()), "batch_id long, messages long")


def run_directory_ingest(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str) -> None:
    """Entry point: land the topic every 10 seconds until the query is stopped."""
    query = start_directory_ingest(spark, source, sink, checkpoint, trigger=DEFAULT_TRIGGER)
    query.awaitTermination()


def start_quarantine(
    spark: SparkSession, source: TopicSource, quarantine: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start landing messages that cannot be parsed at all, with raw text and position."""
    check_sink_pairing(spark, quarantine, checkpoint)
    bad = bad_envelopes(read_topic_stream(spark, source))
    return _writer(bad, checkpoint, trigger).format("parquet").option("path", quarantine).start()
