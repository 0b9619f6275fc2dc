"""Directory messages of a school grouped by time: bursts of messages, and silences between them.

Both are session windows over the broker's time.  Sessions merge when a late message closes
the gap between them, so the order in which messages are read doesn't matter.  The state
holds a few figures per session, never its messages, and is published whole after each micro-batch
(read it with :func:`loanlake.streaming.state.read_current`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.functions.payloads import parse_message
from loanlake.sources.messages import TopicSource, read_topic_stream
from loanlake.streaming.state import publish_versions

# Messages of a burst follow each other in less than this time.
BURST_MICROS = 10 * 60 * 1_000_000
# A school is silent once this time has passed without a message.
SILENCE_DAYS = 7


def _sessions(envelopes: DataFrame, gap: str) -> DataFrame:
    """Per SchoolCode (NULL for messages of no school) and session: first and last broker time, messages and different values."""
    rows = envelopes.select(parse_message("value")["SchoolCode"].alias("SchoolCode"), F.col("timestamp").alias("at"), F.sha2("value", 256).alias("digest"))
    return rows.groupBy(F.session_window("at", gap), "SchoolCode").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("messages"), F.size(F.collect_set("digest")).cast("long").alias("contents")
    )


def bursts(sessions: DataFrame) -> DataFrame:
    """Sessions of at least two messages."""
    found = sessions.where("SchoolCode is not null and messages > 1")
    return found.select("SchoolCode", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), "messages", "contents")


def silences(sessions: DataFrame) -> DataFrame:
    """Each school's times without a message: ``last_seen`` before it, and when it ``resumed`` (NULL while it lasts)."""
    now = sessions.agg(F.max("last")).first()[0]
    after = F.lead("first").over(Window.partitionBy("SchoolCode").orderBy("first"))
    found = sessions.where("SchoolCode is not null").select("SchoolCode", F.col("last").alias("last_seen"), after.alias("resumed"))
    overdue = F.unix_micros("last_seen") + SILENCE_DAYS * 86_400_000_000 < F.unix_micros(F.lit(now))
    return found.where(F.col("resumed").isNotNull() | overdue)


def _start(sessions: DataFrame, result: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    write = publish_versions(sessions.sparkSession, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write(result(batch), batch_id)
        batch.unpersist()

    w = sessions.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.foreachBatch(publish).start()


def start_bursts(spark: SparkSession, source: TopicSource, root: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Keep the table of bursts: schools sent several times in quick succession."""
    return _start(_sessions(read_topic_stream(spark, source), f"{BURST_MICROS - 1} microseconds"), bursts, root, checkpoint, trigger)


def start_silences(spark: SparkSession, source: TopicSource, root: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Keep the table of silences: schools not sent for over a week, and when they returned."""
    return _start(_sessions(read_topic_stream(spark, source), f"{SILENCE_DAYS} days"), silences, root, checkpoint, trigger)
