"""Stateful directory streams: the current row per school and message rates per minute.

Both keep their state in Spark's state store (restart-safe through the checkpoint)
and publish the complete current result after every micro-batch as a new version
folder ``<root>/batch=<id>``.  A version is written to a staging folder and moved in
only when its name is still free, so a replayed batch never replaces or half-writes a
published version; :func:`read_current` reads the newest one.  A running query keeps the
last few versions it has published and deletes older ones of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.functions.times import utc_minute_start
from loanlake.operators.storage import OwnFolders, folder_names, move_in, path_exists
from loanlake.sources.messages import TopicSource, classify_envelopes, parse_envelopes, read_topic_stream

_VERSION_PREFIX = "batch="
# Replaced versions that stay for readers still using them.
KEEP_VERSIONS = 5


def _version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{batch_id:012d}"


def has_version(spark: SparkSession, root: str) -> bool:
    """Whether anything has been published under ``root``."""
    return bool(folder_names(spark, root, _VERSION_PREFIX))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version under ``root``."""
    names = folder_names(spark, root, _VERSION_PREFIX)
    if not names:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{names[-1]}")


def publish_versions(spark: SparkSession, root: str):
    """A ``foreachBatch`` function that publishes each batch as a new version under ``root``."""
    own, last = OwnFolders(spark, KEEP_VERSIONS), []

    def write(batch: DataFrame, batch_id: int) -> None:
        final = _version_path(root, batch_id)
        if path_exists(spark, final):
            return
        staging = f"{root.rstrip('/')}/_staging/{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(staging)
        move_in(spark, staging, final)
        own.replace(last, [final])
        last[:] = [final]

    return write


def latest_directory_state(envelopes: DataFrame) -> DataFrame:
    """Streaming aggregate: per SchoolCode, the message with the greatest broker time.

    Ties go to the greater partition, then offset; the send time does not decide.
    """
    parsed = parse_envelopes(envelopes).where(F.col("SchoolCode").isNotNull())
    others = [c for c in parsed.columns if c not in ("SchoolCode", "kafka_time", "partition", "offset")]
    best = F.max(F.struct("kafka_time", "partition", "offset", *others)).alias("_b")
    agg = parsed.groupBy("SchoolCode").agg(best)
    return agg.select(
        "SchoolCode",
        *[F.col("_b." + c).alias(c) for c in others],
        F.col("_b.partition").alias("partition"),
        F.col("_b.offset").alias("offset"),
        F.col("_b.kafka_time").alias("kafka_time"),
    )


def start_latest_directory(
    spark: SparkSession, source: TopicSource, root: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Keep the current directory row per school, publishing the table after each micro-batch."""
    state = latest_directory_state(read_topic_stream(spark, source))
    w = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.foreachBatch(publish_versions(spark, root)).start()


def message_rate(envelopes: DataFrame) -> DataFrame:
    """Streaming aggregate: messages and malformed messages per one-minute window of broker time.

    No watermark: a late message is counted in its own window whenever it arrives.
    """
    classified = classify_envelopes(envelopes)
    return classified.groupBy(utc_minute_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("problem").isNotNull(), 1)).alias("malformed"),
    )


def start_message_rate(
    spark: SparkSession, source: TopicSource, root: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Keep per-minute message counts, publishing the complete table after each micro-batch."""
    rates = message_rate(read_topic_stream(spark, source))
    w = rates.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.foreachBatch(publish_versions(spark, root)).start()

