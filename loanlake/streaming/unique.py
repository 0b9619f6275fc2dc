"""Landing the directory topic without repeated deliveries.

A message is a repeat if one with equal bytes has landed whose broker time is at most an hour
away.  The landed table is partitioned by hour of broker time, so a micro-batch compares itself
only with the hours around its own messages and older values are forgotten.  Unlike a
watermark, this drops no message for being late: every value lands at least once.

A micro-batch that runs again after a failure replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.functions.payloads import message_columns, parse_message
from loanlake.operators.storage import path_exists
from loanlake.sources.messages import TopicSource, read_topic_stream

HOUR_MICROS = 3_600_000_000


def _first_copies(envelopes: DataFrame) -> DataFrame:
    """(value, timestamp): the earliest message of each value; a NULL value is no copy of another."""
    filled = envelopes.where("value is not null").groupBy("value").agg(F.min("timestamp").alias("timestamp"))
    return filled.unionByName(envelopes.where("value is null").select("value", "timestamp"))


def _landed(spark: SparkSession, sink: str, hours: list[int], before: int) -> DataFrame | None:
    """(digest, landed_at) of earlier micro-batches in the given hours."""
    paths = [path for hour in hours if path_exists(spark, path := f"{sink}/hour={hour}")]
    if not paths:
        return None
    return spark.read.option("basePath", sink).parquet(*paths).where(F.col("batch") < before).select("digest", F.col("kafka_time").alias("landed_at"))


def _land(spark: SparkSession, sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _first_copies(batch).select(
            *message_columns(parse_message("value")), F.col("timestamp").alias("kafka_time"), F.sha2("value", 256).alias("digest"),
            F.floor(F.unix_micros("timestamp") / HOUR_MICROS).alias("hour"), F.lit(batch_id).cast("long").alias("batch"),
        )
        own = {hour for hour, in batch.select(F.floor(F.unix_micros("timestamp") / HOUR_MICROS)).distinct().collect()}
        landed = _landed(spark, sink, sorted({hour + step for hour in own for step in (-1, 0, 1)}), batch_id)
        if landed is not None:
            near = F.abs(F.unix_micros(rows["kafka_time"]) - F.unix_micros(landed["landed_at"])) <= HOUR_MICROS
            rows = rows.join(landed, (rows["digest"] == landed["digest"]) & near, "left_anti")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(sink)

    return write


def start_unique_ingest(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Start landing the topic into the table at ``sink``, one row for a message and its repeats."""
    w = read_topic_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.foreachBatch(_land(spark, sink.rstrip("/"))).start()


def read_unique(spark: SparkSession, sink: str) -> DataFrame:
    """The landed rows, with the columns of the plain landed directory."""
    return spark.read.parquet(sink).drop("kafka_time", "digest", "hour", "batch")
