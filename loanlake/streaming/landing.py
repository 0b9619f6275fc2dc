"""A landing table whose files can be merged while its stream goes on.

The table has two parts, both plain partitioned Parquet tables.  Each micro-batch is a
partition ``batch`` of ``<root>/arrived``, and one that runs again overwrites its own.
Merging copies what has arrived since the last time into one partition ``upto`` of
``<root>/merged``, named for the last batch in it.  Readers take the merged rows and the
batches after them, so they see either the small files or the merged ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.operators.storage import estimated_bytes, folder_names, path_exists
from loanlake.sources.messages import TopicSource, parse_envelopes, read_topic_stream
from loanlake.streaming.ingest import SinkCheckpointMismatch, has_started

TARGET_FILE_BYTES = 256 << 20
# An empty partition that gives the merged table its columns from the first batch on.
NOTHING_MERGED = -1


def _add_partition(rows: DataFrame, table: str, partition: str) -> None:
    """Add the rows to a table as one partition, in place of an earlier one with that value."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table)


def _partitions(spark: SparkSession, table: str, partition: str) -> list[int]:
    return [int(name.split("=")[1]) for name in folder_names(spark, table, f"{partition}=")]


def land_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land one micro-batch; one that has landed before changes nothing."""
    spark, columns = batch.sparkSession, f"{root}/merged/upto={NOTHING_MERGED}"
    rows = batch.withColumn("batch", F.lit(batch_id).cast("long"))
    if not path_exists(spark, f"{columns}/_SUCCESS"):
        rows.limit(0).write.mode("overwrite").parquet(columns)
    _add_partition(rows, f"{root}/arrived", "batch")


def _arrived_since(spark: SparkSession, root: str, last: int) -> DataFrame | None:
    if max(_partitions(spark, f"{root}/arrived", "batch"), default=NOTHING_MERGED) <= last:
        return None
    rows = spark.read.option("mergeSchema", "true").parquet(f"{root}/arrived")
    return rows.withColumn("batch", F.col("batch").cast("long")).where(F.col("batch") > last)


def landed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows, each with the ``batch`` that brought it."""
    upto = _partitions(spark, f"{root}/merged", "upto")
    if not upto:
        raise FileNotFoundError(f"nothing has landed under {root}")
    merged = spark.read.option("mergeSchema", "true").parquet(f"{root}/merged").where(F.col("upto") <= max(upto)).drop("upto")
    later = _arrived_since(spark, root, max(upto))
    return merged if later is None else merged.unionByName(later, allowMissingColumns=True)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows."""
    return landed_batches(spark, root).drop("batch")


def compact(spark: SparkSession, root: str) -> int:
    """Merge the batches that arrived since the last time into few files; returns their number."""
    last = max(_partitions(spark, f"{root}/merged", "upto"), default=NOTHING_MERGED)
    new = [batch for batch in _partitions(spark, f"{root}/arrived", "batch") if batch > last]
    if not new:
        return 0
    rows = _arrived_since(spark, root, last).where(F.col("batch") <= max(new))
    files = max(1, -(-estimated_bytes(rows) // TARGET_FILE_BYTES))
    _add_partition(rows.repartition(files).withColumn("upto", F.lit(max(new))), f"{root}/merged", "upto")
    return len(new)


def start_landing(
    rows: DataFrame, land: Callable[[DataFrame, int], None], root: str, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Start a stream whose batches ``land`` puts under ``root``; the two belong to one checkpoint."""
    spark = rows.sparkSession
    if path_exists(spark, root) and not has_started(spark, checkpoint):
        raise SinkCheckpointMismatch(f"{root} already holds data; resume it with its own checkpoint")
    w = rows.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.foreachBatch(land).start()


def start_compactable_ingest(
    spark: SparkSession, source: TopicSource, root: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Land directory messages as typed rows with their partition and offset, in a table that :func:`compact` may merge."""
    root = root.rstrip("/")
    rows = parse_envelopes(read_topic_stream(spark, source)).drop("kafka_time")
    return start_landing(rows, lambda batch, batch_id: land_batch(batch, batch_id, root), root, checkpoint, trigger)
