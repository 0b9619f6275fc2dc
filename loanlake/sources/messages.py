"""The directory topic: broker envelopes, their transports and their parsing.

A message travels in the broker's record envelope (``key, value, topic, partition,
offset, timestamp, timestampType``).  Two transports carry it:

* Kafka, through Spark's ``kafka`` source and sink (the connector package
  ``org.apache.spark:spark-sql-kafka-0-10_2.13`` must be on the cluster);
* a *file transport*: a folder of Parquet files holding the same envelope, written
  in files of at most ``batch_size`` records and read as a file stream.  It needs no
  broker and keeps the exactly-once file-stream guarantees, which is how the jobs are
  tested.

Parsing turns an envelope into the landed directory row; see
:mod:`loanlake.functions.payloads` for the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.payloads import decode_payload, message_columns, parse_message, payload_problem
from loanlake.layouts import ENVELOPE_SCHEMA
from loanlake.operators.storage import folder_names

# Records per micro-batch or per transport file when a bound is asked for.
DEFAULT_BATCH_SIZE = 100


@dataclass(frozen=True)
class TopicSource:
    """Where a directory stream comes from.

    Exactly one of ``bootstrap_servers`` (Kafka) or ``folder`` (file transport) is set.
    ``file_glob`` narrows the file transport to matching file names.
    ``max_per_trigger`` bounds one micro-batch: offsets for Kafka, files for the file
    transport (whose files hold at most ``DEFAULT_BATCH_SIZE`` records when written by
    :func:`write_transport`).
    """

    topic: str = "school_directory"
    bootstrap_servers: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_per_trigger: int | None = None

    def kafka_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers or "",
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
        return opts


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a streaming DataFrame of envelopes."""
    if source.bootstrap_servers:
        return spark.readStream.format("kafka").options(**source.kafka_options()).load()
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("ignoreMissingFiles", "true")
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_per_trigger)
    return reader.parquet(source.folder)


def write_transport(envelopes: DataFrame, folder: str, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Append envelopes to a file transport in files of at most ``batch_size`` records."""
    envelopes.select(*ENVELOPE_SCHEMA.fieldNames()).write.mode("append").option(
        "maxRecordsPerFile", batch_size
    ).parquet(folder)


def write_transport_parts(envelopes: DataFrame, folder: str, parts: int, batch_size: int = DEFAULT_BATCH_SIZE) -> list[str]:
    """Deal envelopes out to ``parts`` file transports below ``folder``, by their position; returns the folders with messages.

    A stream can then read each part, as consumers of one group share a topic.
    """
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(parts))
    dealt = envelopes.select(*ENVELOPE_SCHEMA.fieldNames(), part.alias("part")).repartition("part")
    dealt.write.mode("append").option("maxRecordsPerFile", batch_size).partitionBy("part").parquet(folder)
    return [f"{folder}/{name}" for name in folder_names(envelopes.sparkSession, folder, "part=")]


def write_kafka(envelopes: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``key``/``value`` rows to a Kafka topic."""
    envelopes.select("key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).option("topic", topic).save()


def parse_envelopes(envelopes: DataFrame, keep_position: bool = True) -> DataFrame:
    """Envelope -> landed directory row, optionally with partition, offset and kafka_time."""
    parsed = parse_message("value")
    cols = message_columns(parsed)
    if keep_position:
        cols += [F.col("partition"), F.col("offset"), F.col("timestamp").alias("kafka_time")]
    return envelopes.select(*cols)


def classify_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``problem``: NULL for a JSON object, else why it cannot be parsed."""
    return envelopes.withColumn("problem", payload_problem("value"))


def bad_envelopes(envelopes: DataFrame) -> DataFrame:
    """Messages that cannot be parsed at all: position, broker time, raw text and reason."""
    return (
        classify_envelopes(envelopes)
        .where(F.col("problem").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_time"),
            decode_payload("value").alias("raw"),
            F.col("problem").alias("reason"),
        )
    )
