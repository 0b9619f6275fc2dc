"""Publishing the school directory to the topic, and converting directory workbooks.

Each directory row becomes one unkeyed JSON message carrying the seven directory
fields (blank cells as JSON null) and the send time in epoch seconds.  Messages go to
Kafka or to the file transport, where they are written in files of at most
``batch_size`` records, so a reader taking one file per trigger never sees more than
that many messages in a micro-batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.layouts import DIRECTORY_FIELDS
from loanlake.sources.messages import DEFAULT_BATCH_SIZE, write_kafka, write_transport


def directory_messages(rows: DataFrame, send_time: float) -> DataFrame:
    """Directory rows -> (key, value) messages: key NULL, value UTF-8 JSON."""
    payload = F.struct(
        *[F.col(f).cast("string").alias(f) for f in DIRECTORY_FIELDS],
        F.lit(float(send_time)).cast("double").alias("timestamp"),
    )
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def as_envelopes(messages: DataFrame, topic: str) -> DataFrame:
    """Wrap messages in the broker envelope of the file transport (one partition, append time now)."""
    return messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestampType"),
    )


def publish_directory(
    rows: DataFrame,
    topic: str,
    transport_folder: str | None = None,
    bootstrap_servers: str | None = None,
    send_time: float | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Send every directory row as one message; returns the messages sent.

    ``send_time`` (epoch seconds) is one value for the whole run, the current time by
    default.
    """
    if send_time is None:
        send_time = _dt.datetime.now(_dt.timezone.utc).timestamp()
    messages = directory_messages(rows, send_time)
    if bootstrap_servers:
        write_kafka(messages, bootstrap_servers, topic)
    if transport_folder:
        write_transport(as_envelopes(messages, topic), transport_folder, batch_size)
    return messages
