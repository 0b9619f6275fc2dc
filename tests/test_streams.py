"""Structured Streaming jobs: exactly-once landing, restarts, bounded batches, state and enrichment."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlake.operators.enrich import enrich
from loanlake.operators.storage import OwnFolders
from loanlake.sources.messages import TopicSource, parse_envelopes, write_transport, write_transport_parts
from loanlake.streaming.enrich import read_enriched, start_stream_enrichment
from loanlake.streaming.ingest import (
    LOG_WRITER,
    PLAIN_LOG_WRITER,
    SinkCheckpointMismatch,
    batch_sizes,
    batch_sizes_in_run_order,
    quick_local_logs,
    read_parallel_landing,
    start_directory_ingest,
    start_parallel_ingest,
)
from loanlake.streaming.landing import compact, land_batch, read_landed, start_compactable_ingest
from loanlake.streaming.state import read_current, start_latest_directory, start_message_rate
from tests.expected_sql import normalise

CUT = dt.datetime(2024, 12, 4, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def messages(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "directory_messages.parquet"))


def _landed(spark, path):
    return spark.read.parquet(path)


def test_restart_lands_each_message_once(spark, messages, scratch):
    topic, sink, ckpt = f"{scratch}/topic", f"{scratch}/sink", f"{scratch}/ckpt"
    before = F.col("timestamp") < F.lit(CUT)
    write_transport(messages.where(before), topic)
    start_directory_ingest(spark, TopicSource(folder=topic), sink, ckpt, trigger=None, keep_position=True).awaitTermination()
    first = _landed(spark, sink).count()
    write_transport(messages.where(~before), topic)
    start_directory_ingest(spark, TopicSource(folder=topic), sink, ckpt, trigger=None, keep_position=True).awaitTermination()
    landed = _landed(spark, sink)
    assert first == messages.where(before).count()
    assert landed.count() == messages.count()
    assert landed.select("partition", "offset").distinct().count() == messages.count()
    expected = parse_envelopes(messages).drop("kafka_time")
    assert normalise(tuple(r) for r in landed.collect()) == normalise(tuple(r) for r in expected.collect())


def test_new_checkpoint_on_used_sink_is_refused(spark, messages, scratch):
    topic, sink = f"{scratch}/topic", f"{scratch}/sink"
    write_transport(messages, topic)
    start_directory_ingest(spark, TopicSource(folder=topic), sink, f"{scratch}/ckpt", trigger=None).awaitTermination()
    with pytest.raises(SinkCheckpointMismatch):
        start_directory_ingest(spark, TopicSource(folder=topic), sink, f"{scratch}/other", trigger=None)


def test_latest_start_skips_earlier_messages(spark, messages, scratch):
    topic, sink, ckpt = f"{scratch}/topic", f"{scratch}/sink", f"{scratch}/ckpt"
    before = F.col("timestamp") < F.lit(CUT)
    write_transport(messages.where(before), topic)
    start_directory_ingest(spark, TopicSource(folder=topic), sink, ckpt, trigger=None, start_latest_at=CUT).awaitTermination()
    write_transport(messages.where(~before), topic)
    # The stored start position wins over a different one once the checkpoint exists.
    start_directory_ingest(
        spark, TopicSource(folder=topic), sink, ckpt, trigger=None, start_latest_at=dt.datetime(2000, 1, 1)
    ).awaitTermination()
    assert _landed(spark, sink).count() == messages.where(~before).count()


def test_bounded_batches(spark, scratch):
    # Made-up topic of 250 messages for the test.
    rows = [(None, f'{{"SchoolCode": "{i:06d}"}}'.encode(), "t", 0, i, dt.datetime(2024, 12, 1), 0) for i in range(250)]
    env = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    write_transport(env.repartition(1), f"{scratch}/topic", batch_size=100)
    source, sink, ckpt = TopicSource(folder=f"{scratch}/topic", max_per_trigger=1), f"{scratch}/sink", f"{scratch}/ckpt"
    query = start_directory_ingest(spark, source, f"{scratch}/plain", f"{scratch}/plain_ckpt", trigger=None)
    query.awaitTermination()
    sizes = {r["batch_id"]: r["messages"] for r in batch_sizes(query).collect()}
    assert sorted(sizes) == [0, 1, 2] and sorted(sizes.values()) == [50, 100, 100]
    assert spark.read.parquet(f"{scratch}/plain").count() == 250

    # Merging changes the files, not the rows, and a second merge does nothing.
    start_compactable_ingest(spark, source, sink, ckpt, trigger=None).awaitTermination()
    assert compact(spark, sink) == 3 and compact(spark, sink) == 0
    merged = read_landed(spark, sink)
    assert merged.count() == 250 and all("/merged/" in path for path in merged.inputFiles())
    land_batch(merged.limit(0), 3, sink)
    land_batch(merged.limit(40), 2, sink)  # a merged batch that runs again stays unread
    assert read_landed(spark, sink).count() == 250
    write_transport(env.limit(30), f"{scratch}/topic")
    start_compactable_ingest(spark, source, sink, ckpt, trigger=None).awaitTermination()
    assert read_landed(spark, sink).count() == 280
    with pytest.raises(SinkCheckpointMismatch):
        start_compactable_ingest(spark, source, sink, f"{scratch}/other", trigger=None)


def test_bounded_batches_of_streams_side_by_side(spark, scratch):
    # Made-up topic of 250 messages for the test.
    rows = [(None, f'{{"SchoolCode": "{i:06d}"}}'.encode(), "t", i % 3, i, dt.datetime(2024, 12, 1), 0) for i in range(250)]
    env = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    parts = write_transport_parts(env, f"{scratch}/topic", 3, batch_size=20)
    assert len(parts) == 3
    sources = [TopicSource(folder=part, max_per_trigger=1) for part in parts]
    queries = start_parallel_ingest(spark, sources, f"{scratch}/sink", f"{scratch}/ckpt", trigger=None)
    for query in queries:
        query.awaitTermination()
    sizes = [r["messages"] for r in batch_sizes_in_run_order(queries).orderBy("batch_id").collect()]
    assert sum(sizes) == 250 and max(sizes) == 20 and len(sizes) <= 250 // 20 + 3
    assert [r["batch_id"] for r in batch_sizes_in_run_order(queries).orderBy("batch_id").collect()] == list(range(len(sizes)))
    landed = read_parallel_landing(spark, f"{scratch}/sink")
    assert sorted(r["SchoolCode"] for r in landed.collect()) == [f"{i:06d}" for i in range(250)]


def test_quick_local_logs_land_and_resume(spark, messages, scratch):
    topic, sink, ckpt = f"{scratch}/topic", f"{scratch}/sink", f"{scratch}/ckpt"
    before = F.col("timestamp") < F.lit(CUT)
    for part in (messages.where(before), messages.where(~before)):
        write_transport(part, topic, batch_size=20)
        with quick_local_logs(spark, scratch):
            assert spark.conf.get(LOG_WRITER) == PLAIN_LOG_WRITER
            start_directory_ingest(spark, TopicSource(folder=topic, max_per_trigger=1), sink, ckpt, trigger=None).awaitTermination()
        assert spark.conf.get(LOG_WRITER, None) is None
    # A stream with Spark's usual way to write logs goes on from there, and finds nothing left to land.
    start_directory_ingest(spark, TopicSource(folder=topic), sink, ckpt, trigger=None).awaitTermination()
    assert _landed(spark, sink).count() == messages.count()


def test_latest_directory_state_keeps_newest_arrival(spark, messages, scratch):
    write_transport(messages, f"{scratch}/topic", batch_size=20)
    source = TopicSource(folder=f"{scratch}/topic", max_per_trigger=1)
    start_latest_directory(spark, source, f"{scratch}/latest", f"{scratch}/ckpt", trigger=None).awaitTermination()
    got = {r["SchoolCode"]: (r["partition"], r["offset"]) for r in read_current(spark, f"{scratch}/latest").collect()}
    parsed = parse_envelopes(messages).where(F.col("SchoolCode").isNotNull()).collect()
    want = {}
    for r in parsed:
        key = (r["kafka_time"], r["partition"], r["offset"])
        if r["SchoolCode"] not in want or key > want[r["SchoolCode"]][0]:
            want[r["SchoolCode"]] = (key, (r["partition"], r["offset"]))
    assert got == {k: v[1] for k, v in want.items()}


def test_message_rate_counts_every_message(spark, messages, scratch):
    write_transport(messages, f"{scratch}/topic", batch_size=20)
    source = TopicSource(folder=f"{scratch}/topic", max_per_trigger=2)
    start_message_rate(spark, source, f"{scratch}/rates", f"{scratch}/ckpt", trigger=None).awaitTermination()
    rates = read_current(spark, f"{scratch}/rates")
    assert rates.agg(F.sum("messages")).first()[0] == messages.count()
    assert rates.select("window_start").distinct().count() == rates.count()


def test_stream_enrichment_equals_batch_join(spark, messages, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    activity = spark.read.parquet(os.path.join(folder, "loan_activity.parquet"))
    write_transport(messages, f"{scratch}/topic", batch_size=20)
    source = TopicSource(folder=f"{scratch}/topic", max_per_trigger=1)
    assert read_enriched(activity, f"{scratch}/addresses").where("SchoolCode is null").count() == activity.count()  # before the first message
    start_stream_enrichment(spark, source, f"{scratch}/addresses", f"{scratch}/ckpt", trigger=None).awaitTermination()
    got = read_enriched(activity, f"{scratch}/addresses")
    start_latest_directory(spark, TopicSource(folder=f"{scratch}/topic"), f"{scratch}/latest", f"{scratch}/ckpt2", trigger=None).awaitTermination()
    latest = read_current(spark, f"{scratch}/latest")
    want = enrich(activity, latest)
    assert got.count() == activity.count()
    assert normalise(tuple(r) for r in got.select(*want.columns).collect()) == normalise(tuple(r) for r in want.collect())


def test_only_the_last_versions_of_a_run_stay(spark, scratch):
    # Made-up folders for the test; the first is there before the run.
    paths = [f"{scratch}/{name}" for name in "abcd"]
    for path in paths:
        spark.range(1).write.parquet(path)
    own = OwnFolders(spark, keep=1)
    own.replace([paths[0]], [paths[1]])
    own.replace([paths[1]], [paths[2]])
    own.replace([paths[2]], [paths[3]])
    assert [os.path.exists(path) for path in paths] == [True, False, True, True]


def test_timed_trigger_drains_the_topic(spark):
    from loanlake.plans.steps import timed_trigger_ingest

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    landed = timed_trigger_ingest(spark, folder)
    messages = spark.read.parquet(os.path.join(folder, "directory_messages.parquet"))
    assert landed.count() == messages.count()
    assert not [q for q in spark.streams.active if q.isActive]


def test_latest_directory_state_survives_a_restart(spark, messages, scratch):
    topic, root, ckpt = f"{scratch}/topic", f"{scratch}/latest", f"{scratch}/ckpt"
    before = F.col("timestamp") < F.lit(CUT)
    write_transport(messages.where(before), topic)
    start_latest_directory(spark, TopicSource(folder=topic), root, ckpt, trigger=None).awaitTermination()
    write_transport(messages.where(~before), topic)
    start_latest_directory(spark, TopicSource(folder=topic), root, ckpt, trigger=None).awaitTermination()
    resumed = read_current(spark, root)
    write_transport(messages, f"{scratch}/all")
    start_latest_directory(spark, TopicSource(folder=f"{scratch}/all"), f"{scratch}/once", f"{scratch}/ckpt2", trigger=None).awaitTermination()
    once = read_current(spark, f"{scratch}/once")
    assert normalise(tuple(r) for r in resumed.collect()) == normalise(tuple(r) for r in once.collect())


def test_kafka_options():
    source = TopicSource(topic="school_directory", bootstrap_servers="broker:9092", starting_offsets="latest",
                         max_per_trigger=100)
    assert source.kafka_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "school_directory",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100",
    }
