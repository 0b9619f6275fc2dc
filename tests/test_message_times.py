"""Streams over the time between messages, unknown fields and samples; all messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from loanlake.layouts import ENVELOPE_SCHEMA
from loanlake.plans.activity import activity_sample_report, sample_per_group
from loanlake.sources.messages import TopicSource
from loanlake.streaming import sessions, unique
from loanlake.streaming.jobs import directory_bursts_job, ingest_directory_without_repeats_job, silent_schools_job
from loanlake.streaming.state import read_current

START = dt.datetime(2024, 11, 20, tzinfo=dt.timezone.utc)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


def _value(code, address="a", **more):
    return json.dumps({"SchoolCode": code, "Address": address, **more}).encode()


def _send(spark, folder, messages):
    """One transport file with (value, time) messages."""
    first = len(os.listdir(folder)) * 1000 if os.path.isdir(folder) else 0
    rows = [(None, None if v is None else bytearray(v), "t", 0, first + i, START + at, 0) for i, (v, at) in enumerate(messages)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run_all(spark, scratch, start, batches):
    """Each batch arrives while the stream is stopped; it resumes from its checkpoint."""
    for batch in batches:
        _send(spark, f"{scratch}/topic", batch)
        start(spark, TopicSource(folder=f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/checkpoint", trigger=None).awaitTermination()


def test_repeats_land_once_across_restarts(spark, scratch):
    a, b, c = _value("1"), _value("1", "corrected"), _value("2")
    batches = [
        [(a, 0 * MINUTE), (a, 5 * MINUTE), (b, 6 * MINUTE), (None, 0 * MINUTE), (None, 0 * MINUTE), (b"", 0 * MINUTE)],
        [(a, 60 * MINUTE), (c, -9 * DAY), (None, 1 * MINUTE), (b"", 2 * MINUTE)],  # c is very late
        [(c, -9 * DAY - 30 * MINUTE), (a, 3 * DAY)],  # an hour has long passed for a
    ]
    _run_all(spark, scratch, unique.start_unique_ingest, batches)
    found = Counter((r["SchoolCode"], r["Address"]) for r in unique.read_unique(spark, f"{scratch}/out").collect())
    assert found == {("1", "a"): 2, ("1", "corrected"): 1, ("2", "a"): 1, (None, None): 4}


def test_a_repeated_batch_replaces_its_rows(spark, scratch):
    _send(spark, f"{scratch}/topic", [(_value("1"), 0 * MINUTE), (_value("2"), 0 * MINUTE)])
    batch, write = spark.read.parquet(f"{scratch}/topic"), unique._land(spark, f"{scratch}/out")
    write(batch, 0)
    write(batch, 0)
    assert unique.read_unique(spark, f"{scratch}/out").count() == 2


def _expected_bursts(messages):
    by_school = defaultdict(list)
    for value, at in messages:
        code = json.loads(value)["SchoolCode"] if value and value[:1] == b"{" else None
        if code:
            by_school[code].append((START + at, value))
    out = []
    for code, rows in by_school.items():
        run = []
        for at, value in [*sorted(rows), (None, None)]:
            if run and (at is None or at - run[-1][0] >= 10 * MINUTE):
                if len(run) > 1:
                    out.append((code, run[0][0], run[-1][0], len(run), len({v for _, v in run})))
                run = []
            run.append((at, value))
    return sorted(out)


def _utc(row):
    return tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)


def test_bursts_join_when_a_late_message_closes_the_gap(spark, scratch):
    one, two, three = _value("1"), _value("1", "b"), _value("3")
    batches = [
        [(one, 0 * MINUTE), (one, 10 * MINUTE), (three, 0 * MINUTE), (three, 10 * MINUTE - TICK), (None, 0 * MINUTE)],
        [(two, 19 * MINUTE), (three, 60 * MINUTE)],
        [(one, 5 * MINUTE), (b"broken", 6 * MINUTE)],
    ]
    _run_all(spark, scratch, sessions.start_bursts, batches)
    found = sorted(_utc(r) for r in read_current(spark, f"{scratch}/out").collect())
    assert found == _expected_bursts(sum(batches, [])) and len(found) == 2


def test_silences_are_reported_while_they_last(spark, scratch):
    out = lambda: sorted(((r[0], *_utc(r)[1:]) for r in read_current(spark, f"{scratch}/out").collect()), key=str)
    _run_all(spark, scratch, sessions.start_silences, [[(_value("1"), 0 * DAY), (_value("2"), 0 * DAY), (_value("2"), 7 * DAY)]])
    assert out() == []  # exactly seven days are no silence
    _run_all(spark, scratch, sessions.start_silences, [[(b"broken", 7 * DAY + TICK)]])
    assert out() == [("1", START, None)]
    _run_all(spark, scratch, sessions.start_silences, [[(_value("1"), 9 * DAY), (_value("1"), 9 * DAY), (_value("2"), 15 * DAY)]])
    assert out() == [("1", START, START + 9 * DAY), ("2", START + 7 * DAY, START + 15 * DAY)]
    _run_all(spark, scratch, sessions.start_silences, [[(_value("1"), 4 * DAY)]])  # late: there was no silence
    assert out() == [("2", START + 7 * DAY, START + 15 * DAY)]


def test_sample_is_fair_and_repeatable(spark):
    rows = [(g, i, None if i % 2 else "x") for g in ("a", None) for i in range(40)] + [("few", 1, None), ("few", 1, None)]
    df = spark.createDataFrame(rows, "g string, i int, t string")
    drawn = sorted(map(str, sample_per_group(df, ["g"]).collect()))
    assert drawn == sorted(map(str, sample_per_group(df.repartition(7, "i"), ["g"]).collect())) and len(set(drawn)) == 11
    sizes = {r["g"]: r["group_rows"] for r in sample_per_group(df, ["g"]).collect()}
    assert sizes == {"a": 40, None: 40, "few": 1}
    many = spark.range(40_000).selectExpr("id div 20 as g", "id % 20 as place")
    places = Counter(r["place"] for r in sample_per_group(many, ["g"]).collect())
    assert sum(places.values()) == 10_000 and all(abs(n - 500) < 110 for n in places.values())  # five standard deviations


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_jobs_over_a_table_folder(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = spark.read.parquet(f"{folder}/directory_messages.parquet").collect()
    landed = ingest_directory_without_repeats_job(spark, folder)
    assert landed.count() >= len({r["value"] for r in rows if r["value"] is not None}) + sum(r["value"] is None for r in rows)
    assert landed.count() <= len(rows)
    assert directory_bursts_job(spark, folder).where("messages < 2 or contents > messages").count() == 0
    assert silent_schools_job(spark, folder).where("resumed <= last_seen + interval 7 days").count() == 0
    drawn = activity_sample_report(spark, folder)
    assert drawn.groupBy("quarter_start", "state").count().where("count > 5").count() == 0 and drawn.count() > 0
