"""Directory message parsing and reports against a plain-Python reading of the topic."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from loanlake.layouts import DIRECTORY_FIELDS
from loanlake.sources.messages import bad_envelopes, parse_envelopes
from tests.expected_sql import normalise

UTC = dt.timezone.utc


def _field_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return None if math.isnan(v) else repr(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _timestamp(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _brute_parse(value):
    """(fields..., timestamp, event_time) of one message value, or all NULL."""
    empty = (None,) * (len(DIRECTORY_FIELDS) + 2)
    if value is None or len(value) == 0:
        return empty, ("null" if value is None else "empty")
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return empty, "not_json"
    if not isinstance(obj, dict):
        return empty, "not_object"
    fields = tuple(_field_text(obj.get(f)) for f in DIRECTORY_FIELDS)
    ts = _timestamp(obj.get("timestamp"))
    event = None
    if ts is not None and not math.isnan(ts):
        event = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=int(ts * 1_000_000))
    return fields + (ts, event), None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    df = spark.read.parquet(os.path.join(folder, "directory_messages.parquet"))
    return df, [r.asDict() for r in df.collect()]


def test_parse_matches_plain_python(topic):
    df, rows = topic
    want = normalise(
        _brute_parse(r["value"])[0] + (r["partition"], r["offset"], r["timestamp"]) for r in rows
    )
    got = normalise(tuple(r) for r in parse_envelopes(df).collect())
    assert got == want


def test_bad_messages_match_plain_python(topic):
    df, rows = topic
    want = set()
    for r in rows:
        reason = _brute_parse(r["value"])[1]
        if reason:
            raw = None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
            want.add((r["partition"], r["offset"], reason, raw))
    got = {(r["partition"], r["offset"], r["reason"], r["raw"]) for r in bad_envelopes(df).collect()}
    assert got == want


def test_payload_edge_cases(spark):
    # Made-up message payloads for the test.
    values = [
        b'{"SchoolCode": 1002, "SchoolName": 35762.0, "Address": NaN, "City": "NaN", "timestamp": "abc"}',
        b'{"schoolcode": "1", "SchoolName": "x", "timestamp": 1732053637.1234567, "extra": 1}',
        b'{"SchoolCode": "000013", "Ci',
        b"not json",
        b"",
        None,
        b'[{"SchoolCode": "1"}]',
        b'{"SchoolCode": "\xff\xfeabc"}',
    ]
    envelopes = spark.createDataFrame(
        [(None, v, "t", 0, i, dt.datetime(2024, 12, 1), 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    rows = {r["offset"]: r for r in parse_envelopes(envelopes).collect()}
    assert (rows[0]["SchoolCode"], rows[0]["SchoolName"], rows[0]["Address"], rows[0]["City"], rows[0]["timestamp"]) == (
        "1002", "35762.0", None, "NaN", None)
    assert rows[1]["SchoolCode"] is None and rows[1]["SchoolName"] == "x"
    assert rows[1]["event_time"].replace(tzinfo=None) == dt.datetime(2024, 11, 19, 22, 0, 37, 123456)
    for i in (2, 3, 4, 5, 6):
        assert all(rows[i][f] is None for f in (*DIRECTORY_FIELDS, "timestamp", "event_time"))
    assert rows[7]["SchoolCode"] == "��abc"
    reasons = {r["offset"]: r["reason"] for r in bad_envelopes(envelopes).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 4: "empty", 5: "null", 6: "not_object"}
