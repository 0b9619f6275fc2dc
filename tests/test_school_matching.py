"""Addresses as of a day, and schools linked by name; all schools here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loanlake.operators.enrich import addresses_on, enrich_as_of
from loanlake.operators.linkage import similar_names
from loanlake.plans.enrichment import link_unmatched_schools

DIRECTORY = "SchoolCode string, SchoolName string, Address string, City string, StateCode string, ZipCode string, Country string, timestamp double, event_time timestamp"
UTC = dt.timezone.utc


def _sent(code, when, address, stamp=0.0, name="School", state="TX"):
    return (code, name, address, "City", state, "70001", "US", stamp, when)


def test_address_on_a_day_equals_a_search_of_all_rows(spark):
    rnd = random.Random(3)
    start = dt.datetime(2004, 1, 1, tzinfo=UTC)
    rows = [_sent(f"{rnd.choice([1, 1, 1, 2, 3])}", start + dt.timedelta(hours=6 * rnd.randrange(200)), f"street {i}", float(rnd.randrange(3))) for i in range(400)]
    rows += [_sent("4", None, "never"), _sent(None, start, "nobody")]
    days = [dt.date(2003, 12, 1) + dt.timedelta(days=3 * i) for i in range(40)] + [None]
    wanted = [(code, day) for code in "12345" for day in days]
    expected = {}
    for code, day in wanted:
        own = [r for r in rows if r[0] == code and r[8]]
        past = [r for r in own if day and r[8].date() <= day]
        if own:
            pick = (max if past else min)(r[8] for r in past or own)
            ties = sorted((r for r in own if r[8] == pick), key=lambda r: (-r[7], r[2]))
            expected[code, day] = (ties[0][2], "quarter" if past else "earliest")
    found = addresses_on(spark.createDataFrame(rows, DIRECTORY), spark.createDataFrame(wanted, "code string, day date")).collect()
    assert {(r["SchoolCode"], r["day"]): (r["Address"], r["as_of"]) for r in found} == expected
    assert len(found) == len(expected)


@pytest.mark.parametrize("most", [500_000, 0])
def test_every_activity_row_stays_once(spark, most):
    noon = dt.datetime(2005, 3, 31, 12, tzinfo=UTC)
    directory = spark.createDataFrame([_sent("1", noon, "old"), _sent("1", noon + dt.timedelta(hours=12), "next day")], DIRECTORY)
    rows = [("1", "03/31/2005"), ("1", "03/31/2005"), ("1", "04/01/2005"), ("1", "02/30/2005"), ("1", None), ("2", "03/31/2005"), (None, "03/31/2005")]
    activity = spark.createDataFrame([(*r, "2024-11-19 22:00:00") for r in rows], "ope_id string, quarter_end string, load_stamp string")
    found = enrich_as_of(activity, directory, broadcast_max_rows=most).collect()
    got = sorted((r["ope_id"] or "", r["quarter_end"] or "", r["Address"] or "", r["as_of"] or "") for r in found)
    assert got == sorted([
        ("1", "03/31/2005", "old", "quarter"), ("1", "03/31/2005", "old", "quarter"), ("1", "04/01/2005", "next day", "quarter"),
        ("1", "02/30/2005", "old", "earliest"), ("1", "", "old", "earliest"), ("2", "03/31/2005", "", ""), ("", "03/31/2005", "", ""),
    ])


def _grams(name):
    return {name[i : i + 3] for i in range(max(1, len(name) - 2))}


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(9)
    parts = ["northern", "state", "college", "of", "arts", "university", "saint", "mary", "technical", "institute", "city"]
    names = [" ".join(rnd.sample(parts, rnd.randrange(1, 6))) for _ in range(150)]
    typed = [n[:i] + rnd.choice("xyz") + n[i + 1 :] for n in names for i in [rnd.randrange(len(n))]] + ["a", "ab", "abc"]
    left, right = ([(rnd.choice("TU"), n) for n in side] + [(None, "a"), ("T", None)] for side in (typed, names + ["a", "abc"]))
    want = {}
    for g, x in {r for r in left if None not in r}:
        for h, y in {r for r in right if None not in r}:
            a, b = _grams(x), _grams(y)
            if g == h and 100 * len(a & b) >= 80 * len(a | b):
                want[g, x, y] = len(a & b) / len(a | b)
    schema = "group string, name string"
    found = similar_names(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    assert {(r[0], r[1], r[2]): r[3] for r in found} == want
    assert len(found) == len(want) > 20


def test_planted_misspellings_find_their_school(spark):
    rnd = random.Random(1)
    words = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "ironwood", "juniper", "katsura", "larch"]
    names = sorted({f"{' '.join(rnd.sample(words, 3))} community college" for _ in range(120)})
    directory = spark.createDataFrame([_sent(f"{i:06d}", None, "", name=n, state="tx ") for i, n in enumerate(names)], DIRECTORY)
    rows = []
    for i, n in enumerate(names):
        at = rnd.randrange(len(n))
        rows += [(f"x{i}", f"  {n[:at]}{n[at + 1:].upper()}", "TX")] * (1 + i % 3)
    rows += [("lone", "academy of glass", "TX"), ("000001", names[1], "TX"), ("blank", " ", "TX"), ("away", names[2], "NY"), (None, names[2], "TX")]
    activity = spark.createDataFrame(rows, "ope_id string, school_name string, state string")
    found = {r["ope_id"]: r for r in link_unmatched_schools(activity, directory).collect()}
    right = [i for i in range(len(names)) if f"x{i}" in found and found[f"x{i}"]["SchoolCode"] == f"{i:06d}"]
    assert len(right) >= 0.95 * len(found) and len(right) >= 0.9 * len(names)
    assert all(found[f"x{i}"]["activity_rows"] == 1 + i % 3 for i in right)
    assert not {"lone", "000001", "blank", "away", None} & set(found)
