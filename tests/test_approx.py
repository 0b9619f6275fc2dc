"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from loanlake.layouts import PROGRAMS, measure_column
from loanlake.plans import activity as A
from loanlake.plans import directory as D


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return (spark.read.parquet(os.path.join(folder, "loan_activity.parquet")),
            spark.read.parquet(os.path.join(folder, "school_directory.parquet")))


def _within(est, exact):
    return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_schools_per_quarter(tables):
    activity, _ = tables
    exact = {r[0]: r[1] for r in activity.groupBy("quarter_start").agg(F.count_distinct("ope_id")).collect()}
    got = {r[0]: r[1] for r in A.approx_schools_per_quarter(activity).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_distinct_codes_per_state(tables):
    _, directory = tables
    exact = {r[0]: r[1] for r in directory.groupBy("StateCode").agg(F.count_distinct("SchoolCode")).collect()}
    got = {r[0]: r[1] for r in D.approx_codes_per_state(directory).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_quantiles_are_data_values_near_the_exact_rank(tables):
    activity, _ = tables
    got = {r["program"]: r for r in A.approx_amount_quantiles(activity).collect()}
    for p in PROGRAMS:
        values = sorted(r[0] for r in activity.select(measure_column(p, "amount_of_loans_originated")).collect() if r[0] is not None)
        if not values:
            assert p not in got
            continue
        n = len(values)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            v = got[p][name]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_codes(tables):
    activity, _ = tables
    n = activity.count()
    exact = {r[0]: r[1] for r in activity.where(F.col("ope_id").isNotNull()).groupBy("ope_id").count().collect()}
    got = {r["ope_id"]: r["rows"] for r in A.heavy_school_codes(activity).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
