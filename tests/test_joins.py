"""The lookup join gives the same rows whichever strategy it picks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlake.operators.joins import hot_keys, left_lookup_join
from tests.expected_sql import normalise


def test_salted_shuffle_join_equals_broadcast_join(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    activity = spark.read.parquet(os.path.join(folder, "loan_activity.parquet"))
    directory = spark.read.parquet(os.path.join(folder, "school_directory.parquet")).select(
        "Address", "City", "StateCode", "SchoolCode"
    )
    broadcast = left_lookup_join(activity, directory, "ope_id", "SchoolCode")
    salted = left_lookup_join(activity, directory, "ope_id", "SchoolCode", broadcast_max_rows=0,
                              hot_key_share=0.01, salt_buckets=4)
    assert hot_keys(activity.select("ope_id"), "ope_id", 0.01)
    assert normalise(tuple(r) for r in salted.collect()) == normalise(tuple(r) for r in broadcast.collect())


def test_repeated_keys_multiply_and_null_never_matches(spark):
    # Made-up rows for the test.
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z")], "code string, w string")
    for limit in (10, 0):
        rows = left_lookup_join(left, right, "k", "code", broadcast_max_rows=limit, hot_key_share=0.3, salt_buckets=3)
        got = sorted((r["v"], r["w"]) for r in rows.collect())
        assert got == [(1, "x"), (1, "y"), (2, "x"), (2, "y"), (3, None), (4, None)]
        assert rows.where(F.col("code").isNull()).count() == 2


def test_codes_match_as_exact_text(spark):
    # Made-up codes for the test: padding and leading zeros are not normalised.
    left = spark.createDataFrame([("001002", 1), ("1002", 2), ("000042", 3)], "k string, v int")
    right = spark.createDataFrame([("1002", "a"), ("42", "b")], "code string, w string")
    got = sorted((r["v"], r["w"]) for r in left_lookup_join(left, right, "k", "code").collect())
    assert got == [(1, None), (2, "a"), (3, None)]
