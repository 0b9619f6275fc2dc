"""Scalar expressions and small transforms on rows built by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake.functions.numbers import parse_amount, parse_count
from loanlake.functions.text import period_end, period_start, strip_key_suffix
from loanlake.functions.times import epoch_to_timestamp, text_to_epoch
from loanlake.operators.transforms import infer_types, union_by_name
from loanlake.plans import reports as R
from loanlake.plans.activity import latest_load_time


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_amounts_and_counts(spark):
    df = _one_column(spark, [" 12.5 ", "1e3", "-", "$1,200", "12d", "NaN", "1.2000e+03", None, "12.0", "-5"])
    got = [(r[0], r[1]) for r in df.select(parse_amount("x"), parse_count("x")).collect()]
    assert [a for a, _ in got] == [12.5, 1000.0, None, None, None, None, 1200.0, None, 12.0, -5.0]
    assert [c for _, c in got] == [None, None, None, None, None, None, None, None, 12, -5]


def test_periods(spark):
    texts = ["Quarter 1 (07/01/2005-09/30/2005) Compare (04/01/2005-06/30/2005)", "Quarter 1 (07/01/2005 - 09/30/2005)",
             "(13/45/2010-14/46/2010)", None, "Quarter 1"]
    got = [(r[0], r[1]) for r in _one_column(spark, texts).select(period_start("x"), period_end("x")).collect()]
    assert got == [("07/01/2005", "09/30/2005"), (None, None), ("13/45/2010", "14/46/2010"), (None, None), (None, None)]


def test_key_suffix(spark):
    got = [r[0] for r in _one_column(spark, ["00100200", "100200", "ab", "a", None, ""]).select(strip_key_suffix("x")).collect()]
    assert got == ["001002", "1002", "", "", None, ""]


def test_rounding_ties_round_half_up(spark):
    got = [r[0] for r in _one_column(spark, [2.675, 0.125, -0.125], "double").select(F.round("x", 2)).collect()]
    assert got == [2.68, 0.13, -0.13]


def test_times(spark):
    got = [r[0] for r in _one_column(spark, ["2024-11-19 22:00:00", "bad", None]).select(text_to_epoch("x")).collect()]
    assert got == [1732053600, None, None]
    ts = _one_column(spark, [1732053637.1234567, float("nan"), None], "double").select(
        F.unix_micros(epoch_to_timestamp("x"))
    )
    assert [r[0] for r in ts.collect()] == [1732053637123456, None, None]


def test_latest_load_time_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "load_stamp string")
    assert [tuple(r) for r in latest_load_time(empty).collect()] == [(None,)]


def test_union_by_name_aligns_and_fills(spark):
    a = spark.createDataFrame([("1", 2)], "k string, n bigint")
    b = spark.createDataFrame([(3, "2", "x")], "n bigint, k string, extra string")
    c = spark.createDataFrame([("4", "-")], "k string, n string")
    rows = sorted(tuple(r) for r in union_by_name([a, b, c]).collect())
    assert rows == [("1", "2", None), ("2", "3", "x"), ("4", "-", None)]


def test_infer_types_keeps_identifiers_as_text(spark):
    # Made-up directory rows for the test.
    df = spark.createDataFrame([("000042", "12", "1.5", "a"), ("000043", None, "2", "b")],
                               "code string, n string, amount string, name string")
    typed = infer_types(df, keep_text=("code",))
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["string", "bigint", "double", "string"]
    assert typed.orderBy("code").first()["code"] == "000042"


def test_empty_folder_leaves_the_target_alone(spark, scratch):
    files = spark.createDataFrame([], "path string, length bigint, modified timestamp")
    cells = spark.createDataFrame([], "path string, sheet string, row_no int, cells array<string>")
    previous = spark.range(3)
    previous.write.parquet(f"{scratch}/dfparquet")
    assert R.run_consolidation(spark, files, cells, f"{scratch}/dfparquet", f"{scratch}/backup", dt.datetime(2024, 1, 1)) == (0, 0)
    assert spark.read.parquet(f"{scratch}/dfparquet").count() == 3


def test_shuffle_partitions_follow_the_input_size():
    from loanlake.session import PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024 * 1024) == 200
    assert shuffle_partitions_for(1000 * PARTITION_BYTES) == 1000
    assert shuffle_partitions_for(100 * 1024**4) == 400_000


def test_quarter_change_skips_off_grid_starts(spark):
    from loanlake.plans.activity import school_quarter_change

    # Made-up activity rows for the test: an off-grid start lies between two quarters.
    rows = [("000001", "10/01/2005", 100.0), ("000001", "11/15/2005", 7.0), ("000001", "01/01/2006", 150.0)]
    df = spark.createDataFrame(rows, "ope_id string, quarter_start string, ffel_subsidized_amount_of_loans_originated double")
    for c in ("ffel_unsubsidized_amount_of_loans_originated", "ffel_stafford_amount_of_loans_originated",
              "ffel_plus_amount_of_loans_originated"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = {str(r["quarter_start"]): (r["previous"], r["change"]) for r in school_quarter_change(df).collect()}
    assert got["2006-01-01"] == (100.0, 50.0)
    assert got["2005-10-01"] == (None, None) and got["2005-11-15"] == (None, None)
