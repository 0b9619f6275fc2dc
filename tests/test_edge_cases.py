"""Single rows that jobs must not lose, merge or misread; all inputs are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlake.functions.numbers import parse_count
from loanlake.functions.payloads import parse_message, payload_problem
from loanlake.layouts import measure_columns
from loanlake.plans import activity, cleaned, reports
from loanlake.sources import workbooks
from loanlake.sources.xlsx_sink import workbook_bytes
from loanlake.sources.xlsx import decode_xlsx

HEADER = ["OPE ID", "School", "State", "Lender Region", "Recipients"]


def _report(spark, rows, path="landing/ffel/b1/a.xlsx"):
    files = spark.createDataFrame([(path, 1, None)], "path string, length long, modified timestamp")
    grid = [(3, ["Quarter 1 (07/01/2005-09/30/2005)"]), (6, HEADER), *enumerate(rows, 7)]
    cells = [(path, "Quarterly Activity", n, c) for n, c in grid]
    return files, spark.createDataFrame(cells, "path string, sheet string, row_no int, cells array<string>")


def test_every_row_from_the_first_data_row_on_is_kept(spark):
    rows = [["00100200", "A", "TX", "South", "12"], ["00100300", None, None, None, None], ["Source: quarterly filings"]]
    clean = workbooks.clean_reports(*_report(spark, rows))
    assert {r["OPE ID"] for r in clean.collect()} == {"00100200", "00100300", "Source: quarterly filings"}


def test_further_report_columns_are_published_and_keep_rows_apart(spark):
    rows = [["00100200", "A", "TX", "South", "12"], ["00100200", "A", "TX", "North", "12"]]
    typed = workbooks.clean_reports(*_report(spark, rows))
    published = reports.consolidate(typed, reports.DEFAULT_RUN_TIME)
    assert {(r["ope_id"], r["Lender Region"]) for r in published.collect()} == {("001002", "South"), ("001002", "North")}


def test_long_counts(spark):
    texts = ["0000000000000000012", "9223372036854775807", "9223372036854775808", "12.0", "12.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_count("t"))
    assert [r[0] for r in df.collect()] == [12, 9223372036854775807, None, 12, None]


def test_only_whole_json_objects_are_messages(spark):
    cases = [
        ('{"SchoolCode":"1","timestamp":1.5}', None, "1", 1.5),
        (' {"SchoolCode":"1","timestamp":"NaN"} ', None, "1", None),
        ("{'SchoolCode':'1'}", "not_json", None, None),
        ('{"SchoolCode":"1"} junk', "not_json", None, None),
        ('{"SchoolCode":"1"}{"SchoolCode":"2"}', "not_json", None, None),
        ('{"SchoolCode":"1"},{"SchoolCode":"2"}', "not_json", None, None),
        ('{"SchoolCode":"1"', "not_json", None, None),
        ("[1] junk", "not_json", None, None),
        ("[1]", "not_object", None, None),
        ("null", "not_object", None, None),
        ("  ", "not_json", None, None),
    ]
    df = spark.createDataFrame([(i, c[0].encode()) for i, c in enumerate(cases)], "i int, v binary")
    got = df.select("i", payload_problem("v").alias("p"), parse_message("v").alias("m")).orderBy("i").collect()
    assert [(r["p"], r["m"]["SchoolCode"], r["m"]["timestamp"]) for r in got] == [c[1:] for c in cases]


def _activity(spark, rows):
    df = spark.createDataFrame(rows, "ope_id string, school_name string, quarter_start string, amount double")
    for m in measure_columns():
        df = df.withColumn(m, F.col("amount") if m == "ffel_plus_amount_of_loans_originated" else F.lit(None).cast("double"))
    return df


def test_quarters_that_start_on_different_days_of_a_month(spark):
    rows = [("1", "A", "11/28/2004", 10.0), ("1", "A", "11/30/2004", 20.0), ("1", "A", "02/28/2005", 30.0)]
    got = activity.school_quarter_change(_activity(spark, rows)).collect()
    assert sorted((str(r["quarter_start"]), r["previous"]) for r in got) == [
        ("2004-11-28", None), ("2004-11-30", None), ("2005-02-28", 10.0),
    ]


def test_an_early_year_does_not_stop_the_growth_report(spark):
    rows = [("1", "A", "07/01/0205", 5.0), ("1", "A", "07/01/2005", 10.0), ("1", "A", "07/01/2006", 15.0)]
    got = {r["award_year"]: r["growth"] for r in activity.school_growth_by_award_year(_activity(spark, rows)).collect()}
    assert got["2006-2007"] == 0.5 and got["2005-2006"] is None and len(got) == 3


def test_a_non_breaking_space_is_no_other_name(spark):
    rows = [("1", "North College", "07/01/2005", 1.0), ("1", "north  college", "07/01/2005", 1.0)]
    assert activity.school_name_conflicts(_activity(spark, rows)).count() == 0


def test_a_flat_folder_is_cleaned_whole_and_again(spark, scratch):
    os.makedirs(f"{scratch}/raw")

    def write(recipients):
        for i in range(60):
            rows = [[None] * 5] * 4 + [HEADER, [f"001{i:03}00", "A", "TX", "South", recipients]]
            with open(f"{scratch}/raw/r{i}.xlsx", "wb") as f:
                f.write(workbook_bytes(["Report", "", "", "", ""], rows, "Quarterly Activity"))

    for recipients in ("12", "13"):
        write(recipients)
        manifest, rejects = reports.run_clean_reports(spark, f"{scratch}/raw", f"file://{scratch}/cleaned")
        names = [n for n in os.listdir(f"{scratch}/cleaned") if n.endswith(".xlsx") and not n.startswith(".")]
        assert len(names) == manifest.count() == 60 and rejects.count() == 0
        with open(f"{scratch}/cleaned/cleaned_r7.xlsx", "rb") as f:
            cells = [c for row in decode_xlsx(f.read()) for c in row[-1]]
        assert recipients in cells
    # What later steps read are decoded cells, not the workbooks again.
    _, cells = reports._folder_inputs(spark, f"{scratch}/raw")
    assert "MapInArrow" not in cells._jdf.queryExecution().toString() and cells.count() == 60 * 7


def test_cleaned_workbooks_align_by_name_and_keep_further_columns(spark, scratch):
    amount = "ffel_plus_amount_of_disbursements"
    books = {
        "cleaned/cleaned_a.xlsx": (["OPE ID", "SchoolName", amount], [[100200, "A", 1.5], [100201, "A", 1.5]]),
        "cleaned/cleaned_b.xls": ([amount, "Lender Region", "OPE ID"], [[2.5, "South", "00100300"], [None, None, None]]),
        "cleaned/no_id.xlsx": (["SchoolName"], [["B"]]),
        "cleaned/old/c.xlsx": (["OPE ID"], [["00900900"]]),
    }
    files = [(p, workbook_bytes(*b)) for p, b in books.items()] + [("cleaned/cut.xlsx", b"PK")]
    files = spark.createDataFrame(files, "path string, content binary")
    rows, skipped = cleaned.cleaned_rows(files, reports.DEFAULT_RUN_TIME)
    got = {(r["ope_id"], r["school_name"], r["lender_region"], r[amount]) for r in rows.collect()}
    assert got == {("1002", "A", None, 1.5), ("001003", None, "South", 2.5), (None, None, None, None)} and rows.count() == 3
    assert {r["path"] for r in skipped.collect()} == {"cleaned/no_id.xlsx", "cleaned/cut.xlsx"}
    assert cleaned.run_consolidate_cleaned(spark, files.limit(0), f"{scratch}/t", f"{scratch}/b").count() == 0
    assert not os.path.exists(f"{scratch}/t")
