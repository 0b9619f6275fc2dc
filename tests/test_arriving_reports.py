"""Quarter totals and revisions as workbooks arrive, and workbook folders as a source; all figures and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.datasource import EqualTo, In, StringStartsWith

from loanlake.layouts import HEADER_ROW
from loanlake.plans.quarters import quarter_totals, refresh_quarters
from loanlake.plans.revisions import run_revisions
from loanlake.sources.workbook_source import WorkbookReader, filled_rows, read_workbooks
from tests.test_xlsx import HEADER, _workbook

RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SHEET = "Quarterly Activity"


def _report(name, quarter, schools, day):
    """Listing row and cells of one workbook that reports ``{OPE ID: recipients}``."""
    path = f"landing/ffel/b1/{name}.xlsx"
    period = [] if quarter is None else [f"Quarter ({quarter:02d}/01/2005-{quarter + 2:02d}/28/2005)"]
    rows = [(path, SHEET, 3, period), (path, SHEET, HEADER_ROW, HEADER)]
    rows += [(path, SHEET, HEADER_ROW + 1 + i, [code, "School", "TX", *[str(n)] * 20]) for i, (code, n) in enumerate(schools.items())]
    return (path, 1, RUN + dt.timedelta(days=day)), rows


def _tables(spark, reports):
    files = spark.createDataFrame([f for f, _ in reports], "path string, length long, modified timestamp")
    return files, spark.createDataFrame([r for _, rows in reports for r in rows], "path string, sheet string, row_no int, cells array<string>")


def test_only_touched_quarters_are_computed_again(spark, scratch):
    first = [_report("q1", 1, {"00100100": 5, "00200100": 7}, 0), _report("q2", 4, {"00100100": 1}, 0), _report("none", None, {"00300100": 2}, 0)]
    later = [*first, _report("q1_revised", 1, {"00100100": 6}, 3)]
    step = lambda reports, day: refresh_quarters(spark, *_tables(spark, reports), f"{scratch}/totals", f"{scratch}/backup", RUN + dt.timedelta(days=day))
    seen = lambda df: {(r["quarter_start"], r["schools"], r["recipients"], r["refreshed"]) for r in df.where("program = 'plus'").collect()}
    assert seen(step(first, 0)) == {("01/01/2005", 2, 12, True), ("04/01/2005", 1, 1, True), (None, 1, 2, True)}
    assert seen(step(later, 1)) == {("01/01/2005", 2, 13, True), ("04/01/2005", 1, 1, False), (None, 1, 2, False)}
    assert seen(step(later, 2)) == {("01/01/2005", 2, 13, False), ("04/01/2005", 1, 1, False), (None, 1, 2, False)}
    assert len(os.listdir(f"{scratch}/backup/totals")) == 1  # the third run changed nothing
    revised = run_revisions(spark, *_tables(spark, later), f"{scratch}/activity", f"{scratch}/replaced", f"{scratch}/old", RUN)
    columns = [c for c in step(later, 3).columns if c != "refreshed"]
    assert sorted(map(str, quarter_totals(revised).select(columns).collect())) == sorted(map(str, step(later, 4).select(columns).collect()))


def test_revisions_without_a_valid_workbook_leave_the_table(spark, scratch):
    run = lambda reports, day: run_revisions(spark, *_tables(spark, reports), f"{scratch}/activity", f"{scratch}/replaced", f"{scratch}/old", RUN + dt.timedelta(days=day))
    good = _report("q1", 1, {"00100100": 5}, 0)
    broken = (good[0], [r for r in good[1] if r[2] != HEADER_ROW])
    assert run([broken], 0).count() == 0 and not os.path.exists(f"{scratch}/activity")
    assert run([good], 1).count() == 1
    assert run([broken], 2).count() == 1 and not os.path.exists(f"{scratch}/old/activity")


def _folder(scratch):
    os.makedirs(f"{scratch}/raw/archive")
    body = '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t></t></is></c></row><row r="3"><c r="A3"/></row><row r="5"><c r="A5"><v>48250.5</v></c></row>'
    for name in ("a.xlsx", "b.xls", "c.XLSX", "archive/d.xlsx"):
        _workbook(f"{scratch}/raw/{name}", {"One": body, "Two": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'}, [" été "])
    with open(f"{scratch}/raw/broken.xlsx", "wb") as f:
        f.write(b"PK cut off")
    return f"{scratch}/raw"


def test_workbook_folder_as_a_source(spark, scratch):
    decoded = read_workbooks(spark, _folder(scratch))
    rows = lambda name: [(name, "One", 2, [None, " été "]), (name, "One", 5, ["48250.5"]), (name, "Two", 1, [" été "])]
    found = filled_rows(decoded)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows("a.xlsx") + rows("b.xls"), key=str)
    assert [r["path"] for r in decoded.where("error is not null").collect()] == ["broken.xlsx"]
    assert sorted(map(tuple, found.where("path = 'b.xls' and sheet = 'One'").collect()), key=str) == sorted(rows("b.xls")[:2], key=str)


def test_filters_on_the_path_select_the_files_to_open(scratch):
    folder = _folder(scratch)

    def opened(*filters):
        reader = WorkbookReader({"path": folder, "groupbytes": "1"})
        left = list(reader.pushFilters(list(filters)))
        return left, [p for part in reader.partitions() for p in part.paths]

    sheet = EqualTo(("sheet",), "One")
    assert opened() == ([], ["a.xlsx", "b.xls", "broken.xlsx"])
    assert opened(EqualTo(("path",), "a.xlsx"), sheet) == ([sheet], ["a.xlsx"])
    assert opened(In(("path",), ("a.xlsx", "b.xls", "none")), StringStartsWith(("path",), "b")) == ([], ["b.xls"])
    assert opened(EqualTo(("path",), "none")) == ([], [])
