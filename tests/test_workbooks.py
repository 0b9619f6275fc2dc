"""Workbook jobs against a plain-Python reading of the same cell grids.

The brute-force version below walks the decoded cells row by row, the way a person
would read the workbooks, and the Spark jobs must agree with it exactly.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from loanlake.layouts import header_mapping, measure_columns
from loanlake.plans import reports as R
from loanlake.sources import workbooks as W
from tests.expected_sql import normalise

ACCEPT = re.compile(r"^landing/ffel/[^/]+/[^/]*\.(xls|xlsx)$")
PERIOD = re.compile(r"\(([0-9]{2}/[0-9]{2}/[0-9]{4})-([0-9]{2}/[0-9]{2}/[0-9]{4})\)")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
COUNT = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
PUBLISHED = {"OPE ID": "ope_id", "SchoolName": "school_name", "State": "state", "Zip Code": "zip_code",
             "School Type": "school_type"}


def _tables(spark, folder):
    files = spark.read.parquet(os.path.join(folder, "report_files.parquet"))
    cells = spark.read.parquet(os.path.join(folder, "report_cells.parquet"))
    return files, cells, [r.asDict() for r in files.collect()], [r.asDict() for r in cells.collect()]


def _grid(cell_rows):
    grid = {}
    for r in cell_rows:
        grid.setdefault(r["path"], {}).setdefault(r["sheet"], {})[r["row_no"]] = list(r["cells"])
    return grid


def _status(file_rows, grid):
    out = {}
    for f in file_rows:
        p = f["path"]
        if not ACCEPT.match(p):
            continue
        sheets = grid.get(p)
        if sheets is None:
            out[p] = "unreadable"
        elif "Quarterly Activity" not in sheets:
            out[p] = "missing_sheet"
        elif "OPE ID" not in (sheets["Quarterly Activity"].get(6) or []):
            out[p] = "missing_ope_id"
        else:
            out[p] = None
    return out


def _period(sheet):
    text = " ".join(c for n in range(2, 7) for c in (sheet.get(n) or []) if c is not None)
    m = PERIOD.search(text)
    return (m.group(1), m.group(2)) if m else (None, None)


def _unique(header):
    seen, out = Counter(), []
    for h in header:
        if h is None:
            out.append(None)
            continue
        out.append(h if seen[h] == 0 else f"{h}.{seen[h]}")
        seen[h] += 1
    return out


def _amount(t):
    if t is None:
        return None
    s = t.strip(" ")
    return float(s) if NUMBER.match(s) else None


def _count(t):
    if t is None:
        return None
    s = t.strip(" ")
    return int(s.split(".")[0]) if COUNT.match(s) else None


def _brute_clean(file_rows, cell_rows):
    grid = _grid(cell_rows)
    status = _status(file_rows, grid)
    mapping = header_mapping()
    per_file = {}
    names_first_pos = {}
    for p, cause in status.items():
        if cause is not None:
            continue
        sheet = grid[p]["Quarterly Activity"]
        targets = [mapping.get(u, u) if u is not None else None for u in _unique(sheet[6])]
        for i, t in enumerate(targets):
            if t is not None:
                names_first_pos[t] = min(names_first_pos.get(t, i), i)
        per_file[p] = (targets, _period(sheet), sheet)
    fixed = {"OPE ID", "SchoolName", *measure_columns()}
    passthrough = sorted((n for n in names_first_pos if n not in fixed), key=lambda n: (names_first_pos[n], n))
    columns = ["OPE ID", "SchoolName", *passthrough, *measure_columns()]
    text_rows = []
    for p, (targets, period, sheet) in per_file.items():
        for n, cells in sheet.items():
            if n < 7:
                continue
            row = [p]
            for c in columns:
                row.append(cells[targets.index(c)] if c in targets and targets.index(c) < len(cells) else None)
            text_rows.append(tuple(row) + period)
    return columns, text_rows


def _typed(columns, row):
    amounts = {m for m in measure_columns() if "amount" in m}
    out = list(row[:1])
    for c, v in zip(columns, row[1:1 + len(columns)]):
        if c in amounts:
            out.append(_amount(v))
        elif c in set(measure_columns()):
            out.append(_count(v))
        else:
            out.append(v)
    return tuple(out) + row[1 + len(columns):]


def _cents(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + 0.0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def workbook_case(request, spark):
    root = os.environ["TEST_DATA_DIR"]
    folder = os.path.join(root, request.param)
    return (folder, *_tables(spark, folder))


def test_rejects_match(workbook_case):
    folder, files, cells, file_rows, cell_rows = workbook_case
    want = {p: c for p, c in _status(file_rows, _grid(cell_rows)).items() if c is not None}
    got = {r["path"]: r["cause"] for r in W.rejected_workbooks(files, cells).collect()}
    assert got == want


def test_periods_match(workbook_case):
    folder, files, cells, file_rows, cell_rows = workbook_case
    grid = _grid(cell_rows)
    want = {p: _period(grid[p]["Quarterly Activity"]) for p in _status(file_rows, grid)
            if p in grid and "Quarterly Activity" in grid[p]}
    got = {r["path"]: (r["Quarter_Start"], r["Quarter_End"]) for r in W.preamble_periods(files, cells).collect()}
    assert got == want


def test_clean_reports_match(workbook_case):
    folder, files, cells, file_rows, cell_rows = workbook_case
    columns, text_rows = _brute_clean(file_rows, cell_rows)
    want = normalise(_typed(columns, r) for r in set(text_rows))
    df = W.clean_reports(files, cells)
    assert df.columns == ["path", *columns, "Quarter_Start", "Quarter_End"]
    assert normalise(tuple(r) for r in df.collect()) == want


def test_consolidate_matches(workbook_case):
    folder, files, cells, file_rows, cell_rows = workbook_case
    columns, text_rows = _brute_clean(file_rows, cell_rows)
    amounts = {m for m in measure_columns() if "amount" in m}
    published = set()
    for r in text_rows:
        t = _typed(columns, r)
        values = dict(zip(columns, t[1:1 + len(columns)]))
        key = values["OPE ID"]
        values["OPE ID"] = None if key is None else key[:-2] if len(key) > 2 else ""
        row = [values.get(src) for src in PUBLISHED]
        row += [_cents(values[m]) if m in amounts else values[m] for m in measure_columns()]
        published.add(tuple(row) + t[1 + len(columns):] + ("2024-11-19 22:00:00",))
    df = R.consolidate_activity(files, cells, R.DEFAULT_RUN_TIME)
    assert normalise(tuple(r) for r in df.collect()) == normalise(published)


def test_union_by_position_keeps_distinct_rows(workbook_case):
    folder, files, cells, file_rows, cell_rows = workbook_case
    grid = _grid(cell_rows)
    status = _status(file_rows, grid)
    want = set()
    for p, cause in status.items():
        if cause is None:
            for n, row in grid[p]["Quarterly Activity"].items():
                if n >= 7:
                    want.add(tuple((row + [None] * 25)[:25]))
    got = R.union_reports_by_position(files, cells)
    assert normalise(tuple(r) for r in got.collect()) == normalise(want)


def test_header_names_number_repeats(spark):
    # Made-up header row for the test.
    cells = spark.createDataFrame(
        [("landing/ffel/b/x.xlsx", "Quarterly Activity", 6, ["OPE ID", "Recipients", "Recipients", None, "Recipients"])],
        "path string, sheet string, row_no int, cells array<string>",
    )
    files = spark.createDataFrame([("landing/ffel/b/x.xlsx", 1, None)], "path string, length bigint, modified timestamp")
    rows = W.header_cells(files, cells).orderBy("position").collect()
    assert [r["unique_name"] for r in rows] == ["OPE ID", "Recipients", "Recipients.1", None, "Recipients.2"]
    assert [r["column_name"] for r in rows][:3] == ["OPE ID", "ffel_subsidized_recipients", "ffel_unsubsidized_recipients"]


def test_accepted_names_follow_the_folder_rule(spark):
    # Made-up file listing for the test.
    paths = ["landing/ffel/b/a.xlsx", "landing/ffel/b/b.XLSX", "landing/ffel/b/c.txt", "landing/ffel/b/sub/d.xlsx",
             "landing/ffel/b/~$e.xlsx", "landing/ffel/b/f.xls", "landing/ffel/b/g.xlsx.bak", "other/h.xlsx"]
    files = spark.createDataFrame([(p, 1, None) for p in paths], "path string, length bigint, modified timestamp")
    got = sorted(r["path"] for r in W.accepted_workbooks(files).collect())
    assert got == ["landing/ffel/b/a.xlsx", "landing/ffel/b/f.xls", "landing/ffel/b/~$e.xlsx"]


def test_output_name_collisions(spark):
    # Made-up file listing for the test.
    paths = ["landing/ffel/b/a.xls", "landing/ffel/b/a.xlsx", "landing/ffel/b/q.xls.d.xls", "landing/ffel/c/a.xls"]
    files = spark.createDataFrame([(p, 1, None) for p in paths], "path string, length bigint, modified timestamp")
    got = {r["path"]: (r["output_name"], r["collides"]) for r in R.cleaned_output_names(files).collect()}
    assert got["landing/ffel/b/a.xls"] == ("cleaned_a.xlsx", True)
    assert got["landing/ffel/b/a.xlsx"] == ("cleaned_a.xlsx", True)
    assert got["landing/ffel/b/q.xls.d.xls"] == ("cleaned_q.xls.d.xlsx", False)
    assert got["landing/ffel/c/a.xls"] == ("cleaned_a.xlsx", False)


def test_load_summary_counts(workbook_case):
    folder, files, cells, file_rows, cell_rows = workbook_case
    grid = _grid(cell_rows)
    status = _status(file_rows, grid)
    columns, text_rows = _brute_clean(file_rows, cell_rows)
    amounts = {m for m in measure_columns() if "amount" in m}
    published = set()
    for r in text_rows:
        t = _typed(columns, r)
        values = dict(zip(columns, t[1:1 + len(columns)]))
        key = values["OPE ID"]
        values["OPE ID"] = None if key is None else key[:-2] if len(key) > 2 else ""
        row = [values.get(src) for src in PUBLISHED]
        row += [_cents(values[m]) if m in amounts else values[m] for m in measure_columns()]
        published.add(tuple(row) + t[1 + len(columns):])
    rows_read = sum(1 for p, c in status.items() if c is None for n in grid[p]["Quarterly Activity"] if n >= 7)
    got = R.load_summary(files, cells).first().asDict()
    assert got == {
        "files_listed": len(file_rows),
        "files_accepted": len(status),
        "files_rejected": sum(1 for c in status.values() if c is not None),
        "files_loaded": sum(1 for c in status.values() if c is None),
        "rows_read": rows_read,
        "rows_cleaned": len(set(text_rows)),
        "rows_published": len(published),
    }


def test_generated_code_of_consolidation_is_short_enough_to_compile(spark, sf_small, capsys):
    """The JVM only interprets methods of more than 8000 bytes."""
    files, cells, *_ = _tables(spark, sf_small)
    activity = R.consolidate_activity(files, cells, R.DEFAULT_RUN_TIME)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only generated while the query runs
    try:
        activity.select("*").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
