"""Single steps of the workbook and message jobs on hand-written tables, with the rows they must give."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest

from loanlake.layouts import CELLS_SCHEMA, ENVELOPE_SCHEMA
from loanlake.plans import steps
from loanlake.sources import xlsx_sink
from loanlake.streaming import jobs

PATH = "landing/ffel/b1/q1.xlsx"
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder with one made-up report: repeated measure headers, an unparseable amount, a short row."""
    root = str(tmp_path_factory.mktemp("tables"))
    header = ["OPE ID", "School", "Recipients", "$ of Loans Originated", "Recipients", "$ of Loans Originated"]
    grid = {2: ["Quarter 1 (07/01/2005-09/30/2005)"], 6: header,
            7: ["00100200", "North College", "12", " 1200.50 ", "3", "n/a"], 8: ["00100300", "South College", "7"]}
    cells = [{"path": PATH, "sheet": "Quarterly Activity", "row_no": n, "cells": row} for n, row in grid.items()]
    spark.createDataFrame([tuple(c.get(f) for f in CELLS_SCHEMA.fieldNames()) for c in cells], CELLS_SCHEMA).write.parquet(f"{root}/report_cells.parquet")
    files = spark.createDataFrame([(PATH, 10, dt.datetime(2024, 1, 1))], "path string, length long, modified timestamp")
    files.write.parquet(f"{root}/report_files.parquet")
    times = [dt.datetime(2024, 11, 19, 22, 0, 1, 500000, UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 250000, UTC), None]
    spark.createDataFrame([(t,) for t in times], "event_time timestamp").write.parquet(f"{root}/school_directory.parquet")
    envelopes = [(None, b"{}", "t", 0, n, t, 0) for n, t in enumerate(times)]
    spark.createDataFrame(envelopes, ENVELOPE_SCHEMA).write.parquet(f"{root}/directory_messages.parquet")
    return root


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*[f"`{c}`" for c in columns]).collect()), key=repr)


def test_report_sheet_rows(spark, folder):
    columns = ["OPE ID", "School", "Recipients", "$ of Loans Originated", "Recipients.1", "$ of Loans Originated.1"]
    assert _rows(steps.report_sheet_rows(spark, folder), *columns) == [
        ("00100200", "North College", "12", " 1200.50 ", "3", "n/a"), ("00100300", "South College", "7", None, None, None),
    ]


def test_renamed_report_rows(spark, folder):
    columns = ["OPE ID", "SchoolName", "ffel_subsidized_recipients", "ffel_unsubsidized_recipients"]
    assert _rows(steps.renamed_report_rows(spark, folder), *columns) == [
        ("00100200", "North College", "12", "3"), ("00100300", "South College", "7", None),
    ]


def test_amounts_cast(spark, folder):
    columns = ["OPE ID", "ffel_subsidized_amount_of_loans_originated", "ffel_unsubsidized_amount_of_loans_originated"]
    assert _rows(steps.amounts_cast(spark, folder), *columns) == [("00100200", 1200.5, None), ("00100300", None, None)]


def test_formatted_times(spark, folder):
    assert _rows(steps.formatted_times(spark, folder), "stamp", "suffix") == [
        ("1969-12-31 23:59:59", "19691231235959"), ("2024-11-19 22:00:01", "20241119220001"), (None, None),
    ]


def test_broker_time_epochs(spark, folder):
    assert _rows(steps.broker_time_epochs(spark, folder), "offset", "epoch_seconds") == [(0, 1732053601.5), (1, -0.75), (2, None)]


def test_message_rate_counts_malformed_messages(spark, tmp_path):
    at = dt.datetime(2024, 12, 1, 10, 0, 5, tzinfo=UTC)
    values = [b'{"SchoolCode": "1"}', b'{"SchoolCode": ', b"\xff", None, b"[]"]  # only the first one is a message
    rows = [(None, value, "t", 0, n, at, 0) for n, value in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/directory_messages.parquet")
    (row,) = jobs.directory_message_rate_job(spark, str(tmp_path)).collect()
    assert (row["messages"], row["malformed"]) == (5, 4)


def test_a_workbook_is_replaced_at_once_or_not_at_all(tmp_path, monkeypatch):
    write = xlsx_sink._writer(f"file://{tmp_path}", ["code"], set())
    group = lambda code: pd.DataFrame({"_folder": ["out"], "_output_name": ["a.xlsx"], "code": [code]})
    write(group("1"))
    workbook = tmp_path / "out" / "a.xlsx"
    first = workbook.read_bytes()
    with open(workbook, "rb") as reader:
        write(group("a longer code"))
        assert reader.read() == first  # who reads the earlier workbook still gets all of it
    second = workbook.read_bytes()
    assert second != first
    monkeypatch.setattr(xlsx_sink, "workbook_bytes", lambda *_: None)  # fails once the file is open
    with pytest.raises(TypeError):
        write(group("3"))
    assert workbook.read_bytes() == second


def test_a_workbook_column_is_written_as_a_whole(tmp_path, monkeypatch):
    values = {"loans": [1.0, None, 3.0], "amount": [0.5, 1e15, None], "school": ["A & B", None, "A & B"]}
    rows = pd.DataFrame({"_folder": "", "_output_name": "a.xlsx", **values})
    cell, calls = xlsx_sink._cell, []
    expected = xlsx_sink.workbook_bytes(list(values), [(1, 0.5, "A & B"), (None, 1e15, None), (3, None, "A & B")])
    monkeypatch.setattr(xlsx_sink, "_cell", lambda ref, value: (calls.append(ref), cell(ref, value))[1])
    xlsx_sink._writer(f"file://{tmp_path}", list(values), {"loans"})(rows)
    sheets = [zipfile.ZipFile(f).read("xl/worksheets/sheet1.xml") for f in (tmp_path / "a.xlsx", io.BytesIO(expected))]
    assert sheets[0] == sheets[1]
    assert len(calls) <= 5  # the header's three, and one for each different text
