"""The activity table kept current from arriving workbooks, and one run of the whole chain."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanlake.layouts import ACTIVITY_COLUMNS
from loanlake.operators.enrich import enrich
from loanlake.plans import reports as R
from loanlake.plans.refresh import run_refresh
from loanlake.sources.messages import parse_envelopes
from loanlake.sources.xlsx_sink import workbook_bytes
from loanlake.streaming.jobs import table_topic
from loanlake.streaming.reports import read_activity, read_skipped, start_report_stream
from tests.expected_sql import normalise

RUN_TIME = dt.datetime(2024, 11, 19, 22, tzinfo=dt.timezone.utc)
PERIOD = "Quarter 1 (07/01/2000-09/30/2000)"


def _workbook(header, *rows):
    """A made-up report workbook: five preamble rows, the header in row 6, then data."""
    return workbook_bytes(["Report", None, None, None], [[None], [PERIOD], [None], [None], header, *rows], "Quarterly Activity")


def _rows(table):
    return normalise(tuple(r) for r in table.collect())


def test_workbooks_are_read_once_and_their_rows_kept_once(spark, scratch):
    plain, wide = ["OPE ID", "School", "Recipients"], ["OPE ID", "School", "Lender Region", "Recipients"]
    north, south = ["00100200", "North College", "12"], ["00100300", "South College", "7"]
    first = [("raw/a.xlsx", _workbook(plain, north, south)), ("raw/cut.xlsx", _workbook(plain, north)[:200])]
    second = [
        ("raw/b.xls", _workbook(wide, ["00100300", "South College", None, "7"], ["00100300", "South College", "West", "7"])),
        ("raw/again.xlsx", first[0][1]),
        ("raw/notes.txt", b"no workbook"),
        ("raw/archive/old.xlsx", _workbook(plain, ["00999900", "Old College", "1"])),
    ]

    def run(name, *arrivals):
        arrived, root = f"{scratch}/{name}/files", f"{scratch}/{name}/table"
        for files in arrivals:
            spark.createDataFrame(files, "path string, content binary").coalesce(1).write.mode("append").parquet(arrived)
            stream = spark.readStream.schema("path string, content binary").parquet(arrived)
            start_report_stream(stream, root, f"{scratch}/{name}/checkpoint", None, RUN_TIME, r"^raw/").awaitTermination()
        return root

    root = run("in-order", first, second)
    table = read_activity(spark, root)
    got = table.select("ope_id", "ffel_subsidized_recipients", "quarter_start", "lender_region", "load_stamp").collect()
    stamp = "2024-11-19 22:00:00"
    assert sorted(map(tuple, got), key=str) == sorted(
        [("001002", 12, "07/01/2000", None, stamp), ("001003", 7, "07/01/2000", None, stamp), ("001003", 7, "07/01/2000", "West", stamp)],
        key=str,
    )
    assert [r["path"] for r in read_skipped(spark, root).collect()] == ["raw/cut.xlsx"]
    assert _rows(read_activity(spark, run("reversed", second, first))) == _rows(table)


def test_refresh_publishes_every_stage_and_keeps_the_last_version(spark, sf_small, scratch):
    files, cells = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("report_files", "report_cells"))
    source = table_topic(spark, sf_small)
    got = run_refresh(spark, files, cells, source, scratch, RUN_TIME)
    activity = R.consolidate_activity(files, cells, RUN_TIME)
    directory = parse_envelopes(spark.read.parquet(f"{sf_small}/directory_messages.parquet"))
    assert _rows(got) == _rows(enrich(activity, directory))
    assert sorted(os.listdir(f"{scratch}/metrics")) == ["amounts_by_quarter_program", "amounts_by_state"]

    again = run_refresh(spark, files, cells, source, scratch, RUN_TIME + dt.timedelta(days=1))
    assert again.count() == spark.read.parquet(f"{scratch}/backup/enriched/dfparquet_backup_20241120220000").count()
    assert again.select(F.min("load_stamp")).first()[0] == "2024-11-20 22:00:00"
    assert set(ACTIVITY_COLUMNS) <= set(again.columns)
