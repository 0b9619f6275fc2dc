"""Workbook files decoded on the executors, from hand-written workbook XML."""

from __future__ import annotations

import os
import zipfile

from loanlake.sources import workbooks as W
from loanlake.sources.xlsx import decode_failures, decoded_cells, list_workbook_files, read_workbook_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADER = ["OPE ID", "School", "State"] + [
    h for _ in range(4) for h in ("Recipients", "# of Loans Originated", "$ of Loans Originated",
                                   "# of Disbursements", "$ of Disbursements")
]


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def _report_sheet(shared: list[str]) -> str:
    def s(text):
        if text not in shared:
            shared.append(text)
        return shared.index(text)

    rows = [f'<row r="1"><c r="A1" t="s"><v>{s("Loan activity")}</v></c></row>',
            f'<row r="3"><c r="A3" t="inlineStr"><is><t>Quarter 1 (07/01/2005-09/30/2005)</t></is></c></row>']
    head = "".join(f'<c r="{_col(i)}6" t="s"><v>{s(h)}</v></c>' for i, h in enumerate(HEADER))
    rows.append(f'<row r="6">{head}</row>')
    # Made-up school row; C7 (State) is absent and one amount is text.
    data = '<c r="A7" t="inlineStr"><is><t>00420100</t></is></c><c r="B7" t="s"><v>' + str(s("North College")) + "</v></c>"
    data += "".join(f'<c r="{_col(i)}7"><v>{i}</v></c>' for i in range(3, len(HEADER)))
    data = data.replace('<c r="F7"><v>5</v></c>', '<c r="F7" t="inlineStr"><is><t>$1,200.00</t></is></c>')
    rows.append(f'<row r="7">{data}</row>')
    return "".join(rows)


def test_decode_and_clean_hand_written_workbooks(spark, scratch):
    batch = os.path.join(scratch, "landing", "ffel", "b1")
    os.makedirs(os.path.join(batch, "archive"))
    shared: list[str] = []
    body = _report_sheet(shared)
    _workbook(os.path.join(batch, "q1.xlsx"), {"Quarterly Activity": body, "Summary": '<row r="1"><c r="A1"><v>1</v></c></row>'}, shared)
    _workbook(os.path.join(batch, "archive", "q1.xlsx"), {"Quarterly Activity": body}, shared)
    with open(os.path.join(batch, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip archive")  # made-up corrupt file for the test
    with open(os.path.join(batch, "legacy.xls"), "wb") as f:
        f.write(b"\xd0\xcf\x11\xe0")  # made-up legacy header bytes for the test
    with open(os.path.join(batch, "notes.txt"), "w") as f:
        f.write("not a workbook")

    files = list_workbook_files(spark, scratch)
    accepted = W.accepted_workbooks(files)
    assert sorted(r["path"] for r in accepted.collect()) == [
        "landing/ffel/b1/broken.xlsx", "landing/ffel/b1/legacy.xls", "landing/ffel/b1/q1.xlsx"]

    decoded = read_workbook_cells(spark, scratch, accepted).cache()
    failures = {r["path"]: r["error"] for r in decode_failures(decoded).collect()}
    assert set(failures) == {"landing/ffel/b1/broken.xlsx", "landing/ffel/b1/legacy.xls"}
    cells = decoded_cells(decoded)
    grid = {(r["sheet"], r["row_no"]): r["cells"] for r in cells.collect()}
    assert grid[("Quarterly Activity", 7)][:3] == ["00420100", "North College", None]
    assert ("Quarterly Activity", 2) not in grid and grid[("Summary", 1)] == ["1"]

    rejects = {r["path"]: r["cause"] for r in W.rejected_workbooks(files, cells).collect()}
    assert rejects == {"landing/ffel/b1/broken.xlsx": "unreadable", "landing/ffel/b1/legacy.xls": "unreadable"}
    row = W.clean_reports(files, cells).collect()
    assert len(row) == 1
    r = row[0].asDict()
    assert (r["OPE ID"], r["SchoolName"], r["State"], r["Quarter_Start"], r["Quarter_End"]) == (
        "00420100", "North College", None, "07/01/2005", "09/30/2005")
    assert r["ffel_subsidized_recipients"] == 3 and r["ffel_subsidized_amount_of_loans_originated"] is None
    assert r["ffel_plus_amount_of_disbursements"] == float(len(HEADER) - 1)


def test_cleaned_workbooks_round_trip(spark, scratch):
    from pyspark.sql import functions as F

    from loanlake.functions.numbers import parse_amount
    from loanlake.layouts import measure_columns
    from loanlake.plans import reports as R
    from loanlake.sources.directory import directory_rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    files = spark.read.parquet(os.path.join(folder, "report_files.parquet"))
    cells = spark.read.parquet(os.path.join(folder, "report_cells.parquet"))
    manifest = R.write_cleaned_workbooks(files, cells, f"{scratch}/out").collect()
    clean = W.clean_reports(files, cells)
    assert sum(r["rows"] for r in manifest) == clean.count()
    assert all(r["output_name"].startswith("cleaned_") and r["output_name"].endswith(".xlsx") for r in manifest)

    decoded = decoded_cells(read_workbook_cells(spark, f"{scratch}/out"))
    header = [c for c in clean.columns if c != "path"]
    back = directory_rows(decoded, columns=header)
    amounts = [m for m in measure_columns() if "amount" in m]
    counts = [m for m in measure_columns() if m not in amounts]
    typed = back.select(
        *[parse_amount(c).alias(c) if c in amounts else F.col(c).cast("bigint").alias(c) if c in counts else F.col(c)
          for c in header]
    )
    want = clean.drop("path").select(*[F.round(c, 2).alias(c) if c in amounts else F.col(c) for c in header])
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_publish_directory_from_workbook_files(spark, scratch):
    from loanlake.sources.messages import parse_envelopes
    from loanlake.streaming.jobs import run_publish_directory

    # Made-up directory workbook for the test; the second sheet must be ignored.
    header = ["SchoolCode", "SchoolName", "Address", "City", "StateCode", "ZipCode", "Province", "Country", "PostalCode"]
    rows = [header, ["000042", "North College", "42 Main St", "Northfield", "VT", "05663", None, None, None],
            ["001002", "South College", None, "Southtown", None, None, None, "Canada", "K1A"]]
    body = "".join(
        f'<row r="{n + 1}">' + "".join(
            f'<c r="{_col(i)}{n + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(row) if v is not None
        ) + "</row>"
        for n, row in enumerate(rows)
    )
    os.makedirs(f"{scratch}/dir")
    _workbook(f"{scratch}/dir/codes.xlsx", {"SchoolCodeList": body, "Notes": '<row r="1"><c r="A1"><v>9</v></c></row>'}, [])
    sent = run_publish_directory(spark, f"{scratch}/dir", "school_directory", transport_folder=f"{scratch}/topic",
                                 send_time=1732053600.0)
    assert sent.count() == 2
    landed = parse_envelopes(spark.read.parquet(f"{scratch}/topic")).collect()
    got = {r["SchoolCode"]: (r["City"], r["StateCode"], r["Country"], r["timestamp"]) for r in landed}
    assert got == {"000042": ("Northfield", "VT", None, 1732053600.0), "001002": ("Southtown", None, "Canada", 1732053600.0)}


def test_folder_entry_points_clean_and_publish(spark, scratch):
    from loanlake.plans import reports as R

    batch = os.path.join(scratch, "raw", "landing", "ffel", "b1")
    os.makedirs(batch)
    shared: list[str] = []
    _workbook(os.path.join(batch, "q1.xlsx"), {"Quarterly Activity": _report_sheet(shared)}, shared)
    with open(os.path.join(batch, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip archive")  # made-up corrupt file for the test
    manifest, rejects = R.run_clean_reports(spark, f"{scratch}/raw", f"{scratch}/cleaned")
    assert [(r["output_name"], r["rows"]) for r in manifest.collect()] == [("cleaned_q1.xlsx", 1)]
    assert os.path.isfile(f"{scratch}/cleaned/landing/ffel/b1/cleaned_q1.xlsx")
    assert {r["path"]: r["cause"] for r in rejects.collect()} == {"landing/ffel/b1/broken.xlsx": "unreadable"}
    written, read_back = R.run_consolidate_folder(spark, f"{scratch}/raw", f"{scratch}/dfparquet", f"{scratch}/backup")
    assert written == read_back == 1
    row = spark.read.parquet(f"{scratch}/dfparquet").first()
    assert (row["ope_id"], row["school_name"], row["quarter_start"]) == ("004201", "North College", "07/01/2005")
