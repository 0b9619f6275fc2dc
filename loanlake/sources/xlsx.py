"""Decoding workbook files into cell grids on the executors.

``read_workbook_cells`` lists a folder with Spark's ``binaryFile`` source and decodes
each ``.xlsx`` file inside a ``mapInArrow`` task: an ``.xlsx`` file is a ZIP of XML
parts, read with ``zipfile`` and ``xml.etree``.  Only cell values are kept: shared and
inline strings, numbers as stored, booleans, cached formula results; a cell keeps its
column position even when cells before it are absent.  The output is one row per sheet
row, ``(path, sheet, row_no, cells)``, the grid every workbook job starts from, plus
an ``error`` column: a file that cannot be decoded yields one row with the reason and
no cells, so it lands in the rejects while the other files load.

Legacy ``.xls`` files are decoded only when the ``xlrd`` package is installed on the
executors; otherwise they are rejected with that reason.  Parallelism is one task
slice per file and a file must fit in one task (the ``binaryFile`` limit is 2 GiB).
"""

from __future__ import annotations

import io
import re
import sys
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from itertools import batched
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheet rows passed on at once, and decoded bytes of a file held in memory before they go to the task's disk.
BATCH_ROWS = 5_000
SPOOL_BYTES = 32 << 20

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_MAIN = f"{{{_NS['m']}}}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

# The functions of this module run inside Python tasks; shipping them by value means
# the executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMA = pa.schema({
    "path": pa.string(), "sheet": pa.string(), "sheet_no": pa.int32(), "row_no": pa.int32(),
    "cells": pa.list_(pa.string()), "error": pa.string(),
})
DECODED_SCHEMA = "path string, sheet string, sheet_no int, row_no int, cells array<string>, error string"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(z: zipfile.ZipFile, part: str, tag: str, parent: str) -> Iterator[ET.Element]:
    """The elements ``tag`` right under ``parent`` in a part, one by one: only the current one is in memory."""
    with z.open(part) as stream:
        above = None
        for event, node in ET.iterparse(stream, ("start", "end")):
            if event == "start" and node.tag == _MAIN + parent:
                above = node
            elif event == "end" and node.tag == _MAIN + tag and above is not None:
                yield node
                above.clear()


def _text_of(node) -> str:
    """Concatenated text of a string item: plain <t> or rich-text runs <r><t>."""
    return "".join(t.text or "" for t in node.iter(_MAIN + "t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text_of(si) for si in _elements(z, "xl/sharedStrings.xml", "si", "sst")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL)}
    out = []
    for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get(_REL_NS)]
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        out.append((sheet.get("name"), part))
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return None if node is None else _text_of(node)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return v.text


def decode_xlsx(data: bytes) -> Iterator[tuple[str, int, int, list[str | None]]]:
    """(sheet, sheet number, row number, cells) for every row of every sheet of an .xlsx file."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        for sheet_no, (name, part) in enumerate(_sheet_parts(z), start=1):
            next_row = 1
            for row in _elements(z, part, "row", "sheetData"):
                row_no = int(row.get("r")) if row.get("r") else next_row
                next_row = row_no + 1
                cells: dict[int, str | None] = {}
                next_col = 0
                for c in row.findall("m:c", _NS):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = _column_index(m.group(1)) if m else next_col
                    next_col = col + 1
                    cells[col] = _cell_value(c, shared)
                width = max(cells) + 1 if cells else 0
                yield name, sheet_no, row_no, [cells.get(i) for i in range(width)]


def _decode_xls(data: bytes) -> Iterator[tuple[str, int, int, list[str | None]]]:
    try:
        import xlrd  # only present where legacy workbooks must be read
    except ImportError:
        raise ValueError("legacy .xls needs the xlrd package on the executors")

    book = xlrd.open_workbook(file_contents=data)
    for sheet_no, sheet in enumerate(book.sheets(), start=1):
        for r in range(sheet.nrows):
            values = [None if v in ("", None) else str(v) for v in sheet.row_values(r)]
            yield sheet.name, sheet_no, r + 1, values


def _rows_of(path: str, data: bytes) -> Iterator[tuple[str, int, int, list[str | None]]]:
    legacy = path.endswith(".xls") and data[:2] != b"PK"  # many .xls files are zip packages all the same
    return _decode_xls(data) if legacy else decode_xlsx(data)


def _decode_file(path: str, data: bytes) -> Iterator[pa.RecordBatch]:
    """All rows of a file, or one row with the reason if any of it can't be decoded.

    Rows wait in a spool until the whole file is known to be sound.
    """
    with tempfile.SpooledTemporaryFile(SPOOL_BYTES) as spool:
        try:
            with pa.ipc.new_stream(pa.PythonFile(spool, "w"), _ARROW_SCHEMA) as out:
                for rows in batched(_rows_of(path, data), BATCH_ROWS):
                    sheet, sheet_no, row_no, cells = zip(*rows)
                    columns = [[path] * len(rows), sheet, sheet_no, row_no, cells, [None] * len(rows)]
                    out.write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA))
        except Exception as exc:  # a broken file becomes a reject, not a failed job
            yield pa.RecordBatch.from_pylist([{"path": path, "error": f"{type(exc).__name__}: {exc}"}], _ARROW_SCHEMA)
            return
        spool.seek(0)
        yield from pa.ipc.open_stream(pa.PythonFile(spool, "r"))


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield from _decode_file(path.as_py(), content.as_py() or b"")


def relative_path(root: str):
    """Column: the ``path`` URI of a binaryFile row with everything up to ``root/`` removed."""
    tail = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.substring_index(F.col("path"), tail, -1)


def list_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` as (path relative to root, length, modified); contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        relative_path(root).alias("path"), F.col("length"), F.col("modificationTime").alias("modified")
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Decoded cell grids of workbook files given as (path, content)."""
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def read_workbook_cells(spark: SparkSession, root: str, paths: DataFrame | None = None) -> DataFrame:
    """Decoded cell grids of the workbooks under ``root``.

    ``paths`` (relative to root, e.g. the accepted workbooks of a folder scan) narrows
    the files decoded.  Output: path (relative to root), sheet, row_no, cells, error.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rel = files.select(relative_path(root).alias("path"), "content")
    if paths is not None:
        rel = rel.join(paths.select("path"), "path", "left_semi")
    return decode_files(rel)


def decoded_cells(decoded: DataFrame) -> DataFrame:
    """The cell grid of the files that decoded: path, sheet, sheet_no, row_no, cells."""
    return decoded.where(F.col("error").isNull()).drop("error")


def first_sheets(cells: DataFrame) -> DataFrame:
    """Only the first sheet of each workbook (a grid without sheet numbers holds first sheets only)."""
    return cells.where(F.col("sheet_no") == 1) if "sheet_no" in cells.columns else cells


def decode_failures(decoded: DataFrame) -> DataFrame:
    """One row per file that could not be decoded, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", "error")
