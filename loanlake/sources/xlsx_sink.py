"""Writing tables back out as workbooks, one ``.xlsx`` file per group, from executor tasks.

``write_workbooks`` groups a DataFrame by its file name and writes each group as one
sheet with a header row (``applyInPandas``: one group per task call, written straight
to the shared destination through ``pyarrow.fs``).  A file is written under a
temporary name and then renamed, which replaces a workbook of that name: a task that
stops midway leaves the earlier workbook whole.  The job returns a manifest: one row per file with its rows
and bytes.
A group must fit in one task and one sheet (1,048,576 rows).
"""

from __future__ import annotations

import io
import math
import sys
import uuid
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions of this module run inside Python tasks; shipping them by value means
# the executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHEET_ROWS = 1_048_576
MANIFEST_SCHEMA = "folder string, output_name string, rows bigint, bytes bigint"

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value) -> str:
    kind = type(value)
    if value is None or (kind is float and math.isnan(value)):
        return ""
    if kind is bool:
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if kind is int or kind is float:
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def workbook_bytes(columns: list[str], rows, sheet: str = "Sheet1") -> bytes:
    """An .xlsx file with one sheet: a header row, then ``rows`` (sequences of values, or a row's finished cells as text)."""
    letters = [_col_letters(i) for i in range(len(columns))]
    parts = ['<row r="1">', *(_cell(f"{c}1", v) for c, v in zip(letters, columns)), "</row>"]
    for n, row in enumerate(rows, start=2):
        cells = row if type(row) is str else "".join(_cell(f"{c}{n}", v) for c, v in zip(letters, row))
        parts.append(f'<row r="{n}">{cells}</row>')
    body = "".join(parts)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            f'<Relationships xmlns="{_PKG}"><Relationship Id="rId1" '
            f'Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
            f'<sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_PKG}"><Relationship Id="rId1" '
            f'Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{_MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


def _python_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _column_cells(letter: str, values: pd.Series, whole: bool) -> list[str]:
    """A column's cells from row 2 on, its type looked at once for numbers and each different text escaped once."""
    kind, items = values.dtype.kind, values.tolist()
    if kind in "iu" or kind == "f" and not whole:
        return [f'<c r="{letter}{n}"><v>{v!r}</v></c>' if v == v else "" for n, v in enumerate(items, 2)]
    if kind == "f":  # whole numbers with NULLs arrive as floats
        return [f'<c r="{letter}{n}"><v>{int(v)}</v></c>' if v == v else "" for n, v in enumerate(items, 2)]
    if all(v is None or type(v) is str for v in items):
        tails = {v: _cell("", v)[len('<c r="') :] for v in set(items)}
        return [f'<c r="{letter}{n}{tails[v]}' if v is not None else "" for n, v in enumerate(items, 2)]
    values = map(_python_value, items)
    return [_cell(f"{letter}{n}", int(v) if whole and v is not None else v) for n, v in enumerate(values, 2)]


def _writer(dest_root: str, columns: list[str], integral: set[str]):
    whole = [c in integral for c in columns]

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        import pyarrow.fs as pafs

        folder, name = pdf["_folder"].iloc[0], pdf["_output_name"].iloc[0]
        if len(pdf) >= MAX_SHEET_ROWS:
            raise ValueError(f"{folder}/{name} has {len(pdf)} rows, more than one sheet holds")
        cells = [_column_cells(_col_letters(i), pdf[c], w) for i, (c, w) in enumerate(zip(columns, whole))]
        rows = map("".join, zip(*cells))
        data = workbook_bytes(columns, rows)
        fs, base = pafs.FileSystem.from_uri(dest_root)
        target_dir = f"{base.rstrip('/')}/{folder}" if folder else base.rstrip("/")
        fs.create_dir(target_dir, recursive=True)
        final = f"{target_dir}/{name}"
        tmp = f"{target_dir}/.{name}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(data)
        fs.move(tmp, final)  # replaces an earlier run's workbook at once
        return pd.DataFrame([(folder, name, len(pdf), len(data))], columns=["folder", "output_name", "rows", "bytes"])

    return write


def write_workbooks(df: DataFrame, folder_col: str, name_col: str, dest_root: str) -> DataFrame:
    """Write each (folder, file name) group of ``df`` as ``<dest_root>/<folder>/<file name>``.

    ``dest_root`` is a URI every executor can reach (``file:///shared/...``, ``hdfs://...``,
    ``s3://...``).  Returns the manifest; the write runs when the manifest is computed.
    """
    columns = [c for c in df.columns if c not in (folder_col, name_col)]
    integral = {
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    }
    keyed = df.withColumn("_folder", F.col(folder_col)).withColumn("_output_name", F.col(name_col))
    return keyed.groupBy("_folder", "_output_name").applyInPandas(_writer(dest_root, columns, integral), MANIFEST_SCHEMA)
