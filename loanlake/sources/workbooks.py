"""Report workbooks as Spark tables.

A workbook arrives decoded into a cell grid: one row per sheet row with
``(path, sheet, row_no, cells)`` (see :mod:`loanlake.sources.xlsx` for the decoder).
Everything after the grid runs as Spark expressions:

* the folder scan keeps ``.xls`` / ``.xlsx`` files lying directly in a landing batch
  folder (case-sensitive; sub-folders such as ``archive/`` are skipped);
* a workbook is *valid* when its ``Quarterly Activity`` sheet has a header cell
  ``OPE ID`` in row 6; other accepted workbooks are rejected with a cause;
* repeated header names are numbered left to right (``Recipients``, ``Recipients.1``,
  ...) and mapped to target columns, so a file with fewer programs or without a
  pass-through column still lines up by name;
* the reporting period comes from the preamble rows 2-6.

Per-workbook facts (header, period, status) are one small row per file; data rows
meet them through a join on ``path`` that is broadcast only when that per-file table
is proven small.  Only the distinct header names reach the driver, to fix the output
schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.numbers import parse_amount, parse_count
from loanlake.functions.text import file_name, folder_of, period_end, period_start
from loanlake.layouts import (
    AMOUNT_MEASURES,
    FIRST_DATA_ROW,
    HEADER_ROW,
    ID_HEADER,
    LANDING_FOLDER_PATTERN,
    PERIOD_ROWS,
    REPORT_SHEET,
    WORKBOOK_EXTENSIONS,
    header_mapping,
    measure_columns,
)
from loanlake.operators.joins import fits_broadcast
from loanlake.operators.storage import materialize

# Rejection causes, in the order they are tested.
CAUSE_UNREADABLE = "unreadable"
CAUSE_MISSING_SHEET = "missing_sheet"
CAUSE_MISSING_ID = "missing_ope_id"

# Cleaned-report names of the identifier and the period columns.
ID_COLUMN = ID_HEADER
PERIOD_COLUMNS = ("Quarter_Start", "Quarter_End")


def _workbook_pattern(folder_pattern: str = LANDING_FOLDER_PATTERN) -> str:
    exts = "|".join(WORKBOOK_EXTENSIONS)
    return folder_pattern + r"[^/]*\.(" + exts + r")$"


def accepted_workbooks(files: DataFrame, folder_pattern: str = LANDING_FOLDER_PATTERN) -> DataFrame:
    """Files a folder scan picks up: path, folder, name, extension, length, modified."""
    pattern = _workbook_pattern(folder_pattern)
    return files.where(F.col("path").rlike(pattern)).select(
        "path",
        folder_of("path").alias("folder"),
        file_name("path").alias("name"),
        F.regexp_extract("path", r"\.([^.]*)$", 1).alias("extension"),
        "length",
        "modified",
    )


# Per-workbook tables joined to the data rows hold about 250 bytes per file (path,
# column positions, period), so up to a million files (about 256 MB) are broadcast;
# beyond that the data rows are shuffled on their path instead.
PER_FILE_BROADCAST_MAX_ROWS = 1_000_000


def _per_path(df: DataFrame) -> DataFrame:
    """Broadcast a per-workbook table once its size is proven small."""
    return F.broadcast(df) if fits_broadcast(df, PER_FILE_BROADCAST_MAX_ROWS) else df


def workbook_facts(files: DataFrame, cells: DataFrame, folder_pattern: str = LANDING_FOLDER_PATTERN) -> DataFrame:
    """One row per accepted workbook with everything known before its data rows.

    Columns: path, has_sheet, cause (NULL when the workbook loads), header,
    unique_names, column_names, Quarter_Start, Quarter_End.  Built by one grouped
    pass over the cells (header and preamble rows picked out per workbook, combined
    map-side), so the large cell table is scanned once for all of them.

    Causes: ``unreadable`` (no decoded rows), ``missing_sheet`` (no report sheet),
    ``missing_ope_id`` (row 6 of that sheet has no cell exactly ``OPE ID``).
    """
    is_report = F.col("sheet") == REPORT_SHEET
    # Sheets per workbook need only the two narrow name columns.
    sheets = cells.select("path", "sheet").groupBy("path").agg(F.max(is_report.cast("int")).alias("has_sheet"))
    # Header and preamble rows: a pushed-down filter on the row number, so most of the
    # cell data is never decoded.
    top = report_rows(cells).where(F.col("row_no") <= HEADER_ROW)
    heads = top.groupBy("path").agg(
        F.first(F.when(F.col("row_no") == HEADER_ROW, F.col("cells")), ignorenulls=True).alias("header"),
        F.collect_list(
            F.when(F.col("row_no").between(PERIOD_ROWS[0], PERIOD_ROWS[1]), F.struct("row_no", "cells"))
        ).alias("preamble"),
    )
    flags = sheets.join(heads, "path", "left")
    accepted = accepted_workbooks(files, folder_pattern).select("path")
    joined = accepted.join(flags, "path", "left")
    has_id = F.coalesce(F.array_contains("header", ID_HEADER), F.lit(False))
    cause = (
        F.when(F.col("has_sheet").isNull(), F.lit(CAUSE_UNREADABLE))
        .when(F.col("has_sheet") == 0, F.lit(CAUSE_MISSING_SHEET))
        .when(~has_id, F.lit(CAUSE_MISSING_ID))
    )
    text = F.array_join(F.flatten(F.transform(F.array_sort("preamble"), lambda x: x["cells"])), " ")
    unique = _unique_names(F.col("header"))
    return joined.select(
        "path",
        F.coalesce(F.col("has_sheet"), F.lit(0)).alias("has_sheet"),
        cause.alias("cause"),
        "header",
        unique.alias("unique_names"),
        _target_names(unique).alias("column_names"),
        period_start(text).alias(PERIOD_COLUMNS[0]),
        period_end(text).alias(PERIOD_COLUMNS[1]),
    )


def workbook_status(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Every accepted workbook with its rejection cause (NULL when it loads)."""
    return workbook_facts(files, cells).select("path", "cause")


def rejected_workbooks(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Accepted workbooks that cannot be loaded, with the cause."""
    return workbook_status(files, cells).where(F.col("cause").isNotNull())


def report_rows(cells: DataFrame) -> DataFrame:
    """Rows of the report sheet only."""
    return cells.where(F.col("sheet") == REPORT_SHEET)


def _unique_names(header: Column) -> Column:
    """Number repeated names left to right: X, X.1, X.2, ... (NULL cells stay NULL)."""

    def earlier(h, i):
        return F.size(F.filter(F.slice(header, 1, i), lambda x: x == h))

    return F.transform(
        header,
        lambda h, i: F.when(
            h.isNotNull(),
            F.concat(
                h,
                F.when(earlier(h, i) > 0, F.concat(F.lit("."), earlier(h, i).cast("string"))).otherwise(F.lit("")),
            ),
        ),
    )


def _target_names(unique: Column) -> Column:
    mapping = header_mapping()
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.transform(unique, lambda u: F.coalesce(F.try_element_at(lookup, u), u))


def valid_facts(facts: DataFrame) -> DataFrame:
    """Facts of the workbooks that load."""
    return facts.where(F.col("cause").isNull())


def header_cells(files: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per header cell of each valid workbook: position, header, unique and target name."""
    h = valid_facts(workbook_facts(files, cells))
    z = F.arrays_zip(F.col("header").alias("header"), F.col("unique_names").alias("u"), F.col("column_names").alias("c"))
    return h.select("path", F.posexplode(z).alias("position", "z")).select(
        "path",
        F.col("position").cast("int").alias("position"),
        F.col("z.header").alias("header"),
        F.col("z.u").alias("unique_name"),
        F.col("z.c").alias("column_name"),
    )


def preamble_periods(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per accepted workbook with a report sheet: the period found in preamble rows 2-6.

    The non-NULL cells of those rows, in row then cell order, are joined by single
    spaces and searched for the first ``(MM/DD/YYYY-MM/DD/YYYY)``.
    """
    facts = workbook_facts(files, cells)
    return facts.where(F.col("has_sheet") == 1).select("path", *PERIOD_COLUMNS)


def data_rows(facts: DataFrame, cells: DataFrame, columns: list[str], names: str = "column_names") -> DataFrame:
    """Data rows (row 7 on) of valid workbooks with their period and column positions.

    ``_pos[i]`` is the 1-based cell position of ``columns[i]`` in the row's workbook
    (0 when absent), looked up in the ``names`` array of the facts (target names by
    default, or ``unique_names`` for the sheet's own header).  Positions are worked out
    once per workbook, on the small per-file table, so a data row only indexes its cells.
    """
    positions = F.array(*[F.array_position(names, F.lit(c)).cast("int") for c in columns])
    valid = valid_facts(facts).select("path", positions.alias("_pos"), *PERIOD_COLUMNS)
    body = report_rows(cells).where(F.col("row_no") >= FIRST_DATA_ROW).select("path", "row_no", "cells")
    return body.join(_per_path(valid), "path")


def header_names(headers: DataFrame, names: str = "unique_names") -> list[str]:
    """Distinct names of a header array over all workbooks, in order of first position."""
    rows = (
        headers.select(F.posexplode(names).alias("pos", "name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    return [r["name"] for r in sorted(rows, key=lambda r: (r["pos"], r["name"]))]


def sheet_text(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Data rows of valid workbooks under the sheet's own (disambiguated) header names, as text."""
    facts = materialize(workbook_facts(files, cells))
    columns = header_names(valid_facts(facts), "unique_names")
    return text_table(data_rows(facts, cells, columns, "unique_names"), columns)


def output_columns(headers: DataFrame) -> list[str]:
    """Target columns of the cleaned report, fixed from the distinct header names.

    Order: the identifier, SchoolName, pass-through columns in order of first position,
    the 20 measures, then the period.  Only distinct names reach the driver.
    """
    names = (
        headers.select(F.posexplode("column_names").alias("pos", "name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    fixed = {ID_COLUMN, "SchoolName", *measure_columns(), *PERIOD_COLUMNS}
    passthrough = [r["name"] for r in sorted(names, key=lambda r: (r["pos"], r["name"])) if r["name"] not in fixed]
    return [ID_COLUMN, "SchoolName", *passthrough, *measure_columns()]


def text_table(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Data rows (from :func:`data_rows` with the same ``columns``) as text columns, plus path and period.

    A row's cells are picked in one expression over an array.  With an expression for each
    column, the code that Spark generates is too long for the JVM to compile.
    """
    picked = F.transform("_pos", lambda pos: F.when(pos > 0, F.try_element_at("cells", pos)))
    return rows.select("path", picked.alias("_text"), *PERIOD_COLUMNS).select(
        "path", *[F.get("_text", F.lit(i)).alias(c) for i, c in enumerate(columns)], *PERIOD_COLUMNS
    )


def type_measures(text: DataFrame) -> DataFrame:
    """Amounts become doubles, counts bigints; unparseable text becomes NULL.

    Both are parsed as arrays, for the reason given in :func:`text_table`.
    """
    amounts = [m for m in measure_columns() if any(m.endswith(a) for a in AMOUNT_MEASURES)]
    counts = [m for m in measure_columns() if m not in amounts]
    typed = {m: F.get(name, F.lit(i)).alias(m) for name, group in (("_amounts", amounts), ("_counts", counts)) for i, m in enumerate(group)}
    others = [F.col(f"`{c}`") for c in text.columns if c not in typed]
    parsed = text.select(
        *others, F.transform(F.array(*amounts), parse_amount).alias("_amounts"), F.transform(F.array(*counts), parse_count).alias("_counts")
    )
    return parsed.select(*[typed[c] if c in typed else F.col(f"`{c}`") for c in text.columns])


def clean_text(files: DataFrame, cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Data rows of valid workbooks as text columns, before deduplication and typing.

    ``facts`` may pass per-file facts already computed for these inputs.
    """
    facts = facts if facts is not None else materialize(workbook_facts(files, cells))
    columns = output_columns(valid_facts(facts))
    return text_table(data_rows(facts, cells, columns), columns)


def clean_reports(files: DataFrame, cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every valid workbook's data rows as a typed, renamed table.

    Columns: path, OPE ID (text), SchoolName, pass-through columns, the 20 measures,
    Quarter_Start and Quarter_End.  Rows equal in every text cell within a workbook
    count once (before typing).  Every row from the first data row on is kept, a footer
    note or a row with only an identifier too.
    """
    return type_measures(clean_text(files, cells, facts).distinct())
