"""Jobs and audits over the raw report workbooks (``report_files`` and ``report_cells``).

``clean_reports`` turns every valid workbook into typed rows; ``consolidate_activity``
turns those into the published activity table (campus suffix removed, load stamp
attached, duplicates across workbooks removed).  The audits explain what the two
steps did: which files were rejected and why, which cells did not parse, which rows
merged or repeated, and where workbooks disagree.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.numbers import COUNT_PATTERN, NUMBER_PATTERN, parse_amount, parse_count
from loanlake.functions.text import cleaned_output_name, key_suffix, strip_key_suffix
from loanlake.layouts import (
    AMOUNT_MEASURES,
    FIRST_DATA_ROW,
    LANDING_FOLDER_PATTERN,
    RAW_FOLDER_PATTERN,
    amount_columns,
    header_mapping,
    measure_columns,
)
from loanlake.operators.storage import materialize, publish_verified, work_folder, written
from loanlake.sources.tables import read_parquet, read_table
from loanlake.sources.xlsx import decoded_cells, list_workbook_files, read_workbook_cells
from loanlake.sources.xlsx_sink import write_workbooks
from loanlake.sources.workbooks import (
    ID_COLUMN,
    PERIOD_COLUMNS,
    accepted_workbooks,
    clean_reports,
    clean_text,
    header_cells,
    preamble_periods,
    rejected_workbooks,
    report_rows,
    type_measures,
    valid_facts,
    workbook_facts,
)

FILES = "report_files"
CELLS = "report_cells"

# Cleaned-report column -> published activity column.
PUBLISHED_NAMES = {
    ID_COLUMN: "ope_id",
    "SchoolName": "school_name",
    "State": "state",
    "Zip Code": "zip_code",
    "School Type": "school_type",
}
# Load stamp text layout and the run time the registered query uses for reproducible output.
LOAD_STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
DEFAULT_RUN_TIME = _dt.datetime(2024, 11, 19, 22, 0, 0, tzinfo=_dt.timezone.utc)
# Number of positional columns of the stacked report rows.
POSITION_COLUMNS = 25


def _amount_columns() -> set[str]:
    return {m for m in measure_columns() if any(m.endswith(a) for a in AMOUNT_MEASURES)}


def published_form(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed cleaned rows -> published layout without the load stamp.

    The campus suffix (last two characters) leaves the identifier and amounts are
    rounded to cents, as the cleaned workbooks store them.  Further columns of the
    reports follow under their own names, NULL for workbooks without them, and ``keep``
    columns come last.
    """
    amounts = _amount_columns()
    cols = []
    for src, dst in PUBLISHED_NAMES.items():
        c = F.col(src) if src in typed.columns else F.lit(None).cast("string")
        if src == ID_COLUMN:
            c = strip_key_suffix(c)
        cols.append(c.alias(dst))
    for m in measure_columns():
        c = F.col(m)
        cols.append((F.round(c, 2) if m in amounts else c).alias(m))
    cols += [F.col(PERIOD_COLUMNS[0]).alias("quarter_start"), F.col(PERIOD_COLUMNS[1]).alias("quarter_end")]
    known = {"path", *PUBLISHED_NAMES, *measure_columns(), *PERIOD_COLUMNS, *keep}
    return typed.select(*cols, *[F.col(f"`{c}`") for c in typed.columns if c not in known], *keep)


def load_stamp(run_time: _dt.datetime) -> str:
    """The load stamp of a run (UTC when the time carries a zone)."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(_dt.timezone.utc)
    return run_time.strftime(LOAD_STAMP_FORMAT)


def consolidate(typed: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """The published activity table from typed cleaned rows of all workbooks.

    Every row of the run gets the same load stamp (UTC), and rows equal in every
    published column count once, across workbooks.
    """
    return published_form(typed).withColumn("load_stamp", F.lit(load_stamp(run_time))).distinct()


def consolidate_activity(
    files: DataFrame, cells: DataFrame, run_time: _dt.datetime, facts: DataFrame | None = None
) -> DataFrame:
    """Workbooks -> published activity rows.

    Deduplication within a workbook is implied by the one across workbooks, so all
    data rows take a single distinct pass.
    """
    return consolidate(type_measures(clean_text(files, cells, facts)), run_time)


def run_consolidation(
    spark: SparkSession,
    files: DataFrame,
    cells: DataFrame,
    target: str,
    backup_dir: str,
    run_time: _dt.datetime | None = None,
    folder_pattern: str = LANDING_FOLDER_PATTERN,
) -> tuple[int, int]:
    """Rebuild and publish the activity table at ``target``.

    With no valid workbook the target is left alone and (0, 0) returned.  Otherwise
    the table is written to staging, its row count checked on read-back, and only
    then moved in (the previous version becomes a backup).  Returns the counts.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    facts = materialize(workbook_facts(files, cells, folder_pattern))
    if valid_facts(facts).limit(1).count() == 0:
        print("no valid report workbook found; the activity table is left unchanged")
        return 0, 0
    return publish_verified(spark, consolidate_activity(files, cells, run_time, facts), target, backup_dir, run_time)


def write_cleaned_workbooks(
    files: DataFrame, cells: DataFrame, dest_root: str, folder_pattern: str = LANDING_FOLDER_PATTERN
) -> DataFrame:
    """Write every valid report's cleaned rows as ``cleaned_<name>.xlsx`` beside its batch folder.

    Amounts are rounded to cents on export.  Workbooks whose output names collide in
    one folder (``a.xls`` beside ``a.xlsx``) are not written; a workbook of an earlier run is
    replaced.  All are written when this returns the manifest.
    """
    amounts = _amount_columns()
    clean = clean_reports(files, cells, materialize(workbook_facts(files, cells, folder_pattern)))
    clean = clean.select(*[F.round(c, 2).alias(c) if c in amounts else F.col(c) for c in clean.columns])
    names = cleaned_output_names(files, folder_pattern).where(~F.col("collides")).select("path", "output_name")
    named = clean.join(names, "path").withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    return materialize(write_workbooks(named.drop("path"), "folder", "output_name", dest_root))


def _folder_inputs(spark: SparkSession, raw_root: str):
    """Listing and cells of the accepted workbooks under a raw report folder, each decoded once."""
    files = list_workbook_files(spark, raw_root)
    accepted = accepted_workbooks(files, RAW_FOLDER_PATTERN).select("path")
    return files, decoded_cells(written(read_workbook_cells(spark, raw_root, accepted), "decoded_workbooks"))


def run_clean_reports(spark: SparkSession, raw_root: str, cleaned_root: str) -> tuple[DataFrame, DataFrame]:
    """Entry point: clean every report workbook under ``raw_root`` into ``cleaned_root``.

    Workbooks lie directly in the folder or in landing batches below it.  Returns (manifest
    of cleaned workbooks, all written by then, and rejected workbooks with their cause).
    """
    files, cells = _folder_inputs(spark, raw_root)
    manifest = write_cleaned_workbooks(files, cells, cleaned_root, RAW_FOLDER_PATTERN)
    rejects = workbook_facts(files, cells, RAW_FOLDER_PATTERN).where(F.col("cause").isNotNull())
    return manifest, rejects.select("path", "cause")


def run_consolidate_folder(
    spark: SparkSession, raw_root: str, target: str, backup_dir: str, run_time: _dt.datetime | None = None
) -> tuple[int, int]:
    """Entry point: rebuild and publish the activity table from the workbooks under ``raw_root``."""
    files, cells = _folder_inputs(spark, raw_root)
    return run_consolidation(spark, files, cells, target, backup_dir, run_time, RAW_FOLDER_PATTERN)


# --- audits ------------------------------------------------------------------------------


def amount_parse_failures(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per valid workbook and measure column: non-NULL cells that do not parse, and the smallest one."""
    text = clean_text(files, cells).distinct()
    amounts = _amount_columns()
    # Only the cells that fail leave the row; most rows have none.
    cells_of_row = F.array(
        *[
            F.when(
                F.col(m).isNotNull() & (parse_amount(m) if m in amounts else parse_count(m)).isNull(),
                F.struct(F.lit(m).alias("column_name"), F.col(m).alias("raw")),
            )
            for m in measure_columns()
        ]
    )
    failing = text.select("path", F.inline(F.array_compact(cells_of_row)))
    return failing.groupBy("path", "column_name").agg(
        F.count(F.lit(1)).alias("failures"), F.min("raw").alias("example")
    )


def _form_hashes(columns: list[str]) -> list[Column]:
    """128 bits that stand for a row's values, and for which of them are NULL."""
    parts = [p for c in columns for p in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit(1), *parts).alias("_h2")]


def campus_suffix_merges(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (school code, quarter): rows of different campus suffixes that became one published row."""
    typed = clean_reports(files, cells)
    key = F.col(ID_COLUMN)
    rows = typed.where(key.isNotNull() & (F.length(key) >= 3)).withColumn("suffix", key_suffix(key))
    form = published_form(rows, keep=("suffix",))
    values = [c for c in form.columns if c != "suffix"]
    narrow = form.select("ope_id", "quarter_start", "suffix", *_form_hashes(values))
    grouped = narrow.groupBy("ope_id", "quarter_start").agg(
        F.count_distinct("suffix").alias("suffixes"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_h1", "_h2").alias("_distinct"),
    )
    return grouped.select(
        F.col("ope_id").alias("school_code"),
        F.col("quarter_start").alias(PERIOD_COLUMNS[0]),
        "suffixes",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("merged"),
    ).where(F.col("merged") > 0)


def conflicting_reports(files: DataFrame, cells: DataFrame) -> DataFrame:
    """School-quarters that two or more workbooks report with different sets of figures."""
    typed = clean_reports(files, cells)
    rows = typed.where(F.col(ID_COLUMN).isNotNull() & F.col(PERIOD_COLUMNS[0]).isNotNull())
    school_quarter = ["school_code", PERIOD_COLUMNS[0]]
    figures = rows.select(
        strip_key_suffix(ID_COLUMN).alias("school_code"),
        F.col(PERIOD_COLUMNS[0]),
        "path",
        F.struct(*measure_columns()).alias("figures"),
    ).distinct()
    workbooks = figures.groupBy(*school_quarter).agg(F.count_distinct("path").alias("workbooks"))
    # Workbooks agree on a school-quarter exactly when each of its figures is in all of them.
    holders = figures.groupBy(*school_quarter, "figures").agg(F.count(F.lit(1)).alias("holders"))
    variants = holders.groupBy(*school_quarter).agg(
        F.count(F.lit(1)).alias("variants"), F.min("holders").alias("fewest")
    )
    return (
        workbooks.join(variants, school_quarter)
        .where((F.col("workbooks") >= 2) & (F.col("fewest") < F.col("workbooks")))
        .select(*school_quarter, "workbooks", "variants")
    )


def duplicate_rows_by_workbook(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per valid workbook: data rows read, rows left after in-file deduplication, rows shared with another workbook."""
    facts = materialize(workbook_facts(files, cells))
    valid = valid_facts(facts).select("path")
    read = (
        report_rows(cells)
        .select("path", "sheet", "row_no")
        .where(F.col("row_no") >= FIRST_DATA_ROW)
        .join(valid, "path", "left_semi")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("rows_read"))
    )
    text = clean_text(files, cells, facts).distinct()
    form = published_form(type_measures(text), keep=("path",))
    values = [c for c in form.columns if c != "path"]
    # Rows meet by a hash of their published form, not by its 27 columns; a form is in
    # another workbook when its smallest and largest path differ.
    forms = form.select("path", *_form_hashes(values))
    spread = forms.groupBy("_h1", "_h2").agg((F.min("path") != F.max("path")).alias("_other"))
    shared = forms.join(spread, ["_h1", "_h2"])
    per_file = shared.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows_distinct"),
        F.sum(F.when(F.col("_other"), 1).otherwise(0)).cast("bigint").alias("rows_shared"),
    )
    return valid.join(read, "path", "left").join(per_file, "path", "left").select(
        "path",
        F.coalesce("rows_read", F.lit(0).cast("bigint")).alias("rows_read"),
        F.coalesce("rows_distinct", F.lit(0).cast("bigint")).alias("rows_distinct"),
        F.coalesce("rows_shared", F.lit(0).cast("bigint")).alias("rows_shared"),
    )


def union_reports_by_position(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Data rows of all valid workbooks stacked by cell position (c0..c24), distinct."""
    facts = valid_facts(materialize(workbook_facts(files, cells))).select("path")
    body = report_rows(cells).where(F.col("row_no") >= FIRST_DATA_ROW).join(facts, "path", "left_semi")
    return body.select(
        *[F.try_element_at("cells", F.lit(i + 1)).alias(f"c{i}") for i in range(POSITION_COLUMNS)]
    ).distinct()


def cleaned_output_names(files: DataFrame, folder_pattern: str = LANDING_FOLDER_PATTERN) -> DataFrame:
    """Each accepted workbook's cleaned output name, flagged when two in one folder collide."""
    acc = accepted_workbooks(files, folder_pattern).withColumn("output_name", cleaned_output_name("name"))
    n = F.count(F.lit(1)).over(Window.partitionBy("folder", "output_name"))
    return acc.select("path", "output_name", (n > 1).alias("collides"))


def load_summary(files: DataFrame, cells: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """One row describing a consolidation run, from listing to published rows.

    Rows read come from the narrow row-number columns.  Different cleaned rows are counted
    by published form: the forms are the rows published, their counts add up to the rows
    cleaned.  Only the seven counts reach the driver.
    """
    facts = facts if facts is not None else materialize(workbook_facts(files, cells))
    loaded = valid_facts(facts).select("path")
    files_listed = files.count()
    accepted = facts.agg(
        F.count(F.lit(1)).alias("accepted"), F.count(F.when(F.col("cause").isNotNull(), 1)).alias("rejected")
    ).first()
    rows_read = (
        report_rows(cells)
        .select("path", "sheet", "row_no")
        .where(F.col("row_no") >= FIRST_DATA_ROW)
        .join(loaded, "path", "left_semi")
        .count()
    )
    published = published_form(clean_reports(files, cells, facts))
    forms = published.groupBy(*[F.col(f"`{c}`") for c in published.columns]).agg(F.count(F.lit(1)).alias("_rows"))
    counts = forms.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_cleaned"), F.count(F.lit(1)).alias("rows_published")
    ).first()
    row = (
        files_listed,
        accepted["accepted"],
        accepted["rejected"],
        accepted["accepted"] - accepted["rejected"],
        rows_read,
        counts["rows_cleaned"],
        counts["rows_published"],
    )
    return files.sparkSession.createDataFrame(
        [row],
        "files_listed bigint, files_accepted bigint, files_rejected bigint, files_loaded bigint, "
        "rows_read bigint, rows_cleaned bigint, rows_published bigint",
    )


# --- entry points: (spark, table folder) -> DataFrame -------------------------------------


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, FILES), read_table(spark, folder, CELLS)


def list_report_workbooks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; files a folder scan picks up: path, folder, name, extension, length, modified."""
    return accepted_workbooks(read_table(spark, folder, FILES))


def report_rejects_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; accepted workbooks that cannot be loaded, with the cause."""
    return rejected_workbooks(*_inputs(spark, folder))


def extract_report_periods_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per accepted workbook with a report sheet: the period found in preamble rows 2-6."""
    return preamble_periods(*_inputs(spark, folder))


def report_headers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; one row per header cell of each valid workbook: position, header, unique and target name."""
    return header_cells(*_inputs(spark, folder))


def clean_reports_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; every valid workbook's data rows as a typed, renamed table."""
    return clean_reports(*_inputs(spark, folder))


def consolidate_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the consolidated activity table into a fresh work folder and read it back."""
    files, cells = _inputs(spark, folder)
    work = work_folder(spark, "consolidate_activity")
    run_consolidation(spark, files, cells, f"{work}/dfparquet", f"{work}/backup", DEFAULT_RUN_TIME)
    return read_parquet(spark, f"{work}/dfparquet")


def sink_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned workbooks into a fresh work folder; returns the manifest of files written."""
    files, cells = _inputs(spark, folder)
    work = work_folder(spark, "cleaned_workbooks")
    return write_cleaned_workbooks(files, cells, work)


def amount_parse_failures_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per valid workbook and measure column: non-NULL cells that do not parse, and the smallest one."""
    return amount_parse_failures(*_inputs(spark, folder))


def campus_suffix_merges_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (school code, quarter): rows of different campus suffixes that became one published row."""
    return campus_suffix_merges(*_inputs(spark, folder))


def conflicting_reports_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; school-quarters that two or more workbooks report with different sets of figures."""
    return conflicting_reports(*_inputs(spark, folder))


def duplicate_rows_by_workbook_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per valid workbook: data rows read, rows left after in-file deduplication, rows shared with another workbook."""
    return duplicate_rows_by_workbook(*_inputs(spark, folder))


def union_reports_by_position_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; data rows of all valid workbooks stacked by cell position (c0..c24), distinct."""
    return union_reports_by_position(*_inputs(spark, folder))


def cleaned_output_names_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; each accepted workbook's cleaned output name, flagged when two in one folder collide."""
    return cleaned_output_names(read_table(spark, folder, FILES))


def file_outcomes(facts: DataFrame) -> DataFrame:
    """Per accepted workbook: ``loaded`` or ``rejected: <cause>``."""
    return facts.select("path", F.coalesce(F.concat(F.lit("rejected: "), "cause"), F.lit("loaded")).alias("outcome"))


def load_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row run summary; the per-file outcomes are written as a table beside it."""
    files, cells = _inputs(spark, folder)
    work = work_folder(spark, "load_summary")
    facts = materialize(workbook_facts(files, cells))
    file_outcomes(facts).write.parquet(f"{work}/file_outcomes")
    print(f"per-file outcomes of the run: {work}/file_outcomes")
    return load_summary(files, cells, facts)


# --- expected-result SQL over the table folder -------------------------------------------------

_ACCEPTED_SQL = "regexp_full_match(path, '^landing/ffel/[^/]+/[^/]*\\.(xls|xlsx)$')"

LIST_REPORT_WORKBOOKS_SQL = f"""
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name,
       regexp_extract(path, '\\.([^.]*)$', 1) AS extension, length, modified
FROM report_files WHERE {_ACCEPTED_SQL}
"""

REPORT_REJECTS_SQL = f"""
WITH a AS (SELECT path FROM report_files WHERE {_ACCEPTED_SQL}),
s AS (SELECT path, bool_or(sheet = 'Quarterly Activity') AS has_sheet,
             bool_or(sheet = 'Quarterly Activity' AND row_no = 6 AND list_contains(cells, 'OPE ID')) AS has_id
      FROM report_cells GROUP BY path)
SELECT a.path, CASE WHEN s.path IS NULL THEN 'unreadable' WHEN NOT s.has_sheet THEN 'missing_sheet'
                    WHEN NOT s.has_id THEN 'missing_ope_id' END AS cause
FROM a LEFT JOIN s USING (path)
WHERE s.path IS NULL OR NOT s.has_sheet OR NOT s.has_id
"""

CLEANED_OUTPUT_NAMES_SQL = f"""
WITH a AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
                  'cleaned_' || regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.xls$', '.xlsx') AS output_name
           FROM report_files WHERE {_ACCEPTED_SQL})
SELECT path, output_name, count(*) OVER (PARTITION BY folder, output_name) > 1 AS collides FROM a
"""

_VALID_SQL = f"""
SELECT path FROM report_files WHERE {_ACCEPTED_SQL}
INTERSECT
SELECT path FROM report_cells WHERE sheet = 'Quarterly Activity' AND row_no = 6 AND list_contains(cells, 'OPE ID')
"""

_PERIOD_PATTERN_SQL = "'\\(([0-9]{2}/[0-9]{2}/[0-9]{4})-([0-9]{2}/[0-9]{2}/[0-9]{4})\\)'"

EXTRACT_REPORT_PERIODS_SQL = f"""
WITH a AS (SELECT path FROM report_files WHERE {_ACCEPTED_SQL}),
q AS (SELECT DISTINCT path FROM report_cells WHERE sheet = 'Quarterly Activity'),
c AS (SELECT path, row_no, unnest(cells) AS cell, unnest(generate_series(1, len(cells))) AS pos
      FROM (SELECT DISTINCT path, row_no, cells FROM report_cells
            WHERE sheet = 'Quarterly Activity' AND row_no BETWEEN 2 AND 6)),
t AS (SELECT path, string_agg(cell, ' ' ORDER BY row_no, pos) AS txt FROM c WHERE cell IS NOT NULL GROUP BY path)
SELECT a.path, NULLIF(regexp_extract(t.txt, {_PERIOD_PATTERN_SQL}, 1), '') AS Quarter_Start,
       NULLIF(regexp_extract(t.txt, {_PERIOD_PATTERN_SQL}, 2), '') AS Quarter_End
FROM a JOIN q USING (path) LEFT JOIN t USING (path)
"""

_MAPPING_CASE_SQL = " ".join(
    "WHEN '" + k.replace("'", "''") + "' THEN '" + v + "'" for k, v in header_mapping().items()
)

REPORT_HEADERS_SQL = f"""
WITH v AS ({_VALID_SQL}),
h AS (SELECT DISTINCT r.path, r.cells FROM report_cells r JOIN v USING (path)
      WHERE r.sheet = 'Quarterly Activity' AND r.row_no = 6),
u AS (SELECT path, unnest(cells) AS header, unnest(generate_series(0, len(cells) - 1)) AS position FROM h),
n AS (SELECT *, row_number() OVER (PARTITION BY path, header ORDER BY position) AS k FROM u),
m AS (SELECT path, position, header,
             CASE WHEN header IS NULL THEN NULL WHEN k = 1 THEN header ELSE header || '.' || CAST(k - 1 AS VARCHAR) END AS unique_name
      FROM n)
SELECT path, CAST(position AS INTEGER) AS position, header, unique_name,
       CASE unique_name {_MAPPING_CASE_SQL} ELSE unique_name END AS column_name
FROM m
"""

UNION_REPORTS_BY_POSITION_SQL = (
    f"WITH v AS ({_VALID_SQL}) SELECT DISTINCT "
    + ", ".join(f"r.cells[{i + 1}] AS c{i}" for i in range(POSITION_COLUMNS))
    + " FROM report_cells r JOIN v USING (path) WHERE r.sheet = 'Quarterly Activity' AND r.row_no >= 7"
)

# Pass-through columns of the report layout, in sheet order, for the SQL below.
_PASSTHROUGH = ("State", "Zip Code", "School Type")
_CLEAN_COLUMNS = ["OPE ID", "SchoolName", *_PASSTHROUGH, *measure_columns()]


def _sql_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_typed(column: str) -> str:
    x = f"trim({_sql_ident(column)})"
    if column in _amount_columns():
        return f"CASE WHEN regexp_full_match({x}, '{NUMBER_PATTERN}') THEN CAST({x} AS DOUBLE) END"
    return f"CASE WHEN regexp_full_match({x}, '{COUNT_PATTERN}') THEN CAST(split_part({x}, '.', 1) AS BIGINT) END"


_CLEAN_TEXT_SQL = f"""
v AS ({_VALID_SQL}),
hdr AS (SELECT DISTINCT r.path, r.cells AS header FROM report_cells r JOIN v USING (path)
        WHERE r.sheet = 'Quarterly Activity' AND r.row_no = 6),
u AS (SELECT path, unnest(header) AS h, unnest(generate_series(1, len(header))) AS pos FROM hdr),
n AS (SELECT path, pos, h, row_number() OVER (PARTITION BY path, h ORDER BY pos) AS k FROM u),
t AS (SELECT path, pos,
             CASE WHEN h IS NULL THEN NULL WHEN k = 1 THEN h ELSE h || '.' || CAST(k - 1 AS VARCHAR) END AS uname FROM n),
tn AS (SELECT path, pos, CASE uname {_MAPPING_CASE_SQL} ELSE uname END AS tname FROM t),
posn AS (SELECT path, {", ".join(f"min(CASE WHEN tname = '{c}' THEN pos END) AS p{i}" for i, c in enumerate(_CLEAN_COLUMNS))}
         FROM tn GROUP BY path),
pc AS (SELECT path, row_no, unnest(cells) AS cell, unnest(generate_series(1, len(cells))) AS cpos
       FROM (SELECT DISTINCT r.path, r.row_no, r.cells FROM report_cells r JOIN v USING (path)
             WHERE r.sheet = 'Quarterly Activity' AND r.row_no BETWEEN 2 AND 6)),
ptxt AS (SELECT path, string_agg(cell, ' ' ORDER BY row_no, cpos) AS txt FROM pc WHERE cell IS NOT NULL GROUP BY path),
per AS (SELECT v.path, NULLIF(regexp_extract(ptxt.txt, {_PERIOD_PATTERN_SQL}, 1), '') AS Quarter_Start,
               NULLIF(regexp_extract(ptxt.txt, {_PERIOD_PATTERN_SQL}, 2), '') AS Quarter_End
        FROM v LEFT JOIN ptxt USING (path)),
d AS (SELECT DISTINCT r.path, r.row_no, r.cells FROM report_cells r JOIN v USING (path)
      WHERE r.sheet = 'Quarterly Activity' AND r.row_no >= 7),
txt AS (SELECT DISTINCT d.path, {", ".join(f"d.cells[posn.p{i}] AS {_sql_ident(c)}" for i, c in enumerate(_CLEAN_COLUMNS))},
               per.Quarter_Start, per.Quarter_End
        FROM d JOIN posn USING (path) JOIN per USING (path))
"""

CLEAN_REPORTS_SQL = (
    f"WITH {_CLEAN_TEXT_SQL} SELECT path, "
    + ", ".join(
        f"{_sql_typed(c)} AS {_sql_ident(c)}" if c in set(measure_columns()) else _sql_ident(c) for c in _CLEAN_COLUMNS
    )
    + ", Quarter_Start, Quarter_End FROM txt"
)

AMOUNT_PARSE_FAILURES_SQL = (
    f"WITH {_CLEAN_TEXT_SQL}, f AS ("
    + " UNION ALL ".join(
        f"SELECT path, '{m}' AS column_name, {_sql_ident(m)} AS raw FROM txt "
        f"WHERE {_sql_ident(m)} IS NOT NULL AND ({_sql_typed(m)}) IS NULL"
        for m in measure_columns()
    )
    + ") SELECT path, column_name, CAST(count(*) AS BIGINT) AS failures, min(raw) AS example FROM f GROUP BY path, column_name"
)

# Published form of every cleaned text row (path kept): suffix stripped, amounts rounded.
_PUBLISHED_COLUMNS = ["ope_id", "school_name", "state", "zip_code", "school_type", *measure_columns(),
                      "quarter_start", "quarter_end"]


def _sql_published(column: str) -> str:
    typed = _sql_typed(column)
    # Adding 0.0 turns a rounded -0.0 into 0.0, as Spark's round does.
    return f"(round({typed}, 2) + 0.0)" if column in _amount_columns() else typed


_PUBLISHED_SQL = (
    "pub AS (SELECT path, CASE WHEN \"OPE ID\" IS NULL THEN NULL "
    "ELSE left(\"OPE ID\", greatest(length(\"OPE ID\") - 2, 0)) END AS ope_id, "
    "\"OPE ID\" AS raw_id, SchoolName AS school_name, \"State\" AS state, \"Zip Code\" AS zip_code, "
    "\"School Type\" AS school_type, "
    + ", ".join(f"{_sql_published(m)} AS {m}" for m in measure_columns())
    + ", Quarter_Start AS quarter_start, Quarter_End AS quarter_end FROM txt)"
)
_PUBLISHED_ROW_SQL = "row(" + ", ".join(_PUBLISHED_COLUMNS) + ")"

CONSOLIDATE_ACTIVITY_SQL = (
    f"WITH {_CLEAN_TEXT_SQL}, {_PUBLISHED_SQL} SELECT DISTINCT "
    + ", ".join(_PUBLISHED_COLUMNS)
    + ", '2024-11-19 22:00:00' AS load_stamp FROM pub"
)

LOAD_SUMMARY_SQL = f"""
WITH {_CLEAN_TEXT_SQL}, {_PUBLISHED_SQL},
a AS (SELECT path FROM report_files WHERE {_ACCEPTED_SQL})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM report_files) AS files_listed,
       (SELECT CAST(count(*) AS BIGINT) FROM a) AS files_accepted,
       (SELECT CAST(count(*) AS BIGINT) FROM a) - (SELECT CAST(count(*) AS BIGINT) FROM v) AS files_rejected,
       (SELECT CAST(count(*) AS BIGINT) FROM v) AS files_loaded,
       (SELECT CAST(count(*) AS BIGINT) FROM report_cells r JOIN v USING (path)
         WHERE r.sheet = 'Quarterly Activity' AND r.row_no >= 7) AS rows_read,
       (SELECT CAST(count(*) AS BIGINT) FROM txt) AS rows_cleaned,
       (SELECT CAST(count(DISTINCT {_PUBLISHED_ROW_SQL}) AS BIGINT) FROM pub) AS rows_published
"""

CAMPUS_SUFFIX_MERGES_SQL = f"""
WITH {_CLEAN_TEXT_SQL}, {_PUBLISHED_SQL},
g AS (SELECT ope_id AS school_code, quarter_start AS Quarter_Start,
             CAST(count(DISTINCT right(raw_id, 2)) AS BIGINT) AS suffixes, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT {_PUBLISHED_ROW_SQL}) AS BIGINT) AS d
      FROM pub WHERE raw_id IS NOT NULL AND length(raw_id) >= 3 GROUP BY ope_id, quarter_start)
SELECT school_code, Quarter_Start, suffixes, rows, rows - d AS merged FROM g WHERE rows - d > 0
"""

_MEASURE_ROW_SQL = "row(" + ", ".join(_sql_typed(m) for m in measure_columns()) + ")"

CONFLICTING_REPORTS_SQL = f"""
WITH {_CLEAN_TEXT_SQL},
k AS (SELECT left("OPE ID", greatest(length("OPE ID") - 2, 0)) AS school_code, Quarter_Start, path,
             {_MEASURE_ROW_SQL} AS m
      FROM txt WHERE "OPE ID" IS NOT NULL AND Quarter_Start IS NOT NULL),
f AS (SELECT school_code, Quarter_Start, path, list(DISTINCT m ORDER BY m) AS figures FROM k
      GROUP BY school_code, Quarter_Start, path),
g AS (SELECT school_code, Quarter_Start, count(*) AS workbooks, count(DISTINCT figures) AS sets
      FROM f GROUP BY school_code, Quarter_Start),
var AS (SELECT school_code, Quarter_Start, count(DISTINCT m) AS variants FROM k GROUP BY school_code, Quarter_Start)
SELECT g.school_code, g.Quarter_Start, CAST(g.workbooks AS BIGINT) AS workbooks, CAST(var.variants AS BIGINT) AS variants
FROM g JOIN var USING (school_code, Quarter_Start) WHERE g.workbooks >= 2 AND g.sets > 1
"""

DUPLICATE_ROWS_BY_WORKBOOK_SQL = f"""
WITH {_CLEAN_TEXT_SQL}, {_PUBLISHED_SQL},
r AS (SELECT path, CAST(count(*) AS BIGINT) AS rows_read FROM report_cells JOIN v USING (path)
      WHERE sheet = 'Quarterly Activity' AND row_no >= 7 GROUP BY path),
s AS (SELECT path, count(DISTINCT path) OVER (PARTITION BY {", ".join(_PUBLISHED_COLUMNS)}) AS files FROM pub),
c AS (SELECT path, CAST(count(*) AS BIGINT) AS rows_distinct,
             CAST(count(*) FILTER (WHERE files > 1) AS BIGINT) AS rows_shared FROM s GROUP BY path)
SELECT v.path, COALESCE(r.rows_read, 0) AS rows_read, COALESCE(c.rows_distinct, 0) AS rows_distinct,
       COALESCE(c.rows_shared, 0) AS rows_shared
FROM v LEFT JOIN r USING (path) LEFT JOIN c USING (path)
"""

DISTINCT_ROWS_PER_WORKBOOK_SQL = f"WITH {_CLEAN_TEXT_SQL} SELECT * FROM txt"

ROUNDED_AMOUNTS_SQL = (
    f"WITH {_CLEAN_TEXT_SQL} SELECT path, \"OPE ID\", "
    + ", ".join(f"{_sql_published(m)} AS {m}" for m in amount_columns())
    + " FROM txt"
)

ROWS_WITH_LOAD_TIME_SQL = f"WITH c AS ({CLEAN_REPORTS_SQL}) SELECT *, '2024-11-19 22:00:00' AS Timestamp FROM c"
