"""The enrichment job and the reports that compare activity with the school directory.

``run_enrichment`` is the batch job: back up the activity table, join it to the
landed directory, and replace the enriched table, backing up the previous one.  The
reports below answer questions about that join (match rates, fan-out, unmatched
codes) without materialising the fanned-out join where a per-code aggregate suffices:
both sides are first reduced to one row per code, so the join that follows is small
whatever the size of the activity table, and a hot code costs one row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.text import blank_to_null, name_key
from loanlake.functions.numbers import dollars, ratio, sum_cents as row_cents
from loanlake.layouts import ACTIVITY_COLUMNS, PROGRAMS, measure_column, originated_columns, disbursed_columns
from loanlake.operators.enrich import enrich, enrich_as_of, enrich_latest
from loanlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, fits_broadcast
from loanlake.operators.linkage import similar_names
from loanlake.operators.storage import overwrite_with_backup, snapshot_table, work_folder
from loanlake.plans.common import sql_dollars, sql_programs_values, sql_row_cents
from loanlake.sources.tables import read_parquet, read_table, table_path

ACTIVITY = "loan_activity"
DIRECTORY = "school_directory"


def run_enrichment(
    spark: SparkSession,
    activity_path: str,
    directory_path: str,
    output_path: str,
    input_backup_dir: str,
    output_backup_dir: str,
    run_time: _dt.datetime | None = None,
    latest_directory: bool = False,
    as_of_quarter: bool = False,
) -> DataFrame:
    """Enrich the activity table with school addresses and publish the result.

    1. Copy the activity table to ``input_backup_dir/dfparquet_backup_<run time>``.
    2. Left join it to the directory (every directory row of a code, with
       ``latest_directory`` only the latest row per code, or with ``as_of_quarter`` the
       row that held when the activity's quarter ended).
    3. Replace ``output_path`` only once the new version is fully written and
       verified; a previous version moves to ``output_backup_dir`` first.

    Files that vanish between listing and reading are skipped.  Returns the published
    table as read back.
    """
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    snapshot_table(spark, activity_path, input_backup_dir, run_time)
    activity = read_parquet(spark, activity_path)
    directory = read_parquet(spark, directory_path, ignore_missing=True)
    join = enrich_as_of if as_of_quarter else enrich_latest if latest_directory else enrich
    joined = join(activity, directory)
    overwrite_with_backup(spark, joined, output_path, output_backup_dir, run_time)
    return read_parquet(spark, output_path)


def _enrichment_run(spark: SparkSession, folder: str, name: str, **how: bool) -> DataFrame:
    work = work_folder(spark, name)
    return run_enrichment(
        spark,
        table_path(folder, ACTIVITY),
        table_path(folder, DIRECTORY),
        f"{work}/result/joined_data",
        f"{work}/databackup",
        f"{work}/backup",
        **how,
    )


def enrich_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the enrichment job on a table folder, writing into a fresh work folder."""
    return _enrichment_run(spark, folder, "enrich_activity")


def enrich_activity_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job against the latest directory row per school (no fan-out)."""
    return _enrichment_run(spark, folder, "enrich_activity_latest", latest_directory=True)


def enrich_activity_as_of_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job with the address each school had when the quarter ended."""
    return _enrichment_run(spark, folder, "enrich_activity_as_of_quarter", as_of_quarter=True)


_STAMP_SQL = (
    "CASE WHEN regexp_full_match(a.load_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(epoch(try_strptime(a.load_stamp, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
)
_ACTIVITY_SELECT = ", ".join(f"a.{c}" for c in ACTIVITY_COLUMNS)

ENRICH_ACTIVITY_SQL = f"""
SELECT {_ACTIVITY_SELECT}, {_STAMP_SQL} AS Timestamp_unix,
       CAST(d.Address AS VARCHAR) AS Address, CAST(d.City AS VARCHAR) AS City,
       CAST(d.StateCode AS VARCHAR) AS StateCode, CAST(d.SchoolCode AS VARCHAR) AS SchoolCode
FROM loan_activity a LEFT JOIN school_directory d ON a.ope_id = d.SchoolCode
"""

LATEST_DIRECTORY_SQL = """
SELECT SchoolCode, SchoolName, Address, City, StateCode, ZipCode, Country, timestamp, event_time
FROM (SELECT *, row_number() OVER (PARTITION BY SchoolCode ORDER BY
        event_time DESC NULLS LAST, timestamp DESC NULLS LAST, Address ASC NULLS FIRST,
        City ASC NULLS FIRST, StateCode ASC NULLS FIRST, ZipCode ASC NULLS FIRST,
        Country ASC NULLS FIRST, SchoolName ASC NULLS FIRST) AS rn
      FROM school_directory WHERE SchoolCode IS NOT NULL)
WHERE rn = 1
"""

ENRICH_ACTIVITY_LATEST_DIRECTORY_SQL = f"""
WITH d AS ({LATEST_DIRECTORY_SQL})
SELECT {_ACTIVITY_SELECT}, {_STAMP_SQL} AS Timestamp_unix,
       d.Address, d.City, d.StateCode, d.SchoolCode
FROM loan_activity a LEFT JOIN d ON a.ope_id = d.SchoolCode
"""

ENRICH_ACTIVITY_AS_OF_QUARTER_SQL = f"""
WITH asked AS (
  SELECT DISTINCT ope_id, quarter_end,
         CASE WHEN regexp_full_match(quarter_end, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN epoch_us(try_strptime(quarter_end, '%m/%d/%Y')) + 86400000000 END AS day_end
  FROM loan_activity
), ranked AS (
  SELECT a.ope_id, a.quarter_end, d.*, coalesce(epoch_us(d.event_time) < a.day_end, false) AS in_time,
         row_number() OVER (PARTITION BY a.ope_id, a.quarter_end ORDER BY
           coalesce(epoch_us(d.event_time) < a.day_end, false) DESC,
           CASE WHEN epoch_us(d.event_time) < a.day_end THEN -epoch_us(d.event_time) ELSE epoch_us(d.event_time) END,
           timestamp DESC NULLS LAST, Address ASC NULLS FIRST, City ASC NULLS FIRST, d.StateCode ASC NULLS FIRST,
           ZipCode ASC NULLS FIRST, Country ASC NULLS FIRST, SchoolName ASC NULLS FIRST) AS rn
  FROM asked a JOIN school_directory d ON a.ope_id = d.SchoolCode WHERE d.event_time IS NOT NULL
)
SELECT {_ACTIVITY_SELECT}, {_STAMP_SQL} AS Timestamp_unix, r.Address, r.City, r.StateCode, r.SchoolCode, r.event_time,
       CASE WHEN r.SchoolCode IS NULL THEN NULL WHEN r.in_time THEN 'quarter' ELSE 'earliest' END AS as_of
FROM loan_activity a
LEFT JOIN ranked r ON a.ope_id = r.ope_id AND a.quarter_end IS NOT DISTINCT FROM r.quarter_end AND r.rn = 1
"""


# --- per-code summaries ------------------------------------------------------------------


def _activity_per_code(activity: DataFrame) -> DataFrame:
    """One row per ope_id text (NULL included): activity rows and originated cents."""
    return activity.groupBy("ope_id").agg(
        F.count(F.lit(1)).alias("activity_rows"), F.sum(row_cents(*originated_columns())).alias("o")
    )


def _directory_rows_per_code(directory: DataFrame) -> DataFrame:
    return (
        directory.where(F.col("SchoolCode").isNotNull())
        .groupBy(F.col("SchoolCode").cast("string").alias("SchoolCode"))
        .agg(F.count(F.lit(1)).alias("directory_rows"))
    )


def _join_codes(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join per-code tables; the directory side is broadcast once its size is proven small."""
    cond = left["ope_id"] == right["SchoolCode"]
    if fits_broadcast(right, DEFAULT_BROADCAST_MAX_ROWS):
        right = F.broadcast(right)
    return left.join(right, cond, how)


def unmatched_activity_codes(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Activity codes (NULL included) with no directory row: rows and originated amount."""
    per_code = _activity_per_code(activity)
    codes = _directory_rows_per_code(directory)
    return _join_codes(per_code, codes, "left_anti").select(
        "ope_id", "activity_rows", dollars("o").alias("amount_originated")
    )


UNMATCHED_ACTIVITY_CODES_SQL = f"""
SELECT ope_id, CAST(count(*) AS BIGINT) AS activity_rows, {sql_dollars(f'sum({sql_row_cents(originated_columns())})')} AS amount_originated
FROM loan_activity a
WHERE NOT EXISTS (SELECT 1 FROM school_directory d WHERE d.SchoolCode = a.ope_id)
GROUP BY ope_id
"""


def padded_code_matches(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Unmatched activity codes that would match once both sides are zero-padded to six digits."""
    unmatched = unmatched_activity_codes(activity, directory).where(F.col("ope_id").rlike("^[0-9]{1,6}$"))
    padded_dir = (
        directory.where(F.col("SchoolCode").rlike("^[0-9]{1,6}$"))
        .select(F.lpad("SchoolCode", 6, "0").alias("padded"))
        .distinct()
    )
    left = unmatched.withColumn("padded", F.lpad("ope_id", 6, "0"))
    if fits_broadcast(padded_dir, DEFAULT_BROADCAST_MAX_ROWS):
        padded_dir = F.broadcast(padded_dir)
    return left.join(padded_dir, "padded", "left_semi").select("ope_id", "padded", "activity_rows")


PADDED_CODE_MATCHES_SQL = """
WITH u AS (
  SELECT ope_id, CAST(count(*) AS BIGINT) AS activity_rows FROM loan_activity a
  WHERE NOT EXISTS (SELECT 1 FROM school_directory d WHERE d.SchoolCode = a.ope_id)
    AND regexp_full_match(ope_id, '[0-9]{1,6}')
  GROUP BY ope_id),
p AS (SELECT DISTINCT lpad(SchoolCode, 6, '0') AS padded FROM school_directory
      WHERE regexp_full_match(SchoolCode, '[0-9]{1,6}'))
SELECT u.ope_id, lpad(u.ope_id, 6, '0') AS padded, u.activity_rows
FROM u WHERE lpad(u.ope_id, 6, '0') IN (SELECT padded FROM p)
"""


def match_rate_by_quarter(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Per quarter_start: rows, rows with at least one directory match, and their share."""
    per = activity.groupBy("quarter_start", "ope_id").agg(F.count(F.lit(1)).alias("n"))
    codes = _directory_rows_per_code(directory).select("SchoolCode")
    joined = _join_codes(per, codes, "left")
    grouped = joined.groupBy("quarter_start").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("SchoolCode").isNotNull(), F.col("n")).otherwise(0)).alias("matched"),
    )
    return grouped.select(
        "quarter_start",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("matched").cast("bigint").alias("matched"),
        ratio(F.col("matched").cast("double"), "rows").alias("match_rate"),
    )


MATCH_RATE_BY_QUARTER_SQL = """
WITH m AS (SELECT quarter_start,
  EXISTS (SELECT 1 FROM school_directory d WHERE d.SchoolCode = a.ope_id) AS hit FROM loan_activity a)
SELECT quarter_start, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS match_rate
FROM m GROUP BY quarter_start
"""


def directory_fanout(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Codes with several directory rows, and the rows and amount they add to the enriched table."""
    codes = _directory_rows_per_code(directory).where(F.col("directory_rows") > 1)
    per_code = _activity_per_code(activity.where(F.col("ope_id").isNotNull()))
    joined = codes.join(per_code, codes["SchoolCode"] == per_code["ope_id"], "left")
    rows = F.coalesce(F.col("activity_rows"), F.lit(0).cast("bigint"))
    cents = F.coalesce(F.col("o"), F.lit(0).cast("bigint"))
    extra = F.col("directory_rows") - 1
    return joined.select(
        "SchoolCode",
        "directory_rows",
        rows.alias("activity_rows"),
        (rows * extra).alias("extra_rows"),
        dollars(cents * extra).alias("extra_amount"),
    )


DIRECTORY_FANOUT_SQL = f"""
WITH c AS (SELECT SchoolCode, count(*) AS directory_rows FROM school_directory
           WHERE SchoolCode IS NOT NULL GROUP BY SchoolCode HAVING count(*) > 1),
a AS (SELECT ope_id, count(*) AS n, sum({sql_row_cents(originated_columns())}) AS o
      FROM loan_activity WHERE ope_id IS NOT NULL GROUP BY ope_id)
SELECT c.SchoolCode, CAST(c.directory_rows AS BIGINT) AS directory_rows,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS activity_rows,
       CAST(COALESCE(a.n, 0) * (c.directory_rows - 1) AS BIGINT) AS extra_rows,
       {sql_dollars('COALESCE(a.o, 0) * (c.directory_rows - 1)')} AS extra_amount
FROM c LEFT JOIN a ON a.ope_id = c.SchoolCode
"""


def fanout_amount_check(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Row counts and originated totals before the join, after it, and against the latest directory.

    Computed from per-code aggregates: an activity code with ``m`` directory rows
    contributes ``max(1, m)`` copies to the enriched table and one to the latest join.
    """
    per_code = _activity_per_code(activity)
    codes = _directory_rows_per_code(directory)
    joined = _join_codes(per_code, codes, "left")
    copies = F.greatest(F.coalesce(F.col("directory_rows"), F.lit(0)), F.lit(1))
    # latest_per_school keeps one row per code, so each activity row appears once.
    o = F.coalesce(F.col("o"), F.lit(0).cast("bigint"))
    one = joined.agg(
        F.sum("activity_rows").alias("activity_rows"),
        F.sum(o).alias("before"),
        F.sum(F.col("activity_rows") * copies).alias("enriched_rows"),
        F.sum(o * copies).alias("after"),
        F.sum("activity_rows").alias("latest_rows"),
        F.sum(o).alias("latest"),
    )
    zero = F.lit(0).cast("bigint")
    return one.select(
        F.coalesce(F.col("activity_rows").cast("bigint"), zero).alias("activity_rows"),
        dollars(F.coalesce("before", zero)).alias("amount_before"),
        F.coalesce(F.col("enriched_rows").cast("bigint"), zero).alias("enriched_rows"),
        dollars(F.coalesce("after", zero)).alias("amount_after"),
        F.coalesce(F.col("latest_rows").cast("bigint"), zero).alias("latest_rows"),
        dollars(F.coalesce("latest", zero)).alias("amount_latest"),
    )


FANOUT_AMOUNT_CHECK_SQL = f"""
WITH e AS ({ENRICH_ACTIVITY_SQL}), l AS ({ENRICH_ACTIVITY_LATEST_DIRECTORY_SQL})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM loan_activity) AS activity_rows,
       (SELECT {sql_dollars(f'COALESCE(sum({sql_row_cents(originated_columns())}), 0)')} FROM loan_activity) AS amount_before,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS enriched_rows,
       (SELECT {sql_dollars(f'COALESCE(sum({sql_row_cents(originated_columns())}), 0)')} FROM e) AS amount_after,
       (SELECT CAST(count(*) AS BIGINT) FROM l) AS latest_rows,
       (SELECT {sql_dollars(f'COALESCE(sum({sql_row_cents(originated_columns())}), 0)')} FROM l) AS amount_latest
"""


# --- reports over the latest-directory enrichment ----------------------------------------


def state_totals(enriched: DataFrame) -> DataFrame:
    """Per directory state of an enriched table: rows, distinct schools and amounts."""
    return enriched.groupBy("StateCode").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.count_distinct("ope_id").alias("schools"),
        dollars(F.sum(row_cents(*originated_columns()))).alias("amount_originated"),
        dollars(F.sum(row_cents(*disbursed_columns()))).alias("amount_disbursed"),
    )


def amounts_by_state(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Per directory state (latest row per school): rows, schools and amounts."""
    return state_totals(enrich_latest(activity, directory))


AMOUNTS_BY_STATE_SQL = f"""
WITH e AS ({ENRICH_ACTIVITY_LATEST_DIRECTORY_SQL})
SELECT StateCode, CAST(count(*) AS BIGINT) AS activity_rows, CAST(count(DISTINCT ope_id) AS BIGINT) AS schools,
       {sql_dollars(f'sum({sql_row_cents(originated_columns())})')} AS amount_originated,
       {sql_dollars(f'sum({sql_row_cents(disbursed_columns())})')} AS amount_disbursed
FROM e GROUP BY StateCode
"""


def state_program_rollup(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Originated amounts by state and program, with state subtotals and a grand total."""
    return state_program_totals(enrich_latest(activity, directory))


def state_program_totals(enriched: DataFrame) -> DataFrame:
    """Rollup of originated amounts over (StateCode, program) of an enriched table."""
    rows = F.array(
        *[
            F.struct(F.lit(p).alias("program"), row_cents(measure_column(p, "amount_of_loans_originated")).alias("c"))
            for p in PROGRAMS
        ]
    )
    long = enriched.select("StateCode", F.inline(rows))
    rolled = long.rollup("StateCode", "program").agg(F.sum("c").alias("c"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "state_program").when(F.col("_g") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "StateCode", "program", dollars("c").alias("amount_originated"))


STATE_PROGRAM_ROLLUP_SQL = f"""
WITH e AS ({ENRICH_ACTIVITY_LATEST_DIRECTORY_SQL}),
l AS (SELECT e.StateCode, p.program,
        CASE p.program {' '.join(f"WHEN '{p}' THEN {sql_row_cents([measure_column(p, 'amount_of_loans_originated')])}" for p in PROGRAMS)} END AS c
      FROM e CROSS JOIN (VALUES {sql_programs_values()}) AS p(program))
SELECT 'state_program' AS level, StateCode, program, {sql_dollars('sum(c)')} AS amount_originated FROM l GROUP BY StateCode, program
UNION ALL
SELECT 'state', StateCode, NULL, {sql_dollars('sum(c)')} FROM l GROUP BY StateCode
UNION ALL
SELECT 'total', NULL, NULL, {sql_dollars('COALESCE(sum(c), 0)')} FROM l
"""


def state_mismatch(activity: DataFrame, directory: DataFrame) -> DataFrame:
    """Activity rows whose reported state differs from the latest directory state."""
    enriched = enrich_latest(activity, directory)
    a = F.upper(F.trim("state"))
    b = F.upper(F.trim("StateCode"))
    return enriched.where(F.col("state").isNotNull() & F.col("StateCode").isNotNull() & (a != b)).select(
        "ope_id", "quarter_start", "state", "StateCode"
    )


STATE_MISMATCH_SQL = f"""
WITH e AS ({ENRICH_ACTIVITY_LATEST_DIRECTORY_SQL})
SELECT ope_id, quarter_start, state, StateCode FROM e
WHERE state IS NOT NULL AND StateCode IS NOT NULL AND upper(trim(state)) <> upper(trim(StateCode))
"""


# --- entry points: (spark, table folder) -> DataFrame -------------------------------------


def _both(spark: SparkSession, folder: str):
    return read_table(spark, folder, ACTIVITY), read_table(spark, folder, DIRECTORY)


def unmatched_activity_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; activity codes (NULL included) with no directory row: rows and originated amount."""
    return unmatched_activity_codes(*_both(spark, folder))


def padded_code_matches_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; unmatched activity codes that would match once both sides are zero-padded to six digits."""
    return padded_code_matches(*_both(spark, folder))


def match_rate_by_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per quarter_start: rows, rows with at least one directory match, and their share."""
    return match_rate_by_quarter(*_both(spark, folder))


def directory_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; codes with several directory rows, and the rows and amount they add to the enriched table."""
    return directory_fanout(*_both(spark, folder))


def fanout_amount_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; row counts and originated totals before the join, after it, and against the latest directory."""
    return fanout_amount_check(*_both(spark, folder))


def state_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; activity rows whose reported state differs from the latest directory state."""
    return state_mismatch(*_both(spark, folder))


def state_program_rollup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; originated amounts by state and program, with state subtotals and a grand total."""
    return state_program_rollup(*_both(spark, folder))


# --- schools whose code is not in the directory ---------------------------------------------


def link_unmatched_schools(activity: DataFrame, directory: DataFrame, percent: int = 80) -> DataFrame:
    """The likely directory entry of each activity code that the directory lacks.

    Schools are compared by name within a state (trimmed, in upper case).  One row per code with
    a name similar enough: ``SchoolCode`` of the most similar one (of equally similar ones the
    smallest), that ``similarity``, and how many ``activity_rows`` have the code.

    Both sides are reduced to their distinct names before they meet, so that a school's number
    of rows doesn't matter.
    """
    codes = directory.select(F.col("SchoolCode").alias("ope_id")).where("ope_id is not null").distinct()
    state = lambda column: F.upper(blank_to_null(column))
    lost = activity.where("ope_id is not null").groupBy("ope_id", blank_to_null(name_key("school_name")).alias("name"), state("state").alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    lost = lost.join(codes, "ope_id", "left_anti")
    known = directory.where("SchoolCode is not null").groupBy(blank_to_null(name_key("SchoolName")).alias("name"), state("StateCode").alias("group")).agg(F.min("SchoolCode").alias("SchoolCode"))
    pairs = similar_names(lost, known, percent)
    pairs = pairs.join(known.withColumnRenamed("name", "right_name"), ["group", "right_name"]).withColumnRenamed("left_name", "name")
    best = lost.join(pairs, ["group", "name"]).groupBy("ope_id").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "SchoolCode")).alias("best"))
    rows = lost.groupBy("ope_id").agg(F.sum("rows").alias("activity_rows"))
    return best.join(rows, "ope_id").select("ope_id", "best.SchoolCode", (-F.col("best.far")).alias("similarity"), "activity_rows")


def link_unmatched_schools_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; the likely directory entry of each activity code that the directory lacks."""
    return link_unmatched_schools(read_table(spark, folder, ACTIVITY), read_table(spark, folder, DIRECTORY))


LINK_UNMATCHED_SCHOOLS_SQL = r"""
WITH a AS (
  SELECT ope_id, lower(trim(regexp_replace(school_name, '[\s\v\p{Z}]+', ' ', 'g'))) AS k, upper(trim(state)) AS st, count(*) AS n
  FROM loan_activity WHERE ope_id IS NOT NULL AND ope_id NOT IN (SELECT SchoolCode FROM school_directory WHERE SchoolCode IS NOT NULL)
  GROUP BY ALL
), d AS (
  SELECT lower(trim(regexp_replace(SchoolName, '[\s\v\p{Z}]+', ' ', 'g'))) AS k, upper(trim(StateCode)) AS st, min(SchoolCode) AS SchoolCode
  FROM school_directory WHERE SchoolCode IS NOT NULL GROUP BY ALL
), ag AS (
  SELECT *, list_distinct(list_transform(range(1, greatest(length(k) - 2, 1) + 1), lambda i: substr(k, i, 3))) AS g FROM a WHERE k <> '' AND st <> ''
), dg AS (
  SELECT *, list_distinct(list_transform(range(1, greatest(length(k) - 2, 1) + 1), lambda i: substr(k, i, 3))) AS g FROM d WHERE k <> '' AND st <> ''
), pairs AS (
  SELECT ope_id, SchoolCode, len(list_intersect(ag.g, dg.g)) AS i, len(ag.g) + len(dg.g) AS s
  FROM ag JOIN dg ON ag.st = dg.st
), best AS (
  SELECT ope_id, SchoolCode, i / (s - i) AS similarity, row_number() OVER (PARTITION BY ope_id ORDER BY i / (s - i) DESC, SchoolCode) AS rn
  FROM pairs WHERE 100 * i >= 80 * (s - i)
)
SELECT b.ope_id, b.SchoolCode, b.similarity, CAST((SELECT sum(n) FROM a WHERE a.ope_id = b.ope_id) AS BIGINT) AS activity_rows
FROM best b WHERE rn = 1
"""
