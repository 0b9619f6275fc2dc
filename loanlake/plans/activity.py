"""Reports over the published activity table (``loan_activity``).

Each report is a function of the activity DataFrame plus a ``(spark, folder)`` entry
point that reads the table folder.  Sums of money are exact in cents; NULL measures
count as 0.  Groups are small (quarters, programs, schools), so every report is one
or two partially-aggregated shuffles over a pruned scan of the columns it needs.
The ``*_SQL`` constants state each report's result as a DuckDB query over the same
tables and serve as its check in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.numbers import dollars, ratio, sum_cents as row_cents, sum_longs as row_longs
from loanlake.functions.text import blank_to_null, name_key
from loanlake.functions.times import award_year, parse_period_date, text_to_epoch
from loanlake.layouts import (
    PROGRAMS,
    disbursed_columns,
    measure_column,
    measure_columns,
    originated_columns,
)
from loanlake.plans.common import (
    program_sums,
    sql_award_year,
    sql_cents,
    sql_dollars,
    sql_period_date,
    sql_programs_values,
    sql_row_cents,
    sql_row_longs,
    unpivot_programs,
)
from loanlake.sources.tables import read_table

ACTIVITY = "loan_activity"


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACTIVITY)


# --- quarter and program totals ----------------------------------------------------------


def quarter_program_totals(activity: DataFrame) -> DataFrame:
    """Per (quarter_start, quarter_end, program): rows and the sums of the program's five measures."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m, cents in (
        ("recipients", False),
        ("number_of_loans_originated", False),
        ("amount_of_loans_originated", True),
        ("number_of_disbursements", False),
        ("amount_of_disbursements", True),
    ):
        aggs += program_sums(m, cents)
    grouped = activity.groupBy("quarter_start", "quarter_end").agg(*aggs)
    long = unpivot_programs(
        grouped,
        ["quarter_start", "quarter_end", "rows"],
        {
            "recipients": "recipients",
            "loans": "number_of_loans_originated",
            "originated_cents": "amount_of_loans_originated",
            "disbursements": "number_of_disbursements",
            "disbursed_cents": "amount_of_disbursements",
        },
    )
    return long.select(
        "quarter_start",
        "quarter_end",
        "program",
        "rows",
        "recipients",
        "loans",
        dollars("originated_cents").alias("amount_originated"),
        "disbursements",
        dollars("disbursed_cents").alias("amount_disbursed"),
    )


def _program_sql_sum(measure: str, cents: bool) -> str:
    cases = " ".join(f"WHEN '{p}' THEN {measure_column(p, measure)}" for p in PROGRAMS)
    value = f"(CASE p.program {cases} END)"
    return f"sum({sql_cents(value)})" if cents else f"sum(COALESCE(CAST({value} AS BIGINT), 0))"


AMOUNTS_BY_QUARTER_PROGRAM_SQL = f"""
SELECT a.quarter_start, a.quarter_end, p.program,
       CAST(count(*) AS BIGINT) AS rows,
       CAST({_program_sql_sum('recipients', False)} AS BIGINT) AS recipients,
       CAST({_program_sql_sum('number_of_loans_originated', False)} AS BIGINT) AS loans,
       {sql_dollars(_program_sql_sum('amount_of_loans_originated', True))} AS amount_originated,
       CAST({_program_sql_sum('number_of_disbursements', False)} AS BIGINT) AS disbursements,
       {sql_dollars(_program_sql_sum('amount_of_disbursements', True))} AS amount_disbursed
FROM loan_activity a CROSS JOIN (VALUES {sql_programs_values()}) AS p(program)
GROUP BY a.quarter_start, a.quarter_end, p.program
"""


def average_loan_size(activity: DataFrame) -> DataFrame:
    """Per (quarter_start, program): loans, originated amount and the average loan size."""
    aggs = program_sums("number_of_loans_originated", False) + program_sums(
        "amount_of_loans_originated", True
    )
    grouped = activity.groupBy("quarter_start").agg(*aggs)
    long = unpivot_programs(
        grouped,
        ["quarter_start"],
        {"loans": "number_of_loans_originated", "originated_cents": "amount_of_loans_originated"},
    )
    amount = dollars("originated_cents")
    return long.select(
        "quarter_start",
        "program",
        "loans",
        amount.alias("amount_originated"),
        ratio(amount, "loans").alias("average"),
    )


AVERAGE_LOAN_SIZE_SQL = f"""
WITH t AS (
  SELECT a.quarter_start, p.program,
         CAST({_program_sql_sum('number_of_loans_originated', False)} AS BIGINT) AS loans,
         {sql_dollars(_program_sql_sum('amount_of_loans_originated', True))} AS amount_originated
  FROM loan_activity a CROSS JOIN (VALUES {sql_programs_values()}) AS p(program)
  GROUP BY a.quarter_start, p.program)
SELECT quarter_start, program, loans, amount_originated,
       CASE WHEN loans <> 0 THEN amount_originated / loans END AS average
FROM t
"""


def _with_award_year(activity: DataFrame) -> DataFrame:
    return activity.withColumn("award_year", award_year(parse_period_date("quarter_start"))).where(
        F.col("award_year").isNotNull()
    )


def award_year_program_totals(activity: DataFrame) -> DataFrame:
    """Per (award_year, program): loans, originated and disbursed amounts."""
    aggs = (
        program_sums("number_of_loans_originated", False)
        + program_sums("amount_of_loans_originated", True)
        + program_sums("amount_of_disbursements", True)
    )
    grouped = _with_award_year(activity).groupBy("award_year").agg(*aggs)
    long = unpivot_programs(
        grouped,
        ["award_year"],
        {
            "loans": "number_of_loans_originated",
            "originated_cents": "amount_of_loans_originated",
            "disbursed_cents": "amount_of_disbursements",
        },
    )
    return long.select(
        "award_year",
        "program",
        "loans",
        dollars("originated_cents").alias("amount_originated"),
        dollars("disbursed_cents").alias("amount_disbursed"),
    )


_AY = sql_award_year(sql_period_date("quarter_start"))

AWARD_YEAR_PROGRAM_TOTALS_SQL = f"""
WITH a AS (SELECT *, {_AY} AS award_year FROM loan_activity)
SELECT a.award_year, p.program,
       CAST({_program_sql_sum('number_of_loans_originated', False)} AS BIGINT) AS loans,
       {sql_dollars(_program_sql_sum('amount_of_loans_originated', True))} AS amount_originated,
       {sql_dollars(_program_sql_sum('amount_of_disbursements', True))} AS amount_disbursed
FROM a CROSS JOIN (VALUES {sql_programs_values()}) AS p(program)
WHERE a.award_year IS NOT NULL
GROUP BY a.award_year, p.program
"""


def activity_by_school_type(activity: DataFrame) -> DataFrame:
    """Per (trimmed school_type, award_year): rows, originated and disbursed amounts."""
    df = _with_award_year(activity).withColumn("school_type", blank_to_null("school_type"))
    return (
        df.groupBy("school_type", "award_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(row_cents(*originated_columns())).alias("o"),
            F.sum(row_cents(*disbursed_columns())).alias("d"),
        )
        .select(
            "school_type",
            "award_year",
            "rows",
            dollars("o").alias("amount_originated"),
            dollars("d").alias("amount_disbursed"),
        )
    )


_SQL_ORIG = sql_row_cents(originated_columns())
_SQL_DISB = sql_row_cents(disbursed_columns())

ACTIVITY_BY_SCHOOL_TYPE_SQL = f"""
WITH a AS (
  SELECT CASE WHEN length(trim(school_type)) > 0 THEN trim(school_type) END AS school_type,
         {_AY} AS award_year, {_SQL_ORIG} AS o, {_SQL_DISB} AS d
  FROM loan_activity)
SELECT school_type, award_year, CAST(count(*) AS BIGINT) AS rows,
       {sql_dollars('sum(o)')} AS amount_originated, {sql_dollars('sum(d)')} AS amount_disbursed
FROM a WHERE award_year IS NOT NULL
GROUP BY school_type, award_year
"""


# --- per-school reports ------------------------------------------------------------------


def school_quarter_totals(activity: DataFrame) -> DataFrame:
    """Per (ope_id, quarter_start, quarter_end): rows, recipients, originated and disbursed amounts."""
    return (
        activity.groupBy("ope_id", "quarter_start", "quarter_end")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(row_longs(*[measure_column(p, "recipients") for p in PROGRAMS])).alias("recipients"),
            F.sum(row_cents(*originated_columns())).alias("o"),
            F.sum(row_cents(*disbursed_columns())).alias("d"),
        )
        .select(
            "ope_id",
            "quarter_start",
            "quarter_end",
            "rows",
            "recipients",
            dollars("o").alias("amount_originated"),
            dollars("d").alias("amount_disbursed"),
        )
    )


SCHOOL_QUARTER_TOTALS_SQL = f"""
SELECT ope_id, quarter_start, quarter_end, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum({sql_row_longs([measure_column(p, 'recipients') for p in PROGRAMS])}) AS BIGINT) AS recipients,
       {sql_dollars(f'sum({_SQL_ORIG})')} AS amount_originated,
       {sql_dollars(f'sum({_SQL_DISB})')} AS amount_disbursed
FROM loan_activity
GROUP BY ope_id, quarter_start, quarter_end
"""

def top_schools_per_quarter(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` schools with the largest originated amount per quarter_start.

    Ties go to the smaller ope_id.  The rank filter lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle: every map task keeps at most ``k`` schools
    per quarter, so no quarter is ever sorted whole in one task.
    """
    totals = (
        activity.where(F.col("ope_id").isNotNull() & F.col("quarter_start").isNotNull())
        .groupBy("quarter_start", "ope_id")
        .agg(F.sum(row_cents(*originated_columns())).alias("o"))
    )
    w = Window.partitionBy("quarter_start").orderBy(F.col("o").desc(), F.col("ope_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "quarter_start", F.col("rank").cast("int").alias("rank"), "ope_id", dollars("o").alias("amount_originated")
    )


TOP_SCHOOLS_PER_QUARTER_SQL = f"""
WITH t AS (
  SELECT quarter_start, ope_id, sum({_SQL_ORIG}) AS o
  FROM loan_activity WHERE ope_id IS NOT NULL AND quarter_start IS NOT NULL
  GROUP BY quarter_start, ope_id),
r AS (SELECT *, row_number() OVER (PARTITION BY quarter_start ORDER BY o DESC, ope_id ASC) AS rk FROM t)
SELECT quarter_start, CAST(rk AS INTEGER) AS rank, ope_id, {sql_dollars('o')} AS amount_originated
FROM r WHERE rk <= 10
"""


def _school_quarter_cents(activity: DataFrame) -> DataFrame:
    return (
        activity.where(F.col("ope_id").isNotNull())
        .withColumn("q", parse_period_date("quarter_start"))
        .where(F.col("q").isNotNull())
        .groupBy("ope_id", "q")
        .agg(F.sum(row_cents(*originated_columns())).alias("o"))
    )


def school_quarter_change(activity: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of each school's originated amount.

    ``previous`` is the school's total for the quarter starting exactly three months
    earlier, found by an equi-join on (school, start - 3 months), so a report with an
    off-grid start in between does not hide it.  Both sides hold one row per school
    and quarter.
    """
    totals = _school_quarter_cents(activity)
    earlier = totals.select(F.col("ope_id").alias("_id"), F.col("q").alias("_q"), F.col("o").alias("p"))
    start = F.add_months(totals["q"], -3)
    joined = totals.join(earlier, (totals["ope_id"] == earlier["_id"]) & (start == earlier["_q"]), "left")
    amount = dollars("o")
    previous = dollars("p")
    change = amount - previous
    return joined.select(
        "ope_id",
        F.col("q").alias("quarter_start"),
        amount.alias("amount_originated"),
        previous.alias("previous"),
        change.alias("change"),
        ratio(change, previous).alias("change_ratio"),
    )


_SQL_Q = sql_period_date("quarter_start")

SCHOOL_QUARTER_CHANGE_SQL = f"""
WITH t AS (
  SELECT ope_id, q, sum(o) AS o FROM (
    SELECT ope_id, {_SQL_Q} AS q, {_SQL_ORIG} AS o FROM loan_activity WHERE ope_id IS NOT NULL)
  WHERE q IS NOT NULL GROUP BY ope_id, q),
j AS (
  SELECT t.ope_id, t.q, {sql_dollars('t.o')} AS amount_originated, {sql_dollars('p.o')} AS previous
  FROM t LEFT JOIN t AS p ON p.ope_id = t.ope_id AND p.q = t.q - INTERVAL 3 MONTH)
SELECT ope_id, CAST(q AS DATE) AS quarter_start, amount_originated, previous,
       amount_originated - previous AS change,
       CASE WHEN previous <> 0 THEN (amount_originated - previous) / previous END AS change_ratio
FROM j
"""


def school_growth_by_award_year(activity: DataFrame) -> DataFrame:
    """Year-over-year change of each school's originated amount by award year."""
    df = _with_award_year(activity.where(F.col("ope_id").isNotNull()))
    totals = df.groupBy("ope_id", "award_year").agg(F.sum(row_cents(*originated_columns())).alias("o"))
    first_year = F.split_part("award_year", F.lit("-"), F.lit(1)).cast("int")
    w = Window.partitionBy("ope_id").orderBy(first_year)
    with_prev = totals.select(
        "ope_id",
        "award_year",
        "o",
        F.when(F.lag(first_year).over(w) == first_year - 1, F.lag("o").over(w)).alias("p"),
    )
    amount = dollars("o")
    previous = dollars("p")
    return with_prev.select(
        "ope_id",
        "award_year",
        amount.alias("amount_originated"),
        previous.alias("previous"),
        (ratio(amount, previous) - F.lit(1.0)).alias("growth"),
    )


SCHOOL_GROWTH_BY_AWARD_YEAR_SQL = f"""
WITH t AS (
  SELECT ope_id, award_year, sum(o) AS o FROM (
    SELECT ope_id, {_AY} AS award_year, {_SQL_ORIG} AS o FROM loan_activity WHERE ope_id IS NOT NULL)
  WHERE award_year IS NOT NULL GROUP BY ope_id, award_year),
j AS (
  SELECT t.ope_id, t.award_year, {sql_dollars('t.o')} AS amount_originated, {sql_dollars('p.o')} AS previous
  FROM t LEFT JOIN t AS p ON p.ope_id = t.ope_id
   AND CAST(split_part(p.award_year, '-', 1) AS INTEGER) + 1 = CAST(split_part(t.award_year, '-', 1) AS INTEGER))
SELECT ope_id, award_year, amount_originated, previous,
       CASE WHEN previous <> 0 THEN amount_originated / previous - 1 END AS growth
FROM j
"""


def program_share_by_school(activity: DataFrame) -> DataFrame:
    """Each school's split of originated amounts across the four programs."""
    aggs = [F.sum(row_cents(measure_column(p, "amount_of_loans_originated"))).alias(p) for p in PROGRAMS]
    grouped = activity.where(F.col("ope_id").isNotNull()).groupBy("ope_id").agg(*aggs)
    total = sum((F.col(p) for p in PROGRAMS[1:]), F.col(PROGRAMS[0]))
    with_total = grouped.withColumn("_t", total)
    return with_total.select(
        "ope_id",
        dollars("_t").alias("total"),
        *[ratio(dollars(p), dollars("_t")).alias(f"share_{p}") for p in PROGRAMS],
    )


PROGRAM_SHARE_BY_SCHOOL_SQL = (
    "WITH t AS (SELECT ope_id, "
    + ", ".join(
        f"sum({sql_cents(measure_column(p, 'amount_of_loans_originated'))}) AS {p}" for p in PROGRAMS
    )
    + " FROM loan_activity WHERE ope_id IS NOT NULL GROUP BY ope_id), "
    + "u AS (SELECT *, "
    + " + ".join(PROGRAMS)
    + " AS tot FROM t) SELECT ope_id, "
    + sql_dollars("tot")
    + " AS total, "
    + ", ".join(
        f"CASE WHEN tot <> 0 THEN ({sql_dollars(p)}) / ({sql_dollars('tot')}) END AS share_{p}"
        for p in PROGRAMS
    )
    + " FROM u"
)


def disbursement_ratio_by_school(activity: DataFrame) -> DataFrame:
    """Per (ope_id, award_year): originated, disbursed and disbursed / originated."""
    df = _with_award_year(activity.where(F.col("ope_id").isNotNull()))
    grouped = df.groupBy("ope_id", "award_year").agg(
        F.sum(row_cents(*originated_columns())).alias("o"),
        F.sum(row_cents(*disbursed_columns())).alias("d"),
    )
    o = dollars("o")
    d = dollars("d")
    return grouped.select(
        "ope_id", "award_year", o.alias("amount_originated"), d.alias("amount_disbursed"), ratio(d, o).alias("ratio")
    )


DISBURSEMENT_RATIO_BY_SCHOOL_SQL = f"""
WITH t AS (
  SELECT ope_id, award_year, sum(o) AS o, sum(d) AS d FROM (
    SELECT ope_id, {_AY} AS award_year, {_SQL_ORIG} AS o, {_SQL_DISB} AS d
    FROM loan_activity WHERE ope_id IS NOT NULL)
  WHERE award_year IS NOT NULL GROUP BY ope_id, award_year)
SELECT ope_id, award_year, {sql_dollars('o')} AS amount_originated, {sql_dollars('d')} AS amount_disbursed,
       CASE WHEN o <> 0 THEN ({sql_dollars('d')}) / ({sql_dollars('o')}) END AS ratio
FROM t
"""


# --- coverage and data-quality reports ---------------------------------------------------


def reporting_coverage(activity: DataFrame) -> DataFrame:
    """Per quarter_start: rows and distinct non-NULL ope_id texts."""
    return activity.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ope_id").alias("schools")
    )


REPORTING_COVERAGE_SQL = """
SELECT quarter_start, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ope_id) AS BIGINT) AS schools
FROM loan_activity GROUP BY quarter_start
"""


def _quarters_per_school(activity: DataFrame) -> DataFrame:
    """Per school code: the set of valid quarter starts it reported.

    A set holds at most one entry per quarter of the covered time span, however many
    rows a school has, and is combined map-side.
    """
    return (
        activity.where(F.col("ope_id").isNotNull())
        .select("ope_id", parse_period_date("quarter_start").alias("q"))
        .where(F.col("q").isNotNull())
        .groupBy("ope_id")
        .agg(F.collect_set("q").alias("qs"))
    )


def new_schools_per_quarter(activity: DataFrame) -> DataFrame:
    """Per quarter: distinct schools and schools reporting for the first time."""
    rows = _quarters_per_school(activity).select(F.explode("qs").alias("q"), F.array_min("qs").alias("first"))
    return rows.groupBy("q").agg(
        F.count(F.lit(1)).alias("schools"), F.count(F.when(F.col("q") == F.col("first"), 1)).alias("new_schools")
    ).select(F.col("q").alias("quarter_start"), "schools", "new_schools")


NEW_SCHOOLS_PER_QUARTER_SQL = f"""
WITH p AS (SELECT DISTINCT ope_id, q FROM (
  SELECT ope_id, {_SQL_Q} AS q FROM loan_activity WHERE ope_id IS NOT NULL) WHERE q IS NOT NULL),
f AS (SELECT ope_id, min(q) AS q FROM p GROUP BY ope_id)
SELECT CAST(p.q AS DATE) AS quarter_start, CAST(count(*) AS BIGINT) AS schools,
       CAST(count(*) FILTER (WHERE f.q = p.q) AS BIGINT) AS new_schools
FROM p JOIN f USING (ope_id) GROUP BY p.q
"""


def school_reporting_gaps(activity: DataFrame) -> DataFrame:
    """Per school: first and last quarter, quarters reported and quarters missing in between."""
    grouped = _quarters_per_school(activity).select(
        "ope_id",
        F.array_min("qs").alias("first_quarter"),
        F.array_max("qs").alias("last_quarter"),
        F.size("qs").cast("bigint").alias("n"),
    )
    months = (F.year("last_quarter") * 12 + F.month("last_quarter")) - (
        F.year("first_quarter") * 12 + F.month("first_quarter")
    )
    steps = F.floor(months / F.lit(3)).cast("bigint")
    return grouped.select(
        "ope_id",
        "first_quarter",
        "last_quarter",
        F.col("n").alias("quarters_reported"),
        (steps + 1 - F.col("n")).alias("missing_quarters"),
    )


SCHOOL_REPORTING_GAPS_SQL = f"""
WITH g AS (
  SELECT ope_id, min(q) AS f, max(q) AS l, count(DISTINCT q) AS n FROM (
    SELECT ope_id, {_SQL_Q} AS q FROM loan_activity WHERE ope_id IS NOT NULL)
  WHERE q IS NOT NULL GROUP BY ope_id)
SELECT ope_id, CAST(f AS DATE) AS first_quarter, CAST(l AS DATE) AS last_quarter,
       CAST(n AS BIGINT) AS quarters_reported,
       CAST(floor(((year(l) * 12 + month(l)) - (year(f) * 12 + month(f))) / 3) + 1 - n AS BIGINT) AS missing_quarters
FROM g
"""


def period_validation(activity: DataFrame) -> DataFrame:
    """Distinct (quarter_start, quarter_end) pairs that are not a valid calendar quarter."""
    s = parse_period_date("quarter_start")
    e = parse_period_date("quarter_end")
    is_quarter = (F.dayofmonth(s) == 1) & F.month(s).isin(1, 4, 7, 10) & (e == F.last_day(F.add_months(s, 2)))
    problem = (
        F.when(F.col("quarter_start").isNull() | F.col("quarter_end").isNull(), F.lit("missing"))
        .when(s.isNull() | e.isNull(), F.lit("unparseable"))
        .when(~is_quarter, F.lit("not_quarter"))
    )
    return (
        activity.select("quarter_start", "quarter_end")
        .groupBy("quarter_start", "quarter_end")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("quarter_start", "quarter_end", problem.alias("problem"), "rows")
        .where(F.col("problem").isNotNull())
    )


_SQL_E = sql_period_date("quarter_end")

PERIOD_VALIDATION_SQL = f"""
WITH g AS (SELECT quarter_start, quarter_end, count(*) AS rows FROM loan_activity GROUP BY ALL),
d AS (SELECT *, {_SQL_Q} AS s, {_SQL_E} AS e FROM g),
c AS (SELECT quarter_start, quarter_end, rows,
  CASE WHEN quarter_start IS NULL OR quarter_end IS NULL THEN 'missing'
       WHEN s IS NULL OR e IS NULL THEN 'unparseable'
       WHEN NOT (day(s) = 1 AND month(s) IN (1, 4, 7, 10)
                 AND e = CAST(last_day(s + INTERVAL 2 MONTH) AS DATE)) THEN 'not_quarter' END AS problem
  FROM d)
SELECT quarter_start, quarter_end, problem, CAST(rows AS BIGINT) AS rows FROM c WHERE problem IS NOT NULL
"""


def activity_profile(activity: DataFrame) -> DataFrame:
    """One row per measure column: filled, nulls, min, max and exact total."""
    amounts = set(originated_columns() + disbursed_columns())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in measure_columns():
        total = F.sum(F.round(F.col(c) * 100).cast("bigint")) if c in amounts else F.sum(F.col(c).cast("bigint"))
        aggs += [
            F.count(c).alias(f"{c}__filled"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
            total.alias(f"{c}__total"),
        ]
    one = activity.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__filled").alias("filled"),
                (F.col("_rows") - F.col(f"{c}__filled")).alias("nulls"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                (dollars(f"{c}__total") if c in amounts else F.col(f"{c}__total").cast("double")).alias("total"),
            )
            for c in measure_columns()
        ]
    )
    return one.select(F.inline(rows))


ACTIVITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS filled, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, "
    + (
        f"CAST(sum(CAST(round({c} * 100) AS BIGINT)) AS DOUBLE) / 100"
        if c in set(originated_columns() + disbursed_columns())
        else f"CAST(sum({c}) AS DOUBLE)"
    )
    + f" AS total FROM loan_activity"
    for c in measure_columns()
)


def ope_id_format_audit(activity: DataFrame) -> DataFrame:
    """Rows and distinct codes per shape of ope_id: null, empty, six_digits, digits, other."""
    k = F.col("ope_id")
    cls = (
        F.when(k.isNull(), "null")
        .when(k == "", "empty")
        .when(k.rlike("^[0-9]{6}$"), "six_digits")
        .when(k.rlike("^[0-9]+$"), "digits")
        .otherwise("other")
    )
    return activity.groupBy(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ope_id").alias("distinct_codes")
    )


OPE_ID_FORMAT_AUDIT_SQL = """
SELECT class, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ope_id) AS BIGINT) AS distinct_codes
FROM (SELECT ope_id, CASE WHEN ope_id IS NULL THEN 'null' WHEN ope_id = '' THEN 'empty'
  WHEN regexp_full_match(ope_id, '[0-9]{6}') THEN 'six_digits'
  WHEN regexp_full_match(ope_id, '[0-9]+') THEN 'digits' ELSE 'other' END AS class FROM loan_activity)
GROUP BY class
"""


def school_name_conflicts(activity: DataFrame) -> DataFrame:
    """School codes reported under two or more names once case and spacing are ignored.

    The set of a code's name keys holds one entry per spelling, combined map-side.
    """
    keys = (
        activity.where(F.col("ope_id").isNotNull() & F.col("school_name").isNotNull())
        .groupBy("ope_id")
        .agg(F.collect_set(name_key("school_name")).alias("ks"))
    )
    return keys.where(F.size("ks") >= 2).select(
        "ope_id", F.size("ks").cast("bigint").alias("names"), F.array_sort("ks").alias("example_names")
    )


SCHOOL_NAME_CONFLICTS_SQL = r"""
WITH p AS (SELECT DISTINCT ope_id, lower(trim(regexp_replace(school_name, '[\s\v\p{Z}]+', ' ', 'g'))) AS k
  FROM loan_activity WHERE ope_id IS NOT NULL AND school_name IS NOT NULL)
SELECT ope_id, CAST(count(*) AS BIGINT) AS names, list_sort(list(k)) AS example_names
FROM p GROUP BY ope_id HAVING count(*) >= 2
"""


def sample_per_group(rows: DataFrame, groups: list[str], n: int = 5) -> DataFrame:
    """``n`` rows of each group, or all if it has fewer, every distinct row with the same chance; ``group_rows`` counts them.

    A row's hash decides, so the same rows give the same sample whatever their order.  Every
    task keeps its own first ``n`` of a group before the shuffle.  NULLs form a group.
    """
    distinct, columns = rows.distinct(), [F.col(c) for c in rows.columns]
    # The hash passes over NULLs, so their places are hashed too.
    by_chance = Window.partitionBy(*groups).orderBy(F.xxhash64(*columns, *[c.isNull() for c in columns]), *columns)
    drawn = distinct.withColumn("_rank", F.row_number().over(by_chance)).where(F.col("_rank") <= n).drop("_rank")
    sizes = distinct.groupBy(*[F.col(g).alias("_" + g) for g in groups]).agg(F.count(F.lit(1)).alias("group_rows"))
    same = [F.col(g).eqNullSafe(F.col("_" + g)) for g in groups]
    return drawn.join(sizes, same).drop(*["_" + g for g in groups])


def preview(activity: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending (NULL first).

    A top-k sort: each partition keeps its own first ``n`` and only those are merged.
    """
    return activity.orderBy(*[F.col(c).asc_nulls_first() for c in activity.columns]).limit(n)


def latest_load_time(activity: DataFrame) -> DataFrame:
    """One row: the greatest load time as whole epoch seconds; NULL when none parses."""
    return activity.agg(F.max(text_to_epoch("load_stamp")).alias("max_timestamp_unix"))


LATEST_LOAD_TIME_SQL = """
SELECT CAST(max(epoch(try_strptime(load_stamp, '%Y-%m-%d %H:%M:%S'))) AS BIGINT) AS max_timestamp_unix
FROM loan_activity
WHERE regexp_full_match(load_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR load_stamp IS NULL
"""


# --- approximate reports for very large tables -------------------------------------------

# Nominal entries of the theta sketches: exact below this many distinct values, and
# within about 1% relative error above it.
SKETCH_LG_NOMINAL_ENTRIES = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str):
    """Estimated distinct non-NULL texts of a column, from a mergeable theta sketch.

    The sketch skips empty strings, so every value gets a one-character prefix first:
    distinct texts stay distinct and '' is counted like any other code.
    """
    keyed = F.concat(F.lit("#"), F.col(c))
    return F.theta_sketch_estimate(F.theta_sketch_agg(keyed, SKETCH_LG_NOMINAL_ENTRIES)).cast("bigint")


def approx_schools_per_quarter(activity: DataFrame) -> DataFrame:
    """Approximate distinct schools per quarter_start, from mergeable theta sketches."""
    return activity.groupBy("quarter_start").agg(approx_distinct("ope_id").alias("schools"))


def approx_amount_quantiles(activity: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of per-row originated amounts per program."""
    qs = [0.25, 0.5, 0.75, 0.99]
    aggs = []
    for p in PROGRAMS:
        c = measure_column(p, "amount_of_loans_originated")
        aggs += [
            F.percentile_approx(c, qs, QUANTILE_ACCURACY).alias(f"{p}__q"),
            F.count(c).alias(f"{p}__n"),
        ]
    one = activity.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("program"),
                F.col(f"{p}__n").alias("n"),
                *[F.col(f"{p}__q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
            )
            for p in PROGRAMS
        ]
    )
    return one.select(F.inline(rows)).where(F.col("n") > 0).drop("n")


def heavy_school_codes(activity: DataFrame, share: float = 0.01) -> DataFrame:
    """School codes holding at least ``share`` of all activity rows, with their row counts.

    Counting is one grouped pass with map-side partial counts, which stays cheap for any
    number of rows; the counts are exact, within every allowed error of an estimate.
    The threshold comes from one count of the table.
    """
    total = activity.count()
    counts = activity.where(F.col("ope_id").isNotNull()).groupBy("ope_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share * total))


# --- entry points: (spark, table folder) -> DataFrame -------------------------------------


def amounts_by_quarter_program_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (quarter_start, quarter_end, program): rows and the sums of the program's five measures."""
    return quarter_program_totals(_activity(spark, folder))


def average_loan_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (quarter_start, program): loans, originated amount and the average loan size."""
    return average_loan_size(_activity(spark, folder))


def award_year_program_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (award_year, program): loans, originated and disbursed amounts."""
    return award_year_program_totals(_activity(spark, folder))


def activity_by_school_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (trimmed school_type, award_year): rows, originated and disbursed amounts."""
    return activity_by_school_type(_activity(spark, folder))


def school_quarter_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (ope_id, quarter_start, quarter_end): rows, recipients, originated and disbursed amounts."""
    return school_quarter_totals(_activity(spark, folder))


def top_schools_per_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; the ``k`` schools with the largest originated amount per quarter_start."""
    return top_schools_per_quarter(_activity(spark, folder))


def school_quarter_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; quarter-over-quarter change of each school's originated amount."""
    return school_quarter_change(_activity(spark, folder))


def school_growth_by_award_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; year-over-year change of each school's originated amount by award year."""
    return school_growth_by_award_year(_activity(spark, folder))


def program_share_by_school_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; each school's split of originated amounts across the four programs."""
    return program_share_by_school(_activity(spark, folder))


def disbursement_ratio_by_school_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per (ope_id, award_year): originated, disbursed and disbursed / originated."""
    return disbursement_ratio_by_school(_activity(spark, folder))


def reporting_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per quarter_start: rows and distinct non-NULL ope_id texts."""
    return reporting_coverage(_activity(spark, folder))


def new_schools_per_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per quarter: distinct schools and schools reporting for the first time."""
    return new_schools_per_quarter(_activity(spark, folder))


def school_reporting_gaps_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per school: first and last quarter, quarters reported and quarters missing in between."""
    return school_reporting_gaps(_activity(spark, folder))


def period_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; distinct (quarter_start, quarter_end) pairs that are not a valid calendar quarter."""
    return period_validation(_activity(spark, folder))


def activity_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; one row per measure column: filled, nulls, min, max and exact total."""
    activity = _activity(spark, folder)
    print(activity.schema.treeString())
    return activity_profile(activity)


def ope_id_format_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; rows and distinct codes per shape of ope_id: null, empty, six_digits, digits, other."""
    return ope_id_format_audit(_activity(spark, folder))


def school_name_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; school codes reported under two or more names once case and spacing are ignored."""
    return school_name_conflicts(_activity(spark, folder))


def preview_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; the first ``n`` rows ordered by every column ascending (NULL first)."""
    activity = _activity(spark, folder)
    print(activity.schema.treeString())
    return preview(activity)


def latest_load_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; one row: the greatest load time as whole epoch seconds; NULL when none parses."""
    return latest_load_time(_activity(spark, folder))


def approx_schools_per_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; approximate distinct schools per quarter_start, from mergeable theta sketches."""
    return approx_schools_per_quarter(_activity(spark, folder))


def approx_amount_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; approximate quartiles and 99th percentile of per-row originated amounts per program."""
    return approx_amount_quantiles(_activity(spark, folder))


def approx_heavy_school_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; school codes holding at least ``share`` of all activity rows, with their row counts."""
    return heavy_school_codes(_activity(spark, folder))


PREVIEW_ACTIVITY_SQL = (
    "SELECT * FROM loan_activity ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in [
        "ope_id", "school_name", "state", "zip_code", "school_type", *measure_columns(),
        "quarter_start", "quarter_end", "load_stamp",
    ])
    + " LIMIT 10"
)

SNAPSHOT_ACTIVITY_SQL = "SELECT * FROM loan_activity"

PUBLISH_ACTIVITY_VERIFIED_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read FROM loan_activity"
)


def activity_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; five rows of each quarter and state, for checking reports by hand."""
    return sample_per_group(_activity(spark, folder), ["quarter_start", "state"])
