"""Shared building blocks of the report plans: program unpivots and SQL fragments.

Reports aggregate first and unpivot after: one grouped pass computes every program's
sums side by side (partial aggregation on the map side, one small shuffle), and a
``Generate`` then turns the four programs into rows without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.numbers import cents_or_zero
from loanlake.layouts import PROGRAMS, measure_column


def sum_long(c: str | Column) -> Column:
    """Sum of a count column, NULL counted as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint")))


def sum_cents(c: str | Column) -> Column:
    """Sum of a dollar column in whole cents, NULL counted as 0."""
    return F.sum(cents_or_zero(c))


def unpivot_programs(df: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn per-program columns ``<program>__<field>`` into one row per program.

    ``fields`` maps output name -> per-program column suffix.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("program"),
                *[F.col(f"{p}__{suffix}").alias(name) for name, suffix in fields.items()],
            )
            for p in PROGRAMS
        ]
    )
    return df.select(*keys, F.inline(rows))


def program_sums(measure: str, as_cents: bool) -> list[Column]:
    """One aggregate per program for ``measure``, named ``<program>__<measure>``."""
    agg = sum_cents if as_cents else sum_long
    return [agg(measure_column(p, measure)).alias(f"{p}__{measure}") for p in PROGRAMS]


# --- SQL fragments for the DuckDB statements of expected results -------------------------------------


def sql_cents(expr: str) -> str:
    """SQL: whole cents of a dollar expression, 0 when NULL."""
    return f"COALESCE(CAST(round(({expr}) * 100) AS BIGINT), 0)"


def sql_row_cents(columns: list[str]) -> str:
    """SQL: row-wise sum of dollar columns in cents."""
    return " + ".join(sql_cents(c) for c in columns)


def sql_row_longs(columns: list[str]) -> str:
    """SQL: row-wise sum of count columns, NULL as 0."""
    return " + ".join(f"COALESCE(CAST({c} AS BIGINT), 0)" for c in columns)


def sql_dollars(cents_expr: str) -> str:
    """SQL: whole cents back to dollars as a double."""
    return f"CAST({cents_expr} AS DOUBLE) / 100"


def sql_programs_values() -> str:
    """A VALUES list of the programs, for unpivoting in SQL."""
    return ", ".join(f"('{p}')" for p in PROGRAMS)


def sql_period_date(col: str) -> str:
    """MM/dd/yyyy text -> DATE, NULL when malformed or not a calendar date."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


def sql_award_year(date_expr: str) -> str:
    """SQL: award year (July to June) of a date as text Y-(Y+1)."""
    y = f"(CASE WHEN month({date_expr}) >= 7 THEN year({date_expr}) ELSE year({date_expr}) - 1 END)"
    return f"CASE WHEN {date_expr} IS NOT NULL THEN CAST({y} AS VARCHAR) || '-' || CAST({y} + 1 AS VARCHAR) END"
