"""Reports over the landed school directory (``school_directory``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.layouts import DIRECTORY_FIELDS
from loanlake.operators.enrich import latest_per_school
from loanlake.plans.activity import approx_distinct
from loanlake.plans.enrichment import LATEST_DIRECTORY_SQL
from loanlake.sources.tables import read_table

DIRECTORY = "school_directory"

# Minimum width of a code or ZIP that kept its leading zeros.
_FULL_WIDTH = {"SchoolCode": 6, "ZipCode": 5}


def field_profile(directory: DataFrame) -> DataFrame:
    """Per directory field: rows, NULLs, NaN text, digit strings that lost leading zeros, float text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in DIRECTORY_FIELDS:
        c = F.col(f)
        width = _FULL_WIDTH.get(f)
        short = (
            F.sum(F.when(c.rlike("^[0-9]+$") & (F.length(c) < width), 1).otherwise(0))
            if width
            else F.lit(0).cast("bigint")
        )
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{f}__nulls"),
            F.count(F.when(c.isin('"NaN"', "NaN"), 1)).alias(f"{f}__nan"),
            short.cast("bigint").alias(f"{f}__short"),
            F.count(F.when(c.rlike(r"^[0-9]+\.[0-9]+$"), 1)).alias(f"{f}__float"),
        ]
    one = directory.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col("_rows").alias("rows"),
                F.col(f"{f}__nulls").alias("nulls"),
                F.col(f"{f}__nan").alias("nan_text"),
                F.col(f"{f}__short").alias("short_code"),
                F.col(f"{f}__float").alias("float_text"),
            )
            for f in DIRECTORY_FIELDS
        ]
    )
    return one.select(F.inline(rows))


DIRECTORY_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) FILTER (WHERE {f} IN ('\"NaN\"', 'NaN')) AS BIGINT) AS nan_text, "
    + (
        f"CAST(count(*) FILTER (WHERE regexp_full_match({f}, '[0-9]+') AND length({f}) < {_FULL_WIDTH[f]}) AS BIGINT)"
        if f in _FULL_WIDTH
        else "CAST(0 AS BIGINT)"
    )
    + f" AS short_code, CAST(count(*) FILTER (WHERE regexp_full_match({f}, '[0-9]+\\.[0-9]+')) AS BIGINT) AS float_text "
    f"FROM school_directory"
    for f in DIRECTORY_FIELDS
)


def approx_codes_per_state(directory: DataFrame) -> DataFrame:
    """Approximate distinct school codes per StateCode, from mergeable theta sketches."""
    return directory.groupBy("StateCode").agg(approx_distinct("SchoolCode").alias("codes"))


DIRECTORY_LATEST_PER_SCHOOL_SQL = LATEST_DIRECTORY_SQL


# --- entry points ------------------------------------------------------------------------


def directory_latest_per_school_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; one directory row per school code: the latest by ``event_time``."""
    return latest_per_school(read_table(spark, folder, DIRECTORY))


def directory_field_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; per directory field: rows, NULLs, NaN text, digit strings that lost leading zeros, float text."""
    return field_profile(read_table(spark, folder, DIRECTORY))


def approx_directory_codes_per_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the table folder; approximate distinct school codes per StateCode, from mergeable theta sketches."""
    return approx_codes_per_state(read_table(spark, folder, DIRECTORY))
