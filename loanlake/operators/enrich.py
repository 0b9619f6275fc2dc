"""Directory operators and the activity enrichment join.

The landed directory is append-only: a school re-sent with a new address, or a message
delivered twice, leaves several rows for one code.  :func:`enrich` keeps that fan-out
(each activity row meets every directory row of its code); :func:`latest_per_school`
reduces the directory to one row per code first, for joins without fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.times import parse_period_date, text_to_epoch, utc_day
from loanlake.layouts import DIRECTORY_FIELDS, ENRICH_COLUMNS
from loanlake.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, left_lookup_join

_LONG_MAX = 9_223_372_036_854_775_807


def with_load_epoch(activity: DataFrame, stamp: str = "load_stamp", out: str = "Timestamp_unix") -> DataFrame:
    """Add the load stamp as whole epoch seconds (UTC); NULL when missing or unparseable."""
    return activity.withColumn(out, text_to_epoch(stamp))


def _rank(by_time: Column) -> Column:
    """A directory row as a struct whose minimum is the row to take: first by ``by_time`` (NULL last), then by a fixed order.

    The struct also carries the row's own fields.
    """
    ts = F.col("timestamp")
    return F.struct(
        F.coalesce(by_time, F.lit(_LONG_MAX)).alias("k_event"),
        F.when(ts.isNull(), 2).when(F.isnan(ts), 0).otherwise(1).alias("k_ts_kind"),
        (-ts).alias("k_ts"),
        *[F.col(c).alias("k_" + c) for c in ("Address", "City", "StateCode", "ZipCode", "Country", "SchoolName")],
        F.col("event_time").alias("v_event_time"),
        ts.alias("v_timestamp"),
    )


def latest_per_school(directory: DataFrame, key: str = "SchoolCode") -> DataFrame:
    """One directory row per school code: the latest by ``event_time``.

    Order: greatest ``event_time`` (NULL lowest), then greatest ``timestamp`` (NULL
    lowest), then the smallest Address, City, StateCode, ZipCode, Country, SchoolName
    (NULL first).  Rows with a NULL code are dropped.

    Implemented as a grouped ``min`` over an ordering struct rather than a window:
    the aggregate combines rows map-side, so a code with millions of rows never lands
    whole in one task.
    """
    best = (
        directory.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(_rank(-F.unix_micros("event_time"))).alias("_best"))
    )
    return best.select(
        F.col(key),
        *[F.col("_best.k_" + c).alias(c) for c in DIRECTORY_FIELDS if c != key],
        F.col("_best.v_timestamp").alias("timestamp"),
        F.col("_best.v_event_time").alias("event_time"),
    ).select(*DIRECTORY_FIELDS, "timestamp", "event_time")


def enrich(
    activity: DataFrame,
    directory: DataFrame,
    activity_key: str = "ope_id",
    directory_key: str = "SchoolCode",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join activity to the directory on exact code text.

    Output: all activity columns, ``Timestamp_unix``, then Address, City, StateCode and
    SchoolCode of the matching directory row (NULL when none matches).  No trimming or
    padding: '001002' does not match '1002', and NULL never matches.  Repeated
    directory rows multiply the activity row.
    """
    left = with_load_epoch(activity)
    right = directory.select(
        *[F.col(c).cast("string").alias(c) for c in ENRICH_COLUMNS]
    )
    left = left.withColumn(activity_key, F.col(activity_key).cast("string"))
    return left_lookup_join(left, right, activity_key, directory_key, broadcast_max_rows)


def enrich_latest(activity: DataFrame, directory: DataFrame, **kwargs) -> DataFrame:
    """:func:`enrich` against :func:`latest_per_school`: exactly one output row per activity row."""
    return enrich(activity, latest_per_school(directory), **kwargs)


def addresses_on(directory: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each (code, day) of ``wanted``, the directory row that held at the end of that day (UTC).

    That is the latest row by ``event_time`` up to then (``as_of`` 'quarter'), else, or for a NULL
    day, the school's earliest row (``as_of`` 'earliest').  Pairs of unknown schools are left out.

    Each school's rows are first reduced to the best ones of each day, which combines them
    before the shuffle.  Only then are both sides merged in time order, so that a busy school
    takes as many rows as it has days, not messages.
    """
    sent = directory.where(F.col("SchoolCode").isNotNull() & F.col("event_time").isNotNull())
    micros = F.unix_micros("event_time")
    known = sent.groupBy(F.col("SchoolCode").cast("string").alias("code"), utc_day("event_time").alias("day")).agg(
        F.min(_rank(-micros)).alias("latest"), F.min(_rank(micros)).alias("earliest")
    )
    both = known.withColumn("asked", F.lit(False)).unionByName(
        wanted.select("code", "day", F.lit(True).alias("asked")), allowMissingColumns=True
    )
    school = Window.partitionBy("code").orderBy(F.col("day").asc_nulls_first(), "asked")
    so_far = F.last("latest", ignorenulls=True).over(school.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("earliest", ignorenulls=True).over(school.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.select("code", "day", "asked", so_far.alias("so_far"), first.alias("first")).where("asked and first is not null")
    row = F.coalesce("so_far", "first")
    return found.select(
        "code", "day",
        *[row.getField("k_" + c).alias(c) for c in ("Address", "City", "StateCode")],
        F.col("code").alias("SchoolCode"),
        row.getField("v_event_time").alias("event_time"),
        F.when(F.col("so_far").isNotNull(), "quarter").otherwise("earliest").alias("as_of"),
    )


def enrich_as_of(activity: DataFrame, directory: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Each activity row with the address its school had when the quarter ended; see :func:`addresses_on`.

    Exactly one output row per activity row: the columns of :func:`enrich`, then the ``event_time``
    of the directory row taken and ``as_of``.  Codes match as exact text.
    """
    left = with_load_epoch(activity).withColumn("_day", parse_period_date("quarter_end"))
    wanted = left.where(F.col("ope_id").isNotNull()).select(F.col("ope_id").alias("code"), F.col("_day").alias("day")).distinct()
    key = lambda day, code: F.concat(F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("-")), F.lit(" "), code)
    right = addresses_on(directory, wanted).withColumn("_of", key("day", "code")).drop("code", "day")
    joined = left_lookup_join(left.withColumn("_at", key("_day", "ope_id")), right, "_at", "_of", broadcast_max_rows)
    return joined.drop("_day", "_at", "_of")
