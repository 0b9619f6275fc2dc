"""Date and time expressions, independent of the session time zone.

All load stamps, message times and calendar days of this pipeline are UTC.  Parsing
appends an explicit ``Z`` offset and days are computed from epoch microseconds, so a
session configured for another zone gives the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a load stamp and of a backup-name suffix.
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
BACKUP_SUFFIX_FORMAT = "%Y%m%d%H%M%S"
# Text layout of a reporting-period date.
PERIOD_DATE_FORMAT = "MM/dd/yyyy"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_stamp(c: Column | str, fmt: str = STAMP_FORMAT) -> Column:
    """Text in ``fmt`` read as a UTC time; NULL when NULL or unparseable."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(fmt + "X"))


def text_to_epoch(c: Column | str, fmt: str = STAMP_FORMAT) -> Column:
    """Load stamp text -> whole epoch seconds (bigint), NULL when unparseable."""
    return F.unix_seconds(parse_utc_stamp(c, fmt))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Fractional epoch seconds -> timestamp truncated to microseconds; NaN and NULL give NULL."""
    return _col(c).try_cast("timestamp")


def timestamp_to_epoch(c: Column | str) -> Column:
    """Timestamp -> fractional epoch seconds (double)."""
    return F.unix_micros(_col(c)) / F.lit(1e6)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds as double, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def utc_day(c: Column | str) -> Column:
    """Timestamp -> its UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_minute_start(c: Column | str) -> Column:
    """Timestamp -> the start of its minute (minutes never depend on the zone offset here)."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


def parse_period_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text -> date; NULL when NULL, malformed or not a calendar date."""
    return F.try_to_date(_col(c), PERIOD_DATE_FORMAT)


def award_year(start: Column | str) -> Column:
    """Award year (July to June) of a date, as text ``Y-(Y+1)``."""
    d = _col(start)
    first = F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
    return F.when(
        d.isNotNull(), F.concat(first.cast("string"), F.lit("-"), (first + 1).cast("string"))
    )
