"""String expressions of the pipeline: keys, reporting periods, names and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reporting period as written in a report preamble: "(MM/DD/YYYY-MM/DD/YYYY)", no spaces.
PERIOD_PATTERN = r"\(([0-9]{2}/[0-9]{2}/[0-9]{4})-([0-9]{2}/[0-9]{2}/[0-9]{4})\)"

# Prefix of a cleaned workbook's file name.
CLEANED_PREFIX = "cleaned_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key_suffix(c: Column | str, width: int = 2) -> Column:
    """Drop the last ``width`` characters (the campus suffix); short keys give '' and NULL stays NULL."""
    k = _col(c)
    return F.left(k, F.greatest(F.length(k) - F.lit(width), F.lit(0)))


def key_suffix(c: Column | str, width: int = 2) -> Column:
    """The last ``width`` characters of a key."""
    return F.right(_col(c), F.lit(width))


def period_start(text: Column | str) -> Column:
    """First reporting period's start date text, NULL when the text holds no period."""
    return F.nullif(F.regexp_extract(_col(text), PERIOD_PATTERN, 1), F.lit(""))


def period_end(text: Column | str) -> Column:
    """First reporting period's end date text, NULL when the text holds no period."""
    return F.nullif(F.regexp_extract(_col(text), PERIOD_PATTERN, 2), F.lit(""))


def name_key(c: Column | str) -> Column:
    """Comparable school name: trimmed, inner white space (Unicode spaces too) collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when empty after trimming."""
    t = F.trim(_col(c))
    return F.when(F.length(t) > 0, t)


def file_name(path: Column | str) -> Column:
    """Part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def folder_of(path: Column | str) -> Column:
    """Part of a path up to (not including) its last '/'; '' for a bare name."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def cleaned_output_name(name: Column | str) -> Column:
    """``cleaned_`` + name, with only a final ``.xls`` extension turned into ``.xlsx``."""
    return F.concat(F.lit(CLEANED_PREFIX), F.regexp_replace(_col(name), r"\.xls$", ".xlsx"))
