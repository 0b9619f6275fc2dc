"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around and between words: space and the control characters 9 to 13.
SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z, every other character unchanged; texts of single-byte characters take the fast way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def crc_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: the fold a document belongs to (null: an empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor


def with_new(columns: list[str], new: dict[str, Column], row: str = "row") -> list[Column]:
    """The columns of the struct ``row``, with those in ``new`` replaced in place (by name, in any case) or added."""
    by_name, out = {k.lower(): k for k in new}, []
    for c in columns:
        k = by_name.pop(c.lower(), None)
        out.append((new[k] if k else F.col(row).getField(c)).alias(k or c))
    return out + [new[k].alias(k) for k in by_name.values()]
