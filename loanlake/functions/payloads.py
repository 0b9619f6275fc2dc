"""Message payload expressions: decoding, JSON parsing and classification.

A directory message is a UTF-8 JSON object.  Parsing follows these rules:

* invalid UTF-8 bytes become U+FFFD before parsing;
* field names match exactly, extra fields are ignored;
* a JSON number in a string field keeps its JSON text (``4201``, ``6110.0``);
* a bare ``NaN`` token in a string field becomes NULL;
* a value that does not fit its field makes only that field NULL;
* a NULL, empty, truncated, non-object or non-JSON payload gives all fields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.layouts import DIRECTORY_FIELDS, MESSAGE_SCHEMA

# What Spark's JSON reader yields for a bare NaN token in a string field.
_BARE_NAN_TEXT = '"NaN"'
# Text that the reader would take for a number: only the bare token is one.
_NUMBER_WORDS = r"^[+-]?(NaN|INF|Infinity)$"
_STRICT = {"allowSingleQuotes": "false"}
# Marks the end of a text that is checked; no message holds it.
_END = "end-of-checked-text"

# Reasons a payload cannot be parsed at all.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Message bytes -> text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_json(text: Column | str) -> Column:
    """True when the whole text is one JSON value (bare NaN numbers allowed).

    The JSON reader stops after the first value, so the text is read as the first of two
    array elements: only a complete value with nothing after it lets the second through.
    """
    both = F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]'))
    values = F.from_json(both, T.ArrayType(T.StringType()), _STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == _END), F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object."""
    return is_json(text) & _col(text).rlike(r"^\s*\{")


def payload_problem(value: Column | str) -> Column:
    """Why a payload cannot be parsed at all, or NULL when it is a JSON object."""
    raw = _col(value)
    text = decode_payload(raw)
    return (
        F.when(raw.isNull(), F.lit(REASON_NULL))
        .when(F.length(raw) == 0, F.lit(REASON_EMPTY))
        .when(is_json_object(text), F.lit(None).cast("string"))
        .when(is_json(text), F.lit(REASON_NOT_OBJECT))
        .otherwise(F.lit(REASON_NOT_JSON))
    )


def parse_message(value: Column | str, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Message bytes -> struct of the message schema, following the module rules."""
    text = decode_payload(value)
    parsed = F.from_json(text, schema, _STRICT)
    numbers = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    as_text = F.from_json(text, T.StructType([T.StructField(f.name, T.StringType()) for f in numbers]), _STRICT)
    fields = []
    for field in schema.fields:
        v = parsed[field.name]
        if isinstance(field.dataType, T.StringType):
            v = F.when(v != F.lit(_BARE_NAN_TEXT), v)
        else:
            v = F.when(~as_text[field.name].rlike(_NUMBER_WORDS), v)
        fields.append(F.when(is_json_object(text), v).alias(field.name))
    return F.struct(*fields)


def message_columns(parsed: Column, fields=DIRECTORY_FIELDS) -> list[Column]:
    """Flatten a parsed message and add ``event_time`` (send time as a timestamp)."""
    cols = [parsed[f].alias(f) for f in fields]
    cols.append(parsed["timestamp"].alias("timestamp"))
    cols.append(parsed["timestamp"].try_cast("timestamp").alias("event_time"))
    return cols


def unknown_fields(value: Column | str, known: tuple[str, ...] = tuple(MESSAGE_SCHEMA.fieldNames())) -> Column:
    """The top-level fields of a JSON object that ``known`` doesn't name exactly, as a map of VARIANT values; NULL for other payloads."""
    text = decode_payload(value)
    fields = F.from_json(text, "map<string, variant>", _STRICT)
    return F.when(is_json_object(text), F.map_filter(fields, lambda name, _: ~name.isin(*known)))


def json_kind(value: Column | str) -> Column:
    """Type of a VARIANT as JSON names it: string, number, boolean, null, object or array."""
    kind = F.lower(F.regexp_extract(F.schema_of_variant(_col(value)), "^[A-Za-z]+", 0))
    return F.when(kind == "void", "null").when(kind.isin("string", "boolean", "object", "array"), kind).otherwise("number")
