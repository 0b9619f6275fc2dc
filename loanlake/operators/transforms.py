"""Table-level transforms: unions, type inference, renaming and casting.

Each is a plain DataFrame-to-DataFrame function, usable with ``df.transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.numbers import COUNT_PATTERN, NUMBER_PATTERN, parse_amount, parse_count


def union_by_position(dfs: list[DataFrame]) -> DataFrame:
    """Positional union of several tables with the same width, then distinct rows."""
    return reduce(DataFrame.union, dfs).distinct()


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union all, aligned by column name; a column absent from a table is NULL there.

    A column whose type differs between tables is read as text on every side, so
    the union never fails on a type clash (text such as ``-`` beside numbers).
    """
    types: dict[str, set] = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clashing = {name for name, seen in types.items() if len(seen) > 1}
    aligned = [
        df.select(*[F.col(c).cast("string").alias(c) if c in clashing else F.col(c) for c in df.columns])
        for df in dfs
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def infer_types(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns whose every non-NULL value is a whole number to bigint, or a number to double.

    One aggregation pass over the table decides all columns.  ``keep_text`` columns
    (identifiers, ZIP codes) stay text so leading zeros survive.
    """
    candidates = [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keep_text
    ]
    if not candidates:
        return df
    checks = []
    for c in candidates:
        t = F.trim(F.col(c))
        checks.append(F.bool_and(F.col(c).isNull() | t.rlike(COUNT_PATTERN)).alias(f"{c}__long"))
        checks.append(F.bool_and(F.col(c).isNull() | t.rlike(NUMBER_PATTERN)).alias(f"{c}__double"))
    verdict = df.agg(*checks).first()
    out = []
    for c in df.columns:
        if c in candidates and verdict[f"{c}__long"]:
            out.append(parse_count(c).alias(c))
        elif c in candidates and verdict[f"{c}__double"]:
            out.append(parse_amount(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the mapped columns that are present; others are kept as they are."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def cast_amounts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text amounts of the listed columns (where present) to double; unparseable text becomes NULL."""
    present = {c: parse_amount(c) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df
