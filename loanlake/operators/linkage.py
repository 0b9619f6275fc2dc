"""Linking records that have no common code by the similarity of their names.

A name is the set of its grams: the distinct runs of three characters, or the whole name if
it is shorter.  Two names are as similar as the share of grams that both have.

Names similar enough share one of their few rarest grams, so only records with such a gram
and the same group meet.  This finds every pair: of ``n`` grams, at least ``n * similarity``
are common, so that one of the first ``n - ceil(n * similarity) + 1`` in any fixed order is.
The order by rarity keeps the groups that meet small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def grams(name: Column | str) -> Column:
    """The distinct runs of three characters of a name; a shorter one is a single gram."""
    name = F.col(name) if isinstance(name, str) else name
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - GRAM + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, F.lit(GRAM))))


def _rarest(names: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """(group, name, grams, gram): each name with the grams by which it can be found."""
    each = names.select("group", "name", "grams", F.explode("grams").alias("gram"))
    ranked = each.join(counts, "gram", "left").groupBy("group", "name").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "gram"))).alias("ranked"), F.first("grams").alias("grams")
    )
    n = F.size("ranked")
    keep = n - F.ceil(n * percent / F.lit(100)).cast("int") + 1
    return ranked.select("group", "name", "grams", F.explode(F.slice("ranked", F.lit(1), keep)).alias("r")).select("group", "name", "grams", "r.gram")


def similar_names(left: DataFrame, right: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of names of one group with a similarity of at least ``percent`` in 100.

    Both sides have columns ``group`` and ``name``; NULLs never match.  Output: ``group``,
    ``left_name``, ``right_name`` and ``similarity``, each pair once.
    """
    left, right = (side.select("group", "name").dropna().distinct().withColumn("grams", grams("name")) for side in (left, right))
    counts = right.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    a = _rarest(left, counts, percent).select("group", "gram", F.col("name").alias("left_name"), F.col("grams").alias("left_grams"))
    b = _rarest(right, counts, percent).select("group", "gram", F.col("name").alias("right_name"), F.col("grams").alias("right_grams"))
    both = F.size(F.array_intersect("left_grams", "right_grams"))
    either = F.size("left_grams") + F.size("right_grams") - both
    near = a.join(b, ["group", "gram"]).withColumn("both", both).withColumn("either", either).where(F.col("both") * 100 >= F.col("either") * percent)
    return near.select("group", "left_name", "right_name", (F.col("both") / F.col("either")).alias("similarity")).distinct()
