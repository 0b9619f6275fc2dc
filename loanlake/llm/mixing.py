"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Targets share the corpus size (in words) among the sources by weight; a source stops at
``most`` times its own size and what it can't take goes to the others.  A document's
expected number of copies is its source's target over size, moved up a little for long
documents and down for short ones.  Its whole copies are certain.  The fraction that is
left is its inclusion probability: documents are ranked by the odds of a random number
over their inclusion odds, and each source takes the lowest ranks until its target is
met.  Everything is DataFrame expressions.

The cut in each source's ranking comes from sums over 4096 rank bins; only the bin that
holds the cut is sorted, so no source is ordered whole in one task, whatever its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.expressions import WORD, text_of, with_new
from loanlake.operators.joins import fits_broadcast
from loanlake.operators.storage import materialize

BINS = 4096
# Sources up to this many are broadcast (about 100 bytes each); more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
# How far a document's expected copies may move with its length, as a share of the room below and above.
LENGTH_PREFERENCE = 0.5


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds each source's ``target``: its weighted share of all sizes, at most ``most`` times its own.

    ``sizes`` has one row per source (source, source_size).  Sources are ordered by code
    point, null last, and take the weights in turn.  In order of size per weight, a
    source is full when the level that it and all later ones could share reaches its cap.
    """
    order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_room = Window.orderBy("room", "turn")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    turn = F.col("turn") % len(weights)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn + 1).cast("int"))
    shared = sizes.withColumn("turn", F.row_number().over(order) - 1).withColumn("weight", weight)
    shared = shared.withColumn("cap", F.col("source_size") * most).withColumn("room", F.col("cap") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    full = shared.withColumn("full", left / F.sum("weight").over(after) >= F.col("room"))
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0))
    level = free / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(level * F.col("weight")).cast("double")
    return full.withColumn("target", target).drop("turn", "weight", "cap", "room", "full")


def _sampled(df: DataFrame, seed: int, most: int) -> DataFrame:
    """Adds ``whole`` (certain copies) and ``rank`` (0 to 1; null: no further copy) from a source's target and size."""
    ratio = F.col("target") / F.col("source_size")
    room = F.least(ratio, F.lit(float(most)) - ratio) * LENGTH_PREFERENCE
    copies = ratio + room * (F.col("long") - F.col("long_size") / F.col("source_size")) / 1000
    copies = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.coalesce(copies, F.lit(0.0))))
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "tag"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    df = df.withColumn("copies", copies).withColumn("whole", F.floor("copies"))
    df = df.withColumn("part", F.col("copies") - F.col("whole")).withColumn("chance", chance)
    odds = F.col("chance") / (1 - F.col("chance")) / (F.col("part") / (1 - F.col("part")))
    return df.withColumn("rank", F.when(F.col("part") > 0, odds / (1 + odds))).drop("copies", "part", "chance")


def _with_source(df: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    sources = sources.withColumnRenamed("source", "of_source")
    return df.join(F.broadcast(sources) if small else sources, F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")


def _measured(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(text_of("row.text"), F.lit(WORD)).cast("long")
    facts = docs.select(F.struct("*").alias("row")).select("row", "row.doc_id", "row.source", F.xxhash64("row.text").alias("tag"), size.alias("size"))
    return facts.withColumn("long", _length_score(F.col("size")))


def _length_score(size: Column) -> Column:
    """0 for an empty document, 500 at 200 words, towards 1000 for long ones; whole numbers add up alike in any order."""
    return F.floor(size * 1000 / (size + 200)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size``, the source's ``target`` and the document's ``copies`` (0 to ``most``).

    A null or empty text has size 0.  Null is a source of its own and comes last.  The
    same rows and seed give the same copies; equal rows (doc_id, text) get equal copies.
    Input columns with the names of the new ones are replaced.  An empty table gives an
    empty table.
    """
    measured = _measured(docs)
    narrow = materialize(measured.drop("row"))
    sums = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("long")).alias("long_size"))
    sources = materialize(source_targets(sums, weights, most))
    small = fits_broadcast(sources, BROADCAST_SOURCES)

    ranked = _sampled(_with_source(narrow, sources, small), seed, most).withColumn("bin", F.floor(F.col("rank") * BINS))
    # Rows without a rank (bin null) only add certain copies.
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"))
    by_source = Window.partitionBy("source")
    upto = by_source.orderBy(F.col("bin").asc_nulls_first())
    bins = bins.join(sources.select(F.col("source").alias("of_source"), F.col("target").alias("goal")), F.col("source").eqNullSafe(F.col("of_source")))
    bins = bins.withColumn("wanted", F.col("goal") - F.sum("certain").over(by_source))
    bins = bins.withColumn("reached", F.sum(F.when(F.col("bin").isNotNull(), F.col("words")).otherwise(0)).over(upto))
    last = F.min(F.when(F.col("bin").isNotNull() & (F.col("reached") >= F.col("wanted")), F.struct("bin", (F.col("reached") - F.col("words")).alias("below"), "wanted")))
    cut_bins = materialize(bins.groupBy("source").agg(last.alias("cut")).select("source", "cut.*").withColumnRenamed("bin", "cut_bin"))

    # Within the bin of the cut, a document belongs if the middle of its words lies before the goal.
    edge = _with_source(ranked.drop("target", "source_size", "long_size"), cut_bins, small).where(F.col("bin") == F.col("cut_bin"))
    upto = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = edge.withColumn("upto", F.col("below") + F.sum("size").over(upto) - F.col("size") / 2).where(F.col("upto") <= F.col("wanted"))
    cuts = edge.groupBy("source").agg(F.max("rank").alias("cut_rank"))
    plan = _with_source(_with_source(sources, cut_bins.select("source", "cut_bin"), small), cuts, small)
    plan = materialize(plan)

    drawn = _sampled(_with_source(measured, plan, small), seed, most)
    bin_ = F.floor(F.col("rank") * BINS)
    more = F.coalesce((bin_ < F.coalesce("cut_bin", F.lit(BINS + 1))) | (F.col("rank") <= F.col("cut_rank")), F.lit(False))
    new = {
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": (F.col("whole") + more.cast("long")).cast("long"),
    }
    return drawn.select(*with_new(docs.columns, new))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes from it."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
