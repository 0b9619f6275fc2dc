"""Removal of lines that many documents repeat.

A line's key is the line without white space at its ends, in lower case (A-Z only).
Keys are compared by a 128-bit hash.  A key of at least ``min_chars`` characters found
in at least ``min_docs`` documents loses all its lines except those in the document
with the largest id.  Only hashes, ids and line positions are shuffled to find these
lines, counted on the map side first; each text moves once, to meet its own list of
dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.expressions import SPACES, ascii_lower, text_of, with_new


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` (before) and ``n_dropped``.

    Line order is kept.  A null or empty text is one empty line; its text comes out
    empty.  Rows with one doc_id count as one document; a null doc_id is an id below all
    others.  Other columns pass through; an input column named n_lines or n_dropped is
    replaced.  An empty table gives an empty table.
    """
    lines = (
        docs.select(
            F.col("doc_id").alias("id"), F.xxhash64("text").alias("tag"), F.posexplode(F.split(text_of(), "\n")).alias("pos", "line")
        )
        .select("id", "tag", "pos", ascii_lower(F.btrim("line", F.lit(SPACES))).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "tag", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    repeated = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct(F.struct("id")).alias("docs"), F.max(F.struct("id")).alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper.id")))
        .groupBy("id", "tag")
        .agg(F.collect_set("pos").alias("drop"))
    )
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_tag"))
    own = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_tag") == F.col("tag"))
    joined = whole.join(dropped, own, "left").select("row", "drop", F.split(text_of("row.text"), "\n").alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    kept = F.array_join(F.transform(left, lambda p: F.get("lines", p)), "\n")
    new = {
        "text": F.when(F.col("drop").isNull(), text_of("row.text")).otherwise(kept),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("drop"), F.lit(0)).cast("long"),
    }
    return joined.select(*with_new(docs.columns, new))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, the lines dropped as repeats, and a digest of the text that stays."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
