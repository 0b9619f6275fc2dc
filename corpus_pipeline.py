"""A training corpus from raw documents, in five stages.

Each stage takes all that the one before has kept.  ``run`` writes every stage's result as
Parquet under the session's checkpoint folder and reads it back for the next.

A null text is an empty one; a null doc_id is an id like any other.  Further columns pass through unchanged,
whatever their names; only the last stage adds columns.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.decontamination import decontaminate
from loanlake.llm.expressions import with_new
from loanlake.llm.language_id import held_out, identify_languages
from loanlake.llm.line_dedup import drop_repeated_lines
from loanlake.llm.mixing import mix_sources
from loanlake.llm.simhash import near_duplicate_groups
from loanlake.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter and ambiguous ones go."""
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), docs.where(~held_out()))
    return found.where((F.col("lang_pred") != "und") & ~F.col("ambiguous")).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    new = {"text": F.col("text")} | ({"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {})
    return cut.select(*with_new(docs.columns, new, row="doc"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id; rows with one doc_id are one document."""
    groups = near_duplicate_groups(docs, shingle=4, max_bits=4)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first"))
    whole = docs.select(F.struct("*").alias("doc"))
    return whole.join(first, F.col("doc.doc_id").eqNullSafe(F.col("first")), "left_semi").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: a row for each copy of a document that is taken, with the figures of its source."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
