"""Rule-based quality filter with cross-document line frequency.

A document fails the base rules if it is very short or largely repeats itself.  Beside
them, lines that many different texts of one source share are taken for boilerplate:
they are removed from the text, and a document of which too little is left is rejected.
Copies of one text count once, so that a copied document doesn't condemn its own lines.
Only line hashes are shuffled, counted on the map side first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import arrays as A
from loanlake.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5
FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each text, and its different lines as (hash, words, places among the text's lines)."""
    for batch in A.slices(batches):
        text, bounds = A.flat(batch.column("text"))
        rows = batch.num_rows
        starts, ends, first = A.words(text, bounds)
        row_of = np.repeat(np.arange(rows), np.diff(first))

        at = A.whole_windows(first, REPEAT_WINDOW)
        windows = A.mix(A.hash_windows(A.hash_spans(text, starts, ends), REPEAT_WINDOW)[at], row_of[at].astype(np.uint64))
        _, inverse, times = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = A.covered(at[times[inverse] > 1], REPEAT_WINDOW, len(starts))

        body = text[:-8]
        line_starts, line_ends, line_first = A.spans(body != 10, bounds)
        line_row = np.repeat(np.arange(rows), np.diff(line_first))
        word_from, word_to = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        full = np.flatnonzero(word_to > word_from)
        line_starts, line_ends, line_row, word_from, word_to = (x[full] for x in (line_starts, line_ends, line_row, word_from, word_to))
        _, new = np.unique(A.mix(A.hash_spans(text, line_starts, line_ends), line_row.astype(np.uint64)), return_index=True)
        dup_lines = np.bincount(line_row, minlength=rows) - np.bincount(line_row[new], minlength=rows)

        # Across documents, a line is compared without white space at its ends and in lower case.
        key = A.hash_spans(A.LOWER[text], starts[word_from], ends[word_to - 1])
        _, new, inverse = np.unique(A.mix(key, line_row.astype(np.uint64)), return_index=True, return_inverse=True)
        size = np.bincount(inverse, word_to - word_from, len(new)).astype(np.int32)
        order = np.argsort(line_row[new], kind="stable")
        breaks = np.concatenate([[0], np.cumsum(body == 10)])
        number = (breaks[line_starts] - breaks[bounds[line_row]]).astype(np.int32)
        group = np.argsort(order)[inverse]
        ends = np.cumsum(np.bincount(group, minlength=len(new)))
        places = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(number[np.argsort(group, kind="stable")]))
        lines = pa.StructArray.from_arrays([A.signed(key[new][order]), pa.array(size[order]), places], ["line", "words", "places"])
        offsets = pa.array(np.searchsorted(line_row[new][order], np.arange(rows + 1)).astype(np.int32))

        chars = A.row_sums(~A.SPACE[body] & ((body & 0xC0) != 0x80), bounds)
        counts = [np.diff(first), chars, A.row_sums(SYMBOL[body], bounds), dup_lines, A.row_sums(repeated, first)]
        out = {c: batch.column(c) for c in ("row", "doc_id", "source", "content", "text")}
        out |= {f.split()[0]: pa.array(x.astype(np.int64)) for f, x in zip(FACTS.split(", "), counts)}
        yield pa.record_batch(out | {"lines": pa.ListArray.from_arrays(offsets, lines)})


def judge_documents(
    docs: DataFrame, min_words: int = 10, max_repeat_pct: int = 20, min_docs: int = 20, min_left_pct: int = 30
) -> DataFrame:
    """Per document: doc_id, its counts, ``n_common_words``, ``base_failed``, ``kept`` and ``text`` without common lines.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent of
    them in five-word windows that the text repeats.  A line is common if at least
    ``min_docs`` different texts of its source have it, however large the source is: a share
    of the source would let a template pass in a large one.  A document is kept if it passes
    the base rules and at least ``min_left_pct`` percent of its words, and ``min_words`` of
    them, are outside common lines.  A null text has no words and fails; null is a source like any other;
    every input row gives a row.
    """
    facts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.xxhash64("text").alias("content"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, source string, content long, text string, {FACTS}, lines array<struct<line: long, words: int, places: array<int>>>"
    facts = stored(facts.mapInArrow(_facts, schema), "text-facts")

    lines = facts.select("row", "source", "content", F.inline("lines"))
    common = lines.groupBy("source", "line").agg(F.count_distinct("content").alias("texts")).where(F.col("texts") >= min_docs)
    common = common.select(F.col("source").alias("host"), F.col("line").alias("common_line"))
    hits = lines.join(common, (F.col("line") == F.col("common_line")) & F.col("source").eqNullSafe(F.col("host")))
    hits = hits.groupBy("row").agg(F.sum("words").alias("n_common_words"), F.flatten(F.collect_list("places")).alias("drop"))

    judged = facts.drop("lines", "source", "content").join(hits, "row", "left").drop("row")
    judged = judged.withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    kept = ~failed & (left >= min_words) & (100 * left >= min_left_pct * F.col("n_words"))
    parts = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("drop"))
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda p: F.get(parts, p)), "\n"))
    counts = [c for c in judged.columns if c not in ("text", "drop")]
    return judged.select(*counts, failed.alias("base_failed"), kept.alias("kept"), text.alias("text"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts that the rules use and the verdict."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("text")
