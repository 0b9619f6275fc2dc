"""Removal of long passages that stand earlier in the corpus, by word windows.

Word windows are edges of a de Bruijn graph whose nonbranching paths are compacted to
pieces (see :mod:`loanlake.llm.pieces`).  Spark groups equal pieces and joins them back
to their sources: each has its document and place, and all but the earliest are
repeats.  Windows on branching paths are then compared one by one in the same way.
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
from loanlake.llm import pieces as P
from loanlake.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_WORDS = 4


def _word_hashes(batch: pa.RecordBatch):
    text, bounds = A.flat(batch.column("text"))
    starts, ends, first = A.words(text, bounds)
    return text, starts, ends, first, A.hash_spans(text, starts, ends)


def _pieces(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            *_, first, h = _word_hashes(batch)
            at, n, anchor = P.cut_pieces(A.hash_windows(h, ANCHOR_WORDS), first, size, ANCHOR_WORDS)
            if len(at):
                windows = A.hash_windows(h, size)
                key = A.mix(A.mix(windows[at], n.astype(np.uint64)), windows[at + n - 1])
                yield P.source_rows(batch, first, at, n, anchor, key, True)

    return run


def _windows(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            *_, first, h = _word_hashes(batch)
            at = P.windows_of(*P.places_of(batch.column("look"), first))
            if len(at):
                key = A.hash_windows(h, size)[at]
                yield P.source_rows(batch, first, at, np.ones(len(at)), A.mix(key, A._A), key, True)

    return run


def _cut(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            text, starts, ends, first, _ = _word_hashes(batch)
            at, n = P.places_of(batch.column("drop"), first)
            drop = A.covered(at, n + size - 1, len(starts))
            removed = A.row_sums(drop, first)
            out = []
            for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
                words = text[starts[a] : ends[b - 1]].tobytes().split() if b > a else []
                if removed[row]:
                    words = [words[i] for i in np.flatnonzero(~drop[a:b])]
                out.append(b" ".join(words).decode())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": pa.array(out, pa.string()),
                "n_words": pa.array(np.diff(first).astype(np.int64)), "n_removed": pa.array(removed),
            })

    return run


def drop_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Per document: doc_id, ``text`` (the words that stay, joined by a space), ``n_words`` and ``n_removed``.

    A word goes if it lies in ``size`` consecutive words that also start earlier: in a
    document with a smaller doc_id, or further up in the same one.  Words are what white
    space separates, unchanged.  A null text has no words; a null doc_id comes before all
    others; rows with one doc_id are ordered by their text's hash, and equal rows are one
    document.  Every input row gives a row.
    """
    docs = docs.select("doc_id", P.text_tag().alias("tag"), "text")
    found = stored(P.judged(docs.mapInArrow(_pieces(size), P.source_schema(docs)), True).where("again or branches"), "repeated-pieces")
    look = P.with_places(docs, P.by_text(found.where("not again"), "look"), "inner")
    single = P.judged(look.mapInArrow(_windows(size), P.source_schema(docs)), True).where("again")
    drop = P.by_text(found.where("again").select("doc_id", "at", "n").union(single.select("doc_id", "at", "n")), "drop")
    schema = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return P.with_places(docs, drop, "left").mapInArrow(_cut(size), schema)


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words removed as repeats, and a digest of the text that stays."""
    kept = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
