"""Removal of byte passages that stand in an earlier document, by suffix arrays.

Only text that can repeat reaches a suffix array: pieces of the texts (see
:mod:`loanlake.llm.pieces`) that are equal as a whole are settled by their sources, and
pieces whose anchor stands nowhere else can't hold a repeat.  The others are dealt by
anchor to shards of bounded size.  A shard's suffix array and common prefixes bring equal
strings together; where an anchor's pieces lie in two shards, the strings of the second are
looked up by binary search in the sorted strings of the first.

An anchor whose pieces fill more than a shard is crowded: a common phrase with ever different
text around it.  Its pieces are cut again at a longer gram, and what is still crowded then is
dealt as single windows, so that no task has to remember more than a shard's strings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm import arrays as A
from loanlake.llm import pieces as P
from loanlake.llm import suffix_arrays as S
from loanlake.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_BYTES = 16
# A crowded anchor's pieces are cut again at grams of this length.
LONG_ANCHOR_BYTES = 33
# Text of a row taken at once, and the text of a shard.
CHUNK_BYTES, SHARD_BYTES = 1 << 20, 2 << 20


def _pieces(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches, size=CHUNK_BYTES):
            text, bounds = A.flat(batch.column("text"))
            loads = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
            grams = A.mix(A.mix(loads[: 8 - ANCHOR_BYTES], A._B), loads[ANCHOR_BYTES - 8 :])[: len(text) - 7 - ANCHOR_BYTES]
            at, n, anchor = P.cut_pieces(grams, bounds, size, ANCHOR_BYTES)
            if len(at):
                yield P.source_rows(batch, bounds, at, n, anchor, A.hash_spans(text, at, at + n + size - 1), False)

    return run


def _content_rows(ids: pa.Array, position: np.ndarray, anchor: np.ndarray, text: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Rows (anchor, doc_id, at, n, text) with the ``size`` bytes of ``text`` from each place ``at`` on."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = text[np.repeat(at - offsets[:-1], size) + np.arange(offsets[-1])]
    content = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    none = pa.array(np.zeros(len(at), np.int32))
    return pa.record_batch({"anchor": pa.array(anchor), "doc_id": ids, "at": pa.array(position), "n": none, "text": content})


def _contents(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            text, bounds = A.flat(batch.column("text"))
            at, n = P.places_of(batch.column("look"), bounds)
            row = np.searchsorted(bounds, at, "right") - 1
            position = batch.column("tag").to_numpy()[row] << P.PLACE_BITS | at - bounds[row]
            anchor = batch.column("look").flatten().field(2).to_numpy()
            yield _content_rows(batch.column("doc_id").take(pa.array(row)), position, anchor, text, at, n + size - 1)

    return run


def _equal_windows(text: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows within a row, sorted by content: their places, their rows, and where each run of equal ones starts."""
    order = S.suffix_array(text, size)
    equal = S.common_prefixes(text, order, size) >= size
    row = np.searchsorted(bounds, order, "right") - 1
    whole = order + size <= bounds[row + 1]
    group = np.cumsum(~equal)[whole]
    head = np.ones(len(group), bool)
    head[1:] = group[1:] != group[:-1]
    return order[whole], row[whole], np.flatnonzero(head)


def _runs(batch: pa.RecordBatch, again: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(doc_id, at, n) of the runs of repeated windows in a batch of pieces."""
    starts, ends, runs = A.spans(again, bounds)
    row = np.repeat(np.arange(batch.num_rows), np.diff(runs))
    at = batch.column("at").to_numpy()[row] + starts - bounds[row]
    return batch.column("doc_id").take(pa.array(row)), pa.array(at), pa.array((ends - starts).astype(np.int32))


def _recut(size: int, gram: int):
    """Cut pieces again, at the least-hash gram of ``gram`` bytes in each window.

    Windows that a smaller doc_id of the same batch has are settled: they come out as runs
    of ``n`` windows without text, so that few rows of a very common string are shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches, size=CHUNK_BYTES // 4):
            text, bounds = A.flat(batch.column("text"))
            doc = P.doc_order(batch.column("doc_id"))
            order, row, heads = _equal_windows(text, bounds, size)
            first = np.repeat(np.minimum.reduceat(doc[row], heads), np.diff(heads, append=len(order)))
            again = np.zeros(len(text) - 8, bool)
            again[order[doc[row] > first]] = True
            ids, at, n = _runs(batch, again, bounds)
            yield pa.record_batch({"anchor": pa.nulls(len(n), pa.int64()), "doc_id": ids, "at": at, "n": n, "text": pa.nulls(len(n), pa.binary())})

            start = np.arange(len(text) - 7 - gram)
            at, n, anchor = P.cut_pieces(A.hash_spans(text, start, start + gram), bounds, size, gram)
            fresh = np.concatenate([[0], np.cumsum(~again)])
            left = fresh[at + n] > fresh[at]
            at, n, anchor = at[left], n[left], anchor[left]
            row = np.searchsorted(bounds, at, "right") - 1
            position = batch.column("at").to_numpy()[row] + at - bounds[row]
            yield _content_rows(batch.column("doc_id").take(pa.array(row)), position, anchor.view(np.int64), text, at, n + size - 1)

    return run


def _shards(size: int):
    """For pieces sorted by (anchor, doc_id): the runs of windows that also start in an earlier document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The anchor and document that the last shard ended in, and that anchor's sorted strings so far with their first documents.
        last, last_id, number = None, None, 0
        known, firsts = np.zeros(0, f"S{size}"), np.zeros(0, np.int64)
        for batch in A.slices(batches, size=SHARD_BYTES):
            text, bounds = A.flat(batch.column("text"))
            anchor, ids = batch.column("anchor").to_numpy(), batch.column("doc_id")
            # Documents are numbered in the order in which they come, which within an anchor is that of their ids.
            rank = P.doc_order(ids)
            doc = number + np.cumsum(np.append(ids[0].as_py() != last_id, rank[1:] != rank[:-1]))
            last_id, number = ids[-1].as_py(), doc[-1]

            order, row, heads = _equal_windows(text, bounds, size)
            strings = np.ndarray((len(text) - size + 1,), f"S{size}", text, strides=(1,))
            first, of = np.minimum.reduceat(doc[row], heads), anchor[row[heads]]
            if len(known) and anchor[0] == last:
                own = np.flatnonzero(of == last)
                wanted = strings[order[heads[own]]]
                near = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                found = known[near] == wanted
                first[own[found]] = firsts[near[found]]
            again = np.zeros(len(text) - 8, bool)
            again[order[doc[row] > np.repeat(first, np.diff(heads, append=len(order)))]] = True

            if anchor[-1] != last:
                last, known, firsts = anchor[-1], known[:0], firsts[:0]
            own = np.flatnonzero(of == last)
            known, at = np.unique(np.concatenate([known, strings[order[heads[own]]]]), return_index=True)
            firsts = np.concatenate([firsts, first[own]])[at]
            ids, at, n = _runs(batch, again, bounds)
            yield pa.record_batch({"doc_id": ids, "at": at, "n": n})

    return run


def _cut(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            text, bounds = A.flat(batch.column("text"))
            at, n = P.places_of(batch.column("drop"), bounds)
            drop = A.covered(at, n + size - 1, len(text) - 8)
            runs = np.diff(A.spans(drop, bounds)[2])
            removed = A.row_sums(drop, bounds)
            kept = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
            data = pa.py_buffer(text[:-8][~drop])
            left = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), data])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "kept": left, "n_bytes": pa.array(np.diff(bounds)),
                "n_removed": pa.array(removed), "n_spans": pa.array(runs.astype(np.int64)),
            })

    return run


def _dealt_finer(content: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Pieces of crowded anchors, cut until no anchor is crowded: (contents to compare, runs of windows already settled)."""
    done, settled = [], []
    for gram in sorted({min(LONG_ANCHOR_BYTES, size), size}):
        cut = stored(content.mapInArrow(_recut(size, gram), content.schema), "crowded-pieces")
        settled.append(cut.where("text is null").select("doc_id", "at", "n"))
        cut = cut.where("text is not null")
        if gram == size:
            done.append(cut)
            break
        crowded = cut.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("load")).where(F.col("load") > SHARD_BYTES)
        done.append(cut.join(crowded, "anchor", "left_anti"))
        content = cut.join(crowded, "anchor", "left_semi")
    return reduce(DataFrame.union, done), reduce(DataFrame.union, settled)


def drop_repeated_bytes(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document: doc_id, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    A byte of the UTF-8 text goes if it lies in ``size`` bytes that also start in a document
    with a smaller doc_id.  Cuts may split a character, so ``kept`` is binary.  A null text
    is empty; a null doc_id is smaller than all others; rows with one doc_id don't count as
    earlier than each other.  Every input row gives a row.
    """
    docs = docs.select("doc_id", P.text_tag().alias("tag"), F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Very long texts are taken in parts that overlap by all but one byte of a window.
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.octet_length("text") - size, F.lit(0)), F.lit(CHUNK_BYTES)))
    parts = docs.where(F.octet_length("text") >= size).select("doc_id", "tag", "text", start.alias("start"))
    parts = parts.withColumn("text", F.substring("text", F.col("start") + 1, F.lit(CHUNK_BYTES + size - 1)))
    found = P.judged(parts.mapInArrow(_pieces(size), P.source_schema(docs)), False)
    load = F.sum(F.when(~F.col("again"), F.col("n") + size - 1)).over(Window.partitionBy("anchor"))
    found = found.withColumn("crowded", F.coalesce(load > SHARD_BYTES, F.lit(False)))
    found = stored(found.where("again or branches"), "repeated-pieces")
    schema = f"anchor long, doc_id {id_type}, at long, n int, text binary"

    def contents(which: str) -> DataFrame:
        places = P.by_text(found.where("not again").where(which), "look", "anchor")
        return P.with_places(docs, places, "inner").mapInArrow(_contents(size), schema)

    content, settled = contents("not crowded"), found.where("again").select("doc_id", "at", "n")
    if not found.where("crowded and not again").isEmpty():
        finer, more = _dealt_finer(contents("crowded"), size)
        content, settled = content.union(finer), settled.union(more)
    content = content.drop("n").repartition("anchor").sortWithinPartitions("anchor", F.col("doc_id").asc_nulls_first())
    single = content.mapInArrow(_shards(size), f"doc_id {id_type}, at long, n int")
    drop = P.by_text(settled.union(single), "drop")
    return P.with_places(docs, drop, "left").mapInArrow(_cut(size), f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, the bytes removed as repeats and their runs, and a digest of what stays."""
    kept = drop_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
