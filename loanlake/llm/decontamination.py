"""Removal of benchmark passages from training documents.

Every ``size`` consecutive words of a benchmark item are a window; a shorter item is one
window.  The windows' hashes are broadcast, each document's windows are looked up in
them, and each hit is verified word by word.  Words are runs of letters, digits and
non-ASCII characters with A-Z in lower case.

The benchmark is broadcast in blocks of bounded size, one scan of the documents for
each; all usual benchmarks together fit the first block.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import arrays as A
from loanlake.llm.expressions import text_of, with_new
from loanlake.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Benchmark text broadcast at once; its windows take about ten times as much.
BLOCK_BYTES = 16 << 20

# What separates words, after lower-casing: all of ASCII but digits and a-z.
SEPARATOR = np.ones(256, bool)
SEPARATOR[48:58] = SEPARATOR[97:123] = SEPARATOR[128:] = False
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _windows_of(items: list[tuple[str | None, str]], size: int) -> dict[int, tuple[np.ndarray, list]]:
    """By window length: the sorted window hashes, and for each the (words, item ids) that have it."""
    found: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = _WORD.findall(text.encode().lower())
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            found.setdefault(n, {}).setdefault(tuple(words[i : i + n]), set()).add(item)
    out = {}
    for n, windows in found.items():
        keys = list(windows)
        text = b"".join(w for k in keys for w in k)
        ends = np.cumsum([len(w) for k in keys for w in k])
        starts = np.concatenate([[0], ends[:-1]])
        buffer = np.frombuffer(text + bytes(8), np.uint8)
        h = A.hash_windows(A.hash_spans(buffer, starts, ends), n)[::n]
        order = np.argsort(h)
        out[n] = h[order], [(keys[i], sorted(x for x in windows[keys[i]] if x is not None)) for i in order]
    return out


def _near(keys: np.ndarray) -> np.ndarray:
    """Which leading 20 bits occur among the hashes: most document windows end at this look."""
    near = np.zeros(1 << 20, bool)
    near[keys >> np.uint64(44)] = True
    return near


def _scan(windows):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = [(n, keys, entries, _near(keys)) for n, (keys, entries) in windows.value.items()]
        verified: dict[tuple, bool] = {}  # copies of a passage are compared once
        for batch in A.slices(batches):
            text, bounds = A.flat(batch.column("text"))
            text = A.LOWER[text]
            starts, ends, first = A.words(text, bounds, SEPARATOR)
            h = A.hash_spans(text, starts, ends)
            before = batch.column("hit_words")
            hit = np.zeros(len(h), bool)
            hit[np.repeat(first[:-1], pc.list_value_length(before).to_numpy()) + before.flatten().to_numpy()] = True
            items = [set(x) for x in batch.column("items").to_pylist()]
            for n, keys, entries, near in sizes:
                at = A.whole_windows(first, n)
                own = A.hash_windows(h, n)[at]
                maybe = np.flatnonzero(near[own >> np.uint64(44)])
                lo, hi = (np.searchsorted(keys, own[maybe], side) for side in ("left", "right"))
                found = np.flatnonzero(hi > lo)
                at, lo, hi = at[maybe[found]], lo[found], hi[found]
                rows = np.searchsorted(first, at, "right") - 1
                for i, row, a, b in zip(at.tolist(), rows.tolist(), lo.tolist(), hi.tolist()):
                    passage = text[starts[i] : ends[i + n - 1]].tobytes()
                    for e in range(a, b):
                        same = verified.get((n, e, passage))
                        if same is None:
                            same = verified[n, e, passage] = tuple(_WORD.findall(passage)) == entries[e][0]
                        if same:
                            hit[i : i + n] = True
                            items[row].update(entries[e][1])
                if len(verified) > 200_000:
                    verified.clear()
            where = np.flatnonzero(hit)
            rows = np.searchsorted(first, where, "right") - 1
            offsets = pa.array(np.searchsorted(where, first).astype(np.int32))
            marks = {
                "n_words": pa.array(np.diff(first).astype(np.int64)),
                "hit_words": pa.ListArray.from_arrays(offsets, pa.array((where - first[rows]).astype(np.int32))),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.record_batch({"row": batch.column("row"), "text": batch.column("text")} | marks)

    return run


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(row, text, n_words, hit_words, items): each document with the words that lie in benchmark windows.

    ``row`` is the input row as a struct, ``hit_words`` the positions of those words and
    ``items`` the ids, as text, of the benchmark items with a window in the document.  A
    null or empty text has no words; an item without words is ignored; the words of an item
    without an id are hit, but the item isn't listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), text_of().alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    none = F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items")
    marked = docs.select(F.struct("*").alias("row"), text_of().alias("text"), F.lit(0).cast("long").alias("n_words"), *none)
    for block in range(blocks):
        if block:  # a scan holds one block; what it has found is written before the next
            marked = stored(marked, "benchmark-marks")
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(_windows_of([tuple(r) for r in rows], size))
        marked = marked.mapInArrow(_scan(windows), marked.schema)
    return marked


def _without_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in A.slices(batches):
        out = []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("hit_words").to_pylist()):
            if drop:
                raw, drop, at, kept = text.encode(), set(drop), 0, []
                for i, word in enumerate(_WORD.finditer(bytes(A.LOWER[np.frombuffer(raw, np.uint8)]))):
                    if i in drop:
                        kept.append(raw[at : word.start()])
                        at = word.end()
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, pa.string()))


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, in the input's columns.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps them all and
    cuts the hit words out of their texts.  Documents without a hit stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    marked = mark_benchmark_words(docs, benchmark, size)
    if remove == "documents":
        return marked.where(F.size("hit_words") == 0).select("row.*")
    cut = marked.mapInArrow(_without_words, marked.schema)
    text = F.when(F.size("hit_words") > 0, F.col("text")).otherwise(F.col("row.text"))
    return cut.select(*with_new(docs.columns, {"text": text}))


def benchmark_hits_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and which benchmark items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_benchmark_words(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.size("hit_words").cast("long")
    items = F.array_join(F.array_sort("items"), ",")
    return marked.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated")
    )
