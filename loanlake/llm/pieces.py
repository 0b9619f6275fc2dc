"""Compacted paths of the corpus: which windows of a text may also stand elsewhere.

All windows of a fixed number of items (words or bytes) are the edges of a de Bruijn
graph.  Each window contains an anchor, the short gram in it with the least hash, and equal
windows have equal anchors.  Consecutive windows with one anchor form a piece: a path
through the graph that is kept as one row instead of one row a window.

Equal pieces are repeats of each other as a whole, and only the first is looked at
further.  Where an anchor has one piece only, the path doesn't branch and none of its
windows stands elsewhere.  Where it has several different ones, the path branches, and
the windows of these first pieces are to be compared one by one.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm import arrays as A

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A position is one long: 24 bits of the text's hash, which tell rows with one doc_id apart, then the place in the text.
PLACE_BITS = 39
_PLACE = (1 << PLACE_BITS) - 1


def text_tag(text: str = "text") -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit((1 << 24) - 1))


def cut_pieces(grams: np.ndarray, first: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of all rows: their first window, their number of windows and their anchor's hash.

    ``grams`` has the hash of the ``gram`` items at each position, ``first`` each row's
    first item, ``size`` is the window's length in items.
    """
    at = A.whole_windows(first, size)
    if len(at) == 0:
        return at, at, np.zeros(0, np.uint64)
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, span = size - gram + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[: span - width], low[width - span :])
    anchor = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1])
    new = np.flatnonzero(new)
    return at[new], np.diff(new, append=len(at)), grams[anchor[new]]


def doc_order(ids: pa.Array) -> np.ndarray:
    """Each row's rank by doc_id, nulls first; equal ids have equal ranks."""
    return pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="min").to_numpy().astype(np.int64)


def source_rows(batch: pa.RecordBatch, first: np.ndarray, at: np.ndarray, n: np.ndarray, anchor: np.ndarray, key: np.ndarray, within: bool) -> pa.RecordBatch:
    """Rows (anchor, key, doc_id, at, n, again) of windows or pieces at ``at``.

    ``again``: an equal one stands earlier in this batch.  Such rows need no comparison and
    are spread by a random anchor, so that what very many documents share meets as a few
    rows from each task.  ``within``: an earlier place in the same document counts, too.
    """
    row = np.searchsorted(first, at, "right") - 1
    place = at - first[row] + (batch.column("start").to_numpy()[row] if "start" in batch.schema.names else 0)
    tag = batch.column("tag").to_numpy()[row]
    order = doc_order(batch.column("doc_id"))[row]
    position = tag << PLACE_BITS | place
    by = np.lexsort((position, order, key))
    head = np.ones(len(by), bool)
    head[1:] = key[by][1:] != key[by][:-1]
    earliest = by[np.maximum.accumulate(np.where(head, np.arange(len(by)), 0))]
    again = np.zeros(len(by), bool)
    again[by] = order[by] > order[earliest]
    if within:
        again[by] |= position[by] != position[earliest]
    anchor = np.where(again, A.mix(key, position.astype(np.uint64)), anchor)
    return pa.record_batch({
        "anchor": A.signed(anchor), "key": A.signed(key), "doc_id": batch.column("doc_id").take(pa.array(row)),
        "at": pa.array(position), "n": pa.array(n.astype(np.int32)), "again": pa.array(again),
    })


def source_schema(docs: DataFrame) -> str:
    return f"anchor long, key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, at long, n int, again boolean"


def judged(rows: DataFrame, within: bool) -> DataFrame:
    """(anchor, doc_id, at, n, again, branches): ``again`` now tells of earlier equals anywhere, ``branches`` of other rows with the anchor."""
    earliest = Window.partitionBy("anchor", "key").orderBy(F.col("doc_id").asc_nulls_first(), *["at"] * within)
    anchor = Window.partitionBy("anchor")
    again = F.col("again") | (F.rank().over(earliest) > 1)
    branches = F.min("key").over(anchor) != F.max("key").over(anchor)
    return rows.select("anchor", "doc_id", "at", "n", again.alias("again"), branches.alias("branches"))


def by_text(found: DataFrame, name: str, *more: str) -> DataFrame:
    """One row a text: (of_doc, of_tag, ``name``: its places, their numbers of windows and the columns ``more``)."""
    place = F.struct(F.col("at").bitwiseAND(F.lit(_PLACE)).alias("at"), "n", *more)
    tag = F.shiftright("at", PLACE_BITS)
    return found.groupBy(F.col("doc_id").alias("of_doc"), tag.alias("of_tag")).agg(F.collect_list(place).alias(name))


def with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``docs`` (with ``tag``) joined to their rows of :func:`by_text`."""
    own = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("tag") == F.col("of_tag"))
    return docs.join(places, own, how).drop("of_doc", "of_tag")


def places_of(column: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of a batch's rows as positions in the batch, and their numbers of windows."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    at, n = (values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    return at + np.repeat(first[:-1], sizes), n


def windows_of(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The single windows of pieces."""
    return np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())

