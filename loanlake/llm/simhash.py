"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has a bit for each bit that over half the hashes of a text's word shingles
have.  Fingerprints within ``max_bits`` bits of each other are linked, and documents
whose fingerprints are connected form a group.

All different fingerprints are compared exactly, in tiles: exclusive-or and bit counts on
numpy arrays.  Fingerprints with population counts further apart than ``max_bits`` can't
be linked, so tiles hold one population count each and only tiles of near counts meet;
within two tiles, the same holds for blocks and the population counts of their four
16-bit parts, which leaves a small share of the comparisons.  Each pair of tiles returns a
forest that connects what it has found connected, never all links of a group.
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
from loanlake.llm.components import connected_components
from loanlake.llm.tables import stored
from loanlake.operators.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About how many tiles the fingerprints are dealt to, and the least size of one.
TILES, LEAST_TILE = 48, 2048
BLOCK = 256


def _fingerprints(shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in A.slices(batches, size=1 << 20):
            prints = np.zeros(batch.num_rows, np.uint64)
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = text.lower().split() if text else []
                if not words:
                    continue
                joined, at = b" ".join(words), np.cumsum([0, *map(len, words)])
                at += np.arange(len(at))  # where each word starts; the last is one past the end
                n = min(shingle, len(words))
                starts, ends = at[: len(words) - n + 1].tolist(), (at[n:] - 1).tolist()
                ones, total = np.zeros(64, np.int64), len(starts)
                for block in range(0, total, 1 << 16):
                    h = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[block : block + (1 << 16)], ends[block : block + (1 << 16)])]
                    bits = np.unpackbits(np.array(h, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones += bits.sum(0, dtype=np.int64)
                prints[row] = np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": A.signed(prints)})

    return run


def _parts(prints: np.ndarray) -> np.ndarray:
    """Population counts of the four 16-bit parts."""
    return np.bitwise_count(prints.view("<u2").reshape(-1, 4)).astype(np.int16)


def _blocks(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The prints in an order that keeps like population counts together, and the least and most counts of each block."""
    parts = _parts(prints)
    order = np.lexsort(parts.T[::-1])
    cuts = np.arange(0, len(prints), BLOCK)
    return order, cuts, np.minimum.reduceat(parts[order], cuts), np.maximum.reduceat(parts[order], cuts)


def linked(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of fingerprints that connect all those of ``left`` and ``right`` within ``max_bits`` bits."""
    order_l, cuts_l, low_l, high_l = _blocks(left)
    order_r, cuts_r, low_r, high_r = _blocks(right)
    left, right = left[order_l], right[order_r]
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    at_l, at_r = place[: len(left)], place[len(left) :]
    root = np.arange(len(nodes))
    for i, cut in enumerate(cuts_l):
        apart = np.maximum(0, np.maximum(low_l[i] - high_r, low_r - high_l[i])).sum(1)
        own = left[cut : cut + BLOCK, None]
        for near in cuts_r[apart <= max_bits]:
            a, b = np.nonzero(np.bitwise_count(own ^ right[None, near : near + BLOCK]) <= max_bits)
            a, b = at_l[cut + a], at_r[near + b]
            while len(a):
                a, b = root[a], root[b]
                a, b = a[a != b], b[a != b]
                if len(a):  # hang the larger root below the smaller, then let all point at roots again
                    np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                    while (root != root[root]).any():
                        root = root[root]
    child = np.flatnonzero(root != np.arange(len(root)))
    return nodes[child], nodes[root[child]]


def _compare(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tiles in batch.column("tiles"):
                sides = [x.values.to_numpy().view(np.uint64) for x in tiles.values]
                a, b = linked(sides[0], sides[-1], max_bits)
                yield pa.record_batch({"a": A.signed(a), "b": A.signed(b)})

    return run


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of the different fingerprints in ``prints`` within ``max_bits`` bits."""
    prints = prints.withColumn("ones", F.bit_count("print"))
    sizes = {r["ones"]: r["n"] for r in prints.groupBy("ones").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most 65
    size = max(LEAST_TILE, -(-sum(sizes.values()) // TILES))
    tiles = [(ones, part) for ones, n in sorted(sizes.items()) for part in range(-(-n // size))]
    meet = [(i, j) for i in range(len(tiles)) for j in range(i, len(tiles)) if tiles[j][0] - tiles[i][0] <= max_bits]
    if not meet:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b"))
    spark = prints.sparkSession
    parts = F.element_at(F.create_map(*[F.lit(x) for ones, n in sizes.items() for x in (ones, -(-n // size))]), F.col("ones"))
    dealt = prints.withColumn("part", F.pmod(F.xxhash64("print"), parts).cast("int"))
    dealt = dealt.groupBy("ones", "part").agg(F.collect_list("print").alias("prints"))
    pairs = [(*tiles[t], k) for k, (i, j) in enumerate(meet) for t in {i, j}]
    pairs = spark.createDataFrame(pairs, "ones int, part int, pair int")
    sides = dealt.join(F.broadcast(pairs), ["ones", "part"]).groupBy("pair").agg(F.collect_list("prints").alias("tiles"))
    return sides.select("tiles").mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: doc_id, ``print`` (its fingerprint as a signed long) and ``component_id``, the smallest doc_id of its group.

    Words are separated by white space, with A-Z in lower case; a shingle is ``shingle``
    consecutive words, or all of a shorter text.  Null, empty and blank texts have the
    fingerprint 0 and are linked like any other.  Every input row gives a row.  A null
    doc_id is left out of the smallest, unless a group has no other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), f"doc_id {id_type}, print long")
    rows = stored(rows, "fingerprints")
    prints = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    groups = materialize(connected_components(_links(prints.select("print"), max_bits)))
    prints = prints.join(groups, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("component", "print").alias("group"))
    least = prints.groupBy("group").agg(F.min("least").alias("component_id"))
    return rows.join(prints.join(least, "group").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id of its near-duplicate group."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
