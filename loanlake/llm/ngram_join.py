"""Near-duplicate groups by the Jaccard similarity of word shingles.

All shingles have one order, rare ones first.  Two sets that are similar enough share a
shingle among the first few of both, their heads; sets meet by the rare shingles of their
heads, and the number that they share there bounds the overlap from above.

Sets that consist of common shingles alone, but for a few, have common ones in their heads,
where too many would meet.  These sets are compared with each other by bitmaps: bit h mod m is
the parity of the set's hashes that fall on it.  Two sets differ in at least as many shingles
as their bitmaps differ in bits.  They are dealt to tiles of similar size, and only tiles whose
sizes allow the similarity meet.

Only documents with a possible partner are then brought together with their text, for exact
intersections of the sorted shingle arrays.  Each group of them returns a forest that connects
what it has found linked, never all links of a group.

Equal sets are compared once.  Work grows with the shingles, and with the square of the number of
different sets of common shingles of a size.  Memory of a task doesn't grow: a tile has a fixed
number of shingles.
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

# A tile's most documents and most shingles; documents of more shingles than that have tiles of their own.
TILE_ROWS, TILE_SHINGLES = 8192, 4 << 20
# A shingle of more different texts than this is common.  Every eighth text is counted, which decides
# the order of the shingles and so the time, not what is linked; the list of common ones has an end, too.
COMMON_TEXTS, COUNTED, COMMON_SHINGLES = 32, 8, 1 << 21
# Shingles of heads that meet in one task at a time, and shingles of the texts compared at a time.
HEAD_SHINGLES, GROUP_SHINGLES = 1 << 18, 1 << 19
# Bitmap words compared at a time: bounds the working memory of a comparison.
BLOCK_WORDS = 2 << 20


def shingle_sets(text: pa.Array, shingle: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text with fewer words is one shingle, without words it has none."""
    flat, bounds = A.flat(text)
    flat = A.LOWER[flat]
    starts, ends, first = A.words(flat, bounds)
    words = A.hash_spans(flat, starts, ends)
    windows = A.hash_windows(words, shingle)
    out = []
    for a, z in zip(first[:-1], first[1:]):
        if z - a >= shingle:
            out.append(np.unique(windows[a : z - shingle + 1]))
        else:  # the number of words keeps short texts apart from shingles
            out.append(A.mix(np.bitwise_xor.reduce(A.mix(words[a:z], np.arange(z - a, dtype=np.uint64)), keepdims=True), np.uint64(z - a)) if z > a else words[:0])
    return out


def bitmap_words(n: int) -> int:
    """64-bit words of the bitmap of ``n`` shingles: a power of two with at least 3 bits for 4 shingles."""
    return 1 << max(0, -(-3 * n // 256) - 1).bit_length()


def bitmap(hashes: np.ndarray) -> np.ndarray:
    width = bitmap_words(len(hashes))
    bits = np.bincount((hashes % np.uint64(64 * width)).astype(np.int64), minlength=64 * width) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)


def folded(rows: list[np.ndarray], width: int) -> np.ndarray:
    """Bitmaps as a matrix of ``width`` words a row; wider ones are folded by exclusive-or, which keeps the parities."""
    return np.stack([np.bitwise_xor.reduce(row.reshape(-1, width), axis=0) for row in rows])


def possible_pairs(own: np.ndarray, own_n: np.ndarray, other: np.ndarray, other_n: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``own``, row of ``other``) whose sizes and bitmaps allow the similarity, block by block."""
    step = max(1, BLOCK_WORDS // max(1, other.size))
    for at in range(0, len(own), step):
        a, b = own_n[at : at + step, None], other_n[None]
        apart = np.bitwise_count(own[at : at + step, None] ^ other[None]).sum(2, dtype=np.int64)
        # |A and B| <= (a + b - apart) / 2 and 100 |A and B| >= percent |A or B|
        fits = (100 + percent) * (a + b - apart) >= 2 * percent * (a + b)
        i, j = np.nonzero(fits & (100 * np.minimum(a, b) >= percent * np.maximum(a, b)))
        yield i + at, j


def _sides(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the pair's first and second tile; a tile that meets itself is both."""
    own = tile == tile.min()
    return np.flatnonzero(own), np.flatnonzero(own if own.all() else ~own)


def _bitmaps(rows: list[bytes]) -> np.ndarray:
    rows = [np.frombuffer(x, np.uint64) for x in rows]
    return folded(rows, min(map(len, rows)))


def _with_partners(percent: int):
    """Of a pair of tiles, the rows that have a possible partner there."""

    def run(pair: pa.Table) -> pa.Table:
        own, other = _sides(pair["tile"].to_numpy())
        n, bits = pair["n"].to_numpy().astype(np.int64), _bitmaps(pair["bits"].to_pylist())
        found = np.zeros(pair.num_rows, bool)
        for i, j in possible_pairs(bits[own], n[own], bits[other], n[other], percent):
            i, j = own[i], other[j]
            found[i[i != j]] = found[j[i != j]] = True
        return pair.select(["pair", "id", "tile"]).filter(pa.array(found))

    return run


def exact_links(sets: list[np.ndarray], own: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """A root for each set: sets of ``own`` and ``other`` that links connect have the same one."""
    n, root = np.array([len(x) for x in sets]), np.arange(len(sets))
    width = min(bitmap_words(int(x)) for x in n)
    bits = folded([bitmap(x) for x in sets], width)
    for a, b in possible_pairs(bits[own], n[own], bits[other], n[other], percent):
        cuts = np.flatnonzero(np.diff(a, prepend=-1))
        for i, js in zip(own[a[cuts]], np.split(other[b], cuts[1:])):
            js = js[root[js] != root[i]]
            if len(js) == 0:
                continue
            theirs = np.concatenate([sets[j] for j in js])
            at = np.minimum(np.searchsorted(sets[i], theirs), n[i] - 1)
            both = np.add.reduceat((sets[i][at] == theirs).astype(np.int64), np.cumsum(n[js]) - n[js])
            near = js[100 * both >= percent * (n[i] + n[js] - both)]
            if len(near):
                roots = np.append(root[near], root[i])
                root[np.isin(root, roots)] = roots.min()
    return root


def _links(shingle: int, percent: int):
    def run(pair: pa.Table) -> pa.Table:
        _, rows = np.unique(pair["id"].to_numpy(), return_index=True)  # repeated rows of one document count once
        pair = pair.take(pa.array(rows))
        sets = [x for part in A.slices(pair.to_batches()) for x in shingle_sets(part.column("text"), shingle)]
        ids = pair["id"].to_numpy()
        root = exact_links(sets, *_sides(pair["tile"].to_numpy()), percent)
        child = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[child], "b": ids[root[child]]})

    return run


def _hashes(shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            yield pa.record_batch({"hash": A.signed(np.concatenate([*shingle_sets(batch.column("text"), shingle), np.zeros(0, np.uint64)]))})

    return run


def common_shingles(texts: DataFrame, shingle: int) -> np.ndarray:
    """Sorted hashes of the shingles that many different texts have."""
    counted = texts.where(F.pmod("tag", F.lit(COUNTED)) == 0).dropDuplicates(["tag"]).select("text")
    counts = counted.mapInArrow(_hashes(shingle), "hash long").groupBy("hash").agg(F.count(F.lit(1)).alias("texts"))
    most = counts.where(F.col("texts") >= max(2, COMMON_TEXTS // COUNTED)).orderBy(F.desc("texts"), "hash").limit(COMMON_SHINGLES)
    return np.sort(most.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))


def least_shared(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with every set similar to it."""
    return max(1, -(-percent * n // 100))


def head(hashes: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """The rare shingles of the set's head, and whether common ones belong to it as well."""
    size = len(hashes) - least_shared(len(hashes), percent) + 1 if len(hashes) else 0
    rare = hashes[~common]
    return rare[:size], len(rare) < size


def _signatures(shingle: int, percent: int, common: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            flat, first = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])
            keys = [np.array([np.add.reduce(A.mix(x, np.uint64(salt))) for x in sets], np.uint64) for salt in (1, 2)]
            known = common[np.minimum(np.searchsorted(common, flat), len(common) - 1)] == flat if len(common) else np.zeros(len(flat), bool)
            heads = [head(x, known[a:z], percent) for x, a, z in zip(sets, first[:-1], first[1:])]
            # 32 bits of a hash are enough to meet by
            met = np.concatenate([*(x for x, _ in heads), np.zeros(0, np.uint64)]).astype(np.uint32).view(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "tag": batch.column("tag"), "n": pa.array(np.diff(first)),
                "key": A.signed(keys[0]), "key2": A.signed(keys[1]),
                "head": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x) for x, _ in heads)]), pa.int32()), pa.array(met)),
                "bits": pa.array([bitmap(x).tobytes() if mixed else None for x, (_, mixed) in zip(sets, heads)], pa.binary()),
            })

    return run


def _meetings(percent: int):
    """Pairs of sets that have a shingle in both heads and sizes that allow the similarity, once for each such shingle."""

    def run(heads: pa.Table) -> pa.Table:
        order = np.argsort(heads["hash"].to_numpy(), kind="stable")
        hashes, ids, n = (heads[c].to_numpy()[order] for c in ("hash", "id", "n"))
        at, step, found = np.arange(len(ids)), 1, [np.zeros((2, 0), np.int64)]
        while len(at):
            at = at[at + step < len(ids)]
            at = at[hashes[at] == hashes[at + step]]
            a, b = n[at], n[at + step]
            near = at[(100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (ids[at] != ids[at + step])]
            found.append(np.stack([near, near + step]))
            step += 1
        one, two = np.concatenate(found, axis=1)
        one, two = np.where(ids[one] < ids[two], one, two), np.where(ids[one] < ids[two], two, one)
        return pa.table({"a": ids[one], "b": ids[two], "na": n[one], "nb": n[two]})

    return run


def possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` that share enough of the rare shingles in their heads to be similar."""
    total = sets.agg(F.sum(F.size("head"))).first()[0] or 0
    heads = sets.select("id", "n", F.explode("head").alias("hash"))
    part = F.pmod(F.xxhash64("hash"), F.lit(max(1, -(-total // HEAD_SHINGLES)))).alias("part")
    met = heads.groupBy(part).applyInArrow(_meetings(percent), "a long, b long, na long, nb long")
    shared = met.groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))
    # Outside the head that ends first, at most the rest of its set is shared.
    rest = F.ceil(F.greatest("na", "nb") * percent / F.lit(100))
    return shared.where((100 + percent) * (F.col("shared") + rest) >= percent * (F.col("na") + F.col("nb")))


def _gathered(partners: DataFrame, first: int) -> DataFrame:
    """The sets of possible partners in groups that are numbered from ``first``; both of a pair share a group.

    A set's partners go where its own least partner goes, so that most sets are in one group only.
    """
    partners = materialize(partners)
    total = partners.agg(F.sum(F.col("na") + F.col("nb"))).first()[0] or 0
    leads = partners.groupBy(F.col("b").alias("a")).agg(F.min("a").alias("lead"))
    led = partners.join(leads, "a", "left").withColumn("lead", F.coalesce("lead", "a"))
    part = F.pmod(F.xxhash64("lead"), F.lit(max(1, -(-total // GROUP_SHINGLES))))
    # Sets of one order of magnitude, since the smallest one decides how much the group's bitmaps tell.
    pair = (first + part * 64 + F.floor(F.log2("na"))).cast("int").alias("pair")
    both = led.select(pair, F.explode(F.array("a", "b")).alias("id"))
    return both.distinct().withColumn("tile", F.lit(0))


def _tiles(sets: DataFrame, percent: int) -> tuple[DataFrame, list[tuple[int, int]]]:
    """``sets`` with their ``tile``, and the pairs of tiles that are to meet.

    Only the number of sets of each size goes to the driver.
    """
    bands: list[list[int]] = []  # least size, largest size, sets
    for n, count in sorted(map(tuple, sets.groupBy("n").count().collect())):
        most = max(1, min(TILE_ROWS, TILE_SHINGLES // n))
        if bands and bands[-1][2] + count <= most:
            bands[-1][1:] = [n, bands[-1][2] + count]
        else:
            bands.append([n, n, count])
    parts = [-(-count // max(1, min(TILE_ROWS, TILE_SHINGLES // high))) for _, high, count in bands]
    first = np.cumsum([0, *parts]).tolist()
    meet = [
        (a, b)
        for i, (_, high, _) in enumerate(bands)
        for j in range(i, len(bands)) if 100 * high >= percent * bands[j][0]
        for a in range(first[i], first[i + 1])
        for b in range(max(a, first[j]), first[j + 1])
    ]
    spark = sets.sparkSession
    table = spark.createDataFrame([(low, high, at, part) for (low, high, _), at, part in zip(bands, first, parts)], "low long, high long, at int, parts int")
    dealt = sets.join(F.broadcast(table), F.col("n").between(F.col("low"), F.col("high")))
    return dealt.withColumn("tile", (F.col("at") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")).drop("low", "high", "at", "parts"), meet


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, ``n_shingles`` (the size of its set) and ``component_id``, the smallest doc_id of its group.

    Words are separated by white space, with A-Z in lower case.  A document's set holds its distinct runs of
    ``shingle`` words, or all its words as one if it has fewer.  Two documents are linked when their sets share
    at least ``percent`` in 100 of what either holds.  Null, empty and blank texts are linked with nothing.
    Every input row gives a row; a null doc_id is left out of the smallest, unless a group has no other.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tag"))
    signatures = _signatures(shingle, percent, common_shingles(texts, shingle))
    rows = stored(texts.mapInArrow(signatures, f"doc_id {id_type}, tag long, n long, key long, key2 long, head array<int>, bits binary"), "signatures")
    filled = rows.where("n > 0")
    sets = filled.groupBy("n", "key", "key2").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "tag")).alias("of"), F.first("head").alias("head"), F.first("bits").alias("bits")
    )
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    dealt, meet = _tiles(sets.where("bits is not null").select("id", "n", "bits"), percent)
    near = _gathered(possible_partners(sets, percent), len(meet))
    if meet:
        pairs = spark.createDataFrame([(t, k) for k, pair in enumerate(meet) for t in sorted(set(pair))], "tile int, pair int")
        near = near.union(dealt.join(F.broadcast(pairs), "tile").groupBy("pair").applyInArrow(_with_partners(percent), "pair int, id long, tile int"))
    near = materialize(near).join(sets.select("id", "of"), "id")
    found = texts.withColumnRenamed("doc_id", "own").join(near, F.col("own").eqNullSafe(F.col("of.doc_id")) & (F.col("tag") == F.col("of.tag")))
    links = found.select("pair", "id", "tile", "text").groupBy("pair").applyInArrow(_links(shingle, percent), "a long, b long")
    joined = materialize(connected_components(links))
    groups = sets.join(joined, F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("component", "id").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    known = sets.select("id", "n", "key", "key2").join(groups.select("id", "group"), "id").join(least, "group").select("n", "key", "key2", "component_id")
    linked = filled.join(known, ["n", "key", "key2"]).select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.union(rows.where("n = 0").select("doc_id", "n", "doc_id"))


def similar_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of its five-word shingles and the smallest doc_id of its group at a similarity of 0.8."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
