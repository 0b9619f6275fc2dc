"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

A byte-level BPE (A) and a SentencePiece model (B) cut the same bytes differently.  An A
and a B token are linked where their bytes overlap.  An inverted index holds, for each pair
of ids, compressed bitmaps of the documents that link it: one of presence, and one for
each binary digit of how often the pair occurs beyond once.  Bits counted over the presence
bitmaps give each pair's number of documents; over all of them, weighted, its number of
links.  The postings then carry each pair's score back to its documents.

Both tokenizers cut a text independently at a space that follows another character, so
workers remember the tokens of such pieces.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import arrays as A
from loanlake.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Links that a task gathers before it writes their bitmaps, and the most documents of such a block.
BLOCK_LINKS, BLOCK_DOCS = 1 << 20, 1 << 16
# Characters of pieces that a worker remembers, and bytes of text that it cuts at once.
KNOWN_CHARS, SLICE_BYTES = 2 << 20, 1 << 19
# Pieces that are encoded as one text.
RUN_PIECES = 64

# A piece: spaces, then all up to the next space that follows another character; spaces at a text's end stay with the last.
PIECE = re.compile(r" +[^ ]+(?:(?<!\S) +[^ ]+)*(?: +\Z)?| +\Z")


def byte_level_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones for themselves, the others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Bytes of each id, and their lengths."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])

    def joined(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Pieces:
    """Tokens, groups and links of the pieces of text seen so far, in flat arrays."""

    def __init__(self, byte_level_json: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level_json.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        to_byte = byte_level_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = Vocabulary([bytes(to_byte[c] for c in t) if all(c in to_byte for c in t) else t.encode() for t in names])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        ids = np.arange(max(len(names), len(pieces)))
        self.digits = ids.astype(f"S{len(str(len(ids)))}").view(np.uint8).reshape(len(ids), -1)  # followed by zeros
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups = pa.array([], pa.string())
        self.chars = 0
        self.counts = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, whether the bytes differ
        self.pairs = np.zeros(0, np.int64)  # of all pieces, one after the other

    def encode(self, runs: list[tuple[str, ...]]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """A and B ids of runs of pieces, and whether each run's bytes differ; such a run has no ids."""
        all_a, all_b, bad = [], [], []
        for text in map("".join, runs):  # one by one: encoding in batches starts threads, whose memory isn't given back
            ids_a = self.a.encode(text, add_special_tokens=False).ids
            ids_b = self.b.encode(text[1:])  # it puts the first space back
            bad.append(not self.bytes_a.joined(ids_a) == self.bytes_b.joined(ids_b) == text.encode())
            if not bad[-1]:
                all_a.append(np.array(ids_a, np.int64))
                all_b.append(np.array(ids_b, np.int64))
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *all_a]), np.concatenate([none, *all_b]), bad

    def learn(self, fresh: list[str]) -> None:
        # Pieces are encoded as one text where they may follow each other, and again alone if that changes any of them.
        inner, last = ([p for p in fresh if p[-1].isspace() == ends] for ends in (False, True))
        runs = list(batched(inner, RUN_PIECES))
        flat_a, flat_b, differ = self.encode(runs)
        alone = [*chain.from_iterable(run for run, no in zip(runs, differ) if no), *last]
        more_a, more_b, bad = self.encode([(p,) for p in alone])
        flat_a, flat_b = np.append(flat_a, more_a), np.append(flat_b, more_b)
        fresh = [*chain.from_iterable(run for run, no in zip(runs, differ) if not no), *alone]
        bad = np.append(np.zeros(len(fresh) - len(alone), bool), np.array(bad, bool))
        stop = np.cumsum(np.where(bad, 0, pc.binary_length(pa.array(fresh, pa.string())).to_numpy()))  # where each piece's bytes end
        # Both lists of tokens cover the same bytes: between two ends of either, one A and one B token overlap.
        end_a, end_b = np.cumsum(self.bytes_a.lengths[flat_a]), np.cumsum(self.bytes_b.lengths[flat_b])
        is_end = np.zeros((2, 1 + end_a.max(initial=0)), bool)
        is_end[0, end_a] = is_end[1, end_b] = True
        ends, cuts = np.flatnonzero(is_end[0] | is_end[1]), np.flatnonzero(is_end[0] & is_end[1])
        link_a, link_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        upto = [np.searchsorted(places, stop, "right") for places in (end_a, end_b, cuts, ends)]
        self.groups = pa.concat_arrays([self.groups, self.written(flat_a, flat_b, *(np.searchsorted(e, cuts, "right") for e in (end_a, end_b)), *upto[:2])])
        self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh))))
        self.counts = np.concatenate([self.counts, np.stack([*(np.diff(n, prepend=0) for n in upto), bad], 1)])
        self.pairs = np.concatenate([self.pairs, flat_a[link_a] * len(self.bytes_b.tokens) + flat_b[link_b]])
        self.chars += sum(map(len, fresh))

    def written(self, flat_a: np.ndarray, flat_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray) -> pa.Array:
        """Each piece's groups as text; ``cut`` and ``upto`` count the tokens up to the end of each group and of each piece."""
        # A group's A tokens stand before its B tokens; each token brings its digits and the sign after it, zeros are left out.
        at_a = np.arange(len(flat_a)) + np.repeat(np.append(0, cut_b)[:-1], np.diff(cut_a, prepend=0))
        at_b = np.arange(len(flat_b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))
        signs = np.zeros((len(flat_a) + len(flat_b), self.digits.shape[1] + 1), np.uint8)
        signs[at_a, :-1], signs[at_b, :-1] = self.digits[flat_a], self.digits[flat_b]
        signs[:, -1] = ord(",")
        signs[at_a[cut_a - 1], -1], signs[at_b[cut_b - 1], -1] = ord("|"), ord(";")
        upto = upto_a + upto_b
        signs[upto[upto > 0] - 1, -1] = 0
        used = signs != 0
        bounds = np.append(0, np.cumsum(used.sum(1)))[np.append(0, upto)].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(upto), [None, pa.py_buffer(bounds), pa.py_buffer(signs[used])])

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Each text's counts and groups, and its links (see :func:`summed`)."""
        if self.chars > KNOWN_CHARS:
            self.forget()
        cut = [PIECE.findall(" " + t) if t else [] for t in texts]
        if fresh := list(set(chain.from_iterable(cut)).difference(self.index)):
            self.learn(fresh)
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        bounds = np.append(0, np.cumsum(sizes))
        counts = np.stack([A.row_sums(self.counts[at, i], bounds) for i in range(5)], 1)
        bad = counts[:, 4] > 0
        counts[bad] = 0
        groups = pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), self.groups.take(pa.array(at))), ";")
        groups = pc.if_else(pa.array(bad), "", groups)
        row = np.repeat(np.arange(len(cut)), sizes)
        held, times = np.unique((row * len(self.groups) + at)[~bad[row]], return_counts=True)
        row, piece = held // len(self.groups), held % len(self.groups)
        links = self.counts[:, 3]
        n = links[piece]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pair = self.pairs[np.repeat((np.cumsum(links) - links)[piece], n) + within]
        return counts[:, :4], groups, summed(pair * BLOCK_DOCS + np.repeat(row, n), np.repeat(times, n))


def summed(key: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Links as (key, times), with equal keys added up; a key is the pair of ids times BLOCK_DOCS, plus the row."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return np.stack([key[first], np.add.reduceat(times[order], first) if len(first) else key])


def bitmaps(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One compressed bitmap of rows for each pair of ascending keys: the pairs, where each one's bytes begin, and the bytes that aren't zero: their places and bits."""
    byte = key // 8
    first = np.flatnonzero(np.append(True, byte[1:] != byte[:-1]))
    bits = np.bitwise_or.reduceat((1 << key % 8).astype(np.uint8), first)
    owner, place = np.divmod(byte[first], BLOCK_DOCS // 8)
    start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return owner[start], np.append(start, len(owner)), place.astype(np.uint16), bits


def _binary(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Slices of an array as binary values."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


# Rows of documents (from doc_id on) and of postings (from pair on) in one table, each without the other's columns.
COLUMNS = {
    "block": pa.int64(), "place": pa.int32(), "doc_id": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(),
    "pair": pa.int64(), "weight": pa.int64(), "docs": pa.int64(), "places": pa.binary(), "bits": pa.binary(),
}


def _rows(block: int, id_type: pa.DataType, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns = columns | {"block": pa.array(np.full(n, block))}
    return pa.record_batch({name: columns[name].cast(kind or id_type) if name in columns else pa.nulls(n, kind or id_type) for name, kind in COLUMNS.items()})


def _postings(block: int, id_type: pa.DataType, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Bitmaps of a block's documents; ``weight`` 0 is presence, others are binary digits of the times beyond one."""
    key, times = summed(*np.concatenate(held, 1))
    weight = 0
    while weight < times.max(initial=0):
        has = (times - 1 & weight) > 0 if weight else slice(None)
        weight_of, weight = weight, 2 * weight or 1
        if len(key[has]) == 0:
            continue
        owner, bounds, places, bits = bitmaps(key[has])
        docs = A.row_sums(np.bitwise_count(bits), bounds)
        for at in range(0, len(owner), 1 << 16):
            part, cut = slice(at, at + (1 << 16)), bounds[at : at + (1 << 16) + 1]
            yield _rows(block, id_type, {
                "pair": pa.array(owner[part]), "weight": pa.array(np.full(len(owner[part]), weight_of)), "docs": pa.array(docs[part]),
                "places": _binary(cut - cut[0], places[cut[0] : cut[-1]]), "bits": _binary(cut - cut[0], bits[cut[0] : cut[-1]]),
            })


def _index(files):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, block = Pieces(*files.value), TaskContext.get().partitionId() << 24
        held, docs, links = [], 0, 0
        for batch in A.slices(batches, size=SLICE_BYTES):
            id_type = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                own = batch.slice(at, BLOCK_DOCS)
                if held and (docs + own.num_rows > BLOCK_DOCS or links > BLOCK_LINKS):
                    yield from _postings(block, id_type, held)
                    held, docs, links, block = [], 0, 0, block + 1
                counts, groups, found = pieces.read(own.column("text").to_pylist())
                columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts.T)))
                yield _rows(block, id_type, columns | {"place": pa.array(np.arange(docs, docs + own.num_rows)), "doc_id": own.column("doc_id"), "groups": groups})
                found[0] += docs
                held.append(found)
                docs, links = docs + own.num_rows, links + found.shape[1]
        if held:
            yield from _postings(block, id_type, held)

    return run


def _scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up, per document, what the postings of its block bring; rows come block by block."""

    def result() -> pa.RecordBatch:
        place = np.flatnonzero(total[1])
        return pa.record_batch({"block": pa.array(np.full(len(place), block)), "place": pa.array(place.astype(np.int32)), "n_best": pa.array(total[0, place]), "count_sum": pa.array(total[1, place])})

    block, total = None, np.zeros((2, BLOCK_DOCS), np.int64)
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for a, z in zip(cuts, cuts[1:]):
            if a == z:
                continue
            if blocks[a] != block:
                if block is not None:
                    yield result()
                block, total = blocks[a], np.zeros_like(total)
            own = batch.slice(a, z - a)
            bits, bounds = A.flat(own.column("bits"))
            places = A.flat(own.column("places"))[0][:-8].view(np.uint16)
            byte, bit = np.nonzero(np.unpackbits(bits[:-8, None], axis=1, bitorder="little"))
            row = np.repeat(np.arange(z - a), np.diff(bounds))[byte]
            doc = places[byte].astype(np.int64) * 8 + bit
            for i, name in enumerate(("best", "score")):
                np.add.at(total[i], doc, own.column(name).to_numpy()[row])
    if block is not None:
        yield result()


def align_tokenizers(docs: DataFrame, byte_level_json: bytes, piece_model: bytes, groups: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs) for two tokenizers, given as the contents of their files.

    documents: per row its doc_id, numbers of tokens (n_a, n_b), of groups and links, the ``groups`` of tokens between places
    where both tokenizers cut, as ``a1,a2|b1;a3|b2``, ``n_best`` (links whose pair is the one in most documents for its A id,
    ties included) and ``count_sum`` (the numbers of documents of its links' pairs, added up).  pairs: ``a``, ``b``,
    ``documents`` and ``links`` of each pair of ids.  A text that is null or empty, or that either tokenizer changes, has no tokens.

    ``groups`` may reduce the column of that name before it is stored.
    """
    from sentencepiece import SentencePieceProcessor

    spark, width = docs.sparkSession, SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, place int, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, pair long, weight long, docs long, places binary, bits binary"
    table = docs.select("doc_id", "text").mapInArrow(_index(spark.sparkContext.broadcast((byte_level_json, piece_model))), schema)
    table = stored(table if groups is None else table.withColumn("groups", groups), "alignment")

    postings = table.where("pair is not null").select("block", "pair", "weight", "docs", "places", "bits")
    present = F.when(F.col("weight") == 0, F.col("docs")).otherwise(0)
    pairs = postings.groupBy("pair").agg(F.sum(present).alias("documents"), F.sum(F.col("docs") * F.greatest("weight", F.lit(1))).alias("links"))
    pairs = stored(pairs.withColumn("a", F.floor(F.col("pair") / width)), "pairs")
    best = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    scored = pairs.join(best, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("is_best"))
    times = F.greatest("weight", F.lit(1))
    back = postings.join(scored, "pair").select("block", "places", "bits", (times * F.col("is_best")).alias("best"), (times * F.col("documents")).alias("score"))
    scores = back.repartition("block").sortWithinPartitions("block").mapInArrow(_scores, "block long, place int, n_best long, count_sum long")
    found = table.where("pair is null").join(scores, ["block", "place"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *counts, "groups"), pairs.select("a", F.pmod("pair", F.lit(width)).alias("b"), "documents", "links")


def tokenizer_alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links of a byte-level and a piece tokenizer (``tokenizers``: their folder, by default
    the environment's ``TOKENIZER_DIR``), scores of its links over all documents, and the groups' SHA-256."""
    tokenizers = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    files = [(tokenizers / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    documents, _ = align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), *files, groups=digest)
    return documents.withColumnRenamed("groups", "groups_sha256")
