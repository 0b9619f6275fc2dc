"""Links between tokens against a plain walk over whole texts; all texts are made up."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanlake.llm import tokenizer_alignment as alignment

TEXTS = [
    "The quick brown fox isn't here.", "The quick brown fox isn't here.", "  two  spaces\n\n  and\tlines \n", " ", "   ", "a ", "x\n  y\n z", "été 東京 🎉 naïve", "tabs\t \tand\x1c  more　wide",
    "<|endoftext|> and </s> <unk> <0x41>", "a piece▁mark changes", None, "", "word" * 400, "the the the the the " * 50, "1234567890 12:30 'll 's",
]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _walk(text, a, b, files):
    """(A ids, B ids, groups, links) of a whole text, one token after the other."""
    if not text:
        return None
    pieces = alignment.Pieces(*files)
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
    tokens = [[v.tokens[i] for i in own] for v, own in zip((pieces.bytes_a, pieces.bytes_b), ids)]
    if any(b"".join(t) != (" " + text).encode() for t in tokens):
        return None
    owner = [[i for i, t in zip(own, side) for _ in t] for own, side in zip(ids, tokens)]
    ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in tokens]
    links, groups, at = [], [], 0
    for end in sorted(set(ends[0]) | set(ends[1])):
        links.append((owner[0][end - 1], owner[1][end - 1]))
        if end in ends[0] and end in ends[1]:
            groups.append("|".join(",".join(str(i) for i, z in zip(own, e) if at < z <= end) for own, e in zip(ids, ends)))
            at = end
    return ids[0], ids[1], groups, links


@pytest.mark.parametrize("block_docs", [1 << 16, 8])
def test_links_and_scores(spark, monkeypatch, files, block_docs):
    monkeypatch.setattr(alignment, "BLOCK_DOCS", block_docs)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, pair int").repartition(2)
    a, b = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    walked = [_walk(t, a, b, files) for t in TEXTS]
    count = Counter(pair for w in walked if w for pair in set(w[3]))
    most = Counter()
    for (left, _), n in count.items():
        most[left] = max(most[left], n)
    want = [
        (i, len(w[0]), len(w[1]), len(w[2]), len(w[3]), sum(count[p] == most[p[0]] for p in w[3]), sum(count[p] for p in w[3]), ";".join(w[2])) if w else (i, 0, 0, 0, 0, 0, 0, "")
        for i, w in enumerate(walked)
    ]
    assert sum(w is None for w in walked) == 3
    documents, pairs = alignment.align_tokenizers(docs, *files)
    assert sorted(map(tuple, documents.collect())) == want
    links = Counter(pair for w in walked if w for pair in w[3])
    assert {(r["a"], r["b"]): (r["documents"], r["links"]) for r in pairs.collect()} == {p: (count[p], n) for p, n in links.items()}


def test_empty_table_and_missing_ids(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (None, None)], "doc_id long, text string")
    found = alignment.align_tokenizers(docs, *files)[0].collect()
    assert sorted((r["doc_id"], r["n_a"] > 0) for r in found) == [(None, False), (None, True)]
    assert alignment.align_tokenizers(docs.limit(0), *files)[0].count() == 0


def test_pieces_are_encoded_together(files):
    """Words that may follow each other go to the tokenizer as one text; one that it changes spoils only its own document."""
    pieces, seen = alignment.Pieces(*files), []

    class Counting:
        def __getattr__(self, name, whole=pieces.a):
            def call(text, **options):
                seen.append(text)
                return getattr(whole, name)(text, **options)

            return call

    pieces.a = Counting()
    texts = [" ".join(f"word{i}x{k}" for k in range(40)) for i in range(50)]
    counts, groups, _ = pieces.read(texts)
    assert len(seen) < 50 and counts.all() and groups[0].as_py() == alignment.Pieces(*files).read(texts[:1])[1][0].as_py()
    counts, _, _ = pieces.read(["plain new words", "a piece▁mark changes", "more of them\n"])
    assert (counts[:, 0] > 0).tolist() == [True, False, True]
