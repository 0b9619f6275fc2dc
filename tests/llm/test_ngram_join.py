"""Groups of similar documents against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loanlake.llm import ngram_join

SCHEMA = "doc_id long, text string, tile int, n int, component_id string"


def _texts():
    rnd = random.Random(5)
    words = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    out = [None, "", " \n\t", "one two", "ONE\ttwo", "one two three", "é É", "ab", "a b"]
    for n in (5, 30, 90, 400, 3000):
        base = words(n)
        for changes in (0, 0, 1, 2, 4, 8, 16):  # some land just above the limit and some just below
            own = list(base)
            for _ in range(changes):
                own[rnd.randrange(n)] = f"new{rnd.random()}"
            out.append(" ".join(own))
        out += [" ".join(base + words(n // 5)), " ".join(base).upper()]
    return out


def _expected(rows):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("tile_rows", [8192, 4])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", tile_rows)
    rows = [(900 - i, t) for i, t in enumerate(_texts())]
    rows += [(77, rows[12][1]), (77, rows[12][1]), (78, "x y z")]  # a repeated row
    docs = spark.createDataFrame([(*r, 1, 2, "c") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == _expected(rows)


@pytest.mark.parametrize("common_texts", [2, 10**9])
def test_groups_do_not_depend_on_which_shingles_are_common(spark, monkeypatch, common_texts):
    monkeypatch.setattr(ngram_join, "COMMON_TEXTS", common_texts)
    monkeypatch.setattr(ngram_join, "COUNTED", 1)
    monkeypatch.setattr(ngram_join, "HEAD_SHINGLES", 500)
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 2000)
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == _expected(rows)


def test_texts_that_share_no_rare_shingle_are_never_compared(spark, monkeypatch):
    tiles, compared = ngram_join._tiles, []
    monkeypatch.setattr(ngram_join, "_tiles", lambda sets, percent: (compared.append(sets.count()), tiles(sets, percent))[1])
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similar_groups(docs).collect())) == [(i, 36, i) for i, _ in rows]
    assert compared == [0]


def test_rows_without_an_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, "other"), (None, None)], "doc_id long, text string")
    found = ngram_join.similar_groups(docs).collect()
    assert sorted((r[0] or 0, r[1], r[2] or 0) for r in found) == [(0, 0, 0), (0, 1, 0), (0, 2, 3), (3, 2, 3)]
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_bitmaps_never_bound_the_overlap_too_low():
    rng = np.random.default_rng(3)
    for size in (1, 60, 300, 5000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.append(a[size // 4 :], rng.integers(0, 2**63, size // 3).astype(np.uint64)))
        wide = [ngram_join.bitmap(x) for x in (a, b)]
        x, y = ngram_join.folded(wide, min(map(len, wide)))
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
