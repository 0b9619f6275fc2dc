"""Each stage of the corpus pipeline on small tables; all documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

# Names that the operators use for their own columns.
CLASHING = ["first", "n_lines", "n_dropped", "doc", "row", "copies", "tag", "size", "lang_pred", "n_hit", "component_id"]
SCHEMA = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *(f"{c} string" for c in CLASHING)])
ENGLISH = "the house and a river with some people who walk to the market in the morning".split()
FRENCH = "la maison et une rivière avec des gens qui marchent vers le marché dans la matinée".split()


def _prose(words, n, seed):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(words) for _ in range(n))


def _docs(spark, texts):
    """Rows of (doc_id, text, lang)."""
    rows = [(i, t, lang, "web", len(t or ""), *CLASHING) for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _after(stage, spark, docs, folder=""):
    """What is left of each document; all other columns must be as they were."""
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all([r[c] for c in CLASHING] == CLASHING for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))


def test_language(spark):
    clear = [(i, _prose(FRENCH if i % 2 else ENGLISH, 40, i), "fr" if i % 2 else "en") for i in range(60)]
    docs = _docs(spark, clear + [(60, None, "en"), (61, "", None), (62, "12 + 34 !", "fr"), (63, clear[3][1], None), (None, clear[2][1], "en")])
    want = [(None, clear[2][1]), *((i, t) for i, t, _ in clear), (63, clear[3][1])]
    assert _after(pipeline.known_language, spark, docs) == want


def test_repeated_lines(spark):
    line = "a line that is found everywhere"
    docs = _docs(spark, [(1, f"one\n{line}", "en"), (2, f"{line.upper()} \ntwo", "en"), (3, line, "en"), (3, line, "en"), (4, None, "en"), (5, "", "en")])
    assert _after(pipeline.without_repeated_lines, spark, docs) == [(1, "one"), (2, "two"), (3, line), (3, line), (4, ""), (5, "")]
    assert {r["doc_id"]: r["n_chars"] for r in pipeline.without_repeated_lines(spark, docs, "").collect()} == {1: 3, 2: 3, 3: 31, 4: 0, 5: 0}


def test_near_copies(spark):
    long, other = _prose(ENGLISH, 3000, 1), _prose([f"w{i}" for i in range(500)], 80, 2)
    docs = _docs(spark, [(7, long, "en"), (8, long + " end", "en"), (9, long.upper(), "en"), (3, other, "en"), (4, None, "en"), (5, "", "en"), (4, None, "en")])
    assert _after(pipeline.one_of_near_copies, spark, docs) == [(3, other), (4, None), (4, None), (7, long)]


def test_benchmarks(spark, scratch):
    words = [f"w{i}" for i in range(40)]
    spark.createDataFrame([("q1", " ".join(words[:15])), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _docs(spark, [(1, "x " + " ".join(words[3:13]).upper(), "en"), (2, " ".join(words[4:13]), "en"), (3, None, "en"), (4, "", "en"), (2, " ".join(words[4:13]), "en")])
    assert _after(pipeline.without_benchmarks, spark, docs, scratch) == [(2, " ".join(words[4:13])), (2, " ".join(words[4:13])), (3, None), (4, "")]


def test_source_mix(spark):
    docs = _docs(spark, [(i, "word " * 10, "en") for i in range(30)] + [(None, "word", "en"), (40, None, "en")])
    found = pipeline.mixed_sources(spark, docs, "").collect()
    assert {r["doc_id"] for r in found} >= set(range(30)) and sum(len(r["text"].split()) for r in found if r["text"]) >= 300


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_empty_table(spark, scratch, name, stage):
    spark.createDataFrame([("q1", "some text")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert stage(spark, _docs(spark, [(1, "a", "en")]).limit(0), scratch).count() == 0
