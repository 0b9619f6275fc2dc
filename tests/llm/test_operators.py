"""Each text operator against a brute-force reading of small tables that the tests make up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from loanlake.llm import arrays, components, decontamination, language_id, line_dedup, mixing, quality_classifier
from loanlake.llm import quality_rules, simhash, substring_dedup, suffix_arrays, suffix_dedup, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, tag string, size int, row string, n_lines string"
WORDS = "alpha beta gamma delta été straße the of and to in is it for with on 12 x-y".split()


def _rows():
    rnd = random.Random(7)
    text = lambda n: " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))
    shared, line = text(45), "A line that many of the documents share"
    rows = []
    for i in range(60):
        body = text(rnd.randrange(5, 120))
        if i % 4 == 0:
            body = f"{body}\n  {line.upper() if i % 8 else line} \n{shared}\t{text(6)}"
        rows.append((i, body))
    rows += [(60, rows[3][1]), (61, rows[3][1] + " end"), (62, None), (63, ""), (64, " \n\t "), (65, "word"), (66, text(9000)), (67, "\n\n"), (68, "!!! ... ?")]
    rows += [(69, ("again and " * 90).strip())]
    return [(i, t, "en" if i % 2 else "fr", None if i % 7 == 0 else f"s{i % 3}", "t", 1, "r", "n") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return [r[:2] for r in _rows()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def _by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_lines(docs, rows):
    low = lambda s: "".join(c.lower() if c.isascii() else c for c in s.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, t in rows:
        for x in (t or "").split("\n"):
            holders[low(x)].add(i)
    stays = lambda i, x: len(low(x)) < 20 or len(holders[low(x)]) < 3 or max(holders[low(x)]) == i
    want = {i: ("\n".join(x for x in (t or "").split("\n") if stays(i, x)), (t or "").count("\n") + 1) for i, t in rows}
    assert _by_id(line_dedup.drop_repeated_lines(docs), "text", "n_lines") == want


def _repeated(parts, size, same_document):
    """Places of windows that also start earlier."""
    seen, out = {}, defaultdict(set)
    for i in sorted(parts):
        for j in range(len(parts[i]) - size + 1):
            window = tuple(parts[i][j : j + size])
            if window in seen and (same_document or seen[window] < i):
                out[i].update(range(j, j + size))
            seen.setdefault(window, i)
    return out


def test_word_passages(docs, rows):
    parts = {i: (t or "").split() for i, t in rows}
    gone = _repeated(parts, 20, True)
    want = {i: (" ".join(w for j, w in enumerate(p) if j not in gone[i]), len(p), len(gone[i])) for i, p in parts.items()}
    assert _by_id(substring_dedup.drop_repeated_passages(docs), "text", "n_words", "n_removed") == want


@pytest.mark.parametrize("shard", [2 << 20, 500])
def test_byte_passages(docs, rows, monkeypatch, shard):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 1000 if shard == 500 else 1 << 20)
    parts = {i: (t or "").encode() for i, t in rows}
    gone = _repeated(parts, 50, False)
    want = {i: (bytes(b for j, b in enumerate(p) if j not in gone[i]), len(gone[i]), sum(j - 1 not in gone[i] for j in gone[i])) for i, p in parts.items()}
    got = _by_id(suffix_dedup.drop_repeated_bytes(docs), "kept", "n_removed", "n_spans")
    assert {i: (bytes(k), n, s) for i, (k, n, s) in got.items()} == want


def test_a_string_on_both_sides_of_a_shard_border_is_compared_with_its_first_document():
    shared = bytes(range(60, 110))
    shard = lambda *rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["anchor", "doc_id", "at", "text"])
    shards = [shard((5, 1, 0, shared + b"z"), (5, 2, 0, shared + b"a")), shard((5, 2, 100, shared + b"m"), (5, 3, 0, b"-" + shared))]
    found = [tuple(r.values()) for b in suffix_dedup._shards(50)(shards) for r in b.to_pylist()]
    assert found == [(2, 0, 1), (2, 100, 1), (3, 1, 1)]


def test_bytes_around_a_phrase_that_very_many_documents_have(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 3000)
    rnd = random.Random(3)
    noise = lambda n: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    short, long = "<a common phrase>", "<a longer passage that stands in many documents, word for word>"
    tails = [noise(45) for _ in range(9)]
    texts = [noise(60) + (short, long)[i % 2] + (tails[i % 9] if i % 5 == 0 else noise(60)) for i in range(300)]
    parts = {i: t.encode() for i, t in enumerate(texts)}
    gone = _repeated(parts, 50, False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = _by_id(suffix_dedup.drop_repeated_bytes(docs), "kept")
    assert {i: bytes(k) for i, (k,) in got.items()} == {i: bytes(b for j, b in enumerate(p) if j not in gone[i]) for i, p in parts.items()}


def test_what_a_task_remembers_of_a_phrase_does_not_grow():
    string = bytes(range(60, 110))
    batches = [pa.record_batch({"anchor": pa.array([7] * 40), "doc_id": pa.array(range(40 * k, 40 * k + 40)), "at": pa.array([0] * 40),
                                "text": pa.array([string] * 40, pa.binary())}) for k in range(5)]
    run = suffix_dedup._shards(50)(batches)
    held = []
    for _ in batches:
        next(run)
        held.append(len(run.gi_frame.f_locals["known"]))
    assert held == [1] * 5


def test_suffix_array_and_common_prefixes():
    for text in (b"abcabcabcxabcabc" * 20, b"a" * 300, bytes(np.random.default_rng(0).integers(97, 99, 900, np.uint8))):
        flat = np.frombuffer(text + bytes(8), np.uint8).copy()
        order = suffix_arrays.suffix_array(flat, 50)
        heads = [text[i : i + 50] for i in order]
        assert heads == sorted(heads) and sorted(order) == list(range(len(text)))
        common = [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(heads, heads[1:])]
        assert np.minimum(suffix_arrays.common_prefixes(flat, order, 50)[1:], 50).tolist() == common


def test_near_duplicates(docs, rows, monkeypatch):
    monkeypatch.setattr(simhash, "LEAST_TILE", 8)
    prints = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        n = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[j : j + n]), 42) for j in range(len(words) - n + 1)] if n else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # until nothing moves, however long the chains
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = _by_id(simhash.near_duplicate_groups(docs), "print", "component_id")
    assert {i: (p % (1 << 64), c) for i, (p, c) in got.items()} == {i: (prints[i], group[i]) for i in prints}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 450)] + [(7, 7), (900, 901), (901, 900)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([*range(400, 450), 500], 400), 900: 900, 901: 900}


def test_benchmark_windows(spark, docs, rows, monkeypatch):
    word = decontamination._WORD
    items = [(1, rows[0][1]), (2, "Word!"), (3, None), (4, "..."), (None, rows[5][1]), (1, rows[0][1])]
    windows = defaultdict(set)
    for item, t in items:
        w = word.findall((t or "").encode().lower())
        for j in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[j : j + min(10, len(w))])].add(item)
    want = {}
    for i, t in rows:
        w, hit, found = word.findall((t or "").encode().lower()), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[tuple(w[j : j + n])]
        want[i] = (len(w), sorted(hit), sorted(str(x) for x in found if x is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (16 << 20, 400):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = decontamination.mark_benchmark_words(docs, benchmark).select("row.doc_id", "n_words", "hit_words", "items")
        assert {i: (n, sorted(h), sorted(x)) for i, (n, h, x) in _by_id(got, "n_words", "hit_words", "items").items()} == want
    assert set(_by_id(decontamination.decontaminate(docs, benchmark))) == {i for i, w in want.items() if not w[1]}
    cut = _by_id(decontamination.decontaminate(docs, benchmark, remove="spans"), "text")
    assert cut[62] == (None,) and all(len(word.findall((cut[i][0] or "").encode().lower())) == w[0] - len(w[1]) for i, w in want.items())


def test_mix(docs, rows):
    mixed = mixing.mix_sources(docs)
    got = _by_id(mixed, "source", "size", "source_size", "target", "copies")
    assert got == _by_id(mixing.mix_sources(docs.repartition(2)), "source", "size", "source_size", "target", "copies")
    assert {i: v[1] for i, v in got.items()} == {i: len((t or "").split()) for i, t in rows}
    sizes, taken = Counter(), Counter()
    for source, size, _, _, copies in got.values():
        sizes[source] += size
        taken[source] += size * copies
        assert 0 <= copies <= 3
    targets, free, left = {}, dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (1, 2, 3, 1))), sum(sizes.values())
    while free:  # share by weight; sources above three times their size stop there
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]} or share
        targets |= full
        left -= sum(full.values())
        free = {s: w for s, w in free.items() if s not in full}
    for source, _, source_size, target, _ in got.values():
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
    longest = {s: max(v[1] for v in got.values() if v[0] == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)


def test_quality_rules(docs, rows):
    want = {}
    for i, t in rows:
        w = (t or "").split()
        times = Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4))
        again = {k for j in range(len(w) - 4) if times[tuple(w[j : j + 5])] > 1 for k in range(j, j + 5)}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        want[i] = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again), len(w) < 10 or 100 * len(again) > 20 * len(w))
    judged = quality_rules.judge_documents(docs)
    assert _by_id(judged, "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == want


def test_documents_of_common_lines_are_rejected(spark):
    page = "\n".join(f"menu entry number {i} of the site" for i in range(9))
    rows = [(i, f"{page}\nvisitor {i}", "s") for i in range(30)] + [(99, " ".join(f"w{i}" for i in range(50)), "s")]
    kept = _by_id(quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept", "base_failed")
    assert kept.pop(99) == (True, False) and all(not k for k, _ in kept.values())


def test_common_lines_are_found_in_sources_of_any_size(spark):
    page = "\n".join(f"menu entry {i} of part {i}" for i in range(9))
    pages = [(i, f"{page}\nvisitor {i}", "s") for i in range(25)]  # no five words stand twice in one page
    others = [(i, " ".join(f"w{i}x{j}" for j in range(12)), "s") for i in range(100, 3100)]
    for rows in (pages, pages + others, pages + [(i, others[0][1], "s") for i in range(100, 3100)]):
        kept = _by_id(quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
        assert all(k == (i >= 100,) for i, k in kept.items())


def test_common_lines_are_removed_from_the_text(spark):
    text = lambda i, menu: f"{menu}\n\nown line {i}\n{menu}\nlast {i}\n"
    rows = [(i, text(i, "  Menu of the site" if i % 2 else "menu OF the site "), "s" if i % 3 else None) for i in range(90)] + [(99, text(99, "menu of the site"), "t"), (100, None, "s")]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert _by_id(judged, "text") == {i: (t if i > 90 else f"\nown line {i}\nlast {i}\n",) for i, t, _ in rows}


def test_languages(spark):
    rnd = random.Random(3)
    letters = {"a": "etaoinshr", "b": "zwkyxjqvb", "c": "äöüßdlmcu"}
    rows = [(i, " ".join("".join(rnd.choices(letters[l], k=5)) for _ in range(30)), l) for i in range(150) for l in [rnd.choice("abc")]]
    df = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !?", "a"), (902, "ä", None)], "doc_id long, text string, lang string")
    found = _by_id(language_id.identify_languages(df, df.where(~language_id.held_out())), "lang_pred", "score")
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert held and all(found[i][0] == l for i, _, l in held)
    assert found[900] == found[901] == ("und", 0.0) and found[902][0] in letters


def test_quality_classifier(spark):
    rnd = random.Random(5)
    good = lambda: " ".join(rnd.choice(WORDS) for _ in range(rnd.randrange(40, 90))) + "."
    bad = lambda: " ".join(rnd.choice(WORDS).upper() + "!!" for _ in range(rnd.randrange(20, 60)))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(1, None), (None, 1), (777, 1)], "doc_id long, quality int")
    scores = _by_id(quality_classifier.score_quality(docs, labels, ~quality_classifier.held_out()), "score")
    assert all((scores[i][0] >= 0.3) == (i % 4 > 0) for i, _ in rows) and 0 <= scores[500][0] <= 1
    assert set(_by_id(quality_classifier.score_quality(docs, labels.limit(0)), "score").values()) == {(0.5,)}


def test_token_counts(docs, rows, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    for name, by_word in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(folder, name)
        model = Tokenizer.from_file(path)
        want = {i: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False))) for i, t in rows}
        for _ in range(2):  # the second run finds all counts in the table
            assert _by_id(token_counts.count_tokens(docs, path, f"{scratch}/counts", by_word), "n_bytes", "n_tokens") == want
    assert docs.sparkSession.read.parquet(f"{scratch}/counts").count() == 2 * len({t or "" for _, t in rows})


def test_words_are_split_only_where_the_tokenizer_splits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    # Made up for the test: control characters and every kind of white space between words.
    texts = {c: f"abc{chr(c)}def {chr(c)} it's{chr(c)}" for c in range(1, 0x3001) if c < 33 or chr(c).isspace() or c in (0x180E, 0x200B)}
    counts = token_counts.count_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, by_word=True)
    assert _by_id(counts, "n_tokens") == {c: (len(model.encode(t, add_special_tokens=False)),) for c, t in texts.items()}


def test_hashes_of_equal_windows_are_equal():
    h = np.arange(50, dtype=np.uint64) % np.uint64(7)
    for size in range(1, 20):
        w = arrays.hash_windows(h, size)
        assert len(w) == 51 - size and len(np.unique(w)) == min(7, 51 - size)


def _all(spark, docs, path):
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    benchmark = docs.select(docs.doc_id.alias("item_id"), "text").limit(1)
    return [
        line_dedup.drop_repeated_lines(docs), mixing.mix_sources(docs), substring_dedup.drop_repeated_passages(docs),
        suffix_dedup.drop_repeated_bytes(docs), simhash.near_duplicate_groups(docs), quality_rules.judge_documents(docs),
        language_id.identify_languages(docs, docs), quality_classifier.score_quality(docs, labels),
        token_counts.count_tokens(docs, path, by_word=True), decontamination.mark_benchmark_words(docs, benchmark),
    ]


def test_nulls_repeats_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    line = "a line of words that stands in each of these rows " * 3
    rows = [(None, None, None, None), (None, line, None, None), (1, line, "en", "s"), (1, line, "en", "s"), (1, "other text", "en", "s"), (2, line, None, "s")]
    odd = spark.createDataFrame([(*r, "t", 1, "r", "n") for r in rows], SCHEMA)
    for result in _all(spark, odd, path):
        assert result.count() == len(rows)
    for result in _all(spark, odd.limit(0), path):
        assert result.count() == 0
    kept = [(r["doc_id"], r["text"]) for r in suffix_dedup.drop_repeated_bytes(odd).selectExpr("doc_id", "string(kept) text").collect()]
    assert Counter(kept) == Counter([(None, ""), (None, line), (1, ""), (1, ""), (1, "other text"), (2, "")])
