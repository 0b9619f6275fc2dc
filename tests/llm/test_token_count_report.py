"""The token report with any tokenizer file, and what it keeps between runs; all texts are made up."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from loanlake.llm.token_counts import token_counts_report
from loanlake.operators.storage import ensure_checkpoint_dir

TEXTS = ["two  words\n", "two  words\n", " leading space isn't dropped", None, "", "word " * 3000, "tabs\t\tand\x1clines"]


def test_report_counts_whole_texts_and_encodes_each_once(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    kept = lambda: spark.read.parquet(f"{ensure_checkpoint_dir(spark)}/token-counts").count()
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        model = Tokenizer.from_file(file)
        want = {i: len(model.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
        found = {r["doc_id"]: r for r in token_counts_report(spark, scratch, file).collect()}
        assert {i: r["n_tokens"] for i, r in found.items()} == want
        assert {i for i, r in found.items() if r["over_limit"]} == {i for i, n in want.items() if n > 2048}
        assert {i: r["n_bytes"] for i, r in found.items()} == {i: len((t or "").encode()) for i, t in enumerate(TEXTS)}
        before = kept()
        assert {r["doc_id"]: r["n_tokens"] for r in token_counts_report(spark, scratch, file).collect()} == want
        assert kept() == before
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts_report(spark, scratch).collect()} == want and kept() == before
