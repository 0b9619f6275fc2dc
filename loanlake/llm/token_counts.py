"""Token counts of documents, kept in a table by content digest.

A text's count is stored once under the digest of its content and the digest of the
tokenizer.  A run joins the documents' digests to that table, encodes only the distinct
texts that it lacks and appends their counts, so that copies, and documents of earlier
runs, are never encoded again.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import types
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.arrays import slices
from loanlake.llm.expressions import text_of
from loanlake.operators.storage import ensure_checkpoint_dir, path_exists, work_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHE = "digest string, tokenizer string, n_tokens long"
# A tokenizer file is sent to every executor; the largest public ones hold a few million bytes.
MOST_TOKENIZER_BYTES = 64 << 20
# Words whose counts a worker remembers (about 60 MB), and the text it splits at once.
REMEMBERED_WORDS, SLICE_BYTES = 400_000, 1 << 20
# Python takes U+001C to U+001F for white space; to a tokenizer they are text like any other.
_SEPARATOR, _WORD = re.compile(r"[\x1c-\x1f]"), re.compile(r"[\S\x1c-\x1f]+")


def _worker_state(tokenizer: str, definition) -> tuple:
    """This worker process's model and the words it has counted so far; they outlive a task, as worker processes do."""
    kept = vars(sys.modules.setdefault("_token_counts_of_worker", types.ModuleType("_token_counts_of_worker")))
    if kept.get("tokenizer") != tokenizer:
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(definition.value)
        model.no_truncation()
        model.no_padding()
        kept.update(tokenizer=tokenizer, model=model, known={})
    return kept["model"], kept["known"]


def _words(text: str) -> list[str]:
    return _WORD.findall(text) if _SEPARATOR.search(text) else text.split()


def _encode(definition, tokenizer: str, by_word: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _worker_state(tokenizer, definition)

        def lengths(texts: list[str]) -> list[int]:
            return [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

        for batch in slices(batches, size=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            if by_word:
                texts = [_words(x) for x in texts]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = [w for w in set().union(*texts) if w not in known]
                known.update(zip(new, lengths(new)))
                counts = [sum(map(known.__getitem__, x)) for x in texts]
            else:
                counts = lengths(texts)
            yield pa.record_batch({"digest": batch.column("digest"), "tokenizer": pa.array([tokenizer] * len(counts)), "n_tokens": pa.array(counts, pa.int64())})

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None, by_word: bool = False) -> DataFrame:
    """Per document: doc_id, ``n_bytes`` (UTF-8) and ``n_tokens`` as the ``tokenizers`` library encodes its whole text.

    ``tokenizer_file`` is a .json of that library, read on the driver; no special tokens
    are added.  ``cache`` is the folder of the table of counts, created if absent; without
    it the run has a table of its own.  ``by_word`` is for tokenizers that drop white space
    and never join what it separates: a text's count is then the sum over its words, and a
    word is encoded once per worker.  A null text is an empty one and has no tokens.  Every
    input row, repeated ones too, gives a row; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    if len(definition) > MOST_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is larger than {MOST_TOKENIZER_BYTES} bytes")
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    cache = cache or work_folder(spark, "token-counts")

    contents = docs.select("doc_id", text_of().alias("text")).withColumn("digest", F.sha2("text", 256))
    missing = contents.select("digest", "text")
    if path_exists(spark, cache):
        known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer)
        missing = missing.join(known.select("digest"), "digest", "left_anti")
    run = _encode(spark.sparkContext.broadcast(definition), tokenizer, by_word)
    missing.dropDuplicates(["digest"]).mapInArrow(run, CACHE).write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may add a text at once
    return contents.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest").drop("digest")


def token_counts_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``limit`` tokens.

    Without a file, the lower-casing word tokenizer in the folder TOKENIZER_DIR is used, whose counts add up over
    words.  Counts are kept under the session's checkpoint folder, so that a later run encodes only new texts.
    """
    words = tokenizer_file is None
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-counts"
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file, cache, by_word=words)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
