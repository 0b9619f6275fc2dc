"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text gives a few transformed statistics.  Both classes are Gaussians whose
covariance is shrunk towards the common one and towards its diagonal; a score is the
logistic function of the difference of their log densities, by Mahalanobis distances
from Cholesky factors that are computed once.  Training needs sums of products only, so
it covers every labelled document and just two rows reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import arrays as A
from loanlake.llm.expressions import crc_remainder
from loanlake.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _table(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


_UPPER, _DIGIT = _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))
_STOP, _MARK = _table(b".,;:'\"()-"), _table(b"!?")
_SYMBOL, _BAR = _table(b"#*$%&<>@^~=+\\/{}[]_"), _table(b"|")
STATISTICS = 11


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: logarithms of sizes and square roots of shares, which are closer to Gaussian."""
    for batch in A.slices(batches):
        text, bounds = A.flat(batch.column("text"))
        body = text[:-8]
        starts, ends, first = A.words(text, bounds)
        n_words = np.diff(first)
        per_word = lambda flags: np.sqrt(A.row_sums(flags, bounds) / np.maximum(n_words, 1))
        chars = A.row_sums(~A.SPACE[body] & ((body & 0xC0) != 0x80), bounds)
        short = A.row_sums(ends - starts <= 3, first)
        h = A.hash_spans(text, starts, ends)
        again = np.zeros(len(h), bool)  # a word right after itself
        again[1:] = h[1:] == h[:-1]
        x = [
            np.log1p(n_words), np.log1p(chars / np.maximum(n_words, 1)), np.sqrt(short / np.maximum(n_words, 1)), per_word(body == 10),
            per_word(_UPPER[body]), per_word(_DIGIT[body]), per_word(_STOP[body]), per_word(_MARK[body]), per_word(_SYMBOL[body]), per_word(_BAR[body]),
            np.sqrt(A.row_sums(again, first) / np.maximum(n_words, 1)),
        ]
        flat = pa.array(np.stack(x, 1).ravel())
        offsets = pa.array(np.arange(0, STATISTICS * len(n_words) + 1, STATISTICS, dtype=np.int32))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "x": pa.ListArray.from_arrays(offsets, flat)})


def fit(labelled: DataFrame, shrink: float = 0.1, diagonal: float = 0.05) -> dict | None:
    """The two Gaussians of (x, quality), from all rows with quality 0 or 1; None if a class has under two rows."""
    d = STATISTICS
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(d)]]
    sums += [F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    rows = {r["quality"]: r for r in labelled.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(*sums).collect()}
    if min((rows[q]["n"] if q in rows else 0 for q in (0, 1))) < 2:
        return None
    mean = {q: np.array([r[f"s{i}"] for i in range(d)]) / r["n"] for q, r in rows.items()}
    cov = {q: np.array([[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)]) / r["n"] - np.outer(mean[q], mean[q]) for q, r in rows.items()}
    total = sum(r["n"] for r in rows.values())
    common = sum(cov[q] * rows[q]["n"] for q in rows) / total
    model = {}
    for q in rows:
        c = (1 - shrink) * cov[q] + shrink * common
        c = (1 - diagonal) * c + diagonal * np.diag(np.diag(common)) + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(c)
        model[q] = mean[q], np.linalg.inv(factor), np.log(rows[q]["n"] / total) - np.log(np.diag(factor)).sum()
    return model


def _score(model: dict | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, STATISTICS)
            score = np.full(len(x), 0.5)
            if model:
                log = [base - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) for mean, inverse, base in (model[0], model[1])]
                score = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return run


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Per document: doc_id and ``score``, the probability (0 to 1) that its quality is 1.

    ``labels`` has (doc_id, quality); ``learn_from`` tells, from doc_id, which documents may
    train the model.  Labels other than 0 and 1, and those without a document, are left out;
    a repeated label counts as often as it occurs.  A null text is scored as an empty one.  If either
    class has fewer than two documents, every score is 0.5.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    statistics = docs.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {id_type}, x array<double>")
    statistics = stored(statistics, "text-statistics")
    labelled = statistics if learn_from is None else statistics.where(learn_from)
    model = fit(labelled.join(labels.select("doc_id", "quality"), "doc_id"))
    return statistics.mapInArrow(_score(model), f"doc_id {id_type}, score double")


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the crc32 of its id."""
    return crc_remainder("doc_id", 5) == 0


def quality_scores_report(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Per document: its quality score, learned from the labelled documents not held out, and the class it gives."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
