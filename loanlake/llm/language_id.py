"""Language identification with error-correcting output codes.

Each language has a codeword.  For each of its bits, a binary classifier over hashed
three-byte pieces of the text separates the languages with a 1 from those with a 0.
Decoding weighs every classifier's loss by how well it tells the language in question,
and takes the codeword with the least.  A small distance between the best two marks a
document as ambiguous.

The classifiers are log odds of piece frequencies, so that one pass of sums over all
labelled documents trains them: no sample is needed, and only languages times 16384 sums
reach the driver.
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
from loanlake.llm.expressions import crc_remainder, with_new

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = 1 << 14
PREDICTED = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
_SLICE = 1 << 20
# With fewer pieces than this a text decides in proportion to its length.
FULL_EVIDENCE = 60
AMBIGUOUS = 0.55


def _pieces(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed pieces of each row, and their bounds."""
    low = A.LOWER[text[:-8]].astype(np.uint32)
    code = (low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(18)
    inside = np.ones(len(low), bool)
    for back in (1, 2):  # pieces that begin in a row's last two bytes would run into the next row
        at = bounds[1:] - back
        inside[at[at >= bounds[:-1]]] = False
    total = np.concatenate([[0], np.cumsum(inside)])
    return code[inside[:-2]] if len(low) > 2 else code[:0], total[bounds]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in A.slices(batches, size=_SLICE):
        code, bounds = _pieces(*A.flat(batch.column("text")))
        names, of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        row_of = np.repeat(of, np.diff(bounds))
        for i, name in enumerate(names):
            add = np.bincount(code[row_of == i], minlength=PIECES)
            sums[name] = sums[name] + add if name in sums else add
    for name, counts in sums.items():
        yield pa.record_batch({"lang": pa.array([name]), "counts": pa.array([counts], pa.list_(pa.int64()))})


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 for each language: all ways to split up to six, else random splits."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    code = np.random.default_rng(languages).choice([-1, 1], (languages, 15 * int(np.ceil(np.log2(languages)))))
    return code[:, np.abs(code.sum(0)) < languages]


def train(labelled: DataFrame) -> dict:
    """The model of the languages in ``lang`` (null: not used), from all rows; commonest language first."""
    sums = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text").mapInArrow(_count, "lang string, counts array<long>")
    sums = sums.select("lang", F.posexplode("counts").alias("piece", "n")).where("n > 0").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    names = sums.groupby("lang")["n"].sum().sort_values(ascending=False, kind="stable").index.tolist()
    counts = np.zeros((len(names), PIECES))
    counts[[names.index(x) for x in sums["lang"]], sums["piece"]] = sums["n"]
    rate = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(names))
    ones, zeros = ((code == side).astype(float).T @ rate / np.maximum((code == side).sum(0), 1)[:, None] for side in (1, -1))
    odds = np.clip(np.log(ones / zeros), -4, 4)  # bits x pieces
    skill = np.maximum(code * (rate @ odds.T), 1e-3)  # how far a bit's classifier puts a language on its right side
    return {"names": names, "code": code, "odds": odds.T.astype(np.float32), "weight": skill / np.maximum(skill.sum(1, keepdims=True), 1e-9)}


def _has_letter(batch: pa.RecordBatch, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    low = A.LOWER[text[:-8]]
    found = A.row_sums((low >= 97) & (low <= 122), bounds) > 0
    for i in np.flatnonzero(~found & (A.row_sums(low >= 128, bounds) > 0)):
        found[i] = any(c.isalpha() for c in batch.column("text")[i].as_py())
    return found


def _predict(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        names, code, odds, weight = (m[k] for k in ("names", "code", "odds", "weight"))
        for batch in A.slices(batches, size=_SLICE):
            text, bounds = A.flat(batch.column("text"))
            known = _has_letter(batch, text, bounds) & bool(names)
            piece, bounds = _pieces(text, bounds)
            sums = np.zeros((len(piece) + 1, odds.shape[1]))
            np.cumsum(odds[piece], axis=0, out=sums[1:])
            size = np.diff(bounds)[:, None]
            margin = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(size, FULL_EVIDENCE)
            best, score = np.zeros(batch.num_rows, int), known.astype(float)
            if len(names) > 1:
                # Logistic loss of each bit under each language, weighted by the bit's skill there.
                losses = np.stack([np.logaddexp(0, -8 * margin * code[i]) @ weight[i] for i in range(len(names))], 1)
                best = losses.argmin(1)
                share = np.exp(4 * (losses.min(1, keepdims=True) - losses))
                score = np.where(known, 1 / share.sum(1), 0.0)
            pred = [names[i] if k else "und" for i, k in zip(best, known)]
            out = {c: batch.column(c) for c in batch.schema.names if c not in PREDICTED}
            yield pa.record_batch(out | {"lang_pred": pa.array(pred, pa.string()), "score": pa.array(score), "ambiguous": pa.array(known & (score < AMBIGUOUS))})

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    ``labelled`` has (text, lang) and trains the model; rows with a null in either are left
    out.  A text that is null or has no letter is ``und`` with score 0, as is every text
    where no language was learned.  With one language learned, every other text is that.
    Equal scores go to the commonest language.  Input columns with the names of the new
    ones are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled))
    rows = docs.select(F.struct("*").alias("row"), "text")
    new = [F.lit(None).cast(t).alias(c) for c, t in PREDICTED.items()]
    found = rows.mapInArrow(_predict(model), rows.select("*", *new).schema)
    return found.select(*with_new(docs.columns, {c: F.col(c) for c in PREDICTED}))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by the crc32 of its id."""
    return crc_remainder("doc_id", 3) == 1


def languages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language predicted from its text, learned from the documents not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
