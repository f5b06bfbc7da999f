"""Toxicity scores for texts, read after disguised words are restored.

The classifier knows beginnings of words and whole words that labelled toxic texts hold far more often
than others. A text's score follows from the strongest of these signs in it and from their number.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.deobfuscation import Restorer, count_sequences, language_model
from webtally.llm.shingles import Words
from webtally.llm.text_batches import array_blocks, id_and_text, text_blocks, utf8_bytes

#: Labelled texts that the classifier learns from, at most.
TRAINING_TEXTS = 20_000
#: Bytes of the word beginnings that count as signs; None is the whole word.
BEGINNINGS = (4, 5, 6, 8, None)
_BUCKETS = 1 << 21
#: Toxic texts that must hold a sign before it counts.
LEAST_TEXTS = 5


@dataclass
class ToxicityModel:
    """Character model for restoring words, weight of each hashed sign, and how signs make a score."""

    characters: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    balance: np.ndarray  # of a constant, the strongest sign and the number of signs


def restored(texts: pa.Array, restorer: Restorer) -> pa.Array:
    """Lower-case texts with disguised words restored; null counts as empty."""
    return pa.array([restorer.restore((text or "").lower()) for text in texts.to_pylist()], pa.string())


def _signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text row and hashed sign for every beginning of every word."""
    words = Words(*utf8_bytes(texts))
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    size = words.ends - words.starts
    rows, signs = [], []
    for kind, length in enumerate(BEGINNINGS):
        own = size >= (length or 3)
        rows.append(row[own])
        signs.append((words.hashes(length)[own] + np.uint64(kind)) % np.uint64(_BUCKETS))
    return np.concatenate(rows), np.concatenate(signs).astype(np.int64)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Count characters over all of `docs`, and signs over at most `TRAINING_TEXTS` texts with a label.

    Labelled texts are picked by a hash of their id; null labels and labels without a text are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    characters = language_model(count_sequences(texts))
    picked = (
        labels.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").cast("int").alias("toxic"))
        .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    )

    def count(batches):
        restorer, total, sizes = Restorer(characters), np.zeros((2, _BUCKETS), np.int32), np.zeros(2, np.int64)
        for batch in text_blocks(batches, "text"):
            toxic = (batch.column("toxic").to_numpy() > 0).astype(np.int64)
            row, sign = _signs(restored(batch.column("text"), restorer))
            once = np.unique(row * _BUCKETS + sign)
            np.add.at(total, (toxic[once // _BUCKETS], once % _BUCKETS), 1)
            sizes += np.bincount(toxic, minlength=2)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays(  # sign -1 holds the number of texts
            [pa.array(np.append(seen, -1)), *(pa.array(np.append(total[k, seen], sizes[k]).astype(np.int64)) for k in (0, 1))],
            names=["sign", "clean", "toxic"],
        )

    # The picked rows are few by construction, and so are the counted signs.
    labelled = texts.join(F.broadcast(picked), "doc_id")
    counts = (
        labelled.mapInArrow(count, "sign bigint, clean bigint, toxic bigint")
        .groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("sign") < 0) | (F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") > F.col("clean"))).toArrow().sort_by("sign")
    )
    sign, clean, toxic = (counts.column(name).to_numpy() for name in ("sign", "clean", "toxic"))
    if not len(sign) or sign[0] >= 0:
        return ToxicityModel(characters, np.zeros(0, np.int64), np.zeros(0), np.array([-3.0, 0, 0]))
    weights = np.log((toxic[1:] + 0.5) / (toxic[0] + 1)) - np.log((clean[1:] + 0.5) / (clean[0] + 1)) - 2 / np.sqrt(toxic[1:])
    model = ToxicityModel(characters, sign[1:], weights, np.zeros(3))

    def weigh(batches):
        evidence = _Evidence(model)
        for batch in text_blocks(batches, "text"):
            found = evidence(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 1]), pa.array(found[:, 2]), batch.column("toxic")], names=["strongest", "number", "toxic"]
            )

    rows = labelled.mapInArrow(weigh, "strongest double, number double, toxic int").toArrow()
    seen = np.column_stack([np.ones(rows.num_rows), rows.column("strongest").to_numpy(), rows.column("number").to_numpy()])
    model.balance = _logistic(seen, rows.column("toxic").to_numpy() > 0)
    return model


class _Evidence:
    """A constant, the strongest sign and the logarithm of the number of signs, for each text."""

    def __init__(self, model: ToxicityModel):
        self.restorer, self.weights = Restorer(model.characters), np.zeros(_BUCKETS)
        self.weights[model.signs] = np.maximum(model.weights, 0)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        row, sign = _signs(restored(texts, self.restorer))
        weight, strongest = self.weights[sign], np.zeros(len(texts))
        np.maximum.at(strongest, row, weight)
        number = np.bincount(row[weight > 0], minlength=len(texts))
        return np.column_stack([np.ones(len(texts)), strongest, np.log1p(number)])


def _logistic(seen: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull towards 0, by Newton steps."""
    balance = np.zeros(seen.shape[1])
    pull = np.diag([1e-3, *[1.0] * (seen.shape[1] - 1)])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(seen @ balance, -30, 30)))
        slope = seen.T @ (chance - truth) + pull @ balance
        curve = (seen * (chance * (1 - chance))[:, None]).T @ seen + pull
        balance = balance - np.linalg.solve(curve, slope)
    return balance


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that each text is toxic; a null or empty text has no signs and a low score."""

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        evidence = _Evidence(model)
        found = [1 / (1 + np.exp(-(evidence(part) @ model.balance))) for part in array_blocks(texts)]
        return pa.array(np.concatenate(found))

    return predict(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id and score. Repeated rows each get a row; other columns are ignored."""
    return id_and_text(docs, id_col, text_col).select("doc_id", toxicity_of(model, F.col("text")).alias("score"))
