"""Text quality with a byte convolutional network.

Learned filters slide over overlapping chunks that cover the whole document. Each filter is
max-pooled in every chunk; the document is described by the largest, smallest and mean pooled value
of each filter (a chunk that repeats itself responds to few filters, so the smallest matters), and a
hidden layer combines these into one probability of good quality.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.byte_conv import Adam, ConvBank, windows_of
from webtally.llm.text_batches import array_blocks, id_and_text, utf8_bytes, whole_column

#: Bytes per chunk, and bytes from one chunk's start to the next.
CHUNK, STRIDE = 384, 352
WIDTHS = {3: 10, 5: 14}
HIDDEN = 16
#: Labelled documents that the network learns from, each by its whole text.
TRAINING_DOCUMENTS = 5000


@dataclass
class QualityModel:
    """Filters, hidden layer and output layer."""

    bank: ConvBank
    layers: list[np.ndarray]

    def logits(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(features @ self.layers[0] + self.layers[1])
        return hidden @ self.layers[2] + self.layers[3], hidden

    def score(self, chunks: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Probability of good quality per document; `owner` numbers the chunks' documents from 0."""
        logit, _ = self.logits(_features(self.bank.pool(chunks), chunks, _starts(owner)))
        return 1 / (1 + np.exp(-logit.astype(np.float64)))


def _starts(owner: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(owner, prepend=-1))


def _features(pooled: np.ndarray, chunks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Largest, smallest and mean pooled value per filter, and how full the first chunk is."""
    counts = np.diff(starts, append=len(pooled))[:, None]
    return np.hstack([
        np.maximum.reduceat(pooled, starts), np.minimum.reduceat(pooled, starts), np.add.reduceat(pooled, starts) / counts,
        np.log1p((chunks[starts] > 0).sum(axis=1, keepdims=True)) - np.log1p(CHUNK),
    ]).astype(np.float32)


def _extreme(pooled: np.ndarray, value: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Mask of the first chunk of each document that holds the document's extreme `value`."""
    hit = pooled == value[document]
    seen = np.cumsum(hit, axis=0) - hit
    before = seen[np.flatnonzero(np.diff(document, prepend=-1))][document]
    return hit & (seen == before)


def fit_chunks(chunks: np.ndarray, owner: np.ndarray, good: np.ndarray, epochs: int = 10) -> QualityModel:
    """Train on documents cut into chunks; `good` is 1 or 0 per document. The result is repeatable."""
    rng = np.random.default_rng(11)
    bank = ConvBank.random(WIDTHS, rng)
    width = 3 * len(bank.weights) + 1
    layers = [rng.normal(0, 0.1, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    model = QualityModel(bank, [x.astype(np.float32) for x in layers])
    adam = Adam([bank.embedding, bank.weights, *model.layers], 0.004)
    first = np.append(_starts(owner), len(owner)) if len(owner) else np.zeros(1, np.int64)
    for epoch in range(epochs):
        adam.rate = 0.004 if epoch < epochs * 2 // 3 else 0.001
        order = rng.permutation(len(good))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            counts = first[rows + 1] - first[rows]
            document = np.repeat(np.arange(len(rows)), counts)
            starts = np.cumsum(counts) - counts
            batch = chunks[np.arange(counts.sum()) - starts[document] + first[rows][document]]
            pooled, places = bank.pool(batch, places=True)
            features = _features(pooled, batch, starts)
            logit, hidden = model.logits(features)
            slope = ((1 / (1 + np.exp(-logit)) - good[rows]) / len(rows)).astype(np.float32)
            inner = slope[:, None] * model.layers[2] * (1 - hidden**2)
            top, low, mean, _ = np.split(inner @ model.layers[0].T, np.arange(1, 4) * len(bank.weights), axis=1)
            n = len(bank.weights)
            back = (mean / counts[:, None])[document]
            back += top[document] * _extreme(pooled, features[:, :n], document)
            back += low[document] * _extreme(pooled, features[:, n : 2 * n], document)
            adam.step([
                *bank.gradients(batch, places, back * (pooled > 0)),
                features.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True),
            ])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on at most `TRAINING_DOCUMENTS` rows of `labels`, picked by a hash of their id.

    Their whole texts reach the Spark driver and are cut into the same chunks as for scoring. Null labels and
    labels without a document are ignored; without any label the model knows nothing and scores near 0.5.
    """
    picked = (
        labels.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").cast("int").alias("good"))
        .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )
    # The picked rows are few by construction.
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(picked), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("good", "ascending"), ("text", "ascending")])
    chunks, owner = windows_of(*utf8_bytes(whole_column(rows, "text")), CHUNK, STRIDE)
    return fit_chunks(chunks, owner, (rows.column("good").to_numpy() > 0).astype(np.float32))


def quality_of(model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that each text is of good quality; null counts as empty and is scored too."""

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([
            model.score(*windows_of(*utf8_bytes(part), CHUNK, STRIDE)) for part in array_blocks(texts)
        ]))

    return predict(text)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id and score (0 to 1, higher for better quality).

    Repeated rows each get a row; other columns of `docs` are ignored.
    """
    return id_and_text(docs, id_col, text_col).select("doc_id", quality_of(model, F.col("text")).alias("score"))
