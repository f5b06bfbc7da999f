"""Language identification with a byte convolutional network.

Filters of several widths slide over fixed-length windows of UTF-8 bytes, their responses are
max-pooled, and a softmax gives each window's language. A text's language is the one with the
highest probability averaged over all its windows. The network is trained on texts of known language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.byte_conv import Adam, ConvBank, windows_of
from webtally.llm.text_batches import array_blocks, id_and_text, utf8_bytes, whole_column

#: Bytes per window.
WINDOW = 256
WIDTHS = {2: 8, 3: 8, 5: 8}
#: Labelled texts per language that the network learns from, each as a whole.
TEXTS_PER_LANGUAGE = 1000
#: Parts that a language's texts are dealt to when these are picked.
PICKING_PARTS = 64
#: Given where a text is null or has no letters.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Filters and softmax layer, with the language of each output."""

    languages: list[str]
    bank: ConvBank
    dense: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.bank.pool(windows) @ self.dense + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_windows(windows: np.ndarray, labels: np.ndarray, weights: np.ndarray, languages: list[str], epochs: int = 6) -> LanguageModel:
    """Train on labelled and weighted windows (`labels` are positions in `languages`); the result is repeatable.

    Half of the windows are cut short at random, so that short texts are recognised as well.
    """
    rng = np.random.default_rng(7)
    kept = np.where(rng.random(len(windows)) < 0.5, rng.integers(8, WINDOW, len(windows)), WINDOW)
    windows = windows * (np.arange(WINDOW) < kept[:, None])
    bank = ConvBank.random(WIDTHS, rng)
    dense = rng.normal(0, 0.1, (len(bank.weights), len(languages))).astype(np.float32)
    model = LanguageModel(languages, bank, dense, np.zeros(len(languages), np.float32))
    adam = Adam([bank.embedding, bank.weights, model.dense, model.bias], 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 128):
            rows = order[start : start + 128]
            pooled, at = bank.pool(windows[rows], places=True)
            slope = _softmax(pooled @ model.dense + model.bias)
            slope[np.arange(len(rows)), labels[rows]] -= 1
            slope *= weights[rows, None] / len(rows)
            back = (slope @ model.dense.T) * (pooled > 0)
            adam.step([*bank.gradients(windows[rows], at, back), pooled.T @ slope, slope.sum(axis=0)])
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on at most `TEXTS_PER_LANGUAGE` texts of each language in `docs`.

    Texts are picked by a hash of their id and reach the Spark driver whole. Every window of a text is
    learned from; together they weigh as much as those of any other text. Rows with a null or letterless
    text or a null language are ignored.
    """
    picked = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{lang_col}`").alias("lang"), F.xxhash64(F.col(f"`{id_col}`")).alias("h")
    ).where("lang IS NOT NULL AND doc_id IS NOT NULL")
    # First within each part of a language, so that no task sees all texts of a common one.
    for group in (["lang", F.pmod("h", F.lit(PICKING_PARTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.shiftright("h", 8), "doc_id"))
        picked = picked.withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE).drop("rank")
    texts = id_and_text(docs, id_col, text_col).where("text RLIKE '\\\\p{L}'")
    # The picked ids are few by construction: a fixed number for each language.
    rows = texts.join(F.broadcast(picked.select("doc_id", "lang")), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")])
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names)) or [UNDETERMINED]
    windows, owner = windows_of(*utf8_bytes(whole_column(rows, "text")), WINDOW, WINDOW - 4)
    labels = np.array([languages.index(x) for x in names], np.int64)[owner]
    weights = (len(owner) / max(len(names), 1) / np.bincount(owner)[owner]).astype(np.float32)
    return fit_windows(windows, labels, weights, languages)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of `lang_pred` and `score` (that language's mean probability) for each text.

    Every byte of a text lies in some window. A text that is null or has no letters gets `und`
    with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, found = np.array(model.languages, dtype=object), []
        for part in array_blocks(texts):
            windows, owner = windows_of(*utf8_bytes(part), WINDOW, WINDOW - model.bank.width + 1)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            share = np.add.reduceat(model.probabilities(windows), starts, axis=0)
            share /= np.diff(starts, append=len(owner))[:, None]
            lettered = np.array([any(map(str.isalpha, t or "")) for t in part.to_pylist()])
            found.append(pa.StructArray.from_arrays(
                [pa.array(np.where(lettered, names[share.argmax(axis=1)], UNDETERMINED), pa.string()),
                 pa.array(np.where(lettered, np.minimum(share.max(axis=1), 1), 0).astype(np.float64))],
                names=["lang_pred", "score"],
            ))
        return pa.concat_arrays(found)

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id and the fields of `language_of`.

    Repeated rows each get a row; other columns of `docs` are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    return texts.select("doc_id", language_of(model, F.col("text")).alias("found")).select("doc_id", "found.*")
