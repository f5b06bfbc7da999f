"""Restoring words that were disguised by digits and symbols, spacing or repeated letters.

A disguised word is taken as the output of a noisy channel: every character may stand for several
letters, a run of one letter for one or two, a separator for nothing or the end of a word. A Viterbi
search through this lattice finds the letters that a character language model, counted over the whole corpus, likes best.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.text_batches import text_blocks, utf8_bytes

#: Letters that a digit or symbol can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
#: Log probability that a word ends right before a lookalike; "!" is common there.
ATTACHED = float(np.log(0.02))
_ATTACHED = frozenset(LOOKALIKES) - {"!"}
_SIGNS = re.escape("".join(LOOKALIKES))
_IN_WORD = frozenset("abcdefghijklmnopqrstuvwxyz" + "".join(LOOKALIKES))
#: What may stand between the letters of a word, in any number and mix.
_GAP = re.compile(r"[\s.,;:*_~/\\-]+")
_SINGLE = rf"[a-z{_SIGNS}](?![^\W_])"
#: A lookalike next to a letter, a letter three times over, or three or more single characters with gaps between them.
_TRACE = re.compile(rf"[{_SIGNS}](?=[a-z])|(?<=[a-z])[{_SIGNS}]|([a-z])\1\1|(?P<spaced>(?<![^\W_]){_SINGLE}(?:{_GAP.pattern}+{_SINGLE}){{2,}}+)")

#: Symbols of the language model: 0 for what is no letter, 1 to 26 for a to z, 27 for any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[0xC3:] = 27


def count_sequences(texts: DataFrame) -> DataFrame:
    """Occurrences `n` of each `sequence` of four symbols (a number in base `SYMBOLS`) in all of `text`."""

    def count(batches):
        total = np.zeros(SYMBOLS**4, np.int64)
        for batch in text_blocks(batches, "text"):
            data, _ = utf8_bytes(batch.column("text"))
            symbols = _SYMBOL[data[(data < 0x80) | (data >= 0xC0)]]
            symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))] if len(symbols) else symbols
            pairs = symbols[:-1] * SYMBOLS + symbols[1:]
            total += np.bincount(pairs[:-2] * SYMBOLS**2 + pairs[2:], minlength=SYMBOLS**4)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["sequence", "n"])

    return texts.select("text").mapInArrow(count, "sequence bigint, n bigint").groupBy("sequence").agg(F.sum("n").alias("n"))


def language_model(sequences: DataFrame) -> np.ndarray:
    """Log probability of a symbol after three others; rare contexts lean on those of two and of one symbol."""
    counts, found = np.zeros(SYMBOLS**4), sequences.toArrow()  # at most SYMBOLS ** 4 rows
    counts[found.column("sequence").to_numpy()] = found.column("n").to_numpy()
    counts = counts.reshape((SYMBOLS,) * 4)
    chance = counts.sum(axis=(0, 1)) + 0.5
    chance /= chance.sum(axis=1, keepdims=True)
    for seen in (counts.sum(axis=0), counts):
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance)


class Restorer:
    """Finds disguised words in lower-case text and puts the likeliest letters in their place."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.decode = lru_cache(100_000)(self._decode)

    def restore(self, text: str) -> str:
        """The text with its disguised words restored."""
        out, done, at = [], 0, 0
        while found := _TRACE.search(text, at):
            start, end = found.span()
            spaced = found["spaced"] is not None
            if not spaced:
                while start > done and text[start - 1] in _IN_WORD:
                    start -= 1
                while end < len(text) and text[end] in _IN_WORD:
                    end += 1
            word = text[start:end]
            # Long runs hardly occur twice, so only short ones are remembered.
            decode = self.decode if len(word) <= 60 else self._decode
            out += [text[done:start], decode(word, spaced)]
            done = at = end
        return "".join([*out, text[done:]]) if out else text

    def _decode(self, word: str, spaced: bool) -> str:
        """Best path through the lattice of a word, or of single characters with gaps between them."""
        letters = _GAP.sub("", word) if spaced else word
        if len(set(letters)) == 1:
            return word  # no word has but one letter
        # Signs after the last letter may also be what they seem: "window!", "window2".
        tail = len(letters.rstrip("".join(LOOKALIKES))) or len(letters)
        states, steps = {(0, 0, 0): 0.0}, []  # states are the last three symbols
        for run in re.finditer(r"(.)\1*", letters):
            pieces = self._readings(run[1], len(run[0]), spaced)
            if run.start() >= tail:
                pieces.append(run[0])
            if spaced and steps:
                pieces += [f" {piece}" for piece in pieces]
            following: dict = {}
            origin: dict = {}
            for state, score in states.items():
                for piece in pieces:
                    (w, x, y), total = state, score
                    for character in piece:
                        symbol = ord(character) - 96 if "a" <= character <= "z" else 0
                        if symbol or y:
                            total += self.model[w][x][y][symbol] + (ATTACHED if character in _ATTACHED else 0)
                            w, x, y = x, y, symbol
                    if (w, x, y) not in following or total > following[w, x, y]:
                        following[w, x, y], origin[w, x, y] = total, (state, piece)
            states = following
            steps.append(origin)
        state = max(states, key=lambda s: (states[s] + (self.model[s[0]][s[1]][s[2]][0] if s[2] else 0), s))
        path = []
        for origin in reversed(steps):
            state, piece = origin[state]
            path.append(piece)
        return "".join(reversed(path))

    @staticmethod
    def _readings(sign: str, size: int, spaced: bool) -> list[str]:
        """What a run of one character can stand for; between separated characters a word may end."""
        lengths = (1, 2) if size > 2 else (size,)
        pieces = [letter * n for letter in LOOKALIKES.get(sign, sign) for n in lengths]
        if spaced and size > 1:
            halves = (1, 2) if size > 2 else (1,)
            pieces += [f"{letter * i} {letter * j}" for letter in LOOKALIKES.get(sign, sign) for i in halves for j in halves]
        return pieces
