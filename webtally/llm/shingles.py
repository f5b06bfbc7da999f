"""Word shingles of whole texts as hashed sets, computed over blocks of text in numpy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from webtally.llm.text_batches import utf8_bytes

#: Words per shingle.
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_HASH_BITS = np.uint64(44)
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = values + _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Words:
    """Places and hashes of the words in a block of texts.

    A word is a run of letters and digits; every byte outside ASCII counts as a letter.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = np.append(_WORD_BYTE[data], False)
        before = np.insert(inside[:-1], 0, False)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside & (~before | edge))
        self.ends = np.flatnonzero(before & (~inside | edge))
        #: Number of words before each text (n + 1 values).
        self.first = np.searchsorted(self.starts, offsets)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_ODD, len(data)), out=self._sums[1:])
        # Dividing by the power at a word's start makes its hash independent of its place.
        self._scale = _powers(_INVERSE, len(data) + 1)[self.starts]

    def hashes(self, length: int | None = None) -> np.ndarray:
        """64-bit hash of every word, or of its first `length` bytes (of the whole, if it is shorter)."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._scale)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ignoring case: text row, 44-bit hash and number of occurrences.

    A text of fewer than `size` words has one shingle of all its words; one without words has none.
    """
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    found = Words(data, offsets)
    hashes, first = found.hashes(), found.first
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(texts)), shingles)
    at = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[row]
    end, hashes = first[row + 1], np.append(hashes, np.uint64(0))
    total = np.zeros(len(row), np.uint64)
    for j in range(size):
        word = np.where(at + j < end, hashes[np.minimum(at + j, len(hashes) - 1)], np.uint64(0))
        total = mix(total ^ word)
    keys = np.sort((row.astype(np.uint64) << _HASH_BITS) | (total >> (np.uint64(64) - _HASH_BITS)))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    kept = keys[new]
    return (kept >> _HASH_BITS).astype(np.int64), kept & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), np.diff(new, append=len(keys))
