"""A small byte-level convolutional layer in numpy, with filters of several widths.

Each byte value has a learned embedding. A filter's response at a place is a weighted sum over the
embeddings of the next few bytes, and responses are max-pooled over a window. Training needs only
the bytes under each maximum, which keeps the backward pass small.
"""

from dataclasses import dataclass

import numpy as np

#: Values per byte embedding: 16 bytes, fetched from the table as one 128-bit item.
EMBEDDING = 4
#: Windows convolved at a time, so that the work arrays stay in a core's cache.
_BLOCK = 16


@dataclass
class ConvBank:
    """Filters over embedded bytes; a filter narrower than the widest has zero weights beyond its width."""

    embedding: np.ndarray  # (256, EMBEDDING)
    weights: np.ndarray  # (filters, widest * EMBEDDING)
    mask: np.ndarray  # 1 where a filter's width allows a weight

    @classmethod
    def random(cls, widths: dict[int, int], rng: np.random.Generator) -> "ConvBank":
        """New filters; `widths` maps a width in bytes to the number of filters of that width."""
        widest = max(widths)
        each = np.repeat(list(widths), list(widths.values()))
        mask = (np.arange(widest * EMBEDDING) < each[:, None] * EMBEDDING).astype(np.float32)
        weights = rng.normal(0, 0.4, mask.shape).astype(np.float32) * mask
        return cls(rng.normal(0, 0.7, (256, EMBEDDING)).astype(np.float32), weights, mask)

    @property
    def width(self) -> int:
        return self.weights.shape[1] // EMBEDDING

    def pool(self, windows: np.ndarray, places: bool = False):
        """Rectified maximum of each filter over each window of bytes (rows of `windows`).

        With `places`, also the offset in the window at which each maximum lies.
        """
        n, length = windows.shape
        filters, width = len(self.weights), self.width
        pooled = np.empty((n, filters), np.float32)
        at = np.empty((n, filters), np.int32) if places else None
        table = np.ascontiguousarray(self.embedding).view(np.complex128).ravel()
        for start in range(0, n, _BLOCK):
            block = windows[start : start + _BLOCK]
            k, size = len(block), block.size
            embedded = np.zeros((EMBEDDING, size + width), np.float32)
            embedded[:, :size] = np.take(table, block.ravel()).view(np.float32).reshape(size, EMBEDDING).T
            shifted = np.empty((width, EMBEDDING, size), np.float32)
            for j in range(width):
                shifted[j] = embedded[:, j : j + size]
            response = self.weights @ shifted.reshape(width * EMBEDDING, size)
            response = response.reshape(filters, k, length)[:, :, : length - width + 1]
            pooled[start : start + k] = response.max(axis=2).T
            if places:
                at[start : start + k] = response.argmax(axis=2).T
        np.maximum(pooled, 0, out=pooled)
        return (pooled, at) if places else pooled

    def gradients(self, windows: np.ndarray, at: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of embedding and weights, given the loss's slope at each pooled value."""
        under = windows[np.arange(len(windows))[:, None, None], at[:, :, None] + np.arange(self.width)]
        flat = self.embedding[under].reshape(*at.shape, -1)  # (windows, filters, width * EMBEDDING)
        weights = np.einsum("nf,nfk->fk", slope, flat) * self.mask
        back = (slope[:, :, None] * self.weights).reshape(-1, EMBEDDING)
        embedding = np.stack([np.bincount(under.ravel(), back[:, e], 256) for e in range(EMBEDDING)], axis=1)
        return [embedding.astype(np.float32), weights]


class Adam:
    """Adam steps over a fixed list of arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.steps = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for array, g, m, s in zip(self.arrays, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            array -= scale * m / (np.sqrt(s) + 1e-7)


def windows_of(data: np.ndarray, offsets: np.ndarray, length: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows covering every byte of every text, and the row number of each window's text.

    Windows start every `stride` bytes; the last one is moved back to end with the text. A text
    shorter than a window is filled up with zero bytes, so every text, even an empty one, has a window.
    """
    sizes = np.diff(offsets)
    counts = 1 + np.maximum(0, -(-(sizes - length) // stride))
    owner = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(order * stride, np.maximum(sizes - length, 0)[owner])
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, length)[offsets[:-1][owner] + start]
    short = np.flatnonzero(sizes[owner] < length)
    windows[short] *= np.arange(length) < sizes[owner[short]][:, None]
    return windows, owner
