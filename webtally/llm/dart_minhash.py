"""DartMinHash: minwise signatures of weighted sets from hashed darts.

Darts are thrown at the plane of every element's weight (one axis) and a rank (the other), one per
unit of area on average, at places that depend on the element alone. An element of weight w owns the
darts below w. Each dart belongs to one of the signature's coordinates, and the dart of lowest rank
wins its coordinate. Two sets agree in a coordinate with a probability equal to their weighted Jaccard
similarity. The plane is searched in bands of doubling rank until every coordinate has a dart, so the
work depends on the signature's length plus the set's size, not on their product.
"""

import math

import numpy as np

from webtally.llm.shingles import mix

_NONE = np.uint64(2**64 - 1)


def _poisson_steps(area: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... darts in a region, until the rest is negligible."""
    steps, chance, total = [], math.exp(-area), 0.0
    for n in range(int(area + 12 * math.sqrt(area) + 12)):
        total += chance
        steps.append(total)
        chance *= area / (n + 1)
    return np.array(steps)


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, length: int) -> np.ndarray:
    """Signature (`rows` x `length`, 64-bit) of each weighted set; all zero for an empty set.

    `row`, `element` and `weight` (positive numbers) list the sets' members; an element occurs once in a set.
    """
    out = np.full((rows, length), _NONE)
    cells = np.ceil(weight).astype(np.int64)
    member = np.repeat(np.arange(len(row)), cells)
    level = np.arange(len(member)) - np.repeat(np.cumsum(cells) - cells, cells)
    owner, share = row[member], weight[member] - level  # how far into its unit of weight each cell reaches
    seed = mix(element[member].astype(np.uint64) ^ mix(level.astype(np.uint64)))
    band = 0
    while len(owner):
        area = 2.0 ** max(0, band - 1)  # bands of rank: [0, 1), [1, 2), [2, 4), [4, 8), ...
        region = mix(seed + np.uint64(band))
        darts = np.searchsorted(_poisson_steps(area), (region >> np.uint64(11)) * 2.0**-53, "right")
        cell = np.repeat(np.arange(len(owner)), darts)
        number = (np.arange(len(cell)) - np.repeat(np.cumsum(darts) - darts, darts)).astype(np.uint64)
        rank = mix(region[cell] + (number << np.uint64(32)))
        place = mix(rank)
        coordinate = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(length)) >> np.uint64(32)
        spot = owner[cell] * length + coordinate.astype(np.int64)
        hit = ((place >> np.uint64(32)) * 2.0**-32 < share[cell]) & (out.ravel()[spot] == _NONE)
        earliest = np.full(out.size, _NONE)
        np.minimum.at(earliest, spot[hit], rank[hit])
        np.minimum(out, earliest.reshape(out.shape), out=out)
        unfinished = (out == _NONE).any(axis=1)[owner]
        owner, share, seed = owner[unfinished], share[unfinished], seed[unfinished]
        band += 1
    out[out == _NONE] = 0
    return out


def bands(signature: np.ndarray, count: int) -> np.ndarray:
    """Hash of each of `count` equal runs of coordinates (rows x count, signed 64-bit)."""
    parts = signature.reshape(len(signature), count, -1)
    total = np.broadcast_to(np.arange(count, dtype=np.uint64), parts.shape[:2])
    for j in range(parts.shape[2]):
        total = mix(total ^ parts[:, :, j])
    return total.view(np.int64)
