"""Bin completion: packing items of whole-number sizes into as few bins as possible.

Sizes are bounded by a bin's capacity, so an instance of any size is a table of counts per size, and a
filling found once is used as often as the counts allow. The search always fills the bin of the
largest item left. It tries the fillings that no other one dominates, those with least waste first, and
gives up a branch once its waste rules out fewer bins than the best packing known.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Filling:
    """Sizes that share a bin (largest first) and the number of bins filled this way."""

    sizes: tuple[int, ...]
    bins: int


def _fits(counts: np.ndarray) -> np.ndarray:
    """For every room, the largest size that is left and fits in it (0 for none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _best_fit(room: int, counts: np.ndarray) -> tuple[int, ...]:
    """Fill `room` with the largest size that fits, again and again."""
    used, left = [], counts.copy()
    while size := int(_fits(left[: room + 1])[room]):
        used.append(size)
        left[size] -= 1
        room -= size
    return tuple(used)


def dominates(one: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the sizes of `other` fit into those of `one`, several into one where they can.

    Any packing that uses `other` then has an equally good one that uses `one`. Sizes that both hold stand for
    each other; the rest are placed by best fit, so a yes is always right, and a no is for up to two sizes.
    """
    rooms, sizes = Counter(one), Counter(other)
    rooms, sizes = rooms - sizes, sizes - rooms
    for size in sorted(sizes.elements(), reverse=True):
        room = min((room for room in rooms if room >= size), default=None)
        if room is None:
            return False
        rooms[room] -= 1
        rooms[room - size] += 1
        rooms = +rooms
    return True


def completions(room: int, counts: np.ndarray, keep: int = 3, steps: int = 30) -> list[tuple[int, ...]]:
    """Up to `keep` undominated ways to fill `room`, least waste first.

    A size that fills the room alone dominates every other way. Otherwise the ways are a largest size
    and the fullest use of what remains, searched through `steps` partial fillings; the best-fit way is
    always among the candidates.
    """
    if room and counts[room]:
        return [(room,)]
    found = {_best_fit(room, counts)}

    def search(room: int, largest: int, left: np.ndarray, used: tuple[int, ...]) -> bool:
        """Add the best pairs that complete `used`; whether the room was filled exactly."""
        nonlocal steps
        steps -= 1
        fits = _fits(left)
        first = np.flatnonzero(left[: min(room, largest) + 1])[::-1]
        if not len(first):
            return False
        second = fits[np.minimum(room - first, first)]
        twice = (second == first) & (left[first] < 2)
        second[twice] = fits[np.maximum(first[twice] - 1, 0)]
        waste = room - first - second
        for i in np.argsort(waste, kind="stable")[:keep]:
            found.add((*used, int(first[i]), *([int(second[i])] if second[i] else [])))
        if not waste.min():
            return True
        smallest = int(np.flatnonzero(left)[0])
        for size in first[room - first >= 2 * smallest]:
            if steps <= 0:
                break
            left[size] -= 1
            exact = search(room - int(size), int(size), left, (*used, int(size)))
            left[size] += 1
            if exact:
                return True
        return False

    if counts[: room + 1].any():
        search(room, room, counts.copy(), ())
    ways: list[tuple[int, ...]] = []
    for way in sorted(found, key=lambda way: (room - sum(way), [-size for size in way])):
        if len(ways) < keep and not any(dominates(better, way) for better in ways):
            ways.append(way)
    return ways


def pack_counts(counts: np.ndarray, capacity: int, tries: int = 1500) -> list[Filling]:
    """Fillings that use every item once; `counts[s]` is the number of items of size s (1 to `capacity`).

    The first descent takes the best completion everywhere. If it needs more bins than the sum of sizes
    does, the search goes back and tries other completions for up to `tries` further steps.
    """
    counts = np.asarray(counts, np.int64).copy()
    total = int(counts @ np.arange(len(counts)))
    least = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    best: list[Filling] | None = None
    fewest = None
    # Each open branch: counts left, bins used, waste so far, and the fillings that led to it.
    stack = [(counts, 0, 0, None)]
    while stack and (best is None or (tries > 0 and fewest > least)):
        left, bins, waste, path = stack.pop()
        if best is not None and waste > (fewest - 1) * capacity - total:
            continue
        items = np.flatnonzero(left)
        if not len(items):
            if best is None or bins < fewest:
                best, fewest = [], bins
                while path:
                    best.append(path[0])
                    path = path[1]
            continue
        tries -= best is not None
        largest = int(items[-1])
        left[largest] -= 1
        ways = completions(capacity - largest, left)
        left[largest] += 1
        for way in reversed(ways):
            sizes, each = np.unique((largest, *way), return_counts=True)
            times = int((left[sizes] // each).min())
            rest = left.copy()
            rest[sizes] -= times * each
            spare = capacity - largest - sum(way)
            stack.append((rest, bins + times, waste + times * spare, (Filling((largest, *way), times), path)))
    return best[::-1]
