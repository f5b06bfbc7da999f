"""A neighbour graph over one shard of vectors, built by NN-descent and searched greedily."""

import numpy as np

#: Length of the lists in the graph, and members that each member of a list is told of in a round.
NEIGHBOURS, TOLD = 32, 12
#: Lists compared at once, and offers gathered before they enter the lists.
LISTS, OFFERS = 1024, 4_000_000


def _enter(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, lists: np.ndarray, near: np.ndarray) -> int:
    """Let offers of new members into the owners' lists, best first; returns how many entered."""
    fresh = ~(lists[owner] == ids[:, None]).any(axis=1)
    owner, ids, scores = owner[fresh], ids[fresh], scores[fresh]
    _, once = np.unique(owner.astype(np.int64) * len(lists) + ids, return_index=True)
    once = once[np.lexsort((-scores[once], owner[once]))]
    owner, ids, scores = owner[once], ids[once], scores[once]
    rows, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
    rank, k = np.arange(len(owner)) - np.repeat(starts, sizes), lists.shape[1]
    at = np.repeat(np.arange(len(rows)), sizes)[rank < k], rank[rank < k]
    offered, worth = np.zeros((len(rows), k), lists.dtype), np.full((len(rows), k), -np.inf, np.float32)
    offered[at], worth[at] = ids[rank < k], scores[rank < k]
    all_ids, all_scores = np.hstack([lists[rows], offered]), np.hstack([near[rows], worth])
    best = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
    lists[rows], near[rows] = np.take_along_axis(all_ids, best, axis=1), np.take_along_axis(all_scores, best, axis=1)
    return int((best >= k).sum())


def _offers(matrix: np.ndarray, members: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the members of each list learn from each other: member, id told and score.

    Each is told of its nearest others, but only of those nearer than the last entry of its own list.
    """
    vectors = matrix[members]
    scores = vectors @ vectors.transpose(0, 2, 1)
    itself = np.arange(members.shape[1])
    scores[:, itself, itself] = -np.inf
    scores[scores <= worst[members][:, :, None]] = -np.inf
    best = np.argpartition(-scores, min(TOLD, len(itself)) - 1, axis=2)[:, :, :TOLD]
    scores = np.take_along_axis(scores, best, axis=2)
    told = scores > -np.inf
    ids = np.take_along_axis(np.broadcast_to(members[:, None], (*members.shape, len(itself))), best, axis=2)
    return np.broadcast_to(members[:, :, None], scores.shape)[told], ids[told], scores[told]


def build_graph(matrix: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """Rows of the nearest others by inner product for every row; rounds go on until under 1 % of the entries change."""
    n = len(matrix)
    k = min(k, n - 1)
    if k < 1:
        return np.zeros((n, 0), np.int32)
    steps = 1 + np.random.default_rng(n).choice(n - 1, k, replace=False)
    lists = ((np.arange(n)[:, None] + steps) % n).astype(np.int32)
    near = np.vstack([(matrix[lists[i : i + LISTS]] @ matrix[i : i + LISTS, :, None])[:, :, 0] for i in range(0, n, LISTS)])
    order = np.argsort(-near, axis=1)
    lists, near = np.take_along_axis(lists, order, axis=1), np.take_along_axis(near, order, axis=1)
    while True:
        members, changed, waiting = np.hstack([lists, np.arange(n, dtype=np.int32)[:, None]]), 0, []
        for i in range(0, n, LISTS):
            waiting.append(_offers(matrix, members[i : i + LISTS], near[:, -1]))
            if i + LISTS >= n or sum(len(owner) for owner, _, _ in waiting) > OFFERS:
                changed += _enter(*map(np.concatenate, zip(*waiting, strict=True)), lists, near)
                waiting = []
        if changed < 0.01 * lists.size:
            return lists


def search_graph(matrix: np.ndarray, lists: np.ndarray, queries: np.ndarray, beam: int, moves: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` best rows found for each query and their scores, best first.

    Each query starts from the same few rows and moves on to the neighbours of its best rows, `moves` at a
    time, until it has moved on from all rows that it holds.
    """
    n, each = len(matrix), np.arange(len(queries))[:, None]
    beam = min(beam, n)
    starts = np.random.default_rng(n).choice(n, beam, replace=False)
    held, scores = np.tile(starts.astype(np.int32), (len(queries), 1)), queries @ matrix[starts].T
    left, seen = np.ones(held.shape, bool), np.zeros((len(queries), n), bool)
    seen[:, starts] = True
    while left.any():
        best = np.argpartition(np.where(left, -scores, np.inf), min(moves, beam) - 1, axis=1)[:, :moves]
        moving = np.take_along_axis(left, best, axis=1)
        np.put_along_axis(left, best, False, axis=1)
        # A row without a move gives one that the query has seen.
        reached = np.where(moving[:, :, None], lists[np.take_along_axis(held, best, axis=1)], held[:, :1, None])
        reached = np.sort(reached.reshape(len(queries), -1), axis=1)
        new = ~seen[each, reached]
        new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        query, node = np.nonzero(new)[0], reached[new]
        seen[query, node] = True
        found = np.full(reached.shape, -np.inf, np.float32)
        found[new] = np.einsum("ij,ij->i", matrix[node], queries[query])
        held, scores, left = np.hstack([held, reached]), np.hstack([scores, found]), np.hstack([left, new])
        best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        held, scores, left = (np.take_along_axis(column, best, axis=1) for column in (held, scores, left))
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(held, order, axis=1), np.take_along_axis(scores, order, axis=1)
