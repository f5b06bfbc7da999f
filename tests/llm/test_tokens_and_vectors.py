"""BPE, section counts and packing against the public tokenizer libraries; neighbours against brute force."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from webtally.llm import bpe, neighbours, packing, token_sections, vocabulary
from webtally.llm.bin_completion import completions, dominates, pack_counts

TEXTS = [None, "", " ", "don't stop\n\n  now", "naïve café 世界 😀", "a" * 5000, "the cat sat " * 3000, "<|endoftext|>", "x\ty", "same", "same"]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(vocabulary.default_rank_file())


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS length")


def test_bpe_round_trip(ranks, expected, docs):
    rows = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert bytes(row.decoded).decode() == (TEXTS[row.doc_id] or "")
    assert len(rows) == len(TEXTS)


def test_perfect_hash_finds_all_tokens_and_no_others(ranks):
    lookup = bpe.PerfectHash(ranks)
    assert all(lookup.get(token) == rank for token, rank in ranks.items())
    assert lookup.get(b"no such token at all") is None and lookup.size == len(ranks)


@pytest.mark.parametrize("rule", token_sections.RULES)
def test_section_counts_add_up(ranks, expected, docs, rule):
    rows = token_sections.count_section_tokens(docs, ranks, rule).collect()
    for doc_id, ids in enumerate(expected):
        own = [r for r in rows if r.doc_id == doc_id]
        assert sum(r.n_tokens for r in own) == pytest.approx(len(ids))
        assert sum(r.n_bytes for r in own) == len((TEXTS[doc_id] or "").encode())


def test_tokens_across_a_boundary():
    ends, sections = np.array([2, 6, 8]), np.array([0, 3, 8])
    assert token_sections.allocate(ends, sections, "first").tolist() == [2, 1, 0]
    assert token_sections.allocate(ends, sections, "most").tolist() == [1, 2, 0]
    assert token_sections.allocate(ends, sections, "share").tolist() == [1.25, 1.75, 0]


def test_tokens_go_to_the_sections_of_their_bytes():
    rng = np.random.default_rng(6)
    for _ in range(200):
        ends = np.cumsum(rng.integers(1, 6, rng.integers(1, 12)))
        sections = np.unique(np.append(0, rng.integers(0, ends[-1] + 1, 4)))
        want = {rule: [0.0] * len(sections) for rule in token_sections.RULES}
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            held = [max(s for s in range(len(sections)) if sections[s] <= byte) for byte in range(start, end)]
            want["first"][held[0]] += 1
            want["most"][max(sorted(set(held)), key=held.count)] += 1
            for section in held:
                want["share"][section] += 1 / len(held)
        for rule in token_sections.RULES:
            assert token_sections.allocate(ends, sections, rule).tolist() == pytest.approx(want[rule])


def test_packing_places_every_token_once(ranks, expected, docs):
    rows = packing.pack_documents(docs, ranks, 512).collect()
    for doc_id, ids in enumerate(expected):
        ids, start = np.array([*ids, 0], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece):
            assert r.start == start and r.ids_crc32 == zlib.crc32(ids[start : start + r.length])
            assert r.length == 512 or r.piece == 0
            start += r.length
        assert start == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


def test_bin_completion_is_optimal_on_small_cases():
    rng = np.random.default_rng(2)

    def fewest(sizes, rooms):
        if not sizes:
            return len(rooms)
        tries = [fewest(sizes[1:], [*rooms, 20 - sizes[0]])]
        tries += [fewest(sizes[1:], [*rooms[:i], r - sizes[0], *rooms[i + 1 :]]) for i, r in enumerate(rooms) if r >= sizes[0] and r not in rooms[:i]]
        return min(tries)

    for _ in range(25):
        sizes = sorted(rng.integers(1, 21, 7).tolist(), reverse=True)
        fillings = pack_counts(np.bincount(sizes, minlength=21), 20)
        assert sorted((s for f in fillings for s in f.sizes * f.bins), reverse=True) == sizes
        assert sum(f.bins for f in fillings) == fewest(sizes, [])


def test_dominated_fillings_are_rejected():
    def fits(rooms, sizes):
        return not sizes or any(
            room >= sizes[0] and fits([*rooms[:i], room - sizes[0], *rooms[i + 1 :]], sizes[1:]) for i, room in enumerate(rooms)
        )

    rng = np.random.default_rng(8)
    for _ in range(2000):
        one, other = (tuple(sorted(rng.integers(1, 12, rng.integers(1, 5)).tolist(), reverse=True)) for _ in range(2))
        found, true = dominates(one, other), fits(list(one), other)
        assert found == true if max(len(one), len(other)) <= 2 else found <= true
    for _ in range(100):
        counts = np.bincount(rng.integers(1, 40, 12), minlength=61)
        ways = completions(30, counts)
        assert ways and not any(dominates(a, b) for a in ways for b in ways if a is not b)
    assert completions(10, np.bincount([7, 4, 3, 2], minlength=11)) == [(7, 3)]


def test_packing_searches_on_after_a_long_first_descent():
    counts = np.bincount(np.random.default_rng(79).integers(10, 60, 40), minlength=101)
    assert sum(f.bins for f in pack_counts(counts, 100, tries=10)) == -(-int(counts @ np.arange(101)) // 100)


def test_neighbours_reach_the_true_ones(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(400, 8))  # many times a run of the first lists
    matrix[100:160] = matrix[100]  # equal vectors: ties go to the smaller id
    odd = [(20, matrix[20].tolist()), (100, matrix[100].tolist()), (120, None), (900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8)]
    rows = spark.createDataFrame([*((i, v) for i, v in enumerate(matrix.tolist())), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS score")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0").selectExpr("vec_id AS id")).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(400), -scores))[:20].tolist()))
    equal = sorted(r.vec_id for r in found if r.query_id == 100 and 100 < r.vec_id < 160)
    assert equal and equal == list(range(101, 101 + len(equal)))  # the smaller ids, each once
    assert hits / 400 >= 0.9 and {r.query_id for r in found} == set(range(0, 400, 20))
    assert neighbours.nearest_neighbours(rows.limit(0), rows.selectExpr("vec_id AS id")).count() == 0
