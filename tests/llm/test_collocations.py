"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from webtally.llm import collocations as C
from webtally.llm import phrase_trie


def _brute(rows, top, frequent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n, kept = totals[lang], []
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= frequent}
        for p, a in candidates.items():
            if any(b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items() if len(q) > len(p)):
                continue
            cuts = [(1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Texts made up of few words and some fixed phrases, with odd signs between them."""
    draw = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "café", "CAFÉ", "x", "世界", "\x85", "a.b", "\x1c"]
    fixed = ["New York City", "as well as the", "one two three four five six", "red\tred  red red"]
    texts = ["".join(draw.choice([*words, *fixed]) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "! "]) for _ in range(draw.randrange(60))) for _ in range(150)]
    return [(draw.choice(["en", "en", "fr", None, "und"]), text) for text in texts] + [("en", None), ("de", ""), (None, "  .. ")] + [("en", texts[0])] * 20


def _docs(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase").repartition(4)


@pytest.mark.parametrize("frequent,top", [(3, 10_000), (8, 5)])
def test_scores_and_ranks(spark, rows, frequent, top):
    got = C.collocations(_docs(spark, rows), top, frequent)
    assert sorted(map(tuple, got.collect())) == _brute(rows, top, frequent)


def test_full_filters_and_small_tries_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(C, "MOST_BITS", 32)
    monkeypatch.setattr(C, "LIMIT", 50)
    monkeypatch.setattr(phrase_trie, "BURST", 4)
    monkeypatch.setattr(phrase_trie.PhraseTrie.__init__, "__defaults__", (40,))
    got = C.collocations(_docs(spark, rows), 10_000, 3)
    assert sorted(map(tuple, got.collect())) == _brute(rows, 10_000, 3)


def test_rare_pairs_of_frequent_words_are_not_counted_by_their_text(spark):
    draw = random.Random(10)
    rows = [("en", " ".join(f"w{draw.randrange(500)}" for _ in range(100)) + ". new york city") for _ in range(1000)]
    texts = _docs(spark, rows).select("lang", "text")
    words = C._frequent_words(texts.mapInArrow(C._count_words, C._RUNS).where("phrase <> ''").select("lang", "phrase").distinct())
    phrases = C._frequent_phrases(texts, words, 103_000, 100, 3)
    runs = texts.mapInArrow(C._phrase_counter(words, phrases, 3, 5), C._RUNS)
    found = {r.phrase: r.n for r in runs.groupBy("phrase").agg(C.F.sum("n").alias("n")).collect()}
    assert {phrase: found[phrase] for phrase in ("new york", "york city", "new york city")} == dict.fromkeys(("new york", "york city", "new york city"), 1000)
    assert len(found) < 100  # of about 81,000 different pairs


def test_empty_table(spark, rows):
    assert C.collocations(_docs(spark, rows).limit(0)).count() == 0


def test_trie_counts_within_its_limit():
    draw = random.Random(9)
    phrases = [tuple(draw.choice([1, 1, 2, draw.randrange(400)]) for _ in range(3)) for _ in range(30_000)]
    trie, total = phrase_trie.PhraseTrie(5000), Counter()
    runs = []
    for run in trie.add((p, 1) for p in phrases):
        runs.append(run)
        assert trie.size < 5000
    for run in [*runs, *trie.spill()]:
        assert run == sorted(run)
        total.update(dict(run))
    assert total == Counter(phrases) and trie.size == 0 and not trie.subtrees
