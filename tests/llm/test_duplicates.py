"""Exact and near copies and shared lines against brute-force versions on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from webtally.llm import exact_dedup, line_dedup, near_dedup
from webtally.llm.components import connected_components
from webtally.llm.dart_minhash import signatures
from webtally.llm.shingles import shingle_sets
from webtally.sources.workspace import run_folder


def _shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.randint(3, 150))] for _ in range(30)]
    rows = [" ".join(rng.choice(words) if rng.random() < 0.01 else w for w in b) for b in bases for _ in range(5)]
    return [*rows, None, "", "", "  !", "one", "One", "ONE.", *["many equal copies of one text"] * 60]


def test_exact_copies(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS bucket")
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for bucket_keys in (3, 50_000):
        assert {tuple(r) for r in exact_dedup.find_copies(docs, bucket_keys).collect()} == want
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) AS key")
    depth = exact_dedup.directory_depth(4000, 500)
    rows = keys.join(exact_dedup.bucket_directory(keys, depth, 500), exact_dedup._slot(keys.key, depth) == exact_dedup.F.col("slot"))
    sizes = [r["count"] for r in rows.groupBy("bucket").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 500 and len(sizes) > 8
    assert exact_dedup.directory_depth(10**10) > exact_dedup.directory_depth(10**8) > exact_dedup.directory_depth(0) > 0


def test_near_duplicates(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS content", "2 AS class_id")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    sets, parent = [_shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and _similarity(sets[a], sets[b]) >= 0.8:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    assert {i: r.class_id for i, r in found.items()} == dict(enumerate(parent))
    sizes = Counter(parent)
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.class_id == i) for i, r in found.items())
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def _classes_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}


@pytest.mark.parametrize("part_load", [near_dedup.PART_LOAD, 60_000])
def test_near_copies_among_texts_of_one_template(spark, monkeypatch, part_load):
    # Made-up letters of one template: any two are 0.74 alike, and each has one near copy.
    monkeypatch.setattr(near_dedup, "PART_LOAD", part_load)
    template, texts = [f"t{i}" for i in range(174)], []
    for i in range(150):
        own = [f"own{i}x{j}" for j in range(30)]
        texts += [" ".join(template + own), " ".join(template + own[:12] + [f"new{i}x{j}" for j in range(18)])]
    assert _similarity(_shingles(texts[0]), _shingles(texts[1])) >= 0.8 > 0.75 > _similarity(_shingles(texts[0]), _shingles(texts[2]))
    assert _classes_of(spark, texts) == {i: i - i % 2 for i in range(len(texts))}


@pytest.mark.parametrize("part_load", [near_dedup.PART_LOAD, 10_000])
def test_one_link_joins_two_large_classes(spark, monkeypatch, part_load):
    # Made-up letters in two versions, 0.76 alike; only the last two texts are similar across the versions.
    monkeypatch.setattr(near_dedup, "PART_LOAD", part_load)
    template, between = [f"t{i}" for i in range(172)], [f"x{i}" for i in range(14)]
    versions = [[f"{v}{i}" for i in range(22)] for v in "ab"]
    texts = [" ".join([*template, *version, *(f"own{i}x{j}" for j in range(4))]) for i in range(40) for version in versions]
    texts += [" ".join(template + version[:12] + between) for version in versions]
    crossing = [(i, j) for i in range(0, 82, 2) for j in range(1, 82, 2) if _similarity(_shingles(texts[i]), _shingles(texts[j])) >= 0.8]
    assert crossing == [(80, 81)]
    assert set(_classes_of(spark, texts).values()) == {0}


def test_letters_of_one_template_are_not_compared_with_all_others(spark):
    # Made-up letters of one template, each with one near copy, as one large group.
    def group_sizes(letters):
        template, texts = [f"t{i}" for i in range(174)], []
        for i in range(letters):
            own = [f"own{i}x{j}" for j in range(30)]
            texts += [" ".join(template + own), " ".join(template + own[:18] + [f"new{i}x{j}" for j in range(12)])]
        rows = spark.createDataFrame(list(enumerate(texts)), "content long, text string")
        *_, content = near_dedup._weighted_sets(pa.array(texts))
        named = rows.join(spark.createDataFrame(list(enumerate(content.tolist())), "content long, c long"), "content").selectExpr("c AS content", "text")
        rooted = named.selectExpr("1L AS leader", "content", "content AS root", "400L AS load")
        found = near_dedup.rare_shingle_groups(rooted, near_dedup._sets(named), run_folder(spark, "rare"), 0.8)
        groups = defaultdict(set)
        for r in found.collect():
            groups[r.leader].add(r.content)
        assert {frozenset(content[i : i + 2].tolist()) for i in range(0, len(texts), 2)} <= set(map(frozenset, groups.values()))
        return sum(map(len, groups.values()))

    assert group_sizes(30) == 60 and group_sizes(120) == 240


def test_texts_without_a_shared_bucket_go_before_the_join(spark):
    texts = spark.range(-500, 20_000).selectExpr("id AS doc_id", "'a text' AS text")
    wanted = {*range(-500, 20_000, 20)}
    found = {r.doc_id for r in near_dedup.possibly_named(texts, texts.where("doc_id % 20 = 0")).collect()}
    assert wanted <= found and len(found) < 2 * len(wanted)
    assert near_dedup.possibly_named(texts, texts.limit(0)).count() == 0


def test_no_task_needs_two_python_workers(spark, texts, monkeypatch):
    workers, write = [], near_dedup.write_parquet

    def noted(df, path):
        plan = df._jdf.queryExecution().executedPlan().toString()
        workers.append(len(re.findall(r"ArrowEvalPython|MapInArrow|FlatMapGroupsInArrow", plan)))
        return write(df, path)

    monkeypatch.setattr(near_dedup, "write_parquet", noted)
    near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert max(workers) == 1


def test_signatures_estimate_weighted_similarity():
    words = [f"w{i}" for i in range(300)]
    a, b = " ".join(words + words[:150]), " ".join(words[:250] + words[:200])
    row, element, count = shingle_sets(pa.array([a, b]))
    signature = signatures(row, element, count.astype(float), 2, 3000)
    assert abs((signature[0] == signature[1]).mean() - _similarity(_shingles(a), _shingles(b))) < 0.04
    light = signatures(np.array([0, 1]), np.array([7, 7]), np.array([0.5, 2.0]), 2, 3000)
    assert abs((light[0] == light[1]).mean() - 0.25) < 0.04


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 3) for i in range(0, 200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges, run_folder(spark, "components")).collect()}
    assert found == {**{i: i % 3 for i in range(203)}, 500: 500, 501: 500}


@pytest.mark.parametrize("frequent", [0.001, 0.05, 1])
def test_shared_lines_of_random_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    rng, space = random.Random(9), " \t\x0b\x0c\r"
    words = ["", "A", "a", "É", "é", "menu", "Menu", "x y", "\u00a0", *(f"line {i}" for i in range(60))]
    texts = ["\n".join(rng.choice(["", *space]) + rng.choice(words) + rng.choice(["", *space]) for _ in range(rng.randint(1, 12))) for _ in range(90)]
    texts += ["menu\n" * 20_000 + "the end"]

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = Counter(k for t in texts for k in set(map(key, t.split("\n"))))
    want = {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or holders[key(line)] < 10]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS places", "3 AS lines")
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()} == want
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_shared_lines(spark):
    rows = [(i, f"Menu \n own line {i}\n\n{'mENU' if i % 2 else 'x'}\t\nÄ shared") for i in range(12)] + [(20, None), (21, ""), (22, "menu"), (None, "menu")]
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == " own line 1\n" and (got[1].n_lines, got[1].n_dropped) == (5, 3)
    assert got[2].text == " own line 2\n\nx\t" and got[2].n_dropped == 2
    assert [(got[i].text, got[i].n_lines, got[i].n_dropped) for i in (20, 21, 22, None)] == [("", 1, 0), ("", 1, 0), ("", 1, 1), ("menu", 1, 0)]
