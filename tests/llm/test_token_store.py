"""Token shards against the public tokenizer library, by full reading and by key."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from webtally.llm import packing, token_sections, token_store, vocabulary

SPACES = [" " * 2_000_000, "a" + "\n\t " * 10_000 + " b", "x" + "　" * 6000 + "y" + "\t" * 7000, " " * 5000 + "\x1c" + " " * 5000 + "z"]
TEXTS = [None, "", "don't stop\n\n  now", "naïve café 世界 😀", "the cat sat " * 3000, "<|endoftext|>", "same", "same", *SPACES]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary.read_ranks(vocabulary.default_rank_file())


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _expected(tokenizer, rows):
    """Rows of key and text in ascending key order as (key, start, ids)."""
    out, start = [], 0
    for key, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((key, start, ids))
        start += len(ids)
    return out


def _read(documents):
    return [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in documents.orderBy("start").collect()]


@pytest.mark.parametrize("shard_ids", [1, 5000, token_store.SHARD_IDS])
def test_every_document_is_found_by_its_key(spark, tmp_path, ranks, tokenizer, shard_ids):
    rows = [(i * 7 - 20, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS part").repartition(3)
    shards = token_store.write_token_shards(docs, ranks, str(tmp_path / "shards"), shard_ids=shard_ids)
    want = _expected(tokenizer, rows)
    assert _read(token_store.read_documents(shards)) == want
    assert _read(token_store.read_documents(shards, [-20, 8, 9, None])) == [r for r in want if r[0] in (-20, 8)]


def test_missing_and_repeated_keys(spark, tmp_path, ranks, tokenizer):
    docs = spark.createDataFrame([("b", "one"), (None, "two"), ("a", "three"), ("b", "four"), ("b", "one"), (None, None)], "doc_id string, text string")
    shards = token_store.write_token_shards(docs, ranks, str(tmp_path / "shards"))
    found = _read(token_store.read_documents(shards))
    assert [key for key, *_ in found] == [None, None, "a", "b", "b", "b"]
    assert [start for _, start, _ in found] == [0, *np.cumsum([len(ids) for *_, ids in found])[:-1].tolist()]
    assert sorted(tokenizer.decode(ids[:-1]) for *_, ids in found) == ["", "four", "one", "one", "three", "two"]
    empty = token_store.write_token_shards(docs.limit(0), ranks, str(tmp_path / "empty"))
    assert token_store.read_documents(empty).count() == 0


def test_index_is_minimal_and_rejects_strange_keys():
    keys = [*range(5000), 17, "17x", None]
    index = token_store.KeyIndex(*token_store.KeyIndex.build(keys))
    assert sum(int(level.sum()) for level in index.levels) == 5002
    assert [n.tolist() for n in index.find([17, 4999, "17x", None])] == [[17, 5000], [4999], [5001], [5002]]
    assert all(len(n) == 0 for n in index.find([f"strange {n}" for n in range(5000)]))


def test_long_white_space_is_packed_and_counted(spark, ranks, tokenizer):
    docs = spark.createDataFrame(list(enumerate(SPACES)), "doc_id long, text string")
    packed = packing.pack_documents(docs, ranks).groupBy("doc_id").sum("length").collect()
    counted = token_sections.count_section_tokens(docs, ranks).groupBy("doc_id").sum("n_tokens").collect()
    want = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) for i, text in enumerate(SPACES)}
    assert {i: n - 1 for i, n in packed} == want and dict(counted) == want
