"""Text hash classes: digest arithmetic, missing texts, counts."""

import hashlib

from tests.conftest import assert_same_rows, duck
from webtally.functions.hashing import hash_class
from webtally.plans import text_jobs
from webtally.plans import text_sql as R
from webtally.plans.texts import label_texts

import pyspark.sql.functions as F


def _python_class(text, k=4):
    return int(hashlib.md5(text.encode("utf-8")).hexdigest(), 16) % k


def test_known_values(spark):
    texts = ["", "a", "abc", "message digest", "Curaçao", None, "Teh", "teh", " teh", "😀 émoji\tand\nnewline"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [tuple(r) for r in label_texts(df).select("text", "label", "error").collect()]
    assert got[:6] == [("", 2, None), ("a", 1, None), ("abc", 2, None), ("message digest", 0, None),
                       ("Curaçao", 1, None), (None, None, "missing_text")]
    for text, label, _ in got:
        if text is not None:
            assert label == _python_class(text)


def test_other_class_counts_use_whole_digest(spark):
    texts = ["", "a", "abc", "message digest", "Curaçao", "x" * 30000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for k in (3, 7, 10, 16):
        got = [r[0] for r in df.select(hash_class(F.col("text"), k)).collect()]
        assert got == [_python_class(t, k) for t in texts]


def test_labels_match_python_on_every_row(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sentences.parquet").dropDuplicates(["sentence_id"]).collect()
    labels = {r.sentence_id: r.label for r in text_jobs.text_hash_classes(spark, sf001).collect()}
    for r in rows:
        assert labels[r.sentence_id] == (None if r.text is None else _python_class(r.text))


def test_matches_stated_sql(spark, sf001, odd):
    for source in (sf001, odd):
        assert_same_rows(text_jobs.text_hash_classes(spark, source),
                         duck(R.TEXT_HASH_CLASSES_SQL, source, ["sentences"]))
        assert_same_rows(text_jobs.text_class_counts(spark, source),
                         duck(R.TEXT_CLASS_COUNTS_SQL, source, ["sentences"]))
