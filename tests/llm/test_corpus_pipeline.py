"""Stages of the corpus pipeline on documents without an id of their own."""

import corpus_pipeline


def test_copies_are_dropped_by_row(spark):
    words = [f"w{i}" for i in range(100)]
    long, near = " ".join(words), " ".join([*words[:-1], "other"])
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), (2, "one text"), (2, "another text"), (3, "one text"), (None, long), (None, near), (4, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    left = [(None, "no id"), (1, "twice"), (2, "another text"), (3, "one text"), (None, long), (4, near)]
    assert sorted(map(tuple, exact.collect()), key=str) == sorted(left, key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, exact, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in left if r[1] != long), key=str)
