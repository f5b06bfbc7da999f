"""Hash classes for submitted texts: a deterministic bucket, not a model.

The class is MD5 of the exact text modulo 4, computed as a JVM expression,
so classification is one projection with no Python and no shuffle beyond the
de-duplication of repeated submissions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.hashing import hash_class

MISSING_TEXT = "missing_text"


def label_texts(submissions: DataFrame, text_col: str = "text", classes: int = 4) -> DataFrame:
    """Add `label` and `error`: NULL text gives label NULL and error 'missing_text'."""
    text = F.col(text_col)
    return submissions.withColumns({
        "label": hash_class(text, classes),
        "error": F.when(text.isNull(), F.lit(MISSING_TEXT)),
    })


def distinct_submissions(sentences: DataFrame) -> DataFrame:
    """One row per sentence_id; rows sharing an id are identical repeats."""
    return sentences.dropDuplicates(["sentence_id"])


def text_hash_classes(sentences: DataFrame) -> DataFrame:
    """Label and error per sentence_id; texts are labelled before repeats are removed, so none is shuffled."""
    return distinct_submissions(label_texts(sentences).select("sentence_id", "label", "error"))


def text_class_counts(sentences: DataFrame) -> DataFrame:
    """Per label (NULL included): distinct submissions and distinct exact texts, told apart by their SHA-256."""
    labelled = label_texts(sentences).select("sentence_id", "label", F.unhex(F.sha2("text", 256)).alias("digest"))
    return distinct_submissions(labelled).groupBy("label").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("digest").alias("distinct_texts"),
    )
