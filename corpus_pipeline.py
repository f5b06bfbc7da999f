"""From raw documents to packed training sequences, in stages that each write their result.

Each stage takes (spark, docs, folder holding the tables) and works on all that its predecessor kept.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import exact_dedup, language_id, near_dedup, packing, quality, vocabulary
from webtally.llm.corpus_jobs import GOOD
from webtally.llm.text_batches import held_out
from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder, write_parquet

#: Column that numbers the rows of a stage's input.
ROW = "corpus_row_number"


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = language_id.train(docs.where(~held_out("doc_id", 4, 2)))
    return docs.where(language_id.language_of(model, F.col("text"))["lang_pred"] != language_id.UNDETERMINED)


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, source_dir, "labels").where(~held_out("doc_id", 4, 2))
    return docs.where(quality.quality_of(quality.train(docs, labels), F.col("text")) >= GOOD)


def _keep_rows(docs: DataFrame, find: Callable[[DataFrame], DataFrame], *order: Column) -> DataFrame:
    """The rows of `docs` that `find` keeps when each has an id of its own.

    Ids of documents may be missing or repeated, so `find` gets ids made of `order` and a row number.
    The numbers are written with the rows, because computing them again could give others.
    """
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    rows = write_parquet(numbered, f"{run_folder(docs.sparkSession, 'corpus_rows')}/rows")
    found = find(rows.select(F.struct(*order, F.col(ROW).alias("row")).alias("doc_id"), "text"))
    return rows.join(found.where("kept").select(F.col("doc_id.row").alias(ROW)), ROW, "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _keep_rows(docs, exact_dedup.find_copies, F.col("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return _keep_rows(docs, near_dedup.near_duplicates, F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, vocabulary.read_ranks(vocabulary.default_rank_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the documents; each one's result is written as Parquet and read by the next."""
    folder, docs = run_folder(spark, "corpus_pipeline"), read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, source_dir), f"{folder}/{name}")
    return docs
