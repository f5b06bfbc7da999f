"""Corpus jobs: each operator applied to a whole table, as functions of (spark, folder holding the tables)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import (
    bpe, collocations, exact_dedup, language_id, line_dedup, near_dedup, neighbours, packing, quality, token_sections, token_store,
    toxicity, vocabulary, whitening,
)
from webtally.llm.text_batches import held_out
from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder


def _ranks() -> dict[bytes, int]:
    return vocabulary.read_ranks(vocabulary.default_rank_file())


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of every fifth document (by hash) are held out for evaluation."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    fold = held_out("doc_id", 5, 0)
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(~fold)))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates for every document, and whether it is the one kept."""
    return near_dedup.near_duplicates(read_table(spark, source_dir, "documents"))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens on every line of every document; a token across two lines counts where most of it lies."""
    return token_sections.count_section_tokens(read_table(spark, source_dir, "documents"), _ranks())


#: Score from which a document counts as good.
GOOD = 0.7


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; labels of every fourth document (by hash) are held out for evaluation."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    fold = held_out("doc_id", 4, 2)
    scores = quality.score_quality(docs, quality.train(docs, labels.where(~fold)))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; every fourth document (by hash) is held out from training."""
    docs, fold = read_table(spark, source_dir, "documents"), held_out("doc_id", 4, 2)
    found = language_id.identify(docs, language_id.train(docs.where(~fold)))
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", "score")


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, those dropped because ten or more documents hold them, and a digest of the rest."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them."""
    return bpe.token_digests(read_table(spark, source_dir, "documents"), _ranks())


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts for every document, and whether it is the one kept."""
    return exact_dedup.find_copies(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces placed in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), _ranks())


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20."""
    rows = read_table(spark, source_dir, "embeddings")
    queries = rows.where("vec_id % 20 = 0").select(F.col("vec_id").cast("bigint").alias("id"))
    return neighbours.nearest_neighbours(rows, queries)


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place and ids in the token shards, written first and then read back by key."""
    shards = token_store.write_token_shards(read_table(spark, source_dir, "documents"), _ranks(), run_folder(spark, "token_shards"))
    return token_store.read_documents(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding on the 16 components of largest variance."""
    whitened = whitening.whiten(read_table(spark, source_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("bigint"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 best phrases of two to five words for each language."""
    return collocations.collocations(read_table(spark, source_dir, "documents"))
