"""Dropping lines that many documents share, such as navigation, licence and boilerplate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm.text_batches import id_and_text
from webtally.sources.workspace import run_folder, write_parquet

#: A line is dropped when at least this many documents hold it.
SHARED_BY = 10
#: A line with more than this share of all rows is frequent; there are fewer such lines than its inverse.
FREQUENT = 0.001

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """128-bit hash of a line without white space at its ends and without ASCII case; null for a blank line."""
    plain = F.btrim(line, F.lit(_SPACE))
    return F.when(F.length(plain) > 0, F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b")))


def drop_shared_lines(docs: DataFrame, shared_by: int = SHARED_BY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, text without shared lines, n_lines before and n_dropped.

    Lines are compared without the white space at their ends and with A-Z in lower case. A line that
    at least `shared_by` documents hold goes from all of them, at each of its places; blank lines stay.
    A null text counts as empty, which is one blank line. Ids name documents: rows repeated with the same
    id and text count as one document, and a row without an id keeps all its lines. Other columns of
    `docs` are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    folded = texts.select("doc_id", _lines(F.translate("text", _UPPER, _LOWER)).alias("lines"))
    keys = folded.select("doc_id", F.posexplode(F.transform("lines", _key)).alias("pos", "key")).where("key IS NOT NULL")
    # One row per document and line first, so that counting documents is a plain count.
    folder = run_folder(docs.sparkSession, "shared_lines")
    per_document = write_parquet(keys.groupBy("doc_id", "key").agg(F.collect_set("pos").alias("places")), f"{folder}/lines")
    shared = per_document.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= shared_by)
    shared = write_parquet(shared, f"{folder}/shared")
    # The rows of a frequent line stay where they are; at most 1 / FREQUENT lines are broadcast.
    often = F.col("n") > FREQUENT * per_document.count()
    frequent = F.broadcast(shared.where(often).select("key"))
    others = per_document.join(frequent, "key", "left_anti").join(shared.where(~often).select("key"), "key", "left_semi")
    dropped = per_document.join(frequent, "key", "left_semi").union(others).groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))
    held = texts.join(dropped, "doc_id", "left").select(
        "doc_id", _lines(F.col("text")).alias("lines"), F.coalesce("places", F.array().cast("array<int>")).alias("places")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    return held.select(
        "doc_id", F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"), F.size("places").cast("bigint").alias("n_dropped"),
    )
