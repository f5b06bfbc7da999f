"""A word index of the catalog: which entries have a word in their title or on their detail page."""

import re
import sys
import unicodedata
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.operators.html_extract import page_text
from webtally.plans.catalog import OK, UNTITLED, fetch_outcome
from webtally.sources.workspace import write_parquet

WORD_COUNTS = pa.list_(pa.struct([("word", pa.string()), ("occurrences", pa.int64())]))


def word_pattern() -> re.Pattern:
    """Longest runs of letters, marks and numbers (Unicode categories L, M and N)."""
    inside = [unicodedata.category(chr(code))[0] in "LMN" for code in range(sys.maxunicode + 1)] + [False]
    edges = [code for code in range(len(inside)) if inside[code] != (code > 0 and inside[code - 1])]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2], strict=True)) + "]+")


def word_counts(text: Column, is_page: bool) -> Column:
    """Each word of a text, composed and in lower case, with its number of occurrences; of a page, only its text counts."""
    pattern = word_pattern()

    @F.arrow_udf("array<struct<word: string, occurrences: bigint>>")
    def count(texts: pa.Array) -> pa.Array:
        def words(text):
            counts = Counter()
            for piece in page_text(text) if is_page else [text]:
                counts.update(pattern.findall(unicodedata.normalize("NFC", piece).lower()))
            return [{"word": w, "occurrences": n} for w, n in counts.items()]

        return pa.array([None if t is None else words(t) for t in texts.to_pylist()], WORD_COUNTS)

    return count(text)


def entry_words(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per site, link and word of the entry's titles or its detail page as last fetched.

    Pages are cut into words where they are stored; only the counts move. Titles and page of an entry are
    brought together before their words become rows, so these rows need no further grouping.
    """
    outcome = fetch_outcome(F.col("status"), F.col("html"))
    fetched = responses.select("url", "fetched_at", word_counts(F.when(outcome == OK, F.col("html")), True).alias("words"))
    pages = fetched.groupBy(F.col("url").alias("link")).agg(F.max_by(F.struct("words"), "fetched_at")["words"].alias("words"))
    titles = F.collect_set(F.when(F.col("title") != UNTITLED, F.col("title")))
    entries = catalog.groupBy("base_url", "link").agg(F.concat_ws("\n", titles).alias("titles"))
    both = entries.select("base_url", "link", word_counts(F.col("titles"), False)["word"].alias("in_titles")).join(pages, "link", "left")
    on_page = F.coalesce("words", F.array().cast("array<struct<word: string, occurrences: bigint>>"))
    title_only = F.transform(
        F.array_except("in_titles", on_page["word"]), lambda word: F.struct(word.alias("word"), F.lit(0).cast("long").alias("occurrences"))
    )
    words = both.select("base_url", "link", "in_titles", F.inline(F.concat(on_page, title_only)))
    return words.select("base_url", "word", "link", F.array_contains("in_titles", F.col("word")).alias("in_title"), "occurrences")


def build_index(catalog: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Write the index under `folder` (new) and return it: one row per site, word and link.

    in_title says whether the entry's title has the word, occurrences counts it on the detail page as last
    fetched, and entries is the number of the site's entries that have it.
    """
    found = write_parquet(entry_words(catalog, responses), f"{folder}/found")
    # Counted apart and joined, so that the entries of a very common word need not meet in one task.
    entries = found.groupBy("base_url", "word").agg(F.count(F.lit(1)).alias("entries"))
    return write_parquet(found.join(entries, ["base_url", "word"]), f"{folder}/index")
