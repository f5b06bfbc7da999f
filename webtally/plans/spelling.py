"""Proposals for merging spellings that differ only by case, spaces, marks or character references."""

import html
import unicodedata
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.operators.cleaning import COUNTRY_REPLACEMENTS, PRODUCT_REPLACEMENTS
from webtally.sources.workspace import run_folder, write_parquet


def plain_form(value: Column) -> Column:
    """What is left of a spelling: character references decoded once, Unicode composed, lower case, only letters, marks and numbers."""

    @F.arrow_udf("string")
    def form(values: pa.Array) -> pa.Array:
        def plain(text):
            composed = unicodedata.normalize("NFC", html.unescape(text)).lower()
            return "".join(c for c in composed if unicodedata.category(c)[0] in "LMN")

        return pa.array([None if v is None else plain(v) for v in values.to_pylist()], pa.string())

    return form(value)


def column_replacements(clean: DataFrame, column: str, known: Mapping[str, str]) -> DataFrame:
    """Values of `column` that should be spelled otherwise, with the proposed spelling and their number of rows.

    Values with one plain form are one name. Its spelling is the target of the replacement in `known` whose
    source has that form (the first such one), else the value with the most rows, the smaller one at a tie.
    Values without letters, marks or numbers are left out. Only distinct values reach Python.
    """
    spark = clean.sparkSession
    counts = clean.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    forms = write_parquet(counts.withColumn("form", plain_form(F.col("value"))).where("form <> ''"), run_folder(spark, "spelling_forms"))
    rules = spark.createDataFrame([(n, *rule) for n, rule in enumerate(known.items())], "n int, source string, target string")
    targets = rules.select("n", "target", plain_form(F.col("source")).alias("form")).groupBy("form").agg(F.min_by("target", "n").alias("target"))
    usual = forms.groupBy("form").agg(F.min(F.struct(-F.col("rows"), "value"))["value"].alias("usual"))
    chosen = usual.join(targets, "form", "left").select("form", F.coalesce("target", "usual").alias("replacement"))
    return forms.join(chosen, "form").where("value <> replacement").select(F.lit(column).alias("column_name"), "value", "replacement", "rows")


def spelling_replacements(clean: DataFrame) -> DataFrame:
    """Proposed replacements of country and product spellings that the cleaning rules miss, for review."""
    countries = column_replacements(clean, "country", COUNTRY_REPLACEMENTS)
    return countries.union(column_replacements(clean, "v2ProductName", PRODUCT_REPLACEMENTS))
