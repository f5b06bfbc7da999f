"""Reports on orders, buyers, currencies and what visitors search for."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions.money import EXACT, as_doubles, exact_sum
from webtally.operators.ranking import quantile_scores
from webtally.plans.visits import VISIT, VISITOR, row_digest, with_keys
from webtally.sources.workspace import run_folder, write_parquet

#: Scores from 1 to this number rate buyers.
VALUE_GROUPS = 5
#: Runs of the characters that Unicode lists as white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def revenue_by_currency(clean: DataFrame) -> DataFrame:
    """Transaction revenue and rows per currency; case and outer white space of its code do not matter."""
    code = F.upper(F.regexp_replace("currencyCode", r"^\s+|\s+\z", ""))
    return as_doubles(clean.groupBy(F.nullif(code, F.lit("")).alias("currency")).agg(
        exact_sum("totalTransactionRevenue").alias("total_revenue"), F.count(F.lit(1)).alias("rows")
    ))


def order_reconciliation(typed: DataFrame) -> DataFrame:
    """Each order's stated revenue against the sum of its product lines.

    An order is a transactionId, whichever sessions its rows lie in. Rows equal in all columns count once.
    The stated revenue repeats on every row, so its largest value is taken; refunds are shown, not taken off.
    """
    used = ["transactionId", "totalTransactionRevenue", "productRevenue", "productRefundAmount"]
    rows = typed.where("transactionId IS NOT NULL").select(*used, *row_digest(typed.columns)).distinct()
    none = F.lit(0).cast(EXACT)
    orders = rows.groupBy("transactionId").agg(
        F.max("totalTransactionRevenue").cast(EXACT).alias("stated_revenue"),
        F.count("productRevenue").alias("lines"),
        F.coalesce(exact_sum("productRevenue"), none).alias("line_revenue"),
        F.coalesce(exact_sum("productRefundAmount"), none).alias("refund"),
    )
    return as_doubles(orders.withColumn("difference", F.col("stated_revenue") - F.col("line_revenue")))


def visitor_value_scores(sessions: DataFrame, groups: int = VALUE_GROUPS) -> DataFrame:
    """Buyers scored from 1 to `groups` by how recently, how often and for how much they bought.

    `sessions` has one row per session; one with revenue is a purchase. The buyers are written once.
    """
    buyers = sessions.where("revenue > 0").groupBy(VISITOR).agg(
        F.max("date").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), exact_sum("revenue").alias("revenue")
    )
    buyers = write_parquet(buyers, run_folder(sessions.sparkSession, "buyers"))
    names = {"last_purchase": "recency_score", "purchases": "frequency_score", "revenue": "revenue_score"}
    scores = quantile_scores(buyers, list(names), groups)
    return as_doubles(buyers.select("*", *[scores[c].alias(name) for c, name in names.items()]))


def search_term(keyword: Column) -> Column:
    """A search keyword in composed Unicode and lower case, with single spaces between its words."""

    @F.arrow_udf("string")
    def plain(keywords: pa.Array) -> pa.Array:
        def term(text):
            lower = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())
            return WHITE_SPACE.sub(" ", lower).strip(" ")

        return pa.array([None if k is None else term(k) for k in keywords.to_pylist()], pa.string())

    return plain(keyword)


def search_term_results(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions per search term, and how many of them end in a purchase.

    `sessions` has one row per session of `clean`. A session with several terms counts in full under each.
    """
    searched = with_keys(clean).where("searchKeyword IS NOT NULL").select(VISITOR, VISIT, "searchKeyword").distinct()
    terms = searched.select(VISITOR, VISIT, search_term(F.col("searchKeyword")).alias("term")).where("term <> ''").distinct()
    found = terms.join(sessions.select(VISITOR, VISIT, "revenue"), [VISITOR, VISIT])
    buying = F.col("revenue") > 0
    results = found.withColumn("spent", F.when(buying, F.col("revenue")).otherwise(0.0)).groupBy("term").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(buying).alias("buying_sessions"), exact_sum("spent").alias("revenue")
    )
    return as_doubles(results.withColumn("purchase_rate", F.col("buying_sessions") / F.col("sessions")))
