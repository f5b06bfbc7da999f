"""Session analytics over the cleaned session table.

Each function takes the cleaned (or typed) session DataFrame and returns a
lazy plan. Revenue sums are taken over rows as stored: session totals repeat
on each hit row and are summed each time, as the exported reports do.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtally.functions.fractions import fraction_order
from webtally.functions.missing import is_missing
from webtally.functions.money import EXACT, as_doubles, exact_sum, format_amount, net_revenue, refund_flag
from webtally.operators.cleaning import (
    COUNTRY_REPLACEMENTS,
    distinct_values,
    drop_unnamed_products,
    drop_zero_price,
    replacement_counts,
)
from webtally.operators.ranking import global_position, top_k, top_k_per_group
from webtally.sources.workspace import run_folder, write_parquet

REVENUE = "totalTransactionRevenue"


def _asc(name: str) -> Column:
    """Ascending by code points, NULL after every value (the tie-break used in rankings)."""
    return F.col(name).asc_nulls_last()


# ---------------------------------------------------------------- revenue


def _revenue(clean: DataFrame, *group: str) -> DataFrame:
    return clean.groupBy(*group).agg(exact_sum(REVENUE).alias("total_revenue"))


def revenue_by_country(clean: DataFrame) -> DataFrame:
    return as_doubles(_revenue(clean, "country"))


def revenue_by_channel_country(clean: DataFrame) -> DataFrame:
    return as_doubles(_revenue(clean, "channelGrouping", "country"))


def top_country(clean: DataFrame) -> DataFrame:
    """The single highest-revenue country; ties to the smaller name, NULL last."""
    return as_doubles(top_k(_revenue(clean, "country"), [F.col("total_revenue").desc(), _asc("country")], 1))


def top_channels_in_top_country(clean: DataFrame, k: int = 5, keep_amount: bool = False) -> DataFrame:
    """Top k channels of the highest-revenue country, revenue shown formatted.

    Sessions are scanned once: each sum per (channel, country) is given its country's total, and the
    first k of all sums, ordered by country and then by channel, hold the answer. Where the top
    country has fewer channels, the rest belongs to other countries and is dropped. A NULL top
    country matches nothing. With `keep_amount` the numeric sum is kept as `amount` for ordering.
    """
    whole = F.sum("total_revenue").over(Window.partitionBy("country"))
    order = [F.col("_country_total").desc(), _asc("country"), F.col("total_revenue").desc(), _asc("channelGrouping")]
    first = top_k(_revenue(clean, "channelGrouping", "country").withColumn("_country_total", whole), order, k)
    best = F.first("country").over(Window.orderBy(*order))  # over k rows
    top = first.withColumn("_best", best).where("country = _best")
    shown = [format_amount(F.col("total_revenue")).alias("total_revenue")]
    if keep_amount:
        shown.append(F.col("total_revenue").alias("amount"))
    return top.select("channelGrouping", "country", *shown)


def top_channels_per_country(clean: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k_per_group(
        _revenue(clean, "channelGrouping", "country"), ["country"],
        [F.col("total_revenue").desc(), _asc("channelGrouping")], k,
    )
    return as_doubles(ranked.select("country", F.col("rank").cast("int"), "channelGrouping", "total_revenue"))


def daily_channel_revenue(clean: DataFrame) -> DataFrame:
    return as_doubles(clean.groupBy("date", "channelGrouping").agg(
        exact_sum(REVENUE).alias("total_revenue"), F.count(F.lit(1)).alias("rows")
    ))


# ---------------------------------------------------------------- visitors


_MEASURES = (("time", "timeOnSite"), ("views", "pageviews"), ("quality", "sessionQualityDim"))


def _measure_parts() -> list[Column]:
    """Per measure: exact sum of non-zero values, their count, and the zero count."""
    parts = []
    for short, column in _MEASURES:
        c = F.col(column)
        nonzero = F.when(c != 0.0, c)
        parts += [
            F.sum(nonzero.cast(EXACT)).alias(f"{short}_sum"),
            F.count(nonzero).alias(f"{short}_n"),
            F.count(F.when(c == 0.0, F.lit(1))).alias(f"{short}_zeros"),
        ]
    return parts


def visitor_measures(clean: DataFrame) -> DataFrame:
    """Per visitor and measure: exact sum of non-zero values, their count, and the zero count.

    Aggregating before imputation keeps everything exact: the imputed mean is
    applied to these sums afterwards, and partial aggregation collapses a
    visitor with a huge share of rows before the shuffle. The result is written,
    so that one scan of the export serves the visitors and the totals over them.
    """
    sums = clean.groupBy("fullVisitorId").agg(*_measure_parts())
    return write_parquet(sums, run_folder(clean.sparkSession, "visitor_measures"))


class _Overall:
    """One scalar subquery over the visitors' sums: the exact total S and count N
    of each measure's non-zero values, as fields of one struct."""

    def __init__(self, measures: DataFrame):
        parts = [F.sum(f"{short}_{part}").alias(f"{short}_{part}") for short, _ in _MEASURES for part in ("sum", "n")]
        self.value = measures.agg(F.struct(*parts).alias("overall")).scalar()

    def total(self, short: str) -> Column:
        return self.value[f"{short}_sum"]

    def count(self, short: str) -> Column:
        return self.value[f"{short}_n"]


def _imputed_sum(overall: _Overall, short: str) -> Column:
    """N times the sum of the visitor's imputed values, exact.

    With S/N the column's non-zero mean, zeros count as S/N, so this is A*N + Z*S
    for visitor sum A and zero count Z.
    """
    a, z = F.col(f"{short}_sum"), F.col(f"{short}_zeros")
    return (
        F.coalesce(a, F.lit(0).cast(EXACT)) * overall.count(short).cast("decimal(20,0)")
        + z.cast("decimal(20,0)") * overall.total(short)
    )


def _imputed_average(overall: _Overall, short: str) -> Column:
    """Mean of the visitor's imputed values from exact parts, so that equal means give equal doubles."""
    count, values = overall.count(short), F.col(f"{short}_n") + F.col(f"{short}_zeros")
    den = count.cast("decimal(19,0)") * values.cast("decimal(19,0)")
    return F.when((count > 0) & (values > 0), _imputed_sum(overall, short).cast("double") / den.cast("double"))


def _with_averages(measures: DataFrame, overall: _Overall) -> DataFrame:
    return measures.select(
        "*",
        _imputed_average(overall, "time").alias("avg_time"),
        _imputed_average(overall, "views").alias("avg_views"),
        _imputed_average(overall, "quality").alias("avg_quality"),
    )


def visitor_averages(clean: DataFrame) -> DataFrame:
    measures = visitor_measures(clean)
    return _with_averages(measures, _Overall(measures)).select("fullVisitorId", "avg_time", "avg_views", "avg_quality")


def overall_session_averages(clean: DataFrame) -> DataFrame:
    """Row-weighted means of imputed time and pageviews, which equal the non-zero means."""
    return clean.agg(
        F.avg(F.nullif(F.col("timeOnSite"), F.lit(0.0))).alias("mean_time"),
        F.avg(F.nullif(F.col("pageviews"), F.lit(0.0))).alias("mean_views"),
    )


def lingering_visitor_rows(clean: DataFrame) -> DataFrame:
    """Visitors whose non-zero time mean is above the overall one and views mean below.

    Both tests compare rationals exactly by cross-multiplying decimal sums
    with counts; a visitor without non-zero values in a measure fails it.
    Output rows are the visitor's imputed averages, in no particular order.
    """
    measures = visitor_measures(clean)
    overall = _Overall(measures)
    t_total, t_count = overall.total("time"), overall.count("time")
    v_total, v_count = overall.total("views"), overall.count("views")
    longer = (F.col("time_n") > 0) & (
        F.col("time_sum") * t_count.cast("decimal(20,0)") > t_total * F.col("time_n").cast("decimal(20,0)")
    )
    fewer = (F.col("views_n") > 0) & (
        F.col("views_sum") * v_count.cast("decimal(20,0)") < v_total * F.col("views_n").cast("decimal(20,0)")
    )
    return _with_averages(measures.where(longer & fewer), overall).select(
        "fullVisitorId", "avg_time", "avg_views", "avg_quality"
    )


def lingering_order() -> list[Column]:
    """Listing order of lingering visitors: longest average time first, then by id."""
    return [F.col("avg_time").desc_nulls_last(), _asc("fullVisitorId")]


def lingering_visitors(clean: DataFrame) -> DataFrame:
    """Lingering visitors listed longest average time first."""
    return lingering_visitor_rows(clean).orderBy(*lingering_order())


def visitor_time_ranking(clean: DataFrame) -> DataFrame:
    """Every visitor's position by average imputed time, longest first, gap-free.

    Averages are compared as fractions, so two that round to the same double keep their true order.
    """
    measures = visitor_measures(clean)
    overall, average = _Overall(measures), F.col("avg_time")
    exact = fraction_order(_imputed_sum(overall, "time"), F.col("time_n") + F.col("time_zeros"))
    rows = measures.select("fullVisitorId", _imputed_average(overall, "time").alias("avg_time"), exact.alias("_exact"))
    rows = rows.withColumn("_exact", F.when(average.isNotNull(), F.col("_exact")))
    return global_position(rows, [F.col("_exact").desc_nulls_last(), _asc("fullVisitorId")]).select(
        "fullVisitorId", "avg_time", "position"
    )


# ---------------------------------------------------------------- products


def product_sums(clean: DataFrame) -> DataFrame:
    """Exact revenue, quantity and refunds per named product."""
    return drop_unnamed_products(clean).groupBy("v2ProductName").agg(
        exact_sum("productRevenue").alias("total_revenue"),
        exact_sum("productQuantity").alias("total_qty"),
        exact_sum("productRefundAmount").alias("total_refund"),
    )


def _with_net(sums: DataFrame) -> DataFrame:
    rev, ref = F.col("total_revenue"), F.col("total_refund")
    return sums.select("*", net_revenue(rev, ref).alias("net_revenue"), refund_flag(rev, ref).alias("refund_flag"))


def product_totals(clean: DataFrame) -> DataFrame:
    return as_doubles(_with_net(product_sums(clean)))


def top_products_of(sums: DataFrame, k: int = 10) -> DataFrame:
    """The k products of highest net revenue among `product_sums`; ties to the smaller name."""
    return as_doubles(top_k(_with_net(sums), [F.col("net_revenue").desc(), _asc("v2ProductName")], k))


def top_products_by_net_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_products_of(product_sums(clean), k)


def product_category_refunds(clean: DataFrame) -> DataFrame:
    return as_doubles(_with_net(clean.groupBy("v2ProductCategory").agg(
        exact_sum("productRevenue").alias("total_revenue"),
        exact_sum("productRefundAmount").alias("total_refund"),
    )))


# ---------------------------------------------------------------- audience


def channel_visitor_counts(clean: DataFrame) -> DataFrame:
    """Exact distinct visitors and sessions and the row count per channel.

    Three aggregation levels (session, visitor, channel), each partially
    aggregated before its shuffle, so repeated and hot keys collapse early.
    """
    per_session = clean.groupBy("channelGrouping", "fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_visitor = per_session.groupBy("channelGrouping", "fullVisitorId").agg(
        F.count(F.when(F.col("visitId").isNotNull(), F.lit(1))).alias("sessions"),
        F.sum("rows").alias("rows"),
    )
    return per_visitor.groupBy("channelGrouping").agg(
        F.count("fullVisitorId").alias("visitors"),
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("rows").cast("long").alias("rows"),
    )


def approx_visitors_per_country(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per country (1% standard error)."""
    return clean.groupBy("country").agg(
        F.approx_count_distinct("fullVisitorId", rsd).cast("double").alias("approx_visitors")
    )


def approx_time_on_site_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of measured (non-zero) time on site per channel."""
    q = F.percentile_approx("timeOnSite", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("timeOnSite") > 0.0)
        .groupBy("channelGrouping")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("measured_rows"))
        .select(
            "channelGrouping",
            F.col("_q")[0].alias("p50_time"),
            F.col("_q")[1].alias("p90_time"),
            "measured_rows",
        )
    )


# ---------------------------------------------------------------- review and audit


def distinct_countries(clean: DataFrame) -> DataFrame:
    return distinct_values(clean, "country")


def distinct_product_names(clean: DataFrame) -> DataFrame:
    return distinct_values(clean, "v2ProductName")


def country_normalization_counts(typed: DataFrame) -> DataFrame:
    """Rows each country replacement rewrites, counted after the zero-price filter."""
    counts = replacement_counts(drop_zero_price(typed), "country", COUNTRY_REPLACEMENTS)
    return counts.select("country_from", "country_to", "rows")


def currency_code_variants(clean: DataFrame) -> DataFrame:
    """Spellings of the currency code as exported, with the form they normalize to.

    One row per exact currencyCode text (NULL its own row): normalized_code is
    the trimmed upper-case form, so variants such as 'USD ' and 'usd' show up
    next to 'USD' before any report groups by currency. rows counts cleaned
    rows; product_revenue sums productRevenue over them.
    """
    counts = clean.groupBy("currencyCode").agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("productRevenue").alias("product_revenue")
    )
    return as_doubles(counts.select(
        "currencyCode", F.upper(F.trim("currencyCode")).alias("normalized_code"), "rows", "product_revenue"
    ))


def session_missing_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows holding NULL or a missing token, and the table's row count.

    One aggregate computes every column's count in a single scan; the one-row
    result is then unpivoted to one row per column.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(is_missing(c)).alias(c) for c in raw.columns],
    )
    long = counts.unpivot("_total", list(raw.columns), "column_name", "missing_rows")
    return long.select(
        "column_name", F.col("missing_rows").cast("long"), F.col("_total").cast("long").alias("total_rows")
    )


# ---------------------------------------------------------------- SQL


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL (common table expressions included) over DataFrames registered by name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
