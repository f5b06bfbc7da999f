"""Totals stay exact beyond the whole numbers that a double can tell apart."""

from webtally.operators.cleaning import fill_text
from webtally.plans import catalog_jobs
from webtally.plans import sessions as S

# Two amounts whose sum, 2 ** 53 + 1, no double can hold.
LARGE, ONE = float(2**53), 1.0


def _revenue(spark, rows):
    return spark.createDataFrame(rows, "channelGrouping string, country string, totalTransactionRevenue double")


def test_countries_one_unit_apart_are_ranked_exactly(spark):
    clean = _revenue(spark, [("a", "Aland", LARGE), ("b", "Zambia", LARGE), ("c", "Zambia", ONE)])
    assert [r.country for r in S.top_country(clean).collect()] == ["Zambia"]
    top = S.top_channels_in_top_country(clean).collect()
    assert [(r.channelGrouping, r.country, r.total_revenue) for r in top] == [
        ("b", "Zambia", "9,007,199,254,740,992"), ("c", "Zambia", "1"),
    ]


def test_a_top_country_without_a_name_has_no_channels(spark):
    clean = _revenue(spark, [("a", None, 5.0), ("b", "Peru", 1.0)])
    assert S.top_channels_in_top_country(clean).collect() == []


def test_top_channels_scan_sessions_once(spark, sf0001):
    from webtally.plans.session_jobs import cleaned_sessions

    plan = S.top_channels_in_top_country(cleaned_sessions(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_products_one_unit_apart_are_ranked_exactly(spark):
    rows = [("apple", LARGE, 1.0, 0.0), ("pear", LARGE, 1.0, 0.0), ("pear", ONE, 1.0, 0.0)]
    clean = spark.createDataFrame(rows, "v2ProductName string, productRevenue double, productQuantity double, productRefundAmount double")
    assert [r.v2ProductName for r in S.top_products_by_net_revenue(clean).collect()] == ["pear", "apple"]


def test_listing_jobs_leave_detail_pages_in_the_scan(spark, sf0001):
    plan = catalog_jobs.cross_level_links(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(url,/encyclopedia?type=ips&risk=" in plan


def test_text_defaults_per_column(spark):
    rows = spark.createDataFrame([(None, None, None)], "country string, city string, type string")
    assert tuple(fill_text(rows, {"country": "unknown", "city": "-", "absent": "x"}).first()) == ("unknown", "-", None)
