"""Reports on visits, baskets and spellings against plain Python, on the given tables and on small made-up rows."""

import random

import pytest

from tests import brute_visits as B
from tests.conftest import assert_same_rows, data_root
from webtally.operators.cleaning import COUNTRY_REPLACEMENTS, PRODUCT_REPLACEMENTS
from webtally.plans import baskets, catalog_jobs, session_jobs, spelling, visits
from webtally.plans.catalog import publish_catalog
from webtally.plans.sessions import visitor_time_ranking
from webtally.sources.sessions import SESSION_SCHEMA

REPORTS = {
    "session_rollup": B.sessions, "last_touch_revenue": B.last_touch, "visitor_funnel": B.funnel,
    "visitor_retention": B.retention, "products_bought_together": B.bought_together,
    "spelling_replacements": lambda rows: [
        *B.spelling(rows, "country", COUNTRY_REPLACEMENTS), *B.spelling(rows, "v2ProductName", PRODUCT_REPLACEMENTS)
    ],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cleaned(request, spark):
    source = f"{data_root()}/{request.param}"
    return source, [r.asDict() for r in session_jobs.cleaned_sessions(spark, source).collect()]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_the_given_tables(spark, cleaned, name):
    source, rows = cleaned
    assert_same_rows(getattr(session_jobs, name)(spark, source), REPORTS[name](rows))


def _clean(spark, rows):
    """Cleaned rows made up for the test; columns not given are 0 or missing."""
    measures = {"totalTransactionRevenue", "timeOnSite", "pageviews", "productRevenue", "productRefundAmount", "productQuantity"}
    full = [{c: r.get(c, 0.0 if c in measures else None) for c, _ in SESSION_SCHEMA} for r in rows]
    return full, spark.createDataFrame([tuple(r.values()) for r in full], ", ".join(f"{c} {t}" for c, t in SESSION_SCHEMA))


@pytest.fixture(scope="module")
def busy(spark):
    """Few visitors with many crowded, partly repeated and partly empty hits; one session holds a third of them."""
    draw = random.Random(5)
    rows = []
    for _ in range(900):
        one = draw.random() < 0.33
        rows.append({
            "fullVisitorId": "bot" if one else draw.choice(["a", "b", "c", "d", None]),
            "visitId": 7200.0 if one else draw.choice([0.0, 1.0, 3599.0, 3600.0, 7199.0, 90000.0, 180000.0, None]),
            "time": draw.choice([None, 0.0, 1000.0, 59999.0, 60000.0, 86400000.0]), "date": draw.choice(["20240131", "20240229", "20230229", "2024", "20250101"]),
            "channelGrouping": draw.choice([None, "Direct", "Direct", "Paid", "(Other)"]), "country": draw.choice([None, "Peru", "peru"]),
            "eCommerceAction_type": draw.choice(["2", "3", "5", "6", "0", None]), "totalTransactionRevenue": draw.choice([0.0, 0.0, 5.0, 7.0]),
            "productRevenue": draw.choice([0.0, 2.0]), "type": draw.choice([None, "PAGE"]), "searchKeyword": draw.choice([None, "PAGE"]),
        })
    return _clean(spark, rows + rows[:300])


@pytest.mark.parametrize("report,brute", [(visits.session_rollup, B.sessions), (visits.visitor_funnel, B.funnel), (visits.visitor_retention, B.retention)])
def test_reports_on_crowded_visits(busy, report, brute):
    rows, clean = busy
    assert_same_rows(report(clean), brute(rows))
    assert_same_rows(report(clean.union(clean)), brute(rows))
    assert report(clean.limit(0)).count() == 0


def test_purchases_go_to_the_last_known_channel(busy):
    rows, clean = busy
    sessions = visits.session_rollup(clean)
    credited = visits.last_touch_revenue(sessions)
    assert_same_rows(credited, B.last_touch(rows))
    assert sum(r.credited_revenue for r in credited.collect()) == sum(r.revenue for r in sessions.collect())


@pytest.mark.parametrize("part_products", [1, 3, 500])
def test_large_baskets_are_dealt_to_several_tasks(spark, part_products):
    draw = random.Random(6)
    rows = [{"transactionId": "big", "v2ProductName": f"p{n}", "productQuantity": 1.0} for n in range(40)] + [
        {"transactionId": draw.choice(["x", "y", None]), "v2ProductName": draw.choice(["p1", "p2", "P2", None]), "productQuantity": draw.choice([0.0, -1.0, 2.0])}
        for _ in range(60)
    ]
    full, clean = _clean(spark, rows)
    assert_same_rows(baskets.products_bought_together(clean, part_products), B.bought_together(full))


def test_spellings_follow_known_rules_then_the_usual_form(spark):
    values = ["aruba", "Aruba!", "Peru", "Peru", "peru", "PERU ", "Co&amp;te", "Co&te", "---", "", None, "Curaçao", "Curaçao"]
    full, clean = _clean(spark, [{"country": v} for v in values])
    got = spelling.column_replacements(clean, "country", COUNTRY_REPLACEMENTS)
    assert_same_rows(got, B.spelling(full, "country", COUNTRY_REPLACEMENTS))
    assert {(r.value, r.replacement) for r in got.collect()} >= {("aruba", "United States"), ("peru", "Peru"), ("Curaçao", "Netherlands")}


def test_published_catalog(spark, cleaned):
    source, _ = cleaned
    rows = [[tuple(r) for r in df(spark, source).select("base_url", "level", "title", "link").collect()] for df in (catalog_jobs.catalog_build, catalog_jobs._prior)]
    assert_same_rows(catalog_jobs.catalog_publish(spark, source), B.publish(*rows))


def test_published_titles_and_levels(spark):
    schema = "base_url string, level int, title string, link string"
    fresh = [("s", 1, "N/A", "/a"), ("s", 3, "N/A", "/a"), ("s", 2, " New ", "/b"), ("t", 1, "", "/a")]
    earlier = [("s", 5, "High", "/a"), ("s", 2, "", "/a"), ("s", 4, "Low", "/a"), ("s", 5, "Old", "/b"), ("s", 2, "N/A", "/c"), ("s", 4, "N/A", "/c")]
    got = publish_catalog(spark.createDataFrame(fresh, schema), spark.createDataFrame(earlier, schema))
    assert_same_rows(got, B.publish(fresh, earlier))
    assert_same_rows(got, [("s", "/a", "Low", 3, True), ("s", "/b", " New ", 2, True), ("s", "/c", "N/A", 4, False), ("t", "/a", "N/A", 1, True)])


def test_ranking_tells_averages_apart_that_share_a_double(spark):
    large = float(2**53)
    rows = [{"fullVisitorId": v, "timeOnSite": t} for v, times in (
        ("a", [large - 2]), ("b", [large - 1, large - 2]), ("c", [large - 2, large - 2, large - 1]), ("d", [-5.0, -6.0]), ("e", [-5.0]), ("f", [0.0])
    ) for t in times]
    _, clean = _clean(spark, rows)
    order = [r.fullVisitorId for r in visitor_time_ranking(clean).orderBy("position").collect()]
    assert [v for v in order if v != "f"] == ["b", "c", "a", "e", "d"]


def test_visitor_statistics_read_the_export_once(spark, cleaned):
    source, _ = cleaned
    for report in (session_jobs.visitor_averages, session_jobs.visitor_time_ranking, session_jobs.lingering_visitors):
        assert all("web_sessions" not in file for file in report(spark, source).inputFiles())
