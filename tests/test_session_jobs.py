"""Session jobs against SQL stating their results, run in DuckDB, on two scales and the odd tables."""

import pytest

from tests.conftest import assert_same_rows, duck
from webtally.plans import session_jobs as J
from webtally.plans import session_sql as R

CASES = [
    ("sessions_typed", R.SESSIONS_TYPED_SQL),
    ("sessions_clean", R.SESSIONS_CLEAN_SQL),
    ("sessions_clean_literal", R.SESSIONS_CLEAN_LITERAL_SQL),
    ("sessions_imputed", R.SESSIONS_IMPUTED_SQL),
    ("session_missing_profile", R.SESSION_MISSING_PROFILE_SQL),
    ("distinct_countries", R.DISTINCT_COUNTRIES_SQL),
    ("distinct_product_names", R.DISTINCT_PRODUCT_NAMES_SQL),
    ("country_normalization_counts", R.COUNTRY_NORMALIZATION_COUNTS_SQL),
    ("revenue_by_country", R.REVENUE_BY_COUNTRY_SQL),
    ("revenue_by_channel_country", R.REVENUE_BY_CHANNEL_COUNTRY_SQL),
    ("top_country", R.TOP_COUNTRY_SQL),
    ("top_channels_in_top_country", R.TOP_CHANNELS_IN_TOP_COUNTRY_SQL),
    ("top_channels_per_country", R.TOP_CHANNELS_PER_COUNTRY_SQL),
    ("daily_channel_revenue", R.DAILY_CHANNEL_REVENUE_SQL),
    ("visitor_averages", R.VISITOR_AVERAGES_SQL),
    ("overall_session_averages", R.OVERALL_SESSION_AVERAGES_SQL),
    ("lingering_visitors", R.LINGERING_VISITORS_SQL),
    ("visitor_time_ranking", R.VISITOR_TIME_RANKING_SQL),
    ("product_totals", R.PRODUCT_TOTALS_SQL),
    ("top_products_by_net_revenue", R.TOP_PRODUCTS_BY_NET_REVENUE_SQL),
    ("product_category_refunds", R.PRODUCT_CATEGORY_REFUNDS_SQL),
    ("channel_visitor_counts", R.CHANNEL_VISITOR_COUNTS_SQL),
    ("currency_code_variants", R.CURRENCY_CODE_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_stated_sql(spark, name, sql, scale):
    from tests.conftest import data_root

    source = f"{data_root()}/{scale}"
    got = getattr(J, name)(spark, source)
    assert_same_rows(got, duck(sql, source, ["web_sessions"]))


def test_lingering_listing_order(spark, sf001):
    rows = J.lingering_visitors(spark, sf001).collect()
    times = [r.avg_time for r in rows]
    assert times == sorted(times, reverse=True)


def test_approx_visitors_within_five_percent(spark, sf001):
    exact = {
        r[0]: r[1]
        for r in duck(
            f"WITH {R.CLEAN_CTE} SELECT country, COUNT(DISTINCT fullVisitorId) FROM clean GROUP BY country",
            sf001, ["web_sessions"],
        )
    }
    got = {r.country: r.approx_visitors for r in J.approx_visitors_per_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_time_quantiles_rank_within_one_percent(spark, sf001):
    values = {}
    for ch, t in duck(f"WITH {R.CLEAN_CTE} SELECT channelGrouping, timeOnSite FROM clean WHERE timeOnSite > 0",
                      sf001, ["web_sessions"]):
        values.setdefault(ch, []).append(t)
    got = J.approx_time_on_site_quantiles(spark, sf001).collect()
    assert {r.channelGrouping for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.channelGrouping])
        n = len(xs)
        assert r.measured_rows == n
        for q, v in ((0.5, r.p50_time), (0.9, r.p90_time)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_column_preview_rows_come_from_input(spark, sf001):
    got = J.session_column_preview(spark, sf001).collect()
    assert len(got) == 5
    assert list(got[0].asDict()) == ["fullVisitorId", "channelGrouping", "time", "country", "city",
                                     "totalTransactionRevenue", "transactions", "timeOnSite", "pageviews",
                                     "sessionQualityDim"]
    source = set(duck("SELECT fullVisitorId, channelGrouping, time, country, city, totalTransactionRevenue, "
                      "transactions, timeOnSite, pageviews, sessionQualityDim FROM web_sessions",
                      sf001, ["web_sessions"]))
    assert all(tuple(r) in source for r in got)


def test_case_run_answers_three_questions(spark, sf001):
    got = J.session_case_run(spark, sf001).groupBy("question").count().collect()
    counts = {r.question: r["count"] for r in got}
    assert counts["top_channels_in_top_country"] == 5
    assert counts["top_products_by_net_revenue"] == 10
    assert counts["lingering_visitors"] > 0


def test_adhoc_sql_runs_over_cleaned_table(spark, sf001):
    rows = J.session_sql_adhoc(spark, sf001, "WITH t AS (SELECT country FROM sessions) SELECT COUNT(*) AS n FROM t").collect()
    expected = duck(f"WITH {R.CLEAN_CTE} SELECT COUNT(*) FROM clean", sf001, ["web_sessions"])[0][0]
    assert rows[0].n == expected


def test_written_rankings_keep_their_order(spark, sf001):
    top = J.top_channels_in_top_country(spark, sf001).collect()
    expected = duck(R.TOP_CHANNELS_IN_TOP_COUNTRY_SQL + " ORDER BY r DESC, channelGrouping ASC NULLS LAST",
                    sf001, ["web_sessions"])
    assert [tuple(r) for r in top] == expected
    assert top[0].asDict().keys() == {"channelGrouping", "country", "total_revenue"}
    products = [r.net_revenue for r in J.top_products_by_net_revenue(spark, sf001).collect()]
    assert products == sorted(products, reverse=True)
