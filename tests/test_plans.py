"""Plan properties that keep the jobs scalable, and results that must not depend on layout."""

import io
from contextlib import redirect_stdout

import pytest

from tests.conftest import assert_same_rows
from webtally.plans import catalog_jobs, session_jobs, text_jobs

SESSION_JOBS = [
    "sessions_typed", "sessions_clean_literal", "sessions_imputed", "session_missing_profile",
    "distinct_countries", "country_normalization_counts", "revenue_by_channel_country",
    "top_channels_per_country", "daily_channel_revenue", "visitor_averages", "overall_session_averages",
    "visitor_time_ranking", "product_totals", "product_category_refunds", "channel_visitor_counts",
    "approx_visitors_per_country", "approx_time_on_site_quantiles",
]
CATALOG_JOBS = [
    "crawl_frontier", "pending_pages", "latest_responses", "response_outcomes", "listing_page_links",
    "listing_page_outcomes", "skip_totals", "deduped_level_links", "detail_titles", "catalog_quality",
    "catalog_title_collisions", "cross_level_links", "catalog_changes_vs_prior", "skip_ledger_rows",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", SESSION_JOBS)
def test_session_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(session_jobs, name)(spark, sf0001))
    assert not any(f in plan for f in FORBIDDEN)
    assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_catalog_plans_use_python_only_to_scan_pages(spark, sf0001, name):
    plan = _plan(getattr(catalog_jobs, name)(spark, sf0001))
    assert not any(f in plan for f in FORBIDDEN)
    for line in plan.splitlines():
        if line.startswith("Arguments: [_") or "pythonUDF" in line and "Arguments" in line:
            assert "_scan_pages" in line


def test_session_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(session_jobs.revenue_by_country(spark, sf0001))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema == ["ReadSchema: struct<country:string,totalTransactionRevenue:string,productPrice:string>"]


@pytest.mark.parametrize("partitions", ["1", "3", "64"])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = {
        "visitor_time_ranking": [tuple(r) for r in session_jobs.visitor_time_ranking(spark, sf001).collect()],
        "channel_visitor_counts": [tuple(r) for r in session_jobs.channel_visitor_counts(spark, sf001).collect()],
        "deduped_level_links": [tuple(r) for r in catalog_jobs.deduped_level_links(spark, sf001).collect()],
        "text_class_counts": [tuple(r) for r in text_jobs.text_class_counts(spark, sf001).collect()],
    }
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same_rows(session_jobs.visitor_time_ranking(spark, sf001), expected["visitor_time_ranking"])
        assert_same_rows(session_jobs.channel_visitor_counts(spark, sf001), expected["channel_visitor_counts"])
        assert_same_rows(catalog_jobs.deduped_level_links(spark, sf001), expected["deduped_level_links"])
        assert_same_rows(text_jobs.text_class_counts(spark, sf001), expected["text_class_counts"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_resume_on_its_own_output_changes_nothing(spark, sf001, tmp_path):
    from webtally.sources.tables import read_table

    plan = read_table(spark, sf001, "crawl_plan")
    responses = read_table(spark, sf001, "responses")
    prior = read_table(spark, sf001, "prior_catalog")
    ledgers = read_table(spark, sf001, "skip_ledgers")
    first = catalog_jobs.resume_catalog(spark, plan, responses, prior, ledgers,
                                        str(tmp_path / "c1"), str(tmp_path / "l1"))
    first_rows = [tuple(r) for r in first.collect()]
    again = catalog_jobs.resume_catalog(spark, plan, responses, spark.createDataFrame(first_rows, first.schema),
                                        ledgers, str(tmp_path / "c2"), str(tmp_path / "l2"))
    assert_same_rows(again, first_rows)
