"""Whole-job properties: resume equals a full run, pages are accounted for, means are kept."""

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from webtally.operators.cleaning import impute_zero_with_mean
from webtally.plans import catalog_jobs
from webtally.plans import catalog as C
from webtally.plans.session_jobs import cleaned_sessions
from webtally.sources.tables import read_table


def test_resume_from_part_of_a_fresh_build_equals_the_full_build(spark, sf001, tmp_path):
    plan = read_table(spark, sf001, "crawl_plan")
    responses = read_table(spark, sf001, "responses")
    full = [tuple(r) for r in C.catalog_build(plan, responses).collect()]
    done_levels = {(b, lv) for b, lv, _, _ in full if lv in (1, 3)}
    prior_rows = [r for r in full if (r[0], r[1]) in done_levels]
    prior = spark.createDataFrame(prior_rows, "base_url string, level int, title string, link string")
    no_ledgers = spark.createDataFrame([], "base_url string, written_at timestamp, ledger_json string")
    resumed = catalog_jobs.resume_catalog(spark, plan, responses, prior, no_ledgers,
                                          str(tmp_path / "catalog"), str(tmp_path / "ledgers"))
    assert_same_rows(resumed, full)


def test_every_planned_page_gives_links_or_is_skipped(spark, sf001):
    run = catalog_jobs._run(spark, sf001)
    frontier = {tuple(r) for r in run.frontier.select("base_url", "level", "page").collect()}
    with_links = {tuple(r) for r in run.outcomes.where("outcome = 'links'").select("base_url", "level", "page").collect()}
    skipped = {tuple(r) for r in run.skips.select("base_url", "level", "page").collect()}
    assert with_links | skipped == frontier
    assert not with_links & skipped
    linked_pages = {tuple(r) for r in run.links.select("base_url", "level", "page").distinct().collect()}
    assert linked_pages == with_links


def test_imputation_keeps_the_nonzero_mean(spark, sf001):
    clean = cleaned_sessions(spark, sf001)
    cols = ["timeOnSite", "pageviews", "sessionQualityDim"]
    before = clean.agg(*[F.avg(F.nullif(F.col(c), F.lit(0.0))).alias(c) for c in cols]).first()
    after = impute_zero_with_mean(clean).agg(*[F.avg(c).alias(c) for c in cols]).first()
    for c in cols:
        assert abs(before[c] - after[c]) <= 1e-9 * abs(before[c])
    assert impute_zero_with_mean(clean).where(" OR ".join(f"{c} = 0" for c in cols)).count() == 0
