"""Crawl catalog jobs against the plain-Python version, on sf0.01 and the odd tables."""

import pytest

from tests import brute_catalog as B
from tests.conftest import assert_same_rows, data_root, duck
from webtally.plans import catalog_jobs as J
from webtally.plans import catalog_sql as R

SCALES = ["sf0.01", "odd"]
TABLES = ["crawl_plan", "responses", "prior_catalog", "skip_ledgers"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    source = f"{data_root()}/{request.param}"
    return source, B.Crawl(source)


SQL_CASES = [
    ("crawl_frontier", R.CRAWL_FRONTIER_SQL),
    ("pending_pages", R.PENDING_PAGES_SQL),
    ("latest_responses", R.LATEST_RESPONSES_SQL),
    ("response_outcomes", R.RESPONSE_OUTCOMES_SQL),
    ("skip_ledger_rows", R.SKIP_LEDGER_ROWS_SQL),
    ("catalog_csv_roundtrip", R.CATALOG_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_stated_sql(spark, scale, name, sql):
    source, _ = scale
    got = getattr(J, name)(spark, source)
    if name == "latest_responses":
        got = got.drop("fetched_at")
        sql = f"SELECT url, status, html FROM ({sql})"
    assert_same_rows(got, duck(sql, source, TABLES))


def test_ledger_rows_match_python_json(spark, scale):
    source, _ = scale
    assert_same_rows(J.skip_ledger_rows(spark, source), B.ledger_rows(B.load(source, "skip_ledgers")))


def test_listing_links(spark, scale):
    source, crawl = scale
    assert_same_rows(J.listing_page_links(spark, source), crawl.links)


def test_listing_outcomes(spark, scale):
    source, crawl = scale
    assert_same_rows(J.listing_page_outcomes(spark, source), crawl.outcomes)


def test_listing_skips_and_totals(spark, scale):
    source, crawl = scale
    assert_same_rows(J.listing_skips(spark, source), crawl.skips)
    planned, skipped = {}, {}
    for r in crawl.plan:
        planned[r["base_url"]] = planned.get(r["base_url"], 0) + max(r["max_page"], 0)
    for b, *_ in crawl.skips:
        skipped[b] = skipped.get(b, 0) + 1
    assert_same_rows(J.skip_totals(spark, source), [(b, skipped.get(b, 0), n) for b, n in planned.items()])


def test_deduped_links_and_titles(spark, scale):
    source, crawl = scale
    assert_same_rows(J.deduped_level_links(spark, source), crawl.deduped)
    assert_same_rows(J.detail_titles(spark, source), list(crawl.titles.items()))


def test_catalog_and_reports(spark, scale):
    source, crawl = scale
    assert_same_rows(J.catalog_build(spark, source), crawl.catalog)
    assert_same_rows(J.catalog_quality(spark, source), B.quality(crawl.catalog))
    assert_same_rows(J.untitled_catalog_entries(spark, source), [r for r in crawl.catalog if r[2] == "N/A"])


def test_collisions_and_cross_level(spark, scale):
    source, crawl = scale
    by_title, by_link = {}, {}
    for b, lv, t, ln in crawl.catalog:
        if t not in ("N/A", ""):
            by_title.setdefault((b, lv, t), set()).add(ln)
        by_link.setdefault((b, ln), set()).add(lv)
    assert_same_rows(J.catalog_title_collisions(spark, source),
                     [(*k, len(v)) for k, v in by_title.items() if len(v) >= 2])
    assert_same_rows(J.cross_level_links(spark, source),
                     [(*k, sorted(v)) for k, v in by_link.items() if len(v) >= 2])


def test_changes_vs_prior(spark, scale):
    source, crawl = scale
    fresh = {(b, lv, ln): t for b, lv, t, ln in crawl.catalog}
    expected = []
    for r in B.load(source, "prior_catalog"):
        cur = fresh.get((r["base_url"], r["level"], r["link"]))
        if cur != r["title"]:
            expected.append((r["base_url"], r["level"], r["link"], r["title"], cur))
    assert_same_rows(J.catalog_changes_vs_prior(spark, source), sorted(set(expected)))


def test_ledger_merge(spark, scale):
    source, crawl = scale
    pages = {}
    for b, lv, p in B.ledger_rows(B.load(source, "skip_ledgers")):
        pages.setdefault((b, lv), set()).add(p)
    for b, lv, p, _ in crawl.skips:
        pages.setdefault((b, lv), set()).add(p)
    for r in crawl.plan:
        pages.setdefault((r["base_url"], r["level"]), set())
    assert_same_rows(J.skip_ledger_merge(spark, source), [(*k, sorted(v)) for k, v in pages.items()])


def test_resume_keeps_completed_levels_and_builds_the_rest(spark, scale):
    source, crawl = scale
    prior = B.load(source, "prior_catalog")
    done = {(r["base_url"], r["level"]) for r in prior}
    expected = {(r["base_url"], r["level"], r["title"], r["link"]) for r in prior}
    expected |= {row for row in crawl.catalog if (row[0], row[1]) not in done}
    assert_same_rows(J.catalog_resume(spark, source), sorted(expected))


def test_batch_outcomes(spark, scale):
    source, crawl = scale
    agg = {}
    for b, lv, page, outcome, _, links in crawl.outcomes:
        k = (b, lv, (page - 1) // 10)
        planned, ok, skipped, n = agg.get(k, (0, 0, 0, 0))
        agg[k] = (planned + 1, ok + (outcome == "links"), skipped + (outcome != "links"), n + links)
    assert_same_rows(J.crawl_batch_outcomes(spark, source), [(*k, *v) for k, v in agg.items()])


def test_level_trend(spark, scale):
    source, crawl = scale
    levels = {}
    prior = [(r["base_url"], r["level"], r["title"]) for r in B.load(source, "prior_catalog")]
    for run, rows in enumerate((prior, crawl.catalog)):
        for base, level, title, *_ in rows:
            counts = levels.setdefault((base, level), [0, 0, 0, 0])
            counts[run] += 1
            counts[2 + run] += title == "N/A"
    expected = [(*k, a, b, 100 * x / max(a, 1), 100 * y / max(b, 1)) for k, (a, b, x, y) in levels.items()]
    assert_same_rows(J.catalog_level_trend(spark, source), expected)


def test_refetch_queue(spark, scale):
    source, crawl = scale
    fetched = {}
    for r in B.load(source, "responses"):
        fetched.setdefault(r["url"], set()).add(r["fetched_at"])
    outcomes = {r.url: r.outcome for r in J.response_outcomes(spark, source).collect()}
    urls = {(r.base_url, r.level, r.page): r.url for r in J.crawl_frontier(spark, source).collect()}
    links = {r.link for r in J.listing_page_links(spark, source).collect()}
    queue = {ln: ("detail", outcomes.get(ln, "fetch_error")) for ln in links if outcomes.get(ln) != "ok"}
    queue |= {urls[b, level, page]: ("listing", reason) for b, level, page, reason in crawl.skips}
    got = {r.url: r for r in J.refetch_queue(spark, source).collect()}
    assert {u: (r.kind, r.reason, r.attempts) for u, r in got.items()} == {u: (*v, len(fetched.get(u, ()))) for u, v in queue.items()}
    assert all((r.last_fetched_at is None) == (r.attempts == 0) for r in got.values())
