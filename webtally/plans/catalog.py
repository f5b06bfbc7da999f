"""Crawl catalog: from a crawl plan and stored fetches to a title-and-link catalog.

Inputs are tables: `plan (base_url, level, max_page)`, `responses (url,
fetched_at, status, html)` holding every fetch attempt, and for resumed runs
the earlier catalog and skip ledgers. Fetching is not part of these jobs;
they decide, page by page, what the stored fetches yield.

Page bodies are parsed once per attempt, before any shuffle, and reduced to
the listing-row onclicks and title candidates (`reduce_responses`). Every
later join and aggregation moves only those compact rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions.money import percentage
from webtally.functions.urls import LISTING_TEMPLATE, listing_url, onclick_link
from webtally.operators.html_extract import scan_pages, title_cascade
from webtally.sources.workspace import write_parquet

# Body text that marks a fetched page as a block or bot-check page.
BLOCK_MARKERS = ("Access Denied", "Robot or Virus Scan")

OK, FETCH_ERROR, BLOCKED, NO_ROWS, NO_LINKS, LINKS = "ok", "fetch_error", "blocked", "no_rows", "no_links", "links"
UNTITLED = "N/A"


# ---------------------------------------------------------------- planning


def crawl_frontier(plan: DataFrame, template: str = LISTING_TEMPLATE, batch_size: int = 10,
                   chunk_pages: int = 100_000) -> DataFrame:
    """One row per planned listing page 1..max_page, with its URL and batch number.

    A max_page of 0 or less gives no pages (checked before `sequence`, which
    would count down). Repeated plan rows collapse. Each level is cut into
    chunks of `chunk_pages` pages that are spread over tasks before the pages
    are generated, so one very large level is not generated by one task.
    """
    levels = plan.select("base_url", "level", "max_page").where(F.col("max_page") >= 1).dropDuplicates(
        ["base_url", "level"]
    )
    last_chunk = F.floor((F.col("max_page") - 1) / chunk_pages).cast("int")
    chunks = levels.select(
        "base_url", "level", "max_page", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk")
    ).repartition(levels.sparkSession.sparkContext.defaultParallelism, "base_url", "level", "_chunk")
    first = F.col("_chunk") * chunk_pages + 1
    last = F.least(F.col("max_page"), (F.col("_chunk") + 1) * chunk_pages)
    pages = chunks.select("base_url", "level", F.explode(F.sequence(first, last)).alias("page"))
    return pages.select(
        "base_url", "level", "page",
        listing_url(F.col("base_url"), F.col("level"), F.col("page"), template).alias("url"),
        F.floor((F.col("page") - 1) / batch_size).cast("int").alias("batch"),
    )


def completed_levels(prior_catalog: DataFrame) -> DataFrame:
    """(base_url, level) pairs an earlier run wrote at least one catalog row for."""
    return prior_catalog.select("base_url", "level").distinct()


def pending_pages(frontier: DataFrame, completed: DataFrame) -> DataFrame:
    """Frontier pages of levels that are not completed; completed levels never re-run."""
    return frontier.join(completed, ["base_url", "level"], "left_anti")


# ---------------------------------------------------------------- fetch store


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest attempt (greatest fetched_at) per URL; identical repeats collapse.

    Planned as a per-URL group limit of one, applied before and after the
    shuffle, so repeated attempts are dropped early.
    """
    return _latest_attempts(responses.select("url", "fetched_at", "status", "html"))


def _latest_attempts(attempts: DataFrame) -> DataFrame:
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    return attempts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fetch_outcome(status: Column, html: Column, markers=BLOCK_MARKERS) -> Column:
    """'fetch_error' for no status or a non-2xx one; 'blocked' when the body holds a
    block marker (case-sensitive, anywhere); else 'ok'. NULL html counts as empty."""
    body = F.coalesce(html, F.lit(""))
    blocked = F.lit(False)
    for m in markers:
        blocked = blocked | body.contains(m)
    return (
        F.when(status.isNull() | ~status.between(200, 299), F.lit(FETCH_ERROR))
        .when(blocked, F.lit(BLOCKED))
        .otherwise(F.lit(OK))
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome of each URL's latest fetch; attempts are classified first, so that no page body is shuffled."""
    outcomes = responses.select("url", "fetched_at", "status", fetch_outcome(F.col("status"), F.col("html")).alias("outcome"))
    return _latest_attempts(outcomes).select("url", "status", "outcome")


def parse_attempts(responses: DataFrame) -> DataFrame:
    """Every fetch attempt classified and, when usable, parsed; a narrow step with no shuffle.

    Columns: url, fetched_at, status, outcome, parsed (struct of listing-row
    onclicks and title candidates; NULL unless the outcome is 'ok').
    """
    classified = responses.select(
        "url", "fetched_at", "status", fetch_outcome(F.col("status"), F.col("html")).alias("outcome"), "html"
    )
    return classified.select(
        "url", "fetched_at", "status", "outcome",
        scan_pages(F.when(F.col("outcome") == OK, F.coalesce(F.col("html"), F.lit("")))).alias("parsed"),
    )


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """The latest parsed attempt per URL (attempts equal in url and fetched_at are identical)."""
    latest = attempts.groupBy("url").agg(
        F.max_by(F.struct("fetched_at", "status", "outcome", "parsed"), "fetched_at").alias("_last")
    )
    return latest.select("url", "_last.fetched_at", "_last.status", "_last.outcome", "_last.parsed")


def reduce_responses(responses: DataFrame) -> DataFrame:
    """Latest attempt per URL with its outcome and parsed page.

    Each attempt is parsed where it sits, then only the compact rows are
    shuffled to pick the latest per URL, so page bodies never move.
    """
    return latest_attempts(parse_attempts(responses))


# ---------------------------------------------------------------- listing pages


def listing_pages(frontier: DataFrame, reduced: DataFrame) -> DataFrame:
    """Frontier pages with the outcome of their latest fetch (no stored fetch: 'fetch_error')."""
    return frontier.join(reduced.select("url", "outcome", "parsed"), "url", "left").select(
        "base_url", "level", "page", "url",
        F.coalesce(F.col("outcome"), F.lit(FETCH_ERROR)).alias("fetch"),
        F.col("parsed.rows").alias("rows"),
    )


def listing_page_links(pages: DataFrame) -> DataFrame:
    """Detail links of usable listing pages with their 1-based row position.

    Rows whose onclick is empty or has no quote give no link and no row, but
    still count in the positions.
    """
    rows = pages.where(F.col("fetch") == OK).select(
        "base_url", "level", "page", F.posexplode("rows").alias("_i", "onclick")
    )
    return rows.select(
        "base_url", "level", "page", (F.col("_i") + 1).cast("int").alias("pos"),
        onclick_link(F.col("base_url"), F.col("onclick")).alias("link"),
    ).where(F.col("link").isNotNull())


def listing_page_outcomes(pages: DataFrame) -> DataFrame:
    """Per planned page: 'links', or why it was skipped, with row and link counts."""
    link_count = F.aggregate(
        F.coalesce(F.col("rows"), F.array().cast("array<string>")),
        F.lit(0),
        lambda acc, onclick: acc + F.when(F.get(F.split(onclick, "'"), 1).isNotNull(), 1).otherwise(0),
    )
    ok = F.col("fetch") == OK
    n_rows = F.size(F.coalesce(F.col("rows"), F.array().cast("array<string>")))
    outcome = (
        F.when(~ok, F.col("fetch"))
        .when(n_rows == 0, F.lit(NO_ROWS))
        .when(link_count == 0, F.lit(NO_LINKS))
        .otherwise(F.lit(LINKS))
    )
    return pages.select(
        "base_url", "level", "page", outcome.alias("outcome"),
        F.when(ok, n_rows).cast("int").alias("rows_matched"),
        F.when(ok, link_count).otherwise(0).cast("int").alias("links"),
    )


def listing_skips(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") != LINKS).select(
        "base_url", "level", "page", F.col("outcome").alias("reason")
    )


def skip_totals(plan: DataFrame, skips: DataFrame) -> DataFrame:
    """Per site: skipped listing pages (0 when none) and planned pages."""
    planned = (
        plan.dropDuplicates(["base_url", "level"])
        .groupBy("base_url")
        .agg(F.sum(F.greatest(F.col("max_page"), F.lit(0))).cast("long").alias("planned_pages"))
    )
    skipped = skips.groupBy("base_url").agg(F.count(F.lit(1)).alias("skipped_pages"))
    return planned.join(skipped, "base_url", "left").select(
        "base_url", F.coalesce(F.col("skipped_pages"), F.lit(0)).cast("long").alias("skipped_pages"), "planned_pages"
    )


def deduped_level_links(links: DataFrame) -> DataFrame:
    """Each link once per site and level, at its smallest (page, pos)."""
    first = links.groupBy("base_url", "level", "link").agg(F.min(F.struct("page", "pos")).alias("_first"))
    return first.select(
        "base_url", "level", "link", F.col("_first.page").alias("first_page"), F.col("_first.pos").alias("first_pos")
    )


# ---------------------------------------------------------------- detail pages


def _title(outcome: Column, parsed: Column) -> Column:
    return F.when(outcome == OK, title_cascade(parsed)).otherwise(F.lit(UNTITLED))


def detail_titles(links: DataFrame, reduced: DataFrame) -> DataFrame:
    """Title of every distinct linked page; 'N/A' when its fetch is missing or unusable."""
    distinct = links.select("link").distinct()
    joined = distinct.join(reduced.select(F.col("url").alias("link"), "outcome", "parsed"), "link", "left")
    return joined.select("link", _title(F.col("outcome"), F.col("parsed")).alias("title"))


def catalog_from(deduped: DataFrame, reduced: DataFrame) -> DataFrame:
    """Catalog rows: every deduplicated link with its detail title (never dropped)."""
    joined = deduped.join(reduced.select(F.col("url").alias("link"), "outcome", "parsed"), "link", "left")
    return joined.select("base_url", "level", _title(F.col("outcome"), F.col("parsed")).alias("title"), "link")


class CrawlRun:
    """The relational steps of one catalog build, shared by its reports.

    `reduced` is the compact latest-fetch table; pass a materialized copy to
    parse each page only once across the catalog, ledger and reports.
    """

    def __init__(self, plan: DataFrame, reduced: DataFrame, template: str = LISTING_TEMPLATE):
        self.plan = plan
        self.reduced = reduced
        self.frontier = crawl_frontier(plan, template)
        self.pages = listing_pages(self.frontier, reduced)
        self.links = listing_page_links(self.pages)
        self.outcomes = listing_page_outcomes(self.pages)
        self.skips = listing_skips(self.outcomes)
        self.deduped = deduped_level_links(self.links)
        self.catalog = catalog_from(self.deduped, reduced)


def parse_for_levels(plan: DataFrame, responses: DataFrame, folder: str, template: str = LISTING_TEMPLATE) -> DataFrame:
    """Latest parsed fetch of the listing pages of `plan` and of the pages that they link to.

    Other pages are not parsed. Both parts are written under `folder` (new), the listing pages first,
    because their links tell which detail pages are needed.
    """
    listed = responses.join(crawl_frontier(plan, template).select("url"), "url", "left_semi")
    listings = write_parquet(reduce_responses(listed), f"{folder}/listings")
    links = CrawlRun(plan, listings, template).links.select(F.col("link").alias("url")).distinct()
    linked = responses.join(links.join(listings, "url", "left_anti"), "url", "left_semi")
    return listings.unionByName(write_parquet(reduce_responses(linked), f"{folder}/details"))


def catalog_build(plan: DataFrame, responses: DataFrame, template: str = LISTING_TEMPLATE) -> DataFrame:
    return CrawlRun(plan, reduce_responses(responses), template).catalog


# ---------------------------------------------------------------- reports on a catalog


def catalog_quality(catalog: DataFrame) -> DataFrame:
    """Per site and level: records, exact 'N/A' titles and their percentage."""
    counts = catalog.groupBy("base_url", "level").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("title") == UNTITLED).alias("na_titles"),
    )
    return counts.select(
        "base_url", "level", "records", "na_titles",
        percentage(F.col("na_titles"), F.col("records")).alias("na_percent"),
    )


def untitled_entries(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("title") == UNTITLED)


def title_collisions(catalog: DataFrame) -> DataFrame:
    """Titles (other than 'N/A' and '') shared by two or more links in one site and level."""
    return (
        catalog.where(~F.col("title").isin(UNTITLED, ""))
        .groupBy("base_url", "level", "title")
        .agg(F.count_distinct("link").alias("links"))
        .where(F.col("links") >= 2)
    )


def cross_level_links(catalog: DataFrame) -> DataFrame:
    """Links listed under two or more levels of a site, with those levels ascending."""
    return (
        catalog.groupBy("base_url", "link")
        .agg(F.sort_array(F.collect_set("level")).alias("levels"))
        .where(F.size("levels") >= 2)
    )


def changes_vs_prior(prior: DataFrame, fresh: DataFrame) -> DataFrame:
    """Prior rows whose link vanished from its level or whose title changed (exact text)."""
    current = fresh.select("base_url", "level", "link", F.col("title").alias("current_title"))
    joined = prior.select("base_url", "level", "link", F.col("title").alias("prior_title")).join(
        current, ["base_url", "level", "link"], "left"
    )
    return joined.where(~F.col("prior_title").eqNullSafe(F.col("current_title"))).select(
        "base_url", "level", "link", "prior_title", "current_title"
    )


def publish_catalog(fresh: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per site and link of either catalog, with its best title and highest level.

    The fresh title counts first, then the earlier one of the lowest level that has one; 'N/A', empty and
    missing titles are none. The level is the highest in the fresh catalog, else in the earlier one.
    `listed_now` tells whether the fresh catalog has the link.
    """
    rows = fresh.select("base_url", "link", "level", "title", F.lit(True).alias("now")).unionByName(
        earlier.select("base_url", "link", "level", "title", F.lit(False).alias("now"))
    )
    now, titled = F.col("now"), ~F.col("title").isin(UNTITLED, "")

    def title(known: Column) -> Column:
        return F.min(F.when(known & titled, F.struct("level", "title")))["title"]

    def level(known: Column) -> Column:
        return F.max(F.when(known, F.col("level")))

    return rows.groupBy("base_url", "link").agg(
        F.coalesce(title(now), title(~now), F.lit(UNTITLED)).alias("title"),
        F.coalesce(level(now), level(~now)).alias("level"),
        F.bool_or(now).alias("listed_now"),
    )


# ---------------------------------------------------------------- skip ledgers

LEDGER_TYPE = "array<map<string,array<int>>>"


def skip_ledger_rows(ledgers: DataFrame) -> DataFrame:
    """Ledger JSON (level text -> page numbers) to distinct (base_url, level, page) rows.

    Text that is not a JSON object of that shape gives no rows for its site.
    """
    # Read as the only element of an array and as the only value of an object: text around the ledger
    # that would close one of them early leaves the other invalid.
    strict = {"allowSingleQuotes": "false"}
    parsed = ledgers.select(
        "base_url",
        F.from_json(F.concat(F.lit("["), "ledger_json", F.lit("]")), LEDGER_TYPE, strict).alias("_all"),
        F.from_json(F.concat(F.lit('{"l":'), "ledger_json", F.lit("}")), "map<string,map<string,array<int>>>", strict).alias("_only"),
    )
    whole = parsed.where((F.size("_all") == 1) & (F.size("_only") == 1))
    levels = whole.select("base_url", F.explode(F.col("_all")[0]).alias("_level", "_pages"))
    pages = levels.select(
        "base_url", F.col("_level").try_cast("int").alias("level"), F.explode("_pages").alias("page")
    )
    return pages.where(F.col("level").isNotNull() & F.col("page").isNotNull()).distinct()


def skip_ledger_merge(ledger_rows: DataFrame, skips: DataFrame, plan: DataFrame) -> DataFrame:
    """One sorted, distinct page list per (base_url, level) of the plan or the old ledger.

    Pages stay listed once skipped, even if they succeed now. Each list is
    bounded by the level's page count.
    """
    pages = ledger_rows.select("base_url", "level", "page").unionByName(skips.select("base_url", "level", "page"))
    listed = pages.distinct().groupBy("base_url", "level").agg(F.sort_array(F.collect_list("page")).alias("pages"))
    keys = plan.select("base_url", "level").unionByName(ledger_rows.select("base_url", "level")).distinct()
    return keys.join(listed, ["base_url", "level"], "left").select(
        "base_url", "level", F.coalesce(F.col("pages"), F.array().cast("array<int>")).alias("pages")
    )


def ledger_documents(merged: DataFrame) -> DataFrame:
    """One JSON object per site mapping level text to its pages, empty levels as []."""
    return merged.groupBy("base_url").agg(
        F.to_json(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct(F.col("level").cast("string"), F.col("pages"))))
            )
        ).alias("ledger_json")
    )


def batch_outcomes(outcomes: DataFrame, batch_size: int = 10) -> DataFrame:
    """Crawl progress per site, level and batch of listing pages.

    planned_pages counts the batch's frontier pages, link_pages those that gave
    links, skipped_pages the rest, and links the link-bearing rows before
    de-duplication.
    """
    batch = F.floor((F.col("page") - 1) / batch_size).cast("int")
    return outcomes.groupBy("base_url", "level", batch.alias("batch")).agg(
        F.count(F.lit(1)).alias("planned_pages"),
        F.count_if(F.col("outcome") == LINKS).alias("link_pages"),
        F.count_if(F.col("outcome") != LINKS).alias("skipped_pages"),
        F.sum("links").cast("long").alias("links"),
    )


def level_trend(prior: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows and percentage of untitled rows per site and level in two catalogs; 0 where a catalog has no rows."""
    rows = prior.select("base_url", "level", "title", F.lit(True).alias("old")).union(
        catalog.select("base_url", "level", "title", F.lit(False))
    )
    old, untitled = F.col("old"), F.coalesce(F.col("title") == UNTITLED, F.lit(False))
    counts = rows.groupBy("base_url", "level").agg(
        F.count_if(old).alias("prior_records"), F.count_if(~old).alias("current_records"),
        F.count_if(old & untitled).alias("prior_na"), F.count_if(~old & untitled).alias("current_na"),
    )
    return counts.select(
        "base_url", "level", "prior_records", "current_records",
        *[percentage(F.col(f"{run}_na"), F.col(f"{run}_records")).alias(f"{run}_na_percent") for run in ("prior", "current")],
    )


def refetch_queue(run: CrawlRun, responses: DataFrame) -> DataFrame:
    """Each url to fetch again, once: skipped listing pages and linked detail pages without a usable latest fetch.

    reason is why the page is lacking; attempts counts its fetches so far. A page that is both kinds counts
    as a listing page.
    """
    listings = run.skips.join(run.frontier, ["base_url", "level", "page"]).select("url", F.lit("listing").alias("kind"), "reason")
    outcomes = response_outcomes(responses).select("url", "outcome")
    details = run.links.select(F.col("link").alias("url")).distinct().join(outcomes, "url", "left").select(
        "url", F.lit("detail").alias("kind"), F.coalesce("outcome", F.lit(FETCH_ERROR)).alias("reason")
    ).where(F.col("reason") != OK)
    lacking = listings.union(details).groupBy("url").agg(F.max(F.struct("kind", "reason")).alias("page"))
    fetches = responses.select("url", "fetched_at").distinct().groupBy("url").agg(
        F.count("fetched_at").alias("attempts"), F.max("fetched_at").alias("last_fetched_at")
    )
    return lacking.join(fetches, "url", "left").select(
        "url", "page.kind", "page.reason", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_fetched_at"
    )
