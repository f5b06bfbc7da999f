"""Crawl catalog jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding `crawl_plan`,
`responses`, `prior_catalog` and `skip_ledgers` as Parquet, and returns a
DataFrame. Jobs that deliver files (catalog CSV, ledgers, reports) write them
under a new run folder of the work root and return what they wrote.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.money import format_percent
from webtally.functions.urls import is_listing_url
from webtally.operators.batches import union_batches
from webtally.plans import catalog as C
from webtally.plans import search_index
from webtally.sources.catalog_files import read_catalog, write_catalog
from webtally.sources.ledgers import write_ledger_files, write_ledgers
from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder, write_parquet


def _plan(spark, source_dir):
    return read_table(spark, source_dir, "crawl_plan")


def _responses(spark, source_dir):
    return read_table(spark, source_dir, "responses")


def _prior(spark, source_dir):
    return read_table(spark, source_dir, "prior_catalog")


def _ledgers(spark, source_dir):
    return read_table(spark, source_dir, "skip_ledgers")


def _run(spark, source_dir) -> C.CrawlRun:
    return C.CrawlRun(_plan(spark, source_dir), C.reduce_responses(_responses(spark, source_dir)))


def _listings(spark, source_dir) -> C.CrawlRun:
    """The steps that need listing pages only; detail pages are neither parsed nor moved."""
    responses = _responses(spark, source_dir)
    return C.CrawlRun(_plan(spark, source_dir), C.reduce_responses(responses.where(is_listing_url(responses["url"]))))


def crawl_frontier(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.crawl_frontier(_plan(spark, source_dir))


def pending_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.pending_pages(C.crawl_frontier(_plan(spark, source_dir)), C.completed_levels(_prior(spark, source_dir)))


def latest_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.latest_responses(_responses(spark, source_dir))


def response_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.response_outcomes(_responses(spark, source_dir))


def listing_page_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return _listings(spark, source_dir).links


def listing_page_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _listings(spark, source_dir).outcomes


def listing_skips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _listings(spark, source_dir).skips


def skip_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _listings(spark, source_dir)
    return C.skip_totals(run.plan, run.skips)


def deduped_level_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return _listings(spark, source_dir).deduped


def detail_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _run(spark, source_dir)
    return C.detail_titles(run.links, run.reduced)


def _catalog(spark, source_dir) -> DataFrame:
    return _run(spark, source_dir).catalog


def catalog_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.catalog_quality(_catalog(spark, source_dir))


def untitled_catalog_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.untitled_entries(_catalog(spark, source_dir))


def catalog_title_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.title_collisions(_catalog(spark, source_dir))


def cross_level_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.cross_level_links(_listings(spark, source_dir).deduped)


def catalog_changes_vs_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes since the earlier catalog; only the levels that it holds are built."""
    prior, plan = _prior(spark, source_dir), _plan(spark, source_dir)
    known = plan.join(C.completed_levels(prior), ["base_url", "level"], "left_semi")
    return C.changes_vs_prior(prior, C.catalog_build(known, _responses(spark, source_dir)))


def catalog_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earlier and the fresh catalog published as one, written as a table."""
    published = C.publish_catalog(_catalog(spark, source_dir), _prior(spark, source_dir))
    return write_parquet(published, run_folder(spark, "catalog_publish"))


def skip_ledger_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.skip_ledger_rows(_ledgers(spark, source_dir))


def skip_ledger_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old ledgers merged with this run's skips; also written as one JSON document per site."""
    run = _listings(spark, source_dir)
    merged = C.skip_ledger_merge(C.skip_ledger_rows(_ledgers(spark, source_dir)), run.skips, run.plan)
    base = run_folder(spark, "skip_ledger_merge")
    merged = write_parquet(merged, f"{base}/merged")
    write_ledgers(C.ledger_documents(merged), f"{base}/ledgers")
    return merged


@dataclass
class CatalogOutputs:
    """What a catalog build wrote, each read back from its files."""

    catalog: DataFrame
    skips: DataFrame
    ledgers: DataFrame
    quality: DataFrame


def build_catalog_outputs(spark: SparkSession, plan: DataFrame, responses: DataFrame, base: str) -> CatalogOutputs:
    """Materialize the compact fetch table once, then write catalog, ledgers and reports.

    Writes under `base`: `reduced/` (Parquet), `catalog/` (CSV per site and
    level; empty levels write nothing), `ledgers/` (one JSON ledger per site,
    as a table and as `ledger_files/`), `quality/` (records and N/A rate per
    level) and `skips/` (skipped listing pages with the reason).
    """
    reduced = write_parquet(C.reduce_responses(responses), f"{base}/reduced")
    run = C.CrawlRun(plan, reduced)
    write_catalog(run.catalog, f"{base}/catalog")
    catalog = read_catalog(spark, f"{base}/catalog")
    skips = write_parquet(run.skips, f"{base}/skips")
    no_old = spark.createDataFrame([], "base_url string, level int, page int")
    ledgers = write_ledgers(C.ledger_documents(C.skip_ledger_merge(no_old, skips, plan)), f"{base}/ledgers")
    write_ledger_files(ledgers, f"{base}/ledger_files")
    quality = C.catalog_quality(catalog)
    quality = write_parquet(quality.withColumn("na_percent_shown", format_percent(F.col("na_percent"))),
                            f"{base}/quality")
    return CatalogOutputs(catalog=catalog, skips=skips, ledgers=ledgers, quality=quality)


def catalog_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the catalog, its ledger and reports; return the written catalog."""
    base = run_folder(spark, "catalog_build")
    return build_catalog_outputs(spark, _plan(spark, source_dir), _responses(spark, source_dir), base).catalog


def resume_catalog(spark: SparkSession, plan: DataFrame, responses: DataFrame, prior: DataFrame,
                   ledgers: DataFrame, catalog_root: str, ledger_path: str) -> DataFrame:
    """Restart a stopped crawl, writing only what is new.

    Completed levels (any prior row) are kept exactly as stored and not
    recomputed; their files are never touched. Only pending levels are built
    and written, under the new `catalog_root`. The old ledger, merged with
    the new skips of pending pages, goes to the new `ledger_path`. Returns
    the whole catalog: prior rows of completed levels plus the new rows.
    """
    completed = C.completed_levels(prior)
    pending_plan = plan.join(completed, ["base_url", "level"], "left_anti")
    reduced = C.parse_for_levels(pending_plan, responses, run_folder(spark, "parsed_responses"))
    run = C.CrawlRun(pending_plan, reduced)
    write_catalog(run.catalog, catalog_root)
    merged = C.skip_ledger_merge(C.skip_ledger_rows(ledgers), run.skips, plan)
    write_ledgers(C.ledger_documents(merged), ledger_path)
    return union_batches(prior.select("base_url", "level", "title", "link"), read_catalog(spark, catalog_root))


def catalog_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_folder(spark, "catalog_resume")
    return resume_catalog(
        spark, _plan(spark, source_dir), _responses(spark, source_dir), _prior(spark, source_dir),
        _ledgers(spark, source_dir), f"{base}/catalog", f"{base}/ledgers",
    )


def catalog_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the stored catalog as CSV per site and level, then read every level back."""
    root = f"{run_folder(spark, 'catalog_csv_roundtrip')}/catalog"
    write_catalog(_prior(spark, source_dir).select("base_url", "level", "title", "link"), root)
    return read_catalog(spark, root)


def crawl_batch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site, level and batch of ten listing pages: planned, productive and skipped pages."""
    return C.batch_outcomes(_listings(spark, source_dir).outcomes)


def catalog_level_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog size and share of untitled entries per level, in the earlier run and in the fresh build."""
    return C.level_trend(_prior(spark, source_dir), _catalog(spark, source_dir))


def refetch_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing and detail pages that the crawl still lacks; detail pages are not parsed for it."""
    return C.refetch_queue(_listings(spark, source_dir), _responses(spark, source_dir))


def catalog_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The entries of the fresh catalog by the words of their titles and detail pages, written as a table."""
    return search_index.build_index(_catalog(spark, source_dir), _responses(spark, source_dir), run_folder(spark, "search_index"))
