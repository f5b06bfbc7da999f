"""Streaming jobs: several micro-batches, a stop and a resume, then the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests import brute_catalog as B
from tests.conftest import assert_same_rows
from webtally.plans import catalog_jobs, session_jobs, text_jobs
from webtally.sources.sessions import SESSION_COLUMNS
from webtally.streaming import catalog as SC
from webtally.streaming import jobs
from webtally.streaming import sessions as SS
from webtally.streaming import texts as ST
from webtally.streaming.common import parquet_stream


def _split(source_dir, table, parts, order_by=None):
    """Write the table as `parts` files in a new folder; returns (folder, file tables)."""
    t = pq.read_table(f"{source_dir}/{table}.parquet")
    if order_by:
        t = t.sort_by(order_by)
    n = t.num_rows
    chunks = [t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    return tempfile.mkdtemp(prefix=f"stream-{table}-"), chunks


def _arrive(folder, chunks, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-work-")


def test_country_revenue_resumes_without_double_counting(spark, sf001, work):
    folder, chunks = _split(sf001, "web_sessions", 4)
    schema = spark.read.parquet(f"{sf001}/web_sessions.parquet").schema
    _arrive(folder, chunks, 0, 2)
    stream = parquet_stream(spark, folder, schema, max_files_per_trigger=1)
    SS.country_revenue(spark, stream, f"{work}/cp", f"{work}/changes")
    _arrive(folder, chunks, 2, 4)
    stream = parquet_stream(spark, folder, schema, max_files_per_trigger=1)
    got = SS.country_revenue(spark, stream, f"{work}/cp", f"{work}/changes")
    assert_same_rows(got, [tuple(r) for r in session_jobs.revenue_by_country(spark, sf001).collect()])


def test_top_products_after_restart(spark, sf001, work):
    folder, chunks = _split(sf001, "web_sessions", 3)
    schema = spark.read.parquet(f"{sf001}/web_sessions.parquet").schema
    _arrive(folder, chunks, 0, 1)
    SS.top_products(spark, parquet_stream(spark, folder, schema), f"{work}/cp", f"{work}/changes")
    _arrive(folder, chunks, 1, 3)
    got = SS.top_products(spark, parquet_stream(spark, folder, schema, max_files_per_trigger=1),
                          f"{work}/cp", f"{work}/changes")
    expected = session_jobs.top_products_by_net_revenue(spark, sf001).collect()
    assert_same_rows(got, [tuple(r) for r in expected])


def test_text_classes_once_per_id_across_batches(spark, sf001, work):
    folder, chunks = _split(sf001, "sentences", 4, order_by=[("received_at", "descending")])
    schema = spark.read.parquet(f"{sf001}/sentences.parquet").schema
    _arrive(folder, chunks, 0, 3)
    ST.text_classes(spark, parquet_stream(spark, folder, schema, max_files_per_trigger=1), f"{work}/cp", f"{work}/out")
    _arrive(folder, chunks, 3, 4)
    # A second delivery of an already labelled file: its ids must not repeat.
    pq.write_table(chunks[0], os.path.join(folder, "part-redelivered.parquet"))
    got = ST.text_classes(spark, parquet_stream(spark, folder, schema), f"{work}/cp", f"{work}/out")
    expected = [tuple(r) for r in text_jobs.text_hash_classes(spark, sf001).collect()]
    assert got.count() == got.select("sentence_id").distinct().count()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_and_skips_from_shuffled_arrivals(spark, scale, work):
    from tests.conftest import data_root

    source = f"{data_root()}/{scale}"
    folder, chunks = _split(source, "responses", 4, order_by=[("html", "ascending")])
    schema = spark.read.parquet(f"{source}/responses.parquet").schema
    plan = spark.read.parquet(f"{source}/crawl_plan.parquet")
    _arrive(folder, chunks, 0, 2)
    SC.streaming_catalog(spark, plan, parquet_stream(spark, folder, schema, max_files_per_trigger=1),
                         f"{work}/cp", f"{work}/attempts")
    _arrive(folder, chunks, 2, 4)
    got = SC.streaming_catalog(spark, plan, parquet_stream(spark, folder, schema, max_files_per_trigger=1),
                               f"{work}/cp", f"{work}/attempts")
    crawl = B.Crawl(source)
    assert_same_rows(got, crawl.catalog)
    assert_same_rows(SC.current_run(spark, plan, f"{work}/attempts").skips, crawl.skips)


@pytest.fixture(scope="module")
def folders(spark):
    """Small tables made up for the test, each stored as a folder of several files."""
    root = tempfile.mkdtemp(prefix="stream-tables-")
    sessions = {"productPrice": "5", "country": "IF(id % 2 = 0, 'Chile', 'Peru')", "totalTransactionRevenue": "id",
                "v2ProductName": "concat('Mug ', id % 3)", "productRevenue": "id", "productQuantity": "1"}
    tables = {
        "web_sessions": [f"CAST({sessions.get(c, 'NULL')} AS string) AS `{c}`" for c in SESSION_COLUMNS],
        "sentences": ["id AS sentence_id", "IF(id = 3, NULL, concat('text ', id)) AS text", "timestamp_seconds(id) AS received_at"],
        "responses": ["concat('https://a.example/encyclopedia?type=ips&risk=', id, '&page=1') AS url", "timestamp_seconds(id) AS fetched_at",
                      "200 AS status", """concat('<div class="row" onclick="go(&#39;/', id, '&#39;)">x</div>') AS html"""],
        "crawl_plan": ["'https://a.example' AS base_url", "CAST(id AS int) AS level", "2 AS max_page"],
    }
    for name, columns in tables.items():
        spark.range(0, 12, 1, 3).selectExpr(*columns).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("stream,batch", [
    (jobs.streaming_catalog, catalog_jobs.catalog_build),
    (jobs.streaming_country_revenue, session_jobs.revenue_by_country),
    (jobs.streaming_skip_ledger, catalog_jobs.listing_skips),
    (jobs.streaming_text_classes, text_jobs.text_hash_classes),
    (jobs.streaming_top_products, session_jobs.top_products_by_net_revenue),
])
def test_tables_stored_as_folders(spark, folders, stream, batch):
    expected = [tuple(r) for r in batch(spark, folders).collect()]
    assert expected
    assert_same_rows(stream(spark, folders), expected)
