"""Input that must fail or give no rows, broken pages, and positions over large tables."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from webtally.functions.missing import parse_double_strict
from webtally.operators.html_extract import scan_page
from webtally.operators.ranking import global_position
from webtally.plans.catalog import skip_ledger_rows
from webtally.sources.workspace import work_root


@pytest.mark.parametrize("junk", ["12d", "0x1p3", "NAN", "inf", "1,5", "--1"])
def test_junk_numbers_fail_the_job(spark, junk):
    with pytest.raises(Exception, match="unparseable number"):
        spark.createDataFrame([(junk,)], "x string").select(parse_double_strict("x")).collect()


def test_decimal_numbers_are_read(spark):
    rows = spark.createDataFrame([("3",), ("-3.50",), (" .5 ",), ("1e3",), ("7.",), ("NaN",)], "x string")
    assert [r[0] for r in rows.select(parse_double_strict("x")).collect()] == [3.0, -3.5, 0.5, 1000.0, 7.0, None]


def test_only_whole_json_objects_are_ledgers(spark):
    # Deliberately corrupted ledger texts, made up for this test.
    texts = ['{"1":[2]}', '{"1":[2]}]', '{"1":[2]}] junk', '{"1":[2]}}', '{"1":[2]},"m":{"1":[3]}', '{"1":[2]} junk', "{'1':[2]}", '{"1":[2]},{"1":[3]}', '{"1":[2', "[]", None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "base_url string, ledger_json string")
    assert [tuple(r) for r in skip_ledger_rows(rows).collect()] == [("0", 1, 2)]


@pytest.mark.parametrize("piece", ["<p>x</i>", "<a ", '<a x="', "<a x='\"", "<a x =\"'", "<!--", "<![CDATA[", "<script>", "</", "<?", "<a / ", "&"])
def test_broken_pages_take_linear_time(piece):
    # Pages made up of one broken piece of markup; each takes milliseconds if no character is read twice.
    start = time.perf_counter()
    scan_page(piece * (400_000 // len(piece)) + "\"'")
    assert time.perf_counter() - start < 3


def test_unfinished_markup():
    assert scan_page('<h1 class="title">Cut <b')["title_h1"] == "Cut <b"
    assert scan_page('<h1 class="title">Cut <!-- off')["title_h1"] == "Cut"
    assert scan_page('<h1 class="title">a<!-->b<!-- c -->d</h1>')["title_h1"] == "abd"
    assert scan_page('<tr onclick="go(1)"><tr onclick="go(2)')["rows"] == ["go(1)"]
    assert scan_page("<tr/onclick=go(1)/><TR ONCLICK = 'a>b' x>")["rows"] == ["go(1)/", "a>b"]


def test_text_nodes_keep_inner_spaces():
    assert scan_page('<h1 class="title"> Cats < Dogs &amp; <b> more </b></h1>')["title_h1"] == "Cats < Dogs &more"
    assert scan_page('<div class="info-box"><p><h2>In</h2></div><h2>Out</h2>')["title_info_box"] == "In"


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_complete(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("k"), "id", (F.col("id") % 7).alias("other"))
    placed = global_position(rows, [F.col("k"), F.col("id")])
    total = placed.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(total) == (1_000_000, 1_000_000, 1, 1_000_000)
    assert [r.k for r in placed.where("position <= 3").orderBy("position").collect()] == [r.k for r in rows.orderBy("k").limit(3).collect()]


def test_work_root_without_a_checkpoint_folder():
    settings = {"spark.sql.warehouse.dir": "/shared/warehouse/"}
    session = SimpleNamespace(conf=settings)
    assert work_root(session) == "/shared/warehouse"
    settings["spark.checkpoint.dir"] = "hdfs:///work"
    assert work_root(session) == "hdfs:///work"
