"""Small hand-built rows for the rules that are easy to get wrong."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from webtally.functions.money import format_amount, refund_flag
from webtally.functions.urls import onclick_link
from webtally.operators.cleaning import clean_sessions, impute_zero_with_mean
from webtally.plans import catalog as C
from webtally.plans import sessions as S
from webtally.plans.session_jobs import merged_session_exports
from webtally.sources.catalog_files import read_catalog, write_catalog
from webtally.sources.sessions import SESSION_COLUMNS, read_sessions_csv, type_sessions


def _raw(spark, rows):
    """Raw export rows made up for the test: dicts of text values, other columns missing."""
    data = [tuple(r.get(c) for c in SESSION_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in SESSION_COLUMNS))


def test_missing_tokens_and_exact_text(spark):
    raw = _raw(spark, [
        {"fullVisitorId": "007", "country": "N/A", "city": " NaN", "timeOnSite": "3.0", "pageviews": "nan"},
        {"fullVisitorId": "9674781571160116268", "country": " United States", "timeOnSite": "-4", "pageviews": ""},
    ])
    got = type_sessions(raw).select("fullVisitorId", "country", "city", "timeOnSite", "pageviews").collect()
    assert [tuple(r) for r in got] == [("007", None, " NaN", 3.0, None),
                                       ("9674781571160116268", " United States", None, -4.0, None)]


def test_unparseable_number_fails(spark):
    raw = _raw(spark, [{"fullVisitorId": "1", "timeOnSite": "twelve"}])
    with pytest.raises(PySparkException):
        type_sessions(raw).collect()


def test_price_filter_and_replacements(spark):
    raw = _raw(spark, [
        {"productPrice": "0", "country": "Aruba"},
        {"productPrice": None, "country": "Aruba"},
        {"productPrice": "-1", "country": "aruba"},
        {"productPrice": "5", "country": "Curaçao", "v2ProductName": '7" Dog Frisbee'},
        {"productPrice": "5", "country": "Curaçao", "v2ProductName": "7&quot; Dog Frisbee"},
    ])
    clean = clean_sessions(type_sessions(raw))
    got = [tuple(r) for r in clean.select("productPrice", "country", "v2ProductName").collect()]
    assert got == [(None, "United States", None), (-1.0, "aruba", None),
                   (5.0, "Netherlands", "7 Dog Frisbee"), (5.0, "Curaçao", "7 Dog Frisbee")]
    assert clean_sessions(clean).collect() == clean.collect()


def test_imputation_uses_nonzero_mean(spark):
    raw = _raw(spark, [{"timeOnSite": t, "pageviews": "0"} for t in ("0", "10", "20")])
    got = impute_zero_with_mean(clean_sessions(type_sessions(raw))).select("timeOnSite", "pageviews").collect()
    assert [tuple(r) for r in got] == [(15.0, None), (10.0, None), (20.0, None)]


def test_visitor_with_all_zero_views_is_not_lingering(spark):
    raw = _raw(spark, [
        {"fullVisitorId": "a", "timeOnSite": "100", "pageviews": "0"},
        {"fullVisitorId": "b", "timeOnSite": "10", "pageviews": "9"},
        {"fullVisitorId": "c", "timeOnSite": "90", "pageviews": "1"},
    ])
    got = S.lingering_visitors(clean_sessions(type_sessions(raw))).select("fullVisitorId").collect()
    assert [r[0] for r in got] == ["c"]


def test_ties_go_to_smaller_key(spark):
    raw = _raw(spark, [{"country": c, "totalTransactionRevenue": "5"} for c in ("B", "A", None)])
    got = S.top_country(clean_sessions(type_sessions(raw))).collect()
    assert got[0].country == "A"


def test_refund_flag_and_formatting(spark):
    df = spark.createDataFrame([(100.0, 10.0), (100.0, 11.0), (0.0, 0.0), (0.0, 1.0)], "rev double, ref double")
    flags = [r[0] for r in df.select(refund_flag(F.col("rev"), F.col("ref"))).collect()]
    assert flags == ["OK", "FLAGGED", "OK", "FLAGGED"]
    nums = spark.createDataFrame([(2.5,), (3.5,), (1234567.5,), (-1234567.0,)], "x double")
    assert [r[0] for r in nums.select(format_amount(F.col("x"))).collect()] == ["2", "4", "1,234,568", "-1,234,567"]


def test_onclick_links(spark):
    df = spark.createDataFrame([("go('/x')",), ("a='/x",), ("go('')",), ("noop()",), ("",), (None,)], "o string")
    got = [r[0] for r in df.select(onclick_link(F.lit("https://b"), F.col("o"))).collect()]
    assert got == ["https://b/x", "https://b/x", "https://b", None, None, None]


def test_frontier_skips_empty_levels(spark):
    plan = spark.createDataFrame([("https://s", 1, 0), ("https://s", 2, 11), ("https://s", 2, 11)],
                                 "base_url string, level int, max_page int")
    rows = C.crawl_frontier(plan).orderBy("page").collect()
    assert len(rows) == 11 and rows[-1].batch == 1 and rows[9].batch == 0
    assert rows[0].url == "https://s/encyclopedia?type=ips&risk=2&page=1"


def test_malformed_ledger_is_empty(spark):
    # Ledger texts made up for the test, one truncated.
    ledgers = spark.createDataFrame([("https://a", '{"1": [2,'), ("https://b", '{"2": [3, 1, 3], "4": []}')],
                                    "base_url string, ledger_json string")
    got = sorted(tuple(r) for r in C.skip_ledger_rows(ledgers).collect())
    assert got == [("https://b", 2, 1), ("https://b", 2, 3)]


def test_catalog_csv_keeps_awkward_text(spark, tmp_path):
    rows = [("https://s", 1, "", "https://s/1"), ("https://s", 1, "N/A", "https://s/2"),
            ("https://s", 2, ' two "quoted", lines\nhere ', "https://s/3"), ("https://t", 1, "Curaçao ", "https://t/1")]
    df = spark.createDataFrame(rows, "base_url string, level int, title string, link string")
    root = str(tmp_path / "catalog")
    write_catalog(df, root)
    assert sorted(tuple(r) for r in read_catalog(spark, root).collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_catalog(df.where("level = 2"), root)
    assert len(read_catalog(spark, root).collect()) == 4


def test_ledger_file_round_trip_and_missing_file(spark, tmp_path):
    from webtally.sources.ledgers import read_ledger_file, write_ledger_files

    docs = spark.createDataFrame([("https://a", '{"1":[],"3":[2,5]}')], "base_url string, ledger_json string")
    root = str(tmp_path / "ledgers")
    write_ledger_files(docs, root)
    files = [p for p in (tmp_path / "ledgers").rglob("*.txt")]
    assert len(files) == 1
    row = read_ledger_file(spark, str(files[0]), "https://a")
    assert sorted(tuple(r) for r in C.skip_ledger_rows(row).collect()) == [("https://a", 3, 2), ("https://a", 3, 5)]
    assert read_ledger_file(spark, str(tmp_path / "absent.json"), "https://a").count() == 0


def test_literal_cleaning_groups_missing_names_as_nan(spark):
    from webtally.operators.cleaning import clean_sessions_literal

    raw = _raw(spark, [
        {"v2ProductName": None, "productRevenue": "10", "country": None},
        {"v2ProductName": "Mug", "productRevenue": "5", "country": "NA"},
    ])
    literal = clean_sessions_literal(type_sessions(raw))
    names = sorted(r.v2ProductName for r in S.product_totals(literal).collect())
    assert names == ["Mug", "nan"]
    assert sorted(r.country for r in literal.collect()) == ["nan", "nan"]
    assert [r.v2ProductName for r in S.product_totals(clean_sessions(type_sessions(raw))).collect()] == ["Mug"]


def test_frontier_chunks_cover_every_page_once(spark):
    plan = spark.createDataFrame([("https://s", 1, 23), ("https://s", 2, 5), ("https://t", 1, 1)],
                                 "base_url string, level int, max_page int")
    rows = C.crawl_frontier(plan, chunk_pages=4).select("base_url", "level", "page").collect()
    expected = [("https://s", 1, p) for p in range(1, 24)] + [("https://s", 2, p) for p in range(1, 6)]
    assert sorted(tuple(r) for r in rows) == sorted(expected + [("https://t", 1, 1)])


def test_preview_order_and_percent_display(spark):
    from webtally.functions.money import format_percent
    from webtally.operators.cleaning import slice_columns

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, s string")
    assert [r.s for r in slice_columns(df, 1, 2, 2, order_by=[F.col("n")]).collect()] == ["a", "b"]
    got = spark.createDataFrame([(12.345,), (0.0,), (1234.5,)], "x double").select(format_percent(F.col("x")))
    assert [r[0] for r in got.collect()] == ["12.35", "0.00", "1,234.50"]


def test_flat_catalog_files_take_level_from_name(spark, tmp_path):
    from webtally.sources.catalog_files import read_flat_catalog

    # Two flat level files made up for the test.
    (tmp_path / "list1.csv").write_text('title,link\nA,https://s/1\n"B, ""quoted""",https://s/2\n', encoding="utf-8")
    (tmp_path / "list12.csv").write_text("title,link\nN/A,https://s/3\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_flat_catalog(spark, str(tmp_path), "https://s").collect())
    assert got == [("https://s", 1, "A", "https://s/1"), ("https://s", 1, 'B, "quoted"', "https://s/2"),
                   ("https://s", 12, "N/A", "https://s/3")]


def test_reading_one_level_prunes_other_folders(spark, tmp_path):
    import io
    from contextlib import redirect_stdout

    rows = [("https://s", lv, f"T{lv}", f"https://s/{lv}") for lv in (1, 2, 3)]
    root = str(tmp_path / "catalog")
    write_catalog(spark.createDataFrame(rows, "base_url string, level int, title string, link string"), root)
    one = read_catalog(spark, root).where(F.col("level") == 2)
    out = io.StringIO()
    with redirect_stdout(out):
        one.explain()
    assert "PartitionFilters: [isnotnull(level" in out.getvalue()
    assert [tuple(r) for r in one.collect()] == [rows[1]]


def test_csv_exports_with_different_headers_are_united_by_name(spark, tmp_path):
    # Export files made up for the test: columns in different orders, one missing, one file without records, one empty.
    folder = tmp_path / "export 1"
    folder.mkdir()
    (folder / "a.csv").write_text('fullVisitorId,country,visitId\n007,Aruba,3\n009," two\nlines ",4\n', encoding="utf-8")
    (folder / "b.csv").write_text("country,fullVisitorId\n,008\n", encoding="utf-8")
    (folder / "c.csv").write_text("visitId,country\n", encoding="utf-8")
    (folder / "d.csv").write_text("", encoding="utf-8")
    merged = read_sessions_csv(spark, str(folder))
    assert merged.columns == ["fullVisitorId", "country", "visitId"]
    want = [("007", "Aruba", 3.0), ("008", None, None), ("009", " two\nlines ", 4.0)]
    assert sorted(map(tuple, merged.collect())) == want
    filled = merged_session_exports(spark, [str(folder / "b.csv"), str(folder / "a.csv")], {"country": "Unknown", "city": "none"})
    assert filled.columns == list(SESSION_COLUMNS)
    assert {(r.fullVisitorId, r.country, r.city, r.type) for r in filled.collect()} == {
        ("007", "Aruba", "none", None), ("008", "Unknown", "none", None), ("009", " two\nlines ", "none", None)
    }
    with pytest.raises(ValueError, match="no CSV export"):
        read_sessions_csv(spark, str(folder / "d.csv"))


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_large_csv_files_are_split_at_record_ends(spark, tmp_path, ending):
    # Export files made up for the test: quoted newlines, separators and quotes, and a quote inside an unquoted value.
    values = ["a", '"b,\n""c"",\n"', '"x\r\n"', '5" pipe', '""""', '"' + "\n,x" * 99 + '"', " é ", '"\n"",""\n"']
    for name in ("a, b%20.csv", "c.csv"):
        lines = ['"country","odd name",visitId', *(f"{values[i % 8]},{values[i * i % 7]},{i}" for i in range(200))]
        (tmp_path / name).write_bytes((ending.join(lines) + ending).encode())
    whole = sorted(map(repr, read_sessions_csv(spark, str(tmp_path)).collect()))
    assert len(whole) == 400
    for size in (150, 1000):
        split = read_sessions_csv(spark, str(tmp_path), split_bytes=size)
        assert sorted(map(repr, split.collect())) == whole
        assert (split.rdd.getNumPartitions() > 20) == (ending != "\r")


def test_large_exports_with_different_headers_are_split(spark, tmp_path):
    # Export files made up for the test, each larger than a split.
    (tmp_path / "a.csv").write_text("visitId,country\n" + "".join(f'{i},"Peru\n{i}"\n' for i in range(99)), encoding="utf-8")
    (tmp_path / "b.csv").write_text("country,city,visitId\n" + "".join(f'"a ""\n{i}",Lima,{i}\n' for i in range(99)), encoding="utf-8")
    united = read_sessions_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], split_bytes=200)
    want = [(f"Peru\n{i}", None, float(i)) for i in range(99)] + [(f'a "\n{i}', "Lima", float(i)) for i in range(99)]
    assert sorted(map(tuple, united.select("country", "city", "visitId").collect()), key=str) == sorted(want, key=str)
    assert united.rdd.getNumPartitions() > 10


def test_junk_in_one_of_several_exports_fails(spark, tmp_path):
    # Export files made up for the test.
    (tmp_path / "a.csv").write_text("visitId,country\n1,Peru\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("country,visitId\nPeru,soon\n", encoding="utf-8")
    with pytest.raises(PySparkException, match="unparseable number"):
        read_sessions_csv(spark, str(tmp_path)).collect()


def test_percentage_and_custom_listing_template(spark):
    from webtally.functions.money import percentage
    from webtally.functions.urls import listing_url

    df = spark.createDataFrame([(1, 4), (0, 0), (3, 3)], "part int, total int")
    assert [r[0] for r in df.select(percentage(F.col("part"), F.col("total"))).collect()] == [25.0, 0.0, 100.0]
    url = spark.range(1).select(
        listing_url(F.lit("https://s"), F.lit(3), F.lit(12), "/list/{level}/p{page}.html")
    ).first()[0]
    assert url == "https://s/list/3/p12.html"
