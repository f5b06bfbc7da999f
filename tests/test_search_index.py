"""The catalog's word index against plain Python over the standard HTML parser."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from html.parser import HTMLParser

import pytest

from tests.conftest import assert_same_rows, data_root
from webtally.plans import catalog_jobs, search_index
from webtally.sources.workspace import run_folder


class Texts(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.pieces, self.inside = [], None
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside = tag
        self.pieces.append("\n")

    def handle_endtag(self, tag):
        self.inside = None
        self.pieces.append("\n")

    def handle_comment(self, data):
        self.pieces.append("\n")

    def handle_data(self, data):
        if self.inside not in ("script", "style"):
            self.pieces.append(data)


def words(text):
    lower = unicodedata.normalize("NFC", text).lower()
    return re.findall(r"\S+", "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in lower))


def index(catalog, pages):
    """`catalog` has (base_url, level, title, link), `pages` the latest usable page per link."""
    found = defaultdict(lambda: [False, 0])
    for base, _, title, link in set(catalog):
        for word in words(title) if title != "N/A" else ():
            found[base, word, link][0] = True
    for base, link in {(r[0], r[3]) for r in catalog}:
        for word, n in Counter(words("".join(Texts(pages[link]).pieces)) if link in pages else ()).items():
            found[base, word, link][1] = n
    entries = Counter(key[:2] for key in found)
    return [(*key, *v, entries[key[:2]]) for key, v in found.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_index_of_the_given_pages(spark, scale):
    source = f"{data_root()}/{scale}"
    catalog = [tuple(r) for r in catalog_jobs._catalog(spark, source).select("base_url", "level", "title", "link").collect()]
    usable = {r.url for r in catalog_jobs.response_outcomes(spark, source).collect() if r.outcome == "ok"}
    pages = {r.url: r.html or "" for r in catalog_jobs.latest_responses(spark, source).collect() if r.url in usable}
    assert_same_rows(catalog_jobs.catalog_search_index(spark, source).select("base_url", "word", "link", "in_title", "occurrences", "entries"), index(catalog, pages))


def test_words_of_titles_and_pages(spark):
    # Pages made up for the test: an older and a failed fetch, marks, references, scripts and split words.
    page = "<title>Caf&eacute;</title><script>var hidden</script><p>CAFÉ x<b>y</b> nīno_2<!-- no -->a&amp;b<style>no</style>"
    day = [datetime(2024, 1, n) for n in (1, 2, 3)]
    responses = spark.createDataFrame(
        [("/a", day[0], 200, "<p>old"), ("/a", day[1], 200, page), ("/b", day[0], 200, "<p>gone"), ("/b", day[1], 500, "<p>error")],
        "url string, fetched_at timestamp, status int, html string",
    )
    rows = [("s", 1, "N/A", "/a"), ("s", 2, "N/A", "/a"), ("s", 1, "Café 2", "/b"), ("t", 1, "", "/c")]
    catalog = spark.createDataFrame(rows, "base_url string, level int, title string, link string")
    got = search_index.build_index(catalog, responses, run_folder(spark, "search_index"))
    assert_same_rows(got, index(rows, {"/a": page}))
    assert {r.word: (r.occurrences, r.entries) for r in got.collect() if r.link == "/a"} == {
        "café": (2, 2), "x": (1, 1), "y": (1, 1), "nīno": (1, 1), "2": (1, 2), "a": (1, 1), "b": (1, 1),
    }
    assert search_index.build_index(catalog.limit(0), responses, run_folder(spark, "search_index")).count() == 0


def test_words_are_not_shuffled_before_they_are_written(spark, sf0001):
    # An entry's words become rows last: above that step nothing groups, sorts or moves them.
    found = search_index.entry_words(catalog_jobs._catalog(spark, sf0001), catalog_jobs._responses(spark, sf0001))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Aggregate|Join|Repartition|Sort", plan[:plan.index("Generate inline")])
