"""Pages rendered from a known table must give that table back.

Listing and detail pages are generated (made up for the test) from random
entries: link forms, title tiers, entities, padding, nested and unclosed
tags. The crawl plan then has to recover the links and titles exactly.
"""

import html as html_lib
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows
from webtally.operators.html_extract import scan_page
from webtally.plans import catalog as C

BASE = "https://gen.example.test"
ONCLICK_FORMS = ["href", "open", "quote_only", "empty_quotes", "noop", "empty"]
TITLE_TIERS = ["h1", "h1_empty_then_box", "box", "main", "og", "none", "h1_na_then_main"]

text = st.text(alphabet="AbZ.& <>é-'\"", min_size=1, max_size=12).map(str.strip).filter(bool)


def onclick_for(form, item):
    return {
        "href": f"location.href='/item/{item}'",
        "open": f"window.open('/item/{item}', '_blank')",
        "quote_only": f"a='/item/{item}",
        "empty_quotes": "go('')",
        "noop": "noop()",
        "empty": "",
    }[form]


def link_for(form, item):
    if form in ("noop", "empty"):
        return None
    return BASE if form == "empty_quotes" else f"{BASE}/item/{item}"


def detail_page(tier, title):
    esc = html_lib.escape(title)
    head, tail = html_lib.escape(title[:3]), html_lib.escape(title[3:])
    body = {
        "h1": f'<h1 class="big title">  {head}<b>{tail}</b> </h1>',
        "h1_empty_then_box": f'<h1 class="title"> </h1><div class="info-box"><p>x<h2>{esc}</h2></div>',
        "box": f'<h1 class="subtitle">no</h1><section class="info-box"><h2> {esc} </h2></section>',
        "main": f'<div id="main-title">{esc}<br></div>',
        "og": f'<meta property="og:title" content="{esc}">',
        "none": "<p>nothing here<p>still nothing",
        "h1_na_then_main": f'<h1 class="title">N/A</h1><span id="main-title">{esc}</span>',
    }[tier]
    return f"<html><head><title>t</title></head><body><script>var s='</p>';</script>{body}</body></html>"


def expected_title(tier, title):
    """Element text is its text pieces, each stripped, joined without separator."""
    if tier == "none":
        return "N/A"
    if tier == "og":
        return title
    if tier == "h1":
        joined = title[:3].strip() + title[3:].strip()
        return joined if joined not in ("", "N/A") else "N/A"
    return title.strip()


entry = st.tuples(st.sampled_from(ONCLICK_FORMS), st.integers(0, 30), st.sampled_from(TITLE_TIERS), text)


def listing_page(entries, fallback):
    rows = "".join(
        (f'<tr onclick="{html_lib.escape(onclick_for(f, i))}"><td>{i}' if fallback
         else f'<div class="row" onclick="{html_lib.escape(onclick_for(f, i))}"><b>{i}</b></div>')
        for f, i, _, _ in entries
    )
    wrap = f"<table>{rows}</table>" if fallback else f'<section class="table-body"><div class="row header">h</div>{rows}</section>'
    return f"<html><body><nav><a href='/'>Home</a><br></nav>{wrap}<footer><p>a<p>b</footer></body></html>"


@settings(max_examples=60, deadline=None)
@given(st.lists(entry, min_size=1, max_size=8), st.booleans())
def test_listing_rows_round_trip(entries, fallback):
    page = scan_page(listing_page(entries, fallback))
    assert page["rows"] == [onclick_for(f, i) for f, i, _, _ in entries]


@settings(max_examples=60, deadline=None)
@given(st.sampled_from(TITLE_TIERS), text)
def test_detail_titles_round_trip(tier, title):
    page = scan_page(detail_page(tier, title))
    got = page["title_h1"] if page["title_h1"] not in (None, "", "N/A") else None
    for candidate in (page["title_info_box"], page["title_main"]):
        if got is None and candidate is not None and candidate != "N/A":
            got = candidate
    if got is None:
        got = page["title_og"] if page["title_og"] is not None else "N/A"
    assert got == expected_title(tier, title)


def test_crawl_over_generated_site(spark):
    import random

    rng = random.Random(7)
    t0 = datetime(2025, 1, 1)
    responses, expected_links, titles = [], {}, {}
    plan = [(BASE, 1, 3), (BASE, 2, 2)]
    for level, pages in ((1, 3), (2, 2)):
        for page in range(1, pages + 1):
            entries = [(rng.choice(ONCLICK_FORMS), rng.randint(0, 12), rng.choice(TITLE_TIERS),
                        rng.choice(["Alpha", " Beta &amp; Co ", "Gamma <x>", "Δelta"])) for _ in range(5)]
            url = f"{BASE}/encyclopedia?type=ips&risk={level}&page={page}"
            # An earlier failed attempt, then the good one.
            responses.append((url, t0, 503, "unavailable"))
            responses.append((url, t0 + timedelta(hours=1), 200, listing_page(entries, page == 2)))
            for pos, (form, item, tier, title) in enumerate(entries, start=1):
                link = link_for(form, item)
                if link is not None:
                    expected_links.setdefault((level, link), (page, pos))
                    if link not in titles:
                        titles[link] = (tier, title)
    for link, (tier, title) in titles.items():
        responses.append((link, t0, 200, detail_page(tier, title)))
    plan_df = spark.createDataFrame(plan, "base_url string, level int, max_page int")
    resp_df = spark.createDataFrame(responses, "url string, fetched_at timestamp, status int, html string")
    run = C.CrawlRun(plan_df, C.reduce_responses(resp_df))
    want = [(BASE, level, expected_title(*titles[link]), link) for (level, link) in expected_links]
    assert_same_rows(run.catalog, want)
    assert_same_rows(run.deduped.select("level", "link", "first_page", "first_pos"),
                     [(lv, ln, p, q) for (lv, ln), (p, q) in expected_links.items()])
