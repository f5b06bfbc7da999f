"""Typing and cleaning on random export text, against the rules stated in plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st

from webtally.functions.missing import MISSING_TOKENS
from webtally.operators.cleaning import COUNTRY_REPLACEMENTS, clean_sessions
from webtally.sources.sessions import SESSION_COLUMNS, type_sessions

numbers = st.one_of(
    st.integers(-10**9, 10**9).map(str),
    st.integers(-10**6, 10**6).map(lambda i: f"{i}.0"),
    st.sampled_from(["0", "-0", "0.0", "007", "3.25"]),
)
values = st.one_of(numbers, st.sampled_from(MISSING_TOKENS), st.none())
# 'Curaçao' spelled with a combining cedilla: not a replacement source.
DECOMPOSED = "Curac\u0327ao"
# Near misses of tokens and replacement sources, made up for the test.
texts = st.one_of(
    st.sampled_from(MISSING_TOKENS + (" NaN", "NAN", "n/A", "Aruba", "aruba", "Curaçao", DECOMPOSED, " x ")),
    st.sampled_from(list(COUNTRY_REPLACEMENTS)),
    st.none(),
)
rows = st.lists(st.tuples(texts, values, values), min_size=1, max_size=40)


def _typed_number(v):
    return None if v is None or v in MISSING_TOKENS else float(v)


def _typed_text(v):
    return None if v is None or v in MISSING_TOKENS else v


@settings(max_examples=8, deadline=None)
@given(rows)
def test_typing_and_cleaning_follow_the_rules(spark, data):
    schema = ", ".join(f"`{c}` string" for c in SESSION_COLUMNS)
    index = {c: i for i, c in enumerate(SESSION_COLUMNS)}
    raw_rows = []
    for country, price, time_on_site in data:
        r = [None] * len(SESSION_COLUMNS)
        r[index["fullVisitorId"]] = "1"
        r[index["country"]] = country
        r[index["productPrice"]] = price
        r[index["timeOnSite"]] = time_on_site
        raw_rows.append(tuple(r))
    raw = spark.createDataFrame(raw_rows, schema)
    typed = type_sessions(raw).select("country", "productPrice", "timeOnSite").collect()
    assert [tuple(r) for r in typed] == [
        (_typed_text(c), _typed_number(p), _typed_number(t)) for c, p, t in data
    ]
    clean = clean_sessions(type_sessions(raw))
    got = [tuple(r) for r in clean.select("country", "productPrice", "timeOnSite").collect()]
    expected = []
    for c, p, t in data:
        price = _typed_number(p)
        if price == 0:
            continue
        country = _typed_text(c)
        expected.append((COUNTRY_REPLACEMENTS.get(country, country), price, _typed_number(t) or 0.0))
    assert got == expected
    assert [tuple(r) for r in clean_sessions(clean).select("country", "productPrice", "timeOnSite").collect()] == got
