"""Page scanner on hand-written markup, including broken markup."""

from webtally.operators.html_extract import scan_page


def test_primary_rows_inside_table_body_only():
    html = (
        "<script>var s = \"</p><div class='row' onclick='x'>\";</script>"
        "<div class='row' onclick=\"go('/outside')\"></div>"
        "<section class='table-body'><div class='row header'>h</div>"
        "<div class='row' onclick=\"location.href='/a'\"><p>one<p>two</div>"
        "<div class='row' onclick='noop()'></div></section><footer><p>x<p>y</footer>"
    )
    assert scan_page(html)["rows"] == ["location.href='/a'", "noop()"]


def test_fallback_rows_only_without_primary_rows():
    html = "<table><tr onclick=\"go('/t')\"><td>1</td></tr><tr><td>2</td></tr></table><span class='item' onclick=''>"
    assert scan_page(html)["rows"] == ["go('/t')", ""]
    assert scan_page("<p>nothing</p>")["rows"] == []


def test_unusable_primary_rows_do_not_switch_to_fallback():
    html = "<section class='table-body'><div class='row' onclick='noop()'></div></section><tr onclick=\"go('/x')\">"
    assert scan_page(html)["rows"] == ["noop()"]


def test_attribute_entities_decoded():
    assert scan_page("<tr onclick=\"go(&#39;/x&#39;)\">")["rows"] == ["go('/x')"]


def test_title_text_joins_stripped_pieces():
    page = scan_page('<h1 class="big title"> A <b>B</b> </h1><h1 class="title">second</h1>')
    assert page["title_h1"] == "AB"


def test_title_candidates():
    page = scan_page(
        '<h1 class="subtitle">no</h1><div class="info-box"><h2>  </h2></div>'
        '<div id="main-title">M &amp; N</div><meta property="og:title" content=" T &amp; U ">'
    )
    assert page["title_h1"] is None
    assert page["title_info_box"] == ""
    assert page["title_main"] == "M & N"
    assert page["title_og"] == " T & U "


def test_unclosed_title_element_ends_with_its_parent():
    page = scan_page('<div><h1 class="title">Open<br>Title</div><p>after</p>')
    assert page["title_h1"] == "OpenTitle"
