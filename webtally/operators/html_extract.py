"""Listing-row and title extraction from stored HTML pages.

Each page is read once, in an Arrow-batched pandas UDF, tolerantly: unclosed
elements are allowed, an end tag closes the nearest open element of its name (or
is ignored), void elements never nest, and script/style content is text. No
character is read twice: a tag or comment that never ends takes in the rest of
the page, a tag as text. The UDF returns only what the crawl needs (the onclick
values of listing rows and four title candidates), so page bodies never cross a
shuffle.

Selectors, all matched on class tokens, ids and attributes:
  listing rows  div.row[onclick] inside section.table-body; only if there are
                none: div.row[onclick], tr[onclick], .item[onclick]
  title tier 1  first h1.title          tier 3  first #main-title
  title tier 2  first .info-box h2      tier 4  first meta[property="og:title"] content
"""

import re
import sys
from collections import Counter
from html import unescape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style")
RAW_TEXT_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT_TAGS}
#: Elements that selectors look for above another one.
TABLE_BODY, INFO_BOX = "section.table-body", ".info-box"

PAGE_FIELDS = T.StructType(
    [T.StructField("rows", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.StringType()) for name in ("title_h1", "title_info_box", "title_main", "title_og")]
)


#: What a `<` begins, apart from text: a tag, a comment, or another declaration.
OPENING = re.compile(r"<(?:(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)|(?P<comment>!--)|(?P<other>[!?]|/(?!\Z)))")
#: An attribute, and the end of a tag. A quoted value runs to the next quote of its kind.
ATTRIBUTE = re.compile(r"""[\s/]*+(?P<name>[^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"(?P<double>[^"]*+)"|'(?P<single>[^']*+)'|(?P<plain>(?!["'])[^\s>]*+)))?+""")
TAG_END = re.compile(r"[\s/]*+>")
#: What is left behind an attribute whose quoted value never ends.
NO_VALUE = re.compile(r"\s*+=")


class _PageScanner:
    """One pass over a page: listing-row onclicks and the title candidates."""

    def __init__(self):
        self.stack = []  # open elements: (tag, kinds counted in self.open, capture keys)
        self.open = Counter()  # open elements by tag, and those of the classes that selectors name
        self.text = []  # pieces of the current text node
        self.primary = []
        self.fallback = []
        self.texts = {}  # capture key -> collected text nodes, while open or done
        self.done = set()
        self.og_title = None
        self.og_seen = False

    def read(self, html):
        at = 0
        while at < len(html):
            start = html.find("<", at)
            if start < 0:
                start = len(html)
            if start > at:
                self.text.append(unescape(html[at:start]))
            at = self._markup(html, start) if start < len(html) else start

    def _markup(self, html, start):
        """Handle what begins with the `<` at `start`; returns where it ends."""
        opening = OPENING.match(html, start)
        if not opening:
            self.text.append("<")
            return start + 1
        if opening["comment"]:
            self._end_text()
            if html.startswith((">", "->"), start + 4):  # an empty comment
                return html.index(">", start) + 1
            end = html.find("-->", start + 4)
            return len(html) if end < 0 else end + 3
        if opening["other"]:
            self._end_text()
            end = html.find(">", start)
            return len(html) if end < 0 else end + 1
        tag, attributes, at = opening["tag"].lower(), [], opening.end()
        while not (end := TAG_END.match(html, at)):
            attribute = ATTRIBUTE.match(html, at)
            if not attribute or NO_VALUE.match(html, attribute.end()):  # the page ends within the tag or a quoted value
                self.text.append(unescape(html[start:]))
                return len(html)
            value = attribute["double"] or attribute["single"] or attribute["plain"] or ""
            attributes.append((attribute["name"].lower(), unescape(value)))
            at = attribute.end()
        at = end.end()
        if opening["end"]:
            self._end(tag)
            return at
        closes = tag in VOID_TAGS or html[at - 2] == "/"
        self._start(tag, attributes, closes)
        if tag in RAW_TEXT_TAGS and not closes:  # its text is no markup and belongs to no title
            close = RAW_TEXT_END[tag].search(html, at)
            at = close.start() if close else len(html)
        return at

    def _start(self, tag, attrs, closes):
        self._end_text()
        a = {}
        for k, v in attrs:
            a.setdefault(k, v)
        classes = frozenset(a.get("class", "").split())
        if "onclick" in a:
            onclick = a["onclick"]
            is_row = tag == "div" and "row" in classes
            if is_row and self.open[TABLE_BODY]:
                self.primary.append(onclick)
            if is_row or tag == "tr" or "item" in classes:
                self.fallback.append(onclick)
        keys = []
        if tag == "h1" and "title" in classes:
            keys.append("h1")
        if tag == "h2" and self.open[INFO_BOX]:
            keys.append("info_box")
        if a.get("id") == "main-title":
            keys.append("main")
        if tag == "meta" and a.get("property") == "og:title" and not self.og_seen:
            self.og_seen = True
            self.og_title = a.get("content")
        keys = [k for k in keys if k not in self.texts]
        for k in keys:
            self.texts[k] = []
        if closes:
            self.done.update(keys)
        else:
            kinds = [tag]
            if tag == "section" and "table-body" in classes:
                kinds.append(TABLE_BODY)
            if "info-box" in classes:
                kinds.append(INFO_BOX)
            self.open.update(kinds)
            self.stack.append((tag, kinds, keys))

    def _end(self, tag):
        self._end_text()
        while self.open[tag]:  # nothing to close for an end tag that matches no open element
            name, kinds, keys = self.stack.pop()
            self.open.subtract(kinds)
            self.done.update(keys)
            if name == tag:
                return

    def _end_text(self):
        """Strip the text node that ends here and add it to the open captures."""
        if not self.text:
            return
        node = "".join(self.text).strip()
        self.text = []
        for k, parts in self.texts.items():
            if node and k not in self.done:
                parts.append(node)

    def result(self):
        self._end_text()

        def text(k):
            return "".join(self.texts[k]) if k in self.texts else None

        return {
            "rows": self.primary if self.primary else self.fallback,
            "title_h1": text("h1"),
            "title_info_box": text("info_box"),
            "title_main": text("main"),
            "title_og": self.og_title,
        }


class _TextScanner(_PageScanner):
    """One pass over a page for its text outside markup, scripts and styles, cut wherever there is markup."""

    def __init__(self):
        super().__init__()
        self.nodes = []

    def _start(self, tag, attrs, closes):
        self._end_text()

    def _end(self, tag):
        self._end_text()

    def _end_text(self):
        if self.text:
            self.nodes.append("".join(self.text))
            self.text = []


def page_text(html):
    """The pieces of text on a page, in their order, with character references decoded."""
    scanner = _TextScanner()
    scanner.read(html)
    scanner._end_text()
    return scanner.nodes


def scan_page(html):
    """Listing-row onclicks and title candidates of one page; None for no page."""
    if html is None:
        return None
    scanner = _PageScanner()
    scanner.read(html)
    return scanner.result()


@F.pandas_udf(PAGE_FIELDS)
def _scan_pages(html: pd.Series) -> pd.DataFrame:
    out = [scan_page(h) for h in html]
    empty = {"rows": None, "title_h1": None, "title_info_box": None, "title_main": None, "title_og": None}
    return pd.DataFrame([r if r is not None else empty for r in out], columns=list(empty))


def scan_pages(html: Column) -> Column:
    """Struct of listing-row onclicks and title candidates; NULL html gives NULL fields."""
    return _scan_pages(html)


def title_cascade(page: Column) -> Column:
    """First usable title: h1.title unless empty or 'N/A'; then .info-box h2 and #main-title
    unless 'N/A' (empty text counts); then og:title content; else 'N/A'."""
    return F.coalesce(
        F.nullif(F.nullif(page["title_h1"], F.lit("")), F.lit("N/A")),
        F.nullif(page["title_info_box"], F.lit("N/A")),
        F.nullif(page["title_main"], F.lit("N/A")),
        page["title_og"],
        F.lit("N/A"),
    )


# Python workers may run where this package is not installed; ship this
# module's code with the UDF instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
