"""Listing URLs and links taken from listing-row onclick handlers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path and query of a risk-level listing page, after the site's base URL.
LISTING_TEMPLATE = "/encyclopedia?type=ips&risk={level}&page={page}"


def listing_url(base_url: Column, level: Column, page: Column, template: str = LISTING_TEMPLATE) -> Column:
    """base_url followed by the template with plain decimal level and page."""
    head, rest = template.split("{level}", 1)
    middle, tail = rest.split("{page}", 1)
    return F.concat(base_url, F.lit(head), level.cast("string"), F.lit(middle), page.cast("string"), F.lit(tail))


def is_listing_url(url: Column, template: str = LISTING_TEMPLATE) -> Column:
    """Whether a URL can be a listing page's: it holds the template's text before the level.

    A plain substring test, which Spark pushes into the Parquet scan.
    """
    return url.contains(template.split("{level}", 1)[0])


def onclick_link(base_url: Column, onclick: Column) -> Column:
    """base_url plus the text after the first single quote, up to the next quote or the end.

    No URL resolution: "go('')" gives the bare base_url. An onclick with no
    quote (or NULL) gives NULL, meaning the row has no link.
    """
    inner = F.get(F.split(onclick, "'"), 1)
    return F.when(inner.isNotNull(), F.concat(base_url, inner))
