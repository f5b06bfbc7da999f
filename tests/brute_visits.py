"""Plain-Python versions of the reports on visits and baskets, over cleaned rows as dicts."""

import html
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations


def sessions(rows):
    distinct = {tuple(r.items()): r for r in rows if r["fullVisitorId"] is not None and r["visitId"] is not None}
    groups = defaultdict(list)
    for r in distinct.values():
        groups[r["fullVisitorId"], r["visitId"]].append(r)

    def first(hits, column):
        known = [(h["time"] is None, h["time"] or 0, h[column]) for h in hits if h[column] is not None]
        return min(known)[2] if known else None

    return [
        (*key, min(h["date"] for h in hits), first(hits, "channelGrouping"), first(hits, "country"), first(hits, "pagePathLevel1"),
         len(hits), *[max(h[c] for h in hits) for c in ("totalTransactionRevenue", "timeOnSite", "pageviews")],
         *[sum(h[c] for h in hits) for c in ("productRevenue", "productRefundAmount")])
        for key, hits in groups.items()
    ]


def last_touch(rows):
    visits, credit = defaultdict(list), defaultdict(lambda: [0, 0.0])
    for s in sessions(rows):
        visits[s[0]].append((s[1], s[3], s[7]))
    for own in visits.values():
        channel = "Direct"
        for _, touched, revenue in sorted(own, key=lambda v: v[0]):
            channel = touched if touched not in (None, "Direct") else channel
            if revenue > 0:
                credit[channel][0] += 1
                credit[channel][1] += revenue
    return [(c, *v) for c, v in credit.items()]


def funnel(rows):
    first = {}
    for s in sessions(rows):
        first[s[0]] = min(first.get(s[0], (float("inf"), None)), (s[1], s[3]), key=lambda v: v[0])
    events = defaultdict(list)
    for r in rows:
        if r["fullVisitorId"] is not None and r["visitId"] is not None and r["time"] is not None:
            events[r["fullVisitorId"]].append((r["visitId"] * 1000 + r["time"], r["eCommerceAction_type"]))
    counts = defaultdict(lambda: [0] * 5)
    for visitor, (_, channel) in first.items():
        counts[channel][0] += 1
        moment = float("-inf")
        for n, step in enumerate("2356", 1):
            later = [m for m, kind in events[visitor] if kind == step and m >= moment]
            if not later:
                break
            moment = min(later)
            counts[channel][n] += 1
    return [(c, *v) for c, v in counts.items()]


def retention(rows):
    months = defaultdict(set)
    for r in rows:
        text = r["date"]
        if r["fullVisitorId"] is None or text is None or len(text) != 8 or not (text.isascii() and text.isdigit()):
            continue
        try:
            day = date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            continue
        months[r["fullVisitorId"]].add(day.year * 12 + day.month - 1)
    back = Counter((min(own), m) for own in months.values() for m in own)
    return [(f"{first // 12:04d}{first % 12 + 1:02d}", m - first, n, back[first, first]) for (first, m), n in back.items()]


def bought_together(rows):
    baskets = defaultdict(set)
    for r in rows:
        if r["transactionId"] is not None and r["v2ProductName"] is not None and r["productQuantity"] > 0:
            baskets[r["transactionId"]].add(r["v2ProductName"])
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    return [(a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items()]


def spelling(rows, column, known):
    def form(text):
        lower = unicodedata.normalize("NFC", html.unescape(text)).lower()
        return "".join(c for c in lower if unicodedata.category(c)[0] in "LMN")

    counts = Counter(r[column] for r in rows if r[column] is not None)
    targets = {form(source): target for source, target in reversed(known.items())}
    out = []
    for value, n in counts.items():
        if form(value):
            alike = [v for v in counts if form(v) == form(value)]
            to = targets.get(form(value)) or min(alike, key=lambda v: (-counts[v], v))
            if to != value:
                out.append((column, value, to, n))
    return out


def publish(fresh, earlier):
    """Rows of both are (base_url, level, title, link)."""
    links = {(r[0], r[3]) for r in [*fresh, *earlier]}
    now, before = defaultdict(list), defaultdict(list)
    for held, rows in ((now, fresh), (before, earlier)):
        for base, level, title, link in rows:
            held[base, link].append((level, title))
    out = []
    for key in links:
        titles = [t for part in (now, before) for _, t in sorted(part[key]) if t not in ("N/A", "", None)]
        level = max(n for n, _ in now[key] or before[key])
        out.append((*key, titles[0] if titles else "N/A", level, bool(now[key])))
    return out
