"""Plain-Python version of the crawl catalog steps, row by row, for comparisons.

It shares only the page scanner with the library (tested on its own in
test_html_extract); every join, dedupe, cascade and count is redone here.
"""

import json

import pyarrow.parquet as pq

from webtally.operators.html_extract import scan_page

MARKERS = ("Access Denied", "Robot or Virus Scan")


def load(source_dir, name):
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def frontier(plan):
    out = {}
    for r in plan:
        for p in range(1, (r["max_page"] or 0) + 1):
            url = f"{r['base_url']}/encyclopedia?type=ips&risk={r['level']}&page={p}"
            out[(r["base_url"], r["level"], p)] = (url, (p - 1) // 10)
    return out


def latest(responses):
    best = {}
    for r in responses:
        cur = best.get(r["url"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            best[r["url"]] = r
    return best


def outcome(r):
    if r is None or r["status"] is None or not 200 <= r["status"] <= 299:
        return "fetch_error"
    body = r["html"] or ""
    if any(m in body for m in MARKERS):
        return "blocked"
    return "ok"


def link_of(base, onclick):
    if onclick is None or "'" not in onclick:
        return None
    return base + onclick.split("'")[1]


def title_of(r):
    if outcome(r) != "ok":
        return "N/A"
    p = scan_page(r["html"] or "")
    t1, t2, t3, t4 = p["title_h1"], p["title_info_box"], p["title_main"], p["title_og"]
    if t1 not in (None, "", "N/A"):
        return t1
    for t in (t2, t3):
        if t is not None and t != "N/A":
            return t
    return t4 if t4 is not None else "N/A"


class Crawl:
    def __init__(self, source_dir, plan=None):
        self.plan = plan if plan is not None else load(source_dir, "crawl_plan")
        self.latest = latest(load(source_dir, "responses"))
        self.frontier = frontier(self.plan)
        self.links, self.outcomes = [], []
        for (base, level, page), (url, _) in self.frontier.items():
            r = self.latest.get(url)
            o = outcome(r)
            rows = scan_page(r["html"] or "")["rows"] if o == "ok" else []
            found = [(i + 1, link_of(base, oc)) for i, oc in enumerate(rows)]
            found = [(pos, ln) for pos, ln in found if ln is not None]
            self.links += [(base, level, page, pos, ln) for pos, ln in found]
            if o != "ok":
                res = o
            elif not rows:
                res = "no_rows"
            elif not found:
                res = "no_links"
            else:
                res = "links"
            self.outcomes.append((base, level, page, res, len(rows) if o == "ok" else None,
                                  len(found) if res == "links" else 0))
        first = {}
        for base, level, page, pos, ln in self.links:
            k = (base, level, ln)
            first[k] = min(first.get(k, (page, pos)), (page, pos))
        self.deduped = [(b, lv, ln, p, q) for (b, lv, ln), (p, q) in first.items()]
        self.titles = {ln: title_of(self.latest.get(ln)) for (_, _, ln) in first}
        self.catalog = [(b, lv, self.titles[ln], ln) for (b, lv, ln) in first]
        self.skips = [(b, lv, p, o) for b, lv, p, o, _, _ in self.outcomes if o != "links"]


def quality(catalog):
    agg = {}
    for b, lv, t, _ in catalog:
        n, na = agg.get((b, lv), (0, 0))
        agg[(b, lv)] = (n + 1, na + (t == "N/A"))
    return [(b, lv, n, na, na / n * 100) for (b, lv), (n, na) in agg.items()]


def ledger_rows(ledgers):
    out = set()
    for r in ledgers:
        try:
            doc = json.loads(r["ledger_json"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for k, pages in doc.items():
            for p in pages or []:
                out.add((r["base_url"], int(k), int(p)))
    return sorted(out)
