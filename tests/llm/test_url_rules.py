"""Url verdicts against a plain evaluation of every rule."""

from __future__ import annotations

from ballotwise.llm.queries import CRAWL_PATTERNS, CRAWL_SITES, url_verdicts
from ballotwise.llm.url_rules import ALLOW, BLOCK, PatternRule, SiteRule, judge_urls

URLS = [
    None,
    "",
    "no scheme/es/",
    "http://",
    "HTTPS://WWW.Example.ORG/es/1?x#y",
    "http://example.org/en/12",
    "http://example.org/en/2",
    "http://notexample.org/es/",
    "http://example.org.com/de/",
    "http://a.com/DE/",
    "http://a.com/de/x://b.org/",
    "http://org",
    "http://org?/",
    "http://.org/\n/es/",
    "http://adult-x.example.net/",
    "http://m.adult-x.example.org/en/9",
    "http://notadult-x.example.net/",
    "http://a.net/aXb.cart/",
    "http://a.net/q/ends",
    "http://é.net/a.b" + "/long" * 20_000,
]
ODD_RULES = (
    *CRAWL_SITES,
    *CRAWL_PATTERNS,
    SiteRule("org", "/", BLOCK),
    PatternRule("aX*.ca", BLOCK),
    PatternRule(".net/q/ends", ALLOW),
    PatternRule("é.net", BLOCK),
)


def plain(url: str | None, rules) -> tuple:
    """The verdict by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        at = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:at])
        path = rest[at:].split("?")[0].split("#")[0]
    best = None
    for k, r in enumerate(rules):
        if isinstance(r, SiteRule):
            fits = (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
        else:
            text, fits = f".{host}{path}", True
            for part in r.name.split("*"):
                fits = fits and part in text
                text = text[text.find(part) + len(part) :]
        key = (isinstance(r, SiteRule), len(r.name), -k)
        if fits and (best is None or key > best[0]):
            best = (key, r)
    site = best and best[0][0]
    return host, path, best[1].name if site else None, best[1].verdict if best else ALLOW


def test_odd_urls(spark):
    rows = [(k % 3, url, "x", None) for k, url in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, host string")
    found = judge_urls(pages, ODD_RULES).collect()
    assert sorted(map(repr, ((r.url, r.host, r.path, r.rule, r.verdict) for r in found))) == sorted(
        repr((u, *plain(u, ODD_RULES))) for u in URLS * 2
    )


def test_whole_table(spark, data_root):
    for scale in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_root}/{scale}/pages.parquet").select("page_id", "url").collect()
        found = url_verdicts(spark, f"{data_root}/{scale}").collect()
        expected = [(p.page_id, *plain(p.url, CRAWL_SITES + CRAWL_PATTERNS)) for p in pages]
        assert sorted(map(repr, expected)) == sorted(
            repr((r.page_id, r.host, r.path, r.rule, r.verdict)) for r in found
        )


def test_empty_table_and_no_rules(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), CRAWL_SITES).count() == 0
    assert judge_urls(spark.createDataFrame([("http://a.b/",)], "url string"), ()).first().verdict == ALLOW
