"""URL rules against a plain search for the longest rule."""

import re

from corpus_rows import stored

from inkline.llm.url_rules import RULES, judge_urls

URLS = ["http://A.Example.net/en/1", "https://example.net/en", "x://net/", "http://notexample.com/de/", "http://example.com/de/?q", "//none", None, "",
        "http://a.org/fr/x#y", "http://org/fr/", "http:///path", "http://net", "a://b://c/net/", "http://evilnet/"]


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


def check(pages, rules):
    got = sorted((tuple(r) for r in judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted(((r.page_id, *plain(r.url, rules)) for r in pages.collect()), key=repr)


def test_verdicts(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (0, URLS[0])], "page_id long, url string").selectExpr("*", "1 rule", "'x' host", "2 part")
    check(pages, RULES)
    check(pages, {**RULES, "example.net/": "allow", "a.example.net/en/": "block"})
    check(pages.limit(0), RULES)
    check(stored(spark, "pages"), RULES)
    check(stored(spark, "pages", "odd"), RULES)


def test_very_long_urls(spark):
    urls = ["http://example.com/de/" + "x" * 200_000, "http://" + "a." * 50_000 + "example.net/en/1", "http://net/" + "/" * 100_000]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    check(pages, RULES)
    check(pages, {})
