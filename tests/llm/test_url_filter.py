"""Verdicts on URLs by hand; the filter never misses what it holds."""

import numpy as np

from npaflow.llm.bloom import build_filter, may_hold
from npaflow.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PAGES = {
    "https://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
    "HTTP://Example.NET/en": ("example.net", "/en", "net/", "block"),
    "http://net": ("net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
    "http://www.example.com/de/1#a": ("www.example.com", "/de/1", "example.com/de/", "block"),
    "http://x.org/?u=http://y.net/": ("x.org", "/", None, "allow"),
    "http://x.org?/fr/": ("x.org", "", None, "allow"),
    "http://ÄB.org/fr/\nx": ("Äb.org", "/fr/\nx", "org/fr/", "allow"),
    "http://a..net/": ("a..net", "/", "net/", "block"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
}


def judged(spark, rows, rules):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, rule int")
    return pages, judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))


def test_verdicts(spark):
    rows = [(i, url, "x", None) for i, url in enumerate(PAGES)]
    _, found = judged(spark, [*rows, (99, None, None, 1), rows[0], (None, "http://b.net/", None, 1)], RULES)
    expected = [(i, *v) for i, v in enumerate(PAGES.values())]
    expected += [(99, "", "", None, "allow"), expected[0], (None, "b.net", "/", "net/", "block")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_rules_and_no_pages(spark):
    pages, found = judged(spark, [(1, "http://a.net/", None, None)], [])
    assert [r.verdict for r in found.collect()] == ["allow"]
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0


def test_filter_holds_all_its_keys_and_few_others(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id)")
    table = build_filter(keys)
    held = np.array([r[0] for r in keys.collect()])
    others = np.array([r[0] for r in spark.range(50_000, 90_000).selectExpr("xxhash64(id)").collect()])
    assert may_hold(table, held).all()
    assert may_hold(table, others).mean() < 0.01


def test_listed_pages_are_blocked_in_any_form(spark):
    listed = ["http://www.Bad.com/a/", "https://bad.com/b?x=1&y=2", "https://bad.com/b?x=1&y=2", None, "no address", "http://ok.net/en/1", "http://c.com"]
    cases = {
        "https://bad.com/a#top": "block",
        "HTTP://BAD.com:80/a/index.html?utm_source=feed&ref=x": "block",
        "https://bad.com/A": "allow",
        "https://sub.bad.com/a": "allow",
        "https://bad.com/b?y=2&x=1": "block",
        "https://bad.com/b?x=1": "allow",
        "http://example.net/en/1": "allow",
        "http://ok.net/en/1": "block",
        "http://c.com/?ref=1": "block",
        "no address": "allow",
        "bad.com/a": "allow",
        "://": "allow",
        "": "allow",
    }
    pages = spark.createDataFrame([*enumerate(cases), (99, None)], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame([(u,) for u in listed], "address string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, blocked).collect()}
    assert {url: found[k][1] for k, url in enumerate(cases)} == cases and found[99] == (None, "allow")
    assert found[0][0] is None and found[list(cases).index("http://ok.net/en/1")][0] == "net/"
