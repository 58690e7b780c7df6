"""URL rules against a direct comparison of every URL with every rule."""

import re

from lendscope.llm import url_rules

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("org", "/fr", "block"), ("a.b.c.org", "", "block"), ("c.org", "/x/y/z", "allow"), ("net", "/", "allow"), ("", "/etc/", "block"), (None, None, "block"),
]
URLS = [
    None, "", "no url", "://", "http://", "http://NET", "http://net/", "http://example.net", "https://www.Example.NET/en/1?x=/de/", "http://notexample.net/en/",
    "http://example.net/EN/1", "http://example.com/de/#top", "http://example.com?/de/", "http://example.com/d", "http://x.org/fr/1", "http://x.org/french", "http://a.b.c.org?q",
    "http://c.org/x/y/zebra", "http://c.org/x/y", "file:///etc/hosts", "http://a.net:80/", "http://ÄÖ.net/ä\nb", "x http://a.net/://b.org/fr/", "http://net./", "http://..net//",
    "http://" + "a." * 3000 + "net" + "/b" * 3000,
]


def judged(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), rule_path or ""
        if (host == rule_host or rule_host and host.endswith("." + rule_host)) and path.startswith(rule_path):
            fitting.append((len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path))
    *_, verdict, rule = max(fitting, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_verdicts_equal_a_direct_comparison(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate(URLS)] + [(None, "http://a.net/", None, None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, host string").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.apply_rules(pages, rules).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(i, *judged(u)) for i, u, *_ in rows], key=str)


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/b")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.apply_rules(pages, rules, default="block").collect()] == [(1, "a.net", "/b", None, "block")]
    assert url_rules.apply_rules(pages.limit(0), rules).collect() == []
