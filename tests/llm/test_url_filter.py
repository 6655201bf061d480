"""Url rules against a loop over all urls and rules."""

from __future__ import annotations

import itertools
import random

from visitflow.llm.url_filter import judge_urls

RULES = "host string, path string, verdict string"


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def judged(url, rules):
    host, path = parts(url)
    fitting = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *((max(fitting)[3], max(fitting)[2]) if fitting else (None, "allow")))


def test_every_url_gets_the_longest_fitting_rule(spark):
    hosts = ["net", "example.net", "a.example.net", "www.a.example.net", "badexample.net", "org", "EXAMPLE.org", "a..net", "example.net:80", ""]
    tails = ["", "/", "/en", "/en/", "/en/x", "/english/a/b", "?q=/en/", "#/en/", "/en/?x", "//en/", "/ü/en/"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)]
    urls += [None, "", "example.net/en/", "a://b://net/", "http://" + "a." * 300 + "net/" + "x/" * 3000]
    rows = [(i % 7, u, "kept") for i, u in enumerate(urls)] * 2
    possible = [(h, p, v) for h in ("net", "example.net", "a.example.net", "org", "example.org") for p in ("", "/", "/en", "/en/", "/en/x", "/english/a/") for v in ("allow", "block")]
    for seed in range(3):
        rules = random.Random(seed).sample(possible, 12)
        pages = spark.createDataFrame(rows, "page_id int, url string, Verdict string")
        found = judge_urls(pages, spark.createDataFrame([*rules, ("net", "/", None), ("net", "/", "maybe")], RULES))
        assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        expected = [(i, u, *judged(u, rules)) for i, u, _ in rows]
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")], "page_id int, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in judge_urls(pages, none, otherwise="block").collect()] == [(1, "http://a.net/x", "a.net", "/x", None, "block")]
    assert judge_urls(pages.limit(0), spark.createDataFrame([("net", "/", "block")], RULES)).collect() == []
