"""URL verdicts against a search through all rules."""

from __future__ import annotations

import re

from rowtide.llm import url_rules

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"), ("allow", "example.com", ""), ("block", "a.example.com", "/x"), ("allow", "a.example.com", "/x")]
URLS = [None, "", "no scheme", "http://Example.ORG/es/1", "http://x.example.org/en/17?q#f", "http://example.org", "http://org/",
        "http://notexample.org/es/", "https://b.com/de/", "https://b.com/De/", "http://example.com?x=/de/", "http://a.example.com/xy",
        "http://a.example.com:80/xy", "http://ÉX.org/é/", "x://y://z.org/", "http://.org/", "http://\nb.com/fr/\n", "://", "http:///fr/"]


def plain(url):
    m = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*URLS, URLS[3]])], "page_id long, url string, rule string")
    got = url_rules.judge(pages, url_rules.rule_table(spark, RULES)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u) for i, u in enumerate([*URLS, URLS[3]])}
    assert len(got) == len(URLS) + 1


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge(pages, url_rules.rule_table(spark, []), default="block").collect()] == ["block"]
    assert url_rules.judge(pages.limit(0), url_rules.rule_table(spark, RULES)).collect() == []
