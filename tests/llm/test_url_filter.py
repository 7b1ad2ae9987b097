"""Url rules against a plain loop over all rules."""

import numpy as np

from pomill.llm import url_filter
from pomill.llm.url_filter import DigestArray, judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block", "b.org/x": "block"}
URLS = [
    "http://a.example.com/en/1?x=/y", "https://WWW.Example.com/en/", "http://www.example.com/EN/", "http://example.net/es/4#t", "ftp://x.net/fr", "http://x.net/fr/", "example.com/en/",
    "http://notexample.com/en/1", "http://example.com", "http://b.org/xyz", "http://c.b.org/x", "http://bb.org/x", "http://", "", None, "a://b://c.com/en/", "http://example.com?q=/en/", "http://É.com/a\nb", "http://é.example.com/en/\n?x",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
        path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [r for r in RULES if (h := r.partition("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h) :])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_every_url_is_judged_by_its_longest_rule(spark):
    pages = spark.createDataFrame([(k, u, "clash", "clash") for k, u in enumerate(URLS + URLS[:2])], "page_id bigint, url string, host string, rule string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(spark, pages, RULES).collect()}
    assert got == {k: expected(u) for k, u in enumerate(URLS + URLS[:2])}
    assert judge_urls(spark, pages.limit(0), RULES).count() == 0


def test_very_long_hosts(spark):
    """Made-up hosts of a million characters."""
    urls = [f"http://{'a.' * 500_000}{end}" for end in ("example.com/en/", "example.net/fr/x", "org")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    assert [r["rule"] for r in judge_urls(spark, pages, RULES).orderBy("page_id").collect()] == ["example.com/en/", "net/fr/", None]


def test_equal_digests_are_told_apart_by_their_text(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "digest", lambda text: len(text))
    DigestArray.save(str(tmp_path), {"aa/": "block", "bb/": "allow", "c/": "block"})
    known = DigestArray(str(tmp_path))
    found = known.find(["bb/", "aa/", "cc/", "c/", "long/"])
    assert (found >= 0).tolist() == [True, True, False, True, False]
    assert known.blocks[found[[0, 1, 3]]].tolist() == [False, True, True]


def test_no_rules(tmp_path):
    DigestArray.save(str(tmp_path), {})
    assert np.all(DigestArray(str(tmp_path)).find(["a/"]) == -1)
