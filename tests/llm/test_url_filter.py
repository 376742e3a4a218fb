"""URL verdicts against a plain comparison with every rule."""

from __future__ import annotations

import re

import numpy as np
import pytest

from statmart.llm import url_filter

ODD_URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y", "http://example.com", "a://com/://b.net/es/",
            "http://example.com?x=/en/", "https://notexample.com/en/", "http://com/", "http://x.net/es", "http://.net/fr/é",
            "http://a..net/es/#", "http://spam-farm.example.org/", "x://multi\nline.com/en/"]


def brute_force(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate({c: c + 32 for c in range(65, 91)}), match[2]) if match else ("", "")
    fits = [(entry, verdict) for verdict, entry in url_filter.RULES
            for rule_host, rule_path in [entry.split("/", 1)]
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path)]
    return host, path, *max(fits, key=lambda x: len(x[0]), default=(None, None))


@pytest.mark.parametrize("case", ["small", "odd", "empty"])
def test_verdicts_match_brute_force(spark, small_dir, folder_of, case):
    pages = (spark.read.parquet(f"{small_dir}/pages.parquet") if case == "small"
             else spark.createDataFrame(list(enumerate(ODD_URLS * 2)), "page_id long, url string"))
    pages = pages.limit(0) if case == "empty" else pages
    rows = url_filter.run_url_filter(spark, folder_of(pages=pages)).collect()
    expected = {r.page_id: brute_force(r.url) for r in pages.collect()}
    assert sorted(r.page_id for r in rows) == sorted(expected)
    for r in rows:
        host, path, rule, verdict = expected[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        blocked = any(("." + host).endswith("." + h) for h in url_filter.BLOCKED_HOSTS) and path
        assert r.verdict == (verdict or ("block" if blocked else "allow"))


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "digests", lambda strings: np.array([len(s) for s in strings], np.uint64))
    table = url_filter.DigestTable(url_filter.write_digests([("block", "a.b/"), ("allow", "c.d/")], str(tmp_path)))
    assert table.judge(["x.c.d", "a.b", "e.f"], ["/", "/q", "/"]) == [("c.d/", "allow"), ("a.b/", "block"), (None, None)]
