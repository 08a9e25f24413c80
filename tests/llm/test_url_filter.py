"""URL parts and rules against plain Python, and held-out accuracy, on URLs
made up for the test."""

from __future__ import annotations

import random

from venuescope.llm.url_filter import RULES, judge_urls


def expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name)).name if fits else None


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1", "http://example.org/en/15?x", "https://badexample.org/en/1", "x://É.com/fr/#a", "http://com", "http://a.com?/de/", "http://a.com/de/://b.org/", "a://b\n.org/\n/x", "http://org/"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    verdicts = {r.name: r.verdict for r in RULES}
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule) == expected(urls[r.page_id])
        assert r.verdict == verdicts[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_learned_verdicts_on_unseen_urls(spark):
    rng = random.Random(3)
    good, bad = ["library", "museum", "school"], ["casino", "poker", "bonus"]
    urls = [(i, f"http://{rng.choice(good if i % 2 else bad)}{rng.randint(0, 10**6)}.net/{rng.choice('abc')}/{i}") for i in range(600)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labelled = spark.createDataFrame([(u, "allow" if i % 2 else "block") for i, u in urls[:300]], "url string, verdict string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, labelled=labelled).collect()}
    assert sum(found[i] == ("allow" if i % 2 else "block") for i in range(300, 600)) >= 285


def test_no_pages_and_no_labels(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert judge_urls(spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/")], "page_id long, url string")).collect()[1].verdict == "allow"
