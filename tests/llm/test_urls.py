"""Stated url rules against a plain reading, and mined rules against counting."""

from __future__ import annotations

import re

from quarry.llm import urls

ODD = [None, "", "no scheme", "://", "http://COM", "http://com/", "HTTP://WWW.Example.COM/en/x?y=/#z", "a://b://example.com/en/",
       "http://xexample.com/en/", "http://m.example.com/en", "http://é.NET/fr/\n/x", "http://net?/es/", "x\ny://net/es/1#?"]


def plain(url: str | None) -> tuple[str, str, str | None]:
    head, sign, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r.name for r in urls.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return host, path, max(fits, key=len, default=None)


def test_stated_rules_on_all_and_odd_urls(spark, tables, odd_tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    odd = spark.createDataFrame([(-i, u) for i, u in enumerate(ODD, 1)], "page_id long, url string")
    pages = pages.union(odd).union(spark.read.parquet(f"{odd_tables}/pages.parquet").select("page_id", "url"))
    given = sorted(map(str, ((r.page_id, *plain(r.url)) for r in pages.collect())))
    rows = urls.filter_urls(pages).collect()
    assert sorted(map(str, ((r.page_id, r.host, r.path, r.rule) for r in rows))) == given
    verdicts = {r.name: r.verdict for r in urls.RULES}
    assert all(r.verdict == verdicts.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in rows)


def test_mined_rules_judge_the_other_urls(spark):
    stated = (urls.Rule("block", "ads.com", "/"), urls.Rule("allow", "good.com", "/"))
    rows = [f"http://x{i}.ads.com/track/{i}" for i in range(30)] + [f"http://good.com/news/{i}" for i in range(30)]
    new = {"http://other.org/track/1": "block", "http://other.org/news/2": "allow", "http://other.org/": "allow"}
    pages = spark.createDataFrame([(i, u, 1.0) for i, u in enumerate([*rows, *new])], "page_id long, url string, confidence double")
    found = {r.page_id: r.verdict for r in urls.filter_urls(pages, stated).collect()}
    assert [found[i] for i in range(60, 63)] == list(new.values())


def test_names_of_stated_rules_and_common_verdicts_judge_no_other_urls(spark):
    rows = [f"http://a{i}.example.com/{'en' if i % 4 else 'de'}/all/{i}" for i in range(80)] + [f"http://b{i}.example.net/fr/all/{i}" for i in range(20)]
    new = ["http://c.example.org/en/1", "http://c.example.net/en/1", "http://c.org/all/1"]
    pages = spark.createDataFrame(list(enumerate(rows + new)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.filter_urls(pages).collect()}
    assert sum(found[i][1] == "block" for i in range(100)) == 80
    assert [found[i] for i in range(100, 103)] == [(None, "allow")] * 3


def test_rules_have_their_counted_support_and_confidence(spark):
    rows = [(["a", "b"], "block")] * 6 + [(["a"], "allow")] * 3 + [(["b", "c"], "allow")]
    rules = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.2, 0.6).collect()
    assert {(tuple(r.needs), r.posted, r.verdict, round(r.confidence, 3), r.support) for r in rules} == {
        (("a",), "a", "block", 0.667, 0.6), (("b",), "b", "block", 0.857, 0.6), (("a", "b"), "b", "block", 1.0, 0.6)}


def test_empty_table(spark):
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
