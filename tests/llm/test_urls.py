"""URL rules: parts of odd URLs, listed rules, and mined rules against a plain search."""

import itertools

from pyspark.sql import functions as F

from salescope.llm import urls

LISTED = [urls.ListedRule("net", "/", "block"), urls.ListedRule("example.net", "/en/", "allow")]


def test_parts_of_odd_urls(spark):
    cases = {"http://A.Example.NET/en/X?q=1#t": ("a.example.net", "/en/X"), "https://b.org": ("b.org", ""), "https://b.org?x=/a": ("b.org", ""),
             "no scheme/at/all": ("", ""), "": ("", ""), None: ("", ""), "x://h/a://b/c": ("h", "/a://b/c"), "://h#f/x": ("h", ""),
             "http://ÄB.de/ß": ("Äb.de", "/ß"), "http://": ("", ""), "http://h/a\nb": ("h", "/a\nb"), "http:////x": ("", "//x")}
    host, path = urls.host_and_path(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("h"), path.alias("p")).collect()
    assert {r.url: (r.h, r.p) for r in rows} == cases


def test_longest_listed_rule_decides(spark):
    rows = [("http://example.net/en/1", "example.net/en/", "allow"), ("http://a.example.net/en/1", "example.net/en/", "allow"),
            ("http://badexample.net/en/1", "net/", "block"), ("http://example.net/en", "net/", "block"), ("http://net/", "net/", "block"),
            ("http://internet/", None, "allow"), ("http://x.net", None, "allow"), (None, None, "allow")]
    pages = spark.createDataFrame([(i, r[0], "mine") for i, r in enumerate(rows)], "id int, url string, Verdict string")
    got = {r.id: (r.rule, r.verdict) for r in urls.judged(pages, LISTED, min_support=0.9).collect()}
    assert got == {i: r[1:] for i, r in enumerate(rows)}


def test_mined_rules_equal_a_plain_search(spark):
    rows = []
    for n in range(240):  # made-up tokens: d with e is blocked, as is g nine times in ten
        have = [t for k, t in enumerate("abcdefg") if (n * 7919 >> k) % (k % 3 + 2) == 0]
        rows.append((have, "block" if {"d", "e"} <= set(have) or ("g" in have and n % 10) else "allow"))
    rules = urls.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), min_support=0.05, min_confidence=0.85)
    got = {(r.tokens, r.verdict): (r.support, round(r.confidence, 9)) for rs in rules.index.values() for r in rs}
    expected = {}
    for size in range(1, 8):
        for some in map(frozenset, itertools.combinations("abcdefg", size)):
            labels = [v for t, v in rows if some <= set(t)]
            for verdict in ("allow", "block"):
                n = labels.count(verdict)
                if n >= 0.05 * len(rows) and n >= 0.85 * len(labels):
                    expected[some, verdict] = len(labels), round(n / len(labels), 9)
    assert got == expected and len(got) > 5
    assert rules.verdict(["d", "e"]) == "block" and rules.verdict(["unseen"]) == "allow" and rules.verdict([]) == "allow"


def test_one_very_common_url_with_many_tokens_and_no_labels(spark):
    long = "http://a.b.c.d.net/" + "/".join(f"w{i}x" for i in range(40))
    pages = spark.createDataFrame([(long,)] * 500 + [("http://example.org/w0x",)], "url string")
    assert urls.judged(pages, LISTED).groupBy("verdict").count().collect() == [("block", 501)]
    assert urls.judged(pages, []).filter("verdict = 'allow' and rule is null").count() == 501
    assert urls.judged(pages.limit(0), LISTED).count() == 0


def test_every_token_of_a_long_url_can_decide(spark):
    """Made-up URLs with 12 tokens that lean to blocking, and two that only together mean to allow."""
    rows = [([f"t{k:02}" for k in range(12) if (n + k) % 12] + ["x"] * (n % 2) + ["y"] * (n % 4 > 1), "allow" if n % 4 == 3 else "block")
            for n in range(480)]
    rules = urls.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), min_support=0.1)
    assert rules.verdict(["x", "y"]) == "allow" and rules.verdict([*rows[3][0]]) == "allow"
