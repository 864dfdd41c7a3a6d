"""URL rules against plain Python. All addresses are made up for these tests."""

import random
from itertools import combinations

import pytest

from fillscope.llm import url_rules
from fillscope.llm.url_rules import ALLOW, BLOCK, TokenRule

URLS = {
    "https://www.Example.ORG/en/2?x=1#top": ("www.example.org", "/en/2", "org/"),
    "http://m.example.org/en/17": ("m.example.org", "/en/17", "example.org/en/1"),
    "http://example.org/es/a": ("example.org", "/es/a", "example.org/es/"),
    "http://badexample.org/es/a": ("badexample.org", "/es/a", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.com/FR/1": ("example.com", "/FR/1", None),
    "ftp://ÉX.com/fr/http://a.org/": ("Éx.com", "/fr/http://a.org/", "com/fr/"),
    "x?u=http://a.org/": ("a.org", "/", "org/"),
    "http://a.net?/b/": ("a.net", "", None),
    "http://a\n.com/de/\nx": ("a\n.com", "/de/\nx", "com/de/"),
    "no address": ("", "", None), "": ("", "", None), None: ("", "", None),
    "http://a.com/de/" + "y/" * 40_000: ("a.com", "/de/" + "y/" * 40_000, "com/de/"),
}


def test_longest_site_rule_wins(spark):
    rows = [(i, url) for i, url in enumerate(URLS)] + [(None, "http://a.org/"), (0, "http://a.org/")]
    df = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule", "3 AS tokens")
    found = [tuple(r) for r in url_rules.judged(df).collect()]
    assert len(found) == len(rows)
    by_id = {r[0]: r[1:] for r in found if r[:3] not in ((None, "a.org", "/"), (0, "a.org", "/"))}
    for i, (url, want) in enumerate(URLS.items()):
        assert by_id[i][:3] == want, url
        assert by_id[i][3] == url_rules.SITE_RULES.get(want[2], by_id[i][3])
    assert url_rules.judged(df.limit(0)).count() == 0


def test_mined_rules_match_counting_every_combination(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(400):
        tokens = sorted({f"{kind}:{draw.randint(0, 3)}" for kind in "abcd" if draw.random() < 0.9})
        bad = "a:1" in tokens and "b:2" in tokens or "c:3" in tokens and draw.random() < 0.9
        rows.append((tokens, BLOCK if bad else ALLOW))
    found = url_rules.mined_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.01, 0.8)
    sure = {}
    for verdict in (ALLOW, BLOCK):
        for size in range(1, 5):
            for part in {c for tokens, _ in rows for c in combinations(tokens, size)}:
                held = [v for tokens, v in rows if set(part) <= set(tokens)]
                if held.count(verdict) >= 4 and held.count(verdict) / len(held) >= 0.8:
                    sure[verdict, frozenset(part)] = held.count(verdict) / len(held), held.count(verdict)
    want = {
        (v, t): c for (v, t), c in sure.items()
        if not any(w == v and u < t and d[0] >= c[0] for (w, u), d in sure.items())
    }
    assert {(r.verdict, r.tokens): (pytest.approx(r.confidence), r.support) for r in found} == want
    assert (BLOCK, frozenset({"a:1", "b:2"})) in want


def test_surest_rule_decides(spark):
    rules = [TokenRule(frozenset("ab"), BLOCK, 0.99, 5), TokenRule(frozenset("a"), ALLOW, 0.9, 50), TokenRule(frozenset("c"), BLOCK, 0.8, 9)]
    rows = spark.createDataFrame([(list(t),) for t in ("ab", "ac", "bc", "b", "")], "tokens array<string>")
    verdicts = [r[0] for r in rows.select(url_rules.matcher(rules, "unknown")("tokens")).collect()]
    assert verdicts == [BLOCK, ALLOW, BLOCK, "unknown", "unknown"]


def test_verdicts_carry_over_to_other_sites(spark):
    rows = [(i, f"http://a{i % 9}.example.{('org', 'com', 'net')[i % 3]}/{('es', 'fr')[i % 2]}/{i}") for i in range(600)]
    found = url_rules.judged(spark.createDataFrame(rows, "page_id long, url string")).where("rule IS NULL").collect()
    net = {(r.path[1:3], r.verdict) for r in found if r.host.endswith("net")}
    assert net == {("es", BLOCK), ("fr", ALLOW)}
