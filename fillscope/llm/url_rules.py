"""Allow or block pages by their URL: stated site rules, and rules mined for all other URLs.

Site rules decide the URLs they fit. Those decisions are labels: FP-growth finds combinations of URL
tokens that occur often among them, and combinations that nearly always go with one verdict become
rules for the URLs no site rule fits. A rule is kept only if no part of it is as sure. Rules are
matched through an inverted index from their rarest token.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm.common import read, staged

ALLOW, BLOCK = "allow", "block"
# Site (host, then the beginning of the path) -> verdict.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class TokenRule(NamedTuple):
    """URLs with all these tokens get the verdict; ``confidence`` and ``support`` are its record."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: int


def url_part(url: Column, part: int) -> Column:
    """Host (1), path (2) or query (3); empty where the URL is null or has none."""
    return F.coalesce(F.regexp_extract(url, PARTS, part), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest site rule that fits, or null. A rule fits its host and all its subdomains, where the
    path begins with the rule's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """At most one token of each of seven kinds, so that a URL has few combinations however long it is.

    Digits count as alike: top-level domain, site, host, first and last step of the path, its
    depth, and the names of the query's parameters.
    """
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    names = F.array_sort(F.array_distinct(F.regexp_extract_all(query, F.lit("(?:^|&)([^=&]+)"), 1)))

    def ending(n: int) -> Column:
        return F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), "."))

    def plain(text: Column) -> Column:
        return F.regexp_replace(text, "[0-9]+", "0")

    tokens = {
        "domain": F.when(host != "", ending(1)),
        "site": ending(2),
        "host": F.when(F.size(labels) > 2, host),
        "first": plain(F.get(steps, F.lit(0))),
        "last": F.when(F.size(steps) > 1, plain(F.get(steps, F.size(steps) - 1))),
        "depth": F.size(steps).cast("string"),
        "query": F.when(F.size(names) > 0, plain(F.array_join(names, "&"))),
    }
    return F.array_compact(F.array(*[F.concat(F.lit(f"{kind}:"), token) for kind, token in tokens.items()]))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[TokenRule]:
    """Token combinations of ``labelled (tokens, verdict)`` that predict a verdict.

    They are held by at least ``min_support`` of the rows with their verdict, and ``min_confidence`` of the
    rows that hold them have that verdict. With seven tokens a row, there are at most
    ``256 / min_support`` of them, so they may be collected.
    """
    rows = staged(labelled.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items")), "url_rules")
    total = rows.count()
    if not total:
        return []
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows)
    verdict = F.get("consequent", F.lit(0))
    found = model.associationRules.where(verdict.startswith("=")).select(
        "antecedent", F.substring(verdict, 2, 99).alias("verdict"), "confidence", F.round(F.col("support") * total).cast("long")
    )
    rules = [TokenRule(frozenset(tokens), *rest) for tokens, *rest in map(tuple, found.collect())]
    return without_refinements(rules)


def without_refinements(rules: list[TokenRule]) -> list[TokenRule]:
    """Drop rules of which a part gives the same verdict at least as surely."""
    kept: dict[tuple[str, frozenset[str]], TokenRule] = {}
    surest: dict[tuple[str, frozenset[str]], float] = {}  # the most confidence of a rule or its parts
    for rule in sorted(rules, key=lambda r: len(r.tokens)):
        parts = (surest.get((rule.verdict, rule.tokens - {token}), 0.0) for token in rule.tokens)
        most = max(parts, default=0.0)
        surest[rule.verdict, rule.tokens] = max(most, rule.confidence)
        if rule.confidence > most:
            kept[rule.verdict, rule.tokens] = rule
    return sorted(kept.values(), key=lambda r: (-r.confidence, -r.support, r.verdict, sorted(r.tokens)))


def matcher(rules: list[TokenRule], default: str):
    """A function from URL tokens to the verdict of the surest rule that fits, or ``default``.

    ``rules`` come surest first. Each is listed under its rarest token, so a URL meets only the rules
    listed under its own tokens.
    """
    holders: dict[str, int] = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            holders[token] += 1
    index = defaultdict(list)
    for place, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (holders[t], t), default="")].append((place, rule.tokens))

    def verdict(tokens: frozenset[str]) -> str:
        found = (place for token in (*tokens, "") for place, wanted in index.get(token, ()) if wanted <= tokens)
        place = min(found, default=None)
        return default if place is None else rules[place].verdict

    @F.pandas_udf("string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([verdict(frozenset(tokens)) for tokens in batch], dtype="object")

    return judge


def judged(
    pages: DataFrame,
    site_rules: dict[str, str] = SITE_RULES,
    min_support: float = 0.001,
    min_confidence: float = 0.8,
    default: str = ALLOW,
) -> DataFrame:
    """``pages (page_id, url)`` with ``host``, ``path``, the site ``rule`` that fits, and the ``verdict``.

    Where no site rule fits, ``rule`` is null and mined rules decide; where none of those fits
    either, ``default`` stands. A null URL, or one without ``://``, has an empty host and path. Rows that
    repeat are judged alike; other columns are left out.
    """
    url = F.col("url")
    parts = pages.select(
        "page_id", host_of(url).alias("host"), url_part(url, 2).alias("path"), url_part(url, 3).alias("query")
    )
    ruled = parts.withColumn("rule", site_rule(F.col("host"), F.col("path"), site_rules))
    stated = F.create_map(*[F.lit(x) for pair in site_rules.items() for x in pair])[F.col("rule")] if site_rules else F.lit(None)
    tokens = url_tokens(F.col("host"), F.col("path"), F.col("query"))
    labelled = ruled.where("rule IS NOT NULL").select(tokens.alias("tokens"), stated.alias("verdict"))
    judge = matcher(mined_rules(labelled, min_support, min_confidence), default)
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(stated, judge(tokens)).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged(read(spark, folder, "pages"))
