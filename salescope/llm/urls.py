"""URL filtering: hand-written rules first, mined association rules for the rest.

A URL's host and path are cut into tokens. Frequent combinations of tokens are
mined from labelled URLs together with their labels; a combination becomes a rule
when enough labelled URLs have it and nearly all of them share one label. All tokens
take part; those that would only repeat what another one says are counted once. Rules
are filed under their rarest token, so a URL is compared only with rules that can
fit it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class ListedRule:
    """A hand-written rule for a host, all its subdomains, and the paths that start with ``path``."""
    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class MinedRule:
    """URLs with all these tokens get the verdict; ``confidence`` of the ``support`` labelled ones did."""
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: int


@dataclass
class MinedRules:
    index: dict[str, list[MinedRule]] = field(default_factory=dict)  # by the rarest token of each rule
    default: str = ALLOW
    same: dict[str, str] = field(default_factory=dict)  # the token that stands for others with the same labelled URLs

    def verdict(self, tokens: Iterable[str]) -> str:
        """That of the surest fitting rule; of equally sure ones the best supported, then the longest, then a blocking one."""
        found = Counter(self.same.get(t, t) for t in set(tokens))
        fitting = [r for t in found for r in self.index.get(t, ()) if r.tokens <= found.keys()]
        if not fitting:
            return self.default
        return max(fitting, key=lambda r: (r.confidence, r.support, sum(found[t] for t in r.tokens), r.verdict)).verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without a ``://`` or for null."""
    url, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def listed_rule(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """Struct of the longest fitting rule's ``rule`` text and ``verdict``, null when none fits."""
    def fits(r: ListedRule) -> Column:
        return ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))

    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: the labels of its host and the words of its path; plain numbers are left out."""
    def words(text: Column, kind: str) -> Column:
        named = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}-]+"), lambda w: (w != "") & ~w.rlike(r"^[0-9]+$"))
        return F.transform(named, lambda w: F.concat(F.lit(kind), w))

    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def mine(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9,
         tokens_col: str = "tokens", verdict_col: str = "verdict") -> MinedRules:
    """Learn rules from URLs' tokens and verdicts (``allow`` or ``block``).

    A rule covers at least ``min_support`` of the labelled URLs, and at least
    ``min_confidence`` of those it covers have its verdict. Every frequent token
    takes part, however many a URL has. What can't change a verdict is not combined:

    * Tokens of exactly the same labelled URLs are one, and any of them fits its rules.
    * A token whose URLs all have one verdict is a rule by itself; with more tokens
      it would be no surer and cover no more.

    The number of rules grows with the ways in which the other tokens are often
    combined. Rows with a null are left out; without labelled rows there are no rules.
    """
    rows = labelled.select(F.col(tokens_col).alias("tokens"), F.col(verdict_col).alias("verdict")).dropna()
    total = rows.count()
    found = MinedRules()
    if not total:
        return found
    # sums of two hashes of their URLs tell which tokens have the same ones
    urls = [F.xxhash64(F.lit(i), "tokens", "verdict").cast("decimal(20,0)").alias(f"urls{i}") for i in range(2)]
    # at most max. tokens per URL / min_support tokens are frequent enough to be in a rule
    frequent = (rows.select(F.explode("tokens").alias("token"), (F.col("verdict") == BLOCK).cast("long").alias("blocked"), *urls)
                .groupBy("token").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("blocked", "urls0", "urls1")])
                .filter(F.col("n") >= min_support * total).collect())
    often, first = {}, {}
    for r in sorted(frequent, key=lambda r: r.token):
        found.same[r.token] = token = first.setdefault(r[1:], r.token)
        if token != r.token:
            continue
        if r.blocked in (0, r.n):
            found.index[token] = [MinedRule(frozenset([token]), BLOCK if r.blocked else ALLOW, 1.0, r.n)]
        else:
            often[token] = r.n
    if not often:
        return found
    items = rows.select(F.array_append(F.array_intersect("tokens", F.lit(list(often))), F.concat(F.lit("="), "verdict")).alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=min_support).fit(items).freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    with_verdict = sets.select(F.filter("items", lambda i: ~F.startswith(i, F.lit("="))).alias("tokens"),
                               F.get(F.filter("items", lambda i: F.startswith(i, F.lit("="))), 0).alias("verdict"), "freq")
    known = with_verdict.filter(F.col("verdict").isNotNull() & (F.size("tokens") > 0))
    covered = with_verdict.filter(F.col("verdict").isNull()).select("tokens", F.col("freq").alias("covered"))
    for r in known.join(covered, "tokens").filter(F.col("freq") >= min_confidence * F.col("covered")).collect():
        rarest = min(r.tokens, key=lambda t: (often[t], t))
        found.index.setdefault(rarest, []).append(MinedRule(frozenset(r.tokens), r.verdict[1:], r.freq / r.covered, r.covered))
    return found


def judged(pages: DataFrame, listed: list[ListedRule], url_col: str = "url", **mining) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    Where a listed rule fits, the longest one decides and ``rule`` names it. These
    URLs also serve as labels: rules mined from them (``mining`` goes to ``mine``)
    judge all other URLs, and what no rule fits is allowed. A URL without a host,
    null included, has empty parts and is allowed. Columns of these names in
    ``pages`` are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    kept = [pages[c].alias(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parted = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule = listed_rule(F.col("host"), F.col("path"), listed)
    rules = mine(parted.select(tokens(F.col("host"), F.col("path")).alias("tokens"), rule["verdict"].alias("verdict")), **mining)

    @F.pandas_udf("string")
    def mined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(rules.verdict)

    return (parted.withColumn("rule", rule["rule"])
            .withColumn("verdict", F.coalesce(rule["verdict"], mined(tokens(F.col("host"), F.col("path"))))))
