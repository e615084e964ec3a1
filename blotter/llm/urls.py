"""Allow and block web pages by URL rules, with few regular expressions per URL.

A rule is a regular expression together with the literal tokens that every URL it fits must hold.
Each rule is filed under the one of its tokens that is rarest among the URLs at hand.  The tokens
of a URL then fetch the few rules that can fit it, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

TOKEN = r"[a-z0-9]+"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in the lower-case host followed by the path.

    Rules of a higher ``rank`` beat others, then longer names do.  Only rules with ``named`` are
    reported by name; the others just give the verdict.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0
    named: bool = False


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for ``host`` with its subdomains and every path that starts with ``path``."""
    # Only the host's tokens: the start of a path may end inside a token of the URL.
    return UrlRule(host + path, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(re.findall(TOKEN, host.lower())), rank=1, named=True)


SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)
# Hosts that sell, spam or gamble, and pages that only serve advertisements or sessions.
PATTERN_RULES = (
    UrlRule("spam host", BLOCK, r"\A[^/]*\bspam\b", ("spam",)),
    UrlRule("cheap pills", BLOCK, r"\A[^/]*\bcheap-[a-z]+", ("cheap",)),
    UrlRule("casino host", BLOCK, r"\A[^/]*\bcasino\b", ("casino",)),
    UrlRule("adult host", BLOCK, r"\A[^/]*\b(?:xxx|porn)\b", ()),
    UrlRule("ad host", BLOCK, r"\A[^/]*\b(?:ads?|adserver|doubleclick)\b", ()),
    UrlRule("login page", BLOCK, r"/(?:login|signin)(?:/|\.|\Z)", ()),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_index(urls: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token among ``urls`` (columns host and path); rules without tokens under ''."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    tokens = F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0))
    seen = urls.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, wanted)))).alias("token")) if wanted else None
    # One row for each token of the rule list.
    counts = dict(seen.groupBy("token").count().collect()) if wanted else {}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + PATTERN_RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    The fitting rule of the highest rank and then the longest name wins (of equals, the first by
    name); ``rule`` is null where it is not a named one.  URLs that no rule fits are allowed.  Null
    URLs and those without ``://`` have an empty host and path.  Other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    index = rule_index(urls, rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = {t: [(r, re.compile(r.pattern)) for r in found] for t, found in index.items()}

        def best(url: str) -> UrlRule | None:
            tokens = {"", *re.findall(TOKEN, url.lower())}
            fits = [rule for t in tokens & compiled.keys() for rule, pattern in compiled[t] if pattern.search(url)]
            return min(fits, key=lambda r: (-r.rank, -len(r.name), r.name), default=None)

        for batch in batches:
            found = [best(host + path) for host, path in zip(batch["host"], batch["path"], strict=True)]
            yield batch.assign(rule=[r.name if r and r.named else None for r in found],
                               verdict=[r.verdict if r else ALLOW for r in found])

    return urls.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole page table."""
    return judge_urls(read_table(spark, data_dir, "pages"))
