"""Judge urls by pattern rules that are indexed by their rarest literal token.

Every rule is a regular expression, but a url is only matched against the
rules of the tokens that it contains. All of it runs as column expressions.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: The index is a constant in the query plan, so the number of rules has a limit.
MAX_RULES = 100_000

#: Every url has this token; it fetches the rules that hold no complete token.
_ANY = ""

_TOKEN = re.compile(r"[a-z0-9]+")


class SiteRule(NamedTuple):
    """Judge a host with its subdomains, below a path prefix that starts with a slash."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def regex(self) -> str:
        return rf"^\.([^/]*\.)?{_quote(self.name)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that a matching url has whole; the last one may go on in the url."""
        return _TOKEN.findall(re.sub(r"[a-z0-9]+$", "", self.name))


class PatternRule(NamedTuple):
    """Judge urls with ``name`` anywhere in ``.host/path``; ``*`` stands for any text."""

    name: str
    verdict: str

    @property
    def regex(self) -> str:
        return "(?s)" + ".*".join(map(_quote, self.name.split("*")))

    @property
    def tokens(self) -> list[str]:
        """Tokens that the pattern itself separates from what surrounds them."""
        return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", self.name)


def _quote(text: str) -> str:
    return re.sub(r"([^a-zA-Z0-9])", r"\\\1", text) if text.isascii() else re.sub(r"([!-/:-@\[-`{-~])", r"\\\1", text)


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    return F.coalesce(host, F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^a-z0-9]+"))


def _token_counts(address: DataFrame, rules: Sequence[SiteRule | PatternRule]) -> dict[str, int]:
    """In how many urls each token of the rules occurs; as many rows as tokens at most."""
    wanted = F.from_json(F.lit(json.dumps(sorted({t for r in rules for t in r.tokens}))), "array<string>")
    found = address.select(F.explode(F.array_intersect(_tokens(F.col("_address")), wanted)).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def _candidates(tokens: Column, rules: Sequence[SiteRule | PatternRule], counts: dict[str, int]) -> Column:
    """The rules whose rarest token is among ``tokens``.

    The index is a constant array of buckets by the token's checksum, so a
    lookup takes the same time for any number of rules.
    """
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for order, rule in enumerate(rules):
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=_ANY)
        site = isinstance(rule, SiteRule)
        row = {"site": site, "length": len(rule.name), "order": -order, "token": token}
        row |= {"regex": rule.regex, "name": rule.name, "verdict": rule.verdict}
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(row)
    rule_type = "struct<site:boolean,length:int,order:int,token:string,regex:string,name:string,verdict:string>"
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<array<{rule_type}>>")

    def fetch(token: Column) -> Column:
        bucket = F.get(index, (F.crc32(token.cast("binary")) % len(buckets)).cast("int"))
        return F.filter(bucket, lambda rule: rule["token"] == token)

    return F.flatten(F.transform(F.array_distinct(F.array_append(tokens, F.lit(_ANY))), fetch))


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule | PatternRule], default: str = ALLOW) -> DataFrame:
    """Add host, path, rule, pattern and verdict to ``pages`` (url); one row stays one row.

    Of the site rules that fit, the longest decides and is named in ``rule``;
    without one, the longest pattern rule decides and is named in
    ``pattern``; else the verdict is ``default``. Earlier rules win ties. A
    null url, or one without ``://``, has an empty host and path. Columns of
    ``pages`` with the added names are replaced.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the index takes {MAX_RULES}")
    parts = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    parts = parts.withColumn("_address", F.concat(F.lit("."), "host", "path"))
    candidates = _candidates(_tokens(F.col("_address")), rules, _token_counts(parts, rules))
    fitting = F.filter(candidates, lambda rule: F.rlike(F.col("_address"), rule["regex"]))
    best = parts.withColumn("_rule", F.array_max(fitting))
    return best.withColumns(
        {
            "rule": F.when(F.col("_rule.site"), F.col("_rule.name")),
            "pattern": F.when(~F.col("_rule.site"), F.col("_rule.name")),
            "verdict": F.coalesce("_rule.verdict", F.lit(default)),
        }
    ).drop("_address", "_rule")
