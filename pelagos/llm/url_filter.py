"""URL rules: an index of pattern rules by their rarest literal token.

A rule is a regular expression over a URL's host and path, with the literal
tokens that any match must contain. Each rule is filed under the one of its
tokens that the fewest URLs hold. A URL's own tokens then fetch the rules that
can match it, and only those run their expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.llm.tables import with_columns
from pelagos.operators.joins import broadcast_bounded

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Filed under this token are the rules without a literal; every URL holds it.
ANY = ""


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path. Where several rules match, the
    highest ``rank`` decides, then the first name by code point."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule like ``example.com/de/``: it fits the host and its subdomains if
    the path starts with the rule's. Longer rules outrank shorter ones, and all
    of them outrank ``pattern_rule``s."""
    host, slash, path = site.partition("/")
    quoted = re.sub(r"([^A-Za-z0-9/_-])", r"\\\1", host + slash + path)
    whole = re.match(r"(?:.*[^A-Za-z0-9])?", host + slash + path, re.S)[0]  # the last token may go on in the URL
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{quoted}", _tokens(whole), 1_000_000 + len(site))


def pattern_rule(verdict: str, name: str, pattern: str, tokens: Sequence[str] = ()) -> UrlRule:
    """A free regular expression. ``tokens`` are letter-and-digit runs that
    stand whole in every URL that it matches; with none, it runs on all URLs."""
    return UrlRule(name, verdict, pattern, _tokens(" ".join(tokens)), 0)


def _tokens(text: str) -> tuple[str, ...]:
    return tuple(sorted({t for t in re.split(r"[^a-z0-9]+", text.translate(str.maketrans(UPPER, LOWER))) if t}))


#: Host names that advertise what spam sites sell.
SPAM_HOSTS: tuple[UrlRule, ...] = tuple(
    pattern_rule("block", f"host word {word}", rf"^[^/]*\b{word}\b", [word])
    for word in ("casino", "escort", "gambling", "payday", "pills", "poker", "porn", "replica", "spam", "torrent", "viagra", "warez", "xxx")
)


def host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Appends ``host`` (A-Z lower-cased) and ``path``. Both are empty where
    the URL is null or has no ``://``."""
    whole = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    at = F.locate("://", whole)
    rest = F.when(at > 0, F.substr(whole, at + 3)).otherwise("")
    place = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.regexp_extract(place, r"^[^/]*", 0)
    return with_columns(df, {"host": F.translate(host, UPPER, LOWER), "path": F.substr(place, F.length(host) + 1)})


def judge_urls(df: DataFrame, rules: Sequence[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Appends ``host``, ``path``, ``rule`` (the deciding rule's name, else
    null) and ``verdict`` (the rule's, else ``otherwise``).

    Each distinct host and path is judged once. Null and malformed URLs have an
    empty host and path, which only a rule without tokens can match. Input
    columns of these names are replaced; no row is dropped or merged.
    """
    pages = host_and_path(df, url)
    places = pages.select("host", "path").distinct()
    subject = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.array(F.lit(ANY)), F.split(F.translate(subject, UPPER, LOWER), "[^a-z0-9]+")))
    held = places.select("host", "path", F.explode(tokens).alias("token"))

    spark = df.sparkSession
    schema = "array<struct<name:string,verdict:string,pattern:string,tokens:array<string>,rank:int>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), schema)))
    table = table.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit(ANY)))))
    n_tokens = sum(max(1, len(r.tokens)) for r in rules)
    seen = held.join(broadcast_bounded(table.select("token").distinct(), n_tokens), "token", "left_semi").groupBy("token").count()
    rarest = Window.partitionBy("name", "pattern").orderBy(F.coalesce("count", F.lit(0)), "token")
    index = (table.join(broadcast_bounded(seen, n_tokens), "token", "left").withColumn("nth", F.row_number().over(rarest))
             .filter("nth = 1").select("token", "name", "verdict", "pattern", "rank"))

    matched = held.join(broadcast_bounded(index, len(rules)), "token").filter(F.rlike(subject, F.col("pattern")))
    best = F.min_by(F.struct(F.col("name").alias("rule"), "verdict"), F.struct(-F.col("rank"), "name"))
    decided = matched.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", F.col("best.verdict").alias("verdict"))
    first = [F.col(f"p.`{c}`") for c in pages.columns if c.lower() not in ("rule", "verdict")]
    same = (F.col("p.host") == F.col("d.host")) & (F.col("p.path") == F.col("d.path"))
    return pages.alias("p").join(decided.alias("d"), same, "left").select(
        *first, F.col("d.rule").alias("rule"), F.coalesce("d.verdict", F.lit(otherwise)).alias("verdict"))
