"""Secrets in texts: credentials of known form, and strings too random for words.

Strings of known form are found by patterns. Others give themselves away by
their entropy: a window slides over every long unbroken string and the counts
of its characters are kept up to date as one enters and one leaves. A string is
suspicious if any window is more random than its character class allows, unless
an allow-list knows it as harmless. All of it runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of ``pattern``, then drops those
    that ``confirms`` doesn't accept. No pattern may match the empty string."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column] = lambda match: F.lit(True)


@dataclass(frozen=True)
class CharacterClass:
    """Unbroken strings of ``alphabet`` (upper case counts as lower case if
    ``folded``) with at least ``window`` characters, and the entropy in bits per
    character that words and numbers of this class stay below."""

    kind: str
    alphabet: str
    window: int
    limit: float
    folded: bool = False


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Credentials of known form. An upper-case or hexadecimal run that is long
#: enough is always matched whole, so its length can stand in the pattern.
KNOWN_FORMS = (
    Detector("assign", ASSIGNMENT, lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 8),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)

#: Random strings of these classes reach about 3.4 and 4.2 bits in a window.
CLASSES = (
    CharacterClass("random_hex", "0123456789abcdef", window=20, limit=3.0, folded=True),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", window=24, limit=3.9),
)

#: Harmless whole strings: words and numbers, also joined as in paths, dates and
#: page names; identifiers of the UUID form; checksums of web resources;
#: alphabets and digits in order.
ALLOWED = (
    "[+/_-]*+(?:[A-Za-z]++|[0-9]++)(?:[+/_-]++(?:[A-Za-z]++|[0-9]++))*+[+/_-]*+",
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    "sha(?:256|384|512)-.*",
    ".*(?:0123456789|(?i:abcdefghij)).*",
)


def highest_entropy(string: Column, alphabet: str, window: int) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window``
    neighbouring characters. All of them must belong to ``alphabet``."""
    codes = F.transform(F.split(string, ""), lambda c: F.call_function("locate", c, F.lit(alphabet)) - 1)

    def slide(code: Column) -> Column:
        # total: the sum of n * log2(n) over the counts n in the window. One more of n adds gain(n).
        def gain(n: Column) -> Column:
            return (n + 1) * F.log2(n + 1) - F.when(n > 0, n * F.log2(n)).otherwise(0.0)

        def step(s: Column, i: Column) -> Column:
            enters, leaves = F.get(code, i), F.get(code, i - window)
            moved = F.coalesce(enters != leaves, F.lit(True))
            lost = F.when(leaves.isNotNull(), gain(F.get(s["counts"], leaves) - 1)).otherwise(0.0)
            total = s["total"] + F.when(moved, gain(F.get(s["counts"], enters)) - lost).otherwise(0.0)
            counts = F.transform(s["counts"], lambda n, k: n + (k == enters).cast("int") - F.coalesce(k == leaves, F.lit(False)).cast("int"))
            least = F.when(i >= window - 1, F.least(s["least"], total)).otherwise(s["least"])
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(code) - 1), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)

    return F.transform(F.array(codes), slide)[0]


def entropy_detector(of: CharacterClass, allowed: Sequence[str] = ALLOWED) -> Detector:
    letters = of.alphabet + of.alphabet.upper() if of.folded else of.alphabet
    members = "".join(dict.fromkeys(letters)).replace("-", "") + ("-" if "-" in letters else "")
    harmless = "^(?:" + "|".join(allowed) + ")$"

    def confirms(match: Column) -> Column:
        string = F.lower(match) if of.folded else match
        return ~match.rlike(harmless) & (highest_entropy(string, of.alphabet, of.window) > of.limit)

    return Detector(of.kind, f"(?<![A-Za-z0-9])[{members}]{{{of.window},}}(?![A-Za-z0-9])", confirms)


SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, matches: Column, detector: Detector, rank: int) -> Column:
    """Places of the confirmed matches. They follow from the lengths of the
    matches and of the text between them."""
    def place(s: Column, i: Column) -> Column:
        start = s["at"] + F.get(s["gaps"], i)
        match = F.get(matches, i)
        end = start + F.length(match)
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), s["gaps"].alias("gaps"), F.when(detector.confirms(match), F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    gaps = F.transform(F.split(text, detector.pattern, -1), lambda gap: F.length(gap))
    none = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("at"), gaps.alias("gaps"), none.alias("spans"))
    walk = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), begin, place, lambda s: s["spans"])
    return F.when(F.size(matches) > 0, walk).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", known: Sequence[Detector] = KNOWN_FORMS, classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Appends ``secrets``, an array of ``kind``, ``start`` and ``end`` (in code
    points, the end exclusive) by start, then by the order of the detectors.

    Random strings that overlap a secret of known form are left out. A null or
    empty text has no secrets. No row is dropped or merged, and an input column
    named ``secrets`` is replaced.
    """
    detectors = [*known, *[entropy_detector(c, allowed) for c in classes]]
    row = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    row = row.select("row", "text", *[F.regexp_extract_all("text", F.lit(d.pattern), F.lit(0)).alias(f"m{i}") for i, d in enumerate(detectors)])
    row = row.select("row", *[_spans(F.col("text"), F.col(f"m{i}"), d, i).alias(f"s{i}") for i, d in enumerate(detectors)])
    row = row.select("row", F.concat(F.array().cast(SPANS), *[f"s{i}" for i in range(len(known))]).alias("found"),
                     F.concat(F.array().cast(SPANS), *[f"s{i}" for i in range(len(known), len(detectors))]).alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("found", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    kinds = F.array(*[F.lit(d.kind) for d in detectors])
    secrets = F.transform(F.sort_array(F.concat("found", apart)), lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    row = row.select("row", secrets.alias("secrets"))
    return row.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "secrets"], "secrets")
