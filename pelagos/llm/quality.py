"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer whose bit *i* says that rule *i* failed. A policy is a named,
versioned set of rules, that is a bit mask: applying another policy, or asking
what a rule costs, reads the stored bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelagos.llm.tables import SPACE_CLASS, SPACES, with_columns

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_bars")


@dataclass(frozen=True)
class Rule:
    """``failed`` turns the measurement columns into a boolean column."""

    name: str
    failed: Callable[[Mapping[str, Column]], Column]


#: Bit i of a ledger belongs to rule i. Add rules at the end only, so that
#: stored ledgers keep their meaning.
RULES: tuple[Rule, ...] = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("shouting", lambda m: 10 * m["n_capitals"] > 3 * m["word_chars"]),
    # Bars draw the columns of tables, which prose may hold.
    Rule("symbols_outside_tables", lambda m: 10 * (m["n_symbols"] - m["n_bars"]) > m["n_words"]),
)

#: Policy versions: the names of the rules that a document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repetition-v1": ("too_few_words", "repeated_phrases"),
    "prose-v1": tuple(rule.name for rule in RULES[:6]),
    "prose-v2": tuple(rule.name for rule in RULES if rule.name != "symbols"),
}


def policy_mask(policy: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bits[name] for name in set(policy))


def ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the measurements and ``failures`` (bigint) appended.

    A null text measures like an empty one. Input columns that share a name
    with a measurement are replaced. No row is dropped or merged.
    """
    row = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACES))
    row = row.select(
        "row", "text",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    row = row.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        (F.length("text") - F.length(F.replace("text", F.lit("|"), F.lit("")))).cast("long").alias("n_bars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    row = _repeated_words(row)
    measures = {name: F.col(name) for name in MEASURES}
    failures = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        failures = failures.bitwiseOR(F.when(rule.failed(measures), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    row = row.select("row", *MEASURES, failures.alias("failures"))
    clash = {*MEASURES, "failures"}
    return row.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in clash], *MEASURES, "failures")


def _repeated_words(row: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words that lie in a three-word window found at
    least twice in the text.

    Most texts repeat no window, which counting the distinct ones shows. In
    the others a sort by hash and place brings equal windows together.
    """
    # Each word's hash takes part shifted by its place, so that order counts.
    shifted = lambda i, n: F.call_function("shiftleft", F.get("hashes", i + n), F.lit(n))
    windows = F.transform("hashes", lambda h, i: F.coalesce(h.bitwiseXOR(shifted(i, 1)).bitwiseXOR(shifted(i, 2)), F.lit(0)))
    row = row.withColumn("windows", F.slice(windows, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))))
    row = row.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
    keys = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("place")))
    row = row.withColumn("keys", F.sort_array(keys))
    same = lambda key, i: F.coalesce(key["hash"] == F.get("keys", i)["hash"], F.lit(False))
    places = F.transform(F.filter("keys", lambda key, i: same(key, i - 1) | same(key, i + 1)), lambda key: key["place"])
    row = row.withColumn("places", F.sort_array(places))
    # A window covers three words, less those that the next repeated window covers too.
    covered = F.transform("places", lambda p, i: F.least(F.lit(3).cast("long"), F.get("places", i + 1) - p))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    return row.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def keep(ledger_rows: DataFrame, policy: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Appends ``kept``: the document passed every rule of ``policy``.

    To filter by it, store the ledger first: the planner would otherwise move
    the filter, and with it all measurements, into the scan of the texts."""
    return with_columns(ledger_rows, {"kept": F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0})


def ablations(ledger_rows: DataFrame, policy: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``n_failed`` (documents that
    fail it) and ``n_only`` (documents that the policy without it would keep).

    Documents are first counted by their failure bits, so no more rows than
    there are combinations of rules are looked at. An empty ledger gives zeros.
    """
    mask = policy_mask(policy, rules)
    counts = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    bits = [(rule.name, 1 << i) for i, rule in enumerate(rules) if mask >> i & 1]
    sums = [F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0)) for _, bit in bits
            for test in (F.col("failures").bitwiseAND(F.lit(bit)) != 0, F.col("failures") == bit)]
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"s{2 * i}").alias("n_failed"), F.col(f"s{2 * i + 1}").alias("n_only"))
            for i, (name, _) in enumerate(bits)]
    return counts.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).select(F.inline(F.array(*rows)))
