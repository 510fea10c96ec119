"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words. Sources, and then the
shards of each source, get whole numbers of blocks by highest quotients. Inside
a shard the documents stand on a ring in a seeded random order, and its blocks
are taken onwards from a seeded one, so nearly all documents are taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelagos.llm.tables import SPACE_CLASS, saved, with_columns


def apportion(parties: DataFrame, votes: str, seats: Column, within: Sequence[str] = ()) -> DataFrame:
    """``parties`` with ``quota``: the ``seats`` of each group of ``within``
    columns, dealt to its rows by the highest quotients votes / (2k + 1).

    At a level of n / 2 seats too few for n parties, all that is won is won for
    good, and at most 2n quotients remain to be ranked for the rest. So the
    work doesn't grow with the number of seats. Ties go to the row that sorts
    first. Parties without votes get nothing.
    """
    group = Window.partitionBy(*(within or [F.lit(0)]))
    rows = parties.select("*", F.sum(votes).over(group).alias("_all"), F.count(F.lit(1)).over(group).alias("_n"), seats.cast("long").alias("_seats"))

    def won(level: Column) -> Column:
        return F.when(F.col("_all") > 0, F.floor(F.greatest(level, F.lit(0.0)) * F.col(votes) / F.col("_all") + 0.5)).otherwise(0).cast("long")

    rows = rows.select("*", won(F.col("_seats") - F.col("_n") / 2).alias("_sure"), won(F.col("_seats") + F.col("_n") / 2).alias("_most"))
    rows = rows.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    bids = rows.select("*", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence("_sure", F.col("_most") - 1))).alias("_k"))
    order = group.orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), *parties.columns, "_k")
    won_bid = (F.row_number().over(order) <= F.col("_open")) & F.col("_k").isNotNull()
    return (bids.withColumn("_won", won_bid.cast("long")).groupBy(*parties.columns, "_sure").agg(F.sum("_won").alias("_more"))
            .select(*parties.columns, (F.col("_sure") + F.col("_more")).alias("quota")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``; one row each) with ``target``.

    The sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words among them. No target exceeds ``most``
    times its source; what is over goes to the others by weight. Sources fill
    up in order of size per weight, so a running sum finds the full ones.
    """
    whole = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    nth = F.row_number().over(whole.orderBy(F.col("source").isNull(), "source")) - 1
    rows = sizes.select("*", F.get(cycle, nth % len(weights)).alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("limit"))
    by_fill = whole.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    # Words for a unit of weight, if the sources before this one are full and no other is.
    rows = rows.select("*", F.row_number().over(by_fill).alias("place"), (left / weight_left).alias("unit"))
    first_open = F.min(F.when(F.col("unit") * F.col("weight") <= F.col("limit"), F.struct("place", "unit"))).over(whole)
    level = F.coalesce(first_open.getField("unit"), F.lit(float("inf")))
    return rows.select("source", "source_size", F.least(F.col("limit"), level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, source: str = "source", size: str = "size", doc_id: str = "doc_id", weights: Sequence[float] = (5, 2, 1),
        share: float = 1.5, most: int = 2, block_words: int = 32, shard_words: int = 4_000_000, seed: int = 0) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Appended are ``source_size`` and ``target`` (words that the source has, and
    that the mix wants of it), ``taken`` (words taken of the document, repeats
    counted) and their places: ``times`` whole copies, then once more the words
    from ``first`` to before ``last`` and from 0 to before ``wrapped``.

    ``size`` holds the words of each document; null counts as 0. A source's
    taken words differ from its target by less than a block. Documents without
    words are never taken. A null source is a source of its own. The same rows
    and seed give the same mix. Input columns named like new ones are replaced.
    """
    words = F.coalesce(F.col(f"row.`{size}`"), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{source}`").alias("source"), F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`")).alias("draw"))
    rows = rows.withColumn("words", words)
    sizes = rows.groupBy("source").agg(F.sum("words").alias("source_size"))
    # Large sources have more shards, so that no shard has too many documents to order.
    targets = saved(source_targets(sizes, weights, share, most)
                    .withColumn("shards", F.floor(F.col("source_size") / shard_words) + 1), "source-targets")
    rows = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "row", "r.source", "draw", "words", "source_size", "target", F.pmod("draw", "shards").alias("shard"))

    total_blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    quotas = apportion(targets.select("source", "target"), "target", total_blocks).select("source", F.col("quota").alias("source_quota"))
    shards = rows.groupBy("source", "shard").agg(F.sum("words").alias("shard_size"))
    shards = shards.alias("s").join(quotas.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source"))).select("s.*", "source_quota")
    shards = saved(apportion(shards, "shard_size", F.col("source_quota"), ["source"]), "shard-quotas")

    rows = rows.alias("r").join(shards.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.shard") == F.col("s.shard"))).select(
        "r.*", "shard_size", F.least(F.col("quota") * block_words, F.col("shard_size") * most).alias("wanted"))
    ring = Window.partitionBy("source", "shard").orderBy("draw", "words").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("words").over(ring), F.lit(0)))
    length = F.greatest("shard_size", F.lit(1))
    rows = rows.withColumn("times", F.floor(F.col("wanted") / length)).withColumn("extra", F.col("wanted") - F.col("times") * F.col("shard_size"))
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.floor((length - 1) / block_words) + 1)
    rows = rows.withColumn("from", first_block * block_words).withColumn("to", F.col("from") + F.col("extra"))
    inside = lambda place: F.least(F.greatest(place - F.col("start"), F.lit(0)), F.col("words"))
    rows = rows.select("*", inside(F.least("from", "shard_size")).alias("first"), inside(F.least("to", "shard_size")).alias("last"),
                       inside(F.col("to") - F.col("shard_size")).alias("wrapped"))
    taken = F.col("times") * F.col("words") + F.col("last") - F.col("first") + F.col("wrapped")
    rows = rows.withColumn("taken", taken)
    new = ["source_size", "target", "taken", "times", "first", "last", "wrapped"]
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in new],
                       "source_size", "target", *[F.col(c).cast("long").alias(c) for c in new[2:]])


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row for each copy that a mix takes: ``times`` rows with the whole
    text, and one with the words taken once more, with the white space before
    them. Documents of which nothing is taken give no row."""
    body = F.col(f"`{text}`")
    pieces = F.regexp_extract_all(body, F.lit(f"([{SPACE_CLASS}]*[^{SPACE_CLASS}]+)"), 1)
    cut = lambda start, end: F.array_join(F.slice(pieces, start + 1, F.greatest(end - start, F.lit(0))), "")
    part = F.col("last") - F.col("first") + F.col("wrapped")
    start, end, wrapped = (F.col(c).cast("int") for c in ("first", "last", "wrapped"))
    again = F.when(part == 0, F.lit(None).cast("string")).when(part == F.size(pieces), body).otherwise(
        F.concat(cut(F.lit(0), wrapped), cut(start, end)))
    copies = F.concat(F.array_repeat(body, F.col("times").cast("int")), F.array_repeat(again, (part > 0).cast("int")))
    return with_columns(mixed.withColumn("_copy", F.explode(copies)), {text: F.col("_copy")}).drop("_copy")
