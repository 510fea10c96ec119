"""Boilerplate lines: lines that a large share of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelagos.llm.tables import SPACES, saved, with_columns


def _line_key(line: Column) -> Column:
    """Lines count as equal if they differ only in white space at their ends."""
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Per host, the hashes of its boilerplate lines: ``host``, ``lines``.

    A line is boilerplate if at least ``min_pages`` of the host's pages hold it
    and they are more than ``max_ratio`` of them. Pages with equal texts count
    once, as copies of an article don't make its lines boilerplate. Blank lines
    never count. A null host is a host of its own.

    Each host's list is bounded: it has at most 1 / ``max_ratio`` times as many
    lines as its pages have on average.
    """
    pages = docs.select(F.col(f"`{host}`").alias("host"), F.xxhash64(F.col(f"`{text}`")).alias("page"),
                        F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n").alias("lines"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.btrim(x, F.lit(SPACES)) != ""), _line_key))
    # The page itself is counted as a line that every page holds, so one pass gives both numbers.
    lines = pages.select("host", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), keys)).alias("line")).distinct()
    counts = saved(lines.groupBy("host", "line").count().filter(F.col("line").isNull() | (F.col("count") >= min_pages)), "line-counts")
    pages = counts.filter("line is null").select(F.col("host").alias("of"), F.col("count").alias("pages"))
    # Only boilerplate is gathered by host; a large host repeats many more lines than that.
    often = counts.filter("line is not null").join(pages, F.col("host").eqNullSafe(F.col("of"))).filter(F.col("count") > F.col("pages") * F.lit(max_ratio))
    return often.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``docs`` with the host's boilerplate lines cut out of ``text``, and with
    ``n_lines`` and ``n_dropped`` (line counts) appended.

    All rows stay, also those whose every line is dropped (their text is
    empty). A null text stays null and has no lines. Input columns named like
    the new ones are replaced.
    """
    found = saved(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{host}`").alias("host"))
    body = F.col(f"row.`{text}`")
    rows = rows.alias("r").join(found.alias("f"), F.col("r.host").eqNullSafe(F.col("f.host")), "left").select(
        "row", "f.lines", F.split(body, "\n").alias("old"))
    kept = F.when(F.col("lines").isNull(), F.col("old")).otherwise(
        F.filter("old", lambda x: (F.btrim(x, F.lit(SPACES)) == "") | ~F.array_contains("lines", _line_key(x))))
    rows = rows.select("row", "old", kept.alias("new"))
    columns = [(F.array_join("new", "\n") if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    n_old, n_new = (F.coalesce(F.size(c), F.lit(0)) for c in ("old", "new"))
    rows = rows.select(*columns, F.greatest(n_old, F.lit(0)).cast("long").alias("__n"), F.greatest(n_old - n_new, F.lit(0)).cast("long").alias("__dropped"))
    return with_columns(rows, {"n_lines": F.col("__n"), "n_dropped": F.col("__dropped")}).drop("__n", "__dropped")
