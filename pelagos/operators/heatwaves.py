"""Marine heatwaves: spells of days that are unusually warm for their season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.operators.field import FIELD_CTES

# Days of the year lie on a circle of this length, so that 1 follows 366.
YEAR = 366
# A task orders its values several times over, at up to a kilobyte of memory each.
VALUES_PER_TASK = 250_000


def _quantile(ascending: F.Column, level: float) -> F.Column:
    """Quantile of a sorted array, interpolated between neighbouring ranks."""
    at = (F.size(ascending) - 1) * F.lit(level)
    low = F.get(ascending, F.floor(at).cast("int"))
    return low + (F.get(ascending, F.ceil(at).cast("int")) - low) * (at - F.floor(at))


def marine_heatwaves(cells: DataFrame, valid_min: float = -2.5, valid_max: float = 40.0, season_days: int = 5,
                     level: float = 0.9, margin: float = 1e-4, shortest: int = 5,
                     n_values: int | None = None) -> DataFrame:
    """Per cell and year with a value: ``hot_days``, the ``longest`` spell of
    them, ``n_heatwaves`` (spells of at least ``shortest`` days) and
    ``max_excess`` over the season's mean (null without a hot day).

    ``cells`` holds ``day``, ``lat``, ``lon`` and ``sst``. A day is hot if it
    exceeds the ``level`` quantile of its season by more than ``margin``; the
    season is all values of the cell, of any year, within ``season_days`` of its
    day of the year. A spell ends at a missing day and counts for the year in
    which it starts.

    The values are shuffled once, by place. All later steps group and order
    within a place, whose rows are bounded by the calendar. There are as many
    tasks as ``n_values``, the rough number of ``cells``, needs (counted if not
    given): Spark would size them by the compressed values, a small part of
    the memory that they take.
    """
    if n_values is None:
        n_values = cells.count()
    # As text, since Spark rewrites floating-point keys in each grouping and then shuffles again.
    place = ["y", "x"]
    lon = F.when(F.col("lon") > 180, F.col("lon") - 360).otherwise(F.col("lon"))
    values = cells.where(F.col("sst").between(valid_min, valid_max)).select(
        "day", (F.col("lat") + 0.0).cast("string").alias("y"), (lon + 0.0).cast("string").alias("x"), "sst")
    values = values.repartition(1 + n_values // VALUES_PER_TASK, *place)

    by_date = values.groupBy(*place, F.dayofyear("day").alias("date")).agg(F.collect_list(F.struct("day", "sst")).alias("found"))
    # Dates near the turn of the year also stand beyond its other end.
    turns = F.explode(F.array(*[F.col("date") + F.lit(k * YEAR) for k in (-1, 0, 1)])).alias("at")
    circle = by_date.select(*place, "date", "found", turns).where(F.col("at").between(1 - season_days, YEAR + season_days))
    near = Window.partitionBy(*place).orderBy("at").rangeBetween(-season_days, season_days)
    season = circle.withColumn("season", F.sort_array(F.flatten(F.collect_list("found.sst").over(near)))).where("at = date")
    total = F.aggregate("season", F.lit(0.0), lambda a, v: a + v)
    judged = season.select(*place, _quantile(F.col("season"), level).alias("limit"), (total / F.size("season")).alias("mean"), F.inline("found"))

    excess = F.when(F.col("sst") > F.col("limit") + margin, F.col("sst") - F.col("mean"))
    days = judged.groupBy(*place, "day").agg(F.max(excess).alias("excess")).withColumn("hot", F.col("excess").isNotNull())
    # Consecutive days differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy(*place, "hot").orderBy("day"))
    spell = Window.partitionBy(*place, "hot", "spell")
    days = days.withColumn("spell", F.unix_date("day") - rank).select(
        *place, "day", "hot", "excess", F.when(F.col("hot") & (F.col("day") == F.min("day").over(spell)), F.count(F.lit(1)).over(spell)).alias("length"))
    years = days.groupBy(*place, F.year("day").alias("year")).agg(
        F.count_if("hot").cast("int").alias("hot_days"),
        F.coalesce(F.max("length"), F.lit(0)).cast("int").alias("longest"),
        F.count_if(F.col("length") >= shortest).cast("int").alias("n_heatwaves"),
        F.max("excess").alias("max_excess"),
    )
    coordinates = [F.col("y").cast("double").alias("lat"), F.col("x").cast("double").alias("lon")]
    return years.select(*coordinates, "year", "hot_days", "longest", "n_heatwaves", "max_excess")


# -- Reference SQL (DuckDB) ---------------------------------------------------

MARINE_HEATWAVES_SQL = f"""WITH {FIELD_CTES},
vals AS (
  SELECT day, dayofyear(day) AS date, lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon, raw AS v
  FROM cells WHERE isfinite(raw) AND raw BETWEEN -2.5 AND 40
),
season AS (
  SELECT d.lat, d.lon, d.date, quantile_cont(v.v, 0.9) AS q, avg(v.v) AS m
  FROM (SELECT DISTINCT lat, lon, date FROM vals) d JOIN vals v
    ON v.lat = d.lat AND v.lon = d.lon AND least(abs(v.date - d.date), 366 - abs(v.date - d.date)) <= 5
  GROUP BY ALL
),
days AS (
  SELECT lat, lon, day, max(CASE WHEN v > q + 0.0001 THEN v - m END) AS excess
  FROM vals JOIN season USING (lat, lon, date) GROUP BY ALL
),
hot AS (
  SELECT lat, lon, day, day - CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY day) AS INTEGER) AS spell
  FROM days WHERE excess IS NOT NULL
),
spells AS (SELECT lat, lon, year(min(day)) AS year, count(*) AS length FROM hot GROUP BY lat, lon, spell),
by_year AS (SELECT lat, lon, year, max(length) AS longest, count(*) FILTER (WHERE length >= 5) AS n FROM spells GROUP BY ALL)
SELECT d.lat, d.lon, year(d.day) AS year, count(excess) AS hot_days, coalesce(any_value(s.longest), 0) AS longest,
  coalesce(any_value(s.n), 0) AS n_heatwaves, max(excess) AS max_excess
FROM days d LEFT JOIN by_year s ON s.lat = d.lat AND s.lon = d.lon AND s.year = year(d.day)
GROUP BY d.lat, d.lon, year(d.day)"""
