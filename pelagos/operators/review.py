"""Records that an expert should look at before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.operators.proximity import km_sql, remote_cells
from pelagos.operators.sampling import cell_values, grouped_positions, quantiles_sql, weighted_quantiles


def unusual_temperatures(located: DataFrame, cell_mean: DataFrame, spreads: float = 1.5) -> DataFrame:
    """Footprint cells whose sea is colder or warmer than the middle half of
    the species' records by more than ``spreads`` times the width of that half."""
    values = cell_values(located, cell_mean)
    quartiles = weighted_quantiles(grouped_positions(values), (0.25, 0.75)).groupBy("aphia_id").agg(
        F.min_by("value", "q").alias("q25"), F.max_by("value", "q").alias("q75")
    )
    slack = spreads * (F.col("q75") - F.col("q25")) + 0.000001
    outside = (F.col("v") < F.col("q25") - slack) | (F.col("v") > F.col("q75") + slack)
    return values.join(quartiles, "aphia_id").where(outside).select("aphia_id", "gx", "gy")


def doubtful_records(records: DataFrame, located: DataFrame, cell_mean: DataFrame, far_km: float = 1000.0) -> DataFrame:
    """The records (with ``ingested_at``) that give reason for doubt, one row
    per ``record_id``, with their ``reasons`` in this order:

    - ``date``: the year is later than that of the delivery;
    - ``place``: off the globe, or over ``far_km`` from all other cells of a
      species that has others;
    - ``temperature``: see ``unusual_temperatures``. No temperature, no doubt.

    Places and temperatures are judged once per footprint cell.
    """
    located = located.checkpoint()  # each kind of doubt reads these cells, some of them several times
    off_globe = located.where(~(F.col("lng").between(-180, 180) & F.col("lat").between(-90, 90))).select("aphia_id", "gx", "gy")
    place = off_globe.union(remote_cells(located, far_km)).withColumn("reason", F.lit("place"))
    temperature = unusual_temperatures(located, cell_mean).withColumn("reason", F.lit("temperature"))
    # The names of the two reasons sort in the order they are listed in.
    cells = place.union(temperature).groupBy("aphia_id", "gx", "gy").agg(F.sort_array(F.collect_set("reason")).alias("cell_reasons"))
    # The year in UTC, whatever time zone the session has.
    delivered = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int")))
    late = F.when(F.col("year") > delivered, F.array(F.lit("date"))).otherwise(F.array().cast("array<string>"))
    judged = records.select("record_id", "aphia_id", "gx", "gy", late.alias("late")).join(cells, ["aphia_id", "gx", "gy"], "left")
    reasons = F.concat("late", F.coalesce("cell_reasons", F.array().cast("array<string>")))
    return judged.select("record_id", "aphia_id", reasons.alias("reasons")).where(F.size("reasons") > 0).dropDuplicates(["record_id"])


# -- Reference SQL (DuckDB) ---------------------------------------------------

DOUBTFUL_RECORDS_SQL = f"""{quantiles_sql("[0.25, 0.75]")},
quartiles AS (SELECT aphia_id, min_by(value, q) AS q25, max_by(value, q) AS q75 FROM quantiles GROUP BY aphia_id),
warm_or_cold AS (
  SELECT aphia_id, gx, gy FROM vals JOIN quartiles USING (aphia_id)
  WHERE v < q25 - 1.5 * (q75 - q25) - 0.000001 OR v > q75 + 1.5 * (q75 - q25) + 0.000001
),
inside AS (SELECT * FROM footprint WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
nearest_own AS (
  SELECT a.aphia_id, a.gx, a.gy, min({km_sql("a.lat", "a.lng", "b.lat", "b.lng")}) AS km
  FROM inside a JOIN inside b ON a.aphia_id = b.aphia_id AND (a.gx <> b.gx OR a.gy <> b.gy) GROUP BY ALL
),
misplaced AS (
  SELECT aphia_id, gx, gy FROM nearest_own WHERE km > 1000
  UNION SELECT aphia_id, gx, gy FROM footprint WHERE NOT (lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
),
judged AS (
  SELECT DISTINCT v.record_id, v.aphia_id, list_filter([
    CASE WHEN v.year > year(o.ingested_at AT TIME ZONE 'UTC') THEN 'date' END,
    CASE WHEN (v.aphia_id, v.gx, v.gy) IN (SELECT (aphia_id, gx, gy) FROM misplaced) THEN 'place' END,
    CASE WHEN (v.aphia_id, v.gx, v.gy) IN (SELECT (aphia_id, gx, gy) FROM warm_or_cold) THEN 'temperature' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM valid v JOIN occurrences o USING (record_id) WHERE v.aphia_id IN (SELECT aphia_id FROM curated)
)
SELECT * FROM judged WHERE len(reasons) > 0"""
