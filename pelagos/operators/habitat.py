"""Species and sea temperature: single records, ranges of temperature, seasons.

The field is bounded by the grid and the timeline, species by the taxon
quotas. Only the record table grows without bound, and it is joined to the
field by equality alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions import month_key, nearest_on_sorted
from pelagos.functions.sphere import EARTH_RADIUS_KM
from pelagos.operators.sampling import SAMPLING_CTES, WITH_NICHE, month_axis


def record_temperatures(records: DataFrame, field: DataFrame) -> DataFrame:
    """Every record (``record_id``, ``aphia_id``, ``lng``, ``lat``, ``year``,
    ``month``) with its field month ``ym`` and the temperature ``sst`` there.

    The field cell is the one at the nearest latitude and the nearest longitude
    to the record's own coordinates. ``ym`` is null for undated records and
    months that the field lacks, ``sst`` where the field has no value. No
    record is dropped or merged.
    """
    # Three short sorted lists, bounded by the grid and the timeline.
    axes = field.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in ("lat", "lon", "ym")]).first()
    lats, lons = (F.lit(axes[c]).cast("array<double>") for c in ("lat", "lon"))
    ym = month_key("year", "month")
    placed = records.select(
        "record_id",
        "aphia_id",
        "lng",
        "lat",
        F.when(ym.isin(axes["ym"]), ym).alias("ym"),
        nearest_on_sorted(lats, F.col("lat")).alias("field_lat"),
        nearest_on_sorted(lons, F.col("lng")).alias("field_lon"),
    )
    # Most records lie outside the field's months. With a key of their own, which
    # matches no month, they spread over all tasks of the join.
    placed = placed.withColumn("field_ym", F.coalesce("ym", F.col("record_id").cast("string")))
    ocean = field.where(F.col("sst").isNotNull()).select(
        F.col("ym").alias("field_ym"), F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), "sst"
    )
    return placed.join(ocean, ["field_ym", "field_lat", "field_lon"], "left").select(
        "record_id", "aphia_id", "lng", "lat", "ym", "sst"
    )


def cell_area_km2(lat: str, degrees: float = 0.25) -> F.Column:
    """Area of a square cell of ``degrees`` centred at latitude ``lat``."""
    half = degrees / 2
    band = F.sin(F.radians(F.col(lat) + half)) - F.sin(F.radians(F.col(lat) - half))
    return F.lit(EARTH_RADIUS_KM**2) * F.radians(F.lit(degrees)) * band


def thermal_habitat(niche: DataFrame, located: DataFrame, field: DataFrame, degrees: float = 0.25) -> DataFrame:
    """Per species of ``niche`` and field month: the cells whose temperature lies
    within its ``p10`` and ``p90`` (all rounded to 6 decimals, ends included),
    their area, and on how many of them the species has a footprint cell.

    Species and cells are not paired. Each month's temperatures are sorted once
    with a running count and area; a species reads both at its two limits. The
    sort of a month is bounded by the cells of the grid.
    """
    limits = niche.select("aphia_id", F.round("p10", 6).alias("low"), F.round("p90", 6).alias("high"))
    ocean = field.where(F.col("sst").isNotNull()).withColumn("t", F.round("sst", 6))
    # Decimal areas add up exactly, so that the difference of two running sums is exact too.
    area = cell_area_km2("lat", degrees).cast("decimal(22,12)")
    steps = ocean.groupBy("ym", "t").agg(F.count(F.lit(1)).alias("cells"), F.sum(area).alias("area")).select(
        "ym", "t", F.lit(1).alias("kind"), "cells", "area", F.lit(None).cast("long").alias("aphia_id")
    )
    months = month_axis(field).agg(F.sort_array(F.collect_list("ym")).alias("m"))
    spine = limits.select("aphia_id", F.explode(months.scalar()).alias("ym"), "low", "high")
    # The lower limit sorts before equal temperatures, the upper one after them.
    ends = F.array(F.struct(F.col("low").alias("t"), F.lit(0).alias("kind")), F.struct(F.col("high").alias("t"), F.lit(2).alias("kind")))
    asked = spine.where("low IS NOT NULL AND high IS NOT NULL").select("ym", "aphia_id", F.explode(ends).alias("e")).select(
        "ym", "e.t", "e.kind", F.lit(0).cast("long").alias("cells"), F.lit(0).cast("decimal(32,12)").alias("area"), "aphia_id"
    )
    so_far = Window.partitionBy("ym").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.unionByName(asked).select(
        "ym", "aphia_id", "kind", F.sum("cells").over(so_far).alias("cells"), F.sum("area").over(so_far).alias("area")
    )

    def between(c: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == 2, F.col(c)).otherwise(-F.col(c)))

    suitable = running.where(F.col("aphia_id").isNotNull()).groupBy("aphia_id", "ym").agg(
        between("cells").alias("n_cells"), between("area").cast("double").alias("area_km2")
    )
    known = located.select("aphia_id", F.col("field_lat").alias("lat"), F.col("field_lon").alias("lon")).distinct()
    occupied = known.join(ocean, ["lat", "lon"]).join(limits, "aphia_id").where(F.col("t").between(F.col("low"), F.col("high")))
    occupied = occupied.groupBy("aphia_id", "ym").agg(F.count(F.lit(1)).alias("n_occupied"))
    zero = F.lit(0).cast("long")
    return spine.join(suitable, ["aphia_id", "ym"], "left").join(occupied, ["aphia_id", "ym"], "left").select(
        "aphia_id",
        "ym",
        F.coalesce("n_cells", zero).alias("n_cells"),
        F.coalesce("area_km2", F.lit(0.0)).alias("area_km2"),
        F.coalesce("n_occupied", zero).alias("n_occupied"),
    )


def records_by_temperature(monthly_sst: DataFrame, monthly: DataFrame, species: DataFrame) -> DataFrame:
    """Per species, Pearson's ``r`` between its monthly temperature and its
    records of that month (0 where it has none), over the ``n_months`` field
    months with a temperature.

    ``r`` is null with fewer than 3 months, with equal counts in all of them,
    or if the temperatures lie within a millionth of a degree.
    """
    records = monthly.groupBy("aphia_id", "ym").agg(F.sum("n").alias("n"))
    pairs = monthly_sst.where(F.col("sst").isNotNull()).select("aphia_id", "ym", "sst").join(records, ["aphia_id", "ym"], "left")
    n = F.coalesce("n", F.lit(0)).cast("double")
    varied = (F.max(n) > F.min(n)) & (F.max("sst") - F.min("sst") >= 1e-6) & (F.count(F.lit(1)) >= 3)
    # These aggregates centre their sums as they go; rounding can still pass 1 by a hair.
    r = F.try_divide(F.covar_pop("sst", n), F.stddev_pop("sst") * F.stddev_pop(n))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    found = pairs.groupBy("aphia_id").agg(F.count(F.lit(1)).alias("n_months"), F.when(varied, r).alias("r"))
    return species.select("aphia_id").join(found, "aphia_id", "left").select(
        "aphia_id", F.coalesce("n_months", F.lit(0).cast("long")).alias("n_months"), "r"
    )


# -- Reference SQL (DuckDB) ---------------------------------------------------

RECORD_TEMPERATURES_SQL = f"""WITH {SAMPLING_CTES},
records AS (
  SELECT v.*, m.ym FROM valid v LEFT JOIN months m ON m.ym = printf('%04d-%02d', v.year, v.month)
  WHERE aphia_id IN (SELECT aphia_id FROM curated)
),
lats AS (SELECT DISTINCT lat AS v FROM records),
lngs AS (SELECT DISTINCT lng AS v FROM records),
near_lat AS (SELECT v, (SELECT arg_min(coord, (abs(coord - v), coord)) FROM lat_axis) AS field_lat FROM lats),
near_lon AS (SELECT v, (SELECT arg_min(coord, (abs(coord - v), coord)) FROM lon_axis) AS field_lon FROM lngs)
SELECT r.record_id, r.aphia_id, r.lng, r.lat, r.ym, f.sst
FROM records r JOIN near_lat y ON y.v = r.lat JOIN near_lon x ON x.v = r.lng
LEFT JOIN field f ON f.ym = r.ym AND f.lat = y.field_lat AND f.lon = x.field_lon"""

THERMAL_HABITAT_SQL = f"""{WITH_NICHE},
limits AS (SELECT aphia_id, round(p10, 6) AS low, round(p90, 6) AS high FROM niche),
suits AS (
  SELECT l.aphia_id, f.ym, f.lat, f.lon FROM limits l JOIN field f ON round(f.sst, 6) BETWEEN l.low AND l.high
),
known AS (SELECT DISTINCT aphia_id, field_lat AS lat, field_lon AS lon FROM located)
SELECT l.aphia_id, m.ym, count(s.lat) AS n_cells,
  coalesce(sum(6371.0 * 6371.0 * radians(0.25) * (sin(radians(s.lat + 0.125)) - sin(radians(s.lat - 0.125)))), 0) AS area_km2,
  count(k.lat) AS n_occupied
FROM limits l CROSS JOIN months m LEFT JOIN suits s ON s.aphia_id = l.aphia_id AND s.ym = m.ym
LEFT JOIN known k ON k.aphia_id = s.aphia_id AND k.lat = s.lat AND k.lon = s.lon GROUP BY l.aphia_id, m.ym"""

RECORDS_BY_TEMPERATURE_SQL = f"""WITH {SAMPLING_CTES},
pairs AS (
  SELECT s.aphia_id, s.sst, coalesce(m.n, 0) AS n
  FROM series s LEFT JOIN (SELECT aphia_id, ym, sum(n) AS n FROM monthly GROUP BY ALL) m USING (aphia_id, ym)
  WHERE s.sst IS NOT NULL
)
SELECT p.aphia_id, count(x.sst) AS n_months,
  CASE WHEN count(x.sst) >= 3 AND max(x.n) > min(x.n) AND max(x.sst) - min(x.sst) >= 1e-6 THEN corr(x.sst, x.n) END AS r
FROM published p LEFT JOIN pairs x USING (aphia_id) GROUP BY p.aphia_id"""
