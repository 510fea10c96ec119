"""Occurrence facts: validation, the count cube and everything derived from it.

The occurrence table is the only fact table that grows with the data. It is
scanned once, pruned to six nested leaves, filtered in the scan, semi-joined
to the curated species and counted with a partial (map-side) aggregate before
the single shuffle, so a hot species or cell costs one row per map task in the
exchange, not one row per record. Footprints, annual counts and monthly cells
all derive from the cube, never from the raw records again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.functions import cell_key, lenient_int, month_key
from pelagos.functions.columns import key_to_coord
from pelagos.operators.curation import CURATION_CTES
from pelagos.operators.joins import broadcast_bounded

CUBE_KEYS = ["aphia_id", "gx", "gy", "year", "month"]


def _raw_fields(occurrences: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return occurrences.select(
        "record_id",
        *also,
        "dropped",
        F.col("interpreted.aphiaid").alias("aphia_id"),
        F.col("interpreted.decimalLongitude").alias("lng"),
        F.col("interpreted.decimalLatitude").alias("lat"),
        F.col("interpreted.year").alias("year_text"),
        F.col("interpreted.month").alias("month_text"),
    )


def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_occurrences(occurrences: DataFrame, cells_per_degree: int = 10, also: Sequence[str] = ()) -> DataFrame:
    """Usable records: not flagged dropped (null counts as not dropped) and
    with both coordinates finite. Adds the integer cell keys ``gx``/``gy``
    and the leniently parsed ``year``/``month``. No range check, species
    filter or de-duplication: repeated rows stay. ``also`` names further
    columns of the raw table to keep, after the others."""
    r = _raw_fields(occurrences, also).where(
        ~F.col("dropped").eqNullSafe(True) & _finite("lng") & _finite("lat")
    )
    return r.select(
        "record_id",
        "aphia_id",
        "lng",
        "lat",
        cell_key("lng", cells_per_degree).alias("gx"),
        cell_key("lat", cells_per_degree).alias("gy"),
        lenient_int("year_text").alias("year"),
        lenient_int("month_text").alias("month"),
        *also,
    )


def occurrence_quality_report(occurrences: DataFrame) -> DataFrame:
    """Raw rows by the first reason they are unusable ('ok' if none)."""
    r = _raw_fields(occurrences)
    year = lenient_int("year_text")
    month = lenient_int("month_text")
    finite = _finite("lng") & _finite("lat")
    reason = (
        F.when(F.col("dropped").eqNullSafe(True), "dropped")
        .when(F.col("lng").isNull() | F.col("lat").isNull(), "no_coordinates")
        .when(~finite, "bad_coordinates")
        .when(F.col("aphia_id").isNull(), "no_species")
        .when(F.col("year_text").isNotNull() & year.isNull(), "bad_year")
        .when(
            F.col("month_text").isNotNull() & (month.isNull() | ~month.between(1, 12)),
            "bad_month",
        )
        .otherwise("ok")
    )
    return (
        r.select(reason.alias("reason"), "record_id")
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("record_id").alias("n_records"),
        )
    )


def restrict_to_species(valid: DataFrame, species_ids: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Semi join of records to a curated id list. The curated list is bounded
    by the sum of the taxon quotas; within the broadcast limit it is
    broadcast and the fact side never shuffles for this join."""
    ids = broadcast_bounded(species_ids.select("aphia_id").where(F.col("aphia_id").isNotNull()), bound_rows)
    return valid.join(ids, "aphia_id", "left_semi")


def occurrence_cube(valid: DataFrame, species_ids: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Record counts by species, cell, year and month. Null years and months
    form their own groups; out-of-range values are kept."""
    return (
        restrict_to_species(valid, species_ids, bound_rows)
        .groupBy(*CUBE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_coords(df: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Add cell-centre ``lng``/``lat`` from the integer keys."""
    return df.withColumn("lng", key_to_coord("gx", cells_per_degree)).withColumn(
        "lat", key_to_coord("gy", cells_per_degree)
    )


def footprints(cube: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """All-time record count per species and cell, dated or not."""
    f = cube.groupBy("aphia_id", "gx", "gy").agg(F.sum("n").alias("n"))
    return with_coords(f, cells_per_degree).select("aphia_id", "gx", "gy", "lng", "lat", "n")


def annual_counts(cube: DataFrame, start_year: int = 2015) -> DataFrame:
    """Records per species and year from ``start_year`` on, any month."""
    return (
        cube.where(F.col("year") >= start_year)
        .groupBy("aphia_id", "year")
        .agg(F.sum("n").alias("n"))
    )


def monthly_cells(cube: DataFrame, start_year: int = 2015, cells_per_degree: int = 10) -> DataFrame:
    """Monthly footprints from ``start_year`` on, months 1 to 12 only."""
    # The cube is already at this grain ((year, month) <-> ym is one to one
    # here), so this is a filter and a projection, not another aggregate.
    m = cube.where((F.col("year") >= start_year) & F.col("month").between(1, 12))
    m = m.withColumn("ym", month_key("year", "month"))
    return with_coords(m, cells_per_degree).select("aphia_id", "ym", "gx", "gy", "lng", "lat", "n")


def nested_footprints(footprint: DataFrame) -> DataFrame:
    """Per species, its cells as one list of (lng, lat, n) ordered by lng,
    then lat. The list holds every cell of the species, uncapped; its length
    is bounded by the number of grid cells on the globe."""
    return footprint.groupBy("aphia_id").agg(
        F.sort_array(F.collect_list(F.struct("lng", "lat", "n"))).alias("cells")
    )


def nested_year_counts(annual: DataFrame) -> DataFrame:
    """Per species, a map from 'YYYY' to its annual count."""
    entry = F.struct(F.format_string("%04d", "year").alias("key"), F.col("n").alias("value"))
    return annual.groupBy("aphia_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("year_counts")
    )


def nested_monthly_frames(monthly: DataFrame) -> DataFrame:
    """Per species, a map from 'YYYY-MM' to that month's (lng, lat, n) list,
    ordered by lng, then lat."""
    per_month = monthly.groupBy("aphia_id", "ym").agg(
        F.sort_array(F.collect_list(F.struct("lng", "lat", "n"))).alias("cells")
    )
    return per_month.groupBy("aphia_id").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(F.col("ym").alias("key"), F.col("cells").alias("value"))))
        ).alias("frames")
    )


def species_cell_richness(footprint: DataFrame) -> DataFrame:
    """Per distinct cell, how many species use it and their summed counts."""
    r = footprint.groupBy("gx", "gy").agg(
        F.count(F.lit(1)).alias("n_species"), F.sum("n").alias("n")
    )
    return with_coords(r).select("gx", "gy", "lng", "lat", "n_species", "n")


def species_monthly_occupancy(monthly: DataFrame) -> DataFrame:
    """Per species and month, occupied cells and the records in them."""
    return monthly.groupBy("aphia_id", "ym").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n")
    )


def cell_universe(footprint: DataFrame) -> DataFrame:
    """Distinct cells over all footprints and the number of footprint rows."""
    return footprint.agg(
        F.count_distinct("gx", "gy").alias("n_cells"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _cell_hash(gx: str = "gx", gy: str = "gy") -> F.Column:
    # One 64-bit value per cell for the distinct-count sketches.
    return F.col(gx).cast("long") * F.lit(1 << 32) + F.col(gy).cast("long")


def approx_cell_universe(footprint: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cells over all footprints, within about ``rsd``. The
    estimate depends on the cells alone, not on their order or partitions."""
    return footprint.agg(F.approx_count_distinct(_cell_hash(), rsd).cast("double").alias("n_cells"))


def approx_species_cell_counts(
    valid: DataFrame, species_ids: DataFrame, lg_config_k: int = 14, bound_rows: int | None = None
) -> DataFrame:
    """Estimated distinct cells per curated species straight from the valid
    records, without building the footprint: one sketch per species, merged
    map-side, so the hot species costs one sketch per task. Small counts are
    kept exactly by the sketch's list and set modes."""
    return (
        restrict_to_species(valid, species_ids, bound_rows)
        .groupBy("aphia_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(_cell_hash(), lg_config_k))
            .cast("double")
            .alias("n_cells")
        )
    )


def enrich_species(species: DataFrame, footprint: DataFrame, annual: DataFrame) -> DataFrame:
    """Each curated species with its cell count, record total and year map,
    with empty defaults for species without cells."""
    cells = footprint.groupBy("aphia_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_records")
    )
    years = nested_year_counts(annual)
    empty = F.create_map().cast("map<string,bigint>")
    return (
        species.select("aphia_id")
        .join(cells, "aphia_id", "left")
        .join(years, "aphia_id", "left")
        .select(
            "aphia_id",
            F.coalesce("n_cells", F.lit(0).cast("long")).alias("n_cells"),
            F.coalesce("n_records", F.lit(0).cast("long")).alias("n_records"),
            F.coalesce("year_counts", empty).alias("year_counts"),
            (F.coalesce("n_cells", F.lit(0)) > 0).alias("has_cells"),
        )
    )


def species_latitude_range(footprint: DataFrame, species: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Per published species: the southernmost and northernmost footprint
    cell latitudes and the record-weighted mean latitude of its cells -- the
    figures a range-shift check compares between runs."""
    per = footprint.groupBy("aphia_id").agg(
        F.min("lat").alias("lat_min"),
        F.max("lat").alias("lat_max"),
        # Weighted on the integer keys, so the sum is exact at any volume.
        (F.sum(F.col("n") * F.col("gy")) / F.sum("n") / F.lit(float(cells_per_degree))).alias("lat_mean"),
        F.sum("n").alias("n"),
    )
    return per.join(species.select("aphia_id"), "aphia_id").select("aphia_id", "lat_min", "lat_max", "lat_mean", "n")


# -- Reference SQL (DuckDB) ---------------------------------------------------
# Occurrence results stated directly in SQL; builds on the curation CTEs.

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _lenient_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({text}), {_NUMBER}) "
        f"THEN TRY_CAST(round(TRY_CAST(trim({text}) AS DOUBLE)) AS INTEGER) END"
    )


VALID_CTE = f"""
valid AS (
  SELECT record_id, interpreted.aphiaid AS aphia_id,
    interpreted.decimalLongitude AS lng, interpreted.decimalLatitude AS lat,
    TRY_CAST(round(interpreted.decimalLongitude * 10) AS INTEGER) AS gx,
    TRY_CAST(round(interpreted.decimalLatitude * 10) AS INTEGER) AS gy,
    {_lenient_sql("interpreted.year")} AS year,
    {_lenient_sql("interpreted.month")} AS month
  FROM occurrences
  WHERE dropped IS NOT TRUE AND isfinite(interpreted.decimalLongitude) AND isfinite(interpreted.decimalLatitude)
)
"""

OCCURRENCE_CTES = f"""{CURATION_CTES},
{VALID_CTE},
cube AS (
  SELECT aphia_id, gx, gy, year, month, count(*) AS n FROM valid
  WHERE aphia_id IN (SELECT aphia_id FROM curated) GROUP BY ALL
),
footprint AS (
  SELECT aphia_id, gx, gy, CAST(gx AS DOUBLE) / 10 AS lng, CAST(gy AS DOUBLE) / 10 AS lat,
    CAST(sum(n) AS BIGINT) AS n FROM cube GROUP BY aphia_id, gx, gy
),
annual AS (
  SELECT aphia_id, year, CAST(sum(n) AS BIGINT) AS n FROM cube WHERE year >= 2015 GROUP BY ALL
),
monthly AS (
  SELECT aphia_id, printf('%04d-%02d', year, month) AS ym, gx, gy,
    CAST(gx AS DOUBLE) / 10 AS lng, CAST(gy AS DOUBLE) / 10 AS lat, n
  FROM cube WHERE year >= 2015 AND month BETWEEN 1 AND 12
),
published AS (
  SELECT * FROM curated WHERE aphia_id IN (SELECT aphia_id FROM footprint)
)
"""

VALID_OCCURRENCES_SQL = f"WITH {VALID_CTE} SELECT * FROM valid"

OCCURRENCE_CUBE_SQL = f"WITH {OCCURRENCE_CTES} SELECT * FROM cube"

FOOTPRINTS_SQL = f"WITH {OCCURRENCE_CTES} SELECT * FROM footprint"

ANNUAL_COUNTS_SQL = f"WITH {OCCURRENCE_CTES} SELECT * FROM annual"

MONTHLY_CELLS_SQL = f"WITH {OCCURRENCE_CTES} SELECT * FROM monthly"

CELL_UNIVERSE_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT count(DISTINCT (gx, gy)) AS n_cells, count(*) AS n_rows FROM footprint"""

SPECIES_CELL_RICHNESS_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT gx, gy, CAST(gx AS DOUBLE) / 10 AS lng, CAST(gy AS DOUBLE) / 10 AS lat,
  count(*) AS n_species, CAST(sum(n) AS BIGINT) AS n FROM footprint GROUP BY gx, gy"""

SPECIES_MONTHLY_OCCUPANCY_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT aphia_id, ym, count(*) AS n_cells, CAST(sum(n) AS BIGINT) AS n FROM monthly GROUP BY ALL"""

PUBLISHABLE_SPECIES_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT aphia_id, records_total, order_rn FROM published"""

SPECIES_IDS_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT aphia_id, CAST(row_number() OVER (ORDER BY records_total DESC, order_rn) - 1 AS INTEGER) AS id
FROM published"""

SPECIES_SUMMARY_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT p.aphia_id, p.records_total AS sighting_count,
  (SELECT count(*) FROM footprint f WHERE f.aphia_id = p.aphia_id) AS cell_count,
  (SELECT min(year) FROM annual a WHERE a.aphia_id = p.aphia_id AND a.year BETWEEN 2015 AND 2016 AND a.n > 0) AS first_year,
  (SELECT max(year) FROM annual a WHERE a.aphia_id = p.aphia_id AND a.year BETWEEN 2015 AND 2016 AND a.n > 0) AS last_year
FROM published p"""

MONTHLY_LINKS_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT p.aphia_id, count(DISTINCT m.ym) > 0 AS has_monthly, CAST(count(DISTINCT m.ym) AS INTEGER) AS n_months
FROM published p LEFT JOIN monthly m USING (aphia_id) GROUP BY p.aphia_id"""

OCCURRENCE_QUALITY_REPORT_SQL = f"""
WITH raw AS (
  SELECT record_id, dropped, interpreted.aphiaid AS aphia_id, interpreted.decimalLongitude AS lng,
    interpreted.decimalLatitude AS lat, interpreted.year AS y, interpreted.month AS m,
    {_lenient_sql("interpreted.year")} AS year, {_lenient_sql("interpreted.month")} AS month
  FROM occurrences
),
r AS (
  SELECT record_id, CASE
    WHEN dropped THEN 'dropped'
    WHEN lng IS NULL OR lat IS NULL THEN 'no_coordinates'
    WHEN NOT (isfinite(lng) AND isfinite(lat)) THEN 'bad_coordinates'
    WHEN aphia_id IS NULL THEN 'no_species'
    WHEN y IS NOT NULL AND year IS NULL THEN 'bad_year'
    WHEN m IS NOT NULL AND (month IS NULL OR month NOT BETWEEN 1 AND 12) THEN 'bad_month'
    ELSE 'ok' END AS reason
  FROM raw
)
SELECT reason, count(*) AS n_rows, count(DISTINCT record_id) AS n_records FROM r GROUP BY reason"""

FRAME_ROWS_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT aphia_id, ym, lng, lat, n FROM monthly"""

SPECIES_LATITUDE_RANGE_SQL = f"""WITH {OCCURRENCE_CTES}
SELECT aphia_id, min(lat) AS lat_min, max(lat) AS lat_max, sum(n * gy) / sum(n) / 10.0 AS lat_mean,
  CAST(sum(n) AS BIGINT) AS n
FROM footprint WHERE aphia_id IN (SELECT aphia_id FROM published) GROUP BY aphia_id"""
