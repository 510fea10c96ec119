"""The monthly sea-surface-temperature field, built from landed daily tiles.

Landed files are de-duplicated and day-sampled while still one row per file,
so the costly explode to one row per cell only runs on the files that enter a
monthly mean. The mean is a partial aggregate keyed by (month, lat, lon).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions import finite_or_null, month_spine
from pelagos.operators.joins import broadcast_bounded
from pelagos.params import AtlasParams


def first_landings(grids: DataFrame) -> DataFrame:
    """One row per landed file: a file landed twice (same day and file name)
    keeps its earliest landing."""
    w = Window.partitionBy("day", "source_file").orderBy("landed_at", "grid_id")
    return grids.withColumn("_landing", F.row_number().over(w)).where("_landing = 1").drop("_landing")


def explode_cells(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per file and grid cell from level 0 of the stored cube.
    ``raw`` is the stored value widened to double; ``sst`` is the same value
    with NaN and infinities as null. Longitudes stay as stored (0..360)."""
    rows = files.select(
        "day", *keep, "lats", "lons", F.posexplode(F.col("sst")[0]).alias("i", "row")
    )
    cells = rows.select(
        "day",
        *keep,
        F.col("lats")[F.col("i")].cast("double").alias("lat"),
        "lons",
        F.posexplode("row").alias("j", "v"),
    )
    return cells.select(
        "day",
        *keep,
        "lat",
        F.col("lons")[F.col("j")].cast("double").alias("lon"),
        F.col("v").cast("double").alias("raw"),
        finite_or_null(F.col("v").cast("double")).alias("sst"),
    )


def daily_grid_cells(grids: DataFrame) -> DataFrame:
    """One row per day and cell of the landed tiles, NaN as null."""
    return explode_cells(first_landings(grids)).select("day", "lat", "lon", "sst")


def count_cells(grids: DataFrame) -> int:
    """Number of cells of all landed tiles, repeated ones included. It reads
    only their axes."""
    return grids.agg(F.coalesce(F.sum(F.size("lats").cast("long") * F.size("lons")), F.lit(0))).first()[0]


def _ym(day: str = "day") -> F.Column:
    return F.date_format(F.col(day), "yyyy-MM")


def sampled_days(grids: DataFrame, stride: int = 3) -> DataFrame:
    """Every ``stride``-th available day of each month, by position in the
    sorted list of days that have files (a missing day shifts later picks)."""
    days = grids.select("day").distinct().withColumn("ym", _ym())
    by_day = Window.partitionBy("ym").orderBy("day")
    ranked = days.withColumn("position", (F.row_number().over(by_day) - 1).cast("int"))
    return ranked.where(F.col("position") % stride == 0).select("ym", "day", "position")


def _timeline_months(params: AtlasParams) -> int:
    start, end = params.start_year * 12, params.as_of.year * 12 + params.as_of.month - 1
    return max(0, end - start + 1)


def _in_timeline(params: AtlasParams) -> F.Column:
    # Two date literals, which the scan can use to skip files.
    after = dt.date(params.as_of.year + params.as_of.month // 12, params.as_of.month % 12 + 1, 1)
    return (F.col("day") >= F.lit(dt.date(params.start_year, 1, 1))) & (F.col("day") < F.lit(after))


def monthly_field(grids: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    """The cleaned monthly field: per month and cell, the mean of the finite
    sampled daily values, null unless within the valid range, with longitudes
    wrapped to -180..180. Months without any file are absent."""
    files = grids.where(_in_timeline(params))
    # Sampled days are bounded by the calendar (at most 31 per timeline
    # month), so the day list is broadcast and only files of those days are
    # shuffled to find repeated landings.
    days = broadcast_bounded(sampled_days(files, params.day_stride).select("day", "ym"), 31 * _timeline_months(params))
    cells = explode_cells(first_landings(files.join(days, "day")), keep=("ym",))
    mean = cells.groupBy("ym", "lat", "lon").agg(F.avg("sst").alias("mean"))
    lo, hi = params.sst_valid_min, params.sst_valid_max
    return mean.select(
        "ym",
        "lat",
        F.when(F.col("lon") > 180, F.col("lon") - 360).otherwise(F.col("lon")).alias("lon"),
        F.when(F.col("mean").between(lo, hi), F.col("mean")).alias("sst"),
    )


def field_axes(field: DataFrame) -> DataFrame:
    """Month, latitude and longitude axes of a field with 0-based positions.
    Axes hold distinct coordinates only (bounded by the grid resolution), so
    their single-partition ranking windows are dimension-sized."""
    months = field.select("ym").distinct()
    lats = field.select("lat").distinct()
    lons = field.select("lon").distinct()
    m = months.select(
        F.lit("month").alias("axis"),
        (F.row_number().over(Window.orderBy("ym")) - 1).cast("int").alias("idx"),
        F.lit(None).cast("double").alias("coord"),
        F.col("ym").alias("label"),
    )
    y = lats.select(
        F.lit("lat").alias("axis"),
        (F.row_number().over(Window.orderBy("lat")) - 1).cast("int").alias("idx"),
        F.col("lat").alias("coord"),
        F.lit(None).cast("string").alias("label"),
    )
    x = lons.select(
        F.lit("lon").alias("axis"),
        (F.row_number().over(Window.orderBy("lon")) - 1).cast("int").alias("idx"),
        F.col("lon").alias("coord"),
        F.lit(None).cast("string").alias("label"),
    )
    return m.unionByName(y).unionByName(x)


def cell_mean_field(field: DataFrame) -> DataFrame:
    """All-time mean of each cell: the plain mean of its non-null monthly
    means, null for cells that never have a value (land)."""
    return field.groupBy("lat", "lon").agg(F.avg("sst").alias("sst"))


def field_month_coverage(grids: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    """For every month of the timeline: available and sampled days, and
    whether the month enters the field."""
    in_range = grids.where(_in_timeline(params))
    avail = in_range.select("day").distinct().groupBy(_ym().alias("ym")).agg(
        F.count(F.lit(1)).cast("int").alias("available_days")
    )
    sampled = sampled_days(in_range, params.day_stride).groupBy("ym").agg(
        F.count(F.lit(1)).cast("int").alias("sampled_days")
    )
    timeline = grids.sparkSession.range(1).select(
        F.explode(month_spine(params.start_month, params.end_month)).alias("ym")
    )
    return (
        timeline.join(avail, "ym", "left")
        .join(sampled, "ym", "left")
        .select(
            "ym",
            F.coalesce("available_days", F.lit(0)).alias("available_days"),
            F.coalesce("sampled_days", F.lit(0)).alias("sampled_days"),
            (F.coalesce("available_days", F.lit(0)) > 0).alias("present"),
        )
    )


def field_quality_report(grids: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Per calendar month with files: landings, re-landings, late landings,
    days, and over distinct day and cell the NaN and out-of-range values."""
    # Late: landed more than 7 days after the end (UTC midnight) of its day.
    micros_per_day = 86_400_000_000
    late = F.unix_micros("landed_at") > (F.unix_date("day") + 8).cast("long") * micros_per_day
    files = grids.groupBy(_ym().alias("ym")).agg(
        F.count(F.lit(1)).alias("n_files"),
        (F.count(F.lit(1)) - F.count_distinct("day", "source_file")).alias("n_relanded"),
        F.count_if(late).alias("n_late"),
        F.count_distinct("day").cast("int").alias("n_days"),
    )
    raw = F.col("raw")
    finite = ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    out = finite & ((raw < params.sst_valid_min) | (raw > params.sst_valid_max))
    cells = (
        explode_cells(first_landings(grids))
        .groupBy(_ym().alias("ym"))
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.count_if(F.isnan(raw)).alias("n_nan"),
            F.count_if(out).alias("n_out"),
        )
    )
    return files.join(cells, "ym", "left").select(
        "ym",
        "n_files",
        "n_relanded",
        "n_late",
        "n_days",
        F.coalesce("n_cells", F.lit(0).cast("long")).alias("n_cells"),
        F.coalesce("n_nan", F.lit(0).cast("long")).alias("n_nan"),
        F.coalesce("n_out", F.lit(0).cast("long")).alias("n_out"),
    )


# -- Reference SQL (DuckDB) ---------------------------------------------------
# Field results for the default parameters (2015-01 to 2016-12, every third
# day, valid range -2.5..40) stated directly in SQL over the landed tiles.

FIELD_CTES = """
landings AS (
  SELECT * FROM sst_grids
  QUALIFY row_number() OVER (PARTITION BY day, source_file ORDER BY landed_at, grid_id) = 1
),
avail AS (SELECT DISTINCT day, strftime(day, '%Y-%m') AS ym FROM sst_grids),
ranked_days AS (
  SELECT ym, day, CAST(row_number() OVER (PARTITION BY ym ORDER BY day) - 1 AS INTEGER) AS position FROM avail
),
sampled AS (SELECT * FROM ranked_days WHERE position % 3 = 0),
grid_rows AS (
  SELECT day, lats, lons, sst[1] AS lvl, unnest(generate_series(1, len(sst[1]))) AS i FROM landings
),
grid_cols AS (
  SELECT day, CAST(lats[i] AS DOUBLE) AS lat, lons, lvl[i] AS r, unnest(generate_series(1, len(lvl[i]))) AS j
  FROM grid_rows
),
cells AS (
  SELECT day, lat, CAST(lons[j] AS DOUBLE) AS lon, CAST(r[j] AS DOUBLE) AS raw FROM grid_cols
),
field AS (
  SELECT ym, lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon,
    CASE WHEN m BETWEEN -2.5 AND 40 THEN m END AS sst
  FROM (
    SELECT s.ym, c.lat, c.lon, avg(CASE WHEN isfinite(c.raw) THEN c.raw END) AS m
    FROM cells c JOIN sampled s USING (day)
    WHERE s.ym BETWEEN '2015-01' AND '2016-12' GROUP BY ALL
  )
),
cell_mean AS (SELECT lat, lon, avg(sst) AS sst FROM field GROUP BY lat, lon)
"""

DAILY_GRID_CELLS_SQL = f"""WITH {FIELD_CTES}
SELECT day, lat, lon, CASE WHEN isfinite(raw) THEN raw END AS sst FROM cells"""

SAMPLED_DAYS_SQL = f"WITH {FIELD_CTES} SELECT ym, day, position FROM sampled"

MONTHLY_FIELD_SQL = f"WITH {FIELD_CTES} SELECT ym, lat, lon, sst FROM field"

CELL_MEAN_FIELD_SQL = f"WITH {FIELD_CTES} SELECT lat, lon, sst FROM cell_mean"

FIELD_AXES_SQL = f"""WITH {FIELD_CTES}
SELECT 'month' AS axis, CAST(row_number() OVER (ORDER BY ym) - 1 AS INTEGER) AS idx,
  CAST(NULL AS DOUBLE) AS coord, ym AS label FROM (SELECT DISTINCT ym FROM field)
UNION ALL
SELECT 'lat', CAST(row_number() OVER (ORDER BY lat) - 1 AS INTEGER), lat, NULL FROM (SELECT DISTINCT lat FROM field)
UNION ALL
SELECT 'lon', CAST(row_number() OVER (ORDER BY lon) - 1 AS INTEGER), lon, NULL FROM (SELECT DISTINCT lon FROM field)"""

FIELD_MONTH_COVERAGE_SQL = f"""WITH {FIELD_CTES},
timeline AS (
  SELECT strftime(d, '%Y-%m') AS ym
  FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2016-12-01', INTERVAL 1 MONTH)) AS d)
)
SELECT t.ym,
  CAST((SELECT count(*) FROM avail a WHERE a.ym = t.ym) AS INTEGER) AS available_days,
  CAST((SELECT count(*) FROM sampled s WHERE s.ym = t.ym) AS INTEGER) AS sampled_days,
  (SELECT count(*) FROM avail a WHERE a.ym = t.ym) > 0 AS present
FROM timeline t"""

FIELD_QUALITY_REPORT_SQL = f"""WITH {FIELD_CTES},
files AS (
  SELECT strftime(day, '%Y-%m') AS ym, count(*) AS n_files,
    count(*) - count(DISTINCT (day, source_file)) AS n_relanded,
    count(*) FILTER (WHERE landed_at > CAST(day AS TIMESTAMPTZ) + INTERVAL 8 DAY) AS n_late,
    CAST(count(DISTINCT day) AS INTEGER) AS n_days
  FROM sst_grids GROUP BY 1
),
vals AS (
  SELECT strftime(day, '%Y-%m') AS ym, count(*) AS n_cells,
    count(*) FILTER (WHERE isnan(raw)) AS n_nan,
    count(*) FILTER (WHERE isfinite(raw) AND (raw < -2.5 OR raw > 40)) AS n_out
  FROM cells GROUP BY 1
)
SELECT f.ym, n_files, n_relanded, n_late, n_days, coalesce(n_cells, 0) AS n_cells,
  coalesce(n_nan, 0) AS n_nan, coalesce(n_out, 0) AS n_out
FROM files f LEFT JOIN vals v USING (ym)"""
