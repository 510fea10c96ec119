"""Sampling the monthly field at footprint cells.

Footprint cells are placed on the field by a nearest-value lookup on each axis
separately. The lookup is computed once per *distinct* coordinate (bounded by
the grid resolution, a few thousand rows) and equi-joined back, so the fact
side never meets a range or cross join. Weights are summed per (species,
field cell) before the month fan-out, which is the one large join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions.columns import key_to_coord
from pelagos.operators.field import FIELD_CTES
from pelagos.operators.occurrences import OCCURRENCE_CTES


def nearest_on_axis(values: DataFrame, axis: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Map each distinct ``value_col`` to the nearest coordinate of ``axis``
    (column ``coord``). Ties go to the lower coordinate, values beyond an end
    take that end, and nothing wraps. The axis may be irregular.

    Both inputs are distinct coordinate lists (dimension-sized), so the two
    as-of scans are single-partition windows over a few thousand rows.
    """
    pts = values.select(F.col(value_col).alias("v")).distinct().select(
        "v", F.lit(None).cast("double").alias("a"), F.lit(1).alias("kind")
    )
    ax = axis.select(F.col("coord").alias("v")).distinct().select(
        "v", F.col("v").alias("a"), F.lit(0).alias("kind")
    )
    order = Window.orderBy("v", "kind")
    both = pts.unionByName(ax)
    both = both.withColumn(
        "lo", F.last("a", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "hi", F.first("a", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    )
    nearest = (
        F.when(F.col("lo").isNull(), F.col("hi"))
        .when(F.col("hi").isNull(), F.col("lo"))
        .when(F.abs(F.col("v") - F.col("lo")) <= F.abs(F.col("v") - F.col("hi")), F.col("lo"))
        .otherwise(F.col("hi"))
    )
    return both.where(F.col("kind") == 1).select(F.col("v").alias(value_col), nearest.alias(out_col))


def axis_coords(field: DataFrame, col: str) -> DataFrame:
    return field.select(F.col(col).alias("coord")).distinct()


def footprint_field_cells(footprint: DataFrame, field: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Each footprint row with the field latitude and longitude nearest to its
    cell centre, each axis matched separately."""
    gy = footprint.select("gy").distinct().withColumn("y", key_to_coord("gy", cells_per_degree))
    gx = footprint.select("gx").distinct().withColumn("x", key_to_coord("gx", cells_per_degree))
    lat_map = nearest_on_axis(gy, axis_coords(field, "lat"), "y", "field_lat").join(
        gy, "y"
    ).select("gy", "field_lat")
    lon_map = nearest_on_axis(gx, axis_coords(field, "lon"), "x", "field_lon").join(
        gx, "x"
    ).select("gx", "field_lon")
    return footprint.join(lat_map, "gy").join(lon_map, "gx")


def species_field_weights(located: DataFrame, by: Sequence[str] = ("aphia_id",)) -> DataFrame:
    """Footprint weight summed per group and field cell (``w`` records over
    ``c`` footprint cells); several footprint cells on one field cell merge
    here, which is exact for weighted means and cuts the month fan-out."""
    return located.groupBy(*by, "field_lat", "field_lon").agg(
        F.sum("n").alias("w"), F.count(F.lit(1)).alias("c")
    )


def month_axis(field: DataFrame) -> DataFrame:
    return field.select("ym").distinct()


def weighted_monthly_sst(
    located: DataFrame, field: DataFrame, keys: DataFrame, by: Sequence[str] = ("aphia_id",)
) -> DataFrame:
    """Per group and field month: sum(n * sst) / sum(n) over the footprint
    cells whose field cell holds a value that month (null if none), with the
    contributing cell count and weight. ``keys`` lists the groups to report;
    each gets one row for every month of the field."""
    weights = species_field_weights(located, by)
    ocean = field.where(F.col("sst").isNotNull()).select(
        "ym", F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), "sst"
    )
    contrib = (
        weights.join(ocean, ["field_lat", "field_lon"])
        .groupBy(*by, "ym")
        .agg(
            F.sum(F.col("w") * F.col("sst")).alias("num"),
            F.sum("w").alias("weight"),
            F.sum("c").alias("n_cells"),
        )
    )
    # Months of the field are a bounded axis; each group row fans out to them
    # through a scalar subquery, not a join.
    months = month_axis(field).agg(F.sort_array(F.collect_list("ym")).alias("m"))
    spine = keys.select(*by, F.explode(months.scalar()).alias("ym"))
    return spine.join(contrib, [*by, "ym"], "left").select(
        *by,
        "ym",
        F.try_divide(F.col("num"), F.col("weight")).alias("sst"),
        F.coalesce("n_cells", F.lit(0).cast("long")).alias("n_cells"),
        F.coalesce("weight", F.lit(0).cast("long")).alias("weight"),
    )


def cell_values(located: DataFrame, cell_mean: DataFrame) -> DataFrame:
    """Footprint cells with the all-time mean ``v`` of their field cell and
    weight ``w``; cells whose field cell has no mean are left out."""
    cm = cell_mean.where(F.col("sst").isNotNull()).select(
        F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), F.col("sst").alias("v")
    )
    return located.join(cm, ["field_lat", "field_lon"]).select(
        "aphia_id", "gx", "gy", "v", F.col("n").alias("w")
    )


def quantile_positions(values: DataFrame) -> DataFrame:
    """Midpoint-rule plotting positions per species: cells ordered by value,
    then gx, then gy; position = (cumulative weight - w/2) / total weight.
    One window partition per species; a species' cells are bounded by the
    grid, and the running frame streams without buffering the partition."""
    order = Window.partitionBy("aphia_id").orderBy("v", "gx", "gy")
    running = F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("w").over(Window.partitionBy("aphia_id"))
    return values.select(
        "aphia_id", "v", ((running - F.col("w") / 2.0) / total).alias("p")
    )


def _interpolate(lo: F.Column, hi: F.Column, q: float) -> F.Column:
    return (
        F.when(lo.isNull(), hi.getField("v"))
        .when(hi.isNull(), lo.getField("v"))
        .otherwise(
            lo.getField("v")
            + (hi.getField("v") - lo.getField("v"))
            * (F.lit(q) - lo.getField("p"))
            / (hi.getField("p") - lo.getField("p"))
        )
    )


def weighted_quantiles(positions: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Per species and level q: linear interpolation of the value between the
    cells whose positions bracket q; the first or last value beyond the ends.
    All levels come from one aggregate per species (two bracketing structs
    per level), so rows are never multiplied by the number of levels."""
    aggs = []
    for i, q in enumerate(levels):
        pv = F.struct(F.col("p").alias("p"), F.col("v").alias("v"))
        aggs.append(F.max(F.when(F.col("p") <= q, pv)).alias(f"lo{i}"))
        aggs.append(F.min(F.when(F.col("p") > q, pv)).alias(f"hi{i}"))
    brackets = positions.groupBy("aphia_id").agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(float(q)).alias("q"), _interpolate(F.col(f"lo{i}"), F.col(f"hi{i}"), q).alias("value"))
            for i, q in enumerate(levels)
        ]
    )
    return brackets.select("aphia_id", F.inline(pairs))


def niche_table(
    located: DataFrame, cell_mean: DataFrame, monthly: DataFrame, species: DataFrame,
    levels: Sequence[float] = (0.1, 0.9),
) -> DataFrame:
    """Thermal niche per species: count-weighted mean of the cell all-time
    means, the weighted 10th and 90th percentiles of them, and the amplitude
    of the monthly series. All null for a species with no ocean cell."""
    vals = cell_values(located, cell_mean)
    mean = vals.groupBy("aphia_id").agg(
        F.try_divide(F.sum(F.col("w") * F.col("v")), F.sum("w")).alias("mean")
    )
    q = weighted_quantiles(grouped_positions(vals), levels)
    lo, hi = levels[0], levels[-1]
    qs = q.groupBy("aphia_id").agg(
        F.max(F.when(F.col("q") == lo, F.col("value"))).alias("p10"),
        F.max(F.when(F.col("q") == hi, F.col("value"))).alias("p90"),
    )
    amp = monthly.groupBy("aphia_id").agg((F.max("sst") - F.min("sst")).alias("amp"))
    return (
        species.select("aphia_id")
        .join(mean, "aphia_id", "left")
        .join(qs, "aphia_id", "left")
        .join(amp, "aphia_id", "left")
        .select("aphia_id", "mean", "p10", "p90", "amp")
    )


def species_quantiles(
    located: DataFrame, cell_mean: DataFrame, species: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Weighted quantiles of the cell all-time means at each level, one row
    per species and level; null for species without an ocean cell."""
    return grouped_quantiles(located, cell_mean, species, levels)


def grouped_positions(vals: DataFrame) -> DataFrame:
    """Midpoint-rule positions from one aggregate pass: cells are reduced to
    one row per species and distinct value (summed weight, and the weights
    of the first and last cell in (gx, gy) order). Between a value group's
    first and last cell the quantile curve is flat, so the two end points
    per group give exactly the per-cell result, while the per-species sort
    runs over distinct values -- at most the field cells a species touches
    -- instead of every footprint cell of a hot species."""
    order_key = F.struct("gx", "gy")
    groups = vals.groupBy("aphia_id", "v").agg(
        F.sum("w").alias("s"),
        F.min_by("w", order_key).alias("w_first"),
        F.max_by("w", order_key).alias("w_last"),
    )
    by_value = Window.partitionBy("aphia_id").orderBy("v")
    before = F.coalesce(F.sum("s").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("s").over(Window.partitionBy("aphia_id"))
    g = groups.select("aphia_id", "v", "s", "w_first", "w_last", before.alias("c"), total.alias("t"))
    return g.select(
        "aphia_id",
        F.explode(
            F.array(
                F.struct(((F.col("c") + F.col("w_first") / 2.0) / F.col("t")).alias("p"), F.col("v").alias("v")),
                F.struct(((F.col("c") + F.col("s") - F.col("w_last") / 2.0) / F.col("t")).alias("p"), F.col("v").alias("v")),
            )
        ).alias("pt"),
    ).select("aphia_id", "pt.p", "pt.v").distinct()


def grouped_quantiles(
    located: DataFrame, cell_mean: DataFrame, species: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Weighted quantiles per species and level from grouped positions."""
    q = weighted_quantiles(grouped_positions(cell_values(located, cell_mean)), levels)
    grid = species.select("aphia_id", F.explode(F.array(*[F.lit(float(x)) for x in levels])).alias("q"))
    return grid.join(q, ["aphia_id", "q"], "left").select("aphia_id", "q", "value")


# -- Reference SQL (DuckDB) ---------------------------------------------------
# Field sampling stated with DuckDB ASOF joins (largest axis value at or
# below, smallest at or above) instead of the window scans used above.

SAMPLING_CTES = f"""{OCCURRENCE_CTES},
{FIELD_CTES},
lat_axis AS (SELECT DISTINCT lat AS coord FROM field),
lon_axis AS (SELECT DISTINCT lon AS coord FROM field),
ys AS (SELECT DISTINCT gy, CAST(gy AS DOUBLE) / 10 AS v FROM footprint),
xs AS (SELECT DISTINCT gx, CAST(gx AS DOUBLE) / 10 AS v FROM footprint),
y_lo AS (SELECT y.gy, y.v, a.coord AS lo FROM ys y ASOF LEFT JOIN lat_axis a ON y.v >= a.coord),
y_hi AS (SELECT y.gy, a.coord AS hi FROM ys y ASOF LEFT JOIN lat_axis a ON y.v <= a.coord),
x_lo AS (SELECT x.gx, x.v, a.coord AS lo FROM xs x ASOF LEFT JOIN lon_axis a ON x.v >= a.coord),
x_hi AS (SELECT x.gx, a.coord AS hi FROM xs x ASOF LEFT JOIN lon_axis a ON x.v <= a.coord),
lat_map AS (
  SELECT gy, CASE WHEN lo IS NULL THEN hi WHEN hi IS NULL THEN lo
    WHEN abs(v - lo) <= abs(v - hi) THEN lo ELSE hi END AS field_lat
  FROM y_lo JOIN y_hi USING (gy)
),
lon_map AS (
  SELECT gx, CASE WHEN lo IS NULL THEN hi WHEN hi IS NULL THEN lo
    WHEN abs(v - lo) <= abs(v - hi) THEN lo ELSE hi END AS field_lon
  FROM x_lo JOIN x_hi USING (gx)
),
located AS (
  SELECT f.*, field_lat, field_lon FROM footprint f JOIN lat_map USING (gy) JOIN lon_map USING (gx)
),
months AS (SELECT DISTINCT ym FROM field),
contrib AS (
  SELECT l.aphia_id, f.ym, sum(l.n * f.sst) AS num, sum(l.n) AS weight, count(*) AS n_cells
  FROM located l JOIN field f ON f.lat = l.field_lat AND f.lon = l.field_lon
  WHERE f.sst IS NOT NULL GROUP BY ALL
),
series AS (
  SELECT p.aphia_id, m.ym, c.num / c.weight AS sst, coalesce(c.n_cells, 0) AS n_cells,
    CAST(coalesce(c.weight, 0) AS BIGINT) AS weight
  FROM published p CROSS JOIN months m LEFT JOIN contrib c ON c.aphia_id = p.aphia_id AND c.ym = m.ym
),
vals AS (
  SELECT l.aphia_id, l.gx, l.gy, cm.sst AS v, l.n AS w
  FROM located l JOIN cell_mean cm ON cm.lat = l.field_lat AND cm.lon = l.field_lon
  WHERE cm.sst IS NOT NULL
),
positions AS (
  SELECT aphia_id, v,
    (sum(w) OVER (PARTITION BY aphia_id ORDER BY v, gx, gy ROWS UNBOUNDED PRECEDING) - w / 2.0)
      / sum(w) OVER (PARTITION BY aphia_id) AS p
  FROM vals
)
"""


def quantiles_sql(levels: str) -> str:
    return f"""WITH {SAMPLING_CTES},
levels AS (SELECT CAST(unnest({levels}) AS DOUBLE) AS q),
brackets AS (
  SELECT aphia_id, q,
    max_by(v, p) FILTER (WHERE p <= q) AS lo_v, max(p) FILTER (WHERE p <= q) AS lo_p,
    min_by(v, p) FILTER (WHERE p > q) AS hi_v, min(p) FILTER (WHERE p > q) AS hi_p
  FROM positions CROSS JOIN levels GROUP BY ALL
),
quantiles AS (
  SELECT aphia_id, q, CASE WHEN lo_v IS NULL THEN hi_v WHEN hi_v IS NULL THEN lo_v
    ELSE lo_v + (hi_v - lo_v) * (q - lo_p) / (hi_p - lo_p) END AS value
  FROM brackets
)"""


FOOTPRINT_FIELD_CELLS_SQL = f"""WITH {SAMPLING_CTES}
SELECT aphia_id, gx, gy, field_lat, field_lon FROM located"""

SPECIES_MONTHLY_SST_SQL = f"WITH {SAMPLING_CTES} SELECT * FROM series"

SPECIES_SST_QUANTILES_SQL = f"""{quantiles_sql("[0.1, 0.25, 0.5, 0.75, 0.9]")}
SELECT p.aphia_id, l.q, x.value FROM published p CROSS JOIN levels l
LEFT JOIN quantiles x ON x.aphia_id = p.aphia_id AND x.q = l.q"""

WITH_NICHE = f"""{quantiles_sql("[0.1, 0.9]")},
niche AS (
  SELECT p.aphia_id,
    (SELECT sum(w * v) / sum(w) FROM vals WHERE vals.aphia_id = p.aphia_id) AS mean,
    (SELECT value FROM quantiles x WHERE x.aphia_id = p.aphia_id AND x.q = 0.1) AS p10,
    (SELECT value FROM quantiles x WHERE x.aphia_id = p.aphia_id AND x.q = 0.9) AS p90,
    (SELECT max(sst) - min(sst) FROM series s WHERE s.aphia_id = p.aphia_id) AS amp
  FROM published p
)"""

SPECIES_THERMAL_NICHE_SQL = f"{WITH_NICHE} SELECT * FROM niche"

GROUP_MONTHLY_SST_SQL = f"""WITH {SAMPLING_CTES},
grp AS (
  SELECT p.display_group, f.ym, sum(l.n * f.sst) AS num, sum(l.n) AS weight
  FROM located l JOIN published p USING (aphia_id)
  JOIN field f ON f.lat = l.field_lat AND f.lon = l.field_lon
  WHERE f.sst IS NOT NULL GROUP BY ALL
)
SELECT g.display_group, m.ym, c.num / c.weight AS sst,
  CAST(coalesce(c.weight, 0) AS BIGINT) AS weight
FROM (SELECT DISTINCT display_group FROM published) g CROSS JOIN months m
LEFT JOIN grp c ON c.display_group = g.display_group AND c.ym = m.ym"""

CATALOG_SERIES_SLOTS_SQL = f"""WITH {SAMPLING_CTES}
SELECT s.aphia_id, CAST(t.t AS INTEGER) AS t, s.ym, CAST(printf('%.1f', s.sst) AS DOUBLE) + 0.0 AS sst
FROM series s JOIN (SELECT ym, row_number() OVER (ORDER BY ym) - 1 AS t FROM months) t USING (ym)"""
