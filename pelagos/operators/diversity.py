"""Which species share waters, and how many to expect where.

All results derive from footprints: one row per species and cell. Species are
bounded by the taxon quotas, cells by the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.operators.curation import CURATE_DENSITY_SQL, curate_density
from pelagos.operators.occurrences import OCCURRENCE_CTES


def species_cooccurrence(footprint: DataFrame) -> DataFrame:
    """Every pair of species with a cell in common: the number of such cells
    and their share of the cells that either species has (Jaccard index).

    Cells are first counted by the set of species that they hold, so a set
    that many cells share is turned into pairs once."""
    sets = footprint.groupBy("gx", "gy").agg(F.sort_array(F.collect_set("aphia_id")).alias("species"))
    sets = sets.where(F.size("species") > 1).groupBy("species").agg(F.count(F.lit(1)).alias("cells"))
    first = sets.select("cells", "species", F.posexplode("species").alias("i", "aphia_a"))
    later = F.slice("species", F.col("i") + 2, F.size("species"))
    shared = first.select("cells", "aphia_a", F.explode(later).alias("aphia_b")).groupBy("aphia_a", "aphia_b").agg(
        F.sum("cells").alias("n_shared")
    )
    sizes = footprint.groupBy("aphia_id").agg(F.count(F.lit(1)).alias("cells"))
    a = sizes.select(F.col("aphia_id").alias("aphia_a"), F.col("cells").alias("cells_a"))
    b = sizes.select(F.col("aphia_id").alias("aphia_b"), F.col("cells").alias("cells_b"))
    either = F.col("cells_a") + F.col("cells_b") - F.col("n_shared")
    return shared.join(a, "aphia_a").join(b, "aphia_b").select("aphia_a", "aphia_b", "n_shared", (F.col("n_shared") / either).alias("jaccard"))


def expected_richness(footprint: DataFrame, sample: int = 50, width: float = 11.25, height: float = 5.625) -> DataFrame:
    """Per region of ``width`` x ``height`` degrees: its records, its species,
    and how many species to expect among ``sample`` of the records (``es50``
    with the default), drawn without replacement. Null if it has fewer records.

    A species with c of n records is missed with the probability of ``sample``
    draws in a row without it, a product of ratios near 1 that neither
    overflows nor needs factorials. Cells off the globe are left out."""
    inside = footprint.where(F.col("lng").between(-180, 180) & F.col("lat").between(-90, 90))
    last_x, last_y = round(360 / width) - 1, round(180 / height) - 1
    by_species = inside.groupBy(
        F.least(F.floor((F.col("lng") + 180) / width), F.lit(last_x)).cast("int").alias("box_x"),
        F.least(F.floor((F.col("lat") + 90) / height), F.lit(last_y)).cast("int").alias("box_y"),
        "aphia_id",
    ).agg(F.sum("n").alias("n"))
    # A region's list holds one count per species.
    regions = by_species.groupBy("box_x", "box_y").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_species"), F.sort_array(F.collect_list("n")).alias("counts")
    )
    draws = F.sequence(F.lit(0), F.lit(sample - 1))

    def missed(c: F.Column) -> F.Column:
        return F.aggregate(draws, F.lit(1.0), lambda p, i: p * (F.col("n") - c - i) / (F.col("n") - i))

    expected = F.aggregate("counts", F.lit(0.0), lambda found, c: found + 1 - missed(c))
    return regions.select("box_x", "box_y", "n", "n_species", F.when(F.col("n") >= sample, expected).alias(f"es{sample}"))


def density_boxes(features: DataFrame) -> DataFrame:
    """Density cells with the edges of their boxes, the bounding box of the
    feature's outer ring."""
    ring = F.col("geometry.coordinates")[0]
    xs, ys = F.transform(ring, lambda p: p[0]), F.transform(ring, lambda p: p[1])
    edges = features.select(
        "pos", F.array_min(xs).alias("west"), F.array_max(xs).alias("east"), F.array_min(ys).alias("south"), F.array_max(ys).alias("north")
    )
    return curate_density(features).join(edges, "pos")


def species_in_boxes(footprint: DataFrame, boxes: DataFrame, tile: int = 10) -> DataFrame:
    """Per density box and species with a cell inside: its cells and records there.

    A box holds its western and southern edge but not the others, except where
    they are the end of the map (180 east, 90 north). Boxes may overlap or
    repeat; each has rows of its own. Boxes and cells meet by the ``tile``
    degree squares they touch, then by their exact position."""

    def tiles(low: str, high: str) -> F.Column:
        return F.sequence(F.floor(F.col(low) / tile), F.floor(F.col(high) / tile))

    spread = boxes.withColumnRenamed("n", "box_n").select("*", F.explode(tiles("west", "east")).alias("tx")).select("*", F.explode(tiles("south", "north")).alias("ty"))
    cells = footprint.select(
        "aphia_id", "n", F.col("lng").alias("x"), F.col("lat").alias("y"),
        F.floor(F.col("lng") / tile).alias("tx"), F.floor(F.col("lat") / tile).alias("ty"),
    )
    within_x = (F.col("x") >= F.col("west")) & ((F.col("x") < F.col("east")) | ((F.col("x") == 180) & (F.col("east") == 180)))
    within_y = (F.col("y") >= F.col("south")) & ((F.col("y") < F.col("north")) | ((F.col("y") == 90) & (F.col("north") == 90)))
    found = cells.join(spread, ["tx", "ty"]).where(within_x & within_y)
    return found.groupBy("pos", "lng", "lat", "box_n", "aphia_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n")
    )


# -- Reference SQL (DuckDB) ---------------------------------------------------

SPECIES_COOCCURRENCE_SQL = f"""WITH {OCCURRENCE_CTES},
sizes AS (SELECT aphia_id, count(*) AS cells FROM footprint GROUP BY aphia_id),
shared AS (
  SELECT a.aphia_id AS aphia_a, b.aphia_id AS aphia_b, count(*) AS n_shared
  FROM footprint a JOIN footprint b ON a.gx = b.gx AND a.gy = b.gy AND a.aphia_id < b.aphia_id GROUP BY ALL
)
SELECT s.aphia_a, s.aphia_b, s.n_shared, s.n_shared / (a.cells + b.cells - s.n_shared) AS jaccard
FROM shared s JOIN sizes a ON a.aphia_id = s.aphia_a JOIN sizes b ON b.aphia_id = s.aphia_b"""

EXPECTED_RICHNESS_SQL = f"""WITH {OCCURRENCE_CTES},
counts AS (
  SELECT CAST(least(floor((lng + 180) / 11.25), 31) AS INTEGER) AS box_x,
    CAST(least(floor((lat + 90) / 5.625), 31) AS INTEGER) AS box_y, aphia_id, sum(n) AS c
  FROM footprint WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL
),
totals AS (SELECT *, sum(c) OVER (PARTITION BY box_x, box_y) AS n FROM counts),
missed AS (
  SELECT box_x, box_y, n, CASE WHEN n < 50 THEN NULL WHEN n - c < 50 THEN 0
    ELSE exp(lgamma(n - c + 1) - lgamma(n - c - 49) - lgamma(n + 1) + lgamma(n - 49)) END AS p FROM totals
)
SELECT box_x, box_y, CAST(n AS BIGINT) AS n, count(*) AS n_species, sum(1 - p) AS es50 FROM missed GROUP BY box_x, box_y, n"""

SPECIES_IN_BOXES_SQL = f"""WITH {OCCURRENCE_CTES},
density AS ({CURATE_DENSITY_SQL}),
rings AS (SELECT pos, unnest(geometry.coordinates[1]) AS p FROM density_features),
edges AS (SELECT pos, min(p[1]) AS west, max(p[1]) AS east, min(p[2]) AS south, max(p[2]) AS north FROM rings GROUP BY pos)
SELECT d.pos, d.lng, d.lat, d.n AS box_n, f.aphia_id, count(*) AS n_cells, CAST(sum(f.n) AS BIGINT) AS n
FROM density d JOIN edges e USING (pos) JOIN footprint f
  ON f.lng >= west AND (f.lng < east OR (f.lng = 180 AND east = 180))
  AND f.lat >= south AND (f.lat < north OR (f.lat = 90 AND north = 90))
GROUP BY ALL"""
