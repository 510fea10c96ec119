"""What lies near a species' cells: more of its own, or the sea.

Footprints hold one row per species and cell. Cells farther out than 180 or 90
degrees have no place on the globe and are left out here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions.sphere import cubes_around, nearest_cells, with_cubes, within
from pelagos.operators.sampling import SAMPLING_CTES


def on_globe(footprint: DataFrame) -> DataFrame:
    return footprint.where(F.col("lng").between(-180, 180) & F.col("lat").between(-90, 90))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Few rows that cost much time each, dealt to all cores."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a[i]`` to ``b[i]``, and for each the smallest
    node that a chain of links joins it to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        ra, rb = root[a], root[b]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def range_patches(footprint: DataFrame, gap_km: float = 100.0) -> DataFrame:
    """Each species' patches: cells joined by steps of at most ``gap_km``
    between centres. A patch has its number of cells, its records ``n`` and the
    cell with most of them; the largest patch of a species is number 1.

    Cells of one cube of space are always linked, so chains are followed from
    cube to cube. One species' cubes are bounded by the surface of the Earth:
    about 300,000 for a gap of 100 km, however many records there are.
    """
    cubes = with_cubes(on_globe(footprint), gap_km).groupBy("aphia_id", "cube").agg(
        F.collect_list("point").alias("points"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n").alias("n"),
        F.min(F.struct((-F.col("n")).alias("less"), "gx", "gy")).alias("top"),
    ).checkpoint()
    a = cubes.select("aphia_id", F.col("cube").alias("a"))
    b = cubes.select("aphia_id", F.col("cube").alias("b"))
    # Numbers of neighbouring cubes meet first; points only where both cubes are occupied.
    pairs = a.select("aphia_id", "a", F.explode(cubes_around("a", later=True)).alias("b")).join(b, ["aphia_id", "b"])
    pairs = pairs.join(cubes.select("aphia_id", F.col("cube").alias("a"), F.col("points").alias("p")), ["aphia_id", "a"])
    pairs = pairs.join(cubes.select("aphia_id", F.col("cube").alias("b"), F.col("points").alias("q")), ["aphia_id", "b"])
    linked = F.exists("p", lambda p: F.exists("q", lambda q: within(p, q, gap_km)))
    links = pairs.where(linked).select("aphia_id", "a", "b").union(a.select("aphia_id", "a", "a"))

    def follow(links: pd.DataFrame) -> pd.DataFrame:
        cube, root = connected(links["a"].to_numpy(), links["b"].to_numpy())
        return pd.DataFrame({"aphia_id": links["aphia_id"].iloc[0], "cube": cube, "root": root})

    roots = links.groupBy("aphia_id").applyInPandas(follow, "aphia_id long, cube long, root long")
    patches = cubes.join(roots, ["aphia_id", "cube"]).groupBy("aphia_id", "root").agg(
        F.sum("n_cells").alias("n_cells"), F.sum("n").alias("n"), F.min("top").alias("top")
    )
    size = Window.partitionBy("aphia_id").orderBy(F.desc("n_cells"), F.desc("n"), "top.gx", "top.gy")
    return patches.select("aphia_id", F.row_number().over(size).alias("patch"), "n_cells", "n", "top.gx", "top.gy")


def remote_cells(footprint: DataFrame, km: float = 1000.0) -> DataFrame:
    """Cells (``aphia_id``, ``gx``, ``gy``) of species that have other cells,
    but none at most ``km`` away. Only a cell alone in its cube of space can be
    remote, so only such cells look at the cubes around them."""
    cells = with_cubes(on_globe(footprint), km).select("aphia_id", "gx", "gy", "point", "cube")
    cubes = cells.groupBy("aphia_id", "cube").agg(F.count(F.lit(1)).alias("cells"), F.first(F.struct("gx", "gy", "point")).alias("c"))
    several = cubes.groupBy("aphia_id").agg(F.sum("cells").alias("cells")).where("cells > 1")
    alone = cubes.where("cells = 1").join(several, "aphia_id", "left_semi").select("aphia_id", "cube", "c.*")
    asked = alone.select("aphia_id", "gx", "gy", F.col("point").alias("own"), F.explode(cubes_around("cube")).alias("cube"))
    others = cells.select("aphia_id", "cube", "point")
    near = asked.join(others, ["aphia_id", "cube"]).where(within(F.col("own"), F.col("point"), km))
    return alone.select("aphia_id", "gx", "gy").join(near, ["aphia_id", "gx", "gy"], "left_anti")


def nearest_sea(located: DataFrame, cell_mean: DataFrame) -> DataFrame:
    """Every footprint row with the nearest field cell that has an all-time
    mean: its coordinates, distance and mean, all null if there is none.
    ``recovered`` marks rows that have no temperature in their own field cell
    (``field_lat``, ``field_lon``).

    The search runs once per distinct cell, against all sea cells; these are
    bounded by the grid (a million at 0.25 degrees, 24 MB), not by the data.
    """
    sea = cell_mean.where(F.col("sst").isNotNull()).select("lat", "lon", "sst")
    arrays = sea.toArrow()
    lat, lon, sst = (arrays[c].to_numpy() for c in ("lat", "lon", "sst"))
    order = np.lexsort([lon, lat])
    lat, lon, sst = lat[order], lon[order], sst[order]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            cell, km = nearest_cells(lat, lon, cells["lat"].to_numpy(), cells["lng"].to_numpy())
            found = {"sea_lat": lat[cell], "sea_lon": lon[cell], "km": km, "sst": sst[cell]} if len(lat) else {}
            yield cells[["gx", "gy"]].assign(**{c: found.get(c, np.nan) for c in ("sea_lat", "sea_lon", "km", "sst")})

    rows = on_globe(located)
    cells = spread(rows.select("gx", "gy", "lng", "lat").distinct(), "gx", "gy")
    nearest = cells.mapInPandas(search, "gx int, gy int, sea_lat double, sea_lon double, km double, sst double")
    own = sea.select(F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), F.lit(True).alias("own"))
    found = rows.join(own, ["field_lat", "field_lon"], "left").select("aphia_id", "gx", "gy", "own").join(nearest, ["gx", "gy"])
    return found.select(
        "aphia_id", "gx", "gy", "sea_lat", "sea_lon", "km", "sst", (F.col("own").isNull() & F.col("sst").isNotNull()).alias("recovered")
    )


# -- Reference SQL (DuckDB) ---------------------------------------------------

def km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Great-circle distance by the haversine formula."""
    half = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return f"(2 * 6371.0 * asin(least(1, sqrt({half}))))"


NEAREST_SEA_SQL = f"""WITH {SAMPLING_CTES},
sea AS (SELECT * FROM cell_mean WHERE sst IS NOT NULL),
spots AS (SELECT DISTINCT gx, gy, lng, lat FROM footprint WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
  SELECT c.gx, c.gy, s.lat AS sea_lat, s.lon AS sea_lon, s.sst, {km_sql("c.lat", "c.lng", "s.lat", "s.lon")} AS km
  FROM spots c CROSS JOIN sea s
),
tied AS (SELECT * FROM pairs QUALIFY km < min(km) OVER (PARTITION BY gx, gy) + 0.000001),
nearest AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY gx, gy ORDER BY sea_lat, sea_lon) = 1)
SELECT l.aphia_id, l.gx, l.gy, n.sea_lat, n.sea_lon, n.km, n.sst, own.sst IS NULL AND n.sst IS NOT NULL AS recovered
FROM located l JOIN spots c USING (gx, gy) LEFT JOIN nearest n ON n.gx = l.gx AND n.gy = l.gy
LEFT JOIN sea own ON own.lat = l.field_lat AND own.lon = l.field_lon"""
