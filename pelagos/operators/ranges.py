"""Range sizes of species, as a Red List assessment states them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelagos.functions.sphere import EARTH_RADIUS_KM

# Parts in which the corners of one species' range are merged.
PARTS = 64


def _chain(points: np.ndarray) -> np.ndarray:
    """The points of a sorted list that turn left all the way."""
    while len(points) > 2:
        a, b, c = points[:-2], points[1:-1], points[2:]
        # A point on or behind the line between its neighbours is no corner, whatever else goes.
        left = (b - a)[:, 0] * (c - b)[:, 1] > (b - a)[:, 1] * (c - b)[:, 0]
        if left.all():
            break
        points = points[np.concatenate([[True], left, [True]])]
    return points


def convex_corners(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex polygon around ``points`` (rows of x and
    y), counter-clockwise; fewer than three if they lie on one line."""
    points = np.unique(points, axis=0)
    return np.concatenate([_chain(points), _chain(points[::-1])[1:-1]])


def polygon_area(corners: np.ndarray) -> float:
    x, y = (corners - corners[0]).T
    return float(abs(x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2)


def _corners_by_species(points: list[pd.DataFrame]) -> pd.DataFrame:
    found = {species: convex_corners(own[["x", "y"]].to_numpy()) for species, own in pd.concat(points).groupby("aphia_id")}
    xy = np.concatenate([*found.values(), np.empty((0, 2))])
    return pd.DataFrame({"aphia_id": np.repeat(list(found), [len(c) for c in found.values()]), "x": xy[:, 0], "y": xy[:, 1]})


def _corners_by_task(points: DataFrame, at_once: int = 500_000) -> DataFrame:
    """Of each task's points, only the corners of every species. A task holds
    at most about ``at_once`` points besides the corners found so far."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= at_once:
                waiting, size = [_corners_by_species(waiting)], 0
        if waiting:
            yield _corners_by_species(waiting)

    return points.mapInPandas(run, "aphia_id long, x double, y double")


def range_sizes(records: DataFrame, square_km: float = 2.0) -> DataFrame:
    """Per species of ``records`` (``aphia_id``, ``lng``, ``lat``): ``eoo_km2``,
    its extent of occurrence, is the area of the smallest convex polygon around
    all its records, and ``aoo_km2``, its area of occupancy, that of the squares
    that hold a record. Both are measured on a flat equal-area map that doesn't
    wrap at 180 degrees. Records beyond the map are left out.

    A polygon's corners are among those of its parts. So every task passes on
    corners alone, and those of a species with very many records are merged in
    parts before one small group gives its area.
    """
    on_map = F.col("lng").between(-180, 180) & F.col("lat").between(-90, 90)
    points = records.where(on_map & F.col("aphia_id").isNotNull()).select(
        F.col("aphia_id").cast("long").alias("aphia_id"),
        (F.radians("lng") * EARTH_RADIUS_KM).alias("x"),
        (F.sin(F.radians("lat")) * EARTH_RADIUS_KM).alias("y"),
    )
    squares = points.select("aphia_id", F.floor(F.col("x") / square_km).alias("i"), F.floor(F.col("y") / square_km).alias("j")).distinct()
    occupied = squares.groupBy("aphia_id").agg((F.count(F.lit(1)) * F.lit(square_km**2)).cast("long").alias("aoo_km2"))

    def extent(rows: pd.DataFrame) -> pd.DataFrame:
        area = polygon_area(convex_corners(rows[["x", "y"]].to_numpy()))
        return pd.DataFrame({"aphia_id": rows["aphia_id"].iloc[:1], "eoo_km2": [area]})

    part = F.pmod(F.xxhash64("x", "y"), F.lit(PARTS))
    corners = _corners_by_task(_corners_by_task(points).repartition("aphia_id", part))
    extents = corners.groupBy("aphia_id").applyInPandas(extent, "aphia_id long, eoo_km2 double")
    return extents.join(occupied, "aphia_id").select("aphia_id", "eoo_km2", "aoo_km2")
