"""Distances on the Earth, taken as a sphere.

Points that must be found by distance are sorted into cubes of space. Unlike
squares of degrees, cubes are as large at the poles as at the equator and know
no edge at 180 degrees.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Cube numbers along the three axes are packed into one long, 21 bits each.
_X, _Y = 1 << 42, 1 << 21


def chord(km: float) -> float:
    """Straight distance, in Earth radii, of points ``km`` apart on the ground."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def with_cubes(cells: DataFrame, km: float) -> DataFrame:
    """``cells`` (``lng``, ``lat``) with their ``point`` in space and its ``cube``.

    Points of one cube are at most ``km`` apart. Points at most ``km`` apart are
    in the same cube or in one that ``cubes_around`` names."""
    side = chord(km) / math.sqrt(3) * (1 - 1e-9)
    x = F.cos(F.radians("lat")) * F.cos(F.radians("lng"))
    y = F.cos(F.radians("lat")) * F.sin(F.radians("lng"))
    cells = cells.withColumn("point", F.struct(x.alias("x"), y.alias("y"), F.sin(F.radians("lat")).alias("z")))
    i, j, k = (F.floor(F.col(f"point.{c}") / side) for c in "xyz")
    return cells.withColumn("cube", i * F.lit(_X) + j * F.lit(_Y) + k)


def cubes_around(cube: str, later: bool = False) -> Column:
    """The cubes up to two steps from ``cube``. With ``later``, one half of
    them, so that every pair of cubes is met once."""
    steps = [i * _X + j * _Y + k for i, j, k in product(range(-2, 3), repeat=3)]
    return F.array(*[F.col(cube) + F.lit(s) for s in steps if s > 0 or (s < 0 and not later)])


def within(a: Column, b: Column, km: float) -> Column:
    """Whether two points in space are at most ``km`` apart on the ground."""
    squares = [(a.getField(c) - b.getField(c)) * (a.getField(c) - b.getField(c)) for c in "xyz"]
    return squares[0] + squares[1] + squares[2] <= F.lit(chord(km) ** 2)


def great_circle_km(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Distance on the ground, exact for near and for opposite points alike."""
    a, b, turn = np.radians(lat_a), np.radians(lat_b), np.radians(lon_b - lon_a)
    across = np.cos(b) * np.sin(turn)
    along = np.cos(a) * np.sin(b) - np.sin(a) * np.cos(b) * np.cos(turn)
    towards = np.sin(a) * np.sin(b) + np.cos(a) * np.cos(b) * np.cos(turn)
    return EARTH_RADIUS_KM * np.arctan2(np.hypot(across, along), towards)


def nearest_cells(lat: np.ndarray, lon: np.ndarray, y: np.ndarray, x: np.ndarray, tie_km: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """For every point (``y``, ``x``) the number of its nearest grid cell and
    the distance to it in km. Cells are sorted by ``lat``, then ``lon``; among
    cells less than ``tie_km`` beyond the nearest, the first wins. Without any
    cell, the number is 0 and the distance infinite.

    Of each grid row only the neighbours of the point's meridian can be
    nearest. Rows are visited outwards from the point, until the next row alone
    is farther than the best cell so far.
    """
    rows, start = np.unique(lat, return_index=True)
    end = np.append(start[1:], len(lat))
    order = np.repeat(np.arange(len(rows)), end - start) * 720.0 + lon if len(rows) else lon
    north, south = np.append(rows, np.inf), np.append(rows, -np.inf)
    best = np.full(len(y), np.inf)
    up = np.searchsorted(rows, y)
    down = up - 1
    who, seen = np.arange(len(y)), []
    while len(who):
        above, below = north[up[who]] - y[who], y[who] - south[down[who]]
        near = np.radians(np.minimum(above, below)) * EARTH_RADIUS_KM < best[who] + tie_km
        who, upwards = who[near], (above < below)[near]
        row = np.where(upwards, up[who], down[who])
        up[who] += upwards
        down[who] -= ~upwards
        after = np.searchsorted(order, row * 720.0 + x[who])
        # At a pole all cells of a row are equally far, so its first one is a candidate too.
        for cell in (np.where(after == end[row], start[row], after), np.where(after == start[row], end[row], after) - 1, start[row]):
            km = great_circle_km(y[who], x[who], lat[cell], lon[cell])
            best[who] = np.minimum(best[who], km)
            close = km < best[who] + tie_km
            seen.append((who[close], cell[close], km[close]))
    chosen = np.full(len(y), max(len(lat) - 1, 0))
    for point, cell, km in seen:
        tied = km < best[point] + tie_km
        np.minimum.at(chosen, point[tied], cell[tied])
    if len(lat):
        best = great_circle_km(y, x, lat[chosen], lon[chosen])
    return chosen, best
