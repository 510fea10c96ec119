import datetime as dt
import math

import numpy as np
import pytest

from pelagos.operators import field, heatwaves, ranges


def _area_by_edges(points):
    """Sums the edges that have all points on their left side."""
    points, twice = sorted(set(points)), 0.0
    for a in points:
        for b in points:
            side = [(b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) for p in points]
            between = [min(a, b) <= p <= max(a, b) for p in points]
            if a != b and all(s > 0 or s == 0 and within for s, within in zip(side, between)):
                twice += a[0] * b[1] - a[1] * b[0]
    return twice / 2


def test_range_sizes_of_known_triangle_line_and_repeats(spark):
    rows = [(1, 0.0, 0.0), (1, 1.0, 0.0), (1, 0.0, 1.0), (1, 0.0, 1.0), (1, 181.0, 0.0), (2, 5.0, 1.0), (2, 5.0, 2.0), (2, 5.0, 3.0), (3, 7.0, 7.0), (4, 0.0, 91.0)]
    records = spark.createDataFrame(rows, "aphia_id long, lng double, lat double")
    got = {r.aphia_id: (r.eoo_km2, r.aoo_km2) for r in ranges.range_sizes(records).collect()}
    assert got == {1: (pytest.approx(6181.8, abs=0.05), 12), 2: (0.0, 12), 3: (0.0, 4)}
    assert ranges.range_sizes(records.limit(0)).count() == 0


def test_range_sizes_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(s, float(x), float(y)) for s in (1, 2, 3) for x, y in draw.integers(-9, 9, (25 * s, 2))]
    records = spark.createDataFrame(rows, "aphia_id long, lng double, lat double").repartition(7)
    for r in ranges.range_sizes(records).collect():
        flat = [(6371 * math.radians(x), 6371 * math.sin(math.radians(y))) for s, x, y in rows if s == r.aphia_id]
        assert r.eoo_km2 == pytest.approx(_area_by_edges(flat))
        assert r.aoo_km2 == 4 * len({(x // 2, y // 2) for x, y in flat})


def test_heatwave_spells_end_at_gaps_and_count_for_their_first_year(spark):
    # Every day of eight years has 10 degrees, but for 6 days around a new year, 5 in June with a gap, and 5 without.
    start = dt.date(2010, 1, 1)
    value = {start + dt.timedelta(d): 10.0 for d in range(8 * 365 + 2)}
    value |= {dt.date(2012, 12, 29) + dt.timedelta(d): 12.0 for d in range(6)}
    value |= {dt.date(2014, 6, 1) + dt.timedelta(d): 11.0 for d in range(6)}
    value |= {dt.date(2015, 9, 1) + dt.timedelta(d): 11.0 for d in range(5)}
    value[dt.date(2014, 6, 4)] = None
    value[dt.date(2016, 3, 3)] = 99.0
    cells = spark.createDataFrame([(d, 0.5, 359.5, v) for d, v in value.items()], "day date, lat double, lon double, sst double")
    rows = heatwaves.marine_heatwaves(cells).collect()
    got = {r.year: (r.hot_days, r.longest, r.n_heatwaves) for r in rows}
    quiet = {y: (0, 0, 0) for y in range(2010, 2018)}
    assert got == quiet | {2012: (3, 6, 1), 2013: (3, 0, 0), 2014: (5, 3, 0), 2015: (5, 5, 1)}
    assert {r.lon for r in rows} == {-0.5}
    excess = {r.year: r.max_excess for r in rows}
    assert excess[2010] is None and 0.9 < excess[2015] < 1 and 1.8 < excess[2012] < 2


def test_heatwave_tasks_grow_in_number_with_the_values(spark, monkeypatch):
    monkeypatch.setattr(heatwaves, "VALUES_PER_TASK", 500)
    # 40 places on 100 days.
    cells = spark.range(4000).selectExpr("date_add(date'2015-01-01', int(id div 40)) AS day", "double(id % 8) AS lat", "double(id % 5) AS lon", "double(id % 7) AS sst")
    found = heatwaves.marine_heatwaves(cells)
    assert found.rdd.getNumPartitions() == 9
    assert found.count() == 40


def test_cells_are_counted_by_the_axes_of_their_tiles(spark):
    tiles = spark.createDataFrame([([1.0, 2.0], [3.0, 4.0, 5.0]), ([1.0], [2.0])], "lats array<float>, lons array<float>")
    assert field.count_cells(tiles) == 7
    assert field.count_cells(tiles.limit(0)) == 0


def test_quantile_lies_between_ranks(spark):
    from pyspark.sql import functions as F

    got = spark.range(1).select(heatwaves._quantile(F.array(*[F.lit(float(i)) for i in range(5)]), 0.9).alias("q")).first().q
    assert got == pytest.approx(3.6)
