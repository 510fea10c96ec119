import math

import numpy as np
import pytest

from pelagos.functions.sphere import nearest_cells
from pelagos.operators import proximity, review, suitability


def _km(a, b):
    """Distance of two (gx, gy) cells by the angle between their directions."""
    def direction(c):
        x, y = math.radians(c[0] / 10), math.radians(c[1] / 10)
        return np.array([math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)])

    p, q = direction(a), direction(b)
    return 6371 * 2 * math.asin(min(1, np.linalg.norm(p - q) / 2))


def _footprint(spark, rows):
    rows = [(s, gx, gy, gx / 10, gy / 10, n) for s, gx, gy, n in rows]
    return spark.createDataFrame(rows, "aphia_id long, gx int, gy int, lng double, lat double, n long")


def _patches(spark, rows, gap=100.0):
    return sorted(tuple(r) for r in proximity.range_patches(_footprint(spark, rows), gap).collect())


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    from pelagos.session import use_checkpoint_root

    use_checkpoint_root(spark)


def test_patches_are_chains_that_cross_the_date_line_and_the_pole(spark):
    rows = [
        (1, 0, 0, 5), (1, 8, 0, 5), (1, 16, 0, 9),  # 89 km from one to the next
        (2, 0, 0, 1), (2, 10, 0, 3),  # 111 km
        (3, 1797, 0, 2), (3, -1797, 0, 2), (3, 1850, 0, 7),  # the last lies off the globe
        (4, 0, 896, 1), (4, 1800, 896, 1), (4, -900, 896, 1), (4, 0, -900, 8),
    ]
    assert _patches(spark, rows) == [
        (1, 1, 3, 19, 16, 0),
        (2, 1, 1, 3, 10, 0), (2, 2, 1, 1, 0, 0),
        (3, 1, 2, 4, -1797, 0),
        (4, 1, 3, 3, -900, 896), (4, 2, 1, 8, 0, -900),
    ]
    assert _patches(spark, rows[:0]) == []


def test_patches_equal_brute_force_and_only_merge_as_the_gap_grows(spark):
    draw = np.random.default_rng(7)
    cells = {(s, int(x), int(y)) for s in (1, 2) for x, y in draw.integers([-1800, 700], [1801, 901], (150 * s, 2))}
    cells |= {(3, int(x), int(y)) for x, y in draw.integers(-60, 60, (200, 2))}
    rows = [(*c, 1 + (c[1] * c[2]) % 7) for c in sorted(cells)]
    before = None
    for gap in (60.0, 100.0, 250.0):
        groups = []
        for s, gx, gy, n in rows:
            near = [g for g in groups if g[0][0] == s and any(_km((gx, gy), c[1:3]) <= gap for c in g)]
            groups = [g for g in groups if g not in near] + [[(s, gx, gy, n), *[c for g in near for c in g]]]
        want = sorted((g[0][0], len(g), sum(c[3] for c in g), *min((-c[3], c[1], c[2]) for c in g)[1:]) for g in groups)
        got = _patches(spark, rows, gap)
        assert sorted((r[0], *r[2:]) for r in got) == want
        assert before is None or len(got) <= before
        before = len(got)


def test_nearest_cells_equal_a_full_search():
    draw = np.random.default_rng(1)
    grid = sorted({(float(y), float(x)) for y, x in zip(draw.choice(np.arange(-89.5, 90, 5), 300), draw.choice(np.arange(-179.5, 180, 9), 300))})
    lat, lon = np.array(grid).T
    y, x = np.append(draw.integers(-900, 901, 400) / 10, [90, -90, 0, 0]), np.append(draw.integers(-1800, 1801, 400) / 10, [7, 7, 180, -180])
    cell, km = nearest_cells(lat, lon, y, x)
    for i in range(len(y)):
        every = np.array([_km((x[i] * 10, y[i] * 10), (b * 10, a * 10)) for a, b in grid])
        assert km[i] == pytest.approx(every.min(), abs=1e-5)
        assert cell[i] == np.flatnonzero(every < every.min() + 1e-6)[0]


def test_inland_cells_take_the_nearest_sea_and_say_so(spark):
    located = spark.createDataFrame(
        [(1, 0, 0, 0.0, 0.0, 0.0, 0.0), (1, 1800, 0, 180.0, 0.0, 0.0, 10.0), (1, 0, 910, 0.0, 91.0, 0.0, 0.0)],
        "aphia_id long, gx int, gy int, lng double, lat double, field_lat double, field_lon double")
    mean = spark.createDataFrame([(0.0, 0.0, None), (0.0, 10.0, 21.0), (0.0, -10.0, 20.0), (0.0, -170.0, 25.0)], "lat double, lon double, sst double")
    got = {r.gx: r for r in proximity.nearest_sea(located, mean).collect()}
    assert len(got) == 2
    # Two cells are equally far from the first row: the western one wins.
    assert (got[0].sea_lon, got[0].sst, got[0].recovered) == (-10.0, 20.0, True)
    assert (got[1800].sea_lon, got[1800].sst, got[1800].recovered) == (-170.0, 25.0, False)
    assert got[0].km == pytest.approx(6371 * math.radians(10)) == got[1800].km
    for r in proximity.nearest_sea(located, mean.where("sst IS NULL")).collect():
        assert (r.sea_lat, r.sea_lon, r.km, r.sst, r.recovered) == (None, None, None, None, False)


def test_remote_cells_need_company_elsewhere(spark):
    rows = [(1, 0, 0, 1), (1, 1, 0, 1), (1, 95, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1), (3, 900, 0, 1), (3, 950, 0, 1), (4, 0, 0, 1), (4, 1900, 0, 1)]
    got = sorted(tuple(r) for r in proximity.remote_cells(_footprint(spark, rows)).collect())
    assert got == [(1, 95, 0), (3, 0, 0)]


def test_doubtful_records_list_their_reasons_once(spark):
    import datetime as dt

    # Nineteen cells at 10 degrees and one at 30, far away; species 2 has a single cell.
    rows = [(1, x, 0, 1) for x in range(19)] + [(1, 900, 0, 1), (1, 1900, 0, 1), (2, 5, 0, 1)]
    located = _footprint(spark, rows).selectExpr("*", "0.0D AS field_lat", "CASE WHEN gx < 900 THEN 0.0D ELSE 90.0D END AS field_lon")
    mean = spark.createDataFrame([(0.0, 0.0, 10.0), (0.0, 90.0, 30.0)], "lat double, lon double, sst double")
    new_year = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(1, 1, 3, 0, 2020, new_year), (2, 1, 3, 0, 2021, new_year), (3, 1, 900, 0, 2021, new_year), (3, 1, 900, 0, 2021, new_year),
         (4, 2, 5, 0, None, new_year), (5, 1, 1900, 0, None, new_year)],
        "record_id long, aphia_id long, gx int, gy int, year int, ingested_at timestamp")
    got = sorted((r.record_id, r.reasons) for r in review.doubtful_records(records, located, mean).collect())
    assert got == [(2, ["date"]), (3, ["date", "place", "temperature"]), (5, ["place", "temperature"])]


def test_suitability_of_known_and_missing_places(spark):
    located = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 0.0), (2, 5.0, 5.0)], "aphia_id long, field_lat double, field_lon double")
    mean = spark.createDataFrame([(0.0, 0.0, 15.0), (5.0, 5.0, None)], "lat double, lon double, sst double")
    rows = suitability.thermal_suitability(located, mean, spark.createDataFrame([(1,), (2,)], "aphia_id long")).collect()
    assert sorted((r.aphia_id, r.degree) for r in rows) == [(s, d) for s in (1, 2) for d in range(-2, 31)]
    assert {(r.aphia_id, r.n_present, r.suitability and round(r.suitability, 3)) for r in rows} == {(1, 1, 0.599), (2, 0, None)}


def test_fitted_curve_is_the_minimum():
    draw = np.random.default_rng(3)
    for places in (1, 40, 3000):
        celsius = draw.uniform(-2, 31, 3000)
        terms, present = suitability._terms(celsius), np.argsort(abs(celsius - 22))[:places]
        w = suitability.fit_curve(terms, np.ones(3000), terms[:, present].sum(axis=1))
        p = 1 / (1 + np.exp(-(w @ terms)))
        assert p.sum() == pytest.approx(places - w[0], abs=1e-6)

        def loss(v):
            score = v @ terms
            return np.logaddexp(0, score).sum() - score[present].sum() + v @ v / 2

        assert all(loss(w) < loss(w + sign * move) for move in np.eye(3) * 1e-3 for sign in (1, -1))
