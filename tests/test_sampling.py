import pytest

from pelagos.operators import sampling

# (latitude, longitude): temperature in March and in September.
CELLS = {
    (40.0, -20.0): (12.0, 20.0), (40.0, -10.0): (14.0, 20.0), (40.0, 0.0): (16.0, 22.0),
    (50.0, -20.0): (6.0, 11.0), (50.0, -10.0): (8.0, 13.0), (50.0, 0.0): (None, None),
}
FIELD = [(ym, lat, lon, sst[i]) for i, ym in enumerate(("2016-03", "2016-09")) for (lat, lon), sst in CELLS.items()]


def _field(spark, rows=FIELD):
    return spark.createDataFrame(rows, "ym string, lat double, lon double, sst double")


def _foot(spark, rows):
    """rows: (aphia_id, gx, gy, n)."""
    return spark.createDataFrame(
        [(a, gx, gy, gx / 10, gy / 10, n) for a, gx, gy, n in rows],
        "aphia_id long, gx int, gy int, lng double, lat double, n long",
    )


def _species(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "aphia_id long")


def test_nearest_cell_looks_at_each_axis_alone(spark):
    loc = sampling.footprint_field_cells(_foot(spark, [(1, -162, 460, 1), (1, -49, 449, 1)]), _field(spark))
    got = {(r.gx, r.gy): (r.field_lat, r.field_lon) for r in loc.collect()}
    assert got == {(-162, 460): (50.0, -20.0), (-49, 449): (40.0, 0.0)}


def test_nearest_ties_go_down_and_ends_clamp(spark):
    axis = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "coord double")
    vals = spark.createDataFrame([(0.5,), (1.5,), (-9.0,), (9.0,), (1.0,)], "v double")
    got = {r.v: r.near for r in sampling.nearest_on_axis(vals, axis, "v", "near").collect()}
    assert got == {0.5: 0.0, 1.5: 1.0, -9.0: 0.0, 9.0: 2.0, 1.0: 1.0}


def test_irregular_axis(spark):
    axis = spark.createDataFrame([(0.0,), (1.0,), (5.0,)], "coord double")
    vals = spark.createDataFrame([(2.9,), (3.0,), (3.1,)], "v double")
    got = {r.v: r.near for r in sampling.nearest_on_axis(vals, axis, "v", "near").collect()}
    assert got == {2.9: 1.0, 3.0: 1.0, 3.1: 5.0}


def test_one_cell_series_mean_and_amplitude(spark):
    f = _field(spark)
    loc = sampling.footprint_field_cells(_foot(spark, [(1, -100, 500, 1)]), f)
    series = {r.ym: r.sst for r in sampling.weighted_monthly_sst(loc, f, _species(spark, 1)).collect()}
    assert series == {"2016-03": 8.0, "2016-09": 13.0}
    from pelagos.operators.field import cell_mean_field

    monthly = sampling.weighted_monthly_sst(loc, f, _species(spark, 1))
    niche = sampling.niche_table(loc, cell_mean_field(f), monthly, _species(spark, 1)).first()
    assert (niche.mean, niche.amp) == (10.5, 5.0)


def test_count_weighting(spark):
    f = _field(spark)
    loc = sampling.footprint_field_cells(_foot(spark, [(1, -200, 400, 2), (1, -100, 500, 3)]), f)
    series = {r.ym: r.sst for r in sampling.weighted_monthly_sst(loc, f, _species(spark, 1)).collect()}
    assert series == {"2016-03": pytest.approx(9.6), "2016-09": pytest.approx(15.8)}


def test_land_cells_drop_out_of_the_weights(spark):
    rows = [("2015-01", 0.0, 10.0, None), ("2015-01", 0.0, 11.0, 9.0)]
    f = _field(spark, rows)
    loc = sampling.footprint_field_cells(_foot(spark, [(1, 100, 0, 3), (1, 110, 0, 1)]), f)
    r = sampling.weighted_monthly_sst(loc, f, _species(spark, 1)).first()
    assert (r.sst, r.n_cells, r.weight) == (9.0, 1, 1)


def test_all_land_species_has_null_series_and_niche(spark):
    from pelagos.operators.field import cell_mean_field

    f = _field(spark, [("2015-01", 0.0, 10.0, None)])
    loc = sampling.footprint_field_cells(_foot(spark, [(1, 100, 0, 3)]), f)
    monthly = sampling.weighted_monthly_sst(loc, f, _species(spark, 1))
    assert [(r.sst, r.n_cells, r.weight) for r in monthly.collect()] == [(None, 0, 0)]
    n = sampling.niche_table(loc, cell_mean_field(f), monthly, _species(spark, 1)).first()
    assert (n.mean, n.p10, n.p90, n.amp) == (None, None, None, None)


def _quantiles(spark, values, weights, levels):
    vals = spark.createDataFrame(
        [(1, i, 0, float(v), w) for i, (v, w) in enumerate(zip(values, weights))],
        "aphia_id long, gx int, gy int, v double, w long",
    )
    q = sampling.weighted_quantiles(sampling.quantile_positions(vals), levels)
    return {r.q: r.value for r in q.collect()}


def test_weighted_quantile_midpoint_rule(spark):
    # Of weights 1, 2, 1 the middles lie at 1/8, 1/2 and 7/8 of the total.
    got = _quantiles(spark, [10, 2, 4], [1, 1, 2], [0.0, 0.125, 0.3125, 0.5, 0.6875, 1.0])
    assert got == {0.0: 2.0, 0.125: 2.0, 0.3125: 3.0, 0.5: 4.0, 0.6875: 7.0, 1.0: 10.0}


def test_weighted_quantile_with_ties_and_one_value(spark):
    # Two equal values with weights 3 and 1 and one with 4: middles at 3/16, 7/16 and 3/4.
    assert _quantiles(spark, [6, 6, 11], [3, 1, 4], [0.4375, 0.59375, 0.75]) == {0.4375: 6.0, 0.59375: 8.5, 0.75: 11.0}
    assert _quantiles(spark, [7], [5], [0.1, 0.9]) == {0.1: 7.0, 0.9: 7.0}


def test_grouped_positions_equal_per_cell_positions_with_ties(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    rows = [(1, i, int(rng.integers(0, 3)), float(rng.integers(0, 4)), int(rng.integers(1, 9))) for i in range(40)]
    vals = spark.createDataFrame(rows, "aphia_id long, gx int, gy int, v double, w long")
    levels = [0.0, 0.05, 0.1, 0.33, 0.5, 0.77, 0.9, 1.0]
    per_cell = {r.q: r.value for r in sampling.weighted_quantiles(sampling.quantile_positions(vals), levels).collect()}
    grouped = {r.q: r.value for r in sampling.weighted_quantiles(sampling.grouped_positions(vals), levels).collect()}
    for q in levels:
        assert grouped[q] == pytest.approx(per_cell[q], abs=1e-12)
