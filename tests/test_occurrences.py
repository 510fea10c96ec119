import math

from builders import occurrences

from pelagos.operators import occurrences as occ


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "aphia_id long")


def test_dropped_flag_and_coordinates(spark):
    raw = occurrences(
        spark,
        [
            (1, 1.0, 1.0, "2015", "1", True),
            (1, 1.0, 1.0, "2015", "1", False),
            (1, 1.0, 1.0, "2015", "1", None),
            (1, None, 1.0, "2015", "1", None),
            (1, 1.0, math.nan, "2015", "1", None),
            (1, 1.0, math.inf, "2015", "1", None),
            (1, 1.0, 91.5, "2015", "1", None),
        ],
    )
    v = occ.valid_occurrences(raw).collect()
    assert len(v) == 3 and sorted(r.gy for r in v) == [10, 10, 915]


def test_time_scopes_of_footprint_annual_and_monthly(spark):
    raw = occurrences(
        spark,
        [(7, 0.0, 0.0, "2014", "5"), (7, 0.0, 0.0, None, None), (7, 0.0, 0.0, "2016", None),
         (7, 0.0, 0.0, "2016", "13"), (7, 0.0, 0.0, "2016", "7"), (8, 0.0, 0.0, "2016", "7")],
    )
    cube = occ.occurrence_cube(occ.valid_occurrences(raw), _ids(spark, 7))
    assert [r.n for r in occ.footprints(cube).collect()] == [5]
    assert {(r.year, r.n) for r in occ.annual_counts(cube).collect()} == {(2016, 3)}
    assert [(r.ym, r.n) for r in occ.monthly_cells(cube).collect()] == [("2016-07", 1)]
    nulls = cube.where("year is null and month is null").collect()
    assert len(nulls) == 1 and nulls[0].n == 1


def test_repeated_rows_count_each_time(spark):
    raw = occurrences(spark, [(7, 0.04, -0.04, "2015", "1")] * 3)
    cube = occ.occurrence_cube(occ.valid_occurrences(raw), _ids(spark, 7)).collect()
    assert [(r.gx, r.gy, r.n) for r in cube] == [(0, 0, 3)]


def test_nested_cells_are_ordered_and_count_in_integers(spark):
    cells = [(5, 12, -3, 1.2, -0.3, 2), (5, 12, -7, 1.2, -0.7, 1), (5, -1799, 0, -179.9, 0.0, 6), (9, 3, 3, 0.3, 0.3, 1)]
    foot = spark.createDataFrame(cells, "aphia_id long, gx int, gy int, lng double, lat double, n long")
    nested = {r.aphia_id: [tuple(c) for c in r.cells] for r in occ.nested_footprints(foot).collect()}
    assert nested == {5: [(-179.9, 0.0, 6), (1.2, -0.7, 1), (1.2, -0.3, 2)], 9: [(0.3, 0.3, 1)]}
    assert all(isinstance(c[2], int) for c in nested[5])


def test_nested_years_and_months_are_keyed_by_text(spark):
    years = spark.createDataFrame([(5, 2019, 4), (5, 2021, 5)], "aphia_id long, year int, n long")
    assert occ.nested_year_counts(years).first().year_counts == {"2019": 4, "2021": 5}
    months = spark.createDataFrame(
        [(5, "2019-11", 12, -3, 1.2, -0.3, 3), (5, "2021-02", 12, -3, 1.2, -0.3, 1), (5, "2021-02", 12, -7, 1.2, -0.7, 4)],
        "aphia_id long, ym string, gx int, gy int, lng double, lat double, n long")
    frames = occ.nested_monthly_frames(months).first().frames
    assert {k: sorted(tuple(c) for c in v) for k, v in frames.items()} == {"2019-11": [(1.2, -0.3, 3)], "2021-02": [(1.2, -0.7, 4), (1.2, -0.3, 1)]}


def test_approx_counts_are_exact_when_small(spark):
    rows = [(7, x / 10, 0.0, "2015", "1") for x in range(60)] + [(8, 0.0, 0.0, "2015", "1")]
    valid = occ.valid_occurrences(occurrences(spark, rows))
    got = {r.aphia_id: r.n_cells for r in occ.approx_species_cell_counts(valid, _ids(spark, 7, 8)).collect()}
    assert got == {7: 60.0, 8: 1.0}


def test_quality_report_first_reason_wins(spark):
    raw = occurrences(
        spark,
        [(1, None, 1.0, "x", "1", True), (1, None, 1.0, "2015", "1"), (1, math.nan, 1.0, "2015", "1"),
         (None, 1.0, 1.0, "2015", "1"), (1, 1.0, 1.0, "20l6", "1"), (1, 1.0, 1.0, "2016", "13"),
         (1, 1.0, 1.0, None, None)],
    )
    got = {r.reason: r.n_rows for r in occ.occurrence_quality_report(raw).collect()}
    assert got == {"dropped": 1, "no_coordinates": 1, "bad_coordinates": 1, "no_species": 1,
                   "bad_year": 1, "bad_month": 1, "ok": 1}
