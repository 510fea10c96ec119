import math

import pytest

from pelagos.operators import habitat

FIELD = [("2016-01", 0.0, 0.0, 10.0), ("2016-01", 0.0, 10.0, 20.0), ("2016-01", 60.0, 0.0, 10.0), ("2016-01", 60.0, 10.0, None),
         ("2016-02", 0.0, 0.0, 12.0), ("2016-02", 0.0, 10.0, 12.0000004), ("2016-02", 60.0, 0.0, 9.0), ("2016-02", 60.0, 10.0, 30.0)]


@pytest.fixture
def field(spark):
    return spark.createDataFrame(FIELD, "ym string, lat double, lon double, sst double")


def test_records_take_the_nearest_cell_of_their_month(spark, field):
    rows = [
        (1, 7, 5.0, 30.0, 2016, 1),  # ties go to the lower coordinate
        (2, 7, 5.1, -80.0, 2016, 1),
        (3, 7, 9.0, 31.0, 2016, 1),  # no value there
        (4, 7, 9.0, 31.0, 2016, 2),
        (5, 7, 9.0, 31.0, 2016, 13),
        (6, 7, 9.0, 31.0, None, 2),
        (6, 7, 9.0, 31.0, None, 2),
    ]
    records = spark.createDataFrame(rows, "record_id long, aphia_id long, lng double, lat double, year int, month int")
    got = sorted((r.record_id, r.ym, r.sst) for r in habitat.record_temperatures(records, field).collect() if r.record_id < 6)
    assert got == [(1, "2016-01", 10.0), (2, "2016-01", 20.0), (3, "2016-01", None), (4, "2016-02", 30.0), (5, None, None)]
    assert habitat.record_temperatures(records, field).where("record_id = 6 AND ym IS NULL AND sst IS NULL").count() == 2


def test_nearest_on_sorted_equals_a_linear_search(spark):
    from pyspark.sql import functions as F

    from pelagos.functions import nearest_on_sorted

    axis = [-3.5, -1.0, 0.0, 0.25, 4.0, 9.0, 9.5]
    values = [x / 8 for x in range(-40, 90)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: r.near for r in df.select("v", nearest_on_sorted(F.lit(axis), F.col("v")).alias("near")).collect()}
    assert got == {v: min(axis, key=lambda a: (abs(a - v), a)) for v in values}


def test_thermal_habitat_counts_area_and_occupied_cells(spark, field):
    niche = spark.createDataFrame([(1, 10.0, 12.0), (2, None, None), (3, 15.0, 16.0)], "aphia_id long, p10 double, p90 double")
    located = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 0.0), (1, 60.0, 10.0), (2, 0.0, 0.0)], "aphia_id long, field_lat double, field_lon double")
    got = {(r.aphia_id, r.ym): (r.n_cells, r.area_km2, r.n_occupied) for r in habitat.thermal_habitat(niche, located, field).collect()}
    side = 6371 * math.radians(0.25)  # of a cell at the equator, nearly a square
    assert got[1, "2016-01"] == (2, pytest.approx(side * side * 1.5, rel=1e-5), 1)
    assert got[1, "2016-02"] == (2, pytest.approx(side * side * 2, rel=1e-5), 1)
    assert {k: v for k, v in got.items() if k[0] > 1} == {(i, ym): (0, 0.0, 0) for i in (2, 3) for ym in ("2016-01", "2016-02")}


def test_correlation_of_records_and_temperature(spark):
    series = [(s, f"2016-0{m}", t) for s, ts in {1: (10, 11, 12, None), 2: (10, 11, None, None), 3: (9, 9, 9, 9), 4: (1, 2, 3, 4)}.items()
              for m, t in enumerate(ts, 1)]
    monthly = [(1, "2016-01", 4), (1, "2016-01", 2), (1, "2016-02", 3), (1, "2016-04", 50), (3, "2016-02", 1)]
    got = {r.aphia_id: (r.n_months, r.r) for r in habitat.records_by_temperature(
        spark.createDataFrame([(s, ym, None if t is None else float(t)) for s, ym, t in series], "aphia_id long, ym string, sst double"),
        spark.createDataFrame(monthly, "aphia_id long, ym string, n long"),
        spark.createDataFrame([(i,) for i in range(1, 6)], "aphia_id long")).collect()}
    # Species 1 has 6, 3 and 0 records at 10, 11 and 12 degrees.
    assert got == {1: (3, pytest.approx(-1.0)), 2: (2, None), 3: (4, None), 4: (4, None), 5: (0, None)}
