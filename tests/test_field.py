import datetime as dt
import math

from builders import grids

from pelagos.operators import field as fld
from pelagos.params import AtlasParams


def _day(d):
    return dt.date(2015, 1, d)


def test_every_third_available_day_by_position(spark):
    g = grids(spark, [(_day(d), [0.125], [10.125], [[1.0]]) for d in (1, 2, 4, 5, 6, 7, 8)])
    got = fld.sampled_days(g).orderBy("day").collect()
    assert [(r.day.day, r.position) for r in got] == [(1, 0), (5, 3), (8, 6)]


def test_mean_before_mask_and_nan_skipped(spark):
    sampled = {1: 10.0, 4: math.nan, 7: 50.0}
    rows = [(_day(d), [0.125], [10.125], [[sampled.get(d, -100.0)]]) for d in range(1, 8)]
    f = fld.monthly_field(grids(spark, rows)).collect()
    assert [(r.ym, r.sst) for r in f] == [("2015-01", 30.0)]


def test_valid_range_bounds_are_kept(spark):
    rows = [(_day(1), [0.125, 0.375, 0.625], [10.125], [[-2.5], [40.0], [40.01]])]
    f = {r.lat: r.sst for r in fld.monthly_field(grids(spark, rows)).collect()}
    assert f == {0.125: -2.5, 0.375: 40.0, 0.625: None}


def test_longitudes_wrap_above_180(spark):
    rows = [(_day(1), [0.125], [180.0, 180.125, 359.875], [[1.0, 2.0, 3.0]])]
    lons = sorted(r.lon for r in fld.monthly_field(grids(spark, rows)).collect())
    assert lons == [-179.875, -0.125, 180.0]


def test_all_nan_cell_is_null_and_months_outside_timeline_are_dropped(spark):
    rows = [(_day(1), [0.125], [10.125, 10.375], [[math.nan, 5.0]]),
            (dt.date(2017, 1, 1), [0.125], [10.125, 10.375], [[1.0, 1.0]])]
    f = fld.monthly_field(grids(spark, rows), AtlasParams()).collect()
    assert {(r.ym, r.lon, r.sst) for r in f} == {("2015-01", 10.125, None), ("2015-01", 10.375, 5.0)}


def test_month_coverage_lists_the_whole_timeline(spark):
    rows = [(_day(d), [0.125], [10.125], [[1.0]]) for d in (1, 2, 3, 4)]
    cov = {r.ym: (r.available_days, r.sampled_days, r.present) for r in fld.field_month_coverage(grids(spark, rows)).collect()}
    assert len(cov) == 24 and cov["2015-01"] == (4, 2, True) and cov["2015-05"] == (0, 0, False)


def test_cell_mean_weights_months_equally(spark):
    f = spark.createDataFrame(
        [("2015-01", 0.0, 0.0, 10.0), ("2015-02", 0.0, 0.0, 20.0), ("2015-03", 0.0, 0.0, None),
         ("2015-01", 0.0, 1.0, None)],
        "ym string, lat double, lon double, sst double",
    )
    got = {r.lon: r.sst for r in fld.cell_mean_field(f).collect()}
    assert got == {0.0: 15.0, 1.0: None}


def test_a_run_without_data_leaves_the_stored_field(spark, tmp_path):
    import pytest

    from pelagos.plans import jobs
    from pelagos.sinks.tables import read_versioned

    def landed(name, rows):
        grids(spark, rows).write.parquet(str(tmp_path / name / "sst_grids.parquet"))
        return str(tmp_path / name)

    out = f"file://{tmp_path}/out"
    jobs.build_field_job(spark, landed("good", [(dt.date(2015, 1, 1), [0.0], [0.0], [[4.0]])]), out)
    with pytest.raises(RuntimeError, match="no month"):
        jobs.build_field_job(spark, landed("empty", []), out)
    assert [r.sst for r in read_versioned(spark, f"{out}/field").collect()] == [4.0]
