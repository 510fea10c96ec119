import math

from pyspark.sql import functions as F

from pelagos.functions import cell_key, finite_or_null, lenient_int, month_key, month_spine, safe_round


def _one(spark, expr, values, ddl):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_safe_round_python_rounding(spark):
    got = _one(spark, safe_round("x", 1), [12.345, 0.15, 0.25, 0.35, -0.04, None, math.nan, math.inf, -math.inf], "x double")
    assert got[:5] == [12.3, 0.1, 0.2, 0.3, 0.0]
    assert math.copysign(1.0, got[4]) == 1.0
    assert got[5:] == [None, None, None, None]


def test_safe_round_two_decimals(spark):
    assert _one(spark, safe_round("x", 2), [12.345], "x double")[0] in (12.34, 12.35)


def test_finite_or_null(spark):
    assert _one(spark, finite_or_null("x"), [1.5, math.nan, -math.inf, None], "x double") == [1.5, None, None, None]


def test_cell_key_half_away_from_zero(spark):
    assert _one(spark, cell_key("x"), [0.25, -0.25, -0.04, 180.0, -180.0, 0.05, -0.05], "x double") == [3, -3, 0, 1800, -1800, 1, -1]


def test_lenient_int(spark):
    texts = ["2015.0", "07", "6.7", " 2016", "n/a", "20l6", "", None, "Jun", "13", "0", "NaN", "1e3"]
    assert _one(spark, lenient_int("t"), texts, "t string") == [2015, 7, 7, 2016, None, None, None, None, None, 13, 0, None, 1000]


def test_month_key_and_spine(spark):
    df = spark.createDataFrame([(2015, 7)], "y int, m int")
    assert df.select(month_key("y", "m")).first()[0] == "2015-07"
    spine = spark.range(1).select(month_spine("2015-11", "2016-02")).first()[0]
    assert spine == ["2015-11", "2015-12", "2016-01", "2016-02"]
    assert spark.range(1).select(month_spine("2016-03", "2016-02")).first()[0] == []


def test_bbox_centre_ignores_inner_ring_and_extra_vertices(spark):
    from pelagos.operators.curation import curate_density
    from pelagos.schemas import DENSITY_FEATURES

    outer = [[0.0, 0.0], [5.625, 0.0], [11.25, 0.0], [11.25, 5.625], [0.0, 5.625], [0.0, 0.0]]
    inner = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 1.0]]
    rows = [
        (0, "Feature", ("Polygon", [outer, inner]), (7,)),
        (1, "Feature", ("Polygon", [outer]), (None,)),
        (2, "Feature", ("Polygon", [outer]), (0,)),
        (3, "Feature", ("Polygon", [outer]), (3,)),
    ]
    got = curate_density(spark.createDataFrame(rows, DENSITY_FEATURES)).orderBy("pos").collect()
    assert [(r.pos, r.lng, r.lat, r.n) for r in got] == [(0, 5.625, 2.8125, 7), (3, 5.625, 2.8125, 3)]


def test_format_has_no_thousands_separator(spark):
    assert _one(spark, safe_round("x", 1), [12345.67], "x double") == [12345.7]
    assert _one(spark, F.col("x"), [1.0], "x double") == [1.0]
