"""Property tests against brute-force models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pelagos.operators import sampling

coords = st.integers(min_value=-400, max_value=400).map(lambda k: k / 4)


def _nearest_model(axis, v):
    best = None
    for a in sorted(axis):
        if best is None or abs(v - a) < abs(v - best):
            best = a
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(axis=st.sets(coords, min_size=1, max_size=8), values=st.lists(coords, min_size=1, max_size=10))
def test_nearest_on_axis_matches_brute_force(spark, axis, values):
    ax = spark.createDataFrame([(a,) for a in sorted(axis)], "coord double")
    vs = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: r.near for r in sampling.nearest_on_axis(vs, ax, "v", "near").collect()}
    # Strictly closer wins, so equal distances keep the lower coordinate.
    assert got == {v: _nearest_model(axis, v) for v in values}
