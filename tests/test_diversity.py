import datetime as dt

import pytest
from builders import occurrences

from pelagos.operators import diversity, occurrences as occ, provenance


def _footprint(spark, rows):
    """rows: (aphia_id, gx, gy, n)."""
    return occ.with_coords(spark.createDataFrame(rows, "aphia_id long, gx int, gy int, n long"))


def test_pairs_share_cells(spark):
    cells = [(1, 0, 0, 5), (2, 0, 0, 1), (3, 0, 0, 1), (1, 1, 0, 1), (2, 1, 0, 9), (1, 2, 0, 1), (4, 9, 9, 1)]
    got = {(r.aphia_a, r.aphia_b): (r.n_shared, r.jaccard) for r in diversity.species_cooccurrence(_footprint(spark, cells)).collect()}
    assert got == {(1, 2): (2, pytest.approx(2 / 3)), (1, 3): (1, pytest.approx(1 / 3)), (2, 3): (1, 0.5)}


def test_expected_richness_of_known_regions(spark):
    rows = [(1, 0, 0, 90), (1, 1, 0, 8), (2, 0, 0, 2),  # 98 and 2 records of two species
            (1, -1800, -900, 60), (1, 1800, 900, 20), (2, 1800, 900, 30), (3, 500, 0, 49), (4, 1801, 0, 99)]
    got = {(r.box_x, r.box_y): (r.n, r.n_species, r.es50) for r in diversity.expected_richness(_footprint(spark, rows)).collect()}
    assert got == {(16, 16): (100, 2, pytest.approx(1.752525, abs=1e-6)), (0, 0): (60, 1, 1.0), (31, 31): (50, 2, 2.0), (20, 16): (49, 1, None)}


def test_expected_richness_stays_finite_for_many_records(spark):
    row = diversity.expected_richness(_footprint(spark, [(1, 0, 0, 3 * 10**12), (2, 0, 0, 10**12)])).first()
    assert row.es50 == pytest.approx(2 - 0.75**50, abs=1e-9)


def test_boxes_hold_two_of_their_edges(spark):
    boxes = [(1, 0.0, 0.0, 7, 0.0, 10.0, 0.0, 10.0), (2, 0.0, 0.0, 7, 0.0, 10.0, 0.0, 10.0), (3, 9.0, 9.0, 1, 170.0, 180.0, 80.0, 90.0)]
    boxes = spark.createDataFrame(boxes, "pos long, lng double, lat double, n long, west double, east double, south double, north double")
    cells = [(1, 0, 0, 3), (1, 99, 99, 4), (1, 100, 50, 1), (1, 50, 100, 1), (2, 1800, 900, 6), (2, 1801, 900, 1), (2, 1699, 900, 1)]
    got = sorted(tuple(r) for r in diversity.species_in_boxes(_footprint(spark, cells), boxes).collect())
    assert got == [(1, 0.0, 0.0, 7, 1, 2, 7), (2, 0.0, 0.0, 7, 1, 2, 7), (3, 9.0, 9.0, 1, 2, 1, 6)]


def _records(spark, rows, column):
    """rows: (aphia_id, lng, value of ``column``)."""
    from pyspark.sql import functions as F

    raw = occurrences(spark, [(a, x, 0.0, None, None) for a, x, _ in rows])
    kind = raw.schema[column].dataType
    values = spark.createDataFrame([(i, v) for i, (*_, v) in enumerate(rows)], f"record_id long, v {kind.simpleString()}")
    raw = raw.drop(column).join(values, "record_id").withColumn(column, F.col("v"))
    return occ.valid_occurrences(raw, also=[column])


def test_credits_tell_cells_of_one_dataset_alone(spark):
    rows = [(1, 0.0, "a"), (1, 0.0, "a"), (1, 0.0, "B"), (1, 1.0, "a"), (1, 2.0, "B"), (1, 2.0, "B"), (2, 0.0, ""), (9, 0.0, "a")]
    species = spark.createDataFrame([(1,), (2,)], "aphia_id long")
    got = sorted(tuple(r) for r in provenance.dataset_credits(_records(spark, rows, "dataset_id"), species).collect())
    assert got == [(1, "B", 3, 2, 1, 0.5, 1), (1, "a", 3, 2, 1, 0.5, 2), (2, "", 1, 1, 1, 1.0, 1)]


def test_releases_are_told_apart_by_ingestion_time(spark):
    from pelagos.operators.field import cell_mean_field
    from pelagos.session import use_checkpoint_root

    use_checkpoint_root(spark)
    old, new = (dt.datetime(y, 6, 1, tzinfo=dt.timezone.utc) for y in (2024, 2026))
    rows = [(1, 0.0, old), (1, 10.0, new), (2, 0.0, old), (3, 10.0, new)]
    species = spark.createDataFrame([(1, 5, 2), (2, 5, 3), (3, 9, 1), (4, 99, 4)], "aphia_id long, records_total long, order_rn int")
    field = spark.createDataFrame([("2016-01", 0.0, 0.0, 10.0), ("2016-01", 0.0, 10.0, 20.0)], "ym string, lat double, lon double, sst double")

    def compare(previous):
        found = provenance.compare_releases(_records(spark, rows, "ingested_at"), species, field, cell_mean_field(field), previous)
        return sorted(tuple(r) for r in found.collect())

    assert compare(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) == [
        (1, "changed", 0, 1, 1, 2, 1, 2, 10.0, 15.0), (2, "same", 1, 2, 1, 1, 1, 1, 10.0, 10.0), (3, "new", None, 0, 0, 1, 0, 1, None, 20.0)]
    assert {(r[1], r[2] == r[3], r[4] == r[5], r[8] == r[9]) for r in compare(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))} == {("same", True, True, True)}
