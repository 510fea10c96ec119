import json

from pelagos.operators import documents
from pelagos.params import AtlasParams


def _monthly(spark, rows):
    """rows: (aphia_id, ym, gx, gy, n)."""
    return spark.createDataFrame(
        [(a, ym, gx, gy, gx / 10, gy / 10, n) for a, ym, gx, gy, n in rows],
        "aphia_id long, ym string, gx int, gy int, lng double, lat double, n long",
    )


def test_cell_ids_follow_frame_visit_order(spark):
    m = _monthly(spark, [(1, "2015-01", 5, 0, 2), (1, "2016-01", 1, 0, 9)])
    ids = {(r.gx, r.gy): r.cell_id for r in documents.monthly_cell_ids(m).collect()}
    assert ids == {(1, 0): 0, (5, 0): 1}


def test_monthly_document_shape(spark):
    m = _monthly(spark, [(1, "2015-01", 5, 0, 2), (1, "2015-01", 6, 0, 4), (1, "2016-01", 5, 0, 9)])
    pub = spark.createDataFrame([(1, "Species one")], "aphia_id long, scientific_name string")
    ids = spark.createDataFrame([(1, 0)], "aphia_id long, id int")
    row = documents.monthly_documents(m, pub, ids).first()
    doc = json.loads(row.document)
    assert doc["months"] == ["2015-01", "2016-01"] and row.n_cells == 2
    # Both frames start at cell (5, 0); 2015-01 comes first and visits its
    # busier cell (6, 0) first.
    assert doc["cells"] == [[0.6, 0.0], [0.5, 0.0]]
    assert doc["frames"] == {"2015-01": [[0, 4], [1, 2]], "2016-01": [[1, 9]]}
    assert isinstance(doc["frames"]["2015-01"][0][1], int)


def test_footprint_document_keeps_integer_counts(spark):
    f = spark.createDataFrame(
        [(100, -60, 535, -6.0, 53.5, 40), (100, -61, 535, -6.1, 53.5, 10)],
        "aphia_id long, gx int, gy int, lng double, lat double, n long",
    )
    ids = spark.createDataFrame([(100, 3)], "aphia_id long, id int")
    row = documents.footprint_documents(f, ids).first()
    assert json.loads(row.document) == {"id": 3, "cells": [[-6.0, 53.5, 40], [-6.1, 53.5, 10]]}
    assert '"cells":[[-6.0,53.5,40]' in row.document


def test_density_dictionary_first_visit_and_land_is_null(spark):
    dens = spark.createDataFrame(
        [(5, -6.0, 53.5, 10), (9, -8.0, 54.5, 3), (12, -6.0, 53.5, 4)], "pos long, lng double, lat double, n long"
    )
    field = spark.createDataFrame(
        [("2015-01", 53.5, -6.0, 10.04), ("2015-01", 54.5, -8.0, None)], "ym string, lat double, lon double, sst double"
    )
    from pelagos.operators.field import cell_mean_field

    rows = documents.density_cells(dens, cell_mean_field(field), field).orderBy("rn").collect()
    assert [(r.rn, r.cell_id, r.n, r.sst_mean) for r in rows] == [(1, 0, 10, 10.0), (2, 1, 3, None), (3, 0, 4, 10.0)]
    docs = {r.name: json.loads(r.document) for r in documents.density_documents(
        documents.density_cells(dens, cell_mean_field(field), field), AtlasParams()).collect()}
    assert docs["cells.json"] == {"grid_precision": 3, "cells": [[-6.0, 53.5], [-8.0, 54.5]]}
    assert docs["density.json"] == {"cells": [[0, 10, 10.0], [1, 3, None], [0, 4, 10.0]]}
