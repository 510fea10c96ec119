import json
import os

from pelagos.plans import reports


def test_catalog_document_shape(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    row = reports.write_catalog_document(spark, tables).first()
    assert "NaN" not in row.document and "Infinity" not in row.document
    doc = json.loads(row.document)
    assert list(doc)[:6] == ["generated", "months", "years", "cell_universe", "groups", "sources"]
    assert doc["groups"] == ["cetacean", "shark", "seal", "fish", "seabird", "other"]
    assert doc["years"] == [2015, 2016]
    assert doc["months"] == sorted(doc["months"]) and "2015-05" not in doc["months"]
    species = doc["species"]
    assert row.n_species == len(species) > 0
    assert [s["id"] for s in species] == list(range(len(species)))
    counts = [s["sighting_count"] for s in species]
    assert counts == sorted(counts, reverse=True)
    for s in species:
        assert "cells" not in s and s["common_name"] is None and "group" in s
        assert len(s["series_sst"]) == len(doc["months"])
        assert s.get("has_monthly", True) is True
        assert set(s["sst"]) == {"mean", "p10", "p90", "amp"}
        assert all(int(y) in doc["years"] for y in s["year_counts"])
        if s["year_counts"]:
            assert s["first_year"] == min(map(int, s["year_counts"]))
    assert doc["cell_universe"] == reports.cell_universe(spark, tables).first().n_cells
