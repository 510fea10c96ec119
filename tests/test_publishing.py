"""The jobs write their files, and return what those hold."""

import datetime as dt
import json
import os

import pytest

from builders import grids
from pelagos.operators.field import monthly_field
from pelagos.params import AtlasParams
from pelagos.plans import jobs, tiles
from pelagos.session import fresh_dir
from pelagos.sinks.files import read_current
from pelagos.sinks.tables import read_versioned


@pytest.fixture(scope="module")
def atlas(spark, data_root):
    """An atlas built once; footprints run twice, as after a repeated job."""
    out, tables = fresh_dir(spark, "atlas-test"), os.path.join(data_root, "sf0.001")
    jobs.curate_species_job(spark, tables, out)
    jobs.build_footprints_job(spark, tables, out)
    jobs.build_footprints_job(spark, tables, out)
    jobs.build_field_job(spark, tables, out)
    return jobs.CatalogInputs(spark, out, AtlasParams())


def _files(root):
    folder = read_current(root).removeprefix("file:")
    return {name: os.path.join(folder, name) for name in os.listdir(folder) if name[0] not in "._"}


def _parse(path):
    with open(path) as f:
        return json.load(f)


def test_the_species_snapshot_gains_cell_and_year_counts(spark, atlas):
    species = read_versioned(spark, f"{atlas.out_dir}/species")
    assert len(set(species.columns)) == len(species.columns) and {"scientific_name", "year_counts"} <= set(species.columns)
    cells = {r.aphia_id: r["count"] for r in atlas.footprint.groupBy("aphia_id").count().collect()}
    rows = species.collect()
    assert {r.aphia_id: r.n_cells for r in rows if r.has_cells} == cells
    assert all(r.n_cells == 0 and r.year_counts == {} for r in rows if not r.has_cells)


def test_each_checkpoint_is_summed_up_from_its_document(spark, atlas):
    root = f"{atlas.out_dir}/more-checkpoints"
    rows = jobs.write_frame_checkpoints_job(atlas.monthly, atlas.species, root).collect()
    files = _files(root)
    assert set(files) == {f"{r.aphia_id}.json" for r in rows} and rows
    assert sum(r.n_entries for r in rows) == atlas.monthly.join(atlas.species, "aphia_id", "left_semi").count()
    frames = _parse(files[f"{rows[0].aphia_id}.json"])["frames"]
    assert (len(frames), sum(map(len, frames.values()))) == (rows[0].n_frames, rows[0].n_entries)


def test_footprint_documents_are_named_by_id(atlas):
    root = f"{atlas.out_dir}/footprints"
    rows = jobs.publish_footprints(atlas, root).collect()
    files = _files(root)
    assert set(files) == {f"{r.id}.json" for r in rows} and len(rows) == atlas.published.count()
    assert sum(r.n_cells for r in rows) == atlas.footprint.join(atlas.published, "aphia_id", "left_semi").count()
    assert len(_parse(files["0.json"])["cells"]) == next(r.n_cells for r in rows if r.id == 0)


def test_monthly_documents_come_with_an_index(atlas):
    root = f"{atlas.out_dir}/monthly_docs"
    rows = jobs.publish_monthly(atlas, root).collect()
    files = _files(root)
    assert _parse(files.pop("index.json")) == {"ids": sorted(r.id for r in rows)}
    assert set(files) == {f"{r.id}.json" for r in rows}
    doc = _parse(files[f"{rows[0].id}.json"])
    assert (doc["aphia_id"], len(doc["months"]), len(doc["cells"])) == (rows[0].aphia_id, rows[0].n_months, rows[0].n_cells)


def test_density_rows_are_read_from_both_documents(atlas):
    root = f"{atlas.out_dir}/density_docs"
    rows = jobs.publish_density(atlas.density, atlas.cell_mean, atlas.field, root).orderBy("rn").collect()
    density = atlas.density.orderBy("pos").collect()
    assert [(r.rn, r.lng, r.lat, r.n) for r in rows] == [(i + 1, d.lng, d.lat, d.n) for i, d in enumerate(density)]
    assert len(_parse(_files(root)["cells.json"])["cells"]) == len({(d.lng, d.lat) for d in density})


def test_images_and_manifest_are_published_together(spark):
    days = [(dt.date(2015, m, 1), [0.0, 1.0], [10.0, 11.0], [[5.0, 6.0], [7.0, 8.0]]) for m in (1, 2)]
    params = AtlasParams(raster_width=16, raster_height=16)
    field = monthly_field(grids(spark, days), params)
    root = f"{fresh_dir(spark, 'tiles-test')}/sst"
    tiles.render_tiles_job(field, root, params)
    assert set(_files(root)) == {"2015-01.png", "2015-02.png", "mean.png", "field.json"}
    assert all(bytes(r.png).startswith(b"\x89PNG") for r in tiles.written_images(spark, root).collect())
    manifest = tiles.written_manifest(spark, root).first()
    assert manifest.months == ["2015-01", "2015-02"] and (manifest.width, manifest.temp_max) == (16, 30.0)


@pytest.mark.parametrize("failing", ["curate_species", "build_footprints", "build_field", "build_catalog"])
def test_steps_after_a_failure(spark, monkeypatch, failing):
    ran = []

    def stand_in(name):
        def run(*args):
            ran.append(name)
            if name == failing:
                raise RuntimeError("made up for the test")
        return run

    names = ["curate_species", "build_footprints", "build_field", "build_catalog"]
    for name in names:
        monkeypatch.setattr(jobs, f"{name}_job", stand_in(name))
    steps = jobs.run_atlas(spark, "tables", "out")
    assert [name for name, _, _ in steps] == names
    assert set(names) - set(ran) == ({"build_footprints"} if failing == "curate_species" else set())
    assert jobs.exit_status(steps) == (1 if failing == "build_catalog" else 0)
