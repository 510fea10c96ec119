"""Named reports: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the landed tables. Reports that describe
a job's output run that job into a fresh folder under the session's
checkpoint root and return what it wrote, read back; the others are lazy
plans over the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.operators import catalog as cat
from pelagos.operators import curation, diversity, field, habitat, heatwaves, occurrences, provenance, proximity, ranges, sampling, suitability
from pelagos.params import AtlasParams
from pelagos.plans import jobs
from pelagos.plans.atlas import Atlas
from pelagos.session import fresh_dir
from pelagos.sinks.tables import read_versioned

PARAMS = AtlasParams()

# Records ingested before this time made up the release before the current one.
NEW_RELEASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


# -- curation -----------------------------------------------------------------

def checklist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).entries


def accepted_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return curation.accepted_species(a.entries, a.tables.taxa)


def top_species_per_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return curation.top_species_per_taxon(a.entries, a.tables.taxa)


def curation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return curation.curation_audit(a.entries, a.tables.taxa)


def curate_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "curate")
    return jobs.curate_species_job(spark, tables_dir, out, PARAMS)


def curate_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "curate")
    jobs.curate_species_job(spark, tables_dir, out, PARAMS)
    return read_versioned(spark, f"{out}/density")


# -- occurrences ----------------------------------------------------------------

def valid_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).valid


def occurrence_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.occurrence_quality_report(Atlas(spark, tables_dir).tables.occurrences)


def occurrence_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).cube


def build_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "footprints")
    jobs.curate_species_job(spark, tables_dir, out, PARAMS)
    return jobs.build_footprints_job(spark, tables_dir, out, PARAMS)


def annual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).annual


def monthly_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).monthly


def nested_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.nested_footprints(Atlas(spark, tables_dir).footprint)


def nested_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.nested_year_counts(Atlas(spark, tables_dir).annual)


def nested_monthly_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.nested_monthly_frames(Atlas(spark, tables_dir).monthly)


def cell_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.cell_universe(Atlas(spark, tables_dir).footprint)


def approx_cell_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.approx_cell_universe(Atlas(spark, tables_dir).footprint)


def approx_species_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return occurrences.approx_species_cell_counts(a.valid, a.species, bound_rows=a.species_bound)


def species_latitude_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return occurrences.species_latitude_range(a.footprint, a.published, PARAMS.cells_per_degree)


def species_cell_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.species_cell_richness(Atlas(spark, tables_dir).footprint)


def species_monthly_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences.species_monthly_occupancy(Atlas(spark, tables_dir).monthly)


def enrich_species_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "footprints")
    jobs.curate_species_job(spark, tables_dir, out, PARAMS)
    jobs.build_footprints_job(spark, tables_dir, out, PARAMS)
    return read_versioned(spark, f"{out}/species").select(
        "aphia_id", "n_cells", "n_records", "year_counts", "has_cells"
    )


def write_frame_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    root = f"{fresh_dir(spark, 'checkpoints')}/checkpoints"
    return jobs.write_frame_checkpoints_job(a.monthly, a.species, root, PARAMS)


# -- field ------------------------------------------------------------------------

def daily_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field.daily_grid_cells(Atlas(spark, tables_dir).tables.sst_grids)


def sampled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field.sampled_days(Atlas(spark, tables_dir).tables.sst_grids, PARAMS.day_stride)


def field_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field.field_month_coverage(Atlas(spark, tables_dir).tables.sst_grids, PARAMS)


def field_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field.field_quality_report(Atlas(spark, tables_dir).tables.sst_grids, PARAMS)


def build_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.build_field_job(spark, tables_dir, fresh_dir(spark, "field"), PARAMS)


def field_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field.field_axes(Atlas(spark, tables_dir).field)


def cell_mean_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).cell_mean


# -- field x footprints -----------------------------------------------------------

def footprint_field_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).located.select("aphia_id", "gx", "gy", "field_lat", "field_lon")


def species_monthly_sst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).monthly_sst


def species_thermal_niche(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).niche


def species_sst_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return sampling.species_quantiles(a.located, a.cell_mean, a.published, PARAMS.quantile_levels)


def group_monthly_sst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).group_monthly_sst()


# -- habitats and diversity ---------------------------------------------------------

def enrich_occurrences_with_sst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the table of records with their temperature and reads it back."""
    a = Atlas(spark, tables_dir)
    return jobs.enrich_records_job(a.records, a.field, fresh_dir(spark, "habitat"))


def project_thermal_habitat(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return habitat.thermal_habitat(a.niche, a.located, a.field)


def species_sst_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return habitat.records_by_temperature(a.monthly_sst, a.monthly, a.published)


def species_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.species_cooccurrence(Atlas(spark, tables_dir).footprint)


def expected_species_richness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diversity.expected_richness(Atlas(spark, tables_dir).footprint)


def species_density_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return diversity.species_in_boxes(a.footprint, diversity.density_boxes(a.tables.density_features))


def marine_heatwaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    grids = Atlas(spark, tables_dir).tables.sst_grids
    return heatwaves.marine_heatwaves(field.daily_grid_cells(grids), PARAMS.sst_valid_min, PARAMS.sst_valid_max, n_values=field.count_cells(grids))


def red_list_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranges.range_sizes(Atlas(spark, tables_dir).records)


def species_range_patches(spark: SparkSession, tables_dir: str, gap_km: float = 100.0) -> DataFrame:
    return proximity.range_patches(Atlas(spark, tables_dir).footprint, gap_km)


def nearest_sea_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return proximity.nearest_sea(a.located, a.cell_mean)


def model_thermal_suitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return suitability.thermal_suitability(a.located, a.cell_mean, a.published)


def flag_doubtful_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the review table of doubtful records and reads it back."""
    a = Atlas(spark, tables_dir)
    records = occurrences.restrict_to_species(a.valid_with("ingested_at"), a.species, a.species_bound)
    return jobs.review_records_job(records, a.located, a.cell_mean, fresh_dir(spark, "review"))


# -- provenance -----------------------------------------------------------------------

def dataset_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return provenance.dataset_credits(a.valid_with("dataset_id"), a.species, a.species_bound)


def compare_releases(spark: SparkSession, tables_dir: str, previous: dt.datetime = NEW_RELEASE) -> DataFrame:
    """Changes against the release of all records ingested before ``previous``."""
    a = Atlas(spark, tables_dir)
    return provenance.compare_releases(
        a.valid_with("ingested_at"), a.species, a.field, a.cell_mean, previous, a.species_bound, PARAMS.cells_per_degree
    )


# -- catalog ------------------------------------------------------------------------

def publishable_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).published.select("aphia_id", "records_total", "order_rn")


def species_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).ids


def species_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).summary


def catalog_series_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).slots


def monthly_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Atlas(spark, tables_dir).links


def coverage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return cat.coverage_totals(a.tables.taxa, a.species, a.footprint, a.monthly, a.field)


def _full_run(spark: SparkSession, tables_dir: str) -> str:
    out = fresh_dir(spark, "atlas")
    jobs.curate_species_job(spark, tables_dir, out, PARAMS)
    jobs.build_footprints_job(spark, tables_dir, out, PARAMS)
    jobs.build_field_job(spark, tables_dir, out, PARAMS)
    return out


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.build_catalog_job(spark, _full_run(spark, tables_dir), PARAMS)


def _stored_inputs(spark: SparkSession, tables_dir: str) -> jobs.CatalogInputs:
    return jobs.CatalogInputs(spark, _full_run(spark, tables_dir), PARAMS)


def write_catalog_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _full_run(spark, tables_dir)
    jobs.build_catalog_job(spark, out, PARAMS)
    from pelagos.sinks.files import read_current

    return spark.read.text(f"{read_current(out + '/catalog')}/species.json", wholetext=True).select(
        F.get_json_object("value", "$.species").alias("s"), F.col("value").alias("document")
    ).select(F.json_array_length("s").cast("long").alias("n_species"), "document")


def publish_footprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _stored_inputs(spark, tables_dir)
    return jobs.publish_footprints(inputs, f"{inputs.out_dir}/footprints")


def publish_monthly_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _stored_inputs(spark, tables_dir)
    return jobs.publish_monthly(inputs, f"{inputs.out_dir}/monthly_docs")


def publish_density_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return jobs.publish_density(a.density, a.cell_mean, a.field, f"{fresh_dir(spark, 'density')}/density_docs", PARAMS)


# -- tiles --------------------------------------------------------------------------

def _stored_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly field written by the field job and read back, as the tile
    job reads it; the small raster axis lookups then never rebuild it."""
    return jobs.build_field_job(spark, tables_dir, fresh_dir(spark, "field"), PARAMS)


def _tiles(spark: SparkSession, tables_dir: str):
    from pelagos.plans.tiles import TileLayers

    return TileLayers(_stored_field(spark, tables_dir), PARAMS)


def tile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tiles(spark, tables_dir).layers


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.operators import raster

    return raster.fill_gaps_cells(_tiles(spark, tables_dir).filled)


def mercator_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.operators import raster

    return raster.mercator_axes(_stored_field(spark, tables_dir), PARAMS)


def reproject_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tiles(spark, tables_dir).values()


def coverage_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tiles(spark, tables_dir).alpha()


def colorize_field_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.operators import raster

    return raster.colorize_cells(_tiles(spark, tables_dir).layers)


def _rendered(spark: SparkSession, tables_dir: str) -> str:
    from pelagos.plans.tiles import render_tiles_job

    root = f"{fresh_dir(spark, 'tiles')}/sst"
    render_tiles_job(_stored_field(spark, tables_dir), root, PARAMS)
    return root


def export_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.plans.tiles import written_images

    return written_images(spark, _rendered(spark, tables_dir))


def tile_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.plans.tiles import written_manifest

    return written_manifest(spark, _rendered(spark, tables_dir))


def render_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.plans.tiles import render_tiles_job

    return render_tiles_job(_stored_field(spark, tables_dir), f"{fresh_dir(spark, 'tiles')}/sst", PARAMS)


# -- incremental and streaming ----------------------------------------------------

def _species_snapshot(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    return jobs.curate_species_job(spark, tables_dir, out, PARAMS)


def merge_new_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.streaming import jobs as inc

    out = fresh_dir(spark, "merge")
    species = _species_snapshot(spark, tables_dir, out)
    rows = Atlas(spark, tables_dir).tables.occurrences
    return inc.merge_in_runs(spark, rows, species, f"{out}/store", inc.ingestion_cutoffs(rows, 4), PARAMS)


def stream_occurrence_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.sources.tables import table_path
    from pelagos.streaming import jobs as inc

    out = fresh_dir(spark, "stream-cube")
    species = _species_snapshot(spark, tables_dir, out)
    return inc.stream_occurrence_cube(spark, table_path(tables_dir, "occurrences"), species, out, PARAMS)


def stream_monthly_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.sources.tables import table_path
    from pelagos.streaming import jobs as inc

    out = fresh_dir(spark, "stream-field")
    return inc.stream_monthly_field(spark, table_path(tables_dir, "sst_grids"), out, PARAMS)


def stream_species_monthly_sst(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pelagos.sources.tables import table_path
    from pelagos.streaming import jobs as inc

    out = fresh_dir(spark, "stream-series")
    species = _species_snapshot(spark, tables_dir, out)
    return inc.stream_species_monthly_sst(
        spark, table_path(tables_dir, "occurrences"), table_path(tables_dir, "sst_grids"), species, out, PARAMS
    )


def refresh_atlas(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "atlas")
    steps = jobs.run_atlas(spark, tables_dir, out, PARAMS)
    rows = [(i, name, status, detail) for i, (name, status, detail) in enumerate(steps)]
    rows.append((len(rows), "exit_status", str(jobs.exit_status(steps)), out))
    return spark.createDataFrame(rows, "seq int, step string, status string, detail string")


def approx_species_sst_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = Atlas(spark, tables_dir)
    return sampling.grouped_quantiles(a.located, a.cell_mean, a.published, PARAMS.quantile_levels)
