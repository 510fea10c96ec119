"""Reports against their reference SQL (DuckDB) on the odd tables."""

import os

import pytest
from oracle import compare

from pelagos.operators import curation, diversity, field, habitat, heatwaves, occurrences, provenance, proximity, review, sampling
from pelagos.plans import reports

CASES = {
    "checklist_entries": (reports.checklist_entries, curation.CHECKLIST_ENTRIES_SQL),
    "accepted_species": (reports.accepted_species, curation.ACCEPTED_SPECIES_SQL),
    "top_species_per_taxon": (reports.top_species_per_taxon, curation.TOP_SPECIES_PER_TAXON_SQL),
    "curate_species": (reports.curate_species, curation.CURATED_SPECIES_SQL),
    "curation_audit": (reports.curation_audit, curation.CURATION_AUDIT_SQL),
    "curate_density": (reports.curate_density, curation.CURATE_DENSITY_SQL),
    "valid_occurrences": (reports.valid_occurrences, occurrences.VALID_OCCURRENCES_SQL),
    "occurrence_quality_report": (reports.occurrence_quality_report, occurrences.OCCURRENCE_QUALITY_REPORT_SQL),
    "occurrence_cube": (reports.occurrence_cube, occurrences.OCCURRENCE_CUBE_SQL),
    "build_footprints": (reports.build_footprints, occurrences.FOOTPRINTS_SQL),
    "annual_counts": (reports.annual_counts, occurrences.ANNUAL_COUNTS_SQL),
    "monthly_cells": (reports.monthly_cells, occurrences.MONTHLY_CELLS_SQL),
    "cell_universe": (reports.cell_universe, occurrences.CELL_UNIVERSE_SQL),
    "species_cell_richness": (reports.species_cell_richness, occurrences.SPECIES_CELL_RICHNESS_SQL),
    "species_latitude_range": (reports.species_latitude_range, occurrences.SPECIES_LATITUDE_RANGE_SQL),
    "species_monthly_occupancy": (reports.species_monthly_occupancy, occurrences.SPECIES_MONTHLY_OCCUPANCY_SQL),
    "publishable_species": (reports.publishable_species, occurrences.PUBLISHABLE_SPECIES_SQL),
    "species_ids": (reports.species_ids, occurrences.SPECIES_IDS_SQL),
    "species_summary": (reports.species_summary, occurrences.SPECIES_SUMMARY_SQL),
    "monthly_links": (reports.monthly_links, occurrences.MONTHLY_LINKS_SQL),
    "species_cooccurrence": (reports.species_cooccurrence, diversity.SPECIES_COOCCURRENCE_SQL),
    "expected_species_richness": (reports.expected_species_richness, diversity.EXPECTED_RICHNESS_SQL),
    "species_density_overlap": (reports.species_density_overlap, diversity.SPECIES_IN_BOXES_SQL),
    "dataset_credits": (reports.dataset_credits, provenance.DATASET_CREDITS_SQL),
    "daily_grid_cells": (reports.daily_grid_cells, field.DAILY_GRID_CELLS_SQL),
    "sampled_days": (reports.sampled_days, field.SAMPLED_DAYS_SQL),
    "field_axes": (reports.field_axes, field.FIELD_AXES_SQL),
    "field_month_coverage": (reports.field_month_coverage, field.FIELD_MONTH_COVERAGE_SQL),
    "footprint_field_cells": (reports.footprint_field_cells, sampling.FOOTPRINT_FIELD_CELLS_SQL),
}

# These need temperatures, which the odd tables lack.
TEMPERATURE_CASES = {
    "approx_species_sst_quantiles": (reports.approx_species_sst_quantiles, sampling.SPECIES_SST_QUANTILES_SQL),
    "build_field": (reports.build_field, field.MONTHLY_FIELD_SQL),
    "cell_mean_field": (reports.cell_mean_field, field.CELL_MEAN_FIELD_SQL),
    "field_quality_report": (reports.field_quality_report, field.FIELD_QUALITY_REPORT_SQL),
    "species_monthly_sst": (reports.species_monthly_sst, sampling.SPECIES_MONTHLY_SST_SQL),
    "species_sst_quantiles": (reports.species_sst_quantiles, sampling.SPECIES_SST_QUANTILES_SQL),
    "species_thermal_niche": (reports.species_thermal_niche, sampling.SPECIES_THERMAL_NICHE_SQL),
    "group_monthly_sst": (reports.group_monthly_sst, sampling.GROUP_MONTHLY_SST_SQL),
    "catalog_series_slots": (reports.catalog_series_slots, sampling.CATALOG_SERIES_SLOTS_SQL),
    "enrich_occurrences_with_sst": (reports.enrich_occurrences_with_sst, habitat.RECORD_TEMPERATURES_SQL),
    "project_thermal_habitat": (reports.project_thermal_habitat, habitat.THERMAL_HABITAT_SQL),
    "species_sst_correlation": (reports.species_sst_correlation, habitat.RECORDS_BY_TEMPERATURE_SQL),
    "compare_releases": (reports.compare_releases, provenance.COMPARE_RELEASES_SQL),
    "nearest_sea_temperature": (reports.nearest_sea_temperature, proximity.NEAREST_SEA_SQL),
    "flag_doubtful_records": (reports.flag_doubtful_records, review.DOUBTFUL_RECORDS_SQL),
    "marine_heatwaves": (reports.marine_heatwaves, heatwaves.MARINE_HEATWAVES_SQL),
    "stream_monthly_field": (reports.stream_monthly_field, field.MONTHLY_FIELD_SQL),
    "stream_species_monthly_sst": (reports.stream_species_monthly_sst, sampling.SPECIES_MONTHLY_SST_SQL),
}


# The odd tables hold the nulls, repeats and duplicate keys of every table.
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    report, sql = CASES[name]
    assert compare(report(spark, tables), tables, sql) == []


@pytest.mark.parametrize("name", sorted(TEMPERATURE_CASES))
def test_temperature_report_matches_reference_sql(spark, sea_tables, name):
    report, sql = TEMPERATURE_CASES[name]
    assert compare(report(spark, sea_tables), sea_tables, sql, digits=5) == []


def test_sea_tables_have_temperatures(spark, sea_tables):
    field_rows = reports.build_field(spark, sea_tables)
    assert field_rows.where("sst IS NOT NULL").count() > field_rows.where("sst IS NULL").count() > 0
