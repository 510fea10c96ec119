"""Lazy composition of the atlas tables over one folder of landed inputs.

``Atlas`` wires the operators together. Each property is built on first use,
so a report asks for exactly the tables it needs. The three shared
intermediates -- the curated species, the occurrence count cube and the
monthly field -- are materialised once with a reliable ``checkpoint()`` in
the session's checkpoint folder: every later branch (axis lookups, weights,
month spines, quantile windows) then reads those small tables instead of
re-planning a scan of the raw facts, and a lost executor never replays the
raw scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.operators import catalog, curation, field, occurrences, sampling
from pelagos.params import AtlasParams
from pelagos.session import use_checkpoint_root
from pelagos.sources import AtlasTables


def quota_bound(taxa: DataFrame) -> int:
    """The sum of the taxon quotas, read from the (small) configuration."""
    return int(taxa.agg(F.coalesce(F.sum("top_n"), F.lit(0))).first()[0])


class Atlas:
    def __init__(self, spark: SparkSession, tables_dir: str, params: AtlasParams = AtlasParams()):
        self.spark = spark
        use_checkpoint_root(spark)
        self.tables_dir = tables_dir
        self.params = params
        self.tables = AtlasTables.read(spark, tables_dir)

    # -- curation ---------------------------------------------------------
    @cached_property
    def entries(self) -> DataFrame:
        return curation.checklist_entries(self.tables.checklist_pages)

    @cached_property
    def species(self) -> DataFrame:
        return curation.curate_species(self.entries, self.tables.taxa).checkpoint(eager=True)

    @cached_property
    def density(self) -> DataFrame:
        return curation.curate_density(self.tables.density_features)

    # -- occurrences --------------------------------------------------------
    @cached_property
    def valid(self) -> DataFrame:
        return self.valid_with()

    def valid_with(self, *also: str) -> DataFrame:
        """Valid records with further columns of the raw table."""
        return occurrences.valid_occurrences(self.tables.occurrences, self.params.cells_per_degree, also)

    @cached_property
    def records(self) -> DataFrame:
        """The valid records of curated species, those that the cube counts."""
        return occurrences.restrict_to_species(self.valid, self.species, self.species_bound)

    @cached_property
    def species_bound(self) -> int:
        """Most species curation can keep: the sum of the taxon quotas."""
        return quota_bound(self.tables.taxa)

    @cached_property
    def cube(self) -> DataFrame:
        return occurrences.occurrence_cube(self.valid, self.species, self.species_bound).checkpoint(eager=True)

    @cached_property
    def footprint(self) -> DataFrame:
        return occurrences.footprints(self.cube, self.params.cells_per_degree)

    @cached_property
    def annual(self) -> DataFrame:
        return occurrences.annual_counts(self.cube, self.params.start_year)

    @cached_property
    def monthly(self) -> DataFrame:
        return occurrences.monthly_cells(self.cube, self.params.start_year, self.params.cells_per_degree)

    # -- field --------------------------------------------------------------
    @cached_property
    def field(self) -> DataFrame:
        return field.monthly_field(self.tables.sst_grids, self.params).checkpoint(eager=True)

    @cached_property
    def cell_mean(self) -> DataFrame:
        return field.cell_mean_field(self.field)

    # -- field x footprints -------------------------------------------------
    @cached_property
    def published(self) -> DataFrame:
        return catalog.publishable_species(self.species, self.footprint)

    @cached_property
    def located(self) -> DataFrame:
        return sampling.footprint_field_cells(self.footprint, self.field, self.params.cells_per_degree)

    @cached_property
    def monthly_sst(self) -> DataFrame:
        return sampling.weighted_monthly_sst(self.located, self.field, self.published)

    @cached_property
    def niche(self) -> DataFrame:
        return sampling.niche_table(
            self.located, self.cell_mean, self.monthly_sst, self.published, self.params.niche_levels
        )

    @cached_property
    def ids(self) -> DataFrame:
        return catalog.species_ids(self.published)

    @cached_property
    def summary(self) -> DataFrame:
        return catalog.species_summary(self.published, self.footprint, self.annual, self.params)

    @cached_property
    def slots(self) -> DataFrame:
        return catalog.series_slots(self.monthly_sst, self.field)

    @cached_property
    def links(self) -> DataFrame:
        return catalog.monthly_links(self.published, self.monthly)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.catalog_rows(
            self.published, self.ids, self.summary, self.niche, self.annual, self.slots, self.links, self.params
        )

    def group_monthly_sst(self) -> DataFrame:
        groups = self.published.select("aphia_id", "display_group")
        located = self.located.join(groups, "aphia_id")
        keys = self.published.select("display_group").distinct()
        series = sampling.weighted_monthly_sst(located, self.field, keys, by=("display_group",))
        return series.select("display_group", "ym", "sst", "weight")
