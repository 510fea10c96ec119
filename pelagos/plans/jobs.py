"""The atlas jobs: curation, footprints, field, catalog (tiles live in
``pelagos.plans.tiles``).

Each job reads landed tables (or the outputs of an earlier job) and writes
versioned tables and documents under one output folder::

    <out>/species, <out>/snapshot_meta, <out>/density     curation
    <out>/cube, <out>/footprint, <out>/annual, <out>/monthly,
    <out>/species (with cells), <out>/checkpoints/         footprints
    <out>/field (partitioned by ym), <out>/field_axes      field
    <out>/catalog/, <out>/footprints/, <out>/monthly_docs/,
    <out>/density_docs/                                    catalog

Written tables are read back before they are used again, which both reuses
the work and cuts lineage, so a lost executor never replays the scan.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.operators import catalog, curation, documents, field, habitat, occurrences, review, sampling
from pelagos.params import AtlasParams
from pelagos.plans.atlas import quota_bound
from pelagos.sinks.files import publish_files, read_documents
from pelagos.sinks.tables import has_table, new_version, point_to, read_versioned, write_table
from pelagos.sources import read_table
from pelagos.sources.checkpoints import checkpoint_summaries

log = logging.getLogger("pelagos")

SNAPSHOT_SOURCE = "occurrence dump, 0.1 degree cells"

# What the footprint job adds to the species snapshot that curation writes.
ENRICHMENT = ("n_cells", "n_records", "year_counts", "has_cells", "footprint_source", "grid_precision")


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def curate_species_job(spark: SparkSession, tables_dir: str, out_dir: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Checklist pages and density features -> species and density snapshot."""
    pages = read_table(spark, tables_dir, "checklist_pages")
    taxa = read_table(spark, tables_dir, "taxa")
    species = curation.curate_species(curation.checklist_entries(pages), taxa)
    write_table(species, f"{out_dir}/species")
    density = curation.curate_density(read_table(spark, tables_dir, "density_features"))
    write_table(density, f"{out_dir}/density")
    meta = spark.range(1).select(
        F.lit(_now()).alias("generated"), F.lit(params.start_year).alias("start_year")
    )
    write_table(meta, f"{out_dir}/snapshot_meta")
    return read_versioned(spark, f"{out_dir}/species")


def build_footprints_job(spark: SparkSession, tables_dir: str, out_dir: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """One pruned scan of the occurrences into the count cube, and the
    footprint, annual and monthly tables and frame checkpoints derived from
    the stored cube. The species snapshot gains cell and year counts in a new
    version, which replaces those of an earlier run."""
    species = read_versioned(spark, f"{out_dir}/species").drop(*ENRICHMENT)
    occ = read_table(spark, tables_dir, "occurrences")
    valid = occurrences.valid_occurrences(occ, params.cells_per_degree)
    bound = quota_bound(read_table(spark, tables_dir, "taxa"))
    write_table(occurrences.occurrence_cube(valid, species, bound), f"{out_dir}/cube")
    cube = read_versioned(spark, f"{out_dir}/cube")
    write_table(occurrences.footprints(cube, params.cells_per_degree), f"{out_dir}/footprint")
    write_table(occurrences.annual_counts(cube, params.start_year), f"{out_dir}/annual")
    write_table(
        occurrences.monthly_cells(cube, params.start_year, params.cells_per_degree), f"{out_dir}/monthly"
    )
    footprint = read_versioned(spark, f"{out_dir}/footprint")
    annual = read_versioned(spark, f"{out_dir}/annual")
    monthly = read_versioned(spark, f"{out_dir}/monthly")
    write_frame_checkpoints_job(monthly, species, f"{out_dir}/checkpoints", params)
    enriched = (
        species.join(occurrences.enrich_species(species, footprint, annual), "aphia_id")
        .withColumn("footprint_source", F.lit(SNAPSHOT_SOURCE))
        .withColumn("grid_precision", F.lit(params.grid_precision_label))
    )
    write_table(enriched, f"{out_dir}/species")
    totals = read_versioned(spark, f"{out_dir}/species").agg(
        F.count_if(~F.col("has_cells")).alias("without"), F.sum("n_cells").alias("cells")
    ).first()
    log.info("species without cells: %s; footprint cells: %s", totals["without"], totals["cells"])
    return footprint


def write_frame_checkpoints_job(monthly: DataFrame, species: DataFrame, root: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """One checkpoint document per species with monthly cells, as a fresh
    published version (earlier checkpoints drop out of the current set).
    Returns a row for each checkpoint, read from the written documents."""
    docs = documents.checkpoint_documents(monthly, species, params)
    return checkpoint_summaries(species.sparkSession, _publish(docs, F.format_string("%d.json", "aphia_id"), root))


def _publish(docs: DataFrame, name: Column, root: str) -> str:
    return publish_files(docs.select(name.alias("name"), F.col("document").alias("content")), root)


def build_field_job(spark: SparkSession, tables_dir: str, out_dir: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Daily grid tiles -> monthly field partitioned by month, and its axes."""
    grids = read_table(spark, tables_dir, "sst_grids")
    version = new_version(f"{out_dir}/field")
    monthly = field.monthly_field(grids, params)
    monthly.write.partitionBy("ym").parquet(version)
    written = spark.read.schema(monthly.schema).parquet(version)
    first = written.agg(F.min("ym").alias("ym")).first()["ym"]
    if first is None:  # the field of an earlier run stays current
        raise RuntimeError("no month of the timeline has SST data")
    point_to(f"{out_dir}/field", version)
    stored = read_versioned(spark, f"{out_dir}/field").select("ym", "lat", "lon", "sst")
    write_table(field.field_axes(stored), f"{out_dir}/field_axes")
    ocean = stored.where((F.col("ym") == first) & F.col("sst").isNotNull()).count()
    log.info("field months from %s; ocean cells in the first month: %d", first, ocean)
    return stored


def enrich_records_job(records: DataFrame, monthly_field: DataFrame, out_dir: str) -> DataFrame:
    """Records with the temperature of their place and month, as a stored table."""
    write_table(habitat.record_temperatures(records, monthly_field), f"{out_dir}/record_temperatures")
    return read_versioned(records.sparkSession, f"{out_dir}/record_temperatures")


def review_records_job(records: DataFrame, located: DataFrame, cell_mean: DataFrame, out_dir: str) -> DataFrame:
    """Doubtful records with their reasons, as a stored review table."""
    write_table(review.doubtful_records(records, located, cell_mean), f"{out_dir}/doubtful_records")
    return read_versioned(records.sparkSession, f"{out_dir}/doubtful_records")


class CatalogInputs:
    """The stored snapshot, footprint tables and field a catalog run reads.
    Tables that several results share are stored on first use."""

    def __init__(self, spark: SparkSession, out_dir: str, params: AtlasParams):
        for name in ("species", "footprint", "annual", "monthly", "field", "density"):
            if not has_table(f"{out_dir}/{name}"):
                raise FileNotFoundError(f"catalog input {name!r} is missing under {out_dir}")
        self.spark, self.out_dir, self.params = spark, out_dir, params
        self.species = read_versioned(spark, f"{out_dir}/species").drop(*ENRICHMENT)
        self.footprint = read_versioned(spark, f"{out_dir}/footprint")
        self.annual = read_versioned(spark, f"{out_dir}/annual")
        self.monthly = read_versioned(spark, f"{out_dir}/monthly")
        self.field = read_versioned(spark, f"{out_dir}/field").select("ym", "lat", "lon", "sst")
        self.density = read_versioned(spark, f"{out_dir}/density")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{self.out_dir}/{name}")
        return read_versioned(self.spark, f"{self.out_dir}/{name}")

    @cached_property
    def cell_mean(self) -> DataFrame:
        return self._stored(field.cell_mean_field(self.field), "cell_mean")

    @cached_property
    def published(self) -> DataFrame:
        return self._stored(catalog.publishable_species(self.species, self.footprint), "published")

    @cached_property
    def ids(self) -> DataFrame:
        return catalog.species_ids(self.published)

    @cached_property
    def located(self) -> DataFrame:
        return self._stored(sampling.footprint_field_cells(self.footprint, self.field, self.params.cells_per_degree), "located")

    @cached_property
    def monthly_sst(self) -> DataFrame:
        return self._stored(sampling.weighted_monthly_sst(self.located, self.field, self.published), "monthly_sst")

    def catalog_rows(self) -> DataFrame:
        p = self.params
        niche = sampling.niche_table(self.located, self.cell_mean, self.monthly_sst, self.published, p.niche_levels)
        summary = catalog.species_summary(self.published, self.footprint, self.annual, p)
        slots = catalog.series_slots(self.monthly_sst, self.field)
        links = catalog.monthly_links(self.published, self.monthly)
        return catalog.catalog_rows(self.published, self.ids, summary, niche, self.annual, slots, links, p)


def publish_footprints(inputs: CatalogInputs, root: str) -> DataFrame:
    """Write ``<id>.json`` with all footprint cells of each published species;
    returns the written documents."""
    cells = inputs.footprint.join(inputs.published, "aphia_id", "left_semi")
    target = _publish(documents.footprint_documents(cells, inputs.ids), F.format_string("%d.json", "id"), root)
    written = read_documents(inputs.spark, target).select(
        F.get_json_object("document", "$.id").cast("int").alias("id"),
        F.json_array_length(F.get_json_object("document", "$.cells")).cast("long").alias("n_cells"),
        "document",
    )
    return written.join(inputs.ids, "id").select("id", "aphia_id", "n_cells", "document")


def publish_monthly(inputs: CatalogInputs, root: str) -> DataFrame:
    """Write ``<id>.json`` with the monthly frames of each published species
    that has any, and ``index.json`` with their ids; returns the species'
    written documents."""
    docs = documents.monthly_documents(inputs.monthly, inputs.published, inputs.ids)
    index = documents.monthly_index_document(inputs.ids.join(inputs.monthly, "aphia_id", "left_semi"))
    named = docs.select(F.format_string("%d.json", "id").alias("name"), "document")
    target = _publish(named.unionByName(index.select(F.lit("index.json").alias("name"), "document")), F.col("name"), root)
    length = lambda path: F.json_array_length(F.get_json_object("document", path))
    return read_documents(inputs.spark, target).where("name != 'index.json'").select(
        F.get_json_object("document", "$.id").cast("int").alias("id"),
        F.get_json_object("document", "$.aphia_id").cast("long").alias("aphia_id"),
        length("$.months").alias("n_months"),
        length("$.cells").alias("n_cells"),
        "document",
    )


def publish_density(density: DataFrame, cell_mean: DataFrame, monthly_field: DataFrame, root: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Write the density backdrop's ``cells.json`` and ``density.json``;
    returns the density rows that they hold."""
    cells = documents.density_cells(density, cell_mean, monthly_field)
    target = _publish(documents.density_documents(cells, params), F.col("name"), root)
    return documents.density_rows(read_documents(density.sparkSession, target))


def build_catalog_job(spark: SparkSession, out_dir: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Species x field -> catalog table and documents; per-species documents
    are published as a fresh version, so none from an earlier run is live."""
    inputs = CatalogInputs(spark, out_dir, params)
    write_table(inputs.catalog_rows(), f"{out_dir}/catalog_rows")
    rows = read_versioned(spark, f"{out_dir}/catalog_rows")
    months = inputs.field.agg(F.sort_array(F.collect_set("ym")).alias("months"))
    universe = occurrences.cell_universe(inputs.footprint)
    doc = documents.catalog_document(rows, months, universe, params, SNAPSHOT_SOURCE, _now())
    _publish(doc, F.lit("species.json"), f"{out_dir}/catalog")
    publish_footprints(inputs, f"{out_dir}/footprints")
    publish_monthly(inputs, f"{out_dir}/monthly_docs")
    publish_density(inputs.density, inputs.cell_mean, inputs.field, f"{out_dir}/density_docs", params)
    return rows


def run_atlas(spark: SparkSession, tables_dir: str, out_dir: str, params: AtlasParams = AtlasParams()) -> list[tuple[str, str, str]]:
    """Run curation, footprints, field and catalog in order. Footprints run
    only after a successful curation; field and catalog run regardless (the
    catalog then reads whatever snapshot is current and fails if it has
    none). Returns (step, status, detail) for each step."""
    steps: list[tuple[str, str, str]] = []

    def step(name: str, fn, enabled: bool = True) -> bool:
        if not enabled:
            steps.append((name, "skipped", "an earlier step failed"))
            return False
        try:
            fn()
        except Exception as exc:  # each step's failure is recorded, not raised
            log.exception("step %s failed", name)
            steps.append((name, "failed", f"{type(exc).__name__}: {exc}"))
            return False
        steps.append((name, "ok", ""))
        return True

    curated = step("curate_species", lambda: curate_species_job(spark, tables_dir, out_dir, params))
    step("build_footprints", lambda: build_footprints_job(spark, tables_dir, out_dir, params), enabled=curated)
    step("build_field", lambda: build_field_job(spark, tables_dir, out_dir, params))
    step("build_catalog", lambda: build_catalog_job(spark, out_dir, params))
    return steps


def exit_status(steps: list[tuple[str, str, str]]) -> int:
    """1 if the catalog step did not succeed, else 0."""
    return 0 if any(s == "build_catalog" and st == "ok" for s, st, _ in steps) else 1
