"""The species catalog: which species are published, their ids, summaries,
monthly series slots and the nested catalog rows.

Everything here is keyed by species (a dimension bounded by the taxon
quotas) or by species and field month; the facts have already been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions import safe_round
from pelagos.params import AtlasParams


def publishable_species(species: DataFrame, footprint: DataFrame) -> DataFrame:
    """Curated species with at least one footprint cell."""
    has_cells = footprint.select("aphia_id").distinct()
    return species.join(has_cells, "aphia_id", "left_semi")


def species_ids(published: DataFrame) -> DataFrame:
    """Dense 0-based catalog ids by records descending, ties in catalog
    order. Ids may change between runs; join on aphia_id, never on id."""
    order = Window.orderBy(F.col("records_total").desc(), F.col("order_rn"))
    return published.select("aphia_id", (F.row_number().over(order) - 1).cast("int").alias("id"))


def species_summary(published: DataFrame, footprint: DataFrame, annual: DataFrame, params: AtlasParams) -> DataFrame:
    """Sighting count (the checklist total), footprint cell count (land cells
    included), and first and last year with records on the year axis."""
    cells = footprint.groupBy("aphia_id").agg(F.count(F.lit(1)).alias("cell_count"))
    years = (
        annual.where(F.col("year").between(params.start_year, params.as_of.year) & (F.col("n") > 0))
        .groupBy("aphia_id")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    return (
        published.select("aphia_id", F.col("records_total").alias("sighting_count"))
        .join(cells, "aphia_id", "left")
        .join(years, "aphia_id", "left")
        .select(
            "aphia_id",
            "sighting_count",
            F.coalesce("cell_count", F.lit(0).cast("long")).alias("cell_count"),
            "first_year",
            "last_year",
        )
    )


def month_index(field: DataFrame) -> DataFrame:
    """Field months with their 0-based position on the month axis."""
    return field.select("ym").distinct().select(
        (F.row_number().over(Window.orderBy("ym")) - 1).cast("int").alias("t"), "ym"
    )


def series_slots(monthly_sst: DataFrame, field: DataFrame) -> DataFrame:
    """One slot per species and field month in month order, rounded to one
    decimal, null where there is no temperature."""
    # One row per field month (bounded by the timeline).
    return monthly_sst.join(F.broadcast(month_index(field)), "ym").select(
        "aphia_id", "t", "ym", safe_round("sst", 1).alias("sst")
    )


def monthly_links(published: DataFrame, monthly: DataFrame) -> DataFrame:
    """Whether each published species has monthly frames, and how many months."""
    months = monthly.groupBy("aphia_id").agg(F.count_distinct("ym").cast("int").alias("n_months"))
    return published.select("aphia_id").join(months, "aphia_id", "left").select(
        "aphia_id",
        (F.coalesce("n_months", F.lit(0)) > 0).alias("has_monthly"),
        F.coalesce("n_months", F.lit(0)).alias("n_months"),
    )


def catalog_rows(
    published: DataFrame,
    ids: DataFrame,
    summary: DataFrame,
    niche: DataFrame,
    annual: DataFrame,
    slots: DataFrame,
    links: DataFrame,
    params: AtlasParams,
) -> DataFrame:
    """One nested catalog row per published species."""
    years = (
        annual.where(F.col("year").between(params.start_year, params.as_of.year) & (F.col("n") > 0))
        .groupBy("aphia_id")
        .agg(
            F.map_from_entries(
                F.sort_array(
                    F.collect_list(F.struct(F.format_string("%04d", "year").alias("k"), F.col("n").alias("v")))
                )
            ).alias("year_counts")
        )
    )
    series = slots.groupBy("aphia_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("t", "sst"))), lambda s: s["sst"]).alias("series_sst")
    )
    empty_years = F.create_map().cast("map<string,bigint>")
    return (
        published.join(ids, "aphia_id")
        .join(summary.drop("sighting_count"), "aphia_id", "left")
        .join(niche, "aphia_id", "left")
        .join(years, "aphia_id", "left")
        .join(series, "aphia_id", "left")
        .join(links, "aphia_id", "left")
        .select(
            "id",
            "aphia_id",
            "scientific_name",
            F.lit(None).cast("string").alias("common_name"),
            "display_group",
            F.struct("phylum", "class", "order", "family").alias("taxonomy"),
            F.col("records_total").alias("sighting_count"),
            "cell_count",
            "first_year",
            "last_year",
            F.struct(
                safe_round("mean", 1).alias("mean"),
                safe_round("p10", 1).alias("p10"),
                safe_round("p90", 1).alias("p90"),
                safe_round("amp", 1).alias("amp"),
            ).alias("sst"),
            F.coalesce("year_counts", empty_years).alias("year_counts"),
            F.coalesce("series_sst", F.array().cast("array<double>")).alias("series_sst"),
            F.when(F.col("has_monthly"), F.lit(True)).alias("has_monthly"),
        )
    )


def coverage_totals(
    taxa: DataFrame,
    species: DataFrame,
    footprint: DataFrame,
    monthly: DataFrame,
    field: DataFrame,
) -> DataFrame:
    """Run totals as (metric, scope, value) rows."""
    kept = (
        taxa.select("taxon", "display_group", "priority")
        .join(species.select("priority").groupBy("priority").count(), "priority", "left")
        .select(
            F.lit("species_kept").alias("metric"),
            F.col("taxon").alias("scope"),
            F.coalesce("count", F.lit(0)).cast("long").alias("value"),
        )
    )
    with_cells = footprint.select("aphia_id").distinct()
    with_frames = monthly.select("aphia_id").distinct()
    n_cells = species.join(with_cells, "aphia_id", "left_semi").agg(F.count(F.lit(1)).alias("v"))
    n_without = species.join(with_cells, "aphia_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    n_frames = species.join(with_frames, "aphia_id", "left_semi").agg(F.count(F.lit(1)).alias("v"))
    n_rows = footprint.agg(F.count(F.lit(1)).alias("v"))
    first_month = field.agg(F.min("ym").alias("ym"))
    ocean = field.join(first_month, "ym").agg(F.count("sst").alias("v"))

    def metric(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("metric"), F.lit("all").alias("scope"), F.col("v").cast("long").alias("value"))

    out = kept
    for df, name in (
        (n_cells, "species_with_cells"),
        (n_without, "species_without_cells"),
        (n_frames, "species_with_frames"),
        (n_rows, "footprint_rows"),
        (ocean, "ocean_cells_first_month"),
    ):
        out = out.unionByName(metric(df, name))
    return out
