"""Published documents, built as JSON text inside the JVM.

Each builder returns rows of (key columns, document text). The text is made
with ``to_json`` over structs and variant-typed arrays, so mixed arrays such
as ``[lng, lat, n]`` keep ``n`` an integer and null fields are written as
null. Writing the text to named files is the job of ``pelagos.sinks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions import safe_round
from pelagos.operators.sampling import nearest_on_axis
from pelagos.params import AtlasParams

KEEP_NULLS = {"ignoreNullFields": "false"}


def _variants(*cols: Column) -> Column:
    return F.array(*[c.cast("variant") for c in cols])


def footprint_documents(footprint: DataFrame, ids: DataFrame) -> DataFrame:
    """One document per published species, ``{"id", "cells": [[lng, lat,
    n], ...]}`` with every cell, by count descending (draw order)."""
    per = footprint.groupBy("aphia_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), "gx", "gy", "lng", "lat", "n"))).alias("c"),
        F.count(F.lit(1)).alias("n_cells"),
    )
    cells = F.transform("c", lambda s: _variants(s["lng"], s["lat"], s["n"]))
    doc = F.to_json(F.struct(F.col("id"), cells.alias("cells")), KEEP_NULLS)
    return per.join(ids, "aphia_id").select("id", "aphia_id", "n_cells", doc.alias("document"))


def monthly_cell_ids(monthly: DataFrame) -> DataFrame:
    """Per-species dictionary of monthly cells, numbered from 0 in first-visit
    order: frames by their smallest (gx, gy), then month; cells within a frame
    by count descending, then gx, gy."""
    frame_min = monthly.groupBy("aphia_id", "ym").agg(F.min(F.struct("gx", "gy")).alias("fmin"))
    visits = monthly.join(frame_min, ["aphia_id", "ym"]).withColumn(
        "visit",
        F.struct(
            F.col("fmin.gx").alias("fgx"),
            F.col("fmin.gy").alias("fgy"),
            "ym",
            (-F.col("n")).alias("neg_n"),
            "gx",
            "gy",
        ),
    )
    first = visits.groupBy("aphia_id", "gx", "gy", "lng", "lat").agg(F.min("visit").alias("first_visit"))
    order = Window.partitionBy("aphia_id").orderBy("first_visit")
    return first.select(
        "aphia_id", "gx", "gy", "lng", "lat", (F.row_number().over(order) - 1).cast("int").alias("cell_id")
    )


def monthly_documents(monthly: DataFrame, published: DataFrame, ids: DataFrame) -> DataFrame:
    """One dictionary-encoded animation document per published species with
    monthly cells: months, the local cell dictionary and per-month
    ``[cell_id, n]`` pairs by count descending."""
    mine = monthly.join(published.select("aphia_id"), "aphia_id", "left_semi")
    dictionary = monthly_cell_ids(mine)
    cells = dictionary.groupBy("aphia_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("cell_id", "lng", "lat"))),
            lambda s: _variants(s["lng"], s["lat"]),
        ).alias("cells"),
        F.count(F.lit(1)).cast("int").alias("n_cells"),
    )
    pairs = (
        mine.join(dictionary.select("aphia_id", "gx", "gy", "cell_id"), ["aphia_id", "gx", "gy"])
        .groupBy("aphia_id", "ym")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), "gx", "gy", "cell_id", "n"))).alias("p"))
    )
    frames = pairs.groupBy("aphia_id").agg(
        F.map_from_entries(
            F.transform(
                F.sort_array(F.collect_list(F.struct("ym", "p"))),
                lambda e: F.struct(
                    e["ym"].alias("ym"),
                    F.transform(e["p"], lambda s: _variants(s["cell_id"], s["n"])).alias("pairs"),
                ),
            )
        ).alias("frames"),
        F.sort_array(F.collect_list("ym")).alias("months"),
    )
    body = (
        frames.join(cells, "aphia_id")
        .join(ids, "aphia_id")
        .join(published.select("aphia_id", "scientific_name"), "aphia_id")
    )
    doc = F.to_json(F.struct("id", "aphia_id", "scientific_name", "months", "cells", "frames"), KEEP_NULLS)
    return body.select(
        "id", "aphia_id", F.size("months").cast("int").alias("n_months"), "n_cells", doc.alias("document")
    )


def monthly_index_document(monthly_docs: DataFrame) -> DataFrame:
    """``{"ids": [...]}`` listing the species ids written, ascending."""
    return monthly_docs.agg(
        F.to_json(F.struct(F.sort_array(F.collect_list("id")).alias("ids"))).alias("document")
    )


def checkpoint_documents(monthly: DataFrame, species: DataFrame, params: AtlasParams) -> DataFrame:
    """One frame checkpoint per species with monthly cells, marked complete."""
    per_month = monthly.groupBy("aphia_id", "ym").agg(
        F.sort_array(F.collect_list(F.struct("lng", "lat", "n"))).alias("c"),
        F.count(F.lit(1)).alias("k"),
    )
    per_species = per_month.groupBy("aphia_id").agg(
        F.map_from_entries(
            F.transform(
                F.sort_array(F.collect_list(F.struct("ym", "c"))),
                lambda e: F.struct(
                    e["ym"].alias("ym"),
                    F.transform(e["c"], lambda s: _variants(s["lng"], s["lat"], s["n"])).alias("v"),
                ),
            )
        ).alias("frames"),
        F.count(F.lit(1)).cast("int").alias("n_frames"),
        F.sum("k").alias("n_entries"),
    )
    rows = per_species.join(species.select("aphia_id", "scientific_name", "display_group"), "aphia_id").select(
        F.col("aphia_id").alias("taxon_id"),
        "aphia_id",
        "scientific_name",
        "display_group",
        F.lit(params.start_year).alias("start_year"),
        F.lit(params.grid_precision_label).alias("grid_precision"),
        F.lit(True).alias("complete"),
        "n_frames",
        "n_entries",
        "frames",
    )
    doc = F.to_json(
        F.struct(
            "taxon_id",
            "aphia_id",
            "scientific_name",
            F.col("display_group").alias("group"),
            "start_year",
            "grid_precision",
            "complete",
            "frames",
        ),
        KEEP_NULLS,
    )
    return rows.withColumn("document", doc).drop("frames")


def density_cells(density: DataFrame, cell_mean: DataFrame, field: DataFrame) -> DataFrame:
    """Density rows in visit order (by pos) with a dictionary id per distinct
    centre (first visit order) and the all-time temperature at the nearest
    field cell, rounded to one decimal; null over land."""
    visited = density.select("pos", "lng", "lat", "n").withColumn(
        "rn", F.row_number().over(Window.orderBy("pos")).cast("int")
    )
    first = visited.groupBy("lng", "lat").agg(F.min("rn").alias("first_rn"))
    dictionary = first.select(
        "lng", "lat", (F.row_number().over(Window.orderBy("first_rn")) - 1).cast("int").alias("cell_id")
    )
    lat_map = nearest_on_axis(visited, field.select(F.col("lat").alias("coord")), "lat", "field_lat")
    lon_map = nearest_on_axis(visited, field.select(F.col("lon").alias("coord")), "lng", "field_lon")
    cm = cell_mean.select(
        F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), F.col("sst").alias("cm")
    )
    return (
        visited.join(dictionary, ["lng", "lat"])
        .join(lat_map, "lat", "left")
        .join(lon_map, "lng", "left")
        .join(cm, ["field_lat", "field_lon"], "left")
        .select("rn", "cell_id", "lng", "lat", "n", safe_round("cm", 1).alias("sst_mean"))
    )


def density_documents(cells: DataFrame, params: AtlasParams) -> DataFrame:
    """The cell dictionary and density documents as (name, document) rows."""
    dictionary = cells.groupBy("cell_id").agg(F.first("lng").alias("lng"), F.first("lat").alias("lat"))
    cells_doc = dictionary.agg(
        F.to_json(
            F.struct(
                F.lit(params.density_grid_precision).alias("grid_precision"),
                F.transform(
                    F.sort_array(F.collect_list(F.struct("cell_id", "lng", "lat"))),
                    lambda s: _variants(s["lng"], s["lat"]),
                ).alias("cells"),
            ),
            KEEP_NULLS,
        ).alias("document")
    ).select(F.lit("cells.json").alias("name"), "document")
    density_doc = cells.agg(
        F.to_json(
            F.struct(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("rn", "cell_id", "n", "sst_mean"))),
                    lambda s: _variants(s["cell_id"], s["n"], s["sst_mean"]),
                ).alias("cells")
            ),
            KEEP_NULLS,
        ).alias("document")
    ).select(F.lit("density.json").alias("name"), "document")
    return cells_doc.unionByName(density_doc)


def density_rows(written: DataFrame) -> DataFrame:
    """The rows of ``density_cells``, read from the two documents' text."""
    entries = F.posexplode(F.from_json("document", "cells array<array<double>>")["cells"])
    rows = written.where("name = 'density.json'").select(entries.alias("i", "e"))
    dictionary = written.where("name = 'cells.json'").select(entries.alias("cell_id", "centre"))
    return rows.select(
        (F.col("i") + 1).alias("rn"),
        F.col("e")[0].cast("int").alias("cell_id"),
        F.col("e")[1].cast("long").alias("n"),
        F.col("e")[2].alias("sst_mean"),
    ).join(dictionary, "cell_id").select(
        "rn", "cell_id", F.col("centre")[0].alias("lng"), F.col("centre")[1].alias("lat"), "n", "sst_mean"
    )


def catalog_document(
    catalog: DataFrame, months: DataFrame, cell_universe: DataFrame, params: AtlasParams, sources: str, generated: str
) -> DataFrame:
    """The catalog document: shared axes, cell universe, groups, sources and
    the species rows in id order. ``has_monthly`` is omitted unless true."""
    body = F.to_json(
        F.struct(
            "id",
            "aphia_id",
            "scientific_name",
            "common_name",
            F.col("display_group").alias("group"),
            "taxonomy",
            "sighting_count",
            "cell_count",
            "first_year",
            "last_year",
            "sst",
            "year_counts",
            "series_sst",
        ),
        KEEP_NULLS,
    )
    text = F.when(
        F.col("has_monthly"), F.concat(F.expr("substring(_body, 1, length(_body) - 1)"), F.lit(',"has_monthly":true}'))
    ).otherwise(F.col("_body"))
    species = catalog.withColumn("_body", body).select("id", text.alias("j")).agg(
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("id", "j"))), lambda s: s["j"]), ","),
            F.lit("]"),
        ).alias("species_json"),
        F.count(F.lit(1)).alias("n_species"),
    )
    years = list(range(params.start_year, params.as_of.year + 1))
    head = F.to_json(
        F.struct(
            F.lit(generated).alias("generated"),
            F.coalesce(months.select("months").scalar(), F.array().cast("array<string>")).alias("months"),
            F.array(*[F.lit(y) for y in years]).cast("array<int>").alias("years"),
            cell_universe.select("n_cells").scalar().alias("cell_universe"),
            F.array(*[F.lit(g) for g in params.groups]).alias("groups"),
            F.struct(F.lit(sources).alias("sightings"), F.lit("monthly SST field").alias("sst")).alias("sources"),
        ),
        KEEP_NULLS,
    )
    # The axes and the universe are one-row aggregates, read as scalar
    # subqueries rather than joined.
    doc = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"species":'), F.col("species_json"), F.lit("}"))
    return species.withColumn("_head", head).select("n_species", doc.alias("document"))
