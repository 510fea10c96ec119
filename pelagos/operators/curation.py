"""Species curation: from landed checklist pages to the curated species list.

The checklist and the taxon configuration are dimension-sized (a few thousand
entries, 26 taxa), so the windows here partition by taxon or species id and
the configuration is broadcast; nothing here touches the occurrence facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.functions import bbox_centre


def checklist_entries(pages: DataFrame) -> DataFrame:
    """One row per landed checklist entry with its position in the taxon's
    response order (``pos = skip + index``). A page landed twice for the same
    taxon and offset counts once (the earliest landing is kept)."""
    first_landing = Window.partitionBy("taxon", "skip").orderBy("fetched_at", "page_id")
    once = (
        pages.withColumn("_landing", F.row_number().over(first_landing))
        .where(F.col("_landing") == 1)
        .select("taxon", "skip", F.posexplode("results").alias("idx", "e"))
    )
    return once.select(
        "taxon",
        (F.col("skip").cast("long") + F.col("idx")).alias("pos"),
        F.col("e.taxonID").alias("taxon_id"),
        F.col("e.scientificName").alias("scientific_name"),
        F.col("e.taxonRank").alias("taxon_rank"),
        F.col("e.taxonomicStatus").alias("taxonomic_status"),
        F.col("e.is_marine").alias("is_marine"),
        F.col("e.is_brackish").alias("is_brackish"),
        F.col("e.records").alias("records"),
        F.col("e.phylum").alias("phylum"),
        F.col("e.class").alias("class"),
        F.col("e.order").alias("order"),
        F.col("e.family").alias("family"),
    )


def classify_entries(entries: DataFrame, taxa: DataFrame) -> DataFrame:
    """Every checklist entry with the curation decision taken on it.

    ``outcome`` is the first of: 'unconfigured' (taxon not in the
    configuration), 'not_species', 'not_accepted', 'not_marine',
    'over_quota' (accepted but ranked beyond the taxon's top_n), 'null_id',
    'taken' (id already kept by an earlier taxon or rank), 'kept'.
    ``rank`` is the 1-based rank among the taxon's accepted entries by
    records descending (null as 0), ties in response order.
    """
    # The taxon configuration is a short hand-kept list.
    cfg = F.broadcast(taxa.select("taxon", "display_group", "priority", "top_n"))
    e = entries.join(cfg, "taxon", "left")
    configured = F.col("priority").isNotNull()
    is_species = F.col("taxon_rank").eqNullSafe("Species")
    is_accepted = F.col("taxonomic_status").eqNullSafe("accepted")
    is_marine = F.coalesce("is_marine", F.lit(False)) | F.coalesce("is_brackish", F.lit(False))
    e = e.withColumn("_accepted", configured & is_species & is_accepted & is_marine)
    by_records = Window.partitionBy("taxon", "_accepted").orderBy(
        F.coalesce("records", F.lit(0)).desc(), "pos"
    )
    e = e.withColumn("rank", F.when(F.col("_accepted"), F.row_number().over(by_records)))
    e = e.withColumn(
        "_contender",
        F.col("_accepted") & (F.col("rank") <= F.col("top_n")) & F.col("taxon_id").isNotNull(),
    )
    first_taker = Window.partitionBy("taxon_id", "_contender").orderBy("priority", "rank")
    e = e.withColumn("_taker", F.when(F.col("_contender"), F.row_number().over(first_taker)))
    outcome = (
        F.when(~configured, "unconfigured")
        .when(~is_species, "not_species")
        .when(~is_accepted, "not_accepted")
        .when(~is_marine, "not_marine")
        .when(F.col("rank") > F.col("top_n"), "over_quota")
        .when(F.col("taxon_id").isNull(), "null_id")
        .when(F.col("_taker") > 1, "taken")
        .otherwise("kept")
    )
    return e.withColumn("outcome", outcome).drop("_accepted", "_contender", "_taker")


def accepted_species(entries: DataFrame, taxa: DataFrame) -> DataFrame:
    """Entries of configured taxa that are accepted marine or brackish species."""
    c = classify_entries(entries, taxa)
    return c.where(F.col("rank").isNotNull()).select(
        "taxon", "pos", "taxon_id", "records", "display_group", "priority", "top_n"
    )


def top_species_per_taxon(entries: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per configured taxon the top_n accepted species by records; null ids
    and ids repeated in other taxa are still listed here."""
    c = classify_entries(entries, taxa)
    return c.where(F.col("rank") <= F.col("top_n")).select(
        "taxon", "rank", "pos", "taxon_id", "records"
    )


def curate_species(entries: DataFrame, taxa: DataFrame) -> DataFrame:
    """The curated species list: one row per kept species id, with the group
    and priority of the taxon that kept it and its rank there (``taxon_rn``).
    ``order_rn`` is the catalog order: records descending, then taxon
    priority, then rank within the taxon."""
    kept = classify_entries(entries, taxa).where(F.col("outcome") == "kept")
    catalog_order = Window.orderBy(
        F.col("records_total").desc(), F.col("priority"), F.col("taxon_rn")
    )
    return (
        kept.select(
            F.col("taxon_id").alias("aphia_id"),
            "scientific_name",
            "display_group",
            "priority",
            F.col("rank").alias("taxon_rn"),
            F.coalesce("records", F.lit(0)).alias("records_total"),
            "phylum",
            "class",
            "order",
            "family",
        )
        # The curated list is bounded by the sum of the taxon quotas, so this
        # single-partition window runs over a dimension, never over facts.
        .withColumn("order_rn", F.row_number().over(catalog_order))
    )


def curation_audit(entries: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per landed taxon, how its entries fared in curation."""
    c = classify_entries(entries, taxa)

    def n(outcome: str) -> F.Column:
        return F.count_if(F.col("outcome") == outcome).cast("long")

    return c.groupBy("taxon").agg(
        F.max(F.col("outcome") != "unconfigured").alias("configured"),
        F.count(F.lit(1)).alias("n_entries"),
        n("not_species").alias("n_not_species"),
        n("not_accepted").alias("n_not_accepted"),
        n("not_marine").alias("n_not_marine"),
        n("over_quota").alias("n_over_quota"),
        n("null_id").alias("n_null_id"),
        n("taken").alias("n_taken"),
        n("kept").alias("n_kept"),
    )


def curate_density(features: DataFrame) -> DataFrame:
    """Density cells from the landed feature collection: the bounding-box
    centre of each feature's outer ring at 4 decimals and its record count,
    dropping features whose count is missing or zero."""
    lng, lat = bbox_centre(F.col("geometry.coordinates")[0])
    return features.where(
        F.col("properties.n").isNotNull() & (F.col("properties.n") != 0)
    ).select("pos", lng.alias("lng"), lat.alias("lat"), F.col("properties.n").alias("n"))


# -- Reference SQL (DuckDB) ---------------------------------------------------
# The same results stated directly in SQL over the landed tables; the tests
# compare the DataFrame operators above with these.

CURATION_CTES = """
pages AS (
  SELECT * FROM checklist_pages
  QUALIFY row_number() OVER (PARTITION BY taxon, skip ORDER BY fetched_at, page_id) = 1
),
unnested AS (
  SELECT taxon, skip, unnest(results) AS e, unnest(generate_series(0, len(results) - 1)) AS idx FROM pages
),
entries AS (
  SELECT taxon, CAST(skip AS BIGINT) + idx AS pos, e.taxonID AS taxon_id, e.scientificName AS scientific_name,
    e.taxonRank AS taxon_rank, e.taxonomicStatus AS taxonomic_status, e.is_marine AS is_marine,
    e.is_brackish AS is_brackish, e.records AS records, e.phylum AS phylum, e."class" AS "class",
    e."order" AS "order", e.family AS family
  FROM unnested
),
accepted AS (
  SELECT e.*, t.display_group, t.priority, t.top_n FROM entries e JOIN taxa t USING (taxon)
  WHERE e.taxon_rank = 'Species' AND e.taxonomic_status = 'accepted'
    AND (coalesce(e.is_marine, false) OR coalesce(e.is_brackish, false))
),
top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY taxon ORDER BY coalesce(records, 0) DESC, pos) AS INTEGER) AS rank
  FROM accepted QUALIFY rank <= top_n
),
kept AS (
  SELECT * FROM top WHERE taxon_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY priority, rank) = 1
),
curated AS (
  SELECT taxon_id AS aphia_id, scientific_name, display_group, priority, rank AS taxon_rn,
    coalesce(records, 0) AS records_total, phylum, "class", "order", family,
    CAST(row_number() OVER (ORDER BY coalesce(records, 0) DESC, priority, rank) AS INTEGER) AS order_rn
  FROM kept
)
"""

CHECKLIST_ENTRIES_SQL = f"WITH {CURATION_CTES} SELECT * FROM entries"

ACCEPTED_SPECIES_SQL = f"""WITH {CURATION_CTES}
SELECT taxon, pos, taxon_id, records, display_group, priority, top_n FROM accepted"""

TOP_SPECIES_PER_TAXON_SQL = f"""WITH {CURATION_CTES}
SELECT taxon, rank, pos, taxon_id, records FROM top"""

CURATED_SPECIES_SQL = f"WITH {CURATION_CTES} SELECT * FROM curated"

CURATION_AUDIT_SQL = f"""WITH {CURATION_CTES},
landed AS (SELECT taxon, count(*) AS n_entries FROM entries GROUP BY taxon),
cfg AS (
  SELECT e.taxon,
    count(*) FILTER (WHERE e.taxon_rank IS DISTINCT FROM 'Species') AS n_not_species,
    count(*) FILTER (WHERE e.taxon_rank = 'Species' AND e.taxonomic_status IS DISTINCT FROM 'accepted') AS n_not_accepted,
    count(*) FILTER (WHERE e.taxon_rank = 'Species' AND e.taxonomic_status = 'accepted'
      AND NOT (coalesce(e.is_marine, false) OR coalesce(e.is_brackish, false))) AS n_not_marine
  FROM entries e JOIN taxa t USING (taxon) GROUP BY e.taxon
),
quota AS (
  SELECT taxon, count(*) AS n_accepted FROM accepted GROUP BY taxon
),
tops AS (
  SELECT t.taxon, count(*) AS n_top, count(*) FILTER (WHERE t.taxon_id IS NULL) AS n_null_id,
    count(*) FILTER (WHERE k.taxon IS NOT NULL) AS n_kept
  FROM top t LEFT JOIN kept k ON k.taxon = t.taxon AND k.pos = t.pos GROUP BY t.taxon
)
SELECT l.taxon, t.taxon IS NOT NULL AS configured, l.n_entries,
  coalesce(c.n_not_species, 0) AS n_not_species, coalesce(c.n_not_accepted, 0) AS n_not_accepted,
  coalesce(c.n_not_marine, 0) AS n_not_marine,
  coalesce(q.n_accepted, 0) - coalesce(p.n_top, 0) AS n_over_quota,
  coalesce(p.n_null_id, 0) AS n_null_id,
  coalesce(p.n_top, 0) - coalesce(p.n_null_id, 0) - coalesce(p.n_kept, 0) AS n_taken,
  coalesce(p.n_kept, 0) AS n_kept
FROM landed l LEFT JOIN taxa t USING (taxon) LEFT JOIN cfg c USING (taxon)
  LEFT JOIN quota q USING (taxon) LEFT JOIN tops p USING (taxon)"""

CURATE_DENSITY_SQL = """
SELECT pos,
  round((list_min(list_transform(geometry.coordinates[1], lambda p: p[1]))
       + list_max(list_transform(geometry.coordinates[1], lambda p: p[1]))) / 2, 4) AS lng,
  round((list_min(list_transform(geometry.coordinates[1], lambda p: p[2]))
       + list_max(list_transform(geometry.coordinates[1], lambda p: p[2]))) / 2, 4) AS lat,
  properties.n AS n
FROM density_features WHERE properties.n IS NOT NULL AND properties.n <> 0"""
