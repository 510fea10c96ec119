"""What the atlas owes to whom, and what changes from one release to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelagos.operators.catalog import publishable_species, species_ids
from pelagos.operators.occurrences import OCCURRENCE_CTES, restrict_to_species
from pelagos.operators.sampling import SAMPLING_CTES, footprint_field_cells


def dataset_credits(records: DataFrame, species: DataFrame, bound_rows: int | None = None) -> DataFrame:
    """Per species and dataset: records, footprint cells, the cells that hold
    no other dataset's records of the species, the share of the species'
    records, and the dataset's rank by records (ties by its id).

    ``records`` are valid occurrences with their ``dataset_id``, compared as
    exact text. They are counted by cell and dataset before any shuffle; how
    many datasets share a cell is then seen from the counts alone."""
    counts = restrict_to_species(records, species, bound_rows).groupBy("aphia_id", "gx", "gy", "dataset_id").agg(F.count(F.lit(1)).alias("n"))
    cell = Window.partitionBy("aphia_id", "gx", "gy")
    credits = counts.withColumn("datasets", F.count(F.lit(1)).over(cell)).groupBy("aphia_id", "dataset_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("datasets") == 1).alias("sole_cells")
    )
    by_species = Window.partitionBy("aphia_id")
    return credits.select(
        "*",
        (F.col("n") / F.sum("n").over(by_species)).alias("share"),
        F.row_number().over(by_species.orderBy(F.col("n").desc(), "dataset_id")).alias("rn"),
    )


def compare_releases(
    records: DataFrame, species: DataFrame, field: DataFrame, cell_mean: DataFrame, previous: dt.datetime,
    bound_rows: int | None = None, cells_per_degree: int = 10,
) -> DataFrame:
    """Per species of the new release, its catalog id, records, cells and mean
    temperature in the old and in the new one, and a ``status``: 'new',
    'changed' (it gained records) or 'same'.

    The new release holds all ``records`` (valid occurrences with their
    ``ingested_at``), the old one those ingested before ``previous``. Both are
    counted in one pass over the records, cell by cell."""
    cells = restrict_to_species(records, species, bound_rows).groupBy("aphia_id", "gx", "gy").agg(
        F.count(F.lit(1)).alias("new_n"), F.count_if(F.col("ingested_at") < F.lit(previous)).alias("old_n")
    )
    means = cell_mean.select(F.col("lat").alias("field_lat"), F.col("lon").alias("field_lon"), "sst")
    cells = footprint_field_cells(cells, field, cells_per_degree).join(means, ["field_lat", "field_lon"], "left")

    def figures(release: str) -> list[F.Column]:
        n = F.col(f"{release}_n")
        weight = F.when(F.col("sst").isNotNull(), n)
        return [
            F.sum(n).alias(f"{release}_n"),
            F.count_if(n > 0).alias(f"{release}_cells"),
            F.try_divide(F.sum(weight * F.col("sst")), F.sum(weight)).alias(f"{release}_mean"),
        ]

    # One row per species; the ids need it twice.
    per = cells.groupBy("aphia_id").agg(*figures("old"), *figures("new")).checkpoint()
    old = species_ids(publishable_species(species, per.where("old_cells > 0"))).withColumnRenamed("id", "old_id")
    new = species_ids(publishable_species(species, per)).withColumnRenamed("id", "new_id")
    status = F.when(F.col("old_cells") == 0, "new").when(F.col("new_n") > F.col("old_n"), "changed").otherwise("same")
    return per.join(new, "aphia_id").join(old, "aphia_id", "left").select(
        "aphia_id", status.alias("status"), "old_id", "new_id", "old_n", "new_n", "old_cells", "new_cells", "old_mean", "new_mean"
    )


# -- Reference SQL (DuckDB) ---------------------------------------------------

DATASET_CREDITS_SQL = f"""WITH {OCCURRENCE_CTES},
raw AS (
  SELECT v.aphia_id, v.gx, v.gy, o.dataset_id
  FROM valid v JOIN (SELECT DISTINCT record_id, dataset_id FROM occurrences) o USING (record_id)
  WHERE v.aphia_id IN (SELECT aphia_id FROM curated)
),
cells AS (SELECT aphia_id, gx, gy, count(DISTINCT dataset_id) AS datasets FROM raw GROUP BY ALL),
credits AS (
  SELECT aphia_id, dataset_id, count(*) AS n, count(DISTINCT (gx, gy)) AS n_cells,
    count(DISTINCT (gx, gy)) FILTER (WHERE datasets = 1) AS sole_cells
  FROM raw JOIN cells USING (aphia_id, gx, gy) GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY aphia_id) AS share,
  CAST(row_number() OVER (PARTITION BY aphia_id ORDER BY n DESC, dataset_id) AS INTEGER) AS rn
FROM credits"""

# With the default date between the releases, the start of 2026.
COMPARE_RELEASES_SQL = f"""WITH {SAMPLING_CTES},
landed AS (SELECT DISTINCT record_id, ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_old FROM occurrences),
counts AS (
  SELECT aphia_id, gx, gy, count(*) AS new_n, count(*) FILTER (WHERE is_old) AS old_n
  FROM valid JOIN landed USING (record_id) WHERE aphia_id IN (SELECT aphia_id FROM curated) GROUP BY ALL
),
figures AS (
  SELECT c.aphia_id, CAST(sum(old_n) AS BIGINT) AS old_n, CAST(sum(new_n) AS BIGINT) AS new_n,
    count(*) FILTER (WHERE old_n > 0) AS old_cells, count(*) AS new_cells,
    sum(old_n * m.sst) / nullif(sum(old_n) FILTER (WHERE m.sst IS NOT NULL), 0) AS old_mean,
    sum(new_n * m.sst) / nullif(sum(new_n) FILTER (WHERE m.sst IS NOT NULL), 0) AS new_mean
  FROM counts c JOIN lat_map USING (gy) JOIN lon_map USING (gx)
  LEFT JOIN cell_mean m ON m.lat = field_lat AND m.lon = field_lon GROUP BY c.aphia_id
),
numbered AS (
  SELECT f.*, row_number() OVER (ORDER BY records_total DESC, order_rn) - 1 AS new_id,
    row_number() OVER (PARTITION BY old_cells > 0 ORDER BY records_total DESC, order_rn) - 1 AS old_id
  FROM figures f JOIN curated USING (aphia_id)
)
SELECT aphia_id, CASE WHEN old_cells = 0 THEN 'new' WHEN new_n > old_n THEN 'changed' ELSE 'same' END AS status,
  CAST(CASE WHEN old_cells > 0 THEN old_id END AS INTEGER) AS old_id, CAST(new_id AS INTEGER) AS new_id,
  old_n, new_n, old_cells, new_cells, old_mean, new_mean
FROM numbered"""
