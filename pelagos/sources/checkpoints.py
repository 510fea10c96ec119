"""Reader for per-species monthly frame checkpoints.

Checkpoints are single-line JSON documents published by the footprint job.
They are read with a declared schema in permissive mode: a document that is
not valid JSON yields an all-null row and is dropped with those whose
``complete`` flag is not true. A missing folder means no frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.schemas import FRAME_CHECKPOINT
from pelagos.sinks.tables import has_table

FRAME_ROWS = "aphia_id bigint, ym string, lng double, lat double, n bigint"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = (
        spark.read.schema(FRAME_CHECKPOINT)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.json")
        .json(folder)
    )
    return docs.where(F.col("complete").eqNullSafe(True))


def checkpoint_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete checkpoint in a folder, with its number of months
    and of monthly cells in place of the frames."""
    sizes = F.transform(F.map_values("frames"), lambda entries: F.size(entries).cast("long"))
    return _documents(spark, folder).select(
        "taxon_id",
        "aphia_id",
        "scientific_name",
        F.col("group").alias("display_group"),
        "start_year",
        "grid_precision",
        "complete",
        F.size("frames").alias("n_frames"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_entries"),
    )


def read_frame_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cell rows ``(aphia_id, ym, lng, lat, n)`` of the complete
    checkpoints currently published under ``root``."""
    from pelagos.sinks.files import read_current

    if not has_table(root):
        return spark.createDataFrame([], FRAME_ROWS)
    frames = _documents(spark, read_current(root)).select("aphia_id", F.explode("frames").alias("ym", "entries"))
    return frames.select("aphia_id", "ym", F.explode("entries").alias("e")).select(
        "aphia_id",
        "ym",
        F.col("e")[0].alias("lng"),
        F.col("e")[1].alias("lat"),
        F.col("e")[2].cast("long").alias("n"),
    )
