"""The tile job: every field month and the all-time mean as a gap-filled,
Web Mercator, colour-ramped RGBA image, plus the manifest the map reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.operators import field as fld
from pelagos.operators import raster
from pelagos.params import MERCATOR_LAT_LIMIT, AtlasParams
from pelagos.sinks.files import publish_files, read_current, read_documents
from pelagos.sinks.png import encode_layers


class TileLayers:
    """The raster stages over one monthly field, built lazily."""

    def __init__(self, field: DataFrame, params: AtlasParams = AtlasParams()):
        self.field = field
        self.params = params
        self.layers = raster.tile_layers(field, fld.cell_mean_field(field))
        self.rows = raster.layer_rows(self.layers, field)
        self.filled = raster.fill_gaps(self.rows, self.layers, params.fill_rounds)

    def values(self) -> DataFrame:
        return raster.reproject_mercator(self.filled, self.field, self.params)

    def alpha(self) -> DataFrame:
        return raster.coverage_alpha(self.filled, self.field, self.params)

    def rgba_rows(self) -> DataFrame:
        return raster.colorize_rows(self.values(), self.alpha())

    def images(self) -> DataFrame:
        return encode_layers(self.rgba_rows())


def manifest(field: DataFrame, params: AtlasParams = AtlasParams()) -> DataFrame:
    """One row: months with images, bounds, projection, value range, size."""
    lim = MERCATOR_LAT_LIMIT
    return field.agg(F.sort_array(F.collect_set("ym")).alias("months")).select(
        "months",
        F.array(F.array(F.lit(-lim), F.lit(-180.0)), F.array(F.lit(lim), F.lit(180.0))).alias("bounds"),
        F.lit("epsg3857").alias("projection"),
        F.lit(float(params.temp_min)).alias("temp_min"),
        F.lit(float(params.temp_max)).alias("temp_max"),
        F.lit(params.raster_width).alias("width"),
        F.lit(params.raster_height).alias("height"),
    )


def render_tiles_job(field: DataFrame, out_root: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Write ``<layer>.png`` for every layer and ``field.json`` beside them
    as one published version; returns the written images."""
    images = TileLayers(field, params).images()
    doc = manifest(field, params).select(F.lit("field.json").alias("name"), F.to_json(F.struct("*")).alias("content"))
    files = images.select(F.concat("layer", F.lit(".png")).alias("name"), F.col("png").alias("content"))
    target = publish_files(files.unionByName(doc.select("name", F.col("content").cast("binary").alias("content"))), out_root)
    spark = field.sparkSession
    return spark.read.format("binaryFile").load(target).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "length"
    ).where(~F.col("name").startswith("_"))


def written_images(spark: SparkSession, out_root: str) -> DataFrame:
    """``layer`` and ``png`` of the images currently published under a root."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.png").load(read_current(out_root))
    return files.select(F.regexp_extract("path", r"([^/]+)\.png$", 1).alias("layer"), F.col("content").alias("png"))


def written_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """The manifest that is published with the images, as one row."""
    schema = "months array<string>, bounds array<array<double>>, projection string, temp_min double, temp_max double, width int, height int"
    docs = read_documents(spark, read_current(out_root)).where("name = 'field.json'")
    return docs.select(F.from_json("document", schema).alias("m")).select("m.*")
