"""Declared schemas of the landed tables and of the documents the atlas writes.

Sources are always read with these schemas, never inferred, so a malformed or
partial landing fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

TAXA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("taxon", T.StringType()),
        T.StructField("display_group", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)

CHECKLIST_ENTRY = T.StructType(
    [
        T.StructField("taxonID", T.LongType()),
        T.StructField("scientificName", T.StringType()),
        T.StructField("taxonRank", T.StringType()),
        T.StructField("taxonomicStatus", T.StringType()),
        T.StructField("is_marine", T.BooleanType()),
        T.StructField("is_brackish", T.BooleanType()),
        T.StructField("records", T.LongType()),
        T.StructField("phylum", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("order", T.StringType()),
        T.StructField("family", T.StringType()),
    ]
)

CHECKLIST_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("taxon", T.StringType()),
        T.StructField("skip", T.IntegerType()),
        T.StructField("total", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("results", T.ArrayType(CHECKLIST_ENTRY)),
    ]
)

DENSITY_FEATURES = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField(
                        "coordinates",
                        T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
                    ),
                ]
            ),
        ),
        T.StructField("properties", T.StructType([T.StructField("n", T.LongType())])),
    ]
)

INTERPRETED = T.StructType(
    [
        T.StructField("aphiaid", T.LongType()),
        T.StructField("decimalLongitude", T.DoubleType()),
        T.StructField("decimalLatitude", T.DoubleType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

OCCURRENCES = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("dropped", T.BooleanType()),
        T.StructField("interpreted", INTERPRETED),
        T.StructField("remarks", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SST_GRIDS = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("lats", T.ArrayType(T.FloatType())),
        T.StructField("lons", T.ArrayType(T.FloatType())),
        T.StructField("sst", T.ArrayType(T.ArrayType(T.ArrayType(T.FloatType())))),
    ]
)

TABLE_SCHEMAS = {
    "taxa": TAXA,
    "checklist_pages": CHECKLIST_PAGES,
    "density_features": DENSITY_FEATURES,
    "occurrences": OCCURRENCES,
    "sst_grids": SST_GRIDS,
}

# One per-species monthly frame checkpoint document.
FRAME_CHECKPOINT = T.StructType(
    [
        T.StructField("taxon_id", T.LongType()),
        T.StructField("aphia_id", T.LongType()),
        T.StructField("scientific_name", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("grid_precision", T.StringType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField(
            "frames", T.MapType(T.StringType(), T.ArrayType(T.ArrayType(T.DoubleType())))
        ),
    ]
)
