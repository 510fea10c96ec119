"""Structured Streaming and incremental batch jobs.

* ``stream_occurrence_cube`` -- occurrence files as a stream, curated species
  as a static broadcast side; a streaming count per cube key whose updated
  groups are upserted into a versioned cube store each micro-batch. No
  watermark: late records of any year count, so the state is the cube.
* ``stream_monthly_field`` -- daily tiles as a stream; each micro-batch
  appends the landed files and recomputes only the months it touched (a late
  day can change which days are sampled), publishing each month separately.
* ``stream_species_monthly_sst`` -- both streams, with the species series
  refreshed from the two stores after every micro-batch.
* ``merge_new_occurrences`` -- batch runs that add the rows ingested since
  the last run to a stored cube, recording the merged position together with
  the cube in one atomic version.

Every stream keeps its progress in a checkpoint folder, so a restarted job
resumes where it stopped; micro-batch writes are replay-safe.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pelagos.operators import field as fld
from pelagos.operators import occurrences as occ
from pelagos.operators import sampling
from pelagos.params import AtlasParams
from pelagos.schemas import OCCURRENCES, SST_GRIDS
from pelagos.sinks.tables import has_table, read_versioned, write_table
from pelagos.streaming.stores import current_version, parts_of, read_parts, replace_parts, upsert

log = logging.getLogger("pelagos")

# The cube is stored by species. A batch rewrites only the parts of its species.
CUBE_PARTS = 16

CUBE_SCHEMA = "aphia_id bigint, gx int, gy int, year int, month int, n bigint"


def _stream(reader, source: str) -> DataFrame:
    """Stream a landing folder; a table landed as a single file is streamed
    from its folder with a filter on its file name."""
    import pyarrow.fs as pafs

    from pelagos.sinks.files import _filesystem

    fs, path = _filesystem(source)
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        return reader.parquet(source)
    parent, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def occurrence_cube_stream(
    spark: SparkSession, source: str, species: DataFrame, store: str, checkpoint: str,
    params: AtlasParams = AtlasParams(), max_files_per_trigger: int | None = None, on_batch=None,
):
    """Start the streaming cube; returns the StreamingQuery."""
    reader = spark.readStream.schema(OCCURRENCES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = _stream(reader, source)
    counts = occ.occurrence_cube(occ.valid_occurrences(rows, params.cells_per_degree), species)

    def merge(batch: DataFrame, batch_id: int) -> None:
        by_species = F.pmod(F.xxhash64("aphia_id"), F.lit(CUBE_PARTS))
        stored = upsert(batch.sparkSession, store, batch, occ.CUBE_KEYS, by_species)
        if on_batch is not None:
            on_batch(batch_id, stored.select("aphia_id").distinct())

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )


def stream_occurrence_cube(spark: SparkSession, source: str, species: DataFrame, out_dir: str,
                           params: AtlasParams = AtlasParams()) -> DataFrame:
    """Run the streaming cube over everything landed so far; return the cube.
    A later call with the same ``out_dir`` resumes where this one stopped."""
    _run(occurrence_cube_stream(spark, source, species, f"{out_dir}/cube", f"{out_dir}/_stream_cube", params))
    return streamed_cube(spark, out_dir)


def streamed_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cube as stored now. The DataFrame stays at this version."""
    cube = read_parts(spark, current_version(f"{out_dir}/cube"))
    return spark.createDataFrame([], CUBE_SCHEMA) if cube is None else cube


def cube_history(stops: Sequence[DataFrame]) -> DataFrame:
    """Every group of the last of several states of a cube, with its count in
    each as ``after_1``, ``after_2`` and so on; null before it was stored."""
    tagged = [cube.select(*occ.CUBE_KEYS, "n", F.lit(i).alias("stop")) for i, cube in enumerate(stops, 1)]
    rows = tagged[0]
    for other in tagged[1:]:
        rows = rows.unionByName(other)
    counts = [F.max(F.when(F.col("stop") == i, F.col("n"))).alias(f"after_{i}") for i in range(1, len(stops) + 1)]
    return rows.groupBy(*occ.CUBE_KEYS).agg(*counts)


def monthly_field_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    params: AtlasParams = AtlasParams(), max_files_per_trigger: int | None = None, on_batch=None,
):
    """Start the streaming field; returns the StreamingQuery."""
    reader = spark.readStream.schema(SST_GRIDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = _stream(reader, source)
    landed_root = f"{out_dir}/landed"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.withColumn("ym", F.date_format("day", "yyyy-MM")).where(
            F.col("ym").between(params.start_month, params.end_month)
        )
        touched = sorted(r.ym for r in batch.select("ym").distinct().collect())
        if not touched:
            return
        # Landed files are appended; a replayed batch lands the same files
        # again, which the first-landing rule of the field ignores.
        batch.write.mode("append").partitionBy("ym").parquet(landed_root)
        landed_schema = T.StructType([*SST_GRIDS.fields, T.StructField("ym", T.StringType())])
        landed = s.read.schema(landed_schema).parquet(landed_root).where(F.col("ym").isin(touched))
        replace_parts(f"{out_dir}/field", fld.monthly_field(landed.drop("ym"), params), F.col("ym"))
        log.info("field batch %d refreshed months %s", batch_id, touched)
        if on_batch is not None:
            on_batch(batch_id, touched)

    return (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
        .trigger(availableNow=True)
        .start()
    )


def stored_field(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_parts(spark, current_version(f"{out_dir}/field"))


def stream_monthly_field(spark: SparkSession, source: str, out_dir: str,
                         params: AtlasParams = AtlasParams()) -> DataFrame:
    """Run the streaming field over everything landed so far; return it."""
    _run(monthly_field_stream(spark, source, out_dir, f"{out_dir}/_stream_field", params))
    field = stored_field(spark, out_dir)
    if field is None:
        raise RuntimeError("no month of the timeline has SST data")
    return field.select("ym", "lat", "lon", "sst")


def _axes(field: DataFrame) -> DataFrame:
    return field.select(F.lit("lat").alias("axis"), F.col("lat").alias("coord")).union(
        field.select(F.lit("lon"), F.col("lon"))
    ).distinct()


def refresh_series(spark: SparkSession, species: DataFrame, out_dir: str, params: AtlasParams,
                   months: Sequence[str] | None = None, touched_species: DataFrame | None = None) -> None:
    """Bring the stored species series up to date with the cube and the field.

    After a field batch only its touched ``months`` are computed again, after a
    cube batch only the ``touched_species``. Everything is if the field's axes
    changed (cells can then move onto other field cells) or months are missing."""
    root = f"{out_dir}/series"
    field, cube = stored_field(spark, out_dir), read_parts(spark, current_version(f"{out_dir}/cube"))
    if field is None or cube is None:
        return
    stored, axes = parts_of(current_version(root)), _axes(field)
    complete = parts_of(current_version(f"{out_dir}/field")).keys() <= {*stored, *(months or ())} and has_table(f"{out_dir}/series_axes")
    if complete:
        before = read_versioned(spark, f"{out_dir}/series_axes")
        complete = axes.exceptAll(before).isEmpty() and before.exceptAll(axes).isEmpty()
    footprint = occ.footprints(cube, params.cells_per_degree)
    published = species.join(footprint.select("aphia_id").distinct(), "aphia_id", "left_semi")
    only_species = complete and months is None and touched_species is not None
    if only_species:
        footprint = footprint.join(touched_species, "aphia_id", "left_semi")
        published = published.join(touched_species, "aphia_id", "left_semi")
    located = sampling.footprint_field_cells(footprint, field, params.cells_per_degree)
    if complete and months is not None:
        field = field.where(F.col("ym").isin(list(months)))
    series = sampling.weighted_monthly_sst(located, field, published.select("aphia_id"))
    if only_species:
        upsert(spark, root, series, ["aphia_id", "ym"], F.col("ym"))
    else:
        replace_parts(root, series, F.col("ym"), gone=() if complete and months is not None else stored)
    if not complete:
        write_table(axes, f"{out_dir}/series_axes")


def stream_species_monthly_sst(spark: SparkSession, occurrence_source: str, grid_source: str,
                               species: DataFrame, out_dir: str, params: AtlasParams = AtlasParams()) -> DataFrame:
    """Run both streams and refresh the series after each of their batches, one
    refresh at a time. Returns the series once both have caught up; a later
    call with the same ``out_dir`` goes on from there."""
    one_at_a_time = threading.Lock()

    def after_field(_batch_id: int, touched: Sequence[str]) -> None:
        with one_at_a_time:
            refresh_series(spark, species, out_dir, params, months=touched)

    def after_cube(_batch_id: int, touched: DataFrame) -> None:
        with one_at_a_time:
            refresh_series(spark, species, out_dir, params, touched_species=touched)

    field_q = monthly_field_stream(spark, grid_source, out_dir, f"{out_dir}/_stream_field", params, on_batch=after_field)
    cube_q = occurrence_cube_stream(spark, occurrence_source, species, f"{out_dir}/cube", f"{out_dir}/_stream_cube",
                                    params, on_batch=after_cube)
    _run(field_q)
    _run(cube_q)
    series = read_parts(spark, current_version(f"{out_dir}/series"))
    if series is None:
        raise RuntimeError("no month of the timeline has SST data, or no species has records")
    return series.select("aphia_id", "ym", "sst", "n_cells", "weight")


# -- incremental batch merge ----------------------------------------------------

def _current_version(store: str) -> str | None:
    from pelagos.sinks.files import read_current

    return read_current(f"{store}/versions") if has_table(f"{store}/versions") else None


MERGED_SCHEMA = "ingested_at timestamp, record_id long, n long, day date"


def merge_new_occurrences(spark: SparkSession, occurrences: DataFrame, species: DataFrame, store: str,
                          until=None, params: AtlasParams = AtlasParams(), publish: bool = True) -> str | None:
    """One run: count the rows that no run has counted yet (up to ``until``, an
    ingestion time, if given) and add them to the stored cube.

    A ledger holds how many copies of each record every run has merged, and
    their total per day of ingestion. Days with more rows than that have grown,
    and only their rows are compared with the ledger. So rows count once each,
    also those that arrive late or repeat a merged record.

    The cube, its footprint, annual and monthly tables and the ledger are one
    version, which becomes current only when ``publish`` flips the pointer: a
    run stopped before that changes nothing. Returns the version written, or
    None if there was nothing new."""
    from pelagos.sinks.tables import new_version

    current = _current_version(store)
    ledgers = [r["path"] for r in spark.read.parquet(f"{current}/ledgers").collect()] if current else []
    merged = spark.createDataFrame([], MERGED_SCHEMA)
    for path in ledgers:
        merged = merged.unionByName(spark.read.schema(MERGED_SCHEMA).parquet(path))
    rows = occurrences if until is None else occurrences.where(F.col("ingested_at") <= F.lit(until))
    rows = rows.withColumn("day", F.to_date("ingested_at"))
    before = spark.read.parquet(f"{current}/days") if current else spark.createDataFrame([], "day date, n long")
    grown = rows.groupBy("day").count().join(before, "day", "left").where(F.col("count") > F.coalesce("n", F.lit(0)))
    days = sorted(r["day"] for r in grown.select("day").collect())
    if not days:
        return None

    # Literal bounds on the column itself reach the scan.
    rows = rows.where((F.col("ingested_at") >= F.lit(days[0]).cast("timestamp")) & (F.col("ingested_at") < F.date_add(F.lit(days[-1]), 1).cast("timestamp")))
    key = ["day", "ingested_at", "record_id"]
    touched = F.broadcast(spark.createDataFrame([(d,) for d in days], "day date"))  # as many as there are days of ingestion at most
    found = rows.join(touched, "day", "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.struct("dropped", "interpreted")).alias("row"))
    known = merged.where(F.col("day").between(days[0], days[-1])).join(touched, "day", "left_semi").groupBy(*key).agg(F.sum("n").alias("known"))
    new = found.join(known, key, "left").withColumn("n", F.col("copies") - F.coalesce("known", F.lit(0))).where("n > 0")

    version = new_version(f"{store}/versions")
    new.select("ingested_at", "record_id", "n", "day").write.parquet(f"{version}/merged")
    spark.createDataFrame([(p,) for p in [*ledgers, f"{version}/merged"]], "path string").coalesce(1).write.parquet(f"{version}/ledgers")
    added = spark.read.schema(MERGED_SCHEMA).parquet(f"{version}/merged").groupBy("day").agg(F.sum("n").alias("n"))
    before.unionByName(added).groupBy("day").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{version}/days")
    again = new.select("record_id", "row", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select("record_id", "row.*")
    counts = occ.occurrence_cube(occ.valid_occurrences(again, params.cells_per_degree), species)
    if current is not None:
        counts = spark.read.parquet(f"{current}/cube").unionByName(counts)
    counts.groupBy(*occ.CUBE_KEYS).agg(F.sum("n").alias("n")).write.parquet(f"{version}/cube")
    cube = spark.read.parquet(f"{version}/cube")
    occ.footprints(cube, params.cells_per_degree).write.parquet(f"{version}/footprint")
    occ.annual_counts(cube, params.start_year).write.parquet(f"{version}/annual")
    occ.monthly_cells(cube, params.start_year, params.cells_per_degree).write.parquet(f"{version}/monthly")
    if publish:
        commit_merge(store, version)
    return version


def commit_merge(store: str, version: str) -> None:
    """Make ``version`` (its cube, the tables derived from it and its ledger) current."""
    from pelagos.sinks.tables import point_to

    point_to(f"{store}/versions", version)


def stored_cube(spark: SparkSession, store: str) -> DataFrame:
    current = _current_version(store)
    if current is None:
        return spark.createDataFrame([], CUBE_SCHEMA)
    return spark.read.parquet(f"{current}/cube")


def ingestion_cutoffs(occurrences: DataFrame, runs: int) -> list:
    """Ingestion times splitting the table into about ``runs`` runs."""
    qs = [i / runs for i in range(1, runs)]
    row = occurrences.agg(F.percentile_approx("ingested_at", qs).alias("c")).first()
    return sorted(set(row["c"] or []))


def merge_in_runs(spark: SparkSession, occurrences: DataFrame, species: DataFrame, store: str,
                  cutoffs: Sequence, params: AtlasParams = AtlasParams()) -> DataFrame:
    for until in [*cutoffs, None]:
        merge_new_occurrences(spark, occurrences, species, store, until, params)
    return stored_cube(spark, store)
