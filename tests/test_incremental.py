"""Incremental jobs: stopped and restarted runs end equal to a full rebuild."""

import os
import shutil
import tempfile

from oracle import compare
from pyspark.sql import functions as F

from pelagos.operators import occurrences as occ
from pelagos.plans.atlas import Atlas
from pelagos.session import fresh_dir
from pelagos.sources.tables import table_path
from pelagos.streaming import jobs as inc


def _cube_rows(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.select(*occ.CUBE_KEYS, "n").collect())


def test_merge_runs_with_a_stop_equal_a_rebuild(spark, data_root):
    tables = os.path.join(data_root, "odd")
    a = Atlas(spark, tables)
    rows = a.tables.occurrences
    store = f"{fresh_dir(spark, 'merge-test')}/store"
    cuts = inc.ingestion_cutoffs(rows, 3)
    inc.merge_new_occurrences(spark, rows, a.species, store, cuts[0])
    # A run that stops after writing its version but before committing it.
    inc.merge_new_occurrences(spark, rows, a.species, store, cuts[1], publish=False)
    inc.merge_new_occurrences(spark, rows, a.species, store, cuts[1])
    inc.merge_new_occurrences(spark, rows, a.species, store, None)
    assert inc.merge_new_occurrences(spark, rows, a.species, store, None) is None
    assert compare(inc.stored_cube(spark, store), tables, occ.OCCURRENCE_CUBE_SQL) == []


def test_merge_counts_late_and_repeated_rows_once(spark):
    import datetime as dt

    from builders import occurrences

    species = spark.createDataFrame([(7,)], "aphia_id long")
    base = occurrences(spark, [(7, 0.1 * i, 0.0, "2016", "5") for i in range(4)])
    day = dt.datetime(2020, 3, 5, 12)
    landed = {i: base.limit(1).withColumn("record_id", F.lit(i).cast("long")).withColumn("ingested_at", F.lit(t))
              for i, t in ((5, day), (2, day), (9, day - dt.timedelta(days=40)))}
    store = f"{fresh_dir(spark, 'merge-test')}/store"
    table = landed[5]
    # Then come an exact re-delivery, a smaller id of the same time, and an older row.
    for extra in (None, landed[5], landed[2], landed[9]):
        table = table if extra is None else table.unionByName(extra)
        assert inc.merge_new_occurrences(spark, table, species, store) is not None
        assert _cube_rows(inc.stored_cube(spark, store)) == _cube_rows(occ.occurrence_cube(occ.valid_occurrences(table), species))
        assert inc.merge_new_occurrences(spark, table, species, store) is None


def test_cube_stream_resumes_after_new_files_land(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    a = Atlas(spark, tables)
    landing = tempfile.mkdtemp(prefix="pelagos-landing-")
    src = table_path(tables, "occurrences")
    parts = spark.read.parquet(src).randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"batch{i}"))
    staged = tempfile.mkdtemp(prefix="pelagos-staged-")
    for i in range(2):
        for f in os.listdir(os.path.join(landing, f"batch{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(landing, f"batch{i}", f), os.path.join(staged, f"occ{i}.parquet"))
    out = fresh_dir(spark, "stream-test")
    first = inc.stream_occurrence_cube(spark, staged, a.species, out)
    assert first.count() > 0
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "batch2"))
    for f in os.listdir(os.path.join(landing, "batch2")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(landing, "batch2", f), os.path.join(staged, "occ2.parquet"))
    # Same checkpoint: only the new file is read, nothing is counted twice.
    final = inc.stream_occurrence_cube(spark, staged, a.species, out)
    assert _cube_rows(final) == _cube_rows(a.cube)


def test_field_stream_resamples_months_when_late_files_land(spark, data_root):
    from pyspark.sql import functions as F

    from pelagos.operators import field as fld

    tables = os.path.join(data_root, "sf0.001")
    grids = spark.read.parquet(table_path(tables, "sst_grids"))
    cut = grids.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    staged = tempfile.mkdtemp(prefix="pelagos-tiles-")
    scratch = tempfile.mkdtemp(prefix="pelagos-tiles-parts-")

    def land(df, name):
        df.coalesce(1).write.parquet(os.path.join(scratch, name))
        for f in os.listdir(os.path.join(scratch, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(scratch, name, f), os.path.join(staged, f"{name}.parquet"))

    land(grids.where(F.col("landed_at") <= cut), "early")
    out = fresh_dir(spark, "field-stream-test")
    inc.stream_monthly_field(spark, staged, out)
    # Files landing late can add days to months already built.
    land(grids.where(F.col("landed_at") > cut), "late")
    final = inc.stream_monthly_field(spark, staged, out)
    want = fld.monthly_field(grids)
    key = ["ym", "lat", "lon", "sst"]
    assert sorted(map(tuple, final.select(*key).fillna(-999.0).collect())) == sorted(
        map(tuple, want.select(*key).fillna(-999.0).collect())
    )


def test_merge_never_reads_columns_that_the_cube_lacks(spark):
    from builders import occurrences

    # Free text can run to kilobytes a record. If it were read, these rows would fail.
    rows = occurrences(spark, [(7, 0.1, 0.0, "2016", "5"), (7, 0.1, 0.0, "2016", "5")])
    rows = rows.withColumn("remarks", F.raise_error(F.concat(F.lit("read "), F.col("record_id").cast("string"))).cast("string"))
    store = f"{fresh_dir(spark, 'merge-test')}/store"
    inc.merge_new_occurrences(spark, rows, spark.createDataFrame([(7,)], "aphia_id long"), store)
    assert _cube_rows(inc.stored_cube(spark, store)) == {(7, 1, 0, 2016, 5, 2): 1}
