"""Tables that incremental jobs keep up to date part by part.

A table is a set of parts, such as months or hashes of a species. Its current
version is a short list that says which files hold which part. An update writes
the parts that it touches, once, and then a new list; all other parts stay
where they are. A stop at any moment leaves the previous version intact, and
every version can still be read later.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.sinks.files import _filesystem, _write_atomic, read_current
from pelagos.sinks.tables import has_table, new_version, point_to

PARTS_FILE = "parts.json"


def current_version(root: str) -> str | None:
    """The folder of the table's current version; it stays readable after
    later updates. None if nothing is stored yet."""
    return read_current(root) if has_table(root) else None


def parts_of(version: str | None) -> dict[str, str]:
    """The folder of every part of a version."""
    if version is None:
        return {}
    fs, base = _filesystem(version)
    with fs.open_input_stream(f"{base}/{PARTS_FILE}") as f:
        return json.loads(f.read())


def read_parts(spark: SparkSession, version: str | None, only: Collection[str] | None = None) -> DataFrame | None:
    """The rows of a version, or of some of its parts; None if it has none of them."""
    paths = [path for part, path in parts_of(version).items() if only is None or part in only]
    return spark.read.parquet(*paths) if paths else None


def _write_parts(rows: DataFrame, part: Column, folder: str) -> dict[str, str]:
    """Write ``rows`` once, one folder for each part, and list the folders."""
    rows = rows.withColumn("_part", part.cast("string")).hint("rebalance", F.col("_part"))
    rows.write.partitionBy("_part").parquet(folder)
    fs, base = _filesystem(folder)
    import pyarrow.fs as pafs

    names = [f.base_name for f in fs.get_file_info(pafs.FileSelector(base)) if f.base_name.startswith("_part=")]
    return {name.removeprefix("_part="): f"{folder}/{name}" for name in sorted(names)}


def _commit(root: str, version: str, parts: dict[str, str]) -> str:
    fs, base = _filesystem(version)
    fs.create_dir(base, recursive=True)
    _write_atomic(fs, f"{base}/{PARTS_FILE}", json.dumps(parts).encode())
    point_to(root, version)
    return version


def replace_parts(root: str, rows: DataFrame, part: Column, gone: Collection[str] = ()) -> str:
    """Store ``rows`` in place of all earlier rows of their parts. Parts in
    ``gone`` that get no rows are dropped. Returns the new version."""
    version = new_version(root)
    kept = {name: path for name, path in parts_of(current_version(root)).items() if name not in gone}
    return _commit(root, version, kept | _write_parts(rows, part, f"{version}/rows"))


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str], part: Column) -> DataFrame:
    """Replace the rows with the keys of ``updates`` (null keys match null keys)
    and insert the new ones. ``part`` must follow from the keys.

    ``updates`` is computed once, into files; they are returned to be read
    again. Where a part is new, those files become the part."""
    version = new_version(root)
    before = parts_of(current_version(root))
    landed = _write_parts(updates, part, f"{version}/updates")
    stored = spark.read.schema(updates.schema).parquet(*landed.values()) if landed else updates.limit(0)
    parts = before | landed
    touched = [before[name] for name in landed if name in before]
    if touched:
        updated = spark.read.schema(updates.schema).parquet(*[landed[name] for name in landed if name in before])
        current = spark.read.schema(updates.schema).parquet(*touched)
        same = [current[k].eqNullSafe(updated[k]) for k in keys]
        kept = current.join(updated, same, "left_anti")
        parts |= _write_parts(kept.unionByName(updated), part, f"{version}/rows")
    _commit(root, version, parts)
    return stored
