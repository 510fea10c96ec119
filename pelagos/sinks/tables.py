"""Versioned Parquet tables: write a new version, then flip a pointer.

A table root holds ``v-<stamp>-<id>/`` folders and a ``CURRENT`` file naming
the live one. Replacing a table is therefore atomic for readers and never
deletes anything; a stopped job leaves an unreferenced folder, not a torn
table. Reading back a written table also cuts the lineage of long plans.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pelagos.sinks.files import POINTER, _filesystem, _write_atomic, read_current


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def point_to(root: str, version_dir: str) -> None:
    fs, base = _filesystem(root.rstrip("/"))
    fs.create_dir(base, recursive=True)
    _write_atomic(fs, f"{base}/{POINTER}", version_dir.rstrip("/").rpartition("/")[2].encode())


def write_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new current version of the table at ``root``."""
    target = new_version(root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    point_to(root, target)
    return target


def has_table(root: str) -> bool:
    try:
        fs, base = _filesystem(root.rstrip("/"))
        import pyarrow.fs as pafs

        return fs.get_file_info(f"{base}/{POINTER}").type == pafs.FileType.File
    except (OSError, ValueError):
        return False


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``; fails if there is none."""
    if not has_table(root):
        raise FileNotFoundError(f"no table at {root}")
    return spark.read.parquet(read_current(root))
