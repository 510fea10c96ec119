"""A sink that writes one file per row under an exact name.

Spark's own writers name their part files; the map client needs documents
named ``<id>.json`` and images named ``<layer>.png``. Rows ``(name, content)``
are written by a Python data source writer: every task writes its rows'
files through a temporary name and a rename (so a retried task leaves no
partial file), and the job commit writes a ``_SUCCESS`` marker.

Publishing is versioned: each run writes a new folder and then atomically
replaces the ``CURRENT`` pointer beside it, so readers see either the whole
previous set or the whole new one, never a mix, and files of earlier runs are
never part of the current set. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# The writer runs in Python workers; ship this module's code with it so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SINK_NAME = "pelagos_named_files"
POINTER = "CURRENT"


def _filesystem(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri)


def _write_atomic(fs, path: str, data: bytes) -> None:
    parent, _, name = path.rpartition("/")
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, path)


class _Written(WriterCommitMessage):
    def __init__(self, count: int):
        self.count = count


class NamedFilesWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        fs, root = _filesystem(self.path)
        fs.create_dir(root, recursive=True)
        count = 0
        for row in iterator:
            name = row["name"]
            if not name or "/" in name or name.startswith("."):
                raise ValueError(f"invalid file name {name!r}")
            content = row["content"]
            data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
            _write_atomic(fs, f"{root}/{name}", data)
            count += 1
        return _Written(count)

    def commit(self, messages) -> None:
        fs, root = _filesystem(self.path)
        fs.create_dir(root, recursive=True)
        total = sum(m.count for m in messages if m is not None)
        _write_atomic(fs, f"{root}/_SUCCESS", f"{total}\n".encode())


class NamedFilesDataSource(DataSource):
    """``df.write.format("pelagos_named_files").mode("append").save(dir)``
    with columns ``name`` (string) and ``content`` (string or binary)."""

    @classmethod
    def name(cls) -> str:
        return SINK_NAME

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return NamedFilesWriter(self.options["path"])


def register_file_sink(spark: SparkSession) -> None:
    spark.dataSource.register(NamedFilesDataSource)


def publish_files(df: DataFrame, root: str, name_col: str = "name", content_col: str = "content") -> str:
    """Write each row of ``df`` as ``<root>/<version>/<name>`` and point
    ``<root>/CURRENT`` at the new version. Returns the version folder."""
    register_file_sink(df.sparkSession)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    target = f"{root.rstrip('/')}/{version}"
    (
        df.select(df[name_col].alias("name"), df[content_col].alias("content"))
        .write.format(SINK_NAME)
        .mode("append")
        .save(target)
    )
    fs, base = _filesystem(root.rstrip("/"))
    _write_atomic(fs, f"{base}/{POINTER}", version.encode())
    return target


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON documents in a published folder: ``name`` and ``document``."""
    files = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("document"))


def read_current(root: str) -> str:
    """The folder of the currently published version under ``root``."""
    fs, base = _filesystem(root.rstrip("/"))
    with fs.open_input_stream(f"{base}/{POINTER}") as f:
        version = f.read().decode().strip()
    return f"{root.rstrip('/')}/{version}"
