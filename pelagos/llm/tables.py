"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelagos.session import fresh_dir

#: ASCII white space, as a character class body and as the characters.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back: later steps don't repeat its work, survive the loss of executors,
    and the planner knows its real size when it chooses between a broadcast
    and a shuffled join."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def only_numbered(rows: DataFrame, kept: DataFrame, number: str) -> DataFrame:
    """The rows of ``rows`` whose ``number`` (long, not null) is among those of ``kept``.

    The numbers travel as bitmaps, one bit for each of 32,768 neighbouring rows,
    so the list stays small enough for a broadcast where a join on the numbers
    themselves would long have to shuffle all columns of ``rows``."""
    bucket, position = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    bitmaps = saved(kept.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits")), "kept-rows")
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
    return rows.withColumn("_bucket", bucket).join(bitmaps, "_bucket").filter(is_set).select(*rows.columns)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def with_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` at its end; an input column of the same name
    (in any case) is replaced."""
    new = {name.lower() for name in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.select(*kept, *[c.alias(name) for name, c in columns.items()])


def arrow_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``with_columns`` for a batch inside a ``mapInArrow`` function."""
    new = {name.lower() for name in columns}
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name.lower() not in new}
    return pa.RecordBatch.from_pydict(kept | columns)


def slices(batch: pa.RecordBatch, text: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, at least one row each,
    so that memory doesn't depend on how many rows Spark puts in a batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        full = (ends[start - 1] if start else 0) + size
        end = max(start + 1, int(np.searchsorted(ends, full, "right")))
        yield batch.slice(start, end - start)
        start = end
