"""Document lengths from flat, unindexed token files.

Such a file is nothing but token ids of a fixed width, with an end-of-document
id after each document. Files are cut into blocks that tasks scan on their own.
A running sum over the blocks' results then joins the documents that cross
block borders, without a second look at the tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelagos.llm.tables import saved
from pelagos.sinks.files import _filesystem


def document_lengths(spark: SparkSession, path: str, end_id: int, width: int = 2, block_tokens: int = 8_000_000) -> DataFrame:
    """One row per document of the files in ``path`` (a file, folder or
    pattern): ``file``, ``document`` (its number in the file, from 0),
    ``start`` (its first token's place), ``n_tokens`` (without the end id) and
    ``closed``.

    ``width`` is the number of bytes of a token, little-endian: 1, 2, 4 or 8.
    Two end ids in a row enclose a document of 0 tokens. Tokens after the last
    end id are a document that is not closed. Empty files have no documents;
    bytes at the end that make no whole token are ignored.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.filter("tokens > 0").select("file", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    blocks = blocks.repartition("file", "block")

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, tokens, block in batch.itertuples(index=False):
                fs, name = _filesystem(file)
                first = block * block_tokens
                with fs.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(min(block_tokens, tokens - first) * width, first * width), f"<u{width}")
                ends = first + np.flatnonzero(ids == end_id)
                yield pd.DataFrame({"file": [file], "block": [block], "tokens": [tokens], "ends": [ends]})

    found = saved(blocks.mapInPandas(scan, "file string, block long, tokens long, ends array<long>"), "token-blocks")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    borders = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"))
    joined = found.join(borders, ["file", "block"])
    # The last block also ends what is still open at the end of the file.
    is_last = F.col("tokens") <= (F.col("block") + 1) * block_tokens
    after_all = F.coalesce(F.array_max("ends") + 1, F.col("open"))
    ends = F.when(is_last & (after_all < F.col("tokens")), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    joined = joined.withColumn("ends", ends)
    each = joined.select("file", "tokens", "earlier", "open", F.posexplode(F.arrays_zip(
        F.col("ends").alias("end"), F.concat(F.array(F.lit(None).cast("long")), F.transform("ends", lambda e: e + 1)).alias("start"))).alias("i", "d"))
    start = F.coalesce("d.start", "open")
    return each.filter("d.end is not null").select(
        "file", (F.col("earlier") + F.col("i")).alias("document"), start.alias("start"), (F.col("d.end") - start).alias("n_tokens"), (F.col("d.end") < F.col("tokens")).alias("closed"))
