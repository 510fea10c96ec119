"""From raw documents to encoded training data in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables. All but the last return the columns of
``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelagos.llm import bpe, line_dedup, mixing, quality, simhash
from pelagos.llm.tables import only_numbered, saved, with_columns, word_count

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass all quality rules, by a ledger that is stored first."""
    ledger = saved(quality.ledger(docs.select(COLUMNS)), "quality-ledger")
    return quality.keep(ledger, quality.POLICIES["prose-v2"]).filter("kept").select(COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without their source's boilerplate lines. None goes."""
    return _with_length(line_dedup.drop_boilerplate(docs.select(COLUMNS)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows are told apart by a number of their own: one without an id stays if
    no other is near it, and of rows that repeat an id and a text one stays."""
    rows = saved(docs.select(COLUMNS).withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, "row_id", shingle=3, distance=3).select(F.col("doc_id").alias("row_id"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))
    first = groups.join(rows.select("row_id", "doc_id"), "row_id").groupBy("component_id").agg(smallest.alias("first")).select("first.row_id")
    return only_numbered(rows, first, "row_id").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The copies and cut documents that the source mix takes, one row each."""
    sized = docs.select(*COLUMNS, word_count(F.col("text")).alias("size"))
    return _with_length(mixing.mixed_texts(mixing.mix(sized, weights=(5, 2, 1), share=1.5, most=2)))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id``, ``source`` and the token ids of every row."""
    return bpe.encode(docs.select("doc_id", "source", "text"), bpe.read_vocabulary()).drop("text")


def _with_length(docs: DataFrame) -> DataFrame:
    return with_columns(docs, {"n_chars": F.length("text").cast("long")}).select(COLUMNS)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
