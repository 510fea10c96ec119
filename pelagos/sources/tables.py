"""Readers for the five landed tables of the atlas.

Every table is a Parquet dataset (one file or a folder of part files) named
``<table>.parquet`` inside one tables folder. Reads are lazy; Catalyst prunes
the nested ``interpreted`` struct down to the leaves a query uses and pushes
filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pelagos.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class AtlasTables:
    """The landed inputs of one atlas run, each read on first use (so a
    report lists only the files it actually scans)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "AtlasTables":
        return cls(spark, folder)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def taxa(self) -> DataFrame:
        return self._table("taxa")

    @cached_property
    def checklist_pages(self) -> DataFrame:
        return self._table("checklist_pages")

    @cached_property
    def density_features(self) -> DataFrame:
        return self._table("density_features")

    @cached_property
    def occurrences(self) -> DataFrame:
        return self._table("occurrences")

    @cached_property
    def sst_grids(self) -> DataFrame:
        return self._table("sst_grids")
