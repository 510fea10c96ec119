"""Declared-schema readers for the landed atlas tables."""

from pelagos.sources.tables import AtlasTables, read_table

__all__ = ["AtlasTables", "read_table"]
