"""Composed jobs and named reports over one folder of landed tables."""

from pelagos.plans.atlas import Atlas

__all__ = ["Atlas"]
