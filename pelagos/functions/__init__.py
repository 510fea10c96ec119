"""Column expressions used across the atlas; all run inside the JVM."""

from pelagos.functions.columns import (
    bbox_centre,
    cell_key,
    finite_or_null,
    lenient_int,
    month_key,
    month_spine,
    nearest_on_sorted,
    safe_round,
)

__all__ = [
    "bbox_centre",
    "cell_key",
    "finite_or_null",
    "lenient_int",
    "month_key",
    "month_spine",
    "nearest_on_sorted",
    "safe_round",
]
