"""Join helpers with an explicit size policy for broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest proven row bound for which a side is broadcast by hint.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_bounded(df: DataFrame, bound_rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``bound_rows`` -- a bound that holds by
    construction, such as the sum of the taxon quotas or the number of days
    in the timeline -- is within ``limit``. Without a bound, or beyond it,
    the planner keeps its own choice: a shuffled join, or a broadcast that
    adaptive execution picks after measuring the side at run time."""
    if bound_rows is not None and bound_rows <= limit:
        return F.broadcast(df)
    return df
