"""Join sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow rows (a key and a few numbers) that a join may send to every executor.
SMALL_SIDE_ROWS = 500_000


def small_side(rows: DataFrame, most: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Hint a broadcast of ``rows`` if there are at most ``most`` of them; a
    larger side is returned as it is, for a shuffled join.

    ``rows`` should be checkpointed, since it is read once to be counted.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
