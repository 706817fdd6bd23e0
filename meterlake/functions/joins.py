"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a small side may hold to be shipped to every
# executor; beyond it the join shuffles both sides by key instead.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; a large side is returned unmarked and the
    planner falls back to a shuffled join (with adaptive skew handling).
    """
    seen = df.limit(max_rows + 1).count()
    return F.broadcast(df) if seen <= max_rows else df
