"""Broadcast hints behind a size check.

A side is broadcast only when a parameter bounds its row count (the
vocabulary size ``k``, a sample size ``n``, classes times ``k``) and that bound
is small.  Beyond the limit the hint is dropped and Spark plans a shuffle
join (adaptive execution may still broadcast if the actual side is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row bound that is broadcast: a few million short rows stay well
# under executor memory and Spark's broadcast size limit.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if at most ``max_rows`` rows is small enough, else unchanged."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROW_LIMIT else df
