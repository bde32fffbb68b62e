"""Watchlists: one identifier per line, matched exactly as typed.

No trimming or zero padding is applied: ``' 123'`` and ``'123'`` are different
IDs, and ``'1490'`` does not match ``'001490'``.  Duplicate lines collapse.

``None`` as a watchlist means "watch everything"; an empty list watches
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MAX_BROADCAST_IDS


def watchlist_ids(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct IDs of a watchlist, verbatim, in a column named ``id``."""
    return lines.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()


def read_watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain text watchlist file, one ID per line, untrimmed."""
    return watchlist_ids(spark.read.text(path), "value")


def sized(ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """The IDs, marked for a broadcast if their number allows it."""
    return F.broadcast(ids) if ids.count() <= max_broadcast_ids else ids


def keep_watched(rows: DataFrame, key: str, ids: DataFrame | None,
                 max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Keep rows whose ``key`` exactly equals a watched ID (a left semi join).

    The ID set is broadcast only after its size has been checked; a list
    larger than ``max_broadcast_ids`` goes through a shuffle semi join.
    """
    if ids is None:
        return rows
    ids = ids.select(F.col("id").alias(key))
    n = ids.count()
    if n == 0:
        return rows.where(F.lit(False))
    if n <= max_broadcast_ids:
        ids = F.broadcast(ids)
    return rows.join(ids, on=key, how="left_semi")
