"""Tier selection: which threshold an alert reached."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import Tiers


def tier_literal(x, type_: str = "decimal(18,2)") -> Column:
    return F.lit(str(x)).cast(type_)


def threshold_tier(x: Column, tiers: Tiers, type_: str = "decimal(18,2)") -> Column:
    """t3 if ``x >= t3``, else t2 if ``x >= t2``, else t1 (even below t1)."""
    t1, t2, t3 = (tier_literal(t, type_) for t in (tiers.t1, tiers.t2, tiers.t3))
    return F.when(x >= t3, t3).when(x >= t2, t2).otherwise(t1)


def either_side_tier(buy: Column, sell: Column, tiers: Tiers) -> Column:
    """Highest tier that either side reaches; t1 when both are below it."""
    return threshold_tier(F.greatest(buy, sell), tiers)
