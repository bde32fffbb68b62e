"""Column-level building blocks: field access, exact measures, tiers and text."""

from .fields import field, is_plain_decimal, split_fields, to_decimal
from .measures import (
    amplitude_parts,
    ratio_at_least,
    ratio_below,
    ratio_double,
    with_ratio_text,
    ratio_tier,
    trade_amount,
)
from .text import (
    alert_time,
    amount_alert_line,
    buy_sell_line,
    decimal_text,
    market_date,
    segment_name,
    volatility_alert_line,
)
from .tiers import either_side_tier, threshold_tier

__all__ = [
    "alert_time",
    "amount_alert_line",
    "amplitude_parts",
    "buy_sell_line",
    "decimal_text",
    "either_side_tier",
    "field",
    "is_plain_decimal",
    "market_date",
    "ratio_at_least",
    "ratio_below",
    "ratio_double",
    "with_ratio_text",
    "ratio_tier",
    "segment_name",
    "split_fields",
    "threshold_tier",
    "to_decimal",
    "trade_amount",
    "volatility_alert_line",
]
