"""Rendering of alert and report lines.

Lines are pipe-delimited.  Times show the market's local wall clock (UTC+8)
as ``hh:mm:ss.SSS`` on a 12-hour clock with no date or AM/PM marker, so
13:05:06.007 prints as ``01:05:06.007``.  Amounts print as exact decimals
rounded half away from zero.  Everything is built from integer and decimal
arithmetic, so the text does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MARKET_UTC_OFFSET_S


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def alert_time(ts: Column, utc_offset_s: int = MARKET_UTC_OFFSET_S) -> Column:
    """``hh:mm:ss.SSS`` of the local wall clock on a 12-hour clock (01 to 12)."""
    local_ms = F.floor((F.unix_micros(ts) + F.lit(utc_offset_s * 1_000_000)) / 1000).cast("long")
    ms_of_day = F.pmod(local_ms, F.lit(86_400_000))
    hour24 = (ms_of_day / 3_600_000).cast("long")
    hour12 = F.when(hour24 % 12 == 0, F.lit(12)).otherwise(hour24 % 12)
    minute = ((ms_of_day / 60_000).cast("long")) % 60
    second = ((ms_of_day / 1000).cast("long")) % 60
    milli = ms_of_day % 1000
    return F.concat(
        _two(hour12), F.lit(":"), _two(minute), F.lit(":"), _two(second), F.lit("."),
        F.lpad(milli.cast("string"), 3, "0"),
    )


def market_date(ts: Column, utc_offset_s: int = MARKET_UTC_OFFSET_S) -> Column:
    """Calendar date of an instant in market time."""
    local_s = F.floor((F.unix_micros(ts) + F.lit(utc_offset_s * 1_000_000)) / 1_000_000)
    return F.date_from_unix_date(F.floor(local_s / 86_400).cast("int"))


def decimal_text(x: Column, scale: int) -> Column:
    """Exact decimal rounded half away from zero to ``scale`` places, plain digits."""
    return F.round(x, scale).cast(f"decimal(38,{scale})").cast("string")


def amount_alert_line(ts: Column, account: Column, side: Column, amount: Column, threshold: Column) -> Column:
    """``time|(account,side)|amount|threshold`` with two decimals."""
    return F.concat_ws(
        "|",
        alert_time(ts),
        F.concat(F.lit("("), account, F.lit(","), side, F.lit(")")),
        decimal_text(amount, 2),
        decimal_text(threshold, 2),
    )


def volatility_alert_line(ts, sec_code, share_text, share_threshold, amplitude_text, amplitude_threshold) -> Column:
    """``time|sec_code|share|share threshold|amplitude|amplitude threshold``."""
    return F.concat_ws(
        "|",
        alert_time(ts),
        sec_code,
        share_text,
        decimal_text(share_threshold, 4),
        amplitude_text,
        decimal_text(amplitude_threshold, 4),
    )


def buy_sell_line(ts: Column, account: Column, buy: Column, sell: Column, threshold: Column) -> Column:
    """``time|account|buy|sell|threshold`` with two decimals."""
    return F.concat_ws(
        "|", alert_time(ts), account, decimal_text(buy, 2), decimal_text(sell, 2), decimal_text(threshold, 2)
    )


def segment_name(partition: Column, from_offset: Column, until_offset: Column) -> Column:
    """Archive segment name ``partition-from-until`` (until exclusive)."""
    return F.concat_ws("-", partition.cast("string"), from_offset.cast("string"), until_offset.cast("string"))
