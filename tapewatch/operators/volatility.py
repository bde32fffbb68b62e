"""Volatility monitoring: price swings together with bursts of turnover.

Per security and sliding window, the monitor needs the window's turnover and
price range, and a running turnover total to measure the window's share of
it.  Three definitions of the running total are supported:

``cumulative``
    all turnover of the security before the window end (the intended one);
``overlap``
    the sum of the turnover of all the security's windows so far, so each
    quote counts once per window that holds it;
``slide_count``
    no total: the share is one over the number of non-empty windows so far.

Running totals are window functions per security over pane-level rows, whose
number is bounded by the time span (one pane per second), not by the number
of quotes, so a busy security does not make a large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import SlidingWindow, VolatilityTiers
from ..functions.measures import amplitude_parts, ratio_at_least, ratio_below, ratio_double, ratio_order, ratio_tier
from .windows import PANE, explode_panes, to_panes

MODES = ("cumulative", "overlap", "slide_count")


def _panes(quotes: DataFrame, window: SlidingWindow) -> DataFrame:
    return to_panes(quotes, ["sec_code"], window, [
        F.max("ts").alias("last_ts"),
        F.sum("turnover").alias("turnover"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ])


def _stats_from_panes(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    out = explode_panes(panes, ["sec_code"], window, [
        F.max("last_ts").alias("last_ts"),
        F.sum("turnover").alias("turnover"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ])
    return out.select(
        "window_end", "sec_code", "last_ts", F.col("turnover").cast("decimal(28,4)").alias("turnover"),
        "low", "high",
    )


def sliding_quote_stats(quotes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Per security and window: last time, summed turnover, lowest and highest price.

    Columns: window_end, sec_code, last_ts, turnover, low, high.
    """
    return _stats_from_panes(_panes(quotes, window), window)


def running_turnover(quotes: DataFrame, window: SlidingWindow, mode: str = "cumulative") -> DataFrame:
    """Window stats with the running total, share and amplitude, exact parts kept.

    Columns: window_end, sec_code, turnover, total (or windows for
    ``slide_count``), share_num, share_den, amp_num, amp_den.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    panes = _panes(quotes, window)
    stats = _stats_from_panes(panes, window)
    amp_num, amp_den = amplitude_parts(F.col("low"), F.col("high"))
    by_sec = Window.partitionBy("sec_code")
    if mode == "cumulative":
        # Quotes of pane q precede every window end >= (q + 1) * pane size.
        pane_rows = panes.select(
            "sec_code", ((F.col(PANE) + 1) * F.lit(window.pane_s)).alias("_t"),
            F.col("turnover").alias("_contrib"), F.lit(None).cast("timestamp").alias("window_end"),
            F.lit(None).cast("decimal(28,4)").alias("turnover"),
            F.lit(None).cast("decimal(12,4)").alias("low"), F.lit(None).cast("decimal(12,4)").alias("high"),
        )
        window_rows = stats.select(
            "sec_code", F.unix_seconds("window_end").alias("_t"),
            F.lit(0).cast("decimal(18,4)").alias("_contrib"), "window_end", "turnover", "low", "high",
        )
        frame = by_sec.orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        out = (
            pane_rows.unionByName(window_rows)
            .withColumn("total", F.sum("_contrib").over(frame).cast("decimal(38,4)"))
            .where(F.col("window_end").isNotNull())
        )
    else:
        frame = by_sec.orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        if mode == "overlap":
            out = stats.withColumn("total", F.sum("turnover").over(frame).cast("decimal(38,4)"))
        else:
            out = stats.withColumn("windows", F.count(F.lit(1)).over(frame))
    if mode == "slide_count":
        share_num, share_den = F.lit(1).cast("decimal(1,0)"), F.col("windows").cast("decimal(20,0)")
        measure = [F.col("windows")]
    else:
        share_num, share_den = F.col("turnover"), F.col("total")
        measure = [F.col("total")]
    return out.select(
        "window_end", "sec_code", "turnover", *measure,
        share_num.alias("share_num"), share_den.alias("share_den"),
        amp_num.alias("amp_num"), amp_den.alias("amp_den"),
    )


def report_running_turnover(exact: DataFrame) -> DataFrame:
    """Public columns of running turnover: shares and amplitudes as doubles."""
    measure = "windows" if "windows" in exact.columns else "total"
    return exact.select(
        "window_end", "sec_code", "turnover", measure,
        ratio_double(F.col("share_num"), F.col("share_den")).alias("share"),
        ratio_double(F.col("amp_num"), F.col("amp_den")).alias("amplitude"),
    )


def mode_column(rows: DataFrame) -> list[str]:
    """The name of the column that tells several modes apart, if rows have one."""
    return [c for c in rows.columns if c == "mode"]


def volatility_alerts(exact: DataFrame, tiers: VolatilityTiers) -> DataFrame:
    """Windows with share in [s1, cap) and amplitude >= a1, compared exactly.

    Keeps the exact parts so that alert lines can round from exact ratios, and
    the column ``mode`` if there is one.
    """
    sn, sd, an, ad = (F.col(c) for c in ("share_num", "share_den", "amp_num", "amp_den"))
    keep = (
        ratio_at_least(sn, sd, tiers.share.t1)
        & ratio_below(sn, sd, tiers.share_cap)
        & ratio_at_least(an, ad, tiers.amplitude.t1)
    )
    return exact.where(keep).select(
        *mode_column(exact), "window_end", "sec_code", "share_num", "share_den", "amp_num", "amp_den",
        ratio_double(sn, sd).alias("share"),
        ratio_tier(sn, sd, tiers.share).alias("share_threshold"),
        ratio_double(an, ad).alias("amplitude"),
        ratio_tier(an, ad, tiers.amplitude).alias("amplitude_threshold"),
    )


def report_volatility_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select(*mode_column(alerts), "window_end", "sec_code", "share", "share_threshold", "amplitude",
                         "amplitude_threshold")


def peak_quote_amplitude(exact: DataFrame) -> DataFrame:
    """Per security, the largest amplitude and the earliest window reaching it.

    Amplitudes are ranked exactly, whatever the prices.
    """
    rank_key = F.struct(ratio_order(F.col("amp_num"), F.col("amp_den")).alias("a"), (-F.unix_micros("window_end")).alias("t"))
    best = F.struct(ratio_double(F.col("amp_num"), F.col("amp_den")).alias("amplitude"),
                    F.col("window_end").alias("window_end"))
    return exact.groupBy("sec_code").agg(F.max_by(best, rank_key).alias("_best")).select(
        "sec_code", F.col("_best.amplitude").alias("peak_amplitude"),
        F.col("_best.window_end").alias("peak_window_end"),
    )


def volatility_tier_summary(alerts: DataFrame) -> DataFrame:
    """Daily alert windows and distinct securities per (share tier, amplitude tier).

    ``alerts`` are volatility alert rows; the date is the market date (UTC+8)
    of the window end.
    """
    from ..functions.text import market_date

    return alerts.groupBy(market_date(F.col("window_end")).alias("trade_date"), "share_threshold",
                          "amplitude_threshold").agg(
        F.count(F.lit(1)).alias("alert_windows"), F.count_distinct("sec_code").alias("securities"))
