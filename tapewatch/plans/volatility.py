"""Volatility monitor jobs: price swings with a large share of running turnover.

The deployed monitor watches listed securities with 180 s windows sliding by
1 s, amplitude tiers 0.02 / 0.04 / 0.06 and share tiers 0.001 / 0.005 / 0.1.
The small deployment watches every security with amplitude tiers
0.20 / 0.21 / 0.22 and share tiers 0.05 / 0.2 / 0.4.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import (
    DEPLOYED_VOLATILITY_TIERS,
    DEPLOYED_WINDOW,
    SMALL_VOLATILITY_TIERS,
    SlidingWindow,
    VolatilityTiers,
)
from ..operators import volatility as vol
from . import inputs


def exact_volatility_alerts(quotes: DataFrame, window: SlidingWindow = DEPLOYED_WINDOW,
                            tiers: VolatilityTiers = DEPLOYED_VOLATILITY_TIERS,
                            mode: str = "cumulative") -> DataFrame:
    """Alerts over already narrowed quotes, with the exact ratio parts."""
    return vol.volatility_alerts(vol.running_turnover(quotes, window, mode), tiers)


def sliding_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and 180 s window: last time, turnover, low and high price."""
    return vol.sliding_quote_stats(inputs.quotes(spark, data_dir), DEPLOYED_WINDOW)


def _running(spark, data_dir, mode):
    return vol.report_running_turnover(vol.running_turnover(inputs.quotes(spark, data_dir), DEPLOYED_WINDOW, mode))


def running_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running turnover total, window share and amplitude (cumulative total)."""
    return _running(spark, data_dir, "cumulative")


def running_turnover_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """As running_turnover, with the total adding up overlapping windows."""
    return _running(spark, data_dir, "overlap")


def running_turnover_slide_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """As running_turnover, with share one over the number of windows so far."""
    return _running(spark, data_dir, "slide_count")


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed volatility monitor over watched securities."""
    return vol.report_volatility_alerts(exact_volatility_alerts(inputs.watched_quotes(spark, data_dir)))


def volatility_alerts_all_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small deployment's volatility monitor over every security."""
    return vol.report_volatility_alerts(
        exact_volatility_alerts(inputs.quotes(spark, data_dir), DEPLOYED_WINDOW, SMALL_VOLATILITY_TIERS)
    )


def volatility_alerts_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed volatility alerts with the overlapping-window total."""
    return vol.report_volatility_alerts(
        exact_volatility_alerts(inputs.watched_quotes(spark, data_dir), mode="overlap")
    )


def volatility_alerts_slide_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed volatility alerts with share one over the window count so far."""
    return vol.report_volatility_alerts(
        exact_volatility_alerts(inputs.watched_quotes(spark, data_dir), mode="slide_count")
    )


def peak_quote_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, the largest 180 s price amplitude and when it first occurred."""
    return vol.peak_quote_amplitude(vol.running_turnover(inputs.quotes(spark, data_dir), DEPLOYED_WINDOW))


def volatility_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility alert windows and alerted securities per tier pair, all securities."""
    alerts = exact_volatility_alerts(inputs.quotes(spark, data_dir), DEPLOYED_WINDOW, SMALL_VOLATILITY_TIERS)
    return vol.volatility_tier_summary(alerts)
