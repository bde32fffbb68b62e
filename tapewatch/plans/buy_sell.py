"""Buy/sell monitor jobs: trailing three-minute buy and sell amounts per account.

On every trade of a watched account the monitor reports the account's summed
buy ('B') and sell ('S') amounts over the trailing horizon (180 s, both ends
included) and the highest tier either side reaches (50M / 100M / 300M).  The
tick form reports every second instead and lets idle accounts fall to zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEPLOYED_AMOUNT_TIERS, DEPLOYED_HORIZON_S, DEPLOYED_TICK_S
from ..operators import trailing
from . import inputs


def trailing_buy_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of every account with its trailing buy and sell sums."""
    return trailing.trailing_buy_sell(inputs.trades(spark, data_dir), DEPLOYED_HORIZON_S)


def buy_sell_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of a watched account with trailing sums and the tier reached."""
    return trailing.buy_sell_monitor(inputs.watched_trades(spark, data_dir), DEPLOYED_HORIZON_S,
                                     DEPLOYED_AMOUNT_TIERS)


def buy_sell_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy/sell monitor rows where either trailing side reaches the first tier."""
    return trailing.either_side_reaches(buy_sell_monitor(spark, data_dir), DEPLOYED_AMOUNT_TIERS.t1)


def buy_sell_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per second and watched account: trailing sums, falling to a final zero row."""
    return trailing.buy_sell_ticks(inputs.watched_trades(spark, data_dir), DEPLOYED_HORIZON_S,
                                   DEPLOYED_AMOUNT_TIERS, DEPLOYED_TICK_S)


def buy_sell_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched account, the largest trailing buy and sell amounts: for tier calibration."""
    return trailing.buy_sell_peaks(buy_sell_monitor(spark, data_dir))
