"""Typed inputs every job starts from: parsed feeds and watchlists of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parse
from ..sources import tables
from ..sources.watchlist import keep_watched, watchlist_ids


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades, one per distinct record."""
    return parse.parse_trades(tables.trade_messages(spark, data_dir))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quote snapshots, one per distinct record."""
    return parse.parse_quotes(tables.quote_messages(spark, data_dir))


def account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist_ids(tables.watched_accounts(spark, data_dir))


def security_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist_ids(tables.watched_securities(spark, data_dir))


def watched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trades of watched accounts (exact string match)."""
    return keep_watched(trades(spark, data_dir), "account", account_ids(spark, data_dir))


def watched_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid snapshots of watched securities (exact string match)."""
    return keep_watched(quotes(spark, data_dir), "sec_code", security_ids(spark, data_dir))


def both_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both watchlists as (list, id): 'accounts' and 'securities'."""
    return account_ids(spark, data_dir).select(F.lit("accounts").alias("list"), "id").unionByName(
        security_ids(spark, data_dir).select(F.lit("securities").alias("list"), "id")
    )
