"""Alert rendering and delivery jobs.

Monitors render their rows as pipe-delimited lines (market-time clock, amounts
with two decimals, ratios with four), write them to the job's alert folder,
and expose the folder as a SQL table.  The export job copies the alert folders
into database tables over JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import with_ratio_text
from ..functions.text import amount_alert_line, buy_sell_line, volatility_alert_line
from ..operators.volatility import mode_column
from ..session import run_folder
from ..sinks import alerts as sink
from . import amount, buy_sell, inputs, volatility

AMOUNT_ALERT_TABLE = "amount_alert_table"
VOLATILITY_ALERT_TABLE = "volatility_alert_table"
# Database targets of the export job; a database private to this process by default.
EXPORT_URL = "jdbc:derby:memory:tapewatch_alerts;create=true"
EXPORT_AMOUNT_TABLE = "AMOUNT_ALERTS"
EXPORT_VOLATILITY_TABLE = "VOLATILITY_ALERTS"


def render_amount_alerts(alerts: DataFrame) -> DataFrame:
    """Amount alert rows as lines ``time|(account,side)|amount|threshold``."""
    return alerts.select(
        "window_end", "account", "side",
        amount_alert_line(F.col("window_end"), F.col("account"), F.col("side"), F.col("amount"),
                          F.col("threshold")).alias("line"),
    )


def render_volatility_alerts(exact_alerts: DataFrame) -> DataFrame:
    """Volatility alerts as lines, share before amplitude, ratios rounded exactly."""
    texts = with_ratio_text(exact_alerts, "share_num", "share_den", 4, "_share")
    texts = with_ratio_text(texts, "amp_num", "amp_den", 4, "_amp")
    return texts.select(
        *mode_column(texts), "window_end", "sec_code",
        volatility_alert_line(F.col("window_end"), F.col("sec_code"), F.col("_share"), F.col("share_threshold"),
                              F.col("_amp"), F.col("amplitude_threshold")).alias("line"),
    )


def render_buy_sell(rows: DataFrame) -> DataFrame:
    """Buy/sell monitor rows as report lines ``time|account|buy|sell|threshold``."""
    return rows.select(
        "topic", "partition", "offset",
        buy_sell_line(F.col("ts"), F.col("account"), F.col("buy"), F.col("sell"), F.col("threshold")).alias("line"),
    )


def amount_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed amount monitor's alerts as pipe-delimited lines."""
    return render_amount_alerts(amount.amount_alerts(spark, data_dir))


def volatility_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed volatility monitor's alerts as pipe-delimited lines."""
    return render_volatility_alerts(volatility.exact_volatility_alerts(inputs.watched_quotes(spark, data_dir)))


def buy_sell_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buy/sell monitor's rows as pipe-delimited report lines."""
    return render_buy_sell(buy_sell.buy_sell_monitor(spark, data_dir))


def write_amount_alert_folder(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Run the amount monitor and write its alert lines to its folder."""
    folder = folder or run_folder(spark, "amount-alerts")
    sink.write_alert_lines(amount_alert_lines(spark, data_dir), folder)
    return folder


def write_volatility_alert_folder(spark: SparkSession, data_dir: str, folder: str | None = None) -> str:
    """Run the volatility monitor and write its alert lines to its folder."""
    folder = folder or run_folder(spark, "volatility-alerts")
    sink.write_alert_lines(volatility_alert_lines(spark, data_dir), folder)
    return folder


def amount_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the amount alert folder and expose it as a table of strings."""
    folder = write_amount_alert_folder(spark, data_dir)
    return sink.define_alert_table(spark, AMOUNT_ALERT_TABLE, folder, sink.AMOUNT_ALERT_COLUMNS)


def volatility_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the volatility alert folder and expose it as a table of strings."""
    folder = write_volatility_alert_folder(spark, data_dir)
    return sink.define_alert_table(spark, VOLATILITY_ALERT_TABLE, folder, sink.VOLATILITY_ALERT_COLUMNS)


def export_alert_folders(spark: SparkSession, amount_folder: str, volatility_folder: str, url: str = EXPORT_URL,
                         amount_table: str = EXPORT_AMOUNT_TABLE, volatility_table: str = EXPORT_VOLATILITY_TABLE,
                         properties: dict | None = None) -> DataFrame:
    """Copy both alert folders into database tables; return the amount table read back."""
    sink.export_to_database(sink.read_alert_folder(spark, amount_folder, sink.AMOUNT_ALERT_COLUMNS),
                            url, amount_table, properties)
    sink.export_to_database(sink.read_alert_folder(spark, volatility_folder, sink.VOLATILITY_ALERT_COLUMNS),
                            url, volatility_table, properties)
    return sink.read_database_table(spark, url, amount_table, properties)


def export_alerts_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both monitors, write their folders and copy them into the database.

    The export runs twice to show that it replaces what the tables held.
    """
    amount_folder = write_amount_alert_folder(spark, data_dir)
    volatility_folder = write_volatility_alert_folder(spark, data_dir)
    export_alert_folders(spark, amount_folder, volatility_folder)
    return export_alert_folders(spark, amount_folder, volatility_folder)
