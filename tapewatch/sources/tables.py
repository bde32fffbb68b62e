"""Batch readers for the feed tables.

A data folder holds one Parquet table per name.  Readers select only the
columns the jobs use, so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Names of the tables a surveillance data folder holds.
TRADE_MESSAGES = "trade_messages"
QUOTE_MESSAGES = "quote_messages"
FEED_LINES = "feed_lines"
CONSUMER_OFFSETS = "consumer_offsets"
WATCHED_ACCOUNTS = "watched_accounts"
WATCHED_SECURITIES = "watched_securities"

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
ENVELOPE_SCHEMA = (
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade-transfer topic in envelope form."""
    return read_table(spark, data_dir, TRADE_MESSAGES)


def quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote-snapshot topic in envelope form."""
    return read_table(spark, data_dir, QUOTE_MESSAGES)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat feed files waiting to be published: file_name, line_no, line."""
    return read_table(spark, data_dir, FEED_LINES)


def consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit history of consumer read positions."""
    return read_table(spark, data_dir, CONSUMER_OFFSETS)


def watched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WATCHED_ACCOUNTS)


def watched_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WATCHED_SECURITIES)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file (or folder) as one row per line, in a column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files of a folder that an earlier run may have written; no rows if it has not."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
