"""Flat feed files: line statistics and the records they publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import field, split_fields

TRADE_TOPIC = "trade_transfer"
QUOTE_TOPIC = "quote_snapshot"
# File name prefixes of trade files and quote files.
TRADE_FILE_PREFIX = "xfer_"
QUOTE_FILE_PREFIX = "snap_"
# Routing-key field of each record kind: account for trades, security for quotes.
TRADE_KEY_FIELD = 3
QUOTE_KEY_FIELD = 1


def line_counts(lines: DataFrame, texts: Sequence[str], column: str = "line") -> DataFrame:
    """Number of lines containing each text (case-sensitive), in one pass.

    Columns: text, lines.
    """
    counts = lines.agg(*[F.count_if(F.col(column).contains(t)).alias(f"_{i}") for i, t in enumerate(texts)])
    pairs = F.array(*[
        F.struct(F.lit(t).alias("text"), F.col(f"_{i}").alias("lines")) for i, t in enumerate(texts)
    ])
    return counts.select(F.inline(pairs))


def lines_containing(lines: DataFrame, text: str, column: str = "line") -> DataFrame:
    """Lines that contain ``text`` as a plain, case-sensitive substring."""
    return lines.where(F.col(column).contains(text))


def published_records(lines: DataFrame) -> DataFrame:
    """Records that publishing the feed files produces, one per non-blank line.

    The record kind comes from the file name; a file of neither kind is an
    error.  Columns: file_name, line_no, topic, key, value.
    """
    is_trade = F.col("file_name").startswith(TRADE_FILE_PREFIX)
    is_quote = F.col("file_name").startswith(QUOTE_FILE_PREFIX)
    fields = split_fields(F.col("line"))
    topic = F.when(is_trade, F.lit(TRADE_TOPIC)).when(is_quote, F.lit(QUOTE_TOPIC)) \
        .otherwise(F.raise_error(F.concat(F.lit("no topic for feed file "), "file_name")).cast("string"))
    key = F.when(is_trade, field(fields, TRADE_KEY_FIELD)).otherwise(field(fields, QUOTE_KEY_FIELD))
    return lines.where(~F.col("line").rlike(r"\A\s*\z")).select(
        "file_name", "line_no", topic.alias("topic"), key.alias("key"), F.col("line").alias("value")
    )
