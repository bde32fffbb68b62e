"""Parsing of raw topic records into typed trades and quotes.

A record is a distinct (topic, partition, offset).  Redelivered copies of a
record are identical rows, so records are deduplicated after parsing, on the
narrow typed columns, which keeps the value strings out of the shuffle.  The
deduplication is a ``distinct`` of the whole narrow row: a hash aggregation
with no buffers, partially applied before the shuffle.  Fields are located
by literal separator search, without building arrays.

Each record is either valid or rejected with the first reason that applies:
``null_value``, ``short_line`` (too few fields) or ``bad_number`` (a numeric
field that is not a plain decimal, or does not fit its type).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fields import has_fields, nth_field, to_decimal
from ..functions.measures import trade_amount

RECORD_KEY = ["topic", "partition", "offset"]
REJECT_COLUMNS = ["topic", "partition", "offset", "ts", "value", "reason"]

TRADE_MIN_FIELDS = 9
QUOTE_MIN_FIELDS = 15


class RejectedRecordError(ValueError):
    """Raised in strict mode when a record fails parsing."""


def _reason(value: Column, min_fields: int, numbers: list[Column]) -> Column:
    bad = F.lit(False)
    for n in numbers:
        bad = bad | n.isNull()
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~has_fields(value, min_fields), F.lit("short_line"))
        .when(bad, F.lit("bad_number"))
    )


def classify_trades(messages: DataFrame) -> DataFrame:
    """Every trade message with its typed fields and reject reason (null if valid)."""
    v = F.col("value")
    price = to_decimal(nth_field(v, 7), 12, 4)
    quantity = to_decimal(nth_field(v, 8), 16, 4)
    return messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value",
        nth_field(v, 1).alias("sec_code"),
        nth_field(v, 3).alias("account"),
        nth_field(v, 4).alias("side"),
        price.alias("price"),
        quantity.alias("quantity"),
        _reason(v, TRADE_MIN_FIELDS, [price, quantity]).alias("reason"),
    )


def classify_quotes(messages: DataFrame) -> DataFrame:
    """Every quote message with its typed fields and reject reason (null if valid)."""
    v = F.col("value")
    turnover = to_decimal(nth_field(v, 9), 18, 4)
    price = to_decimal(nth_field(v, 14), 12, 4)
    return messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value",
        nth_field(v, 1).alias("sec_code"),
        turnover.alias("turnover"),
        price.alias("price"),
        _reason(v, QUOTE_MIN_FIELDS, [turnover, price]).alias("reason"),
    )


def valid_trades(classified: DataFrame, dedupe: bool, *more: str) -> DataFrame:
    """Those of the classified trades that are valid, with their amount."""
    valid = classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "ts", *more, "account", "side", "price", "quantity")
    if dedupe:
        valid = valid.distinct()
    return valid.withColumn("amount", trade_amount(F.col("price"), F.col("quantity")))


def valid_quotes(classified: DataFrame, dedupe: bool) -> DataFrame:
    """Those of the classified quotes that are valid."""
    valid = classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "ts", "sec_code", "turnover", "price"
    )
    return valid.distinct() if dedupe else valid


def _rejects(classified: DataFrame, dedupe: bool) -> DataFrame:
    rejects = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return rejects.distinct() if dedupe else rejects


def parse_trades(messages: DataFrame, dedupe: bool = True, more: Sequence[str] = ()) -> DataFrame:
    """Valid trades, one per distinct record.

    Columns: topic, partition, offset, ts, account, side, price, quantity,
    amount.  Account and side are verbatim; amount = price x quantity exactly.
    ``more`` adds sec_code, the security code verbatim, or value, the whole line.
    """
    return valid_trades(classify_trades(messages), dedupe, *more)


def trade_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Trade records that fail parsing, with the first reason that applies."""
    return _rejects(classify_trades(messages), dedupe)


def parse_quotes(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid quote snapshots, one per distinct record."""
    return valid_quotes(classify_quotes(messages), dedupe)


def quote_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quote records that fail parsing, with the first reason that applies."""
    return _rejects(classify_quotes(messages), dedupe)


def ensure_no_rejects(rejects: DataFrame) -> None:
    """Strict mode: fail on the first rejected record."""
    first = rejects.limit(1).collect()
    if first:
        r = first[0]
        raise RejectedRecordError(
            f"{r['reason']} at {r['topic']}/{r['partition']}/{r['offset']}: {r['value']!r}"
        )


def quality_counts(classified: DataFrame) -> DataFrame:
    """Per topic partition: raw rows, distinct records, redeliveries and outcomes.

    ``classified`` holds every raw row with its reject reason (null if valid).
    Rows are first reduced per record (map-side), then counted per partition.
    """
    per_record = classified.groupBy("topic", "partition", "offset", "reason").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    counts = per_record.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == "null_value").alias("null_value"),
        F.count_if(F.col("reason") == "short_line").alias("short_line"),
        F.count_if(F.col("reason") == "bad_number").alias("bad_number"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    return counts.select(
        "topic", "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
        "null_value", "short_line", "bad_number", "valid",
    )
