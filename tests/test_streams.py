"""Continuous jobs equal their batch forms, across a stop and a restart.

Each test writes small made-up envelope rows as a file topic in two parts,
runs the stream over the first part, stops, adds the rest and an
end-of-input marker, restarts on the same checkpoint and compares the sink
with the batch job over the same rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tapewatch.sources.tables import ENVELOPE_SCHEMA
from tapewatch.sources.topics import end_of_input_marker, read_file_topic
from tapewatch.streaming import common

BASE = dt.datetime(2026, 3, 5, 1, 30, tzinfo=dt.timezone.utc)


def at(s: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=s)


def trade(offset, s, account, side, price, qty, partition=0, topic="trade_transfer"):
    line = f"20260305^|000001^|010001^|{account}^|{side}^|09300000^|1^|{price}^|{qty}^|0^|"
    return (account, line, topic, partition, offset, at(s))


def quote(offset, s, turnover, price):
    line = "093000^|000003^|X^|1^|1^|1^|1^|1^|1^|" + f"{turnover}^|1^|1^|1^|1^|{price}"
    return ("000003", line, "quote_snapshot", 0, offset, at(s))


def run_in_two_parts(spark, tmp_path, first, second, build, marker=True):
    topic = str(tmp_path / "topic")
    checkpoint = str(tmp_path / "checkpoint")
    for rows, last in ((first, False), (second, True)):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        if last and marker:
            end_of_input_marker(spark).coalesce(1).write.mode("append").parquet(topic)
        df, on_batch = build(read_file_topic(spark, topic, 1))
        common.run_to_end(common.start(df, checkpoint, on_batch, {"availableNow": True}))
    return spark.createDataFrame(first + second, ENVELOPE_SCHEMA)


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id string")


G3 = [trade(1, 0, "A", "B", 100, 1), trade(2, 0, "A", "B", 50, 1), trade(3, 10, "A", "S", 250, 1),
      trade(3, 10, "A", "S", 250, 1),  # a redelivered copy
      trade(4, 180, "A", "B", 10, 1), trade(5, 191, "A", "B", 5, 1), trade(6, 100, "Z", "B", 7, 1)]


def test_state_has_no_more_parts_than_cores(spark):
    """Each part costs time in every micro-batch, so a session made for large shuffles does not set their number."""
    wide = spark.newSession()
    wide.conf.set("spark.sql.shuffle.partitions", "200")
    parts = int(common.state_session(wide).conf.get("spark.sql.shuffle.partitions"))
    assert parts == max(common.LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    wide.conf.set("spark.sql.shuffle.partitions", "3")
    assert common.state_session(wide).conf.get("spark.sql.shuffle.partitions") == "3"


def test_state_of_capped_batches_has_few_parts(spark):
    """A part costs the same time for a few records as for many."""
    wide = spark.newSession()
    wide.conf.set("spark.sql.shuffle.partitions", "200")
    assert common.state_session(wide, 2 * common.RECORDS_PER_PART).conf.get("spark.sql.shuffle.partitions") == "2"
    assert common.state_session(wide, 10**9).conf.get("spark.sql.shuffle.partitions") == common.state_session(wide) \
        .conf.get("spark.sql.shuffle.partitions")
