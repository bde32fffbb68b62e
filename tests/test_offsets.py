"""Hand-worked read-position cases on small made-up commit histories."""

from __future__ import annotations

import datetime as dt

from tapewatch.operators import offsets

T0 = dt.datetime(2026, 3, 5, 8, 0, tzinfo=dt.timezone.utc)


def env(spark, rows):
    """rows: (topic, partition, offset, seconds after T0)."""
    data = [(t, p, o, T0 + dt.timedelta(seconds=s)) for t, p, o, s in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp")


def commits(spark, rows):
    """rows: (group, topic, partition, offset, seconds after T0)."""
    data = [(g, t, p, o, T0 + dt.timedelta(seconds=s)) for g, t, p, o, s in rows]
    return spark.createDataFrame(data, "group_id string, topic string, partition int, offset long, "
                                       "committed_at timestamp")


MESSAGES = [("t", 0, o, o) for o in range(10, 20)] + [("t", 1, o, o) for o in range(5, 8)] + \
           [("q", 0, o, o) for o in range(0, 3)]


def test_resume_positions_saved_expired_and_reset(spark):
    bounds = offsets.partition_bounds(env(spark, MESSAGES))
    history = commits(spark, [
        ("g1", "t", 0, 12, 1), ("g1", "t", 0, 15, 2), ("g1", "t", 0, 14, 2),  # tie at 2 s: larger offset wins
        ("g1", "t", 1, 3, 1),                                                  # below earliest 5: expired
        ("g2", "t", 0, 30, 1),                                                 # no position for partition 1
        ("g3", "q", 0, 99, 1),                                                 # beyond the end is kept
    ])
    got = {(r.group_id, r.topic, r.partition): (r.start_offset, r.reason)
           for r in offsets.resume_positions(history, bounds).collect()}
    assert got == {
        ("g1", "t", 0): (15, "saved"), ("g1", "t", 1): (5, "expired"),
        ("g2", "t", 0): (10, "reset"), ("g2", "t", 1): (5, "reset"),
        ("g3", "q", 0): (99, "saved"),
    }


def test_consumer_lag_counts_retained_records(spark):
    bounds = offsets.partition_bounds(env(spark, MESSAGES))
    history = commits(spark, [("g1", "t", 1, 3, 1), ("g1", "t", 0, 18, 1), ("g1", "x", 0, 1, 1)])
    got = {(r.topic, r.partition): (r.saved_offset, r.end_offset, r.lag, r.retained_lag)
           for r in offsets.consumer_lag(history, bounds).collect()}
    assert got == {("t", 1): (3, 8, 5, 3), ("t", 0): (18, 20, 2, 2)}


def test_late_records_across_offset_blocks(spark):
    rows = [("t", 0, 0, 100), ("t", 0, 1, 50), ("t", 0, 2, 39), ("t", 0, 3, 200), ("t", 0, 4, 140),
            ("t", 0, 5, 139), ("t", 0, 5, 139), ("t", 1, 0, 0), ("t", 1, 1, -61)]
    for block in (1, 2, 1_000_000):
        got = {(r.partition, r.offset): r.lateness_ms
               for r in offsets.late_records(env(spark, rows), 60, block).collect()}
        assert got == {(0, 2): 61_000, (0, 5): 61_000, (1, 1): 61_000}
