"""Hand-worked cases on small rows built here, including odd ones.

Times are seconds after 2026-03-05 00:00:00 UTC unless stated otherwise; all
rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapewatch.config import SlidingWindow, Tiers, VolatilityTiers
from tapewatch.functions.text import alert_time
from tapewatch.operators import offsets, parse, trailing
from tapewatch.operators import volatility as vol
from tapewatch.sources.watchlist import keep_watched

BASE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
BASE_S = int(BASE.timestamp())


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def trades_df(spark, rows):
    """rows: (seconds, account, side, price, quantity)."""
    data = [("t", 0, i, at(s), a, side, Decimal(str(p)), Decimal(str(q)))
            for i, (s, a, side, p, q) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "topic string, partition int, offset long, ts timestamp, account string, side string, "
              "price decimal(12,4), quantity decimal(16,4)")
    return df.withColumn("amount", F.col("price") * F.col("quantity"))


def ids_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def quotes_df(spark, rows):
    """rows: (seconds, turnover, price) for one security."""
    data = [("q", 0, i, at(s), "000003", Decimal(str(t)), Decimal(str(p))) for i, (s, t, p) in enumerate(rows)]
    return spark.createDataFrame(
        data, "topic string, partition int, offset long, ts timestamp, sec_code string, "
              "turnover decimal(18,4), price decimal(12,4)")


G2 = [(0.5, 100, 10.0), (1.5, 100, 10.5), (2.5, 200, 10.0), (3.5, 100, 10.2)]


@pytest.mark.parametrize("mode,shares", [
    ("cumulative", [1, 1, 0.75, 0.6, 0.2]),
    ("overlap", [1, 200 / 300, 0.5, 300 / 900, 0.1]),
    ("slide_count", [1, 0.5, 1 / 3, 0.25, 0.2]),
])
def test_share_modes_case_g2(spark, mode, shares):
    exact = vol.running_turnover(quotes_df(spark, G2), SlidingWindow(2, 1), mode)
    got = vol.report_running_turnover(exact).orderBy("window_end").collect()
    assert [int(r.window_end.timestamp()) - BASE_S for r in got] == [1, 2, 3, 4, 5]
    assert [r.share for r in got] == pytest.approx(shares)
    assert [r.amplitude for r in got] == pytest.approx([0, 0.05, 0.05, 0.02, 0])


def test_volatility_alerts_exact_case_g2(spark):
    tiers = VolatilityTiers(Tiers("0.02", "0.04", "0.06"), Tiers("0.05", "0.2", "0.4"))
    exact = vol.running_turnover(quotes_df(spark, G2), SlidingWindow(2, 1), "cumulative")
    ends = sorted(int(r.window_end.timestamp()) - BASE_S for r in vol.volatility_alerts(exact, tiers).collect())
    assert ends == [3, 4]  # window 4 has amplitude exactly 0.02, which doubles would lose
    for mode in ("overlap", "slide_count"):
        exact = vol.running_turnover(quotes_df(spark, G2), SlidingWindow(2, 1), mode)
        assert sorted(int(r.window_end.timestamp()) - BASE_S
                      for r in vol.volatility_alerts(exact, tiers).collect()) == [2, 3, 4]


def test_zero_low_price_amplitude(spark):
    exact = vol.running_turnover(quotes_df(spark, [(0.5, 10, 0), (0.7, 10, 5)]), SlidingWindow(1, 1))
    assert vol.report_running_turnover(exact).collect()[0].amplitude == 5.0


def test_trailing_buy_sell_case_g3(spark):
    trades = trades_df(spark, [(0, "A", "B", 100, 1), (0, "A", "B", 50, 1), (10, "A", "S", 250, 1),
                               (180, "A", "B", 10, 1), (191, "A", "B", 5, 1)])
    out = trailing.trailing_buy_sell(trades, 180).orderBy("offset").collect()
    assert [(r.buy, r.sell) for r in out] == [(150, 0), (150, 0), (150, 250), (160, 250), (15, 0)]


def test_trailing_spans_time_blocks(spark):
    rows = [(s * 37.0, "A", "B" if s % 2 else "S", 1, s + 1) for s in range(40)]
    trades = trades_df(spark, rows)
    got = {r.offset: (r.buy, r.sell) for r in trailing.trailing_buy_sell(trades, 100).collect()}
    for i, (s, _, side, _, q) in enumerate(rows):
        buy = sum(q2 for s2, _, sd2, _, q2 in rows if sd2 == "B" and s - 100 <= s2 <= s)
        sell = sum(q2 for s2, _, sd2, _, q2 in rows if sd2 == "S" and s - 100 <= s2 <= s)
        assert got[i] == (buy, sell)


def test_ticks_fall_to_zero(spark):
    trades = trades_df(spark, [(0, "A", "B", 100, 1), (0, "A", "B", 50, 1), (10, "A", "S", 250, 1),
                               (180, "A", "B", 10, 1), (191, "A", "B", 5, 1)])
    out = trailing.buy_sell_ticks(trades, 180, Tiers(100, 200, 300), 1)
    got = {int(r.tick_ts.timestamp()) - BASE_S: (r.buy, r.sell) for r in out.collect()}
    assert got[360] == (15, 0) and got[361] == (5, 0) and got[371] == (5, 0)
    assert got[372] == (0, 0) and max(got) == 372
    assert got[0] == (150, 0) and got[190] == (10, 250) and got[191] == (15, 0)


def test_parse_edge_cases(spark):
    rows = [
        ("t", 0, 1, "x^|x^|x^|000000003^|B^|x^|x^|10.50^|200", at(0)),
        ("t", 0, 2, "x^|x^|x^|000000003^|B^|x^|x^|10.50^|200^|^|", at(0)),  # trailing empty fields
        ("t", 0, 3, "x^|x^|x^| 00003^|b^|x^^|x^|1.5^|-3", at(0)),  # a lone caret inside a field
        ("t", 0, 4, "x^|x^|x^|3^|B", at(0)),  # short line
        ("t", 0, 5, "x^|x^|x^|3^|B^|x^|x^|NaN^|200", at(0)),
        ("t", 0, 6, "x^|x^|x^|3^|B^|x^|x^|1e3^|200", at(0)),
        ("t", 0, 7, "x^|x^|x^|3^|B^|x^|x^|^|200", at(0)),
        ("t", 0, 8, None, at(0)),
        ("t", 0, 1, "x^|x^|x^|000000003^|B^|x^|x^|10.50^|200", at(0)),  # a redelivered copy
    ]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, value string, timestamp timestamp")
    valid = {r.offset: r for r in parse.parse_trades(msgs).collect()}
    assert sorted(valid) == [1, 2, 3]
    assert valid[1].amount == Decimal("2100") and valid[3].account == " 00003" and valid[3].side == "b"
    assert valid[3].amount == Decimal("-4.5")
    rejects = {r.offset: r.reason for r in parse.trade_rejects(msgs).collect()}
    assert rejects == {4: "short_line", 5: "bad_number", 6: "bad_number", 7: "bad_number", 8: "null_value"}
    with pytest.raises(parse.RejectedRecordError):
        parse.ensure_no_rejects(parse.trade_rejects(msgs))


def test_watchlist_empty_none_and_duplicates(spark):
    trades = trades_df(spark, [(0, "A", "B", 1, 1), (1, " A", "B", 1, 1), (2, "B", "S", 1, 1)])
    assert keep_watched(trades, "account", ids_df(spark, [])).count() == 0
    assert keep_watched(trades, "account", None).count() == 3
    assert keep_watched(trades, "account", ids_df(spark, ["A", "A"])).count() == 1


def test_alert_time_twelve_hour_clock(spark):
    ts = dt.datetime(2026, 3, 5, 5, 5, 6, 7000, tzinfo=dt.timezone.utc)  # 13:05:06.007 in UTC+8
    midnight = dt.datetime(2026, 3, 5, 16, 0, 0, tzinfo=dt.timezone.utc)  # 00:00 local
    df = spark.createDataFrame([(ts,), (midnight,)], "ts timestamp")
    assert [r.t for r in df.select(alert_time(F.col("ts")).alias("t")).collect()] == ["01:05:06.007", "12:00:00.000"]


def test_manifest_segment(spark):
    rows = [("t", 0, o) for o in (5, 6, 7, 6)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = offsets.offset_manifest(df).collect()
    assert [(r.from_offset, r.until_offset, r.records, r.segment) for r in got] == [(5, 8, 3, "0-5-8")]


def test_window_and_tier_validation():
    with pytest.raises(ValueError):
        SlidingWindow(10, 20)
    with pytest.raises(ValueError):
        SlidingWindow(10, 0)
    with pytest.raises(ValueError):
        Tiers(3, 2, 1)


def test_line_counts_on_a_text_file(spark, tmp_path):
    from tapewatch.operators.feed import line_counts, lines_containing
    from tapewatch.sources.tables import read_text_lines

    path = tmp_path / "lines.txt"
    path.write_text("alpha\nBeta\nab\n\nNaN here\nnan there\n")  # made-up lines for the test
    lines = read_text_lines(spark, str(path))
    got = {r.text: r.lines for r in line_counts(lines, ["a", "b"]).collect()}
    assert got == {"a": 5, "b": 1}
    assert [r.line for r in lines_containing(lines, "NaN").collect()] == ["NaN here"]
