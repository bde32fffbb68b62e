"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one self-contained statement over the feed tables registered
as views under their table names.  Tests run the same job in Spark and the
statement in DuckDB and compare the results row for row.  The statements are
written for clarity, not speed: sliding windows copy every row to each of its
window ends.
"""

from __future__ import annotations

# Plain decimal number pattern, matched against the whole field.
_NUM = r"'-?[0-9]+(\.[0-9]+)?'"

# Valid trades, one per distinct (topic, partition, offset).
TRADES_CTE = f"""
trade_records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM trade_messages
),
trade_classified AS (
  SELECT topic, "partition", "offset", ts, value, f[4] AS account, f[5] AS side, len(f) AS n,
         CASE WHEN regexp_full_match(f[8], {_NUM}) THEN TRY_CAST(f[8] AS DECIMAL(12,4)) END AS price,
         CASE WHEN regexp_full_match(f[9], {_NUM}) THEN TRY_CAST(f[9] AS DECIMAL(16,4)) END AS quantity
  FROM (SELECT *, string_split(value, '^|') AS f FROM trade_records)
),
trade_checked AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN n < 9 THEN 'short_line'
                 WHEN price IS NULL OR quantity IS NULL THEN 'bad_number' END AS reason
  FROM trade_classified
),
trades AS (
  SELECT topic, "partition", "offset", ts, account, side, price, quantity,
         CAST(price * quantity AS DECIMAL(29,8)) AS amount
  FROM trade_checked WHERE reason IS NULL
)"""

# Valid quote snapshots, one per distinct (topic, partition, offset).
QUOTES_CTE = f"""
quote_records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM quote_messages
),
quote_classified AS (
  SELECT topic, "partition", "offset", ts, value, f[2] AS sec_code, len(f) AS n,
         CASE WHEN regexp_full_match(f[10], {_NUM}) THEN TRY_CAST(f[10] AS DECIMAL(18,4)) END AS turnover,
         CASE WHEN regexp_full_match(f[15], {_NUM}) THEN TRY_CAST(f[15] AS DECIMAL(12,4)) END AS price
  FROM (SELECT *, string_split(value, '^|') AS f FROM quote_records)
),
quote_checked AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN n < 15 THEN 'short_line'
                 WHEN turnover IS NULL OR price IS NULL THEN 'bad_number' END AS reason
  FROM quote_classified
),
quotes AS (
  SELECT topic, "partition", "offset", ts, sec_code, turnover, price FROM quote_checked WHERE reason IS NULL
)"""

WATCHED_TRADES_CTE = """
watched_trades AS (
  SELECT * FROM trades WHERE account IN (SELECT line FROM watched_accounts)
)"""

WATCHED_QUOTES_CTE = """
watched_quotes AS (
  SELECT * FROM quotes WHERE sec_code IN (SELECT line FROM watched_securities)
)"""


def _sliding_amount_cte(source: str) -> str:
    # Each trade belongs to the 180 windows ending in (ts, ts + 180 s], on whole seconds.
    return f"""
sliding_amount AS (
  SELECT make_timestamp(e * 1000000) AS window_end, account, side, sum(amount) AS amount
  FROM {source}, generate_series(epoch_us(ts) // 1000000 + 1, epoch_us(ts) // 1000000 + 180) AS g(e)
  GROUP BY ALL
)"""


def _tier(x: str, t1: str, t2: str, t3: str) -> str:
    return f"CASE WHEN {x} >= {t3} THEN {t3} WHEN {x} >= {t2} THEN {t2} ELSE {t1} END"


PARSE_TRADES_SQL = f"WITH {TRADES_CTE} SELECT * FROM trades"

TRADE_REJECTS_SQL = f"""WITH {TRADES_CTE}
SELECT topic, "partition", "offset", ts, value, reason FROM trade_checked WHERE reason IS NOT NULL"""

PARSE_QUOTES_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes"

QUOTE_REJECTS_SQL = f"""WITH {QUOTES_CTE}
SELECT topic, "partition", "offset", ts, value, reason FROM quote_checked WHERE reason IS NOT NULL"""

WATCHLIST_IDS_SQL = """
SELECT DISTINCT 'accounts' AS list, line AS id FROM watched_accounts
UNION ALL
SELECT DISTINCT 'securities' AS list, line AS id FROM watched_securities"""

WATCHED_TRADES_SQL = f"WITH {TRADES_CTE}, {WATCHED_TRADES_CTE} SELECT * FROM watched_trades"

WATCHED_QUOTES_SQL = f"WITH {QUOTES_CTE}, {WATCHED_QUOTES_CTE} SELECT * FROM watched_quotes"

SLIDING_AMOUNT_SQL = f"WITH {TRADES_CTE}, {_sliding_amount_cte('trades')} SELECT * FROM sliding_amount"

AMOUNT_ALERTS_SQL = f"""WITH {TRADES_CTE}, {WATCHED_TRADES_CTE}, {_sliding_amount_cte('watched_trades')}
SELECT window_end, account, side, amount,
       CAST({_tier('amount', '50000000', '100000000', '300000000')} AS DECIMAL(18,2)) AS threshold
FROM sliding_amount WHERE amount >= 50000000"""

RESENT_TRADE_ALERTS_SQL = f"""WITH {TRADES_CTE}, {WATCHED_TRADES_CTE},
lines AS (SELECT w.*, c.value FROM watched_trades w JOIN trade_checked c USING (topic, "partition", "offset")),
once AS (SELECT account, side, amount, value, min(ts) AS ts FROM lines GROUP BY ALL),
{_sliding_amount_cte('lines')}, restated AS (WITH {_sliding_amount_cte('once')} SELECT * FROM sliding_amount),
compared AS (
  SELECT a.window_end, a.account, a.side, a.amount, coalesce(r.amount, 0) AS restated_amount
  FROM sliding_amount a LEFT JOIN restated r USING (window_end, account, side)
)
SELECT window_end, account, side, amount, restated_amount,
       CASE WHEN amount >= 50000000 THEN {_tier('amount', '50000000', '100000000', '300000000')} END AS threshold,
       CASE WHEN restated_amount >= 50000000
            THEN {_tier('restated_amount', '50000000', '100000000', '300000000')} END AS restated_threshold
FROM compared WHERE amount <> restated_amount AND greatest(amount, restated_amount) >= 50000000"""

AMOUNT_ALERTS_ALL_ACCOUNTS_SQL = f"""WITH {TRADES_CTE}, {_sliding_amount_cte('trades')}
SELECT window_end, account, side, amount,
       CAST({_tier('amount', '5000000', '8000000', '10000000')} AS DECIMAL(18,2)) AS threshold
FROM sliding_amount WHERE amount >= 5000000"""

PEAK_SLIDING_AMOUNT_SQL = f"""WITH {TRADES_CTE}, {_sliding_amount_cte('trades')}
SELECT account, side, max(amount) AS peak_amount,
       min(window_end) FILTER (WHERE amount = peak) AS peak_window_end, count(*) AS windows
FROM (SELECT *, max(amount) OVER (PARTITION BY account, side) AS peak FROM sliding_amount)
GROUP BY account, side"""

AMOUNT_TIER_SUMMARY_SQL = f"""WITH {TRADES_CTE}, {_sliding_amount_cte('trades')},
alerts AS (
  SELECT window_end, account,
         CAST({_tier('amount', '5000000', '8000000', '10000000')} AS DECIMAL(18,2)) AS threshold
  FROM sliding_amount WHERE amount >= 5000000
)
SELECT CAST(window_end + INTERVAL 8 HOUR AS DATE) AS trade_date, threshold,
       count(*) AS alert_windows, count(DISTINCT account) AS accounts
FROM alerts GROUP BY ALL"""


def _sliding_buy_sell_cte(source: str) -> str:
    return f"""
sliding_buy_sell AS (
  SELECT make_timestamp(e * 1000000) AS window_end, account,
         sum(CASE WHEN side = 'B' THEN amount ELSE 0 END) AS buy,
         sum(CASE WHEN side = 'S' THEN amount ELSE 0 END) AS sell
  FROM {source}, generate_series(epoch_us(ts) // 1000000 + 1, epoch_us(ts) // 1000000 + 180) AS g(e)
  GROUP BY ALL
)"""


SLIDING_BUY_SELL_SQL = f"WITH {TRADES_CTE}, {_sliding_buy_sell_cte('trades')} SELECT * FROM sliding_buy_sell"

EITHER_SIDE_ALERTS_SQL = f"""WITH {TRADES_CTE}, {WATCHED_TRADES_CTE}, {_sliding_buy_sell_cte('watched_trades')}
SELECT window_end, account, buy, sell,
       CAST({_tier('greatest(buy, sell)', '50000000', '100000000', '300000000')} AS DECIMAL(18,2)) AS threshold
FROM sliding_buy_sell WHERE buy >= 50000000 OR sell >= 50000000"""


# Per security and window end: window stats over valid quotes.
SLIDING_QUOTE_STATS_CTE = """
sliding_quote_stats AS (
  SELECT to_timestamp(e) AS window_end, sec_code, max(ts) AS last_ts, sum(turnover) AS turnover,
         min(price) AS low, max(price) AS high
  FROM quotes, generate_series(epoch_us(ts) // 1000000 + 1, epoch_us(ts) // 1000000 + 180) AS g(e)
  GROUP BY ALL
)"""

# Running total of all turnover before each window end (cumulative mode).
_CUMULATIVE_CTE = """
quote_cumulative AS (
  SELECT sec_code, ts, sum(turnover) OVER (PARTITION BY sec_code ORDER BY ts
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM quotes
),
running AS (
  SELECT s.*, c.total FROM sliding_quote_stats s
  ASOF JOIN quote_cumulative c ON s.sec_code = c.sec_code AND s.window_end > c.ts
)"""

_OVERLAP_CTE = """
running AS (
  SELECT *, sum(turnover) OVER (PARTITION BY sec_code ORDER BY window_end
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM sliding_quote_stats
)"""

_SLIDE_COUNT_CTE = """
running AS (
  SELECT *, count(*) OVER (PARTITION BY sec_code ORDER BY window_end
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS windows,
         CAST(1 AS DECIMAL(1,0)) AS one
  FROM sliding_quote_stats
)"""

_AMPLITUDE = ("CAST(high - low AS DOUBLE) / CAST(CASE WHEN low = 0 THEN 1 ELSE abs(low) END AS DOUBLE)")
_AMP_DEN = "CASE WHEN low = 0 THEN 1 ELSE abs(low) END"


def _running_cte(mode: str) -> str:
    return {"cumulative": _CUMULATIVE_CTE, "overlap": _OVERLAP_CTE, "slide_count": _SLIDE_COUNT_CTE}[mode]


def _share_parts(mode: str) -> tuple[str, str]:
    return ("one", "windows") if mode == "slide_count" else ("turnover", "total")


def _running_sql(mode: str, source_cte: str = "") -> str:
    num, den = _share_parts(mode)
    measure = "windows" if mode == "slide_count" else "total"
    return f"""WITH {QUOTES_CTE}, {SLIDING_QUOTE_STATS_CTE}, {_running_cte(mode)}
SELECT window_end, sec_code, turnover, {measure},
       CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END AS share,
       {_AMPLITUDE} AS amplitude
FROM running"""


def _ge(num: str, den: str, bound: str) -> str:
    return (f"(CASE WHEN {den} > 0 THEN {num} >= {bound} * {den} "
            f"WHEN {den} < 0 THEN {num} <= {bound} * {den} ELSE false END)")


def _lt(num: str, den: str, bound: str) -> str:
    return (f"(CASE WHEN {den} > 0 THEN {num} < {bound} * {den} "
            f"WHEN {den} < 0 THEN {num} > {bound} * {den} ELSE false END)")


def _ratio_tier(num: str, den: str, t1: str, t2: str, t3: str) -> str:
    return (f"CAST(CASE WHEN {_ge(num, den, t3)} THEN {t3} WHEN {_ge(num, den, t2)} THEN {t2} "
            f"ELSE {t1} END AS DECIMAL(10,4))")


def _volatility_sql(mode: str, watched: bool, amp=("0.02", "0.04", "0.06"),
                    share=("0.001", "0.005", "0.1")) -> str:
    num, den = _share_parts(mode)
    stats_source = "watched_quotes" if watched else "quotes"
    ctes = f"{QUOTES_CTE}, {WATCHED_QUOTES_CTE}" if watched else QUOTES_CTE
    stats = SLIDING_QUOTE_STATS_CTE.replace("FROM quotes,", f"FROM {stats_source},")
    running = _running_cte(mode).replace("FROM quotes\n", f"FROM {stats_source}\n")
    return f"""WITH {ctes}, {stats}, {running}
SELECT window_end, sec_code,
       CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) AS share,
       {_ratio_tier(num, den, *share)} AS share_threshold,
       {_AMPLITUDE} AS amplitude,
       {_ratio_tier('(high - low)', _AMP_DEN, *amp)} AS amplitude_threshold
FROM running
WHERE {_ge(num, den, share[0])} AND {_lt(num, den, '0.999')} AND {_ge('(high - low)', _AMP_DEN, amp[0])}"""


SLIDING_QUOTE_STATS_SQL = f"WITH {QUOTES_CTE}, {SLIDING_QUOTE_STATS_CTE} SELECT * FROM sliding_quote_stats"
RUNNING_TURNOVER_SQL = _running_sql("cumulative")
RUNNING_TURNOVER_OVERLAP_SQL = _running_sql("overlap")
RUNNING_TURNOVER_SLIDE_COUNT_SQL = _running_sql("slide_count")
VOLATILITY_ALERTS_SQL = _volatility_sql("cumulative", True)
VOLATILITY_ALERTS_OVERLAP_SQL = _volatility_sql("overlap", True)
VOLATILITY_ALERTS_SLIDE_COUNT_SQL = _volatility_sql("slide_count", True)
VOLATILITY_MODES_STREAM_SQL = f"""
SELECT 'overlap' AS mode, * FROM ({VOLATILITY_ALERTS_OVERLAP_SQL})
UNION ALL SELECT 'slide_count', * FROM ({VOLATILITY_ALERTS_SLIDE_COUNT_SQL})"""
VOLATILITY_ALERTS_ALL_SECURITIES_SQL = _volatility_sql(
    "cumulative", False, amp=("0.20", "0.21", "0.22"), share=("0.05", "0.2", "0.4"))

PEAK_QUOTE_AMPLITUDE_SQL = f"""WITH {QUOTES_CTE}, {SLIDING_QUOTE_STATS_CTE},
amp AS (SELECT sec_code, window_end, {_AMPLITUDE} AS amplitude FROM sliding_quote_stats)
SELECT sec_code, amplitude AS peak_amplitude, window_end AS peak_window_end
FROM (SELECT *, row_number() OVER (PARTITION BY sec_code ORDER BY amplitude DESC, window_end) AS rn FROM amp)
WHERE rn = 1"""


def _trailing_sql(source: str) -> str:
    # Per trade: same-account sums over [ts - 180 s, ts], both ends included.
    return f"""
SELECT t.topic, t."partition", t."offset", t.ts, t.account,
       (SELECT coalesce(sum(u.amount), 0) FROM {source} u WHERE u.account = t.account AND u.side = 'B'
          AND u.ts BETWEEN t.ts - INTERVAL 180 SECOND AND t.ts) AS buy,
       (SELECT coalesce(sum(u.amount), 0) FROM {source} u WHERE u.account = t.account AND u.side = 'S'
          AND u.ts BETWEEN t.ts - INTERVAL 180 SECOND AND t.ts) AS sell
FROM {source} t"""


_BS_TIER = _tier("greatest(buy, sell)", "50000000", "100000000", "300000000")

TRAILING_BUY_SELL_SQL = f"WITH {TRADES_CTE} {_trailing_sql('trades')}"

BUY_SELL_MONITOR_SQL = f"""WITH {TRADES_CTE}, {WATCHED_TRADES_CTE}, monitor AS ({_trailing_sql('watched_trades')})
SELECT *, CAST({_BS_TIER} AS DECIMAL(18,2)) AS threshold FROM monitor"""

BUY_SELL_THRESHOLD_ALERTS_SQL = f"""WITH {TRADES_CTE}, {WATCHED_TRADES_CTE}, monitor AS ({_trailing_sql('watched_trades')})
SELECT *, CAST({_BS_TIER} AS DECIMAL(18,2)) AS threshold FROM monitor
WHERE buy >= 50000000 OR sell >= 50000000"""

BUY_SELL_TICKS_SQL = f"""WITH {TRADES_CTE}, {WATCHED_TRADES_CTE},
spans AS (
  SELECT account, side, amount, (epoch_us(ts) + 999999) // 1000000 AS lo,
         (epoch_us(ts) + 180000000) // 1000000 AS hi
  FROM watched_trades
),
live AS (
  SELECT account, tick, sum(CASE WHEN side = 'B' THEN amount ELSE 0 END) AS buy,
         sum(CASE WHEN side = 'S' THEN amount ELSE 0 END) AS sell
  FROM spans, generate_series(lo, hi) AS g(tick) GROUP BY ALL
),
closing AS (
  SELECT DISTINCT l.account, l.tick + 1 AS tick FROM live l
  WHERE NOT EXISTS (SELECT 1 FROM live m WHERE m.account = l.account AND m.tick = l.tick + 1)
)
SELECT to_timestamp(tick) AS tick_ts, account, buy, sell, CAST({_BS_TIER} AS DECIMAL(18,2)) AS threshold FROM live
UNION ALL
SELECT to_timestamp(tick), account, 0, 0, CAST(50000000 AS DECIMAL(18,2)) FROM closing"""


FEED_QUALITY_REPORT_SQL = f"""WITH {TRADES_CTE}, {QUOTES_CTE},
raw AS (
  SELECT topic, "partition", count(*) AS n_rows FROM trade_messages GROUP BY ALL
  UNION ALL SELECT topic, "partition", count(*) FROM quote_messages GROUP BY ALL
),
checked AS (
  SELECT topic, "partition", "offset", reason FROM trade_checked
  UNION ALL SELECT topic, "partition", "offset", reason FROM quote_checked
)
SELECT r.topic, r."partition", r.n_rows AS "rows", count(*) AS records, r.n_rows - count(*) AS redelivered,
       count(*) FILTER (WHERE reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE reason = 'short_line') AS short_line,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE reason IS NULL) AS valid
FROM raw r JOIN checked c USING (topic, "partition")
GROUP BY r.topic, r."partition", r.n_rows"""

_ENVELOPES = """
envelopes AS (
  SELECT topic, "partition", "offset", "timestamp" FROM trade_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM quote_messages
),
bounds AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM envelopes GROUP BY ALL
),
saved AS (
  SELECT group_id, topic, "partition", arg_max("offset", (committed_at, "offset")) AS saved_offset,
         max(committed_at) AS committed_at
  FROM consumer_offsets GROUP BY ALL
)"""

OFFSET_MANIFEST_SQL = f"""WITH {_ENVELOPES}
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records,
       concat_ws('-', "partition", min("offset"), max("offset") + 1) AS segment
FROM envelopes GROUP BY topic, "partition"
"""

PARTITION_END_OFFSETS_SQL = f"""WITH {_ENVELOPES}
SELECT topic, "partition", max("offset") + 1 AS end_offset FROM envelopes GROUP BY ALL"""

LATE_RECORDS_SQL = f"""WITH {_ENVELOPES},
recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM envelopes),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM recs
)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prev) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM prior WHERE epoch_us(prev) - epoch_us("timestamp") > 60000000"""

CONSUMER_LAG_SQL = f"""WITH {_ENVELOPES}
SELECT s.group_id, s.topic, s."partition", s.saved_offset, s.committed_at, b.end_offset,
       b.end_offset - s.saved_offset AS lag,
       b.end_offset - greatest(s.saved_offset, b.earliest) AS retained_lag
FROM saved s JOIN bounds b USING (topic, "partition")"""

_RESUME_CTE = """
resume AS (
  SELECT g.group_id, b.topic, b."partition", b.earliest, s.saved_offset,
         bool_and(s.saved_offset IS NOT NULL) OVER (PARTITION BY g.group_id, b.topic) AS complete
  FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets) g
  JOIN bounds b USING (topic)
  LEFT JOIN saved s ON s.group_id = g.group_id AND s.topic = b.topic AND s."partition" = b."partition"
),
positions AS (
  SELECT group_id, topic, "partition",
         CASE WHEN complete AND saved_offset >= earliest THEN saved_offset ELSE earliest END AS start_offset,
         CASE WHEN NOT complete THEN 'reset' WHEN saved_offset >= earliest THEN 'saved' ELSE 'expired' END AS reason
  FROM resume
)"""

RESUME_POSITIONS_SQL = f"WITH {_ENVELOPES}, {_RESUME_CTE} SELECT * FROM positions"

ARCHIVE_RESUME_SQL = f"""WITH {_ENVELOPES}, {_RESUME_CTE}
SELECT p.topic, p."partition", p.start_offset, b.end_offset,
       (SELECT count(DISTINCT e."offset") FROM envelopes e WHERE e.topic = p.topic
          AND e."partition" = p."partition" AND e."offset" >= p.start_offset) AS records
FROM positions p JOIN bounds b USING (topic, "partition") WHERE p.group_id = 'landing_b'"""

ARCHIVE_NEW_GROUP_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM trade_messages
  UNION SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM quote_messages),
bounds AS (
  SELECT topic, "partition", min("offset") AS least, max("offset") + 1 AS end_offset,
         max("offset") FILTER (WHERE "timestamp" < TIMESTAMPTZ '2026-03-05 16:00:00+00') + 1 AS held
  FROM records GROUP BY ALL),
starts AS (
  SELECT 'smallest' AS reset, topic, "partition", least AS start_offset, end_offset FROM bounds
  UNION ALL SELECT 'largest', topic, "partition", coalesce(held, least), end_offset FROM bounds)
SELECT s.*, (SELECT count(DISTINCT r."offset") FROM records r WHERE r.topic = s.topic
               AND r."partition" = s."partition" AND r."offset" >= s.start_offset) AS records
FROM starts s"""

FEED_LINE_COUNTS_SQL = """
SELECT 'a' AS text, count(*) FILTER (WHERE contains(line, 'a')) AS lines FROM feed_lines
UNION ALL SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM feed_lines"""

FEED_LINES_CONTAINING_SQL = "SELECT file_name, line_no, line FROM feed_lines WHERE contains(line, 'NaN')"

PUBLISH_FEED_FILES_SQL = """
SELECT file_name, line_no,
       CASE WHEN starts_with(file_name, 'xfer_') THEN 'trade_transfer' ELSE 'quote_snapshot' END AS topic,
       CASE WHEN starts_with(file_name, 'xfer_') THEN string_split(line, '^|')[4]
            ELSE string_split(line, '^|')[2] END AS key,
       line AS value
FROM feed_lines
WHERE NOT regexp_full_match(line, '\\s*') AND (starts_with(file_name, 'xfer_') OR starts_with(file_name, 'snap_'))"""


# Market-time clock text: UTC+8, 12-hour clock, milliseconds.
def _clock(ts: str) -> str:
    return f"strftime(CAST({ts} AS TIMESTAMP) + INTERVAL 8 HOUR, '%I:%M:%S.%g')"


def _money(x: str) -> str:
    return f"CAST(CAST(round({x}, 2) AS DECIMAL(38,2)) AS VARCHAR)"


AMOUNT_ALERT_LINES_SQL = f"""WITH alerts AS ({AMOUNT_ALERTS_SQL})
SELECT window_end, account, side,
       concat_ws('|', {_clock('window_end')}, '(' || account || ',' || side || ')', {_money('amount')},
                 {_money('threshold')}) AS line
FROM alerts"""

AMOUNT_ALERT_TABLE_SQL = f"""WITH lines AS ({AMOUNT_ALERT_LINES_SQL})
SELECT string_split(line, '|')[1] AS warn_time, string_split(line, '|')[2] AS warn_obj,
       string_split(line, '|')[3] AS warn_amt, string_split(line, '|')[4] AS threshold_amt
FROM lines"""

EXPORT_ALERTS_TO_DATABASE_SQL = AMOUNT_ALERT_TABLE_SQL

VOLATILITY_ALERT_LINES_SQL = f"""WITH alerts AS ({VOLATILITY_ALERTS_SQL})
SELECT window_end, sec_code,
       concat_ws('|', {_clock('window_end')}, sec_code, printf('%.4f', share),
                 CAST(share_threshold AS VARCHAR), printf('%.4f', amplitude),
                 CAST(amplitude_threshold AS VARCHAR)) AS line
FROM alerts"""

VOLATILITY_ALERT_TABLE_SQL = f"""WITH lines AS ({VOLATILITY_ALERT_LINES_SQL})
SELECT string_split(line, '|')[1] AS warn_time, string_split(line, '|')[2] AS warn_obj,
       string_split(line, '|')[3] AS warn_pct, string_split(line, '|')[4] AS thresh_pct,
       string_split(line, '|')[5] AS warn_rate, string_split(line, '|')[6] AS thresh_rate
FROM lines"""

BUY_SELL_REPORT_LINES_SQL = f"""WITH monitor AS ({BUY_SELL_MONITOR_SQL})
SELECT topic, "partition", "offset",
       concat_ws('|', {_clock('ts')}, account, {_money('buy')}, {_money('sell')}, {_money('threshold')}) AS line
FROM monitor"""


# Every distinct record of both topics as the archive lands it (null value as '').
ARCHIVE_STREAM_SQL = """
SELECT DISTINCT topic, "partition", "offset", coalesce(value, '') AS value, '2026-03-05' AS trad_date
FROM (SELECT topic, "partition", "offset", value FROM trade_messages
      UNION ALL SELECT topic, "partition", "offset", value FROM quote_messages)"""

ARCHIVE_REPLAY_SQL = ARCHIVE_STREAM_SQL

# A record lands on the first day if its partition then held one stamped before midnight at its offset or behind it.
ARCHIVE_DAILY_LANDING_SQL = """
WITH records AS (
  SELECT topic, "partition", "offset", value, "timestamp" FROM trade_messages
  UNION ALL SELECT topic, "partition", "offset", value, "timestamp" FROM quote_messages
), days AS (
  SELECT *, max("offset") FILTER (WHERE epoch_us("timestamp") < epoch_us(TIMESTAMP '2026-03-05 16:00:00'))
            OVER (PARTITION BY topic, "partition") AS last_held FROM records
)
SELECT DISTINCT topic, "partition", "offset", coalesce(value, '') AS value,
       CASE WHEN "offset" <= last_held THEN '2026-03-05' ELSE '2026-03-06' END AS trad_date
FROM days"""

# Published feed lines as the archive returns them.
FEED_ARCHIVE_ROUND_TRIP_SQL = """
SELECT CASE WHEN starts_with(file_name, 'xfer_') THEN 'trade_transfer' ELSE 'quote_snapshot' END AS topic,
       line AS value, '2026-03-09' AS trad_date
FROM feed_lines
WHERE NOT regexp_full_match(line, '\\s*') AND (starts_with(file_name, 'xfer_') OR starts_with(file_name, 'snap_'))"""


VOLATILITY_TIER_SUMMARY_SQL = f"""WITH alerts AS ({VOLATILITY_ALERTS_ALL_SECURITIES_SQL})
SELECT CAST(window_end + INTERVAL 8 HOUR AS DATE) AS trade_date, share_threshold, amplitude_threshold,
       count(*) AS alert_windows, count(DISTINCT sec_code) AS securities
FROM alerts GROUP BY ALL"""

BUY_SELL_PEAKS_SQL = f"""WITH monitor AS ({BUY_SELL_MONITOR_SQL})
SELECT account, max(buy) AS peak_buy, arg_min(ts, (-buy, ts)) AS peak_buy_ts,
       max(sell) AS peak_sell, arg_min(ts, (-sell, ts)) AS peak_sell_ts, count(*) AS trades
FROM monitor GROUP BY account"""
