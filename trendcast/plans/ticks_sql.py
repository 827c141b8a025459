"""Reference SQL (DuckDB dialect) for the trade jobs.

Exact statements of what each job returns, over the input tables registered
as views under their own names. For the two estimating jobs the SQL gives
the exact values the estimates are checked against.
"""

from trendcast.plans.daily_sql import ASOF_ROWS, BARS, POSITION_ROWS, SERIES

CLEAN = r"""
flagged AS (
  SELECT *, upper(trim(symbol)) AS sym,
         coalesce(price IS NOT NULL AND NOT isnan(price) AND price > 0 AND qty IS NOT NULL AND qty > 0, false) AS valid
  FROM ticks
),
best AS (
  SELECT trade_id, sym AS symbol, ts, price, qty, venue, recv_ts FROM flagged WHERE valid
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY recv_ts) = 1
),
copies AS (SELECT trade_id, count(*) AS n_copies FROM ticks GROUP BY trade_id),
clean AS (SELECT b.*, c.n_copies FROM best b JOIN copies c USING (trade_id))
"""

CLEAN_TICKS = "WITH " + CLEAN + "SELECT * FROM clean"

# The streaming cleaner emits the same trades, without the copy count.
STREAM_CLEAN_TICKS = "WITH " + CLEAN + "SELECT trade_id, symbol, ts, price, qty, venue, recv_ts FROM clean"

TICK_QUALITY_REPORT = r"""
SELECT upper(trim(symbol)) AS symbol, ts::DATE AS day, count(*) AS n_rows,
       count(DISTINCT trade_id) AS n_trades, count(*) - count(DISTINCT trade_id) AS n_repeats,
       count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price <= 0) AS n_bad_price,
       count(*) FILTER (WHERE qty IS NULL OR qty <= 0) AS n_bad_qty,
       count(*) FILTER (WHERE recv_ts > ts + INTERVAL 60 SECOND) AS n_late,
       count(*) FILTER (WHERE hour(ts) * 60 + minute(ts) < 570 OR hour(ts) * 60 + minute(ts) >= 960) AS n_off_hours,
       count(DISTINCT symbol) AS n_spellings
FROM ticks GROUP BY 1, 2
"""


def bars_body(bucket: str) -> str:
    """Bars of the clean trades by ``bucket``, an expression of ``ts``."""
    return f"""
SELECT symbol, bucket AS ts,
       first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_id) AS close, sum(qty)::BIGINT AS volume, count(*) AS n_trades
FROM (SELECT *, {bucket} AS bucket FROM clean) GROUP BY symbol, bucket
"""


MINUTE_BUCKET = "date_trunc('minute', ts)"
SIX_HOUR_BUCKET = "time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMP '2000-01-01 00:00:00')"
DAY_BUCKET = "date_trunc('day', ts)"

MINUTE_BARS = "WITH " + CLEAN + bars_body(MINUTE_BUCKET)
CORRECT_MINUTE_BARS = "WITH " + CLEAN + f""",
corrected AS ({bars_body(MINUTE_BUCKET)}),
late AS (
  SELECT symbol, bucket AS ts, count(*) FILTER (late) AS n_late, last(price ORDER BY ts, trade_id) FILTER (NOT late) AS live_close
  FROM (SELECT *, {MINUTE_BUCKET} AS bucket, recv_ts > {MINUTE_BUCKET} + INTERVAL 11 MINUTE AS late FROM clean) GROUP BY symbol, bucket
)
SELECT * FROM corrected JOIN late USING (symbol, ts) WHERE n_late > 0
"""
SIX_HOUR_BARS = "WITH " + CLEAN + bars_body(SIX_HOUR_BUCKET)
DAILY_BARS_FROM_TICKS = "WITH " + CLEAN + bars_body(DAY_BUCKET)

DAILY_CLOSE_RECONCILIATION = (
    "WITH "
    + BARS
    + ","
    + CLEAN
    + ", tbars AS ("
    + bars_body(DAY_BUCKET)
    + r""")
SELECT v.symbol, v.ts, v.close AS vendor_close, t.close AS tick_close, t.close - v.close AS diff,
       CASE WHEN v.close IS NULL OR v.close = 0 THEN NULL ELSE (t.close - v.close) / v.close END AS rel_diff,
       t.n_trades
FROM bars v JOIN tbars t USING (symbol, ts)
"""
)

EXACT_PRICE_QUANTILES = (
    "WITH "
    + CLEAN
    + r""",
ranked AS (SELECT symbol, ts::DATE AS day, price,
                  row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY price) AS rn,
                  count(*) OVER (PARTITION BY symbol, ts::DATE) AS n
           FROM clean)
SELECT symbol, day,
       min(price) FILTER (WHERE rn * 1000 >= n * 500) AS p50,
       min(price) FILTER (WHERE rn * 1000 >= n * 900) AS p90,
       min(price) FILTER (WHERE rn * 1000 >= n * 990) AS p99,
       count(*) AS n_trades
FROM ranked GROUP BY symbol, day
"""
)

EXACT_DISTINCT_TRADES = r"""
SELECT upper(trim(symbol)) AS symbol, ts::DATE AS day, count(DISTINCT trade_id) AS n_trades, count(*) AS n_rows
FROM ticks GROUP BY 1, 2
"""

MINUTE_SERIES = (
    CLEAN
    + r""",
bars AS (SELECT symbol, date_trunc('minute', ts) AS ts, last(price ORDER BY ts, trade_id) AS close FROM clean GROUP BY 1, 2)
"""
)

INTRADAY_EXAMPLES = "WITH " + MINUTE_SERIES + SERIES + POSITION_ROWS + "SELECT * FROM examples"
INTRADAY_ASOF_EXAMPLES = "WITH " + MINUTE_SERIES + SERIES + ASOF_ROWS + "SELECT * FROM asof_ex"

# The 152-column layout: time as text, one column per feature, the label.
EXPORT_EXAMPLES_WIDE = (
    "WITH "
    + MINUTE_SERIES
    + SERIES
    + POSITION_ROWS
    + "SELECT basket, strftime(stamp_ts, '%Y-%m-%d %H:%M:%S') AS timestamp, "
    + ", ".join(f'features[{i + 1}] AS "{i}"' for i in range(150))
    + ", result FROM examples"
)
