"""Reference SQL (DuckDB dialect) for the feed jobs."""

POSTS = r"""
parsed AS (
  SELECT *, CASE
      WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(date), '%Y-%m-%d') END AS ts
  FROM feed_posts
),
valid_posts AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
records AS (
  SELECT basket, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS date,
         arg_max(predict, (posted_at, push_id)) AS predict_any,
         count(*) AS n_posts
  FROM valid_posts WHERE basket IN (SELECT basket FROM baskets) GROUP BY basket, ts
),
winners AS (
  SELECT basket, ts, predict, result, price FROM valid_posts WHERE basket IN (SELECT basket FROM baskets)
  QUALIFY row_number() OVER (PARTITION BY basket, ts ORDER BY posted_at DESC, push_id DESC) = 1
),
feed AS (
  SELECT r.basket, r.ts, r.date, w.predict, w.result, w.price, r.n_posts
  FROM records r JOIN winners w USING (basket, ts)
),
latest7 AS (
  SELECT basket, row_number() OVER (PARTITION BY basket ORDER BY ts DESC)::INTEGER AS slot, ts, predict, result, price
  FROM feed QUALIFY slot <= 7
),
aligned AS (
  SELECT b.basket, s.slot, m.ts AS master_ts, m.result AS actual, o.ts AS own_ts, o.predict AS predicted
  FROM (SELECT DISTINCT basket FROM latest7) b
  CROSS JOIN (SELECT unnest(range(1, 8))::INTEGER AS slot) s
  LEFT JOIN latest7 m ON m.basket = 'tech' AND m.slot = s.slot
  LEFT JOIN latest7 o ON o.basket = b.basket AND o.slot = s.slot
)
"""

FEED_RECORDS = "WITH " + POSTS + "SELECT * FROM feed"

CHRONOLOGICAL_FEED = "WITH " + POSTS + r"""
SELECT basket, ts, row_number() OVER (PARTITION BY basket ORDER BY ts)::INTEGER AS seq, predict, result, price FROM feed
"""

LATEST_PREDICTIONS = "WITH " + POSTS + "SELECT * FROM latest7"

ALIGN_FEEDS = "WITH " + POSTS + "SELECT * FROM aligned"

DIRECTION_BOARD = "WITH " + POSTS + r""",
cells AS (
  SELECT basket, slot,
         CASE WHEN master_ts IS NOT NULL THEN strftime(master_ts, '%H:%M') END AS time_cell,
         CASE WHEN slot = 1 THEN '--' WHEN master_ts IS NOT NULL THEN CASE WHEN actual = 1 THEN 'up' ELSE 'down' END END AS actual_cell,
         CASE WHEN own_ts IS NOT NULL THEN CASE WHEN predicted = 1 THEN 'up' ELSE 'down' END END AS predicted_cell
  FROM aligned
),
long AS (
  SELECT basket, slot, 'time' AS line, time_cell AS cell FROM cells
  UNION ALL SELECT basket, slot, 'actual', actual_cell FROM cells
  UNION ALL SELECT basket, slot, 'predicted', predicted_cell FROM cells
)
SELECT basket, line,
       max(cell) FILTER (WHERE slot = 7) AS c1, max(cell) FILTER (WHERE slot = 6) AS c2,
       max(cell) FILTER (WHERE slot = 5) AS c3, max(cell) FILTER (WHERE slot = 4) AS c4,
       max(cell) FILTER (WHERE slot = 3) AS c5, max(cell) FILTER (WHERE slot = 2) AS c6,
       max(cell) FILTER (WHERE slot = 1) AS c7
FROM long GROUP BY basket, line
"""

PRICE_SERIES = "WITH " + POSTS + "SELECT ts, price FROM feed WHERE basket = 'tech'"

FEED_DIRECTIONS = "WITH " + POSTS + r"""
SELECT basket, ts, strftime(ts, '%H:%M') AS hhmm,
       CASE WHEN result = 1 THEN 'up' ELSE 'down' END AS actual,
       CASE WHEN predict = 1 THEN 'up' ELSE 'down' END AS predicted
FROM feed
"""

FEED_HIT_RATE = "WITH " + POSTS + r"""
SELECT basket, count(*) AS n_records,
       count(*) FILTER (WHERE predict IS NOT NULL AND result IS NOT NULL) AS n,
       count(*) FILTER (WHERE predict IS NOT NULL AND result IS NOT NULL AND predict = result) AS hits,
       CASE WHEN count(*) FILTER (WHERE predict IS NOT NULL AND result IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE predict = result))::DOUBLE
                 / count(*) FILTER (WHERE predict IS NOT NULL AND result IS NOT NULL) END AS hit_rate
FROM feed GROUP BY basket
"""

FEED_REPOST_AUDIT = "WITH " + POSTS + r"""
SELECT basket, ts, count(*) AS n_posts, count(DISTINCT predict) AS n_predicts, count(DISTINCT predict) > 1 AS changed,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM valid_posts GROUP BY basket, ts HAVING count(*) >= 2
"""

FEED_DAILY_HIT_RATE = f"""
SELECT basket, CAST(ts AS DATE) AS day, count(*) AS n_records,
       count(*) FILTER (predict IS NOT NULL AND result IS NOT NULL) AS n,
       count(*) FILTER (predict = result) AS hits,
       count(*) FILTER (predict = result) / nullif(count(*) FILTER (predict IS NOT NULL AND result IS NOT NULL), 0) AS hit_rate
FROM ({FEED_RECORDS}) GROUP BY basket, day
"""

TRADE_ON_PREDICTIONS = f"""
WITH moves AS (
  SELECT basket, ts, coalesce(predict = 1, false) AS held,
         coalesce(price / lag(price) OVER (PARTITION BY basket ORDER BY ts), 1) AS move
  FROM ({FEED_RECORDS}) WHERE price > 0 AND NOT isnan(price)),
accounts AS (
  SELECT *, product(CASE WHEN held THEN move ELSE 1 END) OVER so_far AS value, product(move) OVER so_far AS hold_value
  FROM moves WINDOW so_far AS (PARTITION BY basket ORDER BY ts)),
falls AS (SELECT *, value / greatest(1, max(value) OVER (PARTITION BY basket ORDER BY ts)) AS fall FROM accounts),
worsts AS (SELECT *, min(fall) OVER (PARTITION BY basket ORDER BY ts) AS worst FROM falls)
SELECT basket, CAST(ts AS DATE) AS day, count(*) AS n_records, count(*) FILTER (held) AS n_held,
       arg_max(value, ts) AS value, arg_max(hold_value, ts) AS hold_value, arg_max(worst, ts) AS worst
FROM worsts GROUP BY basket, day
"""
