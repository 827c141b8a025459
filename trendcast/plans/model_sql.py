"""Reference SQL (DuckDB dialect) for scoring with stored network weights."""

from trendcast.plans.daily_sql import ASOF_EXAMPLES, ASOF_ROWS, BARS, BEFORE_AND_AFTER_RUN, POSITION_ROWS, SERIES
from trendcast.plans.feed_sql import POSTS
from trendcast.plans.ticks_sql import INTRADAY_ASOF_EXAMPLES, MINUTE_BUCKET, MINUTE_SERIES

# Dense layers as dot products of each example with each unit's weight row.
NETWORK = r""",
w AS (SELECT DISTINCT basket, layer, unit, w, b FROM net_weights),
h1 AS (SELECT e.basket, e.{key}, list(greatest(list_dot_product(e.features, w.w) + w.b, 0) ORDER BY w.unit) AS h
       FROM {examples} e JOIN w ON w.basket = e.basket AND w.layer = 0 GROUP BY e.basket, e.{key}),
h2 AS (SELECT h1.basket, h1.{key}, list(greatest(list_dot_product(h1.h, w.w) + w.b, 0) ORDER BY w.unit) AS h
       FROM h1 JOIN w ON w.basket = h1.basket AND w.layer = 1 GROUP BY h1.basket, h1.{key}),
lg AS (SELECT h2.basket, h2.{key}, list(list_dot_product(h2.h, w.w) + w.b ORDER BY w.unit) AS logits
       FROM h2 JOIN w ON w.basket = h2.basket AND w.layer = 2 GROUP BY h2.basket, h2.{key}),
scored AS (SELECT e.*, lg.logits, CASE WHEN lg.logits[2] > lg.logits[1] THEN 1 ELSE 0 END AS predicted
           FROM {examples} e JOIN lg USING (basket, {key}))
"""

DAILY_SCORED = "WITH " + BARS + SERIES + POSITION_ROWS + NETWORK.replace("{examples}", "examples").replace("{key}", "r")

EXAMPLE_LOGITS = DAILY_SCORED + "SELECT basket, r, logits FROM scored"

SCORE_EXAMPLES = DAILY_SCORED + "SELECT basket, r, as_of_ts, predicted, result FROM scored"

MODEL_SAVE_LOAD = SCORE_EXAMPLES

BASKET_LOSS = DAILY_SCORED + r"""
SELECT basket, count(*) AS n,
       avg(greatest(logits[1], logits[2])
           + ln(exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
           - CASE WHEN result = 1 THEN logits[2] ELSE logits[1] END) AS loss
FROM scored GROUP BY basket
"""

INTRADAY_SCORED = "WITH " + MINUTE_SERIES + SERIES + POSITION_ROWS + NETWORK.replace("{examples}", "examples").replace("{key}", "r")

SCORE_AND_PUBLISH = INTRADAY_SCORED + r"""
SELECT basket, strftime(stamp_ts, '%Y-%m-%d %H:%M:%S') AS date, predicted AS predict, result, price,
       row_number() OVER (PARTITION BY basket ORDER BY r DESC)::INTEGER AS seq
FROM scored
"""

FEED_APPEND = (
    SCORE_AND_PUBLISH.replace("SELECT basket, strftime(stamp_ts", ", pub AS (SELECT basket, strftime(stamp_ts", 1)
    .replace("FROM scored\n", "FROM scored)\n", 1)
    .replace(INTRADAY_SCORED, INTRADAY_SCORED + "," + POSTS, 1)
    + r"""
SELECT basket, date, predict, result, price FROM pub
WHERE (basket, strptime(date, '%Y-%m-%d %H:%M:%S')) NOT IN (SELECT (basket, ts) FROM feed)
"""
)

# Two publishers with the same records leave what one would.
PUBLISH_CONCURRENTLY = FEED_APPEND + "UNION ALL SELECT basket, date, predict, result, price FROM feed"

ASOF_SCORED = (
    "WITH "
    + MINUTE_SERIES
    + SERIES
    + ASOF_ROWS
    + NETWORK.replace("{examples}", "asof_ex").replace("{key}", "as_of_ts")
)

SCORE_ASOF_EXAMPLES = ASOF_SCORED + r"""
SELECT s.basket, s.as_of_ts, a.close, s.predicted AS predict, s.result, s.price
FROM scored s JOIN anchors a USING (basket, as_of_ts)
"""

# The same from the trades that came in time for live bars.
LIVE_ASOF_SCORED = ASOF_SCORED.replace("FROM clean GROUP", f"FROM clean WHERE recv_ts <= {MINUTE_BUCKET} + INTERVAL 11 MINUTE GROUP")

CORRECT_PREDICTIONS = f"""
WITH live AS ({LIVE_ASOF_SCORED} SELECT * FROM scored),
final AS ({ASOF_SCORED} SELECT s.*, a.close FROM scored s JOIN anchors a USING (basket, as_of_ts))
SELECT f.basket, f.as_of_ts, f.close, l.predicted AS live_predict, f.predicted AS predict, f.result, f.price,
       l.predicted IS DISTINCT FROM f.predicted AS changed
FROM final f LEFT JOIN live l USING (basket, as_of_ts)
WHERE l.basket IS NULL OR l.features != f.features OR l.result IS DISTINCT FROM f.result OR l.price IS DISTINCT FROM f.price
"""

FORECAST_NEW_DAYS = "WITH " + BEFORE_AND_AFTER_RUN + NETWORK.replace("{examples}", "n_asof_ex").replace("{key}", "as_of_ts") + r"""
SELECT s.basket, s.as_of_ts, a.close, s.predicted AS predict, s.result, s.price
FROM scored s JOIN n_anchors a USING (basket, as_of_ts) LEFT JOIN cut USING (basket)
WHERE cut.c IS NULL OR s.as_of_ts > cut.c
"""

BASKET_VOTE = f"""
WITH scored AS ({SCORE_ASOF_EXAMPLES}),
targets AS (SELECT DISTINCT basket, symbol AS target FROM baskets WHERE is_target)
SELECT target, as_of_ts, count(*) AS n_baskets, count(*) FILTER (predict = 1) AS n_up,
       CAST(2 * count(*) FILTER (predict = 1) > count(*) AS INT) AS vote,
       max(close) AS close, max(result) AS result, max(price) AS price
FROM scored JOIN targets USING (basket)
GROUP BY target, as_of_ts
"""

# Everything but the predicted class, which depends on the training.
DATED_MODEL_ROWS = f"""
WITH scored AS (
  SELECT e.*, date_trunc('week', as_of_ts)::TIMESTAMP AS saved_at, features[10 * pos + 1] AS close
  FROM ({INTRADAY_ASOF_EXAMPLES}) e JOIN (SELECT DISTINCT basket, pos FROM baskets WHERE is_target) USING (basket)),
learned AS (
  SELECT v.basket, v.saved_at, count(*) AS n_train
  FROM (SELECT DISTINCT basket, saved_at FROM scored) v JOIN ({ASOF_EXAMPLES}) t
    ON t.basket = v.basket AND t.label_ts < v.saved_at AND t.result IS NOT NULL
  GROUP BY v.basket, v.saved_at)
SELECT basket, as_of_ts, saved_at, n_train, close, result, price FROM scored JOIN learned USING (basket, saved_at)
"""

# All but the new networks' loss, which depends on the training.
REPLACEMENT_ROWS = "WITH " + BARS + SERIES + ASOF_ROWS + r""",
placed AS (SELECT *, row_number() OVER (PARTITION BY basket ORDER BY as_of_ts DESC) > 20 AS learned FROM asof_ex WHERE result IS NOT NULL),
test AS (SELECT * FROM placed WHERE NOT learned)""" + NETWORK.replace("{examples}", "test").replace("{key}", "as_of_ts") + r""",
old AS (SELECT basket, avg(ln(exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2])))
                           + greatest(logits[1], logits[2]) - logits[result + 1]) AS old_loss FROM scored GROUP BY basket)
SELECT basket, count(*) FILTER (learned) AS n_train, count(*) FILTER (NOT learned) AS n_test, any_value(old_loss) AS old_loss
FROM placed LEFT JOIN old USING (basket) GROUP BY basket
"""
