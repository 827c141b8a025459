"""Reference SQL (DuckDB dialect) for the daily-history jobs.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what the job of the same name returns. Tests run both
and compare rows. The SQL is written for clarity, not speed.
"""

# Typed lines of the stored vendor files, and one bar per symbol and day.
LINES = r"""
{name}_raw AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, file_name, line_no, fetched_at,
         coalesce(timestamp = 'timestamp', false) AS is_header,
         CASE WHEN regexp_matches(trim(timestamp), '^\d{4}-\d{2}-\d{2}$')
              THEN try_strptime(trim(timestamp), '%Y-%m-%d') END AS ts,
         CASE WHEN isnan(try_cast(trim(open) AS DOUBLE)) OR isinf(try_cast(trim(open) AS DOUBLE)) THEN NULL ELSE try_cast(trim(open) AS DOUBLE) END AS open,
         CASE WHEN isnan(try_cast(trim(high) AS DOUBLE)) OR isinf(try_cast(trim(high) AS DOUBLE)) THEN NULL ELSE try_cast(trim(high) AS DOUBLE) END AS high,
         CASE WHEN isnan(try_cast(trim(low) AS DOUBLE)) OR isinf(try_cast(trim(low) AS DOUBLE)) THEN NULL ELSE try_cast(trim(low) AS DOUBLE) END AS low,
         CASE WHEN isnan(try_cast(trim(close) AS DOUBLE)) OR isinf(try_cast(trim(close) AS DOUBLE)) THEN NULL ELSE try_cast(trim(close) AS DOUBLE) END AS close,
         try_cast(trim(volume) AS BIGINT) AS volume
  FROM {table}
),
{name} AS (SELECT *, NOT is_header AND ts IS NOT NULL AS is_bar FROM {name}_raw)
"""


def lines_cte(table: str = "daily_quotes", name: str = "qlines") -> str:
    """CTEs typing the lines of one raw vendor table under the given name."""
    return LINES.replace("{table}", table).replace("{name}", name)


BARS = lines_cte() + r""",
bars AS (
  SELECT symbol, ts, open, high, low, close, volume FROM qlines WHERE is_bar
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no) = 1
)
"""

INGEST_DAILY_HISTORY = "WITH " + BARS + "SELECT * FROM bars"

# Written as vendor CSV files and read back, the bars come out unchanged.
BARS_CSV_ROUNDTRIP = INGEST_DAILY_HISTORY

DAILY_LOAD_REPORT = "WITH " + BARS + r""",
body AS (SELECT * FROM qlines WHERE NOT is_header),
per_day AS (SELECT symbol, ts, count(*) AS k FROM body WHERE is_bar GROUP BY symbol, ts),
days AS (SELECT symbol, count(*) AS n_bars, sum(k - 1) AS n_repeat, min(ts) AS first_ts, max(ts) AS last_ts
         FROM per_day GROUP BY symbol),
counts AS (SELECT symbol, count(*) AS n_lines,
                  count(*) FILTER (WHERE NOT is_bar OR close IS NULL) AS n_bad,
                  count(*) FILTER (WHERE is_bar AND close IS NOT NULL) AS n_good
           FROM body GROUP BY symbol),
files AS (SELECT DISTINCT symbol FROM qlines),
listed AS (SELECT symbol, count(DISTINCT basket) AS in_baskets FROM baskets GROUP BY symbol),
syms AS (SELECT symbol FROM files UNION SELECT symbol FROM listed)
SELECT s.symbol,
       coalesce(c.n_lines, 0)::BIGINT AS n_lines, coalesce(c.n_bad, 0)::BIGINT AS n_bad,
       coalesce(d.n_repeat, 0)::BIGINT AS n_repeat, coalesce(d.n_bars, 0)::BIGINT AS n_bars,
       d.first_ts, d.last_ts,
       CASE WHEN f.symbol IS NULL THEN 'missing' WHEN coalesce(c.n_good, 0) = 0 THEN 'failed' ELSE 'ok' END AS status,
       coalesce(l.in_baskets, 0)::BIGINT AS in_baskets
FROM syms s LEFT JOIN files f USING (symbol) LEFT JOIN counts c USING (symbol)
     LEFT JOIN days d USING (symbol) LEFT JOIN listed l USING (symbol)
"""

# arg_min skips a null close, so the kept close is taken by rank instead.
DAILY_CONFLICTS = "WITH " + lines_cte() + r""",
firsts AS (SELECT symbol, ts, close AS kept_close FROM qlines WHERE is_bar
           QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no) = 1)
SELECT q.symbol, q.ts, count(*) AS n_lines, count(DISTINCT q.close) AS n_closes,
       any_value(f.kept_close) AS kept_close, min(q.close) AS min_close, max(q.close) AS max_close
FROM qlines q JOIN firsts f USING (symbol, ts)
WHERE q.is_bar GROUP BY q.symbol, q.ts HAVING count(*) >= 2
"""

DAILY_DIRECTION_LABELS = "WITH " + BARS + r""",
nx AS (SELECT symbol, ts, close,
              lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_ts,
              lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close
       FROM bars)
SELECT *, CASE WHEN close IS NULL OR next_close IS NULL THEN NULL
               WHEN next_close >= close THEN 1 ELSE 0 END::INTEGER AS result
FROM nx WHERE next_ts IS NOT NULL
"""

RECENCY_RANK = "WITH " + BARS + r"""
SELECT symbol, ts,
       (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1)::INTEGER AS r,
       count(*) OVER (PARTITION BY symbol)::BIGINT AS n
FROM bars
"""

# Per-symbol ranks and windows shared by the basket queries.
SERIES = r""",
series AS (
  SELECT symbol, ts, close,
         (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1)::INTEGER AS r,
         count(*) OVER (PARTITION BY symbol) AS n,
         CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
              THEN list_reverse(list(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) END AS "window",
         lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_ts,
         lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close,
         lag(ts, 10) OVER (PARTITION BY symbol ORDER BY ts) AS stamp_ts
  FROM bars
),
mem AS (SELECT DISTINCT basket, pos, symbol, is_target FROM baskets),
lengths AS (
  SELECT basket, min(coalesce(c.n, 0)) AS m, count(*) AS n_members, count(*) FILTER (WHERE c.n IS NULL) AS n_without
  FROM mem LEFT JOIN (SELECT symbol, count(*) AS n FROM bars GROUP BY symbol) c USING (symbol)
  GROUP BY basket
)
"""

TRAILING_CLOSES = "WITH " + BARS + SERIES + 'SELECT symbol, ts, "window" FROM series WHERE "window" IS NOT NULL'

COMMON_LENGTH = "WITH " + BARS + SERIES + r"""
SELECT basket, m::BIGINT AS m, n_members::BIGINT AS n_members, n_without::BIGINT AS n_without,
       greatest(m - 11, 0)::BIGINT AS n_anchors FROM lengths
"""

TRUNCATE_TO_COMMON = "WITH " + BARS + SERIES + r"""
SELECT mem.basket, mem.pos, mem.symbol, mem.is_target, s.ts, s.close, s.r
FROM mem JOIN lengths l USING (basket) JOIN series s USING (symbol)
WHERE s.r < l.m
"""

ALIGN_BY_POSITION = "WITH " + BARS + SERIES + r"""
SELECT mem.basket, s.r, list(s.close ORDER BY mem.pos) AS closes, list(s.ts ORDER BY mem.pos) AS times
FROM mem JOIN lengths l USING (basket) JOIN series s USING (symbol)
WHERE s.r < l.m GROUP BY mem.basket, s.r
"""

POSITION_ROWS = r""",
pos_rows AS (
  SELECT mem.basket, s.r, mem.pos, mem.is_target, s."window", s.close, s.next_close, s.ts, s.next_ts, s.stamp_ts
  FROM mem JOIN lengths l USING (basket) JOIN series s USING (symbol)
  WHERE l.m > 0 AND s.r BETWEEN 1 AND l.m - 11
),
pos_groups AS (
  SELECT basket, r, flatten(list("window" ORDER BY pos)) AS features,
         any_value(close) FILTER (WHERE is_target) AS t_close,
         any_value(next_close) FILTER (WHERE is_target) AS t_next,
         any_value(ts) FILTER (WHERE is_target) AS as_of_ts,
         any_value(next_ts) FILTER (WHERE is_target) AS label_ts,
         any_value(stamp_ts) FILTER (WHERE pos = 0) AS stamp_ts
  FROM pos_rows GROUP BY basket, r
),
examples AS (
  SELECT basket, r, stamp_ts, as_of_ts, label_ts, features,
         (CASE WHEN t_next >= t_close THEN 1 ELSE 0 END)::INTEGER AS result, t_next AS price
  FROM pos_groups
  WHERE t_close IS NOT NULL AND t_next IS NOT NULL AND len(list_filter(features, lambda x: x IS NULL)) = 0
)
"""

BASKET_FEATURES = "WITH " + BARS + SERIES + POSITION_ROWS + "SELECT basket, r, features FROM pos_groups"

TRAINING_EXAMPLES = "WITH " + BARS + SERIES + POSITION_ROWS + "SELECT * FROM examples"

ASOF_ROWS = r""",
tgt AS (SELECT basket, symbol FROM mem WHERE is_target),
anchors AS (SELECT t.basket, s.ts AS as_of_ts, s.close, s.next_close, s.next_ts FROM tgt t JOIN series s USING (symbol)),
carried AS (
  SELECT a.basket, a.as_of_ts, m.pos,
         (SELECT x."window" FROM series x WHERE x.symbol = m.symbol AND x.ts <= a.as_of_ts ORDER BY x.ts DESC LIMIT 1) AS "window",
         (SELECT x.stamp_ts FROM series x WHERE x.symbol = m.symbol AND x.ts <= a.as_of_ts ORDER BY x.ts DESC LIMIT 1) AS stamp_ts
  FROM anchors a JOIN mem m USING (basket)
),
asof_groups AS (
  SELECT basket, as_of_ts, count(*) AS k, count("window") AS k_full,
         flatten(list(coalesce("window", []) ORDER BY pos)) AS features,
         any_value(stamp_ts) FILTER (WHERE pos = 0) AS stamp_ts
  FROM carried GROUP BY basket, as_of_ts
),
asof_ex AS (
  SELECT g.basket, g.as_of_ts, a.next_ts AS label_ts, g.stamp_ts, g.features,
         (CASE WHEN a.next_close IS NULL THEN NULL WHEN a.next_close >= a.close THEN 1 ELSE 0 END)::INTEGER AS result,
         a.next_close AS price
  FROM asof_groups g JOIN anchors a USING (basket, as_of_ts)
  WHERE g.k = g.k_full AND len(list_filter(g.features, lambda x: x IS NULL)) = 0
        AND a.close IS NOT NULL AND (a.next_ts IS NULL OR a.next_close IS NOT NULL)
)
"""

ASOF_EXAMPLES = "WITH " + BARS + SERIES + ASOF_ROWS + "SELECT * FROM asof_ex"

ALIGN_AS_OF = "WITH " + BARS + SERIES + r""",
tgt AS (SELECT basket, symbol FROM mem WHERE is_target),
anchors AS (SELECT t.basket, s.ts AS as_of_ts FROM tgt t JOIN series s USING (symbol)),
carried AS (
  SELECT a.basket, a.as_of_ts, m.pos,
         (SELECT x.close FROM series x WHERE x.symbol = m.symbol AND x.ts <= a.as_of_ts ORDER BY x.ts DESC LIMIT 1) AS close,
         (SELECT max(x.ts) FROM series x WHERE x.symbol = m.symbol AND x.ts <= a.as_of_ts) AS ts
  FROM anchors a JOIN mem m USING (basket)
)
SELECT basket, as_of_ts, list(close ORDER BY pos) AS closes, list(ts ORDER BY pos) AS times
FROM carried GROUP BY basket, as_of_ts
"""

EXAMPLE_LABEL_COUNTS = "WITH " + BARS + SERIES + POSITION_ROWS + ASOF_ROWS + r""",
both_modes AS (SELECT basket, 'position' AS mode, result, as_of_ts FROM examples
         UNION ALL SELECT basket, 'as_of', result, as_of_ts FROM asof_ex)
SELECT basket, mode, count(*)::BIGINT AS n, count(*) FILTER (WHERE result = 1)::BIGINT AS n_up,
       count(*) FILTER (WHERE result = 0)::BIGINT AS n_down, count(*) FILTER (WHERE result IS NULL)::BIGINT AS n_unlabelled,
       min(as_of_ts) AS first_ts, max(as_of_ts) AS last_ts
FROM both_modes GROUP BY basket, mode
"""

POSITION_GAP_AUDIT = "WITH " + BARS + SERIES + POSITION_ROWS + r"""
SELECT e.basket, e.r, e.as_of_ts,
       count(*) FILTER (WHERE s.ts <> e.as_of_ts)::INTEGER AS n_mismatch,
       count(*) FILTER (WHERE s.ts > e.as_of_ts)::INTEGER AS n_future,
       coalesce(list_sort(list(s.symbol) FILTER (WHERE s.ts > e.as_of_ts)), []) AS future_symbols
FROM examples e JOIN mem m ON m.basket = e.basket JOIN series s ON s.symbol = m.symbol AND s.r = e.r
GROUP BY e.basket, e.r, e.as_of_ts
HAVING count(*) FILTER (WHERE s.ts <> e.as_of_ts) > 0
"""

BASKET_READINESS = "WITH " + BARS + SERIES + POSITION_ROWS + r""",
has_file AS (SELECT DISTINCT symbol FROM qlines),
good AS (SELECT DISTINCT symbol FROM qlines WHERE is_bar AND close IS NOT NULL),
blk AS (SELECT m.basket, list_sort(list(m.symbol) FILTER (WHERE g.symbol IS NULL)) AS blocking
        FROM mem m LEFT JOIN good g USING (symbol) GROUP BY m.basket),
nex AS (SELECT basket, count(*) AS n_examples FROM examples GROUP BY basket)
SELECT l.basket, l.m::BIGINT AS m, greatest(l.m - 11, 0)::BIGINT AS n_anchors,
       coalesce(nex.n_examples, 0)::BIGINT AS n_examples, coalesce(blk.blocking, []) AS blocking,
       (len(coalesce(blk.blocking, [])) = 0 AND coalesce(nex.n_examples, 0) > 0) AS ready
FROM lengths l LEFT JOIN blk USING (basket) LEFT JOIN nex USING (basket)
"""

# Bars after merging the update run: a usable latest delivery replaces a symbol.
REFRESHED_BARS = BARS + "," + lines_cte("daily_updates", "ulines") + r""",
latest AS (SELECT * FROM ulines QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY file_name)),
inc_all AS (SELECT symbol, ts, open, high, low, close, volume FROM latest WHERE is_bar
            QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no) = 1),
incoming AS (SELECT * FROM inc_all WHERE symbol IN (SELECT symbol FROM inc_all WHERE close IS NOT NULL)),
refreshed AS (
  SELECT * FROM bars WHERE symbol NOT IN (SELECT symbol FROM incoming)
  UNION ALL SELECT * FROM incoming
)
"""

REFRESH_DAILY_HISTORY = "WITH " + REFRESHED_BARS + "SELECT * FROM refreshed"

INGEST_MISSING_SYMBOLS = "WITH " + REFRESHED_BARS + r"""
SELECT * FROM incoming WHERE symbol NOT IN (SELECT symbol FROM bars WHERE close IS NOT NULL)
"""

REFRESHED_TRAINING_EXAMPLES = (
    "WITH "
    + REFRESHED_BARS.replace("bars AS (", "stored_bars AS (", 1)
    .replace("SELECT * FROM bars WHERE", "SELECT * FROM stored_bars WHERE")
    + ", bars AS (SELECT * FROM refreshed)"
    + SERIES
    + POSITION_ROWS
    + "SELECT * FROM examples"
)


def _asof_over(bars_source: str, name: str) -> str:
    """As-of examples over ``bars_source`` under the CTE name ``name``."""
    body = (SERIES + ASOF_ROWS).replace("FROM bars", f"FROM {bars_source}")
    for cte in ["series", "mem", "lengths", "tgt", "anchors", "carried", "asof_groups", "asof_ex"]:
        body = body.replace(f"{cte} AS (", f"{name}_{cte} AS (")
        body = body.replace(f"FROM {cte} ", f"FROM {name}_{cte} ").replace(f"JOIN {cte} ", f"JOIN {name}_{cte} ")
        body = body.replace(f"FROM {cte}\n", f"FROM {name}_{cte}\n").replace(f"FROM {cte})", f"FROM {name}_{cte})")
    return body


# As-of examples before (s_asof_ex) and after (n_asof_ex) a new download run.
BEFORE_AND_AFTER_RUN = REFRESHED_BARS + _asof_over("bars", "s") + _asof_over("refreshed", "n") + r""",
cut AS (SELECT basket, max(as_of_ts) AS c FROM s_asof_ex GROUP BY basket)
"""

INCREMENTAL_ASOF_EXAMPLES = "WITH " + BEFORE_AND_AFTER_RUN + r"""
SELECT s.* FROM s_asof_ex s JOIN cut USING (basket) WHERE s.as_of_ts < cut.c
UNION ALL
SELECT n.* FROM n_asof_ex n LEFT JOIN cut USING (basket) WHERE cut.c IS NULL OR n.as_of_ts >= cut.c
"""

# All of a month-by-month test but what the trained networks hit.
WALK_FORWARD_COUNTS = f"""
WITH ex AS (SELECT * FROM ({ASOF_EXAMPLES}) WHERE result IS NOT NULL),
months AS (SELECT DISTINCT basket, date_trunc('month', as_of_ts) AS month FROM ex),
train AS (
  SELECT basket, month, count(*) AS n_train, CAST(2 * sum(result) > count(*) AS INT) AS common
  FROM months JOIN ex USING (basket) WHERE label_ts < month GROUP BY basket, month
)
SELECT basket, month, n_train, count(*) AS n_test, sum(result)::BIGINT AS n_up, count(*) FILTER (result = common) AS base_hits
FROM train JOIN ex USING (basket) WHERE date_trunc('month', as_of_ts) = month GROUP BY basket, month, n_train
"""

SELECT_BASKET = f"""
SELECT pos, symbol, is_target, ts, close
FROM (SELECT DISTINCT pos, symbol, is_target FROM baskets WHERE basket = 'tech') JOIN ({INGEST_DAILY_HISTORY}) USING (symbol)
"""

TARGET_SERIES = f"""
SELECT basket, symbol, ts, close
FROM (SELECT DISTINCT basket, symbol FROM baskets WHERE is_target) JOIN ({INGEST_DAILY_HISTORY}) USING (symbol)
"""

# A run's bars replace those of the last run before that had usable bars of the symbol.
DAILY_STORE_CHANGES = "WITH " + lines_cte() + "," + lines_cte("daily_updates", "ulines") + r""",
deliveries AS (SELECT *, fetched_at::DATE AS run_date, 0 AS origin FROM qlines
               UNION ALL SELECT *, fetched_at::DATE, 1 FROM ulines),
newest AS (SELECT * FROM deliveries
           QUALIFY rank() OVER (PARTITION BY symbol, run_date ORDER BY fetched_at DESC, origin DESC) = 1),
brought AS (SELECT run_date, symbol, ts, close FROM newest WHERE is_bar
            QUALIFY row_number() OVER (PARTITION BY run_date, symbol, ts ORDER BY line_no) = 1),
usable AS (SELECT symbol, run_date, lag(run_date) OVER (PARTITION BY symbol ORDER BY run_date) AS before
           FROM brought GROUP BY symbol, run_date HAVING count(close) > 0),
n AS (SELECT u.run_date, b.symbol, b.ts, b.close FROM usable u JOIN brought b ON b.symbol = u.symbol AND b.run_date = u.run_date),
o AS (SELECT u.run_date, b.symbol, b.ts, b.close FROM usable u JOIN brought b ON b.symbol = u.symbol AND b.run_date = u.before)
SELECT coalesce(n.run_date, o.run_date) AS run_date, coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.ts, o.ts) AS ts,
       CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed' ELSE 'revised' END AS change,
       o.close AS old_close, n.close AS new_close
FROM n FULL JOIN o ON n.run_date = o.run_date AND n.symbol = o.symbol AND n.ts = o.ts
WHERE o.symbol IS NULL OR n.symbol IS NULL OR n.close IS DISTINCT FROM o.close
"""

SUGGEST_BASKET = "WITH " + BARS + r""",
closes AS (SELECT symbol, ts, close, lag(close) OVER w AS before, lead(close) OVER w AS after
           FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
moves AS (SELECT symbol, ts, CASE WHEN close != 0 AND before != 0 THEN close / before - 1 END AS move,
                 CASE WHEN close != 0 AND after != 0 THEN after / close - 1 END AS next_move FROM closes),
pairs AS (
  SELECT t.symbol AS target, m.symbol, corr(m.move, t.next_move) AS corr, count(*) AS n_days
  FROM moves t JOIN moves m ON m.ts = t.ts AND m.symbol != t.symbol
  WHERE t.symbol IN (SELECT symbol FROM baskets WHERE is_target) AND t.next_move IS NOT NULL AND m.move IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= 30 AND min(m.move) < max(m.move) AND min(t.next_move) < max(t.next_move))
SELECT target, row_number() OVER (PARTITION BY target ORDER BY abs(corr) DESC, symbol) AS rank, symbol, corr, n_days
FROM pairs QUALIFY rank <= 14
"""
