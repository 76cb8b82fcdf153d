"""The named queries written once more as plain SQL (DuckDB dialect), for the tests.

Each constant states, over the input tables registered as views under their own names,
what one query returns. The formulation is deliberately naive where the Spark version is
built for scale (a whole-contract sorted window for gaps, ordered ``first``/``last``
aggregates for opens and closes), so the two agree only when the semantics do.
"""

# Contract verdicts: failing error and warning checks, sorted, from the typed bars.
_VERDICT = """
vp AS (
  SELECT contract, count(*)::BIGINT AS n_rows,
    count_if(ts_local IS NULL) > 0 AS null_time,
    coalesce(min(open) < 1000 OR max(open) > 50000 OR min(high) < 1000 OR max(high) > 50000
      OR min(low) < 1000 OR max(low) > 50000 OR min(close) < 1000 OR max(close) > 50000, false) AS bounds,
    count_if(volume < 0) > 0 AS vol,
    count_if(high < low) > 0 AS hl,
    count_if(open > high OR open < low OR close > high OR close < low) > 0 AS cont,
    count_if(open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) > 0 AS nulls
  FROM bar_history GROUP BY contract),
steps AS (
  SELECT contract, (epoch_us(ts_local) - epoch_us(lag(ts_local) OVER (PARTITION BY contract ORDER BY ts_local)))
    / 60000000.0 AS m
  FROM bar_history WHERE ts_local IS NOT NULL),
gaps AS (SELECT contract, count(*)::BIGINT AS n_gaps, max(m) AS max_gap_minutes FROM steps WHERE m > 5 GROUP BY contract),
dup_times AS (
  SELECT contract, ts_local, count(*) AS n FROM bar_history WHERE ts_local IS NOT NULL
  GROUP BY contract, ts_local HAVING count(*) > 1),
dups AS (SELECT contract, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_times FROM dup_times GROUP BY contract),
verdict AS (
  SELECT vp.contract,
    list_filter([CASE WHEN cont THEN 'CONTAINMENT' END, CASE WHEN hl THEN 'HIGH_LOW' END,
                 CASE WHEN null_time THEN 'NULL_TIME' END, CASE WHEN bounds THEN 'PRICE_BOUNDS' END,
                 CASE WHEN vol THEN 'VOLUME' END], lambda x: x IS NOT NULL) AS errors,
    list_filter([CASE WHEN dups.contract IS NOT NULL THEN 'DUPLICATES' END,
                 CASE WHEN gaps.contract IS NOT NULL THEN 'GAPS' END,
                 CASE WHEN nulls THEN 'NULLS' END], lambda x: x IS NOT NULL) AS warnings,
    vp.n_rows
  FROM vp LEFT JOIN gaps USING (contract) LEFT JOIN dups USING (contract))"""

# Accepted bars with New York time, calendar, bar range and session.
_BARS = _VERDICT + """,
conv AS (
  SELECT *, (ts_local AT TIME ZONE 'America/Argentina/Buenos_Aires') AT TIME ZONE 'America/New_York' AS ts
  FROM bar_history WHERE contract IN (SELECT contract FROM verdict WHERE len(errors) = 0)),
bars AS (
  SELECT contract, line_no, ts_local, open, high, low, close, volume, ts, CAST(ts AS DATE) AS trade_date,
    strftime(ts, '%H:%M:%S') AS time_of_day, strftime(ts, '%A') AS weekday, day(ts)::INT AS day,
    month(ts)::INT AS month, year(ts)::INT AS year, high - low AS bar_range,
    CASE WHEN hour(ts) * 60 + minute(ts) >= 1140 OR hour(ts) * 60 + minute(ts) < 240 THEN 'ASIA'
         WHEN hour(ts) * 60 + minute(ts) < 720 THEN 'EUROPE' ELSE 'NY' END AS session
  FROM conv)"""

_OHLCV = """
    first(open ORDER BY ts_local, line_no) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    last(close ORDER BY ts_local, line_no) FILTER (WHERE close IS NOT NULL) AS close,
    sum(volume)::BIGINT AS volume, sum(bar_range) AS bar_range_sum, count(*)::BIGINT AS n_bars"""

_CHANGE = """close - open AS change,
    CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS change_pct,
    CASE WHEN close - open > 0 THEN 'UP' WHEN close - open < 0 THEN 'DOWN' ELSE 'FLAT' END AS direction"""

_DAYS = _BARS + f""",
days0 AS (SELECT contract, trade_date, {_OHLCV}, stddev_samp(close) AS volatility
  FROM bars GROUP BY contract, trade_date),
days AS (
  SELECT contract, trade_date, open, high, low, close, volume, bar_range_sum, n_bars, high - low AS day_range,
    {_CHANGE}, volatility, strftime(trade_date, '%A') AS weekday
  FROM days0)"""

_CLASSIFIED = _DAYS + """,
thr AS (
  SELECT contract, quantile_cont(day_range, 0.3333) AS t1, quantile_cont(day_range, 0.6667) AS t2,
    avg(day_range) AS m, stddev_samp(day_range) AS s
  FROM days WHERE day_range IS NOT NULL GROUP BY contract),
classified AS (
  SELECT d.contract, trade_date, open, high, low, close, volume, bar_range_sum, n_bars, day_range, change,
    change_pct, direction, volatility, weekday,
    CASE WHEN day_range >= t2 THEN 'STRONG' WHEN day_range >= t1 THEN 'INTERMEDIATE' ELSE 'SIDEWAYS' END AS day_class,
    coalesce(day_range > m + 2 * s, false) AS is_outlier
  FROM days d LEFT JOIN thr USING (contract)),
wk AS (SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4)) t(weekday, wno)),
wcounts AS (
  SELECT c.contract, wk.weekday, wk.wno,
    count_if(d.day_class = 'STRONG')::BIGINT AS strong,
    count_if(d.day_class = 'INTERMEDIATE')::BIGINT AS intermediate,
    count_if(d.day_class = 'SIDEWAYS')::BIGINT AS sideways,
    count(d.day_class)::BIGINT AS total
  FROM (SELECT DISTINCT contract FROM classified) c CROSS JOIN wk
  LEFT JOIN classified d ON d.contract = c.contract AND d.weekday = wk.weekday
  GROUP BY c.contract, wk.weekday, wk.wno)"""

_SESSIONS = _CLASSIFIED + f""",
sess0 AS (SELECT contract, trade_date, session, {_OHLCV}, count(bar_range)::BIGINT AS n_ranges
  FROM bars GROUP BY contract, trade_date, session),
sessions AS (
  SELECT contract, trade_date, session, open, high, low, close, volume, bar_range_sum, n_bars, n_ranges,
    high - low AS session_range, {_CHANGE}
  FROM sess0),
piv AS (
  SELECT contract, trade_date,
    max(session_range) FILTER (WHERE session = 'ASIA') AS asia_range,
    max(session_range) FILTER (WHERE session = 'EUROPE') AS europe_range,
    max(session_range) FILTER (WHERE session = 'NY') AS ny_range
  FROM sessions GROUP BY contract, trade_date),
shares AS (
  SELECT contract, trade_date, session, session_range,
    max(high) OVER (PARTITION BY contract, trade_date) - min(low) OVER (PARTITION BY contract, trade_date) AS day_range
  FROM sessions),
shares2 AS (SELECT *, session_range / NULLIF(day_range, 0) * 100 AS share FROM shares)"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


def _pearson(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


def _rnd(x: str, d: int) -> str:
    return f"round_even(({x}) * {10 ** d}, 0) / {10 ** d}"


CONTRACT_ACCEPTANCE_SQL = _with(
    _VERDICT, "SELECT contract, len(errors) = 0 AS accepted, errors, warnings, n_rows FROM verdict"
)

CHECK_NULLS_SQL = """
SELECT contract, column_name, CASE WHEN column_name = 'ts_local' THEN 'ERROR' ELSE 'WARNING' END AS severity, n_nulls
FROM (
  SELECT contract, 'ts_local' AS column_name, count_if(ts_local IS NULL)::BIGINT AS n_nulls FROM bar_history GROUP BY 1
  UNION ALL SELECT contract, 'open', count_if(open IS NULL) FROM bar_history GROUP BY 1
  UNION ALL SELECT contract, 'high', count_if(high IS NULL) FROM bar_history GROUP BY 1
  UNION ALL SELECT contract, 'low', count_if(low IS NULL) FROM bar_history GROUP BY 1
  UNION ALL SELECT contract, 'close', count_if(close IS NULL) FROM bar_history GROUP BY 1
  UNION ALL SELECT contract, 'volume', count_if(volume IS NULL) FROM bar_history GROUP BY 1
) WHERE n_nulls > 0
"""

CHECK_PRICE_BOUNDS_SQL = """
WITH p AS (
  SELECT contract, 'open' AS column_name, open AS x FROM bar_history
  UNION ALL SELECT contract, 'high', high FROM bar_history
  UNION ALL SELECT contract, 'low', low FROM bar_history
  UNION ALL SELECT contract, 'close', close FROM bar_history)
SELECT contract, column_name, 'MIN' AS bound, min(x) AS observed, count_if(x < 1000)::BIGINT AS n_rows
FROM p GROUP BY 1, 2 HAVING min(x) < 1000
UNION ALL
SELECT contract, column_name, 'MAX', max(x), count_if(x > 50000)::BIGINT FROM p GROUP BY 1, 2 HAVING max(x) > 50000
"""

CHECK_VOLUME_SQL = """
SELECT contract, count_if(volume < 0)::BIGINT AS n_rows, min(volume) AS min_volume
FROM bar_history GROUP BY contract HAVING count_if(volume < 0) > 0
"""

CHECK_HIGH_LOW_SQL = """
SELECT contract, count_if(high < low)::BIGINT AS n_rows FROM bar_history GROUP BY contract HAVING count_if(high < low) > 0
"""

CHECK_CONTAINMENT_SQL = """
SELECT * FROM (
  SELECT contract, 'open' AS column_name, count_if(open > high OR open < low)::BIGINT AS n_rows FROM bar_history GROUP BY 1
  UNION ALL
  SELECT contract, 'close', count_if(close > high OR close < low)::BIGINT FROM bar_history GROUP BY 1
) WHERE n_rows > 0
"""

CHECK_DUPLICATES_SQL = _with(_VERDICT, "SELECT contract, n_rows, n_times FROM dups")

CHECK_GAPS_SQL = _with(_VERDICT, "SELECT contract, n_gaps, max_gap_minutes FROM gaps")

ENRICH_BARS_SQL = _with(_BARS, "SELECT * FROM bars")

INGEST_BAR_HISTORY_SQL = ENRICH_BARS_SQL

DATASET_SUMMARY_SQL = _with(_BARS, """
SELECT contract, count(*)::BIGINT AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
  count(DISTINCT trade_date)::BIGINT AS n_dates, min(low) AS lowest_low, max(high) AS highest_high,
  sum(volume)::BIGINT AS total_volume
FROM bars GROUP BY contract""")

SESSION_BAR_COUNTS_SQL = _with(_BARS, "SELECT contract, session, count(*)::BIGINT AS n_bars FROM bars GROUP BY 1, 2")

DAILY_OHLCV_SQL = _with(_DAYS, "SELECT * FROM days")

METRIC_THRESHOLDS_SQL = _with(_DAYS, """
SELECT contract, metric, count(x)::BIGINT AS n_values, quantile_cont(x, 0.3333) AS p33_33, quantile_cont(x, 0.5) AS p50,
  quantile_cont(x, 0.6667) AS p66_67, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90,
  min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS std
FROM (SELECT contract, 'day_range' AS metric, day_range AS x FROM days
      UNION ALL SELECT contract, 'volatility', volatility FROM days)
WHERE x IS NOT NULL GROUP BY contract, metric""")

CLASSIFY_DAYS_SQL = _with(_CLASSIFIED, "SELECT * FROM classified")

WEEKDAY_CLASS_TABLE_SQL = _with(_CLASSIFIED, f"""
SELECT contract, weekday, strong, intermediate, sideways, total,
  {_rnd('strong / NULLIF(total, 0) * 100', 1)} AS strong_pct,
  {_rnd('sideways / NULLIF(total, 0) * 100', 1)} AS sideways_pct
FROM wcounts""")

WEEKDAY_PROBABILITIES_SQL = _with(_CLASSIFIED, f"""
SELECT contract, weekday, total AS n_days,
  coalesce({_rnd('strong / NULLIF(total, 0) * 100', 1)}, 0.0) AS prob_strong,
  coalesce({_rnd('intermediate / NULLIF(total, 0) * 100', 1)}, 0.0) AS prob_intermediate,
  coalesce({_rnd('sideways / NULLIF(total, 0) * 100', 1)}, 0.0) AS prob_sideways
FROM wcounts""")

WEEKDAY_CLASS_COUNTS_SQL = _with(_CLASSIFIED, """
SELECT w.contract, w.weekday, p.day_class,
  CASE p.day_class WHEN 'STRONG' THEN strong WHEN 'INTERMEDIATE' THEN intermediate ELSE sideways END AS n_days
FROM wcounts w JOIN (SELECT DISTINCT contract, day_class FROM classified) p USING (contract)""")

CLASS_STREAKS_SQL = _with(_CLASSIFIED, """
, runs AS (
  SELECT contract, trade_date, day_class,
    row_number() OVER (PARTITION BY contract ORDER BY trade_date)
      - row_number() OVER (PARTITION BY contract, day_class ORDER BY trade_date) AS grp
  FROM classified)
SELECT contract, min(trade_date) AS start_date, max(trade_date) AS end_date, day_class, count(*)::INT AS length
FROM runs GROUP BY contract, day_class, grp HAVING count(*) >= 3""")

CLASS_DISTRIBUTION_SQL = _with(_CLASSIFIED, """
SELECT c.contract, k.day_class, count(d.day_class)::BIGINT AS n_days,
  count(d.day_class) * 100.0 / max(t.n) AS pct, max(t.o)::BIGINT AS n_outliers
FROM (SELECT contract, count(*) AS n, count_if(is_outlier) AS o FROM classified GROUP BY contract) t
JOIN (SELECT DISTINCT contract FROM classified) c USING (contract)
CROSS JOIN (VALUES ('STRONG'), ('INTERMEDIATE'), ('SIDEWAYS')) k(day_class)
LEFT JOIN classified d ON d.contract = c.contract AND d.day_class = k.day_class
GROUP BY c.contract, k.day_class""")

TOP_DAYS_SQL = _with(_CLASSIFIED, """
SELECT * FROM (
  SELECT contract, row_number() OVER (PARTITION BY contract ORDER BY day_range DESC, trade_date)::INT AS rank,
    trade_date, day_range, change_pct, direction, volatility
  FROM classified WHERE day_range IS NOT NULL) WHERE rank <= 5""")

RANGE_MARKERS_SQL = _with(_CLASSIFIED, """
SELECT contract, quantile_cont(day_range, 0.33) AS q33, quantile_cont(day_range, 0.67) AS q67, avg(day_range) AS mean
FROM classified WHERE day_range IS NOT NULL GROUP BY contract""")

RANGE_HISTOGRAM_SQL = _with(_CLASSIFIED, """
, b AS (SELECT contract, min(day_range) AS lo, max(day_range) AS hi FROM classified WHERE day_range IS NOT NULL GROUP BY contract),
x AS (
  SELECT c.contract, lo, hi,
    CASE WHEN hi > lo THEN least(floor(30 * (day_range - lo) / (hi - lo)) + 1, 30) ELSE 1 END::INT AS bin
  FROM classified c JOIN b USING (contract) WHERE day_range IS NOT NULL)
SELECT contract, bin, lo + (bin - 1) * (hi - lo) / 30 AS lower, lo + bin * (hi - lo) / 30 AS upper, count(*)::BIGINT AS n_days
FROM x GROUP BY contract, bin, lo, hi""")

CLASS_TIMELINE_SQL = _with(_CLASSIFIED, """
SELECT contract, trade_date, weekday, day_class, day_range, change_pct, direction, volatility, is_outlier FROM classified""")

EXECUTIVE_SUMMARY_SQL = _with(_CLASSIFIED, """
SELECT contract, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::BIGINT AS n_days,
  count_if(day_class = 'STRONG')::BIGINT AS strong_days, count_if(day_class = 'INTERMEDIATE')::BIGINT AS intermediate_days,
  count_if(day_class = 'SIDEWAYS')::BIGINT AS sideways_days,
  count_if(day_class = 'STRONG') * 100.0 / count(*) AS strong_pct,
  count_if(day_class = 'INTERMEDIATE') * 100.0 / count(*) AS intermediate_pct,
  count_if(day_class = 'SIDEWAYS') * 100.0 / count(*) AS sideways_pct,
  count_if(is_outlier)::BIGINT AS outliers, count_if(is_outlier) * 100.0 / count(*) AS outlier_pct,
  avg(day_range) AS range_mean, max(day_range) AS range_max
FROM classified GROUP BY contract""")

SESSION_OHLCV_SQL = _with(_SESSIONS, """
SELECT contract, trade_date, session, open, high, low, close, volume, bar_range_sum, n_bars, session_range, change,
  change_pct, direction FROM sessions""")

SESSION_RANGE_PIVOT_SQL = _with(_SESSIONS, "SELECT * FROM piv")

SESSION_RANGE_SHARE_SQL = _with(_SESSIONS, "SELECT * FROM shares2")

SESSION_DISTRIBUTION_SQL = _with(_SESSIONS, f"""
SELECT s.contract, s.session,
  {_rnd('avg(s.session_range)', 2)} AS range_mean, {_rnd('stddev_samp(s.session_range)', 2)} AS range_std,
  {_rnd('min(s.session_range)', 2)} AS range_min, {_rnd('max(s.session_range)', 2)} AS range_max,
  {_rnd('avg(h.share)', 2)} AS share_mean, {_rnd('stddev_samp(h.share)', 2)} AS share_std,
  {_rnd('avg(s.volume)', 2)} AS volume_mean, {_rnd('avg(s.n_bars)', 2)} AS bars_mean
FROM sessions s JOIN shares2 h USING (contract, trade_date, session) GROUP BY s.contract, s.session""")

DOMINANT_SESSION_SQL = _with(_SESSIONS, """
SELECT contract, trade_date, session, session_range FROM (
  SELECT *, row_number() OVER (PARTITION BY contract, trade_date ORDER BY session_range DESC,
    CASE session WHEN 'ASIA' THEN 0 WHEN 'EUROPE' THEN 1 ELSE 2 END) AS rk
  FROM sessions WHERE session_range IS NOT NULL) WHERE rk = 1""")

DOMINANT_SESSION_SHARE_SQL = _with(_SESSIONS, f"""
, dom AS (
  SELECT contract, trade_date, session FROM (
    SELECT *, row_number() OVER (PARTITION BY contract, trade_date ORDER BY session_range DESC,
      CASE session WHEN 'ASIA' THEN 0 WHEN 'EUROPE' THEN 1 ELSE 2 END) AS rk
    FROM sessions WHERE session_range IS NOT NULL) WHERE rk = 1)
SELECT contract, session, count(*)::BIGINT AS n_days,
  {_rnd('count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY contract)', 1)} AS pct
FROM dom GROUP BY contract, session""")

SESSION_RANGE_BY_CLASS_SQL = _with(_SESSIONS, f"""
SELECT s.contract, c.day_class, s.session, {_rnd('avg(s.session_range)', 2)} AS range_mean,
  {_rnd('stddev_samp(s.session_range)', 2)} AS range_std, count(*)::BIGINT AS n_sessions,
  {_rnd('avg(s.volume)', 2)} AS volume_mean
FROM sessions s LEFT JOIN classified c USING (contract, trade_date) GROUP BY s.contract, c.day_class, s.session""")

BAR_RANGE_BY_CLASS_SESSION_SQL = _with(_SESSIONS, f"""
SELECT b.contract, c.day_class, b.session,
  {_rnd('sum(b.bar_range) / NULLIF(count(b.bar_range), 0)', 2)} AS range_mean,
  {_rnd('coalesce(sum(b.bar_range), 0)', 2)} AS range_sum, count(b.bar_range)::BIGINT AS n_ranges
FROM bars b JOIN classified c USING (contract, trade_date) GROUP BY b.contract, c.day_class, b.session""")

SESSION_CORRELATIONS_SQL = _with(_SESSIONS, f"""
, r AS (
  SELECT contract, 'ASIA' AS source, 'EUROPE' AS target, {_pearson('asia_range', 'europe_range')} AS r,
    count_if(asia_range IS NOT NULL AND europe_range IS NOT NULL)::BIGINT AS n_pairs FROM piv GROUP BY contract
  UNION ALL
  SELECT contract, 'EUROPE', 'NY', {_pearson('europe_range', 'ny_range')},
    count_if(europe_range IS NOT NULL AND ny_range IS NOT NULL)::BIGINT FROM piv GROUP BY contract
  UNION ALL
  SELECT contract, 'ASIA', 'NY', {_pearson('asia_range', 'ny_range')},
    count_if(asia_range IS NOT NULL AND ny_range IS NOT NULL)::BIGINT FROM piv GROUP BY contract),
present AS (SELECT DISTINCT contract, session FROM sessions),
rr AS (SELECT contract, source, target, {_rnd('r', 3)} AS r, n_pairs FROM r
  WHERE (contract, source) IN (SELECT contract, session FROM present)
    AND (contract, target) IN (SELECT contract, session FROM present))
SELECT contract, source, target, r,
  CASE WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' WHEN abs(r) > 0.2 THEN 'WEAK' ELSE 'NONE' END AS strength,
  CASE WHEN r > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sign, n_pairs
FROM rr""")

SESSION_DAY_CORRELATIONS_SQL = _with(_SESSIONS, f"""
, r AS (
  SELECT contract, session, {_rnd(_pearson('session_range', 'day_range'), 3)} AS r,
    count_if(session_range IS NOT NULL AND day_range IS NOT NULL)::BIGINT AS n_pairs
  FROM shares2 GROUP BY contract, session)
SELECT contract, session, r,
  CASE WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' WHEN abs(r) > 0.2 THEN 'WEAK' ELSE 'NONE' END AS strength,
  CASE WHEN r > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sign, n_pairs
FROM r""")

SESSION_OPEN_GAPS_SQL = _with(_SESSIONS, """
, o AS (
  SELECT contract, trade_date,
    max(open) FILTER (WHERE session = 'ASIA') AS a, max(open) FILTER (WHERE session = 'EUROPE') AS e,
    max(open) FILTER (WHERE session = 'NY') AS n
  FROM sessions GROUP BY contract, trade_date),
g AS (SELECT contract, 'EUROPE_ASIA' AS gap, e - a AS v FROM o UNION ALL SELECT contract, 'NY_EUROPE', n - e FROM o)
SELECT contract, gap, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM g WHERE v IS NOT NULL GROUP BY contract, gap""")

SESSION_REGRESSION_SQL = _with(_SESSIONS, f"""
, xy AS (
  SELECT contract, 'ASIA' AS x_session, 'EUROPE' AS y_session, asia_range AS x, europe_range AS y FROM piv
  UNION ALL SELECT contract, 'EUROPE', 'NY', europe_range, ny_range FROM piv),
f AS (
  SELECT contract, x_session, y_session, count(*)::BIGINT AS n,
    regr_sxy(y, x) / NULLIF(regr_sxx(y, x), 0) AS slope, avg(x) AS mx, avg(y) AS my,
    {_pearson('x', 'y')} AS r, min(x) AS x_min, max(x) AS x_max
  FROM xy WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY contract, x_session, y_session)
SELECT contract, x_session, y_session, n, slope, my - slope * mx AS intercept, r, x_min, x_max,
  (my - slope * mx) + slope * x_min AS y_at_min, (my - slope * mx) + slope * x_max AS y_at_max
FROM f""")

_FOLLOW = """
, lf AS (
  SELECT contract, 'ASIA' AS leader, 'EUROPE' AS follower, asia_range AS x, europe_range AS y FROM piv
  UNION ALL SELECT contract, 'EUROPE', 'NY', europe_range, ny_range FROM piv),
p75 AS (SELECT contract, leader, quantile_cont(x, 0.75) AS leader_p75, quantile_cont(y, 0.5) AS med_all
  FROM lf GROUP BY contract, leader),
kept AS (SELECT lf.*, leader_p75, med_all FROM lf JOIN p75 USING (contract, leader) WHERE x >= leader_p75),
medk AS (SELECT contract, leader, quantile_cont(y, 0.5) AS med_sel, count(*) AS n FROM kept GROUP BY contract, leader),
ft AS (
  SELECT k.contract, k.leader, any_value(k.follower) AS follower, any_value(k.leader_p75) AS leader_p75,
    any_value({MED}) AS follower_median, count(*)::BIGINT AS n,
    count_if(k.y >= {MED}) AS hits
  FROM kept k JOIN medk m USING (contract, leader) GROUP BY k.contract, k.leader)"""

SESSION_FOLLOW_THROUGH_SQL = _with(_SESSIONS + _FOLLOW.replace("{MED}", "m.med_sel"), f"""
SELECT contract, leader, follower, leader_p75, follower_median, n, {_rnd('hits * 100.0 / n', 1)} AS probability
FROM ft WHERE n >= 4""")

SESSION_FOLLOW_THROUGH_ALL_DAYS_SQL = _with(_SESSIONS + _FOLLOW.replace("{MED}", "k.med_all"), f"""
SELECT contract, leader, follower, leader_p75, follower_median, n, {_rnd('hits * 100.0 / n', 1)} AS probability
FROM ft WHERE n >= 4""")

_STREAKS = f"""
, lg AS (
  SELECT contract, trade_date, day_class,
    lag(day_class, 1) OVER (PARTITION BY contract ORDER BY trade_date) AS p1,
    lag(day_class, 2) OVER (PARTITION BY contract ORDER BY trade_date) AS p2
  FROM classified),
pst AS (
  SELECT contract, 'AFTER_2_SIDEWAYS' AS pattern, 'STRONG' AS outcome, count(*)::BIGINT AS n,
    count_if(day_class = 'STRONG')::BIGINT AS hits FROM lg WHERE p1 = 'SIDEWAYS' AND p2 = 'SIDEWAYS' GROUP BY contract
  UNION ALL
  SELECT contract, 'AFTER_2_STRONG', 'SIDEWAYS', count(*)::BIGINT, count_if(day_class = 'SIDEWAYS')::BIGINT
  FROM lg WHERE p1 = 'STRONG' AND p2 = 'STRONG' GROUP BY contract),
streakp AS (SELECT contract, pattern, outcome, n, hits, {_rnd('hits * 100.0 / n', 1)} AS probability FROM pst WHERE n >= 4)"""

POST_STREAK_PROBABILITIES_SQL = _with(_CLASSIFIED + _STREAKS, "SELECT * FROM streakp")

_RULES = _FOLLOW.replace("{MED}", "m.med_sel") + _STREAKS + f"""
, wp AS (
  SELECT contract, weekday, wno,
    coalesce({_rnd('strong / NULLIF(total, 0) * 100', 1)}, 0.0) AS ps,
    coalesce({_rnd('sideways / NULLIF(total, 0) * 100', 1)}, 0.0) AS pl
  FROM wcounts),
rules AS (
  SELECT contract, wno AS ord, 'WEEKDAY' AS kind, weekday AS condition,
    CASE WHEN ps >= 45 THEN 'STRONG' ELSE 'SIDEWAYS' END AS prediction,
    CASE WHEN ps >= 45 THEN ps ELSE pl END AS probability,
    CASE WHEN ps >= 45 THEN 'LET_RUN' ELSE 'SCALP' END AS tactic, 50.0 AS high_at
  FROM wp WHERE ps >= 45 OR pl >= 45
  UNION ALL
  SELECT contract, CASE leader WHEN 'ASIA' THEN 5 ELSE 6 END, 'PRIOR_SESSION', leader || '_WIDE', follower || '_ACTIVE',
    {_rnd('hits * 100.0 / n', 1)}, 'PREPARE_ACTIVE_SESSION', 70.0
  FROM ft WHERE n >= 4 AND {_rnd('hits * 100.0 / n', 1)} >= 60
  UNION ALL
  SELECT contract, CASE pattern WHEN 'AFTER_2_SIDEWAYS' THEN 7 ELSE 8 END, 'STREAK', pattern, outcome, probability,
    CASE pattern WHEN 'AFTER_2_SIDEWAYS' THEN 'EXPECT_EXPANSION' ELSE 'EXPECT_CONSOLIDATION' END, 65.0
  FROM streakp WHERE probability >= 50)"""

RULE_BOOK_SQL = _with(_SESSIONS + _RULES, """
SELECT contract, row_number() OVER (PARTITION BY contract ORDER BY ord)::INT AS rule_no, kind, condition, prediction,
  probability, CASE WHEN probability >= high_at THEN 'HIGH' ELSE 'MEDIUM' END AS confidence, tactic
FROM rules""")

_MONTHS = """
, months AS (
  SELECT contract, date_trunc('month', trade_date)::DATE AS month_start, avg(day_range) AS range_mean,
    stddev_samp(day_range) AS range_std, min(day_range) AS range_min, max(day_range) AS range_max,
    count(day_range)::BIGINT AS n_days, avg(volatility) AS volatility_mean,
    count_if(day_class = 'STRONG')::BIGINT AS strong_days, count_if(is_outlier)::BIGINT AS outliers,
    count_if(day_class = 'STRONG') * 100.0 / NULLIF(count(day_range), 0) AS strong_pct,
    count_if(is_outlier) * 100.0 / NULLIF(count(day_range), 0) AS outlier_pct,
    strftime(date_trunc('month', trade_date), '%B') AS month_name, year(date_trunc('month', trade_date))::INT AS year
  FROM classified GROUP BY contract, date_trunc('month', trade_date)),
pos AS (
  SELECT contract, month_start, range_mean, (row_number() OVER (PARTITION BY contract ORDER BY month_start) - 1)::INT AS position
  FROM months WHERE range_mean IS NOT NULL),
trend AS (
  SELECT contract, count(*)::BIGINT AS n_months, regr_slope(range_mean, position) AS slope,
    regr_intercept(range_mean, position) AS intercept
  FROM pos GROUP BY contract HAVING count(*) >= 2)"""

MONTHLY_STATS_SQL = _with(_CLASSIFIED + _MONTHS, "SELECT * FROM months")

MONTHLY_RANKING_SQL = _with(_CLASSIFIED + _MONTHS, """
SELECT contract, month_start, year, month_name, n_days, range_mean, strong_days, strong_pct, volatility_mean, outliers,
  CASE WHEN range_mean IS NOT NULL THEN floor(avg(rn) OVER (PARTITION BY contract, range_mean))::INT END AS volatility_rank
FROM (SELECT *, row_number() OVER (PARTITION BY contract ORDER BY range_mean DESC NULLS LAST) AS rn FROM months)""")

MONTHLY_TREND_SQL = _with(_CLASSIFIED + _MONTHS, """
SELECT contract, n_months, slope, intercept,
  CASE WHEN slope > 10 THEN 'RISING' WHEN slope < -10 THEN 'FALLING' ELSE 'STABLE' END AS trend, abs(slope) AS magnitude
FROM trend""")

MONTHLY_EXTREMES_SQL = _with(_CLASSIFIED + _MONTHS, """
, w AS (SELECT *, row_number() OVER (PARTITION BY contract ORDER BY range_mean DESC, month_start) AS a,
                 row_number() OVER (PARTITION BY contract ORDER BY range_mean, month_start) AS b
        FROM months WHERE range_mean IS NOT NULL)
SELECT x.contract, x.month_start AS widest_month, x.month_name AS widest_name, x.range_mean AS widest_value,
  y.month_start AS narrowest_month, y.month_name AS narrowest_name, y.range_mean AS narrowest_value
FROM (SELECT * FROM w WHERE a = 1) x JOIN (SELECT * FROM w WHERE b = 1) y USING (contract)""")

MONTHLY_VARIABILITY_SQL = _with(_CLASSIFIED + _MONTHS, """
, cv AS (SELECT contract, count(range_mean)::BIGINT AS n_months,
    stddev_samp(range_mean) / NULLIF(avg(range_mean), 0) * 100 AS cv_pct FROM months GROUP BY contract)
SELECT contract, n_months, cv_pct,
  CASE WHEN cv_pct > 30 THEN 'HIGH' WHEN cv_pct > 15 THEN 'MODERATE' ELSE 'LOW' END AS variability
FROM cv""")

MONTHLY_EVOLUTION_SQL = _with(_CLASSIFIED + _MONTHS, """
SELECT m.contract, m.month_start, m.range_mean, m.range_std, p.position,
  CASE WHEN m.range_mean IS NOT NULL THEN t.intercept + t.slope * p.position END AS fitted,
  CASE WHEN m.strong_pct >= 40 THEN 'HIGH' WHEN m.strong_pct >= 25 THEN 'MODERATE' ELSE 'LOW' END AS strong_band
FROM months m LEFT JOIN pos p USING (contract, month_start) LEFT JOIN trend t ON t.contract = m.contract""")

_METRICS = """
, metrics AS (
  SELECT contract, count(*)::BIGINT AS n_days, count_if(day_class = 'STRONG')::BIGINT AS strong_days,
    count_if(day_class = 'STRONG') * 100.0 / count(*) AS strong_pct,
    count_if(day_class = 'SIDEWAYS')::BIGINT AS sideways_days,
    count_if(day_class = 'SIDEWAYS') * 100.0 / count(*) AS sideways_pct,
    avg(day_range) AS range_mean, max(day_range) AS range_max, min(day_range) AS range_min,
    avg(volatility) AS volatility_mean, count_if(is_outlier)::BIGINT AS outliers, avg(volume) AS volume_mean
  FROM classified GROUP BY contract)"""

CONTRACT_METRICS_SQL = _with(_CLASSIFIED + _METRICS, "SELECT * FROM metrics")

CONTRACT_SESSION_ACTIVITY_SQL = _with(_SESSIONS, """
SELECT contract,
  coalesce(sum(bar_range_sum) FILTER (WHERE session = 'ASIA'), 0) / count(DISTINCT trade_date) AS asia_activity,
  coalesce(sum(bar_range_sum) FILTER (WHERE session = 'EUROPE'), 0) / count(DISTINCT trade_date) AS europe_activity,
  coalesce(sum(bar_range_sum) FILTER (WHERE session = 'NY'), 0) / count(DISTINCT trade_date) AS ny_activity
FROM sessions GROUP BY contract""")

CONTRACT_RATIOS_SQL = _with(_CLASSIFIED + _METRICS, """
, r AS (
  SELECT p.pair_id, p.contract_a, p.contract_b,
    a.range_mean / NULLIF(b.range_mean, 0) AS range_ratio, a.strong_pct / NULLIF(b.strong_pct, 0) AS strong_pct_ratio,
    a.volume_mean / NULLIF(b.volume_mean, 0) AS volume_ratio, abs(a.strong_pct - b.strong_pct) AS strong_pct_diff
  FROM contract_pairs p JOIN metrics a ON a.contract = p.contract_a JOIN metrics b ON b.contract = p.contract_b)
SELECT pair_id, contract_a, contract_b, range_ratio, strong_pct_ratio, volume_ratio, strong_pct_diff,
  CASE WHEN range_ratio IS NULL OR range_ratio = 0 THEN NULL WHEN range_ratio > 1 THEN contract_a ELSE contract_b END AS range_leader,
  CASE WHEN range_ratio IS NULL OR range_ratio = 0 THEN NULL WHEN range_ratio > 1 THEN range_ratio ELSE 1 / range_ratio END AS range_multiple,
  CASE WHEN volume_ratio IS NULL OR volume_ratio = 0 THEN NULL WHEN volume_ratio > 1 THEN contract_a ELSE contract_b END AS volume_leader,
  CASE WHEN volume_ratio IS NULL OR volume_ratio = 0 THEN NULL WHEN volume_ratio > 1 THEN volume_ratio ELSE 1 / volume_ratio END AS volume_multiple
FROM r""")

CONTRACT_CORRELATION_SQL = _with(_CLASSIFIED, f"""
SELECT p.pair_id, p.contract_a, p.contract_b, count(*)::BIGINT AS n_shared, {_pearson('a.day_range', 'b.day_range')} AS r,
  CASE WHEN abs({_pearson('a.day_range', 'b.day_range')}) > 0.7 THEN 'SIMILAR'
       WHEN abs({_pearson('a.day_range', 'b.day_range')}) > 0.4 THEN 'MODERATE' ELSE 'INDEPENDENT' END AS similarity
FROM contract_pairs p JOIN classified a ON a.contract = p.contract_a
JOIN classified b ON b.contract = p.contract_b AND b.trade_date = a.trade_date
WHERE a.day_range IS NOT NULL AND b.day_range IS NOT NULL
GROUP BY p.pair_id, p.contract_a, p.contract_b""")

ALL_PAIRS_CORRELATION_SQL = _with(_CLASSIFIED, f"""
SELECT a.contract AS contract_a, b.contract AS contract_b, count(*)::BIGINT AS n_shared,
  {_pearson('a.day_range', 'b.day_range')} AS r,
  CASE WHEN abs({_pearson('a.day_range', 'b.day_range')}) > 0.7 THEN 'SIMILAR'
       WHEN abs({_pearson('a.day_range', 'b.day_range')}) > 0.4 THEN 'MODERATE' ELSE 'INDEPENDENT' END AS similarity
FROM classified a JOIN classified b ON a.trade_date = b.trade_date AND a.contract < b.contract
WHERE a.day_range IS NOT NULL AND b.day_range IS NOT NULL
GROUP BY a.contract, b.contract""")

CONTRACT_OVERLAY_SQL = _with(_CLASSIFIED, """
, ok AS (SELECT * FROM contract_pairs WHERE contract_a IN (SELECT contract FROM classified)
                                         AND contract_b IN (SELECT contract FROM classified)),
dates AS (
  SELECT ok.pair_id, c.trade_date FROM ok JOIN classified c ON c.contract = ok.contract_a
  UNION SELECT ok.pair_id, c.trade_date FROM ok JOIN classified c ON c.contract = ok.contract_b)
SELECT d.pair_id, d.trade_date, a.day_range AS range_a, b.day_range AS range_b
FROM dates d JOIN ok USING (pair_id)
LEFT JOIN classified a ON a.contract = ok.contract_a AND a.trade_date = d.trade_date
LEFT JOIN classified b ON b.contract = ok.contract_b AND b.trade_date = d.trade_date""")

CONTRACT_PICKS_SQL = _with(_CLASSIFIED + _METRICS, """
SELECT
  (SELECT contract FROM metrics WHERE range_mean IS NOT NULL ORDER BY range_mean DESC, contract LIMIT 1) AS widest_contract,
  (SELECT contract FROM metrics WHERE outliers IS NOT NULL ORDER BY outliers, contract LIMIT 1) AS fewest_outliers_contract,
  (SELECT contract FROM metrics WHERE volume_mean IS NOT NULL ORDER BY volume_mean DESC, contract LIMIT 1) AS top_volume_contract""")

WEEKDAY_SESSION_MATRIX_SQL = _with(_CLASSIFIED, """
, m AS (SELECT contract, weekday, avg(bar_range) FILTER (WHERE session = 'ASIA') AS asia,
          avg(bar_range) FILTER (WHERE session = 'EUROPE') AS europe, avg(bar_range) FILTER (WHERE session = 'NY') AS ny
        FROM bars GROUP BY contract, weekday)
SELECT c.contract, wk.weekday, m.asia, m.europe, m.ny
FROM (SELECT DISTINCT contract FROM bars) c CROSS JOIN wk LEFT JOIN m ON m.contract = c.contract AND m.weekday = wk.weekday
""")

_WALK = _DAYS + """
, prior AS (
  SELECT d.contract, d.trade_date, d.day_range, count(p.day_range)::BIGINT AS n_prior,
    quantile_cont(p.day_range, 0.3333) AS q1, quantile_cont(p.day_range, 0.6667) AS q2
  FROM days d LEFT JOIN days p ON p.contract = d.contract AND p.trade_date < d.trade_date
  GROUP BY d.contract, d.trade_date, d.day_range),
wf AS (
  SELECT contract, trade_date, n_prior, CASE WHEN n_prior >= 20 THEN q1 END AS t1, CASE WHEN n_prior >= 20 THEN q2 END AS t2,
    day_range,
    CASE WHEN n_prior < 20 THEN NULL WHEN day_range >= q2 THEN 'STRONG' WHEN day_range >= q1 THEN 'INTERMEDIATE'
         ELSE 'SIDEWAYS' END AS day_class
  FROM prior)"""

WALK_FORWARD_CLASSES_SQL = _with(_WALK, "SELECT * FROM wf")

FORECAST_BACKTEST_SQL = _with(_WALK, f"""
, w AS (
  SELECT *, strftime(trade_date, '%A') AS weekday FROM wf
  WHERE day_class IS NOT NULL AND strftime(trade_date, '%A') IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')),
sc AS (
  SELECT d.contract, d.trade_date, d.day_class, count(p.day_class) AS n,
    count_if(p.day_class = 'STRONG') AS s, count_if(p.day_class = 'INTERMEDIATE') AS i,
    count_if(p.day_class = 'SIDEWAYS') AS l
  FROM w d LEFT JOIN w p ON p.contract = d.contract AND p.weekday = d.weekday AND p.trade_date < d.trade_date
  GROUP BY d.contract, d.trade_date, d.day_class),
sh AS (
  SELECT *, coalesce({_rnd('s / NULLIF(n, 0) * 100', 1)}, 0.0) AS ps, coalesce({_rnd('i / NULLIF(n, 0) * 100', 1)}, 0.0) AS pi,
    coalesce({_rnd('l / NULLIF(n, 0) * 100', 1)}, 0.0) AS pl
  FROM sc),
pr AS (
  SELECT contract, day_class,
    CASE WHEN ps >= pi AND ps >= pl THEN 'STRONG' WHEN pi >= pl THEN 'INTERMEDIATE' ELSE 'SIDEWAYS' END AS predicted
  FROM sh)
SELECT contract, count(*)::BIGINT AS n_forecasts, count_if(predicted = day_class)::BIGINT AS hits,
  count_if(predicted = day_class) / count(*) * 100 AS hit_rate
FROM pr GROUP BY contract""")


# Jobs and streams that return the rows of a query stated above.
ANALYZE_DAYS_SQL = CLASSIFY_DAYS_SQL
ANALYZE_SESSIONS_SQL = SESSION_OHLCV_SQL
ANALYZE_PATTERNS_SQL = RULE_BOOK_SQL
ANALYZE_MONTHS_SQL = MONTHLY_RANKING_SQL
STREAM_DAILY_OHLCV_SQL = DAILY_OHLCV_SQL
STREAM_SESSION_OHLCV_SQL = SESSION_OHLCV_SQL
STREAM_CONTRACT_ACCEPTANCE_SQL = CONTRACT_ACCEPTANCE_SQL

COMPARE_CONTRACTS_SQL = _with(_SESSIONS + _METRICS, """
, act AS (
  SELECT contract,
    coalesce(sum(bar_range_sum) FILTER (WHERE session = 'ASIA'), 0) / count(DISTINCT trade_date) AS asia_activity,
    coalesce(sum(bar_range_sum) FILTER (WHERE session = 'EUROPE'), 0) / count(DISTINCT trade_date) AS europe_activity,
    coalesce(sum(bar_range_sum) FILTER (WHERE session = 'NY'), 0) / count(DISTINCT trade_date) AS ny_activity
  FROM sessions GROUP BY contract)
SELECT * FROM metrics LEFT JOIN act USING (contract)""")


# Raw export lines parsed into typed bars; corrupt lines keep null values.
_PARSED = r"""
lines AS (
  SELECT regexp_replace(file_name, '\.txt$', '') AS contract, line_no,
    regexp_replace(regexp_replace(line, '^[ \t\r\n]*' || chr(65279), ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text
  FROM bar_files),
fields AS (
  SELECT contract, line_no, string_split(text, ';') AS f FROM lines WHERE text <> ''),
typed AS (
  SELECT contract, line_no, len(f) = 6 AS six,
    trim(f[1], ' \t') AS t, trim(f[2], ' \t') AS o, trim(f[3], ' \t') AS h, trim(f[4], ' \t') AS l,
    trim(f[5], ' \t') AS c, trim(f[6], ' \t') AS v
  FROM fields),
checked AS (
  SELECT *, coalesce(six AND regexp_full_match(t, '[0-9]{8} [0-9]{6}') AND try_strptime(t, '%Y%m%d %H%M%S') IS NOT NULL
    AND (o = '' OR regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (h = '' OR regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (l = '' OR regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (c = '' OR regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
    AND (v = '' OR regexp_full_match(v, '[+-]?[0-9]+')), false) AS ok
  FROM typed),
parsed AS (
  SELECT contract, line_no,
    CASE WHEN ok THEN try_strptime(t, '%Y%m%d %H%M%S') END AS ts_local,
    CASE WHEN ok AND o <> '' THEN CAST(o AS DOUBLE) END AS open,
    CASE WHEN ok AND h <> '' THEN CAST(h AS DOUBLE) END AS high,
    CASE WHEN ok AND l <> '' THEN CAST(l AS DOUBLE) END AS low,
    CASE WHEN ok AND c <> '' THEN CAST(c AS DOUBLE) END AS close,
    CASE WHEN ok AND v <> '' THEN CAST(v AS BIGINT) END AS volume,
    NOT ok AS corrupt
  FROM checked)"""

PARSE_BAR_FILES_SQL = _with(_PARSED, "SELECT * FROM parsed")

# The verdict and enrichment above, over the parsed lines instead of the typed table;
# a contract with a corrupt line is rejected too.
_FILE_BARS = (
    _PARSED + ",\ngood AS (SELECT * EXCLUDE (corrupt) FROM parsed WHERE NOT corrupt)," + _BARS.replace("bar_history", "good")
    .replace("SELECT contract FROM verdict WHERE len(errors) = 0",
             "SELECT contract FROM verdict WHERE len(errors) = 0 AND contract NOT IN "
             "(SELECT contract FROM parsed WHERE corrupt)")
)

INGEST_BAR_FILES_SQL = _with(_FILE_BARS, "SELECT * FROM bars")
STREAM_BAR_FILES_SQL = INGEST_BAR_FILES_SQL

_BOTH = (
    _BARS + ",\nhist AS (SELECT * FROM bars)," + _FILE_BARS.replace("vp AS (", "fvp AS (").replace("FROM vp", "FROM fvp")
    .replace("vp.", "fvp.").replace("steps AS (", "fsteps AS (").replace("FROM steps", "FROM fsteps")
    .replace("gaps AS (", "fgaps AS (").replace("JOIN gaps", "JOIN fgaps").replace("gaps.contract", "fgaps.contract")
    .replace("dup_times AS (", "fdup_times AS (").replace("FROM dup_times", "FROM fdup_times")
    .replace("dups AS (", "fdups AS (").replace("JOIN dups", "JOIN fdups").replace("dups.contract", "fdups.contract")
    .replace("verdict AS (", "fverdict AS (").replace("FROM verdict", "FROM fverdict")
    .replace("conv AS (", "fconv AS (").replace("FROM conv", "FROM fconv")
    .replace("bars AS (", "fbars AS (")
)

# The store after loading the history and merging the files: a delivered, accepted
# contract replaces its stored rows; others keep theirs.
MERGE_BAR_STORE_SQL = _with(_BOTH, """
SELECT * FROM hist WHERE contract NOT IN (SELECT contract FROM fbars)
UNION ALL SELECT * FROM fbars""")
REINGEST_AFTER_STOP_SQL = MERGE_BAR_STORE_SQL


# Forecast answers: the predictions of each request, in order, as a list of structs.
_PATTERNS = _SESSIONS + _FOLLOW.replace("{MED}", "m.med_sel") + _STREAKS + f"""
, wp AS (
  SELECT contract, weekday,
    coalesce({_rnd('strong / NULLIF(total, 0) * 100', 1)}, 0.0) AS ps,
    coalesce({_rnd('intermediate / NULLIF(total, 0) * 100', 1)}, 0.0) AS pi,
    coalesce({_rnd('sideways / NULLIF(total, 0) * 100', 1)}, 0.0) AS pl
  FROM wcounts),
lastpair AS (
  SELECT contract, day_class AS c1, lag(day_class) OVER (PARTITION BY contract ORDER BY trade_date) AS c0,
    row_number() OVER (PARTITION BY contract ORDER BY trade_date DESC) AS k
  FROM classified),
req AS (SELECT *, strftime(as_of_date, '%A') AS weekday FROM forecast_requests),
preds AS (
  SELECT r.context_id, 0 AS ord, 'WEEKDAY' AS kind,
    CASE WHEN ps >= pi AND ps >= pl THEN 'STRONG' WHEN pi >= pl THEN 'INTERMEDIATE' ELSE 'SIDEWAYS' END AS prediction,
    greatest(ps, pi, pl) AS probability,
    CASE WHEN greatest(ps, pi, pl) >= 50 THEN 'HIGH' ELSE 'MEDIUM' END AS confidence,
    CASE WHEN ps >= pi AND ps >= pl THEN 'LET_RUN' WHEN pi >= pl THEN NULL ELSE 'SCALP' END AS tactic
  FROM req r JOIN wp w ON w.contract = r.contract AND w.weekday = r.weekday
  UNION ALL
  SELECT r.context_id, CASE f.leader WHEN 'ASIA' THEN 1 ELSE 2 END, 'PRIOR_SESSION', f.follower || '_ACTIVE',
    {_rnd('f.hits * 100.0 / f.n', 1)},
    CASE WHEN {_rnd('f.hits * 100.0 / f.n', 1)} >= 70 THEN 'HIGH' ELSE 'MEDIUM' END, 'PREPARE_ACTIVE_SESSION'
  FROM req r JOIN ft f ON f.contract = r.contract AND f.n >= 4
  WHERE (f.leader = 'ASIA' AND r.asia_range IS NOT NULL AND r.asia_range <> 0 AND r.asia_range >= f.leader_p75)
     OR (f.leader = 'EUROPE' AND r.europe_range IS NOT NULL AND r.europe_range <> 0 AND r.europe_range >= f.leader_p75)
  UNION ALL
  SELECT r.context_id, 3, 'STREAK', s.outcome, s.probability, 'MEDIUM',
    CASE s.pattern WHEN 'AFTER_2_SIDEWAYS' THEN 'EXPECT_EXPANSION' ELSE 'EXPECT_CONSOLIDATION' END
  FROM req r JOIN lastpair l ON l.contract = r.contract AND l.k = 1
  JOIN streakp s ON s.contract = r.contract
   AND ((s.pattern = 'AFTER_2_SIDEWAYS' AND l.c1 = 'SIDEWAYS' AND l.c0 = 'SIDEWAYS')
     OR (s.pattern = 'AFTER_2_STRONG' AND l.c1 = 'STRONG' AND l.c0 = 'STRONG')))"""

FORECAST_CONTEXTS_SQL = _with(_PATTERNS, """
SELECT r.context_id, r.contract, r.as_of_date, r.weekday, r.as_of_time,
  coalesce(list({'kind': p.kind, 'prediction': p.prediction, 'probability': p.probability,
                 'confidence': p.confidence, 'tactic': p.tactic} ORDER BY p.ord) FILTER (WHERE p.kind IS NOT NULL),
           []) AS predictions
FROM req r LEFT JOIN preds p USING (context_id)
GROUP BY r.context_id, r.contract, r.as_of_date, r.weekday, r.as_of_time""")
STREAM_FORECAST_REQUESTS_SQL = FORECAST_CONTEXTS_SQL

KEY_INSIGHTS_SQL = _with(_SESSIONS, f"""
, bw AS (
  SELECT contract, weekday AS best_weekday, strong * 100.0 / total AS best_weekday_pct,
    row_number() OVER (PARTITION BY contract ORDER BY strong * 1.0 / total DESC, wno) AS k
  FROM wcounts WHERE total > 0),
dom AS (
  SELECT contract, session FROM (
    SELECT *, row_number() OVER (PARTITION BY contract, trade_date ORDER BY session_range DESC,
      CASE session WHEN 'ASIA' THEN 0 WHEN 'EUROPE' THEN 1 ELSE 2 END) AS rk
    FROM sessions WHERE session_range IS NOT NULL) WHERE rk = 1),
ds AS (
  SELECT contract, session, count(*) AS n,
    {_rnd('count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY contract)', 1)} AS pct
  FROM dom GROUP BY contract, session),
ts AS (
  SELECT contract, session AS top_session, pct AS top_session_pct,
    row_number() OVER (PARTITION BY contract ORDER BY n DESC,
      CASE session WHEN 'ASIA' THEN 0 WHEN 'EUROPE' THEN 1 ELSE 2 END) AS k
  FROM ds),
present AS (SELECT DISTINCT contract, session FROM sessions),
corr AS (
  SELECT contract, 'ASIA-EUROPE' AS label, 0 AS o, {_rnd(_pearson('asia_range', 'europe_range'), 3)} AS r FROM piv
  WHERE (contract, 'ASIA') IN (SELECT * FROM present) AND (contract, 'EUROPE') IN (SELECT * FROM present)
  GROUP BY contract
  UNION ALL
  SELECT contract, 'EUROPE-NY', 1, {_rnd(_pearson('europe_range', 'ny_range'), 3)} FROM piv
  WHERE (contract, 'EUROPE') IN (SELECT * FROM present) AND (contract, 'NY') IN (SELECT * FROM present)
  GROUP BY contract
  UNION ALL
  SELECT contract, 'ASIA-NY', 2, {_rnd(_pearson('asia_range', 'ny_range'), 3)} FROM piv
  WHERE (contract, 'ASIA') IN (SELECT * FROM present) AND (contract, 'NY') IN (SELECT * FROM present)
  GROUP BY contract
  UNION ALL
  SELECT contract, session || '-DAY', CASE session WHEN 'ASIA' THEN 3 WHEN 'EUROPE' THEN 4 ELSE 5 END,
    {_rnd(_pearson('session_range', 'day_range'), 3)}
  FROM shares2 GROUP BY contract, session),
tc AS (
  SELECT contract, label AS top_corr, r AS top_corr_r,
    row_number() OVER (PARTITION BY contract ORDER BY abs(r) DESC, o) AS k
  FROM corr WHERE r IS NOT NULL)
SELECT c.contract, bw.best_weekday, bw.best_weekday_pct, ts.top_session, ts.top_session_pct, tc.top_corr, tc.top_corr_r
FROM (SELECT DISTINCT contract FROM classified) c
LEFT JOIN bw ON bw.contract = c.contract AND bw.k = 1
LEFT JOIN ts ON ts.contract = c.contract AND ts.k = 1
LEFT JOIN tc ON tc.contract = c.contract AND tc.k = 1""")




CLASS_TRANSITIONS_SQL = _with(_CLASSIFIED, """
, t AS (
  SELECT contract, day_class AS to_class, lag(day_class) OVER (PARTITION BY contract ORDER BY trade_date) AS from_class
  FROM classified),
k AS (SELECT * FROM (VALUES ('STRONG'), ('INTERMEDIATE'), ('SIDEWAYS')) v(c)),
grid AS (SELECT c.contract, a.c AS from_class, b.c AS to_class
         FROM (SELECT DISTINCT contract FROM classified) c CROSS JOIN k a CROSS JOIN k b),
n AS (
  SELECT g.contract, g.from_class, g.to_class, count(t.to_class)::BIGINT AS n_days
  FROM grid g LEFT JOIN t ON t.contract = g.contract AND t.from_class = g.from_class AND t.to_class = g.to_class
  GROUP BY g.contract, g.from_class, g.to_class)
SELECT contract, from_class, to_class, n_days,
  n_days / NULLIF(sum(n_days) OVER (PARTITION BY contract, from_class), 0) * 100 AS pct
FROM n""")


MONTHLY_SESSION_SHARES_SQL = _with(_SESSIONS, """
, m AS (
  SELECT contract, date_trunc('month', trade_date)::DATE AS month_start, sum(bar_range_sum) AS total,
    sum(bar_range_sum) FILTER (WHERE session = 'ASIA') AS a, sum(bar_range_sum) FILTER (WHERE session = 'EUROPE') AS e,
    sum(bar_range_sum) FILTER (WHERE session = 'NY') AS n
  FROM sessions GROUP BY contract, date_trunc('month', trade_date))
SELECT contract, month_start,
  CASE WHEN total <> 0 THEN coalesce(a / total * 100, 0.0) END AS asia_share,
  CASE WHEN total <> 0 THEN coalesce(e / total * 100, 0.0) END AS europe_share,
  CASE WHEN total <> 0 THEN coalesce(n / total * 100, 0.0) END AS ny_share
FROM m""")


_TICKS = """
, tick AS (
  SELECT contract, arg_max(tick_size, entry_id) AS tick_size FROM tick_sizes WHERE tick_size > 0 GROUP BY contract)"""

VOLUME_PROFILE_SQL = _with(_BARS + _TICKS, """
, spans AS (
  SELECT contract, tick_size, volume, floor(low / tick_size + 0.5)::BIGINT AS a, floor(high / tick_size + 0.5)::BIGINT AS b
  FROM bars JOIN tick USING (contract) WHERE low IS NOT NULL AND high IS NOT NULL AND volume <> 0),
levels AS (SELECT *, unnest(generate_series(a, b)) AS level FROM spans)
SELECT contract, level, level * any_value(tick_size) AS price, sum(volume / (b - a + 1)) AS volume, count(*)::BIGINT AS n_bars
FROM levels GROUP BY contract, level""")

PRICE_GAPS_SQL = _with(_BARS + _TICKS, """
, one AS (
  SELECT * FROM bars JOIN tick USING (contract)
  QUALIFY row_number() OVER (PARTITION BY contract, ts_local ORDER BY line_no DESC, close DESC NULLS LAST, open DESC NULLS LAST) = 1),
jumps AS (
  SELECT contract, session,
    floor((open - lag(close) OVER (PARTITION BY contract ORDER BY ts_local)) / tick_size + 0.5)::BIGINT AS ticks
  FROM one)
SELECT contract, session, ticks, count(*)::BIGINT AS n_steps,
  count(*) / sum(count(*)) OVER (PARTITION BY contract, session) * 100 AS pct
FROM jumps WHERE ticks IS NOT NULL GROUP BY contract, session, ticks""")

PAIR_LEAD_LAG_SQL = _with(_BARS, f"""
, closes AS (
  SELECT contract, date_trunc('hour', ts_local)::TIMESTAMP AS h, last(close ORDER BY ts_local, line_no, close) AS close
  FROM bars WHERE close IS NOT NULL GROUP BY 1, 2),
hourly AS (
  SELECT a.contract, a.h, a.close - b.close AS move
  FROM closes a JOIN closes b ON b.contract = a.contract AND b.h = a.h - INTERVAL 1 HOUR),
lags AS (SELECT unnest(generate_series(-3, 3))::INT AS lag)
SELECT pair_id, contract_a, contract_b, lag, count(*)::BIGINT AS n, {_pearson('a.move', 'b.move')} AS r
FROM contract_pairs CROSS JOIN lags
JOIN hourly a ON a.contract = contract_a JOIN hourly b ON b.contract = contract_b AND b.h = a.h + lag * INTERVAL 1 HOUR
GROUP BY pair_id, contract_a, contract_b, lag""")

SALVAGE_CONTRACTS_SQL = """
SELECT * FROM (
  SELECT contract, line_no, ts_local, open, high, low, close, volume, list_filter([
    CASE WHEN open > high OR open < low OR close > high OR close < low THEN 'CONTAINMENT' END,
    CASE WHEN high < low THEN 'HIGH_LOW' END,
    CASE WHEN ts_local IS NULL THEN 'NULL_TIME' END,
    CASE WHEN least(open, high, low, close) < 1000 OR greatest(open, high, low, close) > 50000 THEN 'PRICE_BOUNDS' END,
    CASE WHEN volume < 0 THEN 'VOLUME' END], lambda x: x IS NOT NULL) AS reasons
  FROM bar_history) WHERE len(reasons) > 0"""

# One row per contract: span and classes of its days, best weekday, top session and latest class.
_REPORT = """
, bestw AS (
  SELECT contract, weekday AS best_weekday FROM wcounts WHERE total > 0
  QUALIFY row_number() OVER (PARTITION BY contract ORDER BY strong * 1.0 / total DESC, wno) = 1),
widest AS (
  SELECT contract, session, CASE session WHEN 'ASIA' THEN 0 WHEN 'EUROPE' THEN 1 ELSE 2 END AS sno
  FROM sessions WHERE session_range IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contract, trade_date ORDER BY session_range DESC, sno) = 1),
tops AS (
  SELECT contract, session AS top_session FROM widest GROUP BY contract, session, sno
  QUALIFY row_number() OVER (PARTITION BY contract ORDER BY count(*) DESC, sno) = 1),
report AS (
  SELECT contract, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::BIGINT AS n_days,
    count_if(day_class = 'STRONG')::BIGINT AS strong_days, count_if(day_class = 'INTERMEDIATE')::BIGINT AS intermediate_days,
    count_if(day_class = 'SIDEWAYS')::BIGINT AS sideways_days, count_if(is_outlier)::BIGINT AS outliers,
    avg(day_range) AS range_mean, max(day_range) AS range_max, any_value(best_weekday) AS best_weekday,
    any_value(top_session) AS top_session, arg_max(day_class, trade_date) AS latest_class
  FROM classified LEFT JOIN bestw USING (contract) LEFT JOIN tops USING (contract) GROUP BY contract)"""

REPORT_REQUESTED_CONTRACTS_SQL = _with(_SESSIONS + _REPORT, """
SELECT contract, report.n_days IS NOT NULL AS in_store, report.* EXCLUDE (contract)
FROM (SELECT contract_a AS contract FROM contract_pairs UNION SELECT contract_b FROM contract_pairs)
LEFT JOIN report USING (contract)""")

REPORT_EXPORT_FILES_SQL = _with(_FILE_BARS + _SESSIONS[len(_BARS):] + _REPORT + _RULES, """
SELECT contract, report.n_days IS NOT NULL AS accepted, n_lines, n_corrupt, report.* EXCLUDE (contract, latest_class),
  CASE WHEN report.n_days IS NOT NULL THEN coalesce(n_rules, 0) END AS n_rules
FROM (SELECT contract, count(*)::BIGINT AS n_lines, count_if(corrupt)::BIGINT AS n_corrupt FROM parsed GROUP BY contract)
LEFT JOIN report USING (contract)
LEFT JOIN (SELECT contract, count(*)::BIGINT AS n_rules FROM rules GROUP BY contract) USING (contract)""")

LIVE_BOARD_SQL = _with(_SESSIONS + _WALK[len(_DAYS):], """
SELECT contract, trade_date, arg_max(b.session, b.ts_local) AS session, any_value(d.close) AS last_price,
  any_value(d.day_range) AS day_range, any_value(d.change) AS change, any_value(d.direction) AS direction,
  any_value(d.volume) AS volume, any_value(asia_range) AS asia_range, any_value(europe_range) AS europe_range,
  any_value(ny_range) AS ny_range, any_value(t1) AS t1, any_value(t2) AS t2, any_value(wf.day_class) AS day_class
FROM days d JOIN wf USING (contract, trade_date) JOIN piv USING (contract, trade_date) JOIN bars b USING (contract)
WHERE trade_date = (SELECT max(trade_date) FROM days m WHERE m.contract = d.contract)
GROUP BY contract, trade_date""")


def all_sql() -> dict[str, str]:
    """Every statement above, keyed by the query it states."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
