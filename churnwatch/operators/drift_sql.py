"""Reference SQL (DuckDB dialect) for the profile, drift and window-quality jobs.

Written straight from the metric definitions with plain window functions,
independently of the distributed running sums in ``drift.py``, and compared
with it by the test suite.  Tables are views under their own names; the
lookback ends at 2025-10-01 00:00 UTC.
"""

from __future__ import annotations

from churnwatch.schema import MONITOR_CATEGORICAL, MONITOR_NUMERIC, PROFILE_COLUMNS


def _cast_list(cols, typ):
    return ", ".join(f"CAST({c} AS {typ}) AS {c}" for c in cols)


def _names(cols):
    return ", ".join(cols)


def _values(cols):
    return ", ".join(f"('{c}')" for c in cols)


_WINDOW = """
w AS (SELECT DISTINCT * FROM inference_log
      WHERE inference_timestamp >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
        AND inference_timestamp <= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
wd AS (SELECT *, CAST(timezone('UTC', inference_timestamp) AS DATE) AS window_date FROM w),
win AS (SELECT DISTINCT model_id, window_date FROM wd)"""

_WSTRUCT = (
    "{'start': timezone('UTC', window_date::TIMESTAMP), "
    "'end': timezone('UTC', window_date::TIMESTAMP + INTERVAL 1 DAY)}"
)

PROFILE_COLUMNS_SQL = f"""
WITH {_WINDOW},
wcast AS (SELECT model_id, window_date, {_cast_list(PROFILE_COLUMNS, 'DOUBLE')} FROM wd),
bcast AS (SELECT model_id, {_cast_list(PROFILE_COLUMNS, 'DOUBLE')} FROM scoring_baseline),
wl AS (SELECT * FROM wcast UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_names(PROFILE_COLUMNS)}))),
bl AS (SELECT * FROM bcast UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_names(PROFILE_COLUMNS)})))
SELECT 'INPUT' AS log_type, model_id, {_WSTRUCT} AS window, '1 day' AS granularity, column_name,
       count(value) AS count, avg(value) AS avg, stddev_samp(value) AS stddev, min(value) AS min,
       max(value) AS max, 100.0 * count(*) FILTER (WHERE value = 0) / count(*) AS percent_zeros,
       100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS percent_nulls,
       quantile_cont(value, [0.25, 0.5, 0.75]) AS quartiles
FROM wl GROUP BY model_id, window_date, column_name
UNION ALL
SELECT 'BASELINE', model_id, NULL, NULL, column_name,
       count(value), avg(value), stddev_samp(value), min(value), max(value),
       100.0 * count(*) FILTER (WHERE value = 0) / count(*), 100.0 * count(*) FILTER (WHERE value IS NULL) / count(*),
       quantile_cont(value, [0.25, 0.5, 0.75])
FROM bl GROUP BY model_id, column_name
"""

_NUMERIC_COUNTS = f"""
wl AS (UNPIVOT (SELECT model_id, window_date, {_cast_list(MONITOR_NUMERIC, 'DOUBLE')} FROM wd)
       ON {_names(MONITOR_NUMERIC)} INTO NAME column_name VALUE value),
bl AS (UNPIVOT (SELECT model_id, {_cast_list(MONITOR_NUMERIC, 'DOUBLE')} FROM scoring_baseline)
       ON {_names(MONITOR_NUMERIC)} INTO NAME column_name VALUE value),
q AS (SELECT model_id, window_date, column_name, value, count(*) AS q_cnt FROM wl GROUP BY ALL),
p AS (SELECT model_id, column_name, value, count(*) AS p_cnt FROM bl GROUP BY ALL),
nn AS (SELECT model_id, column_name, sum(p_cnt) AS n FROM p GROUP BY ALL),
mm AS (SELECT model_id, window_date, column_name, sum(q_cnt) AS m FROM q GROUP BY ALL)"""

_ECDF = f"""
WITH {_WINDOW}, {_NUMERIC_COUNTS},
pr AS (SELECT p.*, win.window_date FROM p JOIN win USING (model_id)),
pooled AS (
  SELECT coalesce(pr.model_id, q.model_id) AS model_id, coalesce(pr.window_date, q.window_date) AS window_date,
         coalesce(pr.column_name, q.column_name) AS column_name, coalesce(pr.value, q.value) AS value,
         coalesce(p_cnt, 0) AS p_cnt, coalesce(q_cnt, 0) AS q_cnt
  FROM pr FULL JOIN q ON pr.model_id = q.model_id AND pr.window_date = q.window_date
                      AND pr.column_name = q.column_name AND pr.value = q.value),
c AS (
  SELECT pooled.*, nn.n, mm.m,
         sum(p_cnt) OVER (PARTITION BY pooled.model_id, pooled.window_date, pooled.column_name ORDER BY value) AS cp,
         sum(q_cnt) OVER (PARTITION BY pooled.model_id, pooled.window_date, pooled.column_name ORDER BY value) AS cq,
         lead(value) OVER (PARTITION BY pooled.model_id, pooled.window_date, pooled.column_name ORDER BY value) AS nxt
  FROM pooled JOIN nn USING (model_id, column_name) JOIN mm USING (model_id, window_date, column_name)),
stats AS (
  SELECT model_id, window_date, column_name, max(abs(cp / n - cq / m)) AS d,
         sum(coalesce(abs(cp / n - cq / m) * (nxt - value), 0)) AS wd
  FROM c GROUP BY ALL),
frame AS (SELECT win.model_id, win.window_date, cols.column_name FROM win,
          (VALUES {_values(MONITOR_NUMERIC)}) cols(column_name)),
res AS (
  SELECT frame.*, coalesce(nn.n, 0) AS n, coalesce(mm.m, 0) AS m, stats.d, stats.wd
  FROM frame LEFT JOIN nn USING (model_id, column_name) LEFT JOIN mm USING (model_id, window_date, column_name)
  LEFT JOIN stats USING (model_id, window_date, column_name)),
res2 AS (SELECT *, d * sqrt(n * m / (n + m)) AS lam FROM res)"""

DRIFT_KS_SQL = (
    _ECDF
    + """
SELECT model_id, window_date, column_name, n, m,
       {'statistic': d,
        'pvalue': CASE WHEN d IS NULL THEN NULL WHEN lam < 0.2 THEN 1.0
                       ELSE least(greatest(2 * list_sum(list_transform(range(1, 101),
                            lambda k: pow(-1, k - 1) * exp(-2 * k * k * lam * lam))), 0.0), 1.0) END} AS ks_test
FROM res2
"""
)

DRIFT_WASSERSTEIN_SQL = (
    _ECDF
    + """
SELECT model_id, window_date, column_name, wd AS wasserstein_distance FROM res2
"""
)

_SHARES = f"""
WITH {_WINDOW}, {_NUMERIC_COUNTS},
edges AS (
  SELECT model_id, column_name,
         list_sort(list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS e
  FROM bl GROUP BY ALL),
qn AS (SELECT q.model_id, q.window_date, q.column_name,
              '#' || CAST(len(list_filter(edges.e, lambda x: x < q.value)) AS VARCHAR) AS bin, q_cnt
       FROM q JOIN edges USING (model_id, column_name)),
pn AS (SELECT p.model_id, p.column_name,
              '#' || CAST(len(list_filter(edges.e, lambda x: x < p.value)) AS VARCHAR) AS bin, p_cnt
       FROM p JOIN edges USING (model_id, column_name)),
wc AS (UNPIVOT (SELECT model_id, window_date, {_cast_list(MONITOR_CATEGORICAL, 'VARCHAR')} FROM wd)
       ON {_names(MONITOR_CATEGORICAL)} INTO NAME column_name VALUE bin),
bc AS (UNPIVOT (SELECT model_id, {_cast_list(MONITOR_CATEGORICAL, 'VARCHAR')} FROM scoring_baseline)
       ON {_names(MONITOR_CATEGORICAL)} INTO NAME column_name VALUE bin),
qb AS (SELECT model_id, window_date, column_name, bin, sum(q_cnt) AS q_cnt FROM qn GROUP BY ALL
       UNION ALL SELECT model_id, window_date, column_name, bin, count(*) FROM wc GROUP BY ALL),
pb AS (SELECT model_id, column_name, bin, sum(p_cnt) AS p_cnt FROM pn GROUP BY ALL
       UNION ALL SELECT model_id, column_name, bin, count(*) FROM bc GROUP BY ALL),
nb AS (SELECT model_id, column_name, sum(p_cnt) AS n FROM pb GROUP BY ALL),
mb AS (SELECT model_id, window_date, column_name, sum(q_cnt) AS m FROM qb GROUP BY ALL),
pr AS (SELECT pb.*, win.window_date FROM pb JOIN win USING (model_id)),
g AS (
  SELECT coalesce(pr.model_id, qb.model_id) AS model_id, coalesce(pr.window_date, qb.window_date) AS window_date,
         coalesce(pr.column_name, qb.column_name) AS column_name,
         coalesce(p_cnt, 0) AS p_cnt, coalesce(q_cnt, 0) AS q_cnt
  FROM pr FULL JOIN qb ON pr.model_id = qb.model_id AND pr.window_date = qb.window_date
                       AND pr.column_name = qb.column_name AND pr.bin = qb.bin),
s AS (SELECT g.model_id, g.window_date, g.column_name, p_cnt / n AS ps, q_cnt / m AS qs
      FROM g JOIN nb USING (model_id, column_name) JOIN mb USING (model_id, window_date, column_name)),
st AS (
  SELECT model_id, window_date, column_name,
         sum((greatest(qs, 1e-4) - greatest(ps, 1e-4)) * ln(greatest(qs, 1e-4) / greatest(ps, 1e-4))) AS psi,
         sqrt(greatest(sum(CASE WHEN ps > 0 THEN ps * log2(ps / ((ps + qs) / 2)) ELSE 0 END) / 2
                     + sum(CASE WHEN qs > 0 THEN qs * log2(qs / ((ps + qs) / 2)) ELSE 0 END) / 2, 0)) AS js,
         sum(abs(ps - qs)) / 2 AS tv, max(abs(ps - qs)) AS gap
  FROM s GROUP BY ALL),
frame AS (SELECT win.model_id, win.window_date, cols.column_name FROM win,
          (VALUES {_values(MONITOR_NUMERIC + MONITOR_CATEGORICAL)}) cols(column_name)),
res AS (SELECT frame.*, st.psi, st.js, st.tv, st.gap FROM frame LEFT JOIN st USING (model_id, window_date, column_name))"""

DRIFT_PSI_SQL = _SHARES + "\nSELECT model_id, window_date, column_name, psi AS population_stability_index FROM res\n"
DRIFT_JS_SQL = _SHARES + "\nSELECT model_id, window_date, column_name, js AS js_distance FROM res\n"
DRIFT_TV_SQL = _SHARES + "\nSELECT model_id, window_date, column_name, tv AS tv_distance, gap AS max_bin_gap FROM res\n"

_QUALITY = f"""
WITH {_WINDOW},
c AS (
  SELECT model_id, window_date, count(*) AS n,
         count(*) FILTER (WHERE churn_label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE churn_label <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE churn_label = 1 AND prediction <> 1) AS fn, count(*) FILTER (WHERE churn_label <> 1 AND prediction <> 1) AS tn,
         avg(-(churn_label * ln(least(greatest(churn_probability, 1e-15), 1 - 1e-15))
              + (1 - churn_label) * ln(1 - least(greatest(churn_probability, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM wd WHERE churn_label IS NOT NULL GROUP BY ALL),
k AS (
  SELECT *, (tp + tn) / n AS acc,
         tp + fn + fp > 0 AS pos_present, tn + fp + fn > 0 AS neg_present,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM c),
k2 AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CAST(pos_present AS INTEGER) + CAST(neg_present AS INTEGER) AS kc
  FROM k),
q AS (
  SELECT model_id, window_date, n, acc, log_loss,
         (CASE WHEN pos_present THEN p1 ELSE 0 END + CASE WHEN neg_present THEN p0 ELSE 0 END) / kc AS p_macro,
         (p1 * (tp + fn) + p0 * (tn + fp)) / n AS p_weighted,
         (CASE WHEN pos_present THEN r1 ELSE 0 END + CASE WHEN neg_present THEN r0 ELSE 0 END) / kc AS r_macro,
         (r1 * (tp + fn) + r0 * (tn + fp)) / n AS r_weighted,
         (CASE WHEN pos_present THEN f1 ELSE 0 END + CASE WHEN neg_present THEN f0 ELSE 0 END) / kc AS f_macro,
         (f1 * (tp + fn) + f0 * (tn + fp)) / n AS f_weighted
  FROM k2)"""

WINDOW_QUALITY_SQL = (
    _QUALITY
    + f"""
SELECT model_id, {_WSTRUCT} AS window, n AS labeled_rows, acc AS accuracy, log_loss,
       {{'macro': p_macro, 'micro': acc, 'weighted': p_weighted}} AS precision,
       {{'macro': r_macro, 'micro': acc, 'weighted': r_weighted}} AS recall,
       {{'macro': f_macro, 'micro': acc, 'weighted': f_weighted}} AS f1_score
FROM q
"""
)

QUALITY_REPORT_SQL = (
    _QUALITY
    + """
SELECT model_id, window_date, acc AS accuracy, p_weighted AS precision, r_weighted AS recall,
       f_weighted AS f1_score, log_loss
FROM q ORDER BY window_date, model_id
"""
)


STREAM_DRIFT_PSI_SQL = DRIFT_PSI_SQL.replace(
    """      WHERE inference_timestamp >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
        AND inference_timestamp <= TIMESTAMPTZ '2025-10-01 00:00:00+00'""",
    "",
)


PROFILE_REPORT_SQL = (
    "SELECT column_name, \"window\", model_id, count, avg, stddev, min, max, percent_zeros, percent_nulls FROM ("
    + PROFILE_COLUMNS_SQL
    + ") WHERE log_type = 'INPUT' ORDER BY column_name, \"window\".start, model_id"
)
