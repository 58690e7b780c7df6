"""DuckDB statements for exposures, repeated borrowing and drivers of conversion, in the literal form of their definitions."""

from ..operators.funnel_sql import CARD_VIEWS_SQL, ELIGIBLE_SELLERS_SQL, PRODUCT_CLICKS_SQL, SITES, WINDOW
from .marts_sql import FUNNEL_COHORT_SQL

_EVER = "<= DATE '2026-04-25'"

CLICK_RATE_BY_EXPOSURE_SQL = f"""
WITH v AS MATERIALIZED ({CARD_VIEWS_SQL.replace(WINDOW, _EVER)}), c AS MATERIALIZED ({PRODUCT_CLICKS_SQL.replace(WINDOW, _EVER)}),
s AS MATERIALIZED ({ELIGIBLE_SELLERS_SQL}),
x AS MATERIALIZED (
  SELECT v.*, row_number() OVER (PARTITION BY user_id, site ORDER BY day) AS exposure_no,
         EXISTS (SELECT 1 FROM c WHERE CAST(c.cust_id AS VARCHAR) = v.user_id AND c.site = v.site AND c.day = v.day) AS hit
  FROM v
), f AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM x e WHERE e.user_id = x.user_id AND e.site = x.site AND e.day < x.day AND e.hit) AS untouched
  FROM x
  WHERE day >= DATE '2026-01-21'
    AND EXISTS (SELECT 1 FROM s WHERE CAST(s.cust_id AS VARCHAR) = x.user_id AND s.site = x.site AND s.month_id = year(x.day) * 100 + month(x.day))
)
SELECT site, CAST(exposure_no AS INTEGER) AS exposure_no, count(*) AS exposures, count(*) FILTER (hit) AS clicked,
       count(*) FILTER (untouched) AS fresh, count(*) FILTER (untouched AND hit) AS first_clicks,
       count(*) FILTER (hit) * 100.0::DOUBLE / count(*) AS click_rate,
       count(*) FILTER (untouched AND hit) * 100.0::DOUBLE / nullif(count(*) FILTER (untouched), 0) AS first_click_rate
FROM f GROUP BY ALL
"""

REPEAT_BORROWING_SQL = f"""
WITH loan AS MATERIALIZED (
  SELECT c.cust_id, c.site, c.created, date_trunc('month', c.created) AS month, upper(trim(c.first_credit_flag)) IN ('NEW', '1') AS is_new,
         CASE WHEN c.renewed_credit_id IS NOT NULL THEN c.extra_amt_lc::DOUBLE / nullif(r.rate, 0)::DOUBLE ELSE c.amt_usd::DOUBLE END AS usd
  FROM credits c
  LEFT JOIN (SELECT site, day, max(rate) AS rate FROM fx_rates GROUP BY ALL) r ON r.site = c.site AND r.day = c.created
  WHERE c.site IN {SITES} AND c.created {_EVER} AND c.status NOT IN ('CANCELLED', 'ANNULLED', 'PENDING')
    AND NOT contains(c.product_code, 'REFI') AND c.product <> 'auto'
), person AS MATERIALIZED (
  SELECT cust_id, site, min(month) AS cohort FROM loan l
  WHERE created = (SELECT min(created) FROM loan f WHERE f.cust_id = l.cust_id AND f.site = l.site)
  GROUP BY ALL HAVING bool_or(is_new)
), life AS (
  SELECT p.*, unnest(range(0, CAST(date_diff('month', cohort, DATE '2026-04-01') AS BIGINT) + 1)) AS age FROM person p
), counted AS (
  SELECT l.site, l.cohort, l.age, l.cust_id, count(*) FILTER (b.month = l.cohort + to_months(CAST(l.age AS INTEGER))) AS here, count(*) AS so_far,
         sum(b.usd) FILTER (b.month = l.cohort + to_months(CAST(l.age AS INTEGER))) AS usd
  FROM life l JOIN loan b ON b.cust_id = l.cust_id AND b.site = l.site AND b.month <= l.cohort + to_months(CAST(l.age AS INTEGER))
  GROUP BY ALL
)
SELECT site, CAST(cohort AS DATE) AS cohort, CAST(age AS INTEGER) AS age, count(*) AS borrowers, count(*) FILTER (here > 0) AS active,
       count(*) FILTER (so_far >= 2) AS repeated, coalesce(sum(usd), 0) AS credit_usd
FROM counted GROUP BY ALL
"""

CONVERSION_CHANGE_DRIVERS_SQL = f"""
WITH cell AS MATERIALIZED (
  SELECT month, site, product, segment, sum(offered) AS n, sum(originated) AS k FROM ({FUNNEL_COHORT_SQL}) m GROUP BY ALL
), total AS MATERIALIZED (SELECT month, sum(n) AS n, sum(k) AS k FROM cell GROUP BY ALL),
pair AS (SELECT a.month, a.n AS n, a.k AS k, b.month AS earlier, b.n AS pn, b.k AS pk FROM total a JOIN total b ON b.month = a.month - INTERVAL 1 MONTH),
key AS (SELECT DISTINCT pair.*, site, product, segment FROM pair JOIN cell ON cell.month IN (pair.month, pair.earlier)),
j AS (
  SELECT k.month, k.site, k.product, k.segment, coalesce(a.n, 0)::BIGINT AS offered, coalesce(a.k, 0)::BIGINT AS originated,
         coalesce(b.n, 0)::BIGINT AS prev_offered, coalesce(b.k, 0)::BIGINT AS prev_originated,
         k.n::DOUBLE AS n, k.pn::DOUBLE AS pn, k.pk * 100.0::DOUBLE / k.pn AS base
  FROM key k
  LEFT JOIN cell a ON a.month = k.month AND a.site = k.site AND a.product = k.product AND a.segment IS NOT DISTINCT FROM k.segment
  LEFT JOIN cell b ON b.month = k.earlier AND b.site = k.site AND b.product = k.product AND b.segment IS NOT DISTINCT FROM k.segment
), r AS (SELECT *, CASE WHEN prev_offered > 0 THEN prev_originated * 100.0::DOUBLE / prev_offered ELSE base END AS prev_cvr FROM j)
SELECT month, site, product, segment, offered, originated, prev_offered, prev_originated,
       (offered / n - prev_offered / pn) * (prev_cvr - base) AS mix_effect,
       CASE WHEN offered > 0 THEN offered / n * (originated * 100.0::DOUBLE / offered - prev_cvr) ELSE 0 END AS rate_effect
FROM r
"""
