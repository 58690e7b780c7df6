"""DuckDB statements for the queries about single offers and credits, in the literal form of their definitions."""

from ..operators.funnel_sql import (
    ATTRIBUTED_CREDITS_SQL,
    CARD_VIEWS_SQL,
    CLICKED_STAGES_PERIOD_SQL,
    ELIGIBLE_OFFERS_SQL,
    ELIGIBLE_SELLERS_SQL,
    LATEST_OFFERS_SQL,
    OFFER_TOUCH_FLAGS_SQL,
    SITES,
    WINDOW,
)
from .marts_sql import FUNNEL_MONTHLY_SQL

_PRODUCTS = "('fixed','sales_pct','express','line')"
_LAST_DAY = "DATE '2026-04-25'"

OFFER_OUTCOMES_SQL = f"""
WITH touched AS ({OFFER_TOUCH_FLAGS_SQL}), offers AS ({ELIGIBLE_OFFERS_SQL}), stages AS ({CLICKED_STAGES_PERIOD_SQL}),
credit AS MATERIALIZED ({ATTRIBUTED_CREDITS_SQL})
SELECT f.prop_id, f.cust_id, f.site, f.month, f.product, o.created, o.segment, kyc.entity_type, o.amt_lc, o.amt_usd, f.viewed, f.clicked,
       s.stage, s.path,
       (SELECT count(*) FROM credit c WHERE c.prop_id = f.prop_id AND c.site = f.site) AS credit_count,
       (SELECT sum(amt_lc) FROM credit c WHERE c.prop_id = f.prop_id AND c.site = f.site) AS credit_lc,
       (SELECT sum(amt_usd) FROM credit c WHERE c.prop_id = f.prop_id AND c.site = f.site) AS credit_usd,
       (SELECT min(created) FROM credit c WHERE c.prop_id = f.prop_id AND c.site = f.site) AS first_credit
FROM touched f
JOIN offers o ON o.prop_id = f.prop_id
LEFT JOIN kyc ON kyc.cust_id = f.cust_id
LEFT JOIN stages s ON s.cust_id = CAST(f.cust_id AS VARCHAR) AND s.site = f.site AND s.product = f.product
"""

CONVERSION_BY_OFFER_AGE_SQL = f"""
WITH o AS MATERIALIZED ({OFFER_OUTCOMES_SQL}), days AS (SELECT unnest(range(0, 200)) AS age)
SELECT site, month, product, CAST(age AS INTEGER) AS age, count(*) AS observed,
       count(*) FILTER (first_credit <= created + CAST(age AS INTEGER)) AS converted,
       round(count(*) FILTER (first_credit <= created + CAST(age AS INTEGER)) * 100.0 / count(*), 2) AS cvr
FROM o JOIN days ON created + CAST(age AS INTEGER) <= {_LAST_DAY}
GROUP BY ALL
"""

CONVERSION_FORECAST_SQL = f"""
WITH o AS MATERIALIZED (
  SELECT *, date_diff('day', created, {_LAST_DAY}) AS reach, greatest(date_diff('day', created, first_credit), 0) AS raw_age FROM ({OFFER_OUTCOMES_SQL}) x
), a AS MATERIALIZED (SELECT *, CASE WHEN first_credit IS NOT NULL THEN raw_age END AS age FROM o),
days AS (SELECT unnest(range(0, 31)) AS d),
chance AS MATERIALIZED (
  SELECT site, product, d, count(*) FILTER (age = d) * 1.0::DOUBLE / count(*) AS p
  FROM a JOIN days ON reach >= d AND (age IS NULL OR age >= d) GROUP BY ALL
), single AS (
  SELECT a.site, a.month, a.product, a.prop_id, a.age,
         CASE WHEN a.age IS NULL AND a.reach < 30 THEN 1 - coalesce(product(1 - c.p), 1) ELSE 0 END AS hope
  FROM a LEFT JOIN chance c ON c.site = a.site AND c.product = a.product AND c.d > a.reach
  GROUP BY a.site, a.month, a.product, a.prop_id, a.age, a.reach
)
SELECT site, month, product, count(*) AS offered, count(*) FILTER (age <= 30) AS converted,
       count(*) FILTER (age <= 30) + sum(hope) AS expected, (count(*) FILTER (age <= 30) + sum(hope)) * 100 / count(*) AS expected_cvr
FROM single GROUP BY ALL
"""

UNFINISHED_APPLICATIONS_SQL = f"""
WITH o AS MATERIALIZED ({OFFER_OUTCOMES_SQL})
SELECT o.cust_id, o.site, o.prop_id, o.product, o.created,
       CASE WHEN p.status = 'CLOSED' THEN CAST(p.finished AS DATE) ELSE p.expires END AS last_day, o.segment, o.stage, o.path, o.amt_usd
FROM o JOIN proposals p ON p.prop_id = o.prop_id
WHERE o.stage IN (2, 3, 4) AND CASE WHEN p.status = 'CLOSED' THEN CAST(p.finished AS DATE) ELSE p.expires END >= {_LAST_DAY}
  AND NOT EXISTS (SELECT 1 FROM credits c WHERE c.created <= {_LAST_DAY} AND c.prop_id = o.prop_id AND c.site = o.site)
  AND NOT EXISTS (SELECT 1 FROM credits c WHERE c.created <= {_LAST_DAY} AND c.cust_id = o.cust_id AND c.site = o.site AND c.product = o.product
                  AND c.created >= o.created)
QUALIFY row_number() OVER (PARTITION BY o.cust_id, o.site ORDER BY o.stage DESC, o.created DESC, o.prop_id DESC) = 1
"""

CREDIT_ATTRIBUTION_AUDIT_SQL = f"""
WITH latest AS MATERIALIZED ({LATEST_OFFERS_SQL}), seller AS MATERIALIZED ({ELIGIBLE_SELLERS_SQL}), touched AS MATERIALIZED ({ATTRIBUTED_CREDITS_SQL})
SELECT c.credit_id, c.prop_id, c.cust_id, c.site, c.product, c.created, c.amt_usd,
  CASE WHEN (c.site IN {SITES} AND c.product IN {_PRODUCTS} AND c.created {WINDOW}) IS NOT TRUE THEN 'out_of_scope'
       WHEN c.credit_id NOT IN (SELECT credit_id FROM touched) THEN 'no_touch'
       WHEN p.prop_id IS NULL THEN 'no_offer'
       WHEN (p.site IN {SITES} AND p.product IN {_PRODUCTS} AND p.created {WINDOW} AND p.is_duplicate = 0) IS NOT TRUE THEN 'offer_excluded'
       WHEN p.prop_id NOT IN (SELECT prop_id FROM latest) THEN 'offer_superseded'
       WHEN NOT EXISTS (SELECT 1 FROM seller s WHERE s.cust_id = p.cust_id AND s.site = p.site
                        AND s.month_id = year(p.created) * 100 + month(p.created)) THEN 'not_eligible'
       ELSE 'counted' END AS outcome
FROM credits c LEFT JOIN proposals p ON p.prop_id = c.prop_id AND p.site = c.site
"""

_TOTALS = "SELECT site, month, product, sum(offered) AS offered, sum(originated) AS originated, coalesce(sum(credit_usd), 0) AS credit_usd FROM"
_EARLIER_SQL = FUNNEL_MONTHLY_SQL.replace("2026-04-25", "2026-04-10").replace(
    "FROM page_events\nWHERE", "FROM page_events\nWHERE CAST(received_ts AS DATE) <= DATE '2026-04-10' AND"
)

MART_RESTATEMENT_SQL = f"""
WITH b AS ({_TOTALS} ({_EARLIER_SQL}) x GROUP BY ALL), a AS ({_TOTALS} ({FUNNEL_MONTHLY_SQL}) x GROUP BY ALL),
j AS (
  SELECT site, month, product,
         CAST(coalesce(b.offered, 0) AS BIGINT) AS before_offered, CAST(coalesce(a.offered, 0) AS BIGINT) AS after_offered,
         CAST(coalesce(b.originated, 0) AS BIGINT) AS before_originated, CAST(coalesce(a.originated, 0) AS BIGINT) AS after_originated,
         CAST(coalesce(b.credit_usd, 0) AS DOUBLE) AS before_credit_usd, CAST(coalesce(a.credit_usd, 0) AS DOUBLE) AS after_credit_usd
  FROM b FULL JOIN a USING (site, month, product)
)
SELECT *, before_offered <> after_offered OR before_originated <> after_originated OR before_credit_usd <> after_credit_usd AS changed FROM j
"""

CARD_INCREMENTAL_LIFT_SQL = f"""
WITH v AS MATERIALIZED ({CARD_VIEWS_SQL}),
o AS (
  SELECT o.site, o.product, o.month, o.segment,
         EXISTS (SELECT 1 FROM v WHERE v.user_id = CAST(o.cust_id AS VARCHAR) AND v.site = o.site AND v.day BETWEEN o.created AND o.created + 5) AS exposed,
         EXISTS (SELECT 1 FROM credits c WHERE c.prop_id = o.prop_id AND c.site = o.site AND c.created > o.created + 5 AND c.created <= {_LAST_DAY}) AS borrowed
  FROM ({ELIGIBLE_OFFERS_SQL}) o
  WHERE o.created <= DATE '2026-04-20'
    AND NOT EXISTS (SELECT 1 FROM credits c WHERE c.prop_id = o.prop_id AND c.site = o.site AND c.created <= o.created + 5)
), strata AS (
  SELECT site, product, month, segment, count(*) FILTER (exposed) AS e, count(*) FILTER (NOT exposed) AS u,
         count(*) FILTER (exposed AND borrowed) AS eb, count(*) FILTER (NOT exposed AND borrowed) AS ub
  FROM o GROUP BY ALL HAVING count(*) FILTER (exposed) > 0 AND count(*) FILTER (NOT exposed) > 0
), r AS (
  SELECT site, product, CAST(sum(e) AS BIGINT) AS exposed, CAST(sum(u) AS BIGINT) AS unexposed,
         sum(eb) * 100.0::DOUBLE / sum(e) AS exposed_cvr, sum(ub * 100.0::DOUBLE / u * e) / sum(e) AS control_cvr
  FROM strata GROUP BY ALL
)
SELECT *, CASE WHEN control_cvr <> 0 THEN exposed_cvr / control_cvr END AS lift FROM r
"""
