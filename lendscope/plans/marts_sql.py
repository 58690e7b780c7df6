"""DuckDB statements for the marts, composed from the operator statements."""

from ..operators.funnel_sql import (
    ATTRIBUTED_CREDITS_SQL,
    CARD_VIEWS_SQL,
    CLICKED_STAGES_MONTHLY_SQL,
    CLICKED_STAGES_PERIOD_SQL,
    ELIGIBLE_OFFERS_SQL,
    ELIGIBLE_SELLERS_SQL,
    PRODUCT_CLICKS_SQL,
)

_LABELS = """
       CASE o.segment WHEN 'LONGTAIL' THEN '1.LONGTAIL' WHEN 'SMB' THEN '2.SMB'
                      WHEN 'BIG SELLERS' THEN '3.BIG SELLERS' END AS segment,
       'ML' AS business_unit,
       CASE s.stage WHEN 0 THEN '0.ERROR' WHEN 1 THEN '1.ADMIN' WHEN 2 THEN '2.ONBOARDING'
                    WHEN 3 THEN '3.SIMULATOR' WHEN 4 THEN '4.REVIEW' WHEN 5 THEN '5.DONE'
                    ELSE '0.NEVER ENTERED' END AS stage_label,
       s.stage, s.path"""

_MEASURES = """
       count(DISTINCT o.cust_id) AS offered,
       CAST(round(sum(o.amt_lc), 0) AS DECIMAL(38,0)) AS offer_lc,
       CAST(round(sum(o.amt_usd), 0) AS DECIMAL(38,0)) AS offer_usd,
       count(DISTINCT c.cust_id) AS originated,
       CAST(round(sum(c.amt_lc), 0) AS DECIMAL(38,0)) AS credit_lc,
       CAST(round(sum(c.amt_usd), 0) AS DECIMAL(38,0)) AS credit_usd"""

FUNNEL_MONTHLY_SQL = f"""
WITH o AS ({ELIGIBLE_OFFERS_SQL}),
c AS (SELECT DISTINCT prop_id, site, cust_id, product, amt_lc, amt_usd FROM ({ATTRIBUTED_CREDITS_SQL}) a),
s AS ({CLICKED_STAGES_MONTHLY_SQL})
SELECT o.site, o.month, o.product, {_LABELS}, o.user_status, {_MEASURES}
FROM o
LEFT JOIN c ON c.prop_id = o.prop_id AND c.site = o.site
LEFT JOIN s ON s.cust_id = CAST(o.cust_id AS VARCHAR) AND s.site = o.site AND s.month = o.month
           AND s.product = o.product
GROUP BY ALL
"""

FUNNEL_COHORT_SQL = f"""
WITH o AS ({ELIGIBLE_OFFERS_SQL}),
c AS (SELECT DISTINCT prop_id, site, cust_id, product, amt_lc, amt_usd, first_credit_flag
      FROM ({ATTRIBUTED_CREDITS_SQL}) a),
s AS ({CLICKED_STAGES_PERIOD_SQL}),
v AS (SELECT DISTINCT user_id, site FROM ({CARD_VIEWS_SQL}) x),
k AS (SELECT DISTINCT cust_id, site, product FROM ({PRODUCT_CLICKS_SQL}) y)
SELECT o.site, o.month, o.product, {_LABELS}, c.first_credit_flag, kyc.entity_type,
       count(DISTINCT CASE WHEN v.user_id IS NOT NULL THEN o.cust_id END) AS views,
       count(DISTINCT CASE WHEN k.cust_id IS NOT NULL THEN o.cust_id END) AS clicks,
       {_MEASURES}
FROM o
LEFT JOIN c ON c.prop_id = o.prop_id AND c.site = o.site
LEFT JOIN s ON s.cust_id = CAST(o.cust_id AS VARCHAR) AND s.site = o.site AND s.product = o.product
LEFT JOIN v ON v.user_id = CAST(o.cust_id AS VARCHAR) AND v.site = o.site
LEFT JOIN k ON k.cust_id = o.cust_id AND k.site = o.site AND k.product = o.product
LEFT JOIN kyc ON kyc.cust_id = o.cust_id
GROUP BY ALL
"""

REACH_MONTHLY_SQL = f"""
WITH e AS ({ELIGIBLE_SELLERS_SQL}),
ec AS (
  SELECT DISTINCT c.cust_id, c.site, CAST(date_trunc('month', c.day) AS DATE) AS month, c.product
  FROM ({PRODUCT_CLICKS_SQL}) c
  JOIN e ON e.cust_id = c.cust_id AND e.site = c.site AND e.month_id = year(c.day) * 100 + month(c.day)
),
v AS (SELECT DISTINCT user_id, site, CAST(date_trunc('month', day) AS DATE) AS month FROM ({CARD_VIEWS_SQL}) x),
va AS (
  SELECT v.site, v.month, count(DISTINCT v.user_id) AS views_all FROM v
  WHERE EXISTS (SELECT 1 FROM ec WHERE CAST(ec.cust_id AS VARCHAR) = v.user_id AND ec.site = v.site
                AND ec.month = v.month)
  GROUP BY ALL
)
SELECT ec.site, ec.month, ec.product,
       coalesce(max(va.views_all), 0) AS views_all,
       count(DISTINCT CASE WHEN v.user_id IS NOT NULL THEN ec.cust_id END) AS views,
       count(DISTINCT ec.cust_id) AS clicks
FROM ec
LEFT JOIN v ON v.user_id = CAST(ec.cust_id AS VARCHAR) AND v.site = ec.site AND v.month = ec.month
LEFT JOIN va ON va.site = ec.site AND va.month = ec.month
GROUP BY ALL
"""

OFFER_CONVERSION_SUMMARY_SQL = f"""
SELECT site, month, product, sum(offered)::BIGINT AS offered, sum(originated)::BIGINT AS originated,
       CASE WHEN sum(offered) = 0 THEN 0.0
            ELSE round(sum(originated) * 100.0 / sum(offered), 2) END AS cvr
FROM ({FUNNEL_MONTHLY_SQL}) m
GROUP BY ALL
"""
