"""DuckDB statements stating what each funnel operator returns.

Written independently of the DataFrame code, in the literal form of the
definitions (DISTINCT sets, QUALIFY, joins with explicit conditions), over
views named after the input tables.  Tests run both and compare.
"""

SITES = "('AR','BR','CL','MX')"
WINDOW = "BETWEEN DATE '2026-01-21' AND DATE '2026-04-25'"

ELIGIBLE_SELLERS_SQL = f"""
SELECT DISTINCT cust_id, site, month_id, segment
FROM seller_months
WHERE cust_type = 'SELLER' AND business_line = 'ON NEW' AND site IN {SITES}
"""

LATEST_OFFERS_SQL = f"""
SELECT prop_id, cust_id, site, product, CAST(date_trunc('month', created) AS DATE) AS month,
       created, user_status, amt_lc, amt_usd
FROM proposals
WHERE site IN {SITES} AND product IN ('fixed','sales_pct','express','line')
  AND created {WINDOW} AND is_duplicate = 0
QUALIFY row_number() OVER (PARTITION BY cust_id, site, date_trunc('month', created), product
                           ORDER BY created DESC, prop_id DESC) = 1
"""

CARD_VIEWS_SQL = f"""
SELECT DISTINCT usr.user_id AS user_id, site, day
FROM page_events
WHERE usr.user_id IS NOT NULL AND site IN {SITES} AND day {WINDOW}
  AND path = '/home/summary/component'
  AND CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.component_id') END = 'loan_card'
"""

PRODUCT_CLICKS_SQL = f"""
SELECT DISTINCT cust_id, site, day,
       CASE card_key WHEN 'FIXED_TERM' THEN 'fixed' WHEN 'SALES_SHARE' THEN 'sales_pct'
                     WHEN 'QUICK_CASH' THEN 'express' WHEN 'SELLER_LINE_FUND' THEN 'line' END AS product
FROM card_clicks
WHERE site IN {SITES} AND day {WINDOW}
  AND card_key IN ('FIXED_TERM','SALES_SHARE','QUICK_CASH','SELLER_LINE_FUND')
"""

_PAGES = (
    "'error','start','start/continue','onboarding','onboarding/identity','simulation','term_selection',"
    "'simulation/payments_detail','amount_input','summary','summary/accept','congrats'"
)

NAV_CANDIDATES_SQL = f"""
SELECT n.cust_id, n.site, CAST(date_trunc('month', n.day) AS DATE) AS month, p.product, n.stage, n.path
FROM nav_steps n
JOIN (
  SELECT '/lending/' || prod || '/' || page AS path, prod AS product
  FROM (VALUES ('fixed'),('sales_pct'),('express')) a(prod),
       (SELECT unnest([{_PAGES}]) AS page) b
  UNION ALL SELECT '/lending/hub', 'fixed' UNION ALL SELECT '/lending/hub', 'sales_pct'
  UNION ALL SELECT '/lending/hub/continue', 'fixed' UNION ALL SELECT '/lending/hub/continue', 'sales_pct'
) p ON n.path = p.path
WHERE n.site IN {SITES} AND n.day {WINDOW}
"""

FURTHEST_STAGE_MONTHLY_SQL = f"""
SELECT cust_id, site, month, product, stage, path FROM ({NAV_CANDIDATES_SQL}) c
QUALIFY row_number() OVER (PARTITION BY cust_id, site, month, product
                           ORDER BY stage DESC NULLS LAST, path ASC) = 1
"""

FURTHEST_STAGE_PERIOD_SQL = f"""
SELECT cust_id, site, product, stage, path FROM ({NAV_CANDIDATES_SQL}) c
QUALIFY row_number() OVER (PARTITION BY cust_id, site, product
                           ORDER BY stage DESC NULLS LAST, path ASC) = 1
"""

LINE_STAGE_FROM_EVENTS_SQL = f"""
SELECT usr.user_id AS user_id, site, CAST(date_trunc('month', day) AS DATE) AS month, 'line' AS product,
       max(CASE path WHEN '/lending/line/amount' THEN 2 WHEN '/lending/line/term_selection' THEN 3
                     WHEN '/lending/line/accept' THEN 4 WHEN '/lending/line/congrats' THEN 5 END) AS stage,
       CAST(NULL AS VARCHAR) AS path
FROM page_events
WHERE usr.user_id IS NOT NULL AND site IN {SITES} AND day {WINDOW}
  AND path IN ('/lending/line/amount','/lending/line/term_selection','/lending/line/accept','/lending/line/congrats')
  AND CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.credit_line.product') END = 'seller_line'
GROUP BY 1, 2, 3
"""

CLICKED_STAGES_MONTHLY_SQL = f"""
WITH s AS (
  SELECT cust_id, site, month, product, stage, path FROM ({FURTHEST_STAGE_MONTHLY_SQL}) f
  UNION ALL
  SELECT user_id, site, month, product, stage, path FROM ({LINE_STAGE_FROM_EVENTS_SQL}) l
), c AS ({PRODUCT_CLICKS_SQL})
SELECT s.* FROM s
WHERE EXISTS (SELECT 1 FROM c WHERE CAST(c.cust_id AS VARCHAR) = s.cust_id AND c.site = s.site
              AND c.product = s.product AND date_trunc('month', c.day) = s.month)
"""

CLICKED_STAGES_PERIOD_SQL = f"""
WITH s AS (
  SELECT cust_id, site, product, stage, path FROM ({FURTHEST_STAGE_PERIOD_SQL}) f
  UNION ALL
  SELECT user_id, site, 'line', max(stage), CAST(NULL AS VARCHAR)
  FROM ({LINE_STAGE_FROM_EVENTS_SQL}) l GROUP BY user_id, site
), c AS ({PRODUCT_CLICKS_SQL})
SELECT s.* FROM s
WHERE EXISTS (SELECT 1 FROM c WHERE CAST(c.cust_id AS VARCHAR) = s.cust_id AND c.site = s.site
              AND c.product = s.product)
"""

SAME_DAY_AUDIENCE_SQL = f"""
SELECT DISTINCT v.user_id, v.site, v.day, c.product
FROM ({CARD_VIEWS_SQL}) v JOIN ({PRODUCT_CLICKS_SQL}) c
  ON CAST(c.cust_id AS VARCHAR) = v.user_id AND c.site = v.site AND c.day = v.day
"""

ATTRIBUTED_CREDITS_SQL = f"""
SELECT DISTINCT cr.credit_id, cr.prop_id, cr.cust_id, cr.site, cr.product, cr.created, cr.amt_lc, cr.amt_usd,
       cr.first_credit_flag
FROM credits cr JOIN ({SAME_DAY_AUDIENCE_SQL}) a
  ON a.user_id = CAST(cr.cust_id AS VARCHAR) AND a.site = cr.site AND a.product = cr.product
 AND cr.created BETWEEN a.day AND a.day + INTERVAL 5 DAY
WHERE cr.site IN {SITES} AND cr.product IN ('fixed','sales_pct','express','line') AND cr.created {WINDOW}
"""

ELIGIBLE_OFFERS_SQL = f"""
SELECT o.*, e.segment
FROM ({LATEST_OFFERS_SQL}) o
JOIN ({ELIGIBLE_SELLERS_SQL}) e
  ON e.cust_id = o.cust_id AND e.site = o.site AND e.month_id = year(o.month) * 100 + month(o.month)
"""

OFFER_TOUCH_FLAGS_SQL = f"""
SELECT o.prop_id, o.cust_id, o.site, o.month, o.product,
       EXISTS (SELECT 1 FROM ({CARD_VIEWS_SQL}) v WHERE v.site = o.site AND v.user_id = CAST(o.cust_id AS VARCHAR)) AS viewed,
       EXISTS (SELECT 1 FROM ({PRODUCT_CLICKS_SQL}) c
               WHERE c.cust_id = o.cust_id AND c.site = o.site AND c.product = o.product) AS clicked
FROM ({ELIGIBLE_OFFERS_SQL}) o
"""

ATTRIBUTION_LAG_SQL = f"""
WITH cr AS (
  SELECT credit_id, cust_id, site, product, created FROM credits
  WHERE site IN {SITES} AND product IN ('fixed','sales_pct','express','line') AND created {WINDOW}
), lag AS (
  SELECT cr.credit_id, cr.site, cr.product, min(date_diff('day', a.day, cr.created)) AS lag_days
  FROM cr JOIN ({SAME_DAY_AUDIENCE_SQL}) a
    ON a.user_id = CAST(cr.cust_id AS VARCHAR) AND a.site = cr.site AND a.product = cr.product
   AND cr.created BETWEEN a.day AND a.day + INTERVAL 5 DAY
  GROUP BY ALL
)
SELECT site, product, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS credits FROM lag GROUP BY ALL
"""
