"""DuckDB statements for the portfolio operators.

Stated in the literal form: express and consumer months come from a join
to a generated calendar of days, which the DataFrame code replaces with a
month sequence per offer.
"""

from .funnel_sql import SITES, WINDOW

_CALENDAR = """(SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2026-01-21', DATE '2026-04-25', INTERVAL 1 DAY) g(d))"""

_ELIGIBLE_ANY_SITE = """(SELECT DISTINCT cust_id, month_id FROM seller_months
  WHERE cust_type = 'SELLER' AND business_line = 'ON NEW')"""

MONTH_END_RATES_SQL = f"""
SELECT upper(trim(site)) AS site, CAST(date_trunc('month', day) AS DATE) AS month, day, rate
FROM fx_rates
WHERE day >= DATE '2026-01-01' AND upper(trim(site)) IN {SITES}
QUALIFY row_number() OVER (PARTITION BY upper(trim(site)), date_trunc('month', day)
                           ORDER BY day DESC, rate DESC) = 1
"""

PURCHASES_IN_USD_SQL = """
SELECT p.purchase_id, p.site, CAST(p.op_ts AS DATE) AS day,
       CAST(p.amt_lc AS DOUBLE) / CAST(NULLIF(r.rate, 0) AS DOUBLE) AS usd
FROM card_purchases p
LEFT JOIN (SELECT upper(site) AS site, day, max(rate) AS rate FROM fx_rates GROUP BY ALL) r
  ON r.site = upper(p.site) AND r.day = CAST(p.op_ts AS DATE)
"""

_LOOKBACK = "(date_trunc('month', {d}) - INTERVAL 1 DAY - INTERVAL 1 MONTH)::DATE"

DEBT_ASOF_BALANCE_SQL = f"""
SELECT p.prop_id, p.cust_id, d.snapshot_ts, d.balance
FROM proposals p
JOIN debt_snapshots d ON d.cust_id = p.cust_id
 AND CAST(d.snapshot_ts AS DATE) BETWEEN {_LOOKBACK.format(d="p.created")} AND p.created
WHERE p.created {WINDOW}
QUALIFY row_number() OVER (PARTITION BY p.prop_id ORDER BY d.snapshot_ts DESC, d.balance DESC NULLS LAST) = 1
"""

ACTIVE_OFFER_MONTHS_SQL = f"""
SELECT DISTINCT v.prop_id, v.valid_from, CAST(date_trunc('month', c.day) AS DATE) AS month
FROM proposal_versions v
JOIN {_CALENDAR} c ON c.day BETWEEN CAST(v.valid_from AS DATE) AND CAST(v.valid_to AS DATE)
WHERE v.valid_from IS NOT NULL AND v.valid_to IS NOT NULL
"""

NET_RENEWAL_OFFERS_SQL = f"""
WITH o AS (
  SELECT p.* FROM proposals p
  WHERE p.site IN {SITES} AND p.product IS NOT NULL AND p.product NOT IN ('express','consumer','auto')
    AND p.is_duplicate = 0 AND p.created {WINDOW}
    AND EXISTS (SELECT 1 FROM {_ELIGIBLE_ANY_SITE} e
                WHERE e.cust_id = p.cust_id AND e.month_id = year(p.created) * 100 + month(p.created))
), pairs AS (
  SELECT o.*, d.snapshot_ts, d.balance,
         coalesce(contains(upper(o.category), 'RENEW'), false) AS renewal
  FROM o JOIN (SELECT DISTINCT * FROM debt_snapshots) d ON d.cust_id = o.cust_id
   AND CAST(d.snapshot_ts AS DATE) BETWEEN {_LOOKBACK.format(d="o.created")} AND o.created
), valued AS (
  SELECT pairs.cust_id, pairs.site, pairs.prop_id, pairs.created, pairs.snapshot_ts,
         CASE WHEN renewal THEN 'fixed' ELSE product END AS product,
         CAST(date_trunc('month', created) AS DATE) AS month,
         CASE WHEN renewal THEN CAST(amt_lc - coalesce(balance, 0) AS DOUBLE) / CAST(NULLIF(r.rate, 0) AS DOUBLE)
              ELSE CAST(amt_usd AS DOUBLE) END AS amt_usd
  FROM pairs LEFT JOIN (SELECT site, day, max(rate) AS rate FROM fx_rates GROUP BY ALL) r
    ON r.site = pairs.site AND r.day = pairs.created
)
SELECT cust_id, product, month, site, amt_usd FROM valued
QUALIFY row_number() OVER (PARTITION BY cust_id, product, month
                           ORDER BY created DESC, snapshot_ts DESC, prop_id DESC) = 1
"""

VERSIONED_EXPRESS_OFFERS_SQL = f"""
WITH v AS (
  SELECT DISTINCT * FROM proposal_versions WHERE product_type = 4 AND site IN {SITES}
), spans AS (
  SELECT v.prop_id, v.cust_id, v.site, v.amt_lc, CAST(v.valid_from AS DATE) AS start_day,
         CASE WHEN v.status IN ('CANCELLED','EXPIRED','CANCELLED-MODIF') THEN p.expires
              ELSE CAST(v.valid_to AS DATE) END AS end_day
  FROM v LEFT JOIN proposals p ON p.prop_id = v.prop_id
), valued AS (
  SELECT s.*, CAST(s.amt_lc AS DOUBLE) / CAST(NULLIF(r.rate, 0) AS DOUBLE) AS amt_usd
  FROM spans s LEFT JOIN ({MONTH_END_RATES_SQL}) r
    ON r.site = s.site AND r.month = date_trunc('month', s.start_day)
), monthly AS (
  SELECT DISTINCT valued.*, CAST(date_trunc('month', c.day) AS DATE) AS month
  FROM valued JOIN {_CALENDAR} c ON c.day BETWEEN valued.start_day AND valued.end_day
)
SELECT cust_id, month, site, amt_usd FROM monthly m
WHERE EXISTS (SELECT 1 FROM {_ELIGIBLE_ANY_SITE} e
              WHERE e.cust_id = m.cust_id AND e.month_id = year(m.month) * 100 + month(m.month))
QUALIFY row_number() OVER (PARTITION BY cust_id, month
                           ORDER BY start_day DESC, end_day DESC, prop_id DESC, amt_lc DESC NULLS LAST) = 1
"""

OPEN_CONSUMER_OFFERS_SQL = f"""
WITH o AS (
  SELECT p.*, CASE WHEN p.status = 'CLOSED' THEN CAST(p.finished AS DATE) ELSE p.expires END AS last_day
  FROM proposals p
  WHERE p.product = 'consumer' AND p.site IN ('AR','BR','MX')
    AND EXISTS (SELECT 1 FROM {_ELIGIBLE_ANY_SITE} e
                WHERE e.cust_id = p.cust_id AND e.month_id = year(p.created) * 100 + month(p.created))
), monthly AS (
  SELECT DISTINCT o.cust_id, o.site, o.prop_id, o.created, o.amt_usd,
         CAST(date_trunc('month', c.day) AS DATE) AS month
  FROM o JOIN {_CALENDAR} c ON c.day BETWEEN o.created AND o.last_day
)
SELECT cust_id, site, month, prop_id, amt_usd FROM monthly
QUALIFY row_number() OVER (PARTITION BY cust_id, site, month ORDER BY created DESC, prop_id DESC) = 1
"""

OFFER_TOTALS_SQL = f"""
WITH s AS (
  SELECT site, month, cust_id, amt_usd FROM ({NET_RENEWAL_OFFERS_SQL}) a
  UNION ALL SELECT site, month, cust_id, amt_usd FROM ({VERSIONED_EXPRESS_OFFERS_SQL}) b
  UNION ALL SELECT site, month, cust_id, CAST(amt_usd AS DOUBLE) FROM ({OPEN_CONSUMER_OFFERS_SQL}) c
)
SELECT site, month, count(DISTINCT cust_id) AS offered, round(sum(amt_usd), 0) AS offer_usd
FROM s GROUP BY ALL
"""

LOAN_ORIGINATIONS_SQL = f"""
SELECT c.site, CAST(date_trunc('month', c.created) AS DATE) AS month,
       count(DISTINCT c.cust_id) AS originated,
       round(sum(CASE WHEN c.renewed_credit_id IS NOT NULL
                      THEN CAST(c.extra_amt_lc AS DOUBLE) / CAST(NULLIF(r.rate, 0) AS DOUBLE)
                      ELSE CAST(c.amt_usd AS DOUBLE) END), 0) AS credit_usd
FROM credits c
LEFT JOIN (SELECT site, day, max(rate) AS rate FROM fx_rates GROUP BY ALL) r
  ON r.site = c.site AND r.day = c.created
WHERE c.site IN {SITES} AND c.created {WINDOW}
  AND c.status IS NOT NULL AND c.status NOT IN ('CANCELLED','ANNULLED','PENDING')
  AND c.product_code IS NOT NULL AND NOT contains(c.product_code, 'REFI')
  AND c.product IS NOT NULL AND c.product <> 'auto'
  AND EXISTS (SELECT 1 FROM seller_months s
              WHERE s.cust_id = c.cust_id AND s.site = c.site
                AND s.month_id = year(c.created) * 100 + month(c.created)
                AND s.cust_type = 'SELLER' AND s.business_line = 'ON NEW')
GROUP BY ALL
"""

CARD_ORIGINATIONS_SQL = f"""
WITH p AS (
  SELECT cp.purchase_id, cp.cust_id, cp.site, CAST(cp.op_ts AS DATE) AS day, u.usd
  FROM card_purchases cp JOIN ({PURCHASES_IN_USD_SQL}) u USING (purchase_id)
  WHERE upper(cp.status) IN ('PROCESSED','PENDING','NORMAL') AND CAST(cp.op_ts AS DATE) {WINDOW}
), a AS (
  SELECT ca.* FROM card_accounts ca
  WHERE EXISTS (SELECT 1 FROM seller_months s
                WHERE s.cust_id = ca.cust_id AND s.site = ca.site
                  AND s.month_id = year(ca.created) * 100 + month(ca.created)
                  AND s.cust_type = 'SELLER' AND s.business_line = 'ON NEW')
)
SELECT p.site, CAST(date_trunc('month', p.day) AS DATE) AS month,
       count(DISTINCT p.cust_id) AS originated, round(sum(p.usd), 0) AS card_usd
FROM p JOIN a ON a.cust_id = p.cust_id AND a.site = p.site
GROUP BY ALL
"""

ORIGINATION_TOTALS_SQL = f"""
SELECT coalesce(l.site, c.site) AS site, coalesce(l.month, c.month) AS month,
       coalesce(l.originated, 0) + coalesce(c.originated, 0) AS originated,
       CASE WHEN l.credit_usd IS NULL AND c.card_usd IS NULL THEN NULL
            ELSE coalesce(l.credit_usd, 0) + coalesce(c.card_usd, 0) END AS credit_usd
FROM ({LOAN_ORIGINATIONS_SQL}) l FULL JOIN ({CARD_ORIGINATIONS_SQL}) c
  ON l.site = c.site AND l.month = c.month
"""

PORTFOLIO_MONTHLY_SQL = f"""
SELECT coalesce(o.site, g.site) AS site, coalesce(o.month, g.month) AS month,
       coalesce(o.offered, 0) AS offered, coalesce(o.offer_usd, 0) AS offer_usd,
       coalesce(g.originated, 0) AS originated, coalesce(g.credit_usd, 0) AS credit_usd
FROM ({OFFER_TOTALS_SQL}) o FULL JOIN ({ORIGINATION_TOTALS_SQL}) g
  ON o.site = g.site AND o.month = g.month
"""
