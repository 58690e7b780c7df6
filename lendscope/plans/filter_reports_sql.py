"""DuckDB statements for the reports by filter choice: one CUBE over the mart's rows."""

from ..operators.portfolio_sql import NET_RENEWAL_OFFERS_SQL, PORTFOLIO_MONTHLY_SQL
from .marts_sql import FUNNEL_COHORT_SQL, FUNNEL_MONTHLY_SQL, REACH_MONTHLY_SQL


def _chosen(*filters: str) -> tuple[str, str]:
    """Select list and condition for a CUBE: 'ALL' where a filter is rolled up, no rows for a NULL that is not."""
    values = ", ".join(f"CASE WHEN grouping({f}) = 1 THEN 'ALL' ELSE {f} END AS {f}" for f in filters)
    return values, " AND ".join(f"(grouping({f}) = 1 OR {f} IS NOT NULL)" for f in filters)


_SIX, _SIX_KNOWN = _chosen("site", "month", "product", "segment", "entity", "borrower")
_TWO, _TWO_KNOWN = _chosen("site", "month")
_THREE, _THREE_KNOWN = _chosen("site", "month", "product")
_KIND = "CASE WHEN upper(trim({0})) IN ('NEW','1') THEN 'new' WHEN upper(trim({0})) IN ('OLD','0') THEN 'returning' END"
_CVR = "CASE WHEN offered = 0 THEN 0.0 ELSE round(originated * 100.0 / offered, 2) END AS cvr"
_TICKET = "CASE WHEN originated = 0 THEN 0.0 ELSE round(credit_usd / originated, 0) END AS ticket"

COHORT_FILTER_REPORT_SQL = f"""
WITH m AS (
  SELECT * REPLACE (CAST(month AS VARCHAR) AS month), CASE WHEN entity_type IN ('person','company') THEN entity_type END AS entity,
         {_KIND.format("first_credit_flag")} AS borrower
  FROM ({FUNNEL_COHORT_SQL}) x
), c AS (
  SELECT {_SIX},
         sum(offered) AS offered, sum(views) AS views, sum(clicks) AS clicks, sum(originated) AS originated,
         CAST(coalesce(sum(offer_lc), 0) AS DOUBLE) AS offer_lc, CAST(coalesce(sum(offer_usd), 0) AS DOUBLE) AS offer_usd,
         CAST(coalesce(sum(credit_lc), 0) AS DOUBLE) AS credit_lc, CAST(coalesce(sum(credit_usd), 0) AS DOUBLE) AS credit_usd,
         coalesce(sum(offered) FILTER (stage >= 2), 0) AS onboarding, coalesce(sum(offered) FILTER (stage >= 3), 0) AS amount,
         coalesce(sum(offered) FILTER (stage >= 4 OR stage = 3 AND (contains(path, 'term_selection') OR contains(path, 'payments_detail'))), 0) AS term,
         coalesce(sum(offered) FILTER (stage >= 4), 0) AS review
  FROM m GROUP BY CUBE (site, month, product, segment, entity, borrower) HAVING {_SIX_KNOWN}
), p AS (
  SELECT {_TWO}, sum(offered) AS p_offered, sum(originated) AS p_originated, sum(credit_usd) AS p_usd
  FROM (SELECT * REPLACE (CAST(month AS VARCHAR) AS month) FROM ({PORTFOLIO_MONTHLY_SQL}) x) GROUP BY CUBE (site, month) HAVING {_TWO_KNOWN}
)
SELECT c.*, {_CVR}, {_TICKET},
       round(offered * 100.0 / NULLIF(p_offered, 0), 1) AS offer_share, round(originated * 100.0 / NULLIF(p_originated, 0), 1) AS orig_share,
       round(credit_usd * 100.0 / NULLIF(p_usd, 0), 1) AS usd_share
FROM c LEFT JOIN p USING (site, month)
"""

MONTHLY_FILTER_REPORT_SQL = f"""
WITH f AS (
  SELECT {_THREE}, sum(offered) AS offered, sum(originated) AS originated,
         CAST(coalesce(sum(offer_usd), 0) AS DOUBLE) AS offer_usd, CAST(coalesce(sum(credit_usd), 0) AS DOUBLE) AS credit_usd,
         coalesce(sum(offered) FILTER (stage >= 2), 0) AS onboarding, coalesce(sum(offered) FILTER (stage >= 4), 0) AS review,
         coalesce(sum(originated) FILTER (kind = 'new'), 0) AS new_originated, coalesce(sum(originated) FILTER (kind = 'returning'), 0) AS returning_originated
  FROM (SELECT * REPLACE (CAST(month AS VARCHAR) AS month), {_KIND.format("user_status")} AS kind FROM ({FUNNEL_MONTHLY_SQL}) x)
  GROUP BY CUBE (site, month, product) HAVING {_THREE_KNOWN}
), reach AS MATERIALIZED (SELECT * REPLACE (CAST(month AS VARCHAR) AS month) FROM ({REACH_MONTHLY_SQL}) x),
r AS (
  SELECT {_THREE}, sum(clicks) AS clicks, sum(views) AS views, sum(views_all) AS views_all
  FROM reach GROUP BY CUBE (site, month, product) HAVING {_THREE_KNOWN}
), once AS (
  SELECT {_TWO}, sum(views_all) AS views_all
  FROM (SELECT DISTINCT site, month, views_all FROM reach) GROUP BY CUBE (site, month) HAVING {_TWO_KNOWN}
), j AS (
  SELECT site, month, product, coalesce(offered, 0) AS offered,
         coalesce(CASE WHEN product = 'ALL' THEN once.views_all ELSE r.views END, 0) AS views,
         coalesce(CASE WHEN product = 'ALL' THEN once.views_all ELSE r.views_all END, 0) AS views_all,
         coalesce(clicks, 0) AS clicks, coalesce(onboarding, 0) AS onboarding, coalesce(review, 0) AS review, coalesce(originated, 0) AS originated,
         coalesce(offer_usd, 0) AS offer_usd, coalesce(credit_usd, 0) AS credit_usd,
         coalesce(new_originated, 0) AS new_originated, coalesce(returning_originated, 0) AS returning_originated
  FROM f FULL JOIN r USING (site, month, product) LEFT JOIN once USING (site, month)
)
SELECT j.*, {_CVR}, {_TICKET},
       round(new_originated * 100.0 / NULLIF(new_originated + returning_originated, 0), 1) AS new_share,
       round(credit_usd * 100.0 / NULLIF((SELECT max(credit_usd) FROM j AS k WHERE k.site = j.site AND k.month = j.month AND k.product = 'ALL'), 0), 1) AS usd_share
FROM j
"""

CVR_BY_SEGMENT_SQL = f"""
WITH m AS MATERIALIZED ({FUNNEL_COHORT_SQL}),
g AS (SELECT DISTINCT month, s AS segment FROM m, (SELECT unnest(['1.LONGTAIL','2.SMB','3.BIG SELLERS']) AS s)),
t AS (
  SELECT g.segment, g.month, coalesce(sum(offered), 0) AS offered, coalesce(sum(originated), 0) AS originated,
         CAST(coalesce(sum(credit_usd), 0) AS DOUBLE) AS credit_usd
  FROM g LEFT JOIN m ON m.month = g.month AND m.segment = g.segment GROUP BY ALL
)
SELECT t.*, CASE WHEN offered = 0 THEN 0.0 ELSE round(originated * 100.0 / offered, 1) END AS cvr, {_TICKET} FROM t
"""

_FULL_SQL = NET_RENEWAL_OFFERS_SQL.replace("FROM o JOIN (SELECT DISTINCT * FROM debt_snapshots)", "FROM o LEFT JOIN (SELECT DISTINCT * FROM debt_snapshots)").replace(
    "snapshot_ts DESC,", "snapshot_ts DESC NULLS LAST,"
)

TERM_OFFER_COVERAGE_SQL = f"""
WITH a AS (SELECT site, month, count(DISTINCT cust_id) AS offered, coalesce(sum(amt_usd), 0) AS offer_usd FROM ({NET_RENEWAL_OFFERS_SQL}) x GROUP BY ALL),
b AS (SELECT site, month, count(DISTINCT cust_id) AS full_offered, coalesce(sum(amt_usd), 0) AS full_usd FROM ({_FULL_SQL}) x GROUP BY ALL)
SELECT site, month, coalesce(offered, 0) AS offered, coalesce(offer_usd, 0) AS offer_usd, coalesce(full_offered, 0) AS full_offered,
       coalesce(full_usd, 0) AS full_usd, round((coalesce(full_offered, 0) - coalesce(offered, 0)) * 100.0 / NULLIF(full_offered, 0), 1) AS missing_pct
FROM a FULL JOIN b USING (site, month)
"""
