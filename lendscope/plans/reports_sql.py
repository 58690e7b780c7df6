"""DuckDB statements for the reports, stated over the mart statements."""

from ..operators.portfolio_sql import PORTFOLIO_MONTHLY_SQL
from .marts_sql import FUNNEL_COHORT_SQL, FUNNEL_MONTHLY_SQL, REACH_MONTHLY_SQL

C = f"({FUNNEL_COHORT_SQL})"
M = f"({FUNNEL_MONTHLY_SQL})"
R = f"({REACH_MONTHLY_SQL})"


def _pct(a: str, b: str, digits: int, zero: str = "NULL") -> str:
    return f"(CASE WHEN coalesce({b}, 0) = 0 THEN {zero} ELSE round(({a}) * 100.0 / ({b}), {digits}) END)"


def _div(a: str, b: str, digits: int | None, zero: str = "0.0") -> str:
    q = f"({a}) * 1.0 / ({b})"
    if digits is not None:
        q = f"round({q}, {digits})"
    return f"(CASE WHEN coalesce({b}, 0) = 0 THEN {zero} ELSE {q} END)"


_NEW = "upper(trim(first_credit_flag)) IN ('NEW','1')"
_RET = "upper(trim(first_credit_flag)) IN ('OLD','0')"

KPI_SUMMARY_SQL = f"""
SELECT site, month, product, offered::BIGINT AS offered, views::BIGINT AS views, clicks::BIGINT AS clicks,
       originated::BIGINT AS originated, offer_usd, credit_usd,
       {_pct('originated', 'offered', 2, '0.0')} AS cvr, {_div('credit_usd', 'originated', 0)} AS ticket
FROM (SELECT site, month, product, sum(offered) AS offered, sum(views) AS views, sum(clicks) AS clicks,
             sum(originated) AS originated, coalesce(sum(offer_usd), 0)::DOUBLE AS offer_usd,
             coalesce(sum(credit_usd), 0)::DOUBLE AS credit_usd
      FROM {C} c GROUP BY ALL) g
"""

SUMMARY_BY_PRODUCT_AND_SITE_SQL = f"""
WITH m AS {M},
g AS (
  SELECT 'total' AS level, 'ALL' AS value, coalesce(sum(offered), 0) AS offered,
         coalesce(sum(originated), 0) AS originated, coalesce(sum(credit_usd), 0)::DOUBLE AS credit_usd FROM m
  UNION ALL
  SELECT 'product', product, sum(offered), sum(originated), coalesce(sum(credit_usd), 0)::DOUBLE FROM m GROUP BY product
  UNION ALL
  SELECT 'site', site, sum(offered), sum(originated), coalesce(sum(credit_usd), 0)::DOUBLE FROM m GROUP BY site
)
SELECT level, value, offered::BIGINT AS offered, originated::BIGINT AS originated,
       {_pct('originated', 'offered', 2, '0.0')} AS cvr, credit_usd FROM g
"""

_STEP_UNPIVOT = """
SELECT site, month, product, s.step_no, s.step, s.value::BIGINT AS value
FROM w, LATERAL (VALUES {values}) s(step_no, step, value)
"""


def _unpivot(names: list[str]) -> str:
    vals = ", ".join(f"({i + 1}, '{n}', {n})" for i, n in enumerate(names))
    return _STEP_UNPIVOT.format(values=vals)


FUNNEL_STEPS_SQL = f"""
WITH m AS {M}, r AS {R},
f AS (
  SELECT site, month, product, sum(offered) AS offered,
         coalesce(sum(CASE WHEN stage >= 2 THEN offered END), 0) AS onboarding,
         coalesce(sum(CASE WHEN stage >= 4 THEN offered END), 0) AS review, sum(originated) AS originated
  FROM m GROUP BY ALL
  UNION ALL
  SELECT site, month, 'ALL', sum(offered), coalesce(sum(CASE WHEN stage >= 2 THEN offered END), 0),
         coalesce(sum(CASE WHEN stage >= 4 THEN offered END), 0), sum(originated)
  FROM m GROUP BY site, month
),
rr AS (
  SELECT site, month, product, views, clicks FROM r
  UNION ALL SELECT site, month, 'ALL', max(views_all), sum(clicks) FROM r GROUP BY site, month
),
w AS (
  SELECT f.*, coalesce(rr.views, 0) AS views, coalesce(rr.clicks, 0) AS clicks
  FROM f LEFT JOIN rr USING (site, month, product)
)
{_unpivot(['offered', 'views', 'clicks', 'onboarding', 'review', 'originated'])}
"""

_COHORT_WIDE = f"""
  SELECT site, month, product, sum(offered) AS offered, sum(views) AS views, sum(clicks) AS clicks,
         coalesce(sum(CASE WHEN stage >= 2 THEN offered END), 0) AS onboarding,
         coalesce(sum(CASE WHEN stage >= 4 THEN offered END), 0) AS review, sum(originated) AS originated
  FROM {C} c GROUP BY ALL
  UNION ALL
  SELECT site, month, 'ALL', sum(offered), sum(views), sum(clicks),
         coalesce(sum(CASE WHEN stage >= 2 THEN offered END), 0),
         coalesce(sum(CASE WHEN stage >= 4 THEN offered END), 0), sum(originated)
  FROM {C} c2 GROUP BY site, month
"""

COHORT_FUNNEL_STEPS_SQL = f"""
WITH w AS ({_COHORT_WIDE})
{_unpivot(['offered', 'views', 'clicks', 'onboarding', 'review', 'originated'])}
"""

DETAILED_FUNNEL_STEPS_SQL = f"""
WITH w AS (
  SELECT site, month, product, sum(offered) AS offered, sum(views) AS views, sum(clicks) AS clicks,
         coalesce(sum(CASE WHEN stage >= 3 THEN offered END), 0) AS amount,
         coalesce(sum(CASE WHEN stage >= 4 OR (stage = 3 AND (contains(coalesce(path, ''), 'term_selection')
                                OR contains(coalesce(path, ''), 'payments_detail'))) THEN offered END), 0) AS term,
         coalesce(sum(CASE WHEN stage >= 4 THEN offered END), 0) AS review, sum(originated) AS originated
  FROM {C} c GROUP BY ALL
)
{_unpivot(['offered', 'views', 'clicks', 'amount', 'term', 'review', 'originated'])}
"""

STEP_CONVERSION_SQL = f"""
WITH s AS ({COHORT_FUNNEL_STEPS_SQL}),
x AS (
  SELECT s.*, f.value AS first_value, p.value AS prev_value
  FROM s JOIN s f ON f.site = s.site AND f.month = s.month AND f.product = s.product AND f.step_no = 1
  LEFT JOIN s p ON p.site = s.site AND p.month = s.month AND p.product = s.product AND p.step_no = s.step_no - 1
)
SELECT site, month, product, step_no, value,
       {_pct('value', 'first_value', 1)} AS pct_of_first, {_pct('value', 'prev_value', 1)} AS pct_of_prev
FROM x
"""

BIGGEST_DROP_SQL = f"""
WITH s AS ({COHORT_FUNNEL_STEPS_SQL}),
d AS (
  SELECT s.site, s.month, s.product, s.step_no, s.step, 100.0 - s.value * 100.0 / p.value AS drop_pct
  FROM s JOIN s p ON p.site = s.site AND p.month = s.month AND p.product = s.product AND p.step_no = s.step_no - 1
  WHERE p.value > 0
)
SELECT site, month, product, step_no, step, drop_pct FROM d WHERE drop_pct > 0
QUALIFY row_number() OVER (PARTITION BY site, month, product ORDER BY drop_pct DESC, step_no) = 1
"""

LEADERS_SQL = f"""
WITH c AS {C},
sites AS (SELECT * FROM (VALUES ('AR', 1), ('BR', 2), ('CL', 3), ('MX', 4)) t(site, rk)),
prods AS (SELECT * FROM (VALUES ('fixed', 1), ('sales_pct', 2), ('express', 3), ('line', 4)) t(product, rk)),
sc AS (
  SELECT sites.site, sites.rk,
         {_pct('coalesce(sum(c.originated), 0)', 'coalesce(sum(c.offered), 0)', 2, '0.0')} AS cvr
  FROM sites LEFT JOIN c ON c.site = sites.site GROUP BY sites.site, sites.rk
),
pc AS (
  SELECT prods.product, prods.rk, coalesce(sum(c.originated), 0) AS orig
  FROM prods LEFT JOIN c ON c.product = prods.product GROUP BY prods.product, prods.rk
)
SELECT (SELECT site FROM sc ORDER BY cvr DESC, rk LIMIT 1) AS best_site,
       (SELECT cvr FROM sc ORDER BY cvr DESC, rk LIMIT 1) AS best_cvr,
       (SELECT product FROM pc ORDER BY orig DESC, rk LIMIT 1) AS top_product,
       (SELECT orig FROM pc ORDER BY orig DESC, rk LIMIT 1)::BIGINT AS top_originated,
       (SELECT coalesce(sum(credit_usd), 0)::DOUBLE FROM c) AS total_credit_usd
"""

MONTHLY_TREND_SQL = f"""
WITH c AS {C},
grid AS (SELECT DISTINCT c.month, p.product FROM c,
         (VALUES ('fixed'), ('sales_pct'), ('express'), ('line')) p(product))
SELECT g.month, g.product, coalesce(sum(c.originated), 0)::BIGINT AS originated,
       coalesce(sum(c.credit_usd), 0)::DOUBLE AS credit_usd
FROM grid g LEFT JOIN c ON c.month = g.month AND c.product = g.product
GROUP BY ALL
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT month, offered::BIGINT AS offered, originated::BIGINT AS originated,
       {_pct('originated', 'offered', 1, '0.0')} AS cvr, credit_usd, {_div('credit_usd', 'originated', 0)} AS ticket
FROM (SELECT month, sum(offered) AS offered, sum(originated) AS originated,
             coalesce(sum(credit_usd), 0)::DOUBLE AS credit_usd FROM {C} c GROUP BY month) g
"""

MONTHLY_BREAKDOWN_SQL = f"""
WITH c AS {C},
months AS (SELECT DISTINCT month FROM c),
members AS (
  SELECT 'product' AS dimension, product AS member FROM (VALUES ('fixed'), ('sales_pct'), ('express'), ('line')) p(product)
  UNION ALL SELECT DISTINCT 'segment', segment FROM c WHERE segment IS NOT NULL
),
measures AS (SELECT * FROM (VALUES ('offered'), ('originated')) m(measure))
SELECT ms.measure, mb.dimension, mo.month, mb.member,
       coalesce((SELECT sum(CASE ms.measure WHEN 'offered' THEN c.offered ELSE c.originated END) FROM c
                 WHERE c.month = mo.month
                   AND (CASE mb.dimension WHEN 'product' THEN c.product ELSE c.segment END) = mb.member), 0)::BIGINT
         AS value
FROM measures ms, members mb, months mo
"""

SITE_COMPARISON_SQL = f"""
SELECT s.site, coalesce(sum(c.offered), 0)::BIGINT AS offered, coalesce(sum(c.originated), 0)::BIGINT AS originated
FROM (VALUES ('AR'), ('BR'), ('CL'), ('MX')) s(site) LEFT JOIN {C} c ON c.site = s.site
GROUP BY s.site
"""

PRODUCT_MIX_SQL = f"""
WITH p AS (SELECT product, sum(originated) AS originated, coalesce(sum(credit_usd), 0)::DOUBLE AS credit_usd
           FROM {C} c GROUP BY product)
SELECT product, originated::BIGINT AS originated, credit_usd,
       {_pct('originated', '(SELECT sum(originated) FROM p)', 1)} AS count_share,
       {_pct('credit_usd', '(SELECT sum(credit_usd) FROM p)', 1)} AS usd_share
FROM p
"""

SITE_PRODUCT_DETAIL_SQL = f"""
WITH m AS {M}, r AS {R},
f AS (
  SELECT site, product, sum(offered) AS offered, sum(originated) AS originated,
         coalesce(sum(credit_usd), 0)::DOUBLE AS credit_usd FROM m GROUP BY ALL
  UNION ALL
  SELECT site, 'ALL', sum(offered), sum(originated), coalesce(sum(credit_usd), 0)::DOUBLE FROM m GROUP BY site
),
rv AS (
  SELECT site, product, sum(views) AS views, sum(clicks) AS clicks FROM r GROUP BY ALL
  UNION ALL
  SELECT site, 'ALL', sum(va), sum(ck) FROM (SELECT site, month, max(views_all) AS va, sum(clicks) AS ck
                                              FROM r GROUP BY site, month) x GROUP BY site
)
SELECT f.site, f.product, f.offered::BIGINT AS offered, coalesce(rv.views, 0)::BIGINT AS views,
       coalesce(rv.clicks, 0)::BIGINT AS clicks, f.originated::BIGINT AS originated,
       {_pct('f.originated', 'f.offered', 2, '0.0')} AS cvr, f.credit_usd,
       {_div('f.credit_usd', 'f.originated', 0)} AS ticket
FROM f LEFT JOIN rv ON rv.site = f.site AND rv.product = f.product
WHERE f.offered <> 0 OR f.originated <> 0
"""

PENETRATION_SQL = f"""
WITH p AS ({PORTFOLIO_MONTHLY_SQL}),
c AS (SELECT site, month, sum(offered) AS o, sum(originated) AS g, coalesce(sum(credit_usd), 0)::DOUBLE AS u
      FROM {C} c GROUP BY ALL)
SELECT p.site, p.month,
       {_pct('coalesce(c.o, 0)', 'p.offered', 1)} AS offer_share,
       {_pct('coalesce(c.g, 0)', 'p.originated', 1)} AS orig_share,
       {_pct('coalesce(c.u, 0)', 'p.credit_usd', 1)} AS usd_share
FROM p LEFT JOIN c ON c.site = p.site AND c.month = p.month
"""

NEW_USER_SHARE_SQL = f"""
SELECT site, month, new_originated::BIGINT AS new_originated, new_usd,
       {_pct('new_originated', 'all_orig', 1)} AS new_count_share, {_pct('new_usd', 'all_usd', 1)} AS new_usd_share
FROM (SELECT site, month,
             coalesce(sum(CASE WHEN {_NEW} THEN originated END), 0) AS new_originated,
             coalesce(sum(CASE WHEN {_NEW} THEN credit_usd END), 0)::DOUBLE AS new_usd,
             coalesce(sum(originated), 0) AS all_orig, coalesce(sum(credit_usd), 0)::DOUBLE AS all_usd
      FROM {C} c GROUP BY site, month) g
"""

NEW_VS_RETURNING_SPLIT_SQL = f"""
SELECT site, month, n::BIGINT AS new_originated, r::BIGINT AS returning_originated,
       {_pct('n', 'n + r', 1)} AS new_share, {_pct('r', 'n + r', 1)} AS returning_share
FROM (SELECT site, month,
             coalesce(sum(CASE WHEN upper(trim(user_status)) IN ('NEW','1') THEN originated END), 0) AS n,
             coalesce(sum(CASE WHEN upper(trim(user_status)) IN ('OLD','0') THEN originated END), 0) AS r
      FROM {M} m GROUP BY site, month) g
"""


def _lift_sql(key_select: str, group_by: str) -> str:
    return f"""
SELECT {key_select}, offered::BIGINT AS offered, new_orig::BIGINT AS new_orig, ret_orig::BIGINT AS ret_orig,
       new_usd, ret_usd, new_cvr, ret_cvr,
       CASE WHEN ret_cvr = 0 THEN NULL ELSE new_cvr / ret_cvr END AS lift,
       CASE WHEN ret_cvr = 0 THEN NULL ELSE (new_cvr / ret_cvr - 1) * 100 END AS uplift,
       {_div('new_usd', 'new_orig', None)} AS new_ticket, {_div('ret_usd', 'ret_orig', None)} AS ret_ticket,
       {_div('new_orig * 100.0', 'new_orig + ret_orig', None, 'NULL')} AS new_mix
FROM (
  SELECT *, {_div('new_orig * 100.0', 'offered', None)} AS new_cvr, {_div('ret_orig * 100.0', 'offered', None)} AS ret_cvr
  FROM (SELECT {key_select}, coalesce(sum(offered), 0) AS offered,
               coalesce(sum(CASE WHEN {_NEW} THEN originated END), 0) AS new_orig,
               coalesce(sum(CASE WHEN {_RET} THEN originated END), 0) AS ret_orig,
               coalesce(sum(CASE WHEN {_NEW} THEN credit_usd END), 0)::DOUBLE AS new_usd,
               coalesce(sum(CASE WHEN {_RET} THEN credit_usd END), 0)::DOUBLE AS ret_usd
        FROM {C} c {group_by}) a
) b
"""


NEW_VS_RETURNING_LIFT_SQL = _lift_sql("site", "GROUP BY site")
LIFT_BY_PRODUCT_SQL = f"""
{_lift_sql('product', 'GROUP BY product')}
UNION ALL
{_lift_sql("'ALL' AS product", '')}
"""

LIFT_TREND_SQL = f"""
SELECT month, offered::BIGINT AS offered, {_pct('n', 'offered', 2, '0.0')} AS new_cvr,
       {_pct('r', 'offered', 2, '0.0')} AS ret_cvr
FROM (SELECT month, sum(offered) AS offered,
             coalesce(sum(CASE WHEN {_NEW} THEN originated END), 0) AS n,
             coalesce(sum(CASE WHEN {_RET} THEN originated END), 0) AS r
      FROM {C} c GROUP BY month) g
"""

DIMENSION_VALUES_SQL = f"""
WITH c AS {C},
v AS (
  SELECT DISTINCT 'month' AS dimension, strftime(month, '%Y-%m-%d') AS value, 0 AS grp FROM c WHERE month IS NOT NULL
  UNION
  SELECT DISTINCT 'site', site, CASE site WHEN 'AR' THEN 1 WHEN 'BR' THEN 2 WHEN 'CL' THEN 3 WHEN 'MX' THEN 4 ELSE 5 END
  FROM c WHERE site IS NOT NULL
  UNION
  SELECT DISTINCT 'product', product,
         CASE product WHEN 'fixed' THEN 1 WHEN 'sales_pct' THEN 2 WHEN 'express' THEN 3 WHEN 'line' THEN 4 ELSE 5 END
  FROM c WHERE product IS NOT NULL
  UNION
  SELECT DISTINCT 'segment', segment, 0 FROM c WHERE segment IS NOT NULL AND trim(segment) <> ''
)
SELECT dimension, value, (row_number() OVER (PARTITION BY dimension ORDER BY grp, value))::INTEGER AS ord FROM v
"""
