"""Hand-worked cases on small rows built here (all made up for the tests)."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from datadirs import sf_dir
from compare import duck, duck_pdf
from lendscope import jobs
from lendscope.config import DEFAULT
from lendscope.operators import funnel as fn
from lendscope.operators import portfolio as pf
from lendscope.operators import relational as rel
from lendscope.plans import quality, reports
from lendscope.sources.schemas import INPUTS, MARTS, PROMISES

D = dt.date


def frame(spark, table, rows, **defaults):
    """Rows given as dicts; missing columns are NULL."""
    names = INPUTS[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INPUTS[table])


def test_latest_offer_skips_duplicates(spark):
    rows = [
        dict(prop_id=1, cust_id=7, site="AR", product="fixed", created=D(2026, 2, 2), is_duplicate=0),
        dict(prop_id=2, cust_id=7, site="AR", product="fixed", created=D(2026, 2, 10), is_duplicate=0),
        dict(prop_id=3, cust_id=7, site="AR", product="fixed", created=D(2026, 2, 20), is_duplicate=1),
        dict(prop_id=4, cust_id=7, site="AR", product="fixed", created=D(2026, 2, 25), is_duplicate=None),
    ]
    out = fn.latest_offers(frame(spark, "proposals", rows), DEFAULT).collect()
    assert [r.prop_id for r in out] == [2]


def test_latest_offer_same_day_tie_goes_to_highest_id(spark):
    rows = [dict(prop_id=i, cust_id=7, site="AR", product="line", created=D(2026, 3, 5), is_duplicate=0) for i in (5, 9, 6)]
    assert [r.prop_id for r in fn.latest_offers(frame(spark, "proposals", rows), DEFAULT).collect()] == [9]


def test_furthest_stage_monthly_and_period(spark):
    rows = [
        dict(cust_id="7", site="AR", day=D(2026, 2, 3), stage=4, path="/lending/fixed/summary"),
        dict(cust_id="7", site="AR", day=D(2026, 3, 3), stage=2, path="/lending/fixed/onboarding"),
        dict(cust_id="7", site="AR", day=D(2026, 3, 4), stage=None, path="/lending/fixed/start"),
        dict(cust_id="7", site="AR", day=D(2026, 3, 4), stage=2, path="/lending/hub"),
        dict(cust_id="7", site="AR", day=D(2026, 3, 4), stage=5, path="/Lending/fixed/summary"),
    ]
    nav = frame(spark, "nav_steps", rows)
    monthly = {(r.month, r.product): (r.stage, r.path) for r in fn.furthest_stage(nav, DEFAULT).collect()}
    assert monthly[(D(2026, 2, 1), "fixed")] == (4, "/lending/fixed/summary")
    # Equal stages: the smaller path wins; the hub also counts for sales_pct; look-alike paths count for none.
    assert monthly[(D(2026, 3, 1), "fixed")] == (2, "/lending/fixed/onboarding")
    assert monthly[(D(2026, 3, 1), "sales_pct")] == (2, "/lending/hub")
    period = {r.product: r.stage for r in fn.furthest_stage(nav, DEFAULT, monthly=False).collect()}
    assert period == {"fixed": 4, "sales_pct": 2}


def _touch_rows(spark, views, clicks):
    ev = [
        dict(event_id=i, usr={"user_id": u}, site=s, day=d, ts=dt.datetime.combine(d, dt.time(10)),
             received_ts=dt.datetime.combine(d, dt.time(11)), path="/home/summary/component",
             payload='{"component_id":"loan_card"}')
        for i, (u, s, d) in enumerate(views)
    ]
    ck = [dict(cust_id=c, site=s, day=d, card_key=k) for c, s, d, k in clicks]
    return frame(spark, "page_events", ev), frame(spark, "card_clicks", ck)


def test_view_and_click_on_different_days_never_pair(spark):
    events, clicks = _touch_rows(spark, [("7", "AR", D(2026, 3, 1))], [(7, "AR", D(2026, 3, 2), "FIXED_TERM")])
    assert fn.same_day_audience(events, clicks, DEFAULT).count() == 0


def test_attribution_window_is_day_zero_to_five(spark):
    events, clicks = _touch_rows(spark, [("7", "AR", D(2026, 3, 1))], [(7, "AR", D(2026, 3, 1), "FIXED_TERM")])
    credits = frame(spark, "credits", [
        dict(credit_id=i, prop_id=i, cust_id=7, site="AR", product="fixed", created=d, amt_lc=Decimal(1))
        for i, d in enumerate([D(2026, 2, 28), D(2026, 3, 1), D(2026, 3, 6), D(2026, 3, 7)])
    ])
    got = sorted(r.created for r in fn.attributed_credits(credits, events, clicks, DEFAULT).collect())
    assert got == [D(2026, 3, 1), D(2026, 3, 6)]


def test_several_touches_attribute_a_credit_once(spark):
    events, clicks = _touch_rows(
        spark, [("7", "AR", D(2026, 3, 1)), ("7", "AR", D(2026, 3, 2))],
        [(7, "AR", D(2026, 3, 1), "FIXED_TERM"), (7, "AR", D(2026, 3, 2), "FIXED_TERM")],
    )
    credits = frame(spark, "credits", [dict(credit_id=1, prop_id=1, cust_id=7, site="AR", product="fixed",
                                            created=D(2026, 3, 3), amt_lc=Decimal(1))])
    assert fn.attributed_credits(credits, events, clicks, DEFAULT).count() == 1


def test_active_months(spark):
    df = spark.createDataFrame(
        [(1, D(2026, 1, 10), D(2026, 3, 2)), (2, D(2026, 1, 2), D(2026, 1, 15)), (3, D(2026, 2, 20), D(2026, 2, 10)),
         (4, D(2026, 2, 1), None), (5, D(2025, 1, 1), D(2027, 1, 1))],
        "id int, lo date, hi date",
    )
    out = rel.active_months(df, "lo", "hi", DEFAULT.start, DEFAULT.as_of).groupBy("id").agg(
        F.sort_array(F.collect_list("month")).alias("m")
    )
    got = {r.id: r.m for r in out.collect()}
    assert got == {
        1: [D(2026, 1, 1), D(2026, 2, 1), D(2026, 3, 1)],
        5: [D(2026, 1, 1), D(2026, 2, 1), D(2026, 3, 1), D(2026, 4, 1)],
    }


def test_lookback_bound(spark):
    df = spark.createDataFrame([(D(2026, 3, 10),), (D(2026, 3, 31),), (D(2026, 1, 21),)], "d date")
    got = [r[0] for r in df.select(pf.lookback_start(F.col("d"))).collect()]
    assert got == [D(2026, 1, 28), D(2026, 1, 28), D(2025, 11, 30)]


def test_renewal_offer_is_net_of_asof_debt(spark):
    props = frame(spark, "proposals", [dict(prop_id=1, cust_id=7, site="AR", product="sales_pct", created=D(2026, 3, 10),
                                            amt_lc=Decimal(1000), amt_usd=Decimal(3), is_duplicate=0, category="Renewal - early",
                                            status="ACTIVE")])
    debts = frame(spark, "debt_snapshots", [
        dict(cust_id=7, snapshot_ts=dt.datetime(2026, 1, 27, 12), balance=Decimal(900)),
        dict(cust_id=7, snapshot_ts=dt.datetime(2026, 1, 28, 12), balance=Decimal(400)),
        dict(cust_id=7, snapshot_ts=dt.datetime(2026, 3, 11, 12), balance=Decimal(50)),
    ])
    fx = frame(spark, "fx_rates", [dict(site="AR", day=D(2026, 3, 10), rate=Decimal(5))])
    months = frame(spark, "seller_months", [dict(cust_id=7, site="BR", month_id=202603, cust_type="SELLER",
                                                 business_line="ON NEW")])

    class T:
        proposals, debt_snapshots, fx_rates, seller_months = props, debts, fx, months

    out = pf.net_renewal_offers(T, DEFAULT).collect()
    assert [(r.product, r.amt_usd) for r in out] == [("fixed", 120.0)]


def test_renewal_chains_with_cycle_and_dangling_link(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9)]
    credits = spark.createDataFrame(rows, "credit_id bigint, renewed_credit_id bigint")
    got = {r.credit_id: (r.root_credit_id, r.depth) for r in quality.renewal_chains(credits, checkpoint=False).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0),
                   6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None)}


def _cohort(spark, rows):
    base = dict(site="AR", month=D(2026, 3, 1), product="fixed", segment=None, business_unit="ML",
                stage_label=None, stage=None, path=None, first_credit_flag=None, entity_type=None, views=0, clicks=0,
                offered=0, offer_lc=None, offer_usd=None, originated=0, credit_lc=None, credit_usd=None)
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in MARTS["funnel_cohort"].names) for r in full], MARTS["funnel_cohort"])


def test_detailed_steps_split_simulator(spark):
    cohort = _cohort(spark, [dict(stage=3, path="/lending/fixed/term_selection", offered=1),
                             dict(stage=3, path=None, offered=1), dict(stage=4, path="/x", offered=1)])
    steps = {r.step: r.value for r in reports.detailed_funnel_steps(cohort).collect()}
    assert (steps["amount"], steps["term"], steps["review"]) == (3, 2, 1)


def test_biggest_drop_picks_fourth_step(spark):
    vals = [100, 50, 40, 10, 10, 5]
    steps = spark.createDataFrame(
        [("AR", D(2026, 3, 1), "fixed", i + 1, f"s{i + 1}", v) for i, v in enumerate(vals)],
        "site string, month date, product string, step_no int, step string, value bigint",
    )
    (row,) = reports.biggest_drop(steps).collect()
    assert (row.step_no, row.drop_pct) == (4, 75.0)


def test_lift_example(spark):
    cohort = _cohort(spark, [dict(offered=200), dict(first_credit_flag="NEW", originated=6),
                             dict(first_credit_flag="old ", originated=4)])
    (r,) = reports.new_vs_returning_lift(cohort).collect()
    assert (r.new_cvr, r.ret_cvr, r.lift, r.new_mix) == (3.0, 2.0, 1.5, 60.0)
    assert r.uplift == pytest.approx(50.0)


def test_penetration_zero_base_is_null(spark):
    cohort = _cohort(spark, [dict(originated=5, month=D(2026, 3, 1)), dict(originated=5, month=D(2026, 4, 1))])
    portfolio = spark.createDataFrame(
        [("AR", D(2026, 3, 1), 0, 0.0, 0, 0.0), ("AR", D(2026, 4, 1), 0, 0.0, 40, 0.0)], MARTS["portfolio_monthly"]
    )
    got = {r.month: r.orig_share for r in reports.penetration(cohort, portfolio).collect()}
    assert got == {D(2026, 3, 1): None, D(2026, 4, 1): 12.5}


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 800), (-1, 8), (0, 0)], "a long, b long")
    from lendscope.functions.columns import percent

    got = [r[0] for r in df.select(percent("a", "b", 1)).collect()]
    assert got == [12.5, 0.1, -12.5, None]


def test_approx_counts_within_bound(spark):
    root = sf_dir("sf0.01")
    exact = {(r.site, r.day): r.viewers for r in
             jobs.card_views(spark, root).groupBy("site", "day").agg(F.count("*").alias("viewers")).collect()}
    approx = {(r.site, r.day): r.viewers for r in jobs.approx_daily_viewers(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= math.ceil(0.05 * v)
    reach = {(r.site, r.month, r.product): r for r in jobs.reach_monthly(spark, root).collect()}
    approx_reach = {(r.site, r.month, r.product): r for r in jobs.approx_reach_monthly(spark, root).collect()}
    assert set(reach) == set(approx_reach)
    for k, r in reach.items():
        for m in ("views_all", "views", "clicks"):
            e, a = getattr(r, m), getattr(approx_reach[k], m)
            assert abs(a - e) <= math.ceil(0.05 * e) and (e != 0 or a == 0)


def test_approx_quantiles_rank_bound(spark):
    root = sf_dir("sf0.01")
    con = duck(root)
    values = duck_pdf(con, """
        SELECT site, product, amt_usd FROM credits
        WHERE site IN ('AR','BR','CL','MX') AND created BETWEEN DATE '2026-01-21' AND DATE '2026-04-25'
          AND product IS NOT NULL AND amt_usd IS NOT NULL""")
    groups = {}
    for s, p, v in values.itertuples(index=False):
        groups.setdefault((s, p), []).append(v)
    for r in jobs.approx_credit_quantiles(spark, root).collect():
        vals = sorted(groups[(r.site, r.product)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in vals
            lo, hi = vals.index(got) + 1, n - vals[::-1].index(got)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_propensity_scores_every_offer(spark):
    root = sf_dir("sf0.01")
    scored = jobs.conversion_propensity(spark, root)
    offers = jobs.offer_touch_flags(spark, root)
    assert scored.count() == offers.count() == scored.select("prop_id").distinct().count()
    assert scored.where("score BETWEEN 0 AND 1").count() == offers.count()


def test_format_report_display_text(spark):
    kpis = spark.createDataFrame(
        [("AR", D(2026, 3, 1), "fixed", 1_234_567, 12_345, 1_234_567.4, 12.5, 999.0),
         ("BR", D(2026, 3, 1), "line", 999, 0, None, 0.0, None),
         ("CL", D(2026, 3, 1), "express", 1_500, 1_000_000, 0.5, 100.0, 1_000.0)],
        "site string, month date, product string, offered long, originated long, credit_usd double, cvr double, ticket double",
    )
    got = {r.site: r for r in reports.format_report(kpis).collect()}
    assert (got["AR"].offered, got["AR"].originated, got["AR"].credit_usd, got["AR"].cvr, got["AR"].ticket) == (
        "1.2M", "12.345", "$1.234.567", "12.50%", "$999")
    assert (got["BR"].offered, got["BR"].originated, got["BR"].credit_usd, got["BR"].ticket) == ("999", "0", "—", "—")
    assert (got["CL"].offered, got["CL"].originated, got["CL"].credit_usd, got["CL"].cvr) == ("1.5K", "1.000.000", "$1", "100.00%")
    assert (got["AR"].month, got["AR"].month_label) == ("2026-03-01", "Marzo 2026")


def test_kpi_local_currency_option(spark):
    cohort = _cohort(spark, [dict(offered=2, originated=1, offer_lc=Decimal(500), offer_usd=Decimal(5),
                                  credit_lc=Decimal(300), credit_usd=Decimal(3))])
    (usd,) = reports.kpi_summary(cohort).collect()
    (lc,) = reports.kpi_summary(cohort, currency="lc").collect()
    assert (usd.offer_usd, usd.credit_usd, usd.ticket) == (5.0, 3.0, 3.0)
    assert (lc.offer_usd, lc.credit_usd, lc.ticket, lc.cvr) == (500.0, 300.0, 300.0, 50.0)
    with pytest.raises(ValueError):
        reports.kpi_summary(cohort, currency="eur")


def test_promises_are_checked_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    events = [dict(event_id=i, site="AR", day=D(2026, 2, 1), path="/a") for i in range(500)]
    events += events[:3]  # delivered again
    events += [dict(event_id=7, site="AR", day=D(2026, 2, 1), path=f"/{i}") for i in range(300)]
    events += [dict(site="AR", path=f"/{i}") for i in range(200)]
    promise = PROMISES["page_events"] | {"unique": True, "once": True, "filled": ["day", "event_id", "path"]}
    found = quality.promise_violations(frame(spark, "page_events", events), "page_events", promise)
    assert {r.promise: r.violations for r in found.collect()} == {
        "filled:day": 200, "filled:event_id": 200, "filled:path": 0, "unique": 301 + 6, "once": 3, "alike": 301,
    }
    # rows are dealt to tasks before any are grouped, since a group for each row of a large file fills a task's memory
    plan = found._jdf.queryExecution().sparkPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(dealt) == 2 and all(", 11)" in line for line in dealt)
    assert "Aggregate" not in plan[plan.index(dealt[-1]) :]
