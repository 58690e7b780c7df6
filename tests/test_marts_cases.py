"""Mart-level edge cases on small rows built here (all made up for the tests), plus invariants and plan checks."""

import datetime as dt
import io
import contextlib
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from datadirs import sf_dir
from lendscope import jobs
from lendscope.config import DEFAULT
from lendscope.operators import funnel as fn
from lendscope.operators import portfolio as pf
from lendscope.plans import marts
from lendscope.sources.schemas import INPUTS

D = dt.date


def frame(spark, table, rows):
    names = INPUTS[table].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INPUTS[table])


def empty(spark, table):
    return spark.createDataFrame([], INPUTS[table])


def view(eid, uid, site, day):
    ts = dt.datetime.combine(day, dt.time(9))
    return dict(event_id=eid, usr={"user_id": uid}, site=site, day=day, ts=ts, received_ts=ts,
                path="/home/summary/component", payload='{"component_id":"loan_card"}')


def seller(cust, site, month_id):
    return dict(cust_id=cust, site=site, month_id=month_id, cust_type="SELLER", segment="SMB", business_line="ON NEW")


def funnel_tables(spark, credits):
    return SimpleNamespace(
        proposals=frame(spark, "proposals", [dict(prop_id=1, cust_id=7, site="AR", product="fixed", created=D(2026, 3, 1),
                                                  user_status="NEW", amt_lc=Decimal(1000), amt_usd=Decimal(10),
                                                  is_duplicate=0, status="ACTIVE")]),
        credits=frame(spark, "credits", credits),
        page_events=frame(spark, "page_events", [view(1, "7", "AR", D(2026, 3, 1))]),
        card_clicks=frame(spark, "card_clicks", [dict(cust_id=7, site="AR", day=D(2026, 3, 1), card_key="FIXED_TERM")]),
        nav_steps=empty(spark, "nav_steps"),
        seller_months=frame(spark, "seller_months", [seller(7, "AR", 202603)]),
        kyc=empty(spark, "kyc"),
    )


def credit(cid, lc, usd):
    return dict(credit_id=cid, prop_id=1, cust_id=7, site="AR", product="fixed", created=D(2026, 3, 2),
                amt_lc=Decimal(lc), amt_usd=Decimal(usd), first_credit_flag="NEW")


@pytest.mark.parametrize("mart", [marts.funnel_monthly, marts.funnel_cohort])
def test_offer_with_two_unequal_credits_repeats_its_amount(spark, mart):
    (row,) = mart(funnel_tables(spark, [credit(1, 100, 1), credit(2, 200, 2)]), DEFAULT).collect()
    assert (row.offered, row.originated, row.offer_lc, row.credit_lc) == (1, 1, 2000, 300)


@pytest.mark.parametrize("mart", [marts.funnel_monthly, marts.funnel_cohort])
def test_equal_credits_on_one_offer_count_once(spark, mart):
    (row,) = mart(funnel_tables(spark, [credit(1, 100, 1), credit(2, 100, 1)]), DEFAULT).collect()
    assert (row.offered, row.originated, row.offer_lc, row.credit_lc) == (1, 1, 1000, 100)


def test_cohort_splits_an_offer_by_credit_flag(spark):
    c2 = credit(2, 200, 2)
    c2["first_credit_flag"] = "OLD"
    rows = marts.funnel_cohort(funnel_tables(spark, [credit(1, 100, 1), c2]), DEFAULT).collect()
    got = {r.first_credit_flag: (r.offered, r.views, r.clicks, r.originated, r.offer_lc) for r in rows}
    assert got == {"NEW": (1, 1, 1, 1, 1000), "OLD": (1, 1, 1, 1, 1000)}


def test_reach_counts_viewers_only_among_clickers(spark):
    day = D(2026, 3, 5)
    events = frame(spark, "page_events", [view(1, "1", "AR", day), view(2, "3", "AR", day)])
    clicks = frame(spark, "card_clicks", [dict(cust_id=1, site="AR", day=day, card_key="FIXED_TERM"),
                                          dict(cust_id=2, site="AR", day=day, card_key="FIXED_TERM")])
    months = frame(spark, "seller_months", [seller(c, "AR", 202603) for c in (1, 2, 3)])
    t = SimpleNamespace(page_events=events, card_clicks=clicks, seller_months=months)
    (row,) = marts.reach_monthly(t, DEFAULT).collect()
    assert (row.views_all, row.views, row.clicks) == (1, 1, 2)


def test_monthly_stage_needs_a_click_in_its_month(spark):
    nav = frame(spark, "nav_steps", [dict(cust_id="7", site="AR", day=D(2026, 2, 10), stage=3,
                                          path="/lending/fixed/simulation")])
    clicks = frame(spark, "card_clicks", [dict(cust_id=7, site="AR", day=D(2026, 3, 2), card_key="FIXED_TERM")])
    events = empty(spark, "page_events")
    assert fn.clicked_stages(nav, events, clicks, DEFAULT, monthly=True).count() == 0
    assert [r.stage for r in fn.clicked_stages(nav, events, clicks, DEFAULT, monthly=False).collect()] == [3]


def portfolio_tables(spark, **over):
    base = {name: empty(spark, name) for name in INPUTS}
    base.update(over)
    return SimpleNamespace(**base)


def test_offer_without_debt_snapshot_is_dropped(spark):
    props = frame(spark, "proposals", [dict(prop_id=1, cust_id=7, site="AR", product="fixed", created=D(2026, 3, 10),
                                            amt_lc=Decimal(1000), amt_usd=Decimal(3), is_duplicate=0, category="standard",
                                            status="ACTIVE")])
    t = portfolio_tables(spark, proposals=props, seller_months=frame(spark, "seller_months", [seller(7, "AR", 202603)]))
    assert pf.net_renewal_offers(t, DEFAULT).count() == 0


def test_loan_and_card_of_one_customer_count_twice_and_zero_rate_keeps_the_borrower(spark):
    months = frame(spark, "seller_months", [seller(7, "AR", 202603), seller(7, "AR", 202601)])
    credits = frame(spark, "credits", [dict(credit_id=1, prop_id=1, cust_id=7, site="AR", product="fixed",
                                            created=D(2026, 3, 3), amt_lc=Decimal(500), amt_usd=Decimal(5),
                                            status="ACTIVE", product_code="FTL-STD", renewed_credit_id=99,
                                            extra_amt_lc=Decimal(100))])
    fx = frame(spark, "fx_rates", [dict(site="AR", day=D(2026, 3, 3), rate=Decimal(0)),
                                   dict(site="AR", day=D(2026, 3, 4), rate=Decimal(4))])
    accounts = frame(spark, "card_accounts", [dict(account_id=1, cust_id=7, site="AR", created=D(2026, 1, 5))])
    purchases = frame(spark, "card_purchases", [dict(purchase_id=1, cust_id=7, site="AR", op_ts=dt.datetime(2026, 3, 4, 12),
                                                     amt_lc=Decimal(40), status="processed")])
    t = portfolio_tables(spark, seller_months=months, credits=credits, fx_rates=fx, card_accounts=accounts,
                         card_purchases=purchases)
    (loan,) = pf.loan_originations(t, DEFAULT).collect()
    assert (loan.originated, loan.credit_usd) == (1, None)
    (total,) = pf.origination_totals(t, DEFAULT).collect()
    assert (total.originated, total.credit_usd) == (2, 10.0)
    (row,) = marts.portfolio_monthly(t, DEFAULT).collect()
    assert (row.offered, row.offer_usd, row.originated, row.credit_usd) == (0, 0.0, 2, 10.0)


def test_month_with_offers_only_has_zero_originations(spark):
    props = frame(spark, "proposals", [dict(prop_id=1, cust_id=7, site="AR", product="consumer", created=D(2026, 3, 1),
                                            amt_lc=Decimal(1), amt_usd=Decimal(9), status="ACTIVE",
                                            expires=D(2026, 3, 20))])
    t = portfolio_tables(spark, proposals=props, seller_months=frame(spark, "seller_months", [seller(7, "BR", 202603)]))
    (row,) = marts.portfolio_monthly(t, DEFAULT).collect()
    assert (row.site, row.offered, row.offer_usd, row.originated, row.credit_usd) == ("AR", 1, 9.0, 0, 0.0)


# --- invariants on the real tables -------------------------------------------------------


def test_reach_laws(spark):
    rows = jobs.reach_monthly(spark, sf_dir("sf0.01")).collect()
    assert rows and all(r.views <= r.clicks and r.views <= r.views_all for r in rows)


def test_funnel_counts_never_exceed_offered(spark):
    for r in marts.funnel_monthly(_tables(spark), DEFAULT).collect():
        assert r.originated <= r.offered
    for r in marts.funnel_cohort(_tables(spark), DEFAULT).collect():
        assert max(r.originated, r.views, r.clicks) <= r.offered


def _tables(spark):
    from lendscope.sources.tables import Tables

    return Tables(spark, sf_dir("sf0.01"))


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, marts.funnel_cohort(_tables(spark), DEFAULT).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


PLANNED = [
    "funnel_monthly", "reach_monthly", "funnel_cohort", "portfolio_monthly", "attributed_credits",
    "offer_touch_flags", "net_renewal_offers", "versioned_express_offers", "open_consumer_offers",
    "card_originations", "kpi_summary", "funnel_steps", "monthly_breakdown", "leaders", "site_product_detail",
    "penetration", "lift_by_product", "dimension_values", "input_promise_check", "event_lateness_daily",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_without_nested_loops(spark, name):
    builders = {"funnel_monthly": jobs._monthly, "reach_monthly": jobs._reach, "funnel_cohort": jobs._cohort,
                "portfolio_monthly": jobs._portfolio}
    df = builders.get(name, getattr(jobs, name))(spark, sf_dir("sf0.01"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    if name in builders:
        # Distinct counts over offer-credit pairs must not multiply rows; reports may still use
        # grouping sets (an Expand over the small aggregated mart).
        assert "Expand" not in plan
