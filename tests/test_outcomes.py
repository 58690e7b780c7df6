"""Offers, credits and the card's effect on small rows made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from lendscope.config import DEFAULT
from lendscope.plans import attribution, outcomes, propensity
from lendscope.sources.schemas import INPUTS, OFFER_OUTCOMES
from lendscope.sources.tables import Tables
from test_marts_cases import frame, seller, view

D, DAY = dt.date, dt.timedelta(1)
APRIL = D(2026, 4, 1)


def offer(prop, cust, created, **more):
    return dict(prop_id=prop, cust_id=cust, site="AR", product="fixed", created=created, amt_lc=Decimal(1000), amt_usd=Decimal(10), is_duplicate=0, status="ACTIVE", expires=D(2026, 5, 1)) | more


def credit(number, prop, cust, created, **more):
    return dict(credit_id=number, prop_id=prop, cust_id=cust, site="AR", product="fixed", created=created, amt_lc=Decimal(100), amt_usd=Decimal(1)) | more


def click(cust, day):
    return dict(cust_id=cust, site="AR", day=day, card_key="FIXED_TERM")


def tables(spark, **rows):
    return Tables(spark, "").with_frames(**{name: frame(spark, name, rows.get(name, [])) for name in INPUTS})


def test_an_offer_with_two_credits_stays_one_row(spark):
    day = D(2026, 3, 2)
    t = tables(
        spark, proposals=[offer(1, 7, day), offer(2, 8, day)], page_events=[view(1, "7", "AR", day)], card_clicks=[click(7, day)],
        credits=[credit(1, 1, 7, day + DAY), credit(2, 1, 7, day), credit(3, 1, 7, day + 30 * DAY)], seller_months=[seller(c, "AR", 202603) for c in (7, 8)],
    )
    found = {r.prop_id: (r.amt_lc, r.viewed, r.clicked, r.credit_count, r.credit_lc, r.first_credit) for r in outcomes.offer_outcomes(t, DEFAULT).collect()}
    assert found == {1: (1000, True, True, 2, 200, day), 2: (1000, False, False, 0, None, None)}


def outcome_rows(spark, rows):
    """``(offers' created, first_credit)`` as outcomes of one site and product."""
    names = OFFER_OUTCOMES.names
    full = [dict(prop_id=i, site="AR", product="fixed", month=c.replace(day=1), created=c, first_credit=f, credit_count=0) for i, (c, f) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], OFFER_OUTCOMES)


AGES = [(APRIL, APRIL + 2 * DAY), (D(2026, 4, 21), None), (D(2026, 4, 10), D(2026, 4, 7)), (D(2026, 4, 10), D(2026, 4, 25)), (D(2026, 3, 5), D(2026, 4, 20)), (D(2026, 3, 31), None)]


def test_curves_equal_a_count_of_every_day(spark):
    expected = set()
    for month in (D(2026, 3, 1), APRIL):
        rows = [(c, f) for c, f in AGES if c.replace(day=1) == month]
        for age in range(max((DEFAULT.as_of - c).days for c, _ in rows) + 1):
            old = [(c, f) for c, f in rows if c + age * DAY <= DEFAULT.as_of]
            expected.add((month, age, len(old), sum(f is not None and f <= c + age * DAY for c, f in old)))
    found = outcomes.conversion_by_offer_age(outcome_rows(spark, AGES), DEFAULT).collect()
    assert {(r.month, r.age, r.observed, r.converted) for r in found} == expected and len(found) == len(expected)


def test_forecast_of_one_open_offer(spark):
    # at age 5 one of two watched offers converts, so an offer of reach 3 is expected to convert with a half
    rows = [(D(2026, 3, 1), D(2026, 3, 6)), (D(2026, 3, 2), None), (D(2026, 4, 22), None)]
    found = {r.month.month: (r.offered, r.converted, r.expected) for r in outcomes.conversion_forecast(outcome_rows(spark, rows), DEFAULT).collect()}
    assert found == {3: (2, 1, 1.0), 4: (1, 0, pytest.approx(0.5))}


def test_each_credit_gets_the_first_rule_that_drops_it(spark):
    day = D(2026, 3, 2)
    offers = [offer(1, 7, day), offer(2, 7, day - DAY), offer(3, 7, day, is_duplicate=1), offer(4, 9, day)]
    credits = [
        credit(1, 1, 7, day), credit(2, 1, 7, day + 9 * DAY), credit(3, 99, 7, day), credit(4, 3, 7, day), credit(5, 2, 7, day),
        credit(6, 4, 7, day), credit(7, 1, 7, day, site="CO"), credit(8, 1, 7, day, product=None),
    ]
    t = tables(spark, proposals=offers, credits=credits, page_events=[view(1, "7", "AR", day)], card_clicks=[click(7, day)], seller_months=[seller(7, "AR", 202603)])
    found = {r.credit_id: r.outcome for r in attribution.credit_attribution_audit(t, DEFAULT).collect()}
    assert found == {
        1: "counted", 2: "no_touch", 3: "no_offer", 4: "offer_excluded", 5: "offer_superseded", 6: "not_eligible", 7: "out_of_scope", 8: "out_of_scope",
    }


def test_late_events_and_new_credits_restate_only_their_rows(spark):
    day, published = D(2026, 4, 9), D(2026, 4, 10)
    late = view(2, "8", "AR", day) | {"received_ts": dt.datetime(2026, 4, 11)}
    t = tables(
        spark,
        proposals=[offer(1, 7, day), offer(2, 8, day, product="express"), offer(3, 9, day, product="line"), offer(4, 7, D(2026, 4, 20), product="sales_pct")],
        page_events=[view(1, "7", "AR", day), late],
        card_clicks=[click(7, day), click(8, day) | {"card_key": "QUICK_CASH"}],
        credits=[credit(1, 1, 7, published + DAY), credit(2, 2, 8, day, product="express")],
        seller_months=[seller(c, "AR", 202604) for c in (7, 8, 9)],
    )
    found = {r["product"]: tuple(r)[3:] for r in attribution.mart_restatement(t, DEFAULT, published).collect()}
    assert found == {
        "fixed": (1, 1, 0, 1, 0, 1, True), "express": (1, 1, 0, 1, 0, 1, True), "line": (1, 1, 0, 0, 0, 0, False), "sales_pct": (0, 1, 0, 0, 0, 0, True),
    }


def test_lift_compares_within_strata(spark):
    """March: 2 of 4 exposed and 1 of 2 others borrow; April: 0 of 1 and 1 of 1; February has no offer without a view."""
    march, april, february = D(2026, 3, 3), D(2026, 4, 3), D(2026, 2, 3)
    people = [(march, True, b) for b in (1, 1, 0, 0)] + [(march, False, b) for b in (1, 0)] + [(april, True, 0), (april, False, 1), (february, True, 1)]
    rows = {"proposals": [], "credits": [], "page_events": [], "seller_months": []}
    for i, (day, exposed, borrowed) in enumerate(people, 1):
        rows["proposals"].append(offer(i, i, day))
        rows["seller_months"].append(seller(i, "AR", day.year * 100 + day.month))
        rows["page_events"].append(view(i, str(i), "AR", day + (5 if exposed else 6) * DAY))
        if borrowed:
            rows["credits"].append(credit(i, i, i, day + 6 * DAY))
    rows["proposals"].append(offer(50, 50, march))  # borrowed too early to tell
    rows["seller_months"].append(seller(50, "AR", 202603))
    rows["credits"].append(credit(50, 50, 50, march + 5 * DAY))
    (row,) = attribution.card_incremental_lift(tables(spark, **rows), DEFAULT).collect()
    control = (4 * 50 + 1 * 100) / 5
    assert (row.exposed, row.unexposed, row.exposed_cvr, row.control_cvr) == (5, 3, 40.0, control)
    assert row.lift == pytest.approx(40 / control)


def test_follow_up_lists_skip_used_and_closed_offers(spark):
    names = OFFER_OUTCOMES.names
    started = [dict(prop_id=i, cust_id=c, site="AR", product="fixed", created=APRIL, stage=s) for i, c, s in ((1, 1, 3), (2, 1, 4), (3, 2, 4), (4, 3, 5), (5, 4, 2), (6, 5, 2))]
    found = spark.createDataFrame([tuple(r.get(n) for n in names) for r in started], OFFER_OUTCOMES)
    closed = dict(status="CLOSED", finished=dt.datetime(2026, 4, 24, 9))
    t = tables(
        spark, proposals=[offer(i, i, APRIL) for i in (1, 2, 3, 4, 6)] + [offer(5, 4, APRIL, **closed)], credits=[credit(1, 77, 2, APRIL), credit(2, 6, 5, APRIL - DAY)]
    )
    assert [(r.cust_id, r.prop_id) for r in outcomes.unfinished_applications(found, t, DEFAULT).collect()] == [(1, 2)]


def test_counted_credits_cover_the_originations(spark):
    from datadirs import sf_dir
    from lendscope import jobs

    counted = Counter(r.outcome for r in jobs.credit_attribution_audit(spark, sf_dir("sf0.01")).collect())["counted"]
    originated = sum(r.originated for r in jobs.offer_conversion_summary(spark, sf_dir("sf0.01")).collect())
    assert 0 < originated <= counted


def test_features_only_know_earlier_days(spark):
    day = D(2026, 3, 10)
    rows = dict(
        proposals=[offer(1, 7, day)], seller_months=[seller(7, "AR", 202603)],
        page_events=[view(1, "7", "AR", day - DAY), view(2, "7", "AR", day - 2 * DAY)], card_clicks=[click(7, day - DAY)],
        nav_steps=[dict(cust_id="7", site="AR", day=day - DAY, stage=2, path="/lending/fixed/start")],
        credits=[credit(1, 90, 7, day - 3 * DAY)],
    )
    before = propensity.offer_features(tables(spark, **rows), DEFAULT).first().asDict()
    rows["page_events"] += [view(3 + i, "7", "AR", day + i * DAY) for i in range(4)]
    rows["card_clicks"] += [click(7, day + i * DAY) for i in range(4)]
    rows["nav_steps"].append(dict(cust_id="7", site="AR", day=day, stage=5, path="/lending/fixed/congrats"))
    rows["credits"].append(credit(2, 1, 7, day + DAY))
    after = propensity.offer_features(tables(spark, **rows), DEFAULT).first().asDict()
    assert (before.pop("label"), after.pop("label")) == (0.0, 1.0)
    assert before == after and before["stage"] == 2 and before["view_days"] > before["click_days"] == before["credit_days"] > 0


def test_propensity_finds_who_borrows_in_a_later_month(spark):
    """Sellers who saw the card the day before their offer borrow, others don't; April is held out."""
    rows = {"proposals": [], "credits": [], "page_events": [], "card_clicks": [], "seller_months": []}
    for i in range(1, 61):
        day = D(2026, 3 if i % 3 else 4, 10)
        rows["proposals"].append(offer(i, i, day))
        rows["seller_months"].append(seller(i, "AR", day.year * 100 + day.month))
        rows["page_events"].append(view(i, str(i), "AR", day))
        rows["card_clicks"].append(click(i, day))
        if i % 2:
            rows["page_events"].append(view(100 + i, str(i), "AR", day - DAY))
            rows["credits"].append(credit(i, i, i, day + DAY))
    april = propensity.conversion_propensity(tables(spark, **rows), DEFAULT).where("NOT in_training").collect()
    assert len(april) == 20
    assert min(r.score for r in april if r.originated) > max(r.score for r in april if not r.originated)
