"""Filters and grouping columns of the reports, on hand-worked rows."""

import datetime as dt

import pytest

from lendscope.config import DEFAULT
from lendscope.plans import reports
from lendscope.sources.schemas import MARTS

MARCH, APRIL = dt.date(2026, 3, 1), dt.date(2026, 4, 1)


def mart(spark, name, rows):
    names = MARTS[name].names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MARTS[name])


@pytest.fixture(scope="module")
def marts(spark):
    def row(site, month, product, flag, offered, originated):
        return {
            "site": site, "month": month, "product": product, "first_credit_flag": flag, "user_status": flag,
            "offered": offered, "originated": originated, "stage": 1,
        }

    p = DEFAULT.products[0]
    rows = [row("MX", MARCH, p, "1", 10, 1), row("MX", APRIL, p, "NEW", 20, 2), row("BR", APRIL, p, "0", 40, 4)]
    reach = [
        {"site": "MX", "month": MARCH, "product": p, "views_all": 5, "views": 4, "clicks": 3},
        {"site": "MX", "month": APRIL, "product": p, "views_all": 7, "views": 6, "clicks": 2},
    ]
    portfolio = [{"site": s, "month": APRIL, "offered": 100, "originated": 10} for s in ("MX", "BR")]
    return {
        "funnel_cohort": mart(spark, "funnel_cohort", rows),
        "funnel_monthly": mart(spark, "funnel_monthly", rows),
        "reach_monthly": mart(spark, "reach_monthly", reach),
        "portfolio_monthly": mart(spark, "portfolio_monthly", portfolio),
    }


def test_filters_narrow_a_report(marts):
    kpis = reports.report("kpi_summary", marts, DEFAULT, site="MX", month=APRIL, product="all").collect()
    assert [(r.site, r.offered) for r in kpis] == [("MX", 20)]


def test_borrower_filter_knows_both_spellings(marts):
    kpis = reports.report("kpi_summary", marts, DEFAULT, borrower="new").collect()
    assert sorted(r.offered for r in kpis) == [10, 20]


def test_trends_show_all_months(marts):
    found = reports.report("lift_trend", marts, DEFAULT, month="2026-04-01", site="MX").collect()
    assert {r.month: r.offered for r in found} == {MARCH: 10, APRIL: 20}


def test_summary_lists_all_sites(marts):
    found = reports.report("summary_by_product_and_site", marts, DEFAULT, site="MX").collect()
    assert {r.value: r.offered for r in found if r.level == "site"} == {"MX": 30, "BR": 40}
    assert [r.offered for r in found if r.level == "total"] == [30]


def test_portfolio_follows_site_and_month_only(marts):
    found = reports.report("penetration", marts, DEFAULT, site="MX", borrower="returning").collect()
    assert [(r.site, r.offer_share) for r in found] == [("MX", 0.0)]


def test_unknown_filter_is_an_error(marts):
    with pytest.raises(ValueError, match="unknown filter"):
        reports.report("kpi_summary", marts, DEFAULT, colour="red")


def test_steps_by_other_columns(marts):
    steps = reports.funnel_steps(marts["funnel_monthly"], marts["reach_monthly"], dims=("site",)).collect()
    whole = {(r.site, r.step): r.value for r in steps if r.product == "ALL"}
    assert whole["MX", "offered"] == 30 and whole["MX", "views"] == 12 and whole["MX", "clicks"] == 5
    assert whole["BR", "views"] == 0
    by_month = reports.cohort_funnel_steps(marts["funnel_cohort"], dims=("month",)).where("product = 'ALL' and step = 'offered'")
    assert {r.month: r.value for r in by_month.collect()} == {MARCH: 10, APRIL: 60}


def test_shares_by_other_columns(marts):
    assert {r.month: r.new_originated for r in reports.new_user_share(marts["funnel_cohort"], dims=("month",)).collect()} == {MARCH: 1, APRIL: 2}
    assert [r.new_share for r in reports.new_vs_returning_split(marts["funnel_monthly"], dims=("product",)).collect()] == [42.9]
    assert {r.month for r in reports.new_vs_returning_lift(marts["funnel_cohort"], dims=("month",)).collect()} == {MARCH, APRIL}


def test_reports_by_month_ignore_the_month_and_keep_empty_months(marts):
    months = reports.report("monthly_summary", marts, DEFAULT, month="2026-04-01", site="MX").collect()
    assert {r.month: r.offered for r in months} == {MARCH: 10, APRIL: 20}
    assert {r.month for r in reports.report("monthly_breakdown", marts, DEFAULT, month="2026-04-01").collect()} == {MARCH, APRIL}
    trend = reports.report("lift_trend", marts, DEFAULT, site="BR").collect()
    assert {r.month: r.offered for r in trend} == {MARCH: 0, APRIL: 40}


def test_breakdown_of_amounts(marts):
    found = reports.monthly_breakdown(marts["funnel_cohort"], DEFAULT, measures=("originated", "credit_usd"))
    assert {r.measure for r in found.collect()} == {"originated", "credit_usd"}


def test_every_choice_equals_the_filtered_reports(spark):
    from datadirs import sf_dir
    from lendscope.plans.marts import funnel_cohort, portfolio_monthly
    from lendscope.sources.tables import Tables

    t = Tables(spark, sf_dir("sf0.01"))
    stored = {"funnel_cohort": spark.createDataFrame(funnel_cohort(t, DEFAULT).collect(), MARTS["funnel_cohort"]), "portfolio_monthly": portfolio_monthly(t, DEFAULT)}
    chosen = {tuple(r)[:6]: r for r in reports.report("cohort_filter_report", stored, DEFAULT).collect()}
    for choice in list(chosen)[:: len(chosen) // 6]:
        filters = dict(zip(("site", "month", "product", "segment", "entity_type", "borrower"), choice))
        sliced = reports.slice_mart(stored["funnel_cohort"], **filters)
        (kpis,) = reports.kpi_summary(sliced, dims=()).collect()
        assert {c: chosen[choice][c] for c in kpis.asDict()} == kpis.asDict(), choice
