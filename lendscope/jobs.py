"""Runnable jobs: one function per query, each taking ``(spark, root)``.

``root`` is the folder holding one Parquet dataset per input table.  Every
job reads the inputs with their declared schemas and returns a lazy
DataFrame; jobs whose purpose is to publish (refresh, snapshots, exports)
write under the shared output folder (``sources.sinks.output_root``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .config import DEFAULT
from .operators import funnel as fn
from .operators import portfolio as pf
from .plans import approx as ax
from .plans import attribution as at
from .plans import filter_reports as fr
from .plans import habits as hb
from .plans import marts
from .plans import outcomes as oc
from .plans import propensity as pr
from .plans import quality as ql
from .plans import refresh as rf
from .plans import reports as rp
from .sources import sinks
from .sources.schemas import MARTS, OFFER_OUTCOMES
from .sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- marts -----------------------------------------------------------------


def _publish(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Compute a mart, publish it (new table version plus JSON snapshot) and return the published rows."""
    mart = _mart(spark, name)
    return mart.read(mart.publish(rf.MART_BUILDERS[name](_t(spark, root), DEFAULT), DEFAULT.as_of, source=root))


def _mart(spark: SparkSession, name: str) -> sinks.PublishedMart:
    return sinks.PublishedMart(spark, f"{sinks.output_root(spark)}/marts", name, MARTS[name])


def funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly offer funnel mart, published as a table and a JSON snapshot."""
    return _publish(spark, root, "funnel_monthly")


def reach_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reach mart, published as a table and a JSON snapshot."""
    return _publish(spark, root, "reach_monthly")


def funnel_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Offer-cohort funnel mart, published as a table and a JSON snapshot."""
    return _publish(spark, root, "funnel_cohort")


def portfolio_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio mart, published as a table and a JSON snapshot."""
    return _publish(spark, root, "portfolio_monthly")


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return marts.funnel_monthly(_t(spark, root), DEFAULT)


def _reach(spark: SparkSession, root: str) -> DataFrame:
    return marts.reach_monthly(_t(spark, root), DEFAULT)


def _cohort(spark: SparkSession, root: str) -> DataFrame:
    return marts.funnel_cohort(_t(spark, root), DEFAULT)


def _portfolio(spark: SparkSession, root: str) -> DataFrame:
    return marts.portfolio_monthly(_t(spark, root), DEFAULT)


def offer_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Offered sellers, originations and conversion rate per site, month and product (monthly funnel)."""
    return marts.offer_conversion_summary(_monthly(spark, root))


# --- funnel operators ----------------------------------------------------------


def eligible_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Customer-site-months of sellers in the target business line, with their segment."""
    return fn.eligible_sellers(_t(spark, root).seller_months, DEFAULT)


def latest_offers(spark: SparkSession, root: str) -> DataFrame:
    """Newest non-duplicate funnel-product offer per customer, site, month and product in the window."""
    return fn.latest_offers(_t(spark, root).proposals, DEFAULT)


def card_views(spark: SparkSession, root: str) -> DataFrame:
    """Identified users who saw the lending card, per site and day."""
    return fn.card_views(_t(spark, root).page_events, DEFAULT)


def product_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Customers who clicked a funnel product's card, per site and day."""
    return fn.product_clicks(_t(spark, root).card_clicks, DEFAULT)


def furthest_stage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Deepest application stage and its page per customer, site, month and product."""
    return fn.furthest_stage(_t(spark, root).nav_steps, DEFAULT, monthly=True)


def furthest_stage_period(spark: SparkSession, root: str) -> DataFrame:
    """Deepest application stage and its page per customer, site and product over the window."""
    return fn.furthest_stage(_t(spark, root).nav_steps, DEFAULT, monthly=False)


def line_stage_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Deepest credit-line application stage per user, site and month, from tracked events."""
    return fn.line_stage_from_events(_t(spark, root).page_events, DEFAULT, monthly=True)


def clicked_stages_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly furthest stages kept for customers who clicked that product's card that month."""
    t = _t(spark, root)
    return fn.clicked_stages(t.nav_steps, t.page_events, t.card_clicks, DEFAULT, monthly=True)


def clicked_stages_period(spark: SparkSession, root: str) -> DataFrame:
    """Whole-window furthest stages kept for customers who clicked that product's card."""
    t = _t(spark, root)
    return fn.clicked_stages(t.nav_steps, t.page_events, t.card_clicks, DEFAULT, monthly=False)


def same_day_audience(spark: SparkSession, root: str) -> DataFrame:
    """Customer, site, day and product with a card view and a product click on the same day."""
    t = _t(spark, root)
    return fn.same_day_audience(t.page_events, t.card_clicks, DEFAULT)


def attributed_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits granted 0-5 days after a same-day view and click of that product's card."""
    t = _t(spark, root)
    return fn.attributed_credits(t.credits, t.page_events, t.card_clicks, DEFAULT)


def offer_touch_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each eligible latest offer's customer viewed the card and clicked the product's card."""
    t = _t(spark, root)
    return fn.offer_touch_flags(t.proposals, t.page_events, t.card_clicks, t.seller_months, DEFAULT)


# --- portfolio operators ---------------------------------------------------------


def month_end_rates(spark: SparkSession, root: str) -> DataFrame:
    """Last available exchange rate per site and month."""
    return pf.month_end_rates(_t(spark, root).fx_rates, DEFAULT)


def purchases_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Every card purchase in USD at the exact day's rate."""
    t = _t(spark, root)
    return pf.purchases_in_usd(t.card_purchases, t.fx_rates)


def debt_asof_balance(spark: SparkSession, root: str) -> DataFrame:
    """Latest debt snapshot within the bounded look-back before each offer in the window."""
    t = _t(spark, root)
    return pf.debt_asof_balance(t.proposals, t.debt_snapshots, DEFAULT)


def active_offer_months(spark: SparkSession, root: str) -> DataFrame:
    """Window months touched by each offer version's validity range."""
    return pf.active_offer_months(_t(spark, root).proposal_versions, DEFAULT)


def net_renewal_offers(spark: SparkSession, root: str) -> DataFrame:
    """Term offers of eligible sellers, renewals valued net of as-of debt, per customer, product, month."""
    return pf.net_renewal_offers(_t(spark, root), DEFAULT)


def versioned_express_offers(spark: SparkSession, root: str) -> DataFrame:
    """Live express offers per customer and month from version validity ranges."""
    return pf.versioned_express_offers(_t(spark, root), DEFAULT)


def open_consumer_offers(spark: SparkSession, root: str) -> DataFrame:
    """Consumer offers of eligible sellers live in each window month."""
    return pf.open_consumer_offers(_t(spark, root), DEFAULT)


def offer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct offered sellers and offered USD per site and month over the three offer families."""
    return pf.offer_totals(_t(spark, root), DEFAULT)


def loan_originations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct borrowers and originated USD of valid loans to eligible sellers per site and month."""
    return pf.loan_originations(_t(spark, root), DEFAULT)


def card_originations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct card buyers and card purchase USD per site and month."""
    return pf.card_originations(_t(spark, root), DEFAULT)


def origination_totals(spark: SparkSession, root: str) -> DataFrame:
    """Loan and card originations added per site and month."""
    return pf.origination_totals(_t(spark, root), DEFAULT)


# --- reports over the marts ----------------------------------------------------------


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs per site, month and product of the cohort funnel."""
    return rp.kpi_summary(_cohort(spark, root))


def summary_by_product_and_site(spark: SparkSession, root: str) -> DataFrame:
    """Total, per-product and per-site summary of the monthly funnel."""
    return rp.summary_by_product_and_site(_monthly(spark, root))


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Six-step monthly funnel (with reach views and clicks) per site, month and product, and for all products."""
    return rp.funnel_steps(_monthly(spark, root), _reach(spark, root))


def cohort_funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Six-step funnel per site, month and product, and for all products, from the cohort mart."""
    return rp.cohort_funnel_steps(_cohort(spark, root))


def detailed_funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    """Seven-step cohort funnel with the simulator split into amount and term."""
    return rp.detailed_funnel_steps(_cohort(spark, root))


def step_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort step as a percentage of the first and of the previous step."""
    return rp.step_conversion(cohort_funnel_steps(spark, root))


def biggest_drop(spark: SparkSession, root: str) -> DataFrame:
    """The cohort step with the largest relative fall, per site, month and product."""
    return rp.biggest_drop(cohort_funnel_steps(spark, root))


def leaders(spark: SparkSession, root: str) -> DataFrame:
    """Best-converting site, product with most originations and total originated USD."""
    return rp.leaders(_cohort(spark, root), DEFAULT)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Originations per month and product, count and USD, zero-filled."""
    return rp.monthly_trend(_cohort(spark, root), DEFAULT)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-month offered, originated, conversion, originated USD and ticket."""
    return rp.monthly_summary(_cohort(spark, root))


def monthly_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-product and month-by-segment matrices of offers and originations."""
    return rp.monthly_breakdown(_cohort(spark, root), DEFAULT)


def site_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Offered against originated for every configured site."""
    return rp.site_comparison(_cohort(spark, root), DEFAULT)


def product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of originated count and USD."""
    return rp.product_mix(_cohort(spark, root))


def site_product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per site and product over all months: funnel counts, conversion, USD and ticket."""
    return rp.site_product_detail(_monthly(spark, root), _reach(spark, root))


def penetration(spark: SparkSession, root: str) -> DataFrame:
    """Card-funnel offers, originations and USD as a share of the portfolio per site and month."""
    return rp.penetration(_cohort(spark, root), _portfolio(spark, root))


def new_user_share(spark: SparkSession, root: str) -> DataFrame:
    """First-time borrowers' share of originated count and USD per site and month."""
    return rp.new_user_share(_cohort(spark, root))


def new_vs_returning_split(spark: SparkSession, root: str) -> DataFrame:
    """New and returning borrowers' originations as shares of the two, per site and month."""
    return rp.new_vs_returning_split(_monthly(spark, root))


def new_vs_returning_lift(spark: SparkSession, root: str) -> DataFrame:
    """New versus returning conversion, lift, tickets and mix per site."""
    return rp.new_vs_returning_lift(_cohort(spark, root))


def lift_by_product(spark: SparkSession, root: str) -> DataFrame:
    """New versus returning lift per product, plus a total row."""
    return rp.lift_by_product(_cohort(spark, root))


def lift_trend(spark: SparkSession, root: str) -> DataFrame:
    """New and returning conversion rates per month."""
    return rp.lift_trend(_cohort(spark, root))


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """KPI rows rendered as display text."""
    return rp.format_report(kpi_summary(spark, root))


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Filter values present in the cohort mart, in display order."""
    return rp.dimension_values(_cohort(spark, root), DEFAULT)


def cvr_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Offered, originated, conversion and ticket per seller segment and month."""
    return rp.cvr_by_segment(_cohort(spark, root))


def cohort_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The cohort report for every choice of its six filters."""
    return fr.cohort_filter_report(_cohort(spark, root), _portfolio(spark, root))


def monthly_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report for every choice of site, month and product."""
    return fr.monthly_filter_report(_monthly(spark, root), _reach(spark, root))


# --- offers and their credits -----------------------------------------------------------


def offer_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each offer once with its seller, card activity, stage and credits, published as a table."""
    table = sinks.PublishedMart(spark, f"{sinks.output_root(spark)}/marts", "offer_outcomes", OFFER_OUTCOMES)
    commit = table.publish(_outcomes(spark, root), DEFAULT.as_of, source=root, snapshot=False)
    return table.read(commit)


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return oc.offer_outcomes(_t(spark, root), DEFAULT)


def conversion_by_offer_age(spark: SparkSession, root: str) -> DataFrame:
    """How the conversion of each offer month grows with the days since the offer."""
    return oc.conversion_by_offer_age(_outcomes(spark, root), DEFAULT)


def conversion_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected 30-day conversion of each offer month, young months included."""
    return oc.conversion_forecast(_outcomes(spark, root), DEFAULT)


def unfinished_applications(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with a started application for an offer that is still open and unused."""
    return oc.unfinished_applications(_outcomes(spark, root), _t(spark, root), DEFAULT)


def credit_attribution_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every credit with the first rule that keeps it out of the monthly funnel."""
    return at.credit_attribution_audit(_t(spark, root), DEFAULT)


def mart_restatement(spark: SparkSession, root: str) -> DataFrame:
    """The monthly funnel as known on 10 April beside the one of 25 April."""
    return at.mart_restatement(_t(spark, root), DEFAULT, dt.date(2026, 4, 10))


def card_incremental_lift(spark: SparkSession, root: str) -> DataFrame:
    """Conversion of offers whose seller saw the card against comparable offers without a view."""
    return at.card_incremental_lift(_t(spark, root), DEFAULT)


def click_rate_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Click rates by how many days a seller had seen the card."""
    return hb.click_rate_by_exposure(_t(spark, root), DEFAULT)


def repeat_borrowing(spark: SparkSession, root: str) -> DataFrame:
    """How many first-time borrowers come back, by months since their first loan."""
    return hb.repeat_borrowing(_t(spark, root), DEFAULT)


def conversion_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What changed conversion from month to month: the mix of offers or their own conversion."""
    return hb.conversion_change_drivers(_cohort(spark, root))


def term_offer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Term-loan offers that the penetration base misses for lack of a debt snapshot."""
    return pf.term_offer_coverage(_t(spark, root), DEFAULT)


# --- publishing -----------------------------------------------------------------------


def _fresh_folder(spark: SparkSession, purpose: str) -> str:
    return f"{sinks.output_root(spark)}/{purpose}/{sinks.new_run_id(DEFAULT.as_of)}"


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four marts (table version and JSON snapshot each) and report their row counts."""
    return rf.refresh(spark, root, f"{sinks.output_root(spark)}/marts", DEFAULT)


def rebuild_reports(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the marts, then rebuild and publish every report from their snapshots alone."""
    out = sinks.output_root(spark)
    rf.refresh(spark, root, f"{out}/marts", DEFAULT)
    return rf.rebuild_reports(spark, f"{out}/marts", f"{out}/reports", DEFAULT)


def refresh_restart(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after two marts and restarted: completed marts are kept, the rest redone."""
    return rf.refresh_with_restart(spark, root, _fresh_folder(spark, "restart"), DEFAULT, stop_before=2)


def mart_snapshot_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly funnel as a JSON snapshot and read it back with the declared schema."""
    commit = _mart(spark, "funnel_monthly").publish(_monthly(spark, root), DEFAULT.as_of, source=root)
    return sinks.read_snapshot(spark, commit.snapshot, MARTS["funnel_monthly"])


def export_funnel_table(spark: SparkSession, root: str) -> DataFrame:
    """Flat CSV export of the cohort funnel (header, mart column order, NULL blank), read back as text."""
    cohort = _cohort(spark, root)
    keys = ["site", "month", "product", "segment", "stage", "path", "first_credit_flag", "entity_type"]
    export = sinks.PublishedExport(spark, f"{sinks.output_root(spark)}/exports", "funnel_cohort", cohort.schema)
    return export.read(export.publish(cohort, DEFAULT.as_of, root, order_by=keys))


def mart_json_rows(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio mart as one JSON object per row."""
    return sinks.to_json_rows(_portfolio(spark, root), ["site", "month"])


def mart_upsert_recent_months(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly funnel as of 10 April, then merge a 25 April recomputation of March onwards."""
    out = _fresh_folder(spark, "upsert")
    rf.upsert_recent_months(spark, root, out, DEFAULT.with_as_of(dt.date(2026, 4, 10)), since=dt.date(1900, 1, 1))
    return rf.upsert_recent_months(spark, root, out, DEFAULT, since=dt.date(2026, 3, 1))


# --- quality, approximations and scoring ---------------------------------------------------


def ingest_page_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean tracking events (valid, one per event_id), with invalid rows written to a quarantine."""
    return ql.ingest_page_events(spark, root, _fresh_folder(spark, "ingest"))


def input_promise_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows violating each declared input promise, per table and promise."""
    return ql.input_promise_check(spark, root)


def input_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows per input, site and day, and whether they are unusually few."""
    return ql.input_volume_check(_t(spark, root), DEFAULT)


def event_lateness_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site and event day: events, events more than a day late, largest delay in hours."""
    return ql.event_lateness_daily(_t(spark, root).page_events)


def renewal_chains(spark: SparkSession, root: str) -> DataFrame:
    """Root credit and depth of each credit's renewal chain (NULL inside cycles)."""
    sinks.checkpoint_root(spark)
    return ql.renewal_chains(_t(spark, root).credits)


def approx_daily_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct card viewers per site and day."""
    return ax.approx_daily_viewers(_t(spark, root).page_events, DEFAULT)


def approx_reach_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The reach mart with sketch-estimated distinct counts."""
    return ax.approx_reach_monthly(_t(spark, root), DEFAULT)


def approx_credit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of credit USD per site and product."""
    return ax.approx_credit_quantiles(_t(spark, root).credits, DEFAULT)


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood that each eligible offered seller takes a credit, from a model fit on earlier months."""
    return pr.conversion_propensity(_t(spark, root), DEFAULT)


def attribution_lag(spark: SparkSession, root: str) -> DataFrame:
    """Attributed credits by days from the latest same-day touch to the credit."""
    t = _t(spark, root)
    return fn.attribution_lag(t.credits, t.page_events, t.card_clicks, DEFAULT)
