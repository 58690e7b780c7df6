"""Checks of what the funnel counts: credits by outcome, restated figures, and the effect of the card."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions.columns import cast_key, date_lit, in_window, month_id, month_start
from ..operators import funnel as fn
from ..sources.tables import Tables
from . import marts


def _in_scope(cfg: RunConfig):
    known = F.col("site").isin(*cfg.sites) & F.col("product").isin(*cfg.products) & in_window("created", cfg.start, cfg.as_of)
    return F.coalesce(known, F.lit(False))


def credit_attribution_audit(t: Tables, cfg: RunConfig) -> DataFrame:
    """Every credit with the first rule that keeps it out of the monthly funnel, or 'counted'.

    All joins are on unique keys, so each credit stays one row and is labelled in one pass.
    """
    touched = fn.attributed_credits(t.credits, t.page_events, t.card_clicks, cfg).select("credit_id", F.lit(True).alias("touched"))
    latest = fn.latest_offers(t.proposals, cfg).select("prop_id", F.lit(True).alias("latest"))
    sellers = fn.eligible_sellers(t.seller_months, cfg).select("cust_id", "site", "month_id").distinct().withColumn("eligible", F.lit(True))
    usable = _in_scope(cfg) & F.coalesce(F.col("is_duplicate") == 0, F.lit(False))
    offers = (
        t.proposals.select("prop_id", "cust_id", "site", month_id(month_start("created")).alias("month_id"), usable.alias("usable"))
        .join(latest, "prop_id", "left")
        .join(sellers, ["cust_id", "site", "month_id"], "left")
        .select("prop_id", "site", "usable", "latest", "eligible")
    )
    outcome = (
        F.when(~F.col("in_scope"), "out_of_scope")
        .when(F.col("touched").isNull(), "no_touch")
        .when(F.col("usable").isNull(), "no_offer")
        .when(~F.col("usable"), "offer_excluded")
        .when(F.col("latest").isNull(), "offer_superseded")
        .when(F.col("eligible").isNull(), "not_eligible")
        .otherwise("counted")
    )
    credits = t.credits.select("credit_id", "prop_id", "cust_id", "site", "product", "created", "amt_usd", _in_scope(cfg).alias("in_scope"))
    return credits.join(touched, "credit_id", "left").join(offers, ["prop_id", "site"], "left").select(
        "credit_id", "prop_id", "cust_id", "site", "product", "created", "amt_usd", outcome.alias("outcome")
    )


def as_known_on(t: Tables, cfg: RunConfig, day: dt.date) -> tuple[Tables, RunConfig]:
    """The inputs and configuration of a run on an earlier day: events that arrived later were not there yet."""
    return t.with_frames(page_events=t.page_events.where(F.to_date("received_ts") <= date_lit(day))), cfg.with_as_of(day)


def mart_restatement(t: Tables, cfg: RunConfig, published: dt.date) -> DataFrame:
    """The monthly funnel as published on an earlier day beside the one of today, per site, month and product."""
    keys, measures = ["site", "month", "product"], {"offered": "long", "originated": "long", "credit_usd": "double"}

    def totals(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(f"{prefix}_{c}") for c, kind in measures.items()])

    before = totals(marts.funnel_monthly(*as_known_on(t, cfg, published)), "before")
    both = before.join(totals(marts.funnel_monthly(t, cfg), "after"), keys, "full")
    pairs = [(f"before_{c}", f"after_{c}") for c in measures]
    both = both.na.fill(0, [c for pair in pairs for c in pair])
    changed = F.lit(False)
    for old, new in pairs:
        changed = changed | (F.col(old) != F.col(new))
    return both.select(*keys, *[c for pair in pairs for c in pair], changed.alias("changed"))


def card_incremental_lift(t: Tables, cfg: RunConfig) -> DataFrame:
    """How much more often offers convert whose seller saw the card, against offers of the same stratum without a view.

    The card must be seen within the attribution window after the offer, and only later credits count; offers
    with an earlier credit are left out.  A stratum is a site, product, month and segment.  The strata's
    rates without a view are averaged with their numbers of exposed offers as weights, so both rates
    speak of the same mix.  Strata that lack one of the two groups can't be compared and are left out.
    """
    end = F.date_add("created", cfg.attribution_days)
    first = t.credits.groupBy("prop_id", "site").agg(F.min("created").alias("first_credit"))
    # at most one day for each day of the report window
    seen = fn.card_views(t.page_events, cfg).groupBy(F.col("user_id").alias("_uid"), "site").agg(F.collect_list("day").alias("days"))
    offers = (
        fn.eligible_offers(t.proposals, t.seller_months, cfg)
        .where(end <= date_lit(cfg.as_of))
        .join(first, ["prop_id", "site"], "left")
        .where(F.col("first_credit").isNull() | (F.col("first_credit") > end))
        .withColumn("_uid", cast_key("cust_id"))
        .join(seen, ["_uid", "site"], "left")
    )
    exposed = F.coalesce(F.exists("days", lambda day: day.between(F.col("created"), end)), F.lit(False))
    borrowed = F.coalesce(F.col("first_credit") <= date_lit(cfg.as_of), F.lit(False)).cast("int")
    flagged = offers.select("site", "product", "month", "segment", exposed.alias("exposed"), borrowed.alias("borrowed"))
    strata = flagged.groupBy("site", "product", "month", "segment").agg(
        F.count_if("exposed").alias("exposed"),
        F.count_if(~F.col("exposed")).alias("unexposed"),
        F.sum(F.when(F.col("exposed"), F.col("borrowed")).otherwise(0)).alias("hits"),
        F.sum(F.when(~F.col("exposed"), F.col("borrowed")).otherwise(0)).alias("control_hits"),
    )
    usable = strata.where("exposed > 0 AND unexposed > 0")
    weighted = F.sum(F.col("control_hits") * 100 / F.col("unexposed") * F.col("exposed"))
    return (
        usable.groupBy("site", "product")
        .agg(
            F.sum("exposed").alias("exposed"),
            F.sum("unexposed").alias("unexposed"),
            (F.sum("hits") * 100 / F.sum("exposed")).alias("exposed_cvr"),
            (weighted / F.sum("exposed")).alias("control_cvr"),
        )
        .withColumn("lift", F.try_divide("exposed_cvr", "control_cvr"))
    )
