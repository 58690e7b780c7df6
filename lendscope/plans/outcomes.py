"""What became of each offer, and what follows from it: conversion by age, forecasts and follow-up lists.

``offer_outcomes`` has one row for each offer, however many credits came from it, so amounts
add up without double counting.  The other functions take its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions.columns import cast_key, date_lit, percent
from ..operators import funnel as fn
from ..operators.relational import top1
from ..sources.schemas import OFFER_OUTCOMES
from ..sources.tables import Tables

GROUP = ["site", "month", "product"]


def offer_outcomes(t: Tables, cfg: RunConfig) -> DataFrame:
    """Each eligible latest offer with its seller, card activity, furthest stage and summed credits."""
    offers = fn.with_touch_flags(fn.eligible_offers(t.proposals, t.seller_months, cfg), t.page_events, t.card_clicks, cfg)
    stages = fn.clicked_stages(t.nav_steps, t.page_events, t.card_clicks, cfg, monthly=False)
    credits = fn.attributed_credits(t.credits, t.page_events, t.card_clicks, cfg)
    per_offer = credits.groupBy("prop_id", "site").agg(
        F.count(F.lit(1)).alias("credit_count"),
        F.sum("amt_lc").alias("credit_lc"),
        F.sum("amt_usd").alias("credit_usd"),
        F.min("created").alias("first_credit"),
    )
    found = (
        offers.withColumn("_uid", cast_key("cust_id"))
        .join(stages.withColumnRenamed("cust_id", "_uid"), ["_uid", "site", "product"], "left")
        .join(t.kyc.select("cust_id", "entity_type"), "cust_id", "left")
        .join(per_offer, ["prop_id", "site"], "left")
        .withColumn("credit_count", F.coalesce("credit_count", F.lit(0)))
    )
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OFFER_OUTCOMES.fields])


def _ages(outcomes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Offers per group, ``reach`` (days they could be watched) and ``age`` at the first credit (NULL without one)."""
    age = F.greatest(F.datediff("first_credit", "created"), F.lit(0))  # greatest skips NULL
    return (
        outcomes.withColumn("reach", F.datediff(date_lit(cfg.as_of), "created"))
        .withColumn("age", F.when(F.col("first_credit").isNotNull(), age))
        .groupBy(*GROUP, "reach", "age")
        .agg(F.count(F.lit(1)).alias("offers"))
    )


def conversion_by_offer_age(outcomes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per offer month and age in days: offers that have reached the age, and how many of them had converted by then.

    An offer enters at age 0, converts at the age of its first credit and leaves after its last
    observable day.  These changes are counted per age and added up, so no offer is repeated for each of its days.
    """
    ages = _ages(outcomes, cfg)
    converts, n = F.col("age").isNotNull().cast("long") * F.col("offers"), F.col("offers")
    zero = F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.lit(0).alias("age"), n.alias("observed"), zero.alias("converted")),
        F.struct(F.coalesce("age", F.lit(0)).alias("age"), zero.alias("observed"), converts.alias("converted")),
        F.struct((F.col("reach") + 1).alias("age"), (-n).alias("observed"), (-converts).alias("converted")),
    )
    steps = ages.select(*GROUP, F.explode(changes).alias("c")).groupBy(*GROUP, "c.age").agg(
        F.sum("c.observed").alias("observed"), F.sum("c.converted").alias("converted")
    )
    days = ages.groupBy(*GROUP).agg(F.max("reach").alias("reach")).select(*GROUP, F.explode(F.sequence(F.lit(0), "reach")).alias("age"))
    so_far = Window.partitionBy(*GROUP).orderBy("age")
    counted = days.join(steps, [*GROUP, "age"], "left").select(
        *GROUP, "age", *[F.sum(F.coalesce(c, zero)).over(so_far).alias(c) for c in ("observed", "converted")]
    )
    return counted.withColumn("cvr", percent("converted", "observed", 2))


def conversion_forecast(outcomes: DataFrame, cfg: RunConfig, horizon: int = 30) -> DataFrame:
    """Expected conversion of each offer month by day ``horizon``, judged by how all offers convert at each age.

    The chance to convert at an age is taken over the offers of the site and product that reached
    the age unconverted.  An open offer is expected to convert with the chances of the days still ahead of it.
    """
    ages = _ages(outcomes, cfg)
    last = F.coalesce("age", "reach")
    chances = [
        F.try_divide(F.sum(F.when(F.col("age") == a, F.col("offers")).otherwise(0)), F.sum(F.when(last >= a, F.col("offers")).otherwise(0)))
        for a in range(horizon + 1)
    ]
    curves = ages.groupBy("site", "product").agg(F.array(*[F.coalesce(c, F.lit(0.0)) for c in chances]).alias("chances"))
    ahead = F.slice("chances", F.col("reach") + 2, F.lit(horizon) - F.col("reach"))
    stays_open = F.aggregate(ahead, F.lit(1.0), lambda left, chance: left * (1 - chance))
    open_ = F.col("age").isNull() & (F.col("reach") < horizon)
    converted = F.sum(F.when(F.col("age") <= horizon, F.col("offers")).otherwise(0))
    return (
        ages.join(curves, ["site", "product"])
        .groupBy(*GROUP)
        .agg(
            F.sum("offers").alias("offered"),
            converted.alias("converted"),
            (converted + F.sum(F.when(open_, F.col("offers") * (1 - stays_open)).otherwise(0.0))).alias("expected"),
        )
        .withColumn("expected_cvr", F.col("expected") * 100 / F.col("offered"))
    )


def unfinished_applications(outcomes: DataFrame, t: Tables, cfg: RunConfig) -> DataFrame:
    """Per customer and site, the furthest application for an offer that is still open and was not used.

    An offer is used by a credit of its own, or by a later one of the same customer, site and product.
    """
    last_day = F.when(F.col("status") == "CLOSED", F.to_date("finished")).otherwise(F.col("expires"))
    ends = t.proposals.select("prop_id", last_day.alias("last_day"))
    started = outcomes.where(F.col("stage").between(2, 4)).join(ends, "prop_id").where(F.col("last_day") >= date_lit(cfg.as_of))
    credits = t.credits.where(F.col("created") <= date_lit(cfg.as_of))
    latest = credits.groupBy("cust_id", "site", "product").agg(F.max("created").alias("_latest"))
    unused = started.join(credits, ["prop_id", "site"], "left_anti").join(latest, ["cust_id", "site", "product"], "left")
    unused = unused.where(F.col("_latest").isNull() | (F.col("_latest") < F.col("created")))
    best = top1(unused, ["cust_id", "site"], [F.desc("stage"), F.desc("created"), F.desc("prop_id")])
    return best.select("cust_id", "site", "prop_id", "product", "created", "last_day", "segment", "stage", "path", "amt_usd")
