"""How sellers and their months behave over time: clicks by exposure, repeated borrowing, and what moves conversion."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions.columns import borrower_kind, cast_key, date_lit, month_id, month_start
from ..operators import funnel as fn
from ..operators.portfolio import valid_loans
from ..sources.tables import Tables


def click_rate_by_exposure(t: Tables, cfg: RunConfig) -> DataFrame:
    """Clicks on the lending card by how many days the seller had seen it, per site.

    An exposure is a day on which a user saw the card.  Days before the report window count for the
    numbering and for ``fresh`` (no earlier exposure was clicked), but only eligible sellers'
    exposures inside the window are reported.  A user has at most one row per day, so the windows stay small.
    """
    history = replace(cfg, start=dt.date(1900, 1, 1))
    clicks = fn.product_clicks(t.card_clicks, history).select(cast_key("cust_id").alias("user_id"), "site", "day", F.lit(1).alias("clicked"))
    sellers = fn.eligible_sellers(t.seller_months, cfg).select(cast_key("cust_id").alias("user_id"), "site", "month_id").distinct()
    by_day = Window.partitionBy("user_id", "site").orderBy("day")
    earlier = F.coalesce(F.max("clicked").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    exposures = (
        fn.card_views(t.page_events, history)
        .join(clicks.distinct(), ["user_id", "site", "day"], "left")
        .na.fill(0, ["clicked"])
        .select("user_id", "site", "day", "clicked", F.row_number().over(by_day).alias("exposure_no"), (1 - earlier).alias("fresh"))
        .where(F.col("day") >= date_lit(cfg.start))
        .withColumn("month_id", month_id("day"))
        .join(sellers, ["user_id", "site", "month_id"], "left_semi")
    )
    counted = exposures.groupBy("site", "exposure_no").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("clicked").alias("clicked"),
        F.sum("fresh").alias("fresh"),
        F.sum(F.col("fresh") * F.col("clicked")).alias("first_clicks"),
    )
    return counted.withColumn("click_rate", F.col("clicked") * 100 / F.col("exposures")).withColumn(
        "first_click_rate", F.try_divide(F.col("first_clicks") * 100, "fresh")
    )


def repeat_borrowing(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per site and month of the first loan: first-time borrowers, those active and repeating by age in months, and their USD.

    Loans are summed per customer, site and month first.  Each customer then adds one change to the month
    of a second loan, and running sums over the cohort's ages give everyone who has repeated by then.
    """
    loans = valid_loans(t, replace(cfg, start=dt.date(1900, 1, 1)))
    is_new = F.coalesce(borrower_kind("first_credit_flag") == "new", F.lit(False))
    days = loans.groupBy("cust_id", "site", "created").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("usd").alias("usd"), F.max(is_new).alias("new")
    )
    months = days.groupBy("cust_id", "site", month_start("created").alias("month")).agg(
        F.sum("loans").alias("loans"), F.sum("usd").alias("usd"), F.min_by("new", "created").alias("new")
    )
    by_month = Window.partitionBy("cust_id", "site").orderBy("month")
    so_far = F.sum("loans").over(by_month)
    life = months.select(
        "site",
        F.first("month").over(by_month).alias("cohort"),
        F.first("new").over(by_month).alias("first_time"),
        "month",
        "usd",
        ((so_far >= 2) & (so_far - F.col("loans") < 2)).cast("long").alias("repeats"),
    ).where("first_time")
    counted = life.groupBy("site", "cohort", F.months_between("month", "cohort").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("repeats").alias("repeats"), F.sum("usd").cast("double").alias("credit_usd")
    )
    last_age = F.months_between(month_start(date_lit(cfg.as_of)), "cohort").cast("int")
    ages = counted.where("age = 0").select("site", "cohort", F.col("active").alias("borrowers"), F.explode(F.sequence(F.lit(0), last_age)).alias("age"))
    by_age = Window.partitionBy("site", "cohort").orderBy("age")
    return (
        ages.join(counted, ["site", "cohort", "age"], "left")
        .na.fill(0, ["active", "repeats", "credit_usd"])
        .select("site", "cohort", "age", "borrowers", "active", F.sum("repeats").over(by_age).alias("repeated"), "credit_usd")
    )


def conversion_change_drivers(cohort: DataFrame) -> DataFrame:
    """Splits each month's change in conversion into what other sellers and products did and what changed within the same ones.

    A cell is a site, product and segment.  ``mix_effect`` is its change of share, weighted by how its conversion
    differed from the average before; ``rate_effect`` is its own change of conversion.  Together they add up to the whole change.
    """
    cell = ["site", "product", "segment"]
    counts = cohort.groupBy("month", *cell).agg(F.sum("offered").alias("offered"), F.sum("originated").alias("originated"))
    # each month's counts also serve the month after, if the mart has that one
    now = counts.select("month", *cell, "offered", "originated", F.lit(0).alias("prev_offered"), F.lit(0).alias("prev_originated"))
    before = counts.select(
        F.add_months("month", 1).alias("month"), *cell, F.lit(0).alias("offered"), F.lit(0).alias("originated"),
        F.col("offered").alias("prev_offered"), F.col("originated").alias("prev_originated"),
    )
    measures = ["offered", "originated", "prev_offered", "prev_originated"]
    cells = now.unionByName(before).groupBy("month", *cell).agg(*[F.sum(c).cast("long").alias(c) for c in measures])
    totals = cells.groupBy("month").agg(*[F.sum(c).alias(f"all_{c}") for c in measures]).where("all_offered > 0 AND all_prev_offered > 0")

    def cvr(originated: str, offered: str):
        return F.try_divide(F.col(originated) * 100, F.col(offered))

    share, prev_share = F.col("offered") / F.col("all_offered"), F.col("prev_offered") / F.col("all_prev_offered")
    overall = cvr("all_prev_originated", "all_prev_offered")
    prev_cvr = F.coalesce(cvr("prev_originated", "prev_offered"), overall)
    return cells.join(totals, "month").select(
        "month", *cell, *measures,
        ((share - prev_share) * (prev_cvr - overall)).alias("mix_effect"),
        F.coalesce(share * (cvr("originated", "offered") - prev_cvr), F.lit(0.0)).alias("rate_effect"),
    )
