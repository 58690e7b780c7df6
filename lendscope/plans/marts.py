"""The four published marts and the entry-point slice built on them.

Each mart is one lazy plan over the input tables; Catalyst prunes columns
and pushes the scope filters into the Parquet scans.  Joins are on unique
keys (offer id, customer-site-month-product), so none of them fans out
except the deliberate offer-credit pairing described below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import NEVER_ENTERED, SEGMENT_LABELS, STAGE_LABELS, RunConfig
from ..functions.columns import cast_key, map_codes, percent, round_units
from ..operators import funnel as fn
from ..operators import portfolio as pf
from ..sources.schemas import MARTS
from ..sources.tables import Tables


def segment_label(c: str = "segment"):
    return map_codes(c, SEGMENT_LABELS)


def stage_label(c: str = "stage"):
    return F.coalesce(map_codes(F.col(c).cast("string"), {str(k): v for k, v in STAGE_LABELS.items()}), F.lit(NEVER_ENTERED))


def _conform(df: DataFrame, mart: str) -> DataFrame:
    """Cast to the mart's declared schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MARTS[mart].fields])


def _offer_credit_pairs(offers: DataFrame, credits: DataFrame, extra_credit_cols: list[str]) -> DataFrame:
    """Left-join each offer to its attributed credits on proposal and site.

    Credits equal in customer, product and amounts (plus ``extra_credit_cols``)
    count once per proposal; unequal ones fan the offer out, repeating its
    amount once per credit.
    """
    cols = ["cust_id", "product", "amt_lc", "amt_usd", *extra_credit_cols]
    c = credits.select(
        "prop_id", "site", *[F.col(x).alias(f"c_{x}") for x in cols]
    ).distinct()
    return offers.join(c, ["prop_id", "site"], "left")


def _mark_representative(pairs: DataFrame, per: list[str]) -> DataFrame:
    """Flag one offer-credit pair per offer (and per ``per`` value) as the offer's representative.

    Within one mart row an offer stands for exactly one customer, so counting
    representatives counts distinct offer customers without a distinct
    aggregate; only ``originated`` stays a distinct count, which Spark plans
    without multiplying rows.
    """
    w = Window.partitionBy("prop_id", "site", *per).orderBy(F.col("c_cust_id").asc_nulls_last())
    return pairs.withColumn("_rep", (F.row_number().over(w) == 1).cast("int"))


def _measures():
    return [
        F.sum("_rep").cast("long").alias("offered"),
        round_units(F.sum("amt_lc")).alias("offer_lc"),
        round_units(F.sum("amt_usd")).alias("offer_usd"),
        F.count_distinct("c_cust_id").alias("originated"),
        round_units(F.sum("c_amt_lc")).alias("credit_lc"),
        round_units(F.sum("c_amt_usd")).alias("credit_usd"),
    ]


def _labelled(pairs: DataFrame, cfg: RunConfig) -> DataFrame:
    return (
        pairs.withColumn("segment", segment_label("segment"))
        .withColumn("business_unit", F.lit(cfg.business_unit))
        .withColumn("stage_label", stage_label("stage"))
    )


def funnel_monthly(t: Tables, cfg: RunConfig) -> DataFrame:
    """Monthly offer funnel: eligible latest offers, their furthest stage that month and attributed credits."""
    offers = fn.eligible_offers(t.proposals, t.seller_months, cfg)
    credits = fn.attributed_credits(t.credits, t.page_events, t.card_clicks, cfg)
    stages = fn.clicked_stages(t.nav_steps, t.page_events, t.card_clicks, cfg, monthly=True).withColumnRenamed(
        "cust_id", "_uid"
    )
    pairs = _mark_representative(_offer_credit_pairs(offers, credits, []), [])
    pairs = pairs.withColumn("_uid", cast_key("cust_id")).join(stages, ["_uid", "site", "month", "product"], "left")
    keys = ["site", "month", "product", "segment", "business_unit", "stage_label", "stage", "path", "user_status"]
    out = _labelled(pairs, cfg).groupBy(*keys).agg(*_measures())
    return _conform(out, "funnel_monthly")


def funnel_cohort(t: Tables, cfg: RunConfig) -> DataFrame:
    """Offer-cohort funnel: stages, views and clicks from the whole window, first-credit flag and entity type."""
    offers = fn.eligible_offers(t.proposals, t.seller_months, cfg)
    credits = fn.attributed_credits(t.credits, t.page_events, t.card_clicks, cfg)
    stages = fn.clicked_stages(t.nav_steps, t.page_events, t.card_clicks, cfg, monthly=False).withColumnRenamed(
        "cust_id", "_uid"
    )
    viewers = (
        fn.card_views(t.page_events, cfg).select(F.col("user_id").alias("_uid"), "site").distinct()
        .withColumn("_viewed", F.lit(True))
    )
    clickers = (
        fn.product_clicks(t.card_clicks, cfg).select("cust_id", "site", "product").distinct()
        .withColumn("_clicked", F.lit(True))
    )
    pairs = _mark_representative(
        _offer_credit_pairs(offers, credits, ["first_credit_flag"]).withColumnRenamed(
            "c_first_credit_flag", "first_credit_flag"
        ),
        ["first_credit_flag"],
    )
    pairs = (
        pairs.withColumn("_uid", cast_key("cust_id"))
        .join(stages, ["_uid", "site", "product"], "left")
        .join(viewers, ["_uid", "site"], "left")
        .join(clickers, ["cust_id", "site", "product"], "left")
        .join(t.kyc.select("cust_id", "entity_type"), ["cust_id"], "left")
    )
    keys = [
        "site", "month", "product", "segment", "business_unit", "stage_label", "stage", "path",
        "first_credit_flag", "entity_type",
    ]
    out = _labelled(pairs, cfg).groupBy(*keys).agg(
        F.sum(F.when(F.col("_viewed"), F.col("_rep")).otherwise(0)).cast("long").alias("views"),
        F.sum(F.when(F.col("_clicked"), F.col("_rep")).otherwise(0)).cast("long").alias("clicks"),
        *_measures(),
    )
    return _conform(out, "funnel_cohort")


def reach_monthly(t: Tables, cfg: RunConfig) -> DataFrame:
    """Distinct eligible clickers per product, with viewers who also clicked (in total and per product)."""
    clicks = fn.eligible_clicks(t.card_clicks, t.seller_months, cfg).withColumn("_uid", cast_key("cust_id"))
    viewers = (
        fn.card_views(t.page_events, cfg)
        .select(F.col("user_id").alias("_uid"), "site", F.trunc("day", "month").alias("month"))
        .distinct()
        .withColumn("_viewed", F.lit(1))
    )
    flagged = clicks.join(viewers, ["_uid", "site", "month"], "left")
    # Rows are distinct per customer, site, month and product, so plain counts are distinct counts.
    per_product = flagged.groupBy("site", "month", "product").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("_viewed").alias("views")
    )
    # Viewers who clicked any product: one row per customer-site-month before counting.
    # The result has one row per site and month, a size bounded by the window, not the data.
    views_all = (
        flagged.where(F.col("_viewed").isNotNull())
        .select("cust_id", "site", "month")
        .distinct()
        .groupBy("site", "month")
        .agg(F.count(F.lit(1)).alias("views_all"))
    )
    out = per_product.join(views_all, ["site", "month"], "left").withColumn(
        "views_all", F.coalesce("views_all", F.lit(0))
    )
    return _conform(out, "reach_monthly")


def portfolio_monthly(t: Tables, cfg: RunConfig) -> DataFrame:
    """All offers beside all originations per site and month, zero-filled on either side."""
    offers = pf.offer_totals(t, cfg)
    origs = pf.origination_totals(t, cfg)
    out = offers.join(origs, ["site", "month"], "full").select(
        "site",
        "month",
        F.coalesce("offered", F.lit(0)).alias("offered"),
        F.coalesce("offer_usd", F.lit(0.0)).alias("offer_usd"),
        F.coalesce("originated", F.lit(0)).alias("originated"),
        F.coalesce("credit_usd", F.lit(0.0)).alias("credit_usd"),
    )
    return _conform(out, "portfolio_monthly")


def offer_conversion_summary(funnel: DataFrame) -> DataFrame:
    """Offered, originated and CVR per site, month and product of the monthly funnel."""
    return (
        funnel.groupBy("site", "month", "product")
        .agg(F.sum("offered").cast("long").alias("offered"), F.sum("originated").cast("long").alias("originated"))
        .withColumn("cvr", percent("originated", "offered", 2, default=0))
    )
