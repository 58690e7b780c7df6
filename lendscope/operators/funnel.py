"""Funnel and attribution operators over the activity tables.

Each function maps input DataFrames to a DataFrame and applies the run's
site and date scope itself, so every operator can be used on its own.
Distinct key sets are built before any join (views per user-site-day,
clicks per customer-site-day-product), which also removes the skew of a
hot tracking account: its millions of events collapse to one row per day
in the map-side partial aggregation before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import APPLICATION_PAGES, HUB_PATHS, HUB_PRODUCTS, LINE_STAGE_PATHS, RunConfig
from ..functions.columns import cast_key, in_window, json_scalar_is, map_codes, month_id, month_start
from .relational import join_band, join_flag, top1, union_all


def eligible_sellers(seller_months: DataFrame, cfg: RunConfig, match_site: bool = True) -> DataFrame:
    """Customer-site-months that are sellers in the target business line, with their segment.

    Exact, case-sensitive codes.  ``match_site=False`` keeps every site, for
    the portfolio families that test eligibility on any site.
    """
    cond = (F.col("cust_type") == cfg.seller_type) & (F.col("business_line") == cfg.target_line)
    if match_site:
        cond &= F.col("site").isin(*cfg.sites)
    # Rows equal in customer, site and month are copies, so a plain distinct
    # keeps one row per key and plans as a hash aggregate.
    return seller_months.where(cond).select("cust_id", "site", "month_id", "segment").distinct()


def eligible_customer_months(seller_months: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct (cust_id, month_id) eligible on any site."""
    return (
        seller_months.where((F.col("cust_type") == cfg.seller_type) & (F.col("business_line") == cfg.target_line))
        .select("cust_id", "month_id")
        .distinct()
    )


def latest_offers(proposals: DataFrame, cfg: RunConfig) -> DataFrame:
    """Newest non-duplicate funnel-product offer per customer, site, month and product."""
    scoped = proposals.where(
        F.col("site").isin(*cfg.sites)
        & F.col("product").isin(*cfg.products)
        & in_window("created", cfg.start, cfg.as_of)
        & (F.col("is_duplicate") == 0)
    ).select(
        "prop_id",
        "cust_id",
        "site",
        "product",
        month_start("created").alias("month"),
        "created",
        "user_status",
        "amt_lc",
        "amt_usd",
    )
    return top1(
        scoped,
        ["cust_id", "site", "month", "product"],
        [F.col("created").desc(), F.col("prop_id").desc()],
    )


def eligible_offers(proposals: DataFrame, seller_months: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest offers whose customer is eligible in the offer's site and month, with the segment."""
    offers = latest_offers(proposals, cfg).withColumn("month_id", month_id("month"))
    return offers.join(eligible_sellers(seller_months, cfg), ["cust_id", "site", "month_id"], "inner").drop(
        "month_id"
    )


def card_views(page_events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct (user_id, site, day) of identified users who saw the lending card."""
    return (
        page_events.where(
            F.col("usr.user_id").isNotNull()
            & F.col("site").isin(*cfg.sites)
            & in_window("day", cfg.start, cfg.as_of)
            & (F.col("path") == cfg.view_path)
        )
        .where(json_scalar_is("payload", "$.component_id", cfg.view_component))
        .select(F.col("usr.user_id").alias("user_id"), "site", "day")
        .distinct()
    )


def product_clicks(card_clicks: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct (cust_id, site, day, product) of clicks on a funnel product's card."""
    return (
        card_clicks.where(
            F.col("site").isin(*cfg.sites)
            & in_window("day", cfg.start, cfg.as_of)
            & F.col("card_key").isin(*cfg.card_products.keys())
        )
        .select("cust_id", "site", "day", map_codes("card_key", cfg.card_products).alias("product"))
        .distinct()
    )


def _path_table(cfg: RunConfig) -> dict[str, list[str]]:
    """Funnel page path -> products it belongs to (hub pages belong to two)."""
    table = {f"/lending/{p}/{page}": [p] for p in cfg.stage_products for page in APPLICATION_PAGES}
    hub = [p for p in HUB_PRODUCTS if p in cfg.stage_products]
    table.update({path: hub for path in HUB_PATHS})
    return table


def _path_products(cfg: RunConfig):
    """The path table as a literal map column."""
    pairs = []
    for path, products in _path_table(cfg).items():
        pairs += [F.lit(path), F.array(*[F.lit(p) for p in products])]
    return F.create_map(*pairs)


def _nav_candidates(nav_steps: DataFrame, cfg: RunConfig) -> DataFrame:
    """Navigation rows in scope, one per product the path belongs to (hub rows belong to two)."""
    return (
        nav_steps.where(
            F.col("site").isin(*cfg.sites)
            & in_window("day", cfg.start, cfg.as_of)
            & F.col("path").isin(*_path_table(cfg).keys())
        )
        .withColumn("product", F.explode(F.try_element_at(_path_products(cfg), F.col("path"))))
        .select("cust_id", "site", month_start("day").alias("month"), "product", "stage", "path")
    )


def _stage_order():
    """Highest stage first (NULL lowest), then the smallest path."""
    return [F.col("stage").desc_nulls_last(), F.col("path").asc()]


def furthest_stage(nav_steps: DataFrame, cfg: RunConfig, monthly: bool = True) -> DataFrame:
    """Deepest stage and its page per customer, site, (month) and product; ties to the smallest path."""
    keys = ["cust_id", "site", "month", "product"] if monthly else ["cust_id", "site", "product"]
    cand = _nav_candidates(nav_steps, cfg)
    best = top1(cand, keys, _stage_order())
    return best.select(*keys, "stage", "path")


def _line_events(page_events: DataFrame, cfg: RunConfig) -> DataFrame:
    stage_pairs = []
    for path, stage in LINE_STAGE_PATHS.items():
        stage_pairs += [F.lit(path), F.lit(stage)]
    return (
        page_events.where(
            F.col("usr.user_id").isNotNull()
            & F.col("site").isin(*cfg.sites)
            & in_window("day", cfg.start, cfg.as_of)
            & F.col("path").isin(*LINE_STAGE_PATHS.keys())
        )
        .where(json_scalar_is("payload", "$.credit_line.product", cfg.line_payload_product))
        .select(
            F.col("usr.user_id").alias("user_id"),
            "site",
            month_start("day").alias("month"),
            F.try_element_at(F.create_map(*stage_pairs), F.col("path")).alias("stage"),
        )
    )


def line_stage_from_events(page_events: DataFrame, cfg: RunConfig, monthly: bool = True) -> DataFrame:
    """Deepest credit-line stage per user, site (and month) from tracked page events."""
    keys = ["user_id", "site", "month"] if monthly else ["user_id", "site"]
    return (
        _line_events(page_events, cfg)
        .groupBy(*keys)
        .agg(F.max("stage").alias("stage"))
        .select(*keys, F.lit("line").alias("product"), "stage", F.lit(None).cast("string").alias("path"))
    )


def clicked_stages(
    nav_steps: DataFrame, page_events: DataFrame, card_clicks: DataFrame, cfg: RunConfig, monthly: bool = True
) -> DataFrame:
    """Furthest stages of all four products, kept for customers who clicked that product's card.

    Monthly: the click must fall in the stage's month.  Whole period: any click
    in the window.  Customer ids match as exact decimal text.
    """
    keys = ["cust_id", "site", "month", "product"] if monthly else ["cust_id", "site", "product"]
    nav = furthest_stage(nav_steps, cfg, monthly)
    line = line_stage_from_events(page_events, cfg, monthly).withColumnRenamed("user_id", "cust_id")
    stages = union_all(nav.select(*keys, "stage", "path"), line.select(*keys, "stage", "path"))
    clicks = product_clicks(card_clicks, cfg).select(
        cast_key("cust_id").alias("cust_id"), "site", month_start("day").alias("month"), "product"
    )
    clickers = clicks.select(*keys).distinct()
    return stages.join(clickers, keys, "left_semi")


def same_day_audience(page_events: DataFrame, card_clicks: DataFrame, cfg: RunConfig) -> DataFrame:
    """(user_id, site, day, product) where a card view and a product click fall on the same day."""
    views = card_views(page_events, cfg)
    clicks = product_clicks(card_clicks, cfg).select(cast_key("cust_id").alias("user_id"), "site", "day", "product")
    # Both sides are already distinct on their keys, so the join output is distinct too.
    return views.join(clicks, ["user_id", "site", "day"], "inner").select("user_id", "site", "day", "product")


def attributed_credits(
    credits: DataFrame, page_events: DataFrame, card_clicks: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Credits granted 0..N days after a same-day view and click by the same customer, site and product.

    A left-semi join with the day band as residual: a credit is kept once
    however many touches match, and no (credit, touch) pairs are materialised.
    """
    scoped = credits.where(
        F.col("site").isin(*cfg.sites)
        & F.col("product").isin(*cfg.products)
        & in_window("created", cfg.start, cfg.as_of)
    ).select(
        "credit_id",
        "prop_id",
        "cust_id",
        "site",
        "product",
        "created",
        "amt_lc",
        "amt_usd",
        "first_credit_flag",
    )
    audience = same_day_audience(page_events, card_clicks, cfg)
    keyed = scoped.withColumn("_uid", cast_key("cust_id"))
    keys = [("_uid", "user_id"), ("site", "site"), ("product", "product")]
    return join_band(keyed, audience, keys, "created", "day", cfg.attribution_days).drop("_uid")


def with_touch_flags(offers: DataFrame, page_events: DataFrame, card_clicks: DataFrame, cfg: RunConfig) -> DataFrame:
    """Add ``viewed`` (card seen on the offer's site) and ``clicked`` (the product's card clicked) for the window."""
    viewers = card_views(page_events, cfg).withColumnRenamed("user_id", "_uid")
    keyed = offers.withColumn("_uid", cast_key("cust_id"))
    flagged = join_flag(keyed, viewers, ["_uid", "site"], "viewed")
    return join_flag(flagged, product_clicks(card_clicks, cfg), ["cust_id", "site", "product"], "clicked").drop("_uid")


def offer_touch_flags(
    proposals: DataFrame, page_events: DataFrame, card_clicks: DataFrame, seller_months: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Per eligible latest offer: did the customer view the card, and click the product's card, in the window."""
    offers = eligible_offers(proposals, seller_months, cfg)
    return with_touch_flags(offers, page_events, card_clicks, cfg).select(
        "prop_id", "cust_id", "site", "month", "product", "viewed", "clicked"
    )


def eligible_clicks(card_clicks: DataFrame, seller_months: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct (cust_id, site, month, product) of clicks by customers eligible in that site and month."""
    clicks = product_clicks(card_clicks, cfg).select(
        "cust_id", "site", month_start("day").alias("month"), "product"
    ).distinct()
    elig = eligible_sellers(seller_months, cfg).select("cust_id", "site", "month_id")
    return clicks.withColumn("month_id", month_id("month")).join(elig, ["cust_id", "site", "month_id"], "left_semi").drop(
        "month_id"
    )


def attribution_lag(credits: DataFrame, page_events: DataFrame, card_clicks: DataFrame, cfg: RunConfig) -> DataFrame:
    """Attributed credits per site, product and days since the latest qualifying touch (0..N).

    Shows how much of the attribution window is used, to tune its length.
    Each credit pairs with at most N + 1 touch days, so the band join's
    fan-out is bounded by the window, not by the data.
    """
    scoped = credits.where(
        F.col("site").isin(*cfg.sites)
        & F.col("product").isin(*cfg.products)
        & in_window("created", cfg.start, cfg.as_of)
    ).select("credit_id", cast_key("cust_id").alias("_uid"), "site", "product", "created")
    audience = same_day_audience(page_events, card_clicks, cfg).select(
        F.col("user_id").alias("_uid"), "site", "product", F.col("day").alias("_touch")
    )
    pairs = scoped.join(audience, ["_uid", "site", "product"], "inner").where(
        F.col("created").between(F.col("_touch"), F.date_add(F.col("_touch"), cfg.attribution_days))
    )
    latest = pairs.groupBy("credit_id", "site", "product", "created").agg(F.max("_touch").alias("_touch"))
    return latest.groupBy(
        "site", "product", F.datediff("created", "_touch").cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("credits"))
