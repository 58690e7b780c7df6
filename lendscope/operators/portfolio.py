"""Portfolio operators: every offer and every loan or card purchase to eligible sellers, in USD.

These feed the penetration denominator.  Exchange rates are joined without
a broadcast hint: the planner broadcasts the rate table only while its
measured size stays under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join beyond it.  Customer tables are never
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions.columns import in_window, month_id, month_start, normalize_code, percent, round_units, safe_divide, to_day
from ..sources.tables import Tables
from .funnel import eligible_customer_months, eligible_sellers
from .relational import active_months, top1, union_all


def month_end_rates(fx_rates: DataFrame, cfg: RunConfig) -> DataFrame:
    """Last available rate per (normalised) site and month, from ``cfg.rate_start`` on; zero rates kept."""
    scoped = fx_rates.where(F.col("day") >= F.lit(cfg.rate_start)).withColumn("site", normalize_code("site"))
    scoped = scoped.where(F.col("site").isin(*cfg.sites)).withColumn("month", month_start("day"))
    return top1(scoped, ["site", "month"], [F.col("day").desc(), F.col("rate").desc()]).select(
        "site", "month", "day", "rate"
    )


def _daily_rates(fx_rates: DataFrame, site_expr) -> DataFrame:
    """One rate per (site key, day); the key is ``site_expr`` applied to the rate table's site."""
    keyed = fx_rates.select(site_expr.alias("_fx_site"), F.col("day").alias("_fx_day"), F.col("rate").alias("_rate"))
    return keyed.groupBy("_fx_site", "_fx_day").agg(F.max("_rate").alias("_rate"))


def convert_at_day(df: DataFrame, fx_rates: DataFrame, amount, site_col, day_col, upper: bool = False) -> DataFrame:
    """Add ``_usd`` = amount / the rate of the same site and day; NULL for a missing or zero rate.

    ``upper`` compares upper-cased sites on both sides; otherwise sites match exactly.
    """
    fx_site = F.upper(F.col("site")) if upper else F.col("site")
    rates = _daily_rates(fx_rates, fx_site)
    key = F.upper(site_col) if upper else site_col
    joined = df.join(rates, (key == F.col("_fx_site")) & (day_col == F.col("_fx_day")), "left")
    return joined.withColumn("_usd", safe_divide(amount, F.when(F.col("_rate") != 0, F.col("_rate")))).drop(
        "_fx_site", "_fx_day", "_rate"
    )


def purchases_in_usd(card_purchases: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every card purchase in USD at the exact day's rate (upper-cased site match, no fallback day)."""
    p = card_purchases.withColumn("day", to_day("op_ts"))
    out = convert_at_day(p, fx_rates, F.col("amt_lc"), F.col("site"), F.col("day"), upper=True)
    return out.select("purchase_id", "site", "day", F.col("_usd").cast("double").alias("usd"))


def lookback_start(day_col):
    """One month before the day preceding the first day of the month (28 Jan for any March day)."""
    return F.add_months(F.date_sub(F.trunc(day_col, "month"), 1), -1)


def _debt_pairs(offers: DataFrame, debt_snapshots: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each offer with every debt snapshot of its customer inside the bounded look-back.

    The equi-key is the customer; the look-back band is a residual
    condition, so the join is a hash or sort-merge join, never a nested loop.
    Only the latest snapshot before an offer can win, so snapshots are first
    cut to the latest one per customer and day: an offer then meets at most
    one candidate per look-back day (about 92), however many snapshots a
    customer has.  Repeated snapshot rows are identical and collapse there.
    """
    daily = debt_snapshots.select("cust_id", "snapshot_ts", "balance").withColumn(
        "_snap_day", F.to_date("snapshot_ts")
    )
    daily = top1(daily, ["cust_id", "_snap_day"], [F.col("snapshot_ts").desc(), F.col("balance").desc_nulls_last()])
    debts = daily.select(F.col("cust_id").alias("_d_cust"), "snapshot_ts", "balance")
    snap_day = F.to_date(F.col("snapshot_ts"))
    cond = (
        (F.col("cust_id") == F.col("_d_cust"))
        & (snap_day >= lookback_start(F.col("created")))
        & (snap_day <= F.col("created"))
    )
    return offers.join(debts, cond, how).drop("_d_cust")


def debt_asof_balance(proposals: DataFrame, debt_snapshots: DataFrame, cfg: RunConfig) -> DataFrame:
    """Latest debt snapshot of the customer within the look-back before each in-window offer."""
    offers = proposals.where(in_window("created", cfg.start, cfg.as_of)).select("prop_id", "cust_id", "created")
    pairs = _debt_pairs(offers, debt_snapshots)
    return top1(pairs, ["prop_id"], [F.col("snapshot_ts").desc(), F.col("balance").desc_nulls_last()]).select(
        "prop_id", "cust_id", "snapshot_ts", "balance"
    )


def net_renewal_offers(t: Tables, cfg: RunConfig, without_debt: bool = False) -> DataFrame:
    """Term-loan offers of eligible sellers, renewals valued net of as-of debt, one per customer, product, month.

    Offers without a debt snapshot in the look-back are left out, or with ``without_debt`` count as free of debt.
    """
    elig = eligible_customer_months(t.seller_months, cfg)
    offers = (
        t.proposals.where(
            F.col("site").isin(*cfg.sites)
            & F.col("product").isNotNull()
            & ~F.col("product").isin("express", "consumer", "auto")
            & (F.col("is_duplicate") == 0)
            & in_window("created", cfg.start, cfg.as_of)
        )
        .select("prop_id", "cust_id", "site", "product", "created", "category", "amt_lc", "amt_usd")
        .withColumn("month_id", month_id("created"))
        .join(elig, ["cust_id", "month_id"], "left_semi")
    )
    pairs = _debt_pairs(offers, t.debt_snapshots, "left" if without_debt else "inner")
    is_renewal = F.coalesce(F.upper(F.col("category")).contains("RENEW"), F.lit(False))
    net = F.col("amt_lc") - F.coalesce(F.col("balance"), F.lit(0))
    pairs = convert_at_day(pairs, t.fx_rates, net, F.col("site"), F.col("created"))
    valued = pairs.select(
        "prop_id",
        "cust_id",
        "site",
        "created",
        "snapshot_ts",
        F.when(is_renewal, F.lit("fixed")).otherwise(F.col("product")).alias("product"),
        month_start("created").alias("month"),
        F.when(is_renewal, F.col("_usd")).otherwise(F.col("amt_usd")).cast("double").alias("amt_usd"),
    )
    best = top1(
        valued,
        ["cust_id", "product", "month"],
        [F.col("created").desc(), F.col("snapshot_ts").desc(), F.col("prop_id").desc()],
    )
    return best.select("cust_id", "product", "month", "site", "amt_usd")


def term_offer_coverage(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per site and month, how many offered customers the term-loan base misses for lack of a recent debt snapshot."""

    def totals(offers: DataFrame, prefix: str) -> DataFrame:
        usd = F.coalesce(F.sum("amt_usd"), F.lit(0.0))
        return offers.groupBy("site", "month").agg(F.count_distinct("cust_id").alias(f"{prefix}offered"), usd.alias(f"{prefix}usd"))

    base = totals(net_renewal_offers(t, cfg), "").withColumnRenamed("usd", "offer_usd")
    full = totals(net_renewal_offers(t, cfg, without_debt=True), "full_")
    both = base.join(full, ["site", "month"], "full").na.fill(0, ["offered", "offer_usd", "full_offered", "full_usd"])
    missing = percent(F.col("full_offered") - F.col("offered"), "full_offered", 1)
    return both.select("site", "month", "offered", "offer_usd", "full_offered", "full_usd", missing.alias("missing_pct"))


def versioned_express_offers(t: Tables, cfg: RunConfig) -> DataFrame:
    """Live express offers per customer and month from version validity ranges, at the start month's closing rate."""
    versions = (
        t.proposal_versions.where((F.col("product_type") == 4) & F.col("site").isin(*cfg.sites))
        .distinct()
        .join(t.proposals.select("prop_id", F.col("expires").alias("_expires")), ["prop_id"], "left")
    )
    closed = F.col("status").isin("CANCELLED", "EXPIRED", "CANCELLED-MODIF")
    versions = versions.select(
        "prop_id",
        "cust_id",
        "site",
        "amt_lc",
        to_day("valid_from").alias("start"),
        F.when(closed, F.col("_expires")).otherwise(to_day("valid_to")).alias("end"),
    ).withColumn("_rate_month", month_start("start"))
    rates = month_end_rates(t.fx_rates, cfg).select(
        F.col("site").alias("_r_site"), F.col("month").alias("_r_month"), F.col("rate").alias("_rate")
    )
    valued = versions.join(
        rates, (F.col("site") == F.col("_r_site")) & (F.col("_rate_month") == F.col("_r_month")), "left"
    ).withColumn("amt_usd", safe_divide("amt_lc", F.when(F.col("_rate") != 0, F.col("_rate"))).cast("double"))
    monthly = active_months(valued, "start", "end", cfg.start, cfg.as_of).withColumn("month_id", month_id("month"))
    monthly = monthly.join(eligible_customer_months(t.seller_months, cfg), ["cust_id", "month_id"], "left_semi")
    best = top1(
        monthly,
        ["cust_id", "month"],
        [
            F.col("start").desc(),
            F.col("end").desc(),
            F.col("prop_id").desc(),
            F.col("amt_lc").desc_nulls_last(),
        ],
    )
    return best.select("cust_id", "month", "site", "amt_usd")


def open_consumer_offers(t: Tables, cfg: RunConfig) -> DataFrame:
    """Consumer offers of eligible sellers live in each window month; one per customer, site and month."""
    offers = (
        t.proposals.where((F.col("product") == "consumer") & F.col("site").isin(*cfg.consumer_sites))
        .select("prop_id", "cust_id", "site", "created", "status", "expires", "finished", "amt_usd")
        .withColumn("month_id", month_id("created"))
        .join(eligible_customer_months(t.seller_months, cfg), ["cust_id", "month_id"], "left_semi")
        .drop("month_id")
        .withColumn(
            "last", F.when(F.col("status") == "CLOSED", to_day("finished")).otherwise(F.col("expires"))
        )
    )
    monthly = active_months(offers, "created", "last", cfg.start, cfg.as_of)
    best = top1(monthly, ["cust_id", "site", "month"], [F.col("created").desc(), F.col("prop_id").desc()])
    return best.select("cust_id", "site", "month", "prop_id", "amt_usd")


def offer_totals(t: Tables, cfg: RunConfig) -> DataFrame:
    """Distinct offered customers and rounded offered USD per site and month over the three families."""
    cols = ["site", "month", "cust_id", F.col("amt_usd").cast("decimal(28,8)").alias("amt_usd")]
    stacked = union_all(
        net_renewal_offers(t, cfg).select(*cols),
        versioned_express_offers(t, cfg).select(*cols),
        open_consumer_offers(t, cfg).select(*cols),
    )
    return stacked.groupBy("site", "month").agg(
        F.count_distinct("cust_id").alias("offered"),
        round_units(F.sum("amt_usd")).cast("double").alias("offer_usd"),
    )


def valid_loans(t: Tables, cfg: RunConfig) -> DataFrame:
    """Loans that count as lending, with their ``usd``; renewals count their extra amount."""
    loans = t.credits.where(
        F.col("site").isin(*cfg.sites)
        & in_window("created", cfg.start, cfg.as_of)
        & F.col("status").isNotNull()
        & ~F.col("status").isin("CANCELLED", "ANNULLED", "PENDING")
        & F.col("product_code").isNotNull()
        & ~F.col("product_code").contains("REFI")
        & F.col("product").isNotNull()
        & (F.col("product") != "auto")
    ).select("cust_id", "site", "created", "amt_usd", "renewed_credit_id", "extra_amt_lc", "first_credit_flag")
    loans = convert_at_day(loans, t.fx_rates, F.col("extra_amt_lc"), F.col("site"), F.col("created"))
    usd = F.when(F.col("renewed_credit_id").isNotNull(), F.col("_usd")).otherwise(F.col("amt_usd"))
    return loans.select("cust_id", "site", "created", "first_credit_flag", usd.alias("usd"))


def loan_originations(t: Tables, cfg: RunConfig) -> DataFrame:
    """Distinct borrowers and originated USD of valid loans to eligible sellers."""
    elig = eligible_sellers(t.seller_months, cfg, match_site=False).select("cust_id", "site", "month_id")
    return (
        valid_loans(t, cfg)
        .withColumn("month_id", month_id("created"))
        .join(elig, ["cust_id", "site", "month_id"], "left_semi")
        .groupBy("site", month_start("created").alias("month"))
        .agg(
            F.count_distinct("cust_id").alias("originated"),
            round_units(F.sum("usd")).cast("double").alias("credit_usd"),
        )
    )


def card_originations(t: Tables, cfg: RunConfig) -> DataFrame:
    """Distinct card buyers and card USD per purchase site and month, for accounts opened while eligible.

    Purchases are pre-aggregated per customer, site and month before the
    join, so a customer with millions of purchases becomes one row and the
    join with accounts cannot skew.  Each purchase counts once per eligible
    account of the same customer and site, so the customer's monthly sum is
    multiplied by that account count; sums stay exact decimals until the end.
    """
    p = t.card_purchases.where(
        F.upper(F.col("status")).isin("PROCESSED", "PENDING", "NORMAL")
        & in_window(to_day("op_ts"), cfg.start, cfg.as_of)
    ).withColumn("day", to_day("op_ts"))
    p = convert_at_day(p, t.fx_rates, F.col("amt_lc"), F.col("site"), F.col("day"), upper=True)
    per_cust = p.groupBy("cust_id", "site", month_start("day").alias("month")).agg(
        F.sum("_usd").alias("_usd_sum")
    )
    elig = eligible_sellers(t.seller_months, cfg, match_site=False).select("cust_id", "site", "month_id")
    accounts = (
        t.card_accounts.select("cust_id", "site", month_id("created").alias("month_id"))
        .join(elig, ["cust_id", "site", "month_id"], "left_semi")
        .groupBy("cust_id", "site")
        .agg(F.count(F.lit(1)).alias("_n_accounts"))
    )
    joined = per_cust.join(accounts, ["cust_id", "site"], "inner")
    # One row per customer, site and month after the join, so a count is a distinct count.
    return joined.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("originated"),
        round_units(F.sum(F.col("_usd_sum") * F.col("_n_accounts"))).cast("double").alias("card_usd"),
    )


def origination_totals(t: Tables, cfg: RunConfig) -> DataFrame:
    """Loan and card originations added per site and month (a customer with both counts twice)."""
    loans = loan_originations(t, cfg)
    cards = card_originations(t, cfg).withColumnRenamed("originated", "card_originated")
    j = loans.join(cards, ["site", "month"], "full")
    usd = F.when(
        F.col("credit_usd").isNull() & F.col("card_usd").isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce("credit_usd", F.lit(0.0)) + F.coalesce("card_usd", F.lit(0.0)))
    return j.select(
        "site",
        "month",
        (F.coalesce("originated", F.lit(0)) + F.coalesce("card_originated", F.lit(0))).alias("originated"),
        usd.alias("credit_usd"),
    )


def active_offer_months(proposal_versions: DataFrame, cfg: RunConfig) -> DataFrame:
    """Window months touched by each distinct offer version's validity range."""
    versions = proposal_versions.select(
        "prop_id", "valid_from", to_day("valid_from").alias("_lo"), to_day("valid_to").alias("_hi")
    ).distinct()
    return active_months(versions, "_lo", "_hi", cfg.start, cfg.as_of).select("prop_id", "valid_from", "month").distinct()
