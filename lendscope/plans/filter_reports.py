"""Reports for every choice of their filters, so that a page of dropdowns only looks up one row.

Every filter is one value or 'ALL'.  The choices are built filter by filter: each total is added up from
the next finer level, which is already small, and not from copies of the mart's rows for all choices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import borrower_kind, contains_any, percent, ratio

ALL = "ALL"


def _sums(names: Sequence[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in names]


def with_totals(df: DataFrame, filters: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums for every choice of ``filters``; rows with NULL in a filter count only under 'ALL' there."""
    for name in filters:
        choices = F.filter(F.array(name, F.lit(ALL)), lambda v: v.isNotNull())
        df = df.withColumn(name, F.explode(choices)).groupBy(*filters).agg(*_sums(measures))
    return df


def _filled(measures: dict[str, Column]) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in measures.items()]


def _month_text() -> Column:
    return F.date_format("month", "yyyy-MM-dd")


def _offered_if(condition: Column) -> Column:
    return F.when(condition, F.col("offered"))


def cohort_filter_report(cohort: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Counts, amounts, funnel steps, rates and shares of the cohort funnel for every choice of six filters.

    Shares are of all offers and lending of the same site and month; the other filters never narrow that base.
    """
    filters = ["site", "month", "product", "segment", "entity", "borrower"]
    stage = F.col("stage")
    on_term = (stage == 3) & contains_any("path", ("term_selection", "payments_detail"))
    counts = {c: F.col(c) for c in ("offered", "views", "clicks", "originated")}
    amounts = {c: F.col(c) for c in ("offer_lc", "offer_usd", "credit_lc", "credit_usd")}
    steps = {"onboarding": _offered_if(stage >= 2), "amount": _offered_if(stage >= 3), "term": _offered_if((stage >= 4) | on_term), "review": _offered_if(stage >= 4)}
    measures = counts | amounts | steps
    finest = cohort.withColumns(
        {
            "month": _month_text(),
            "entity": F.when(F.col("entity_type").isin("person", "company"), F.col("entity_type")),
            "borrower": borrower_kind("first_credit_flag"),
        }
    )
    chosen = with_totals(finest.groupBy(*filters).agg(*_filled(measures)), filters, list(measures))
    bases = {"_offered": F.col("offered"), "_originated": F.col("originated"), "_usd": F.col("credit_usd")}
    base = portfolio.withColumn("month", _month_text()).groupBy("site", "month").agg(*_filled(bases))
    shares = {"offer_share": ("offered", "_offered"), "orig_share": ("originated", "_originated"), "usd_share": ("credit_usd", "_usd")}
    return chosen.join(with_totals(base, ["site", "month"], list(bases)), ["site", "month"], "left").select(
        *filters,
        *[F.col(c).cast("long").alias(c) for c in counts],
        *[F.col(c).cast("double").alias(c) for c in amounts],
        *[F.col(c).cast("long").alias(c) for c in steps],
        percent("originated", "offered", 2, default=0).alias("cvr"),
        ratio("credit_usd", "originated", 0, default=0).alias("ticket"),
        *[percent(a, b, 1).alias(name) for name, (a, b) in shares.items()],
    )


def monthly_filter_report(funnel: DataFrame, reach: DataFrame) -> DataFrame:
    """Monthly funnel and originations for every choice of site, month and product, with both counts of card views.

    Viewers of a site and month are the same for all its products, so they are taken once before sites and months add up.
    """
    filters = ["site", "month", "product"]
    kind = borrower_kind("user_status")
    measures = {c: F.col(c) for c in ("offered", "originated", "offer_usd", "credit_usd")} | {
        "onboarding": _offered_if(F.col("stage") >= 2),
        "review": _offered_if(F.col("stage") >= 4),
        "new_originated": F.when(kind == "new", F.col("originated")),
        "returning_originated": F.when(kind == "returning", F.col("originated")),
    }
    finest = funnel.withColumn("month", _month_text()).groupBy(*filters).agg(*_filled(measures))
    funnel_sums = with_totals(finest, filters, list(measures))

    by_product = reach.withColumn("month", _month_text()).withColumn("product", F.explode(F.array("product", F.lit(ALL))))
    seen = F.when(F.col("product") == ALL, F.max("views_all")).otherwise(F.sum("views"))
    counts = by_product.groupBy(*filters).agg(F.max("views_all").alias("views_all"), seen.alias("views"), F.sum("clicks").alias("clicks"))
    for name in ("site", "month"):
        counts = counts.withColumn(name, F.explode(F.array(name, F.lit(ALL)))).groupBy(*filters).agg(*_sums(["views_all", "views", "clicks"]))

    both = funnel_sums.join(counts, filters, "full").na.fill(0)
    everything = F.max(F.when(F.col("product") == ALL, F.col("credit_usd"))).over(Window.partitionBy("site", "month"))
    long = {c: F.col(c).cast("long").alias(c) for c in (*measures, "views", "views_all", "clicks")}
    return both.withColumn("_all_usd", everything).select(
        *filters,
        *[long[c] for c in ("offered", "views", "views_all", "clicks", "onboarding", "review", "originated")],
        F.col("offer_usd").cast("double").alias("offer_usd"),
        F.col("credit_usd").cast("double").alias("credit_usd"),
        percent("originated", "offered", 2, default=0).alias("cvr"),
        ratio("credit_usd", "originated", 0, default=0).alias("ticket"),
        long["new_originated"],
        long["returning_originated"],
        percent("new_originated", F.col("new_originated") + F.col("returning_originated"), 1).alias("new_share"),
        percent("credit_usd", "_all_usd", 1).alias("usd_share"),
    )
