"""Conversion propensity: which eligible offered sellers are likely to take a credit.

Each eligible latest offer becomes one training example, labelled by
whether a credit was attributed to it on or after the offer's day.
Features are what was known when the offer was made: site, product,
segment, new or returning borrower, entity type, offered amount, and the
seller's card views, clicks, application steps and credits on earlier
days.  A logistic regression from Spark ML is fit on the earlier months
(distributed gradient steps, no data on the driver) and every offer is
scored; the latest month is held out for evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import RunConfig
from ..functions.columns import borrower_kind, cast_key, date_lit, in_window
from ..operators import funnel as fn
from ..operators.relational import union_all
from ..sources.sinks import checkpoint_root
from ..sources.tables import Tables
from .marts import segment_label

CATEGORIES = ["site", "product", "segment", "kind", "entity"]
NUMBERS = ["log_amount", "view_days", "click_days", "product_click_days", "credit_days", "stage"]


def seller_history(t: Tables, cfg: RunConfig) -> DataFrame:
    """Per user and site the days with card views, clicks, application steps and credits, as an array of ``what`` and ``day``.

    Activity is cut to one entry per day before it is gathered, so an array has at most a few entries
    for each day of the window, however active the user is.
    """
    product, stage = F.lit(None).cast("string").alias("product"), F.lit(None).cast("int").alias("stage")
    steps = t.nav_steps.where(F.col("site").isin(*cfg.sites) & in_window("day", cfg.start, cfg.as_of))
    credits = t.credits.where(F.col("site").isin(*cfg.sites) & (F.col("created") <= date_lit(cfg.as_of)))
    days = union_all(
        fn.card_views(t.page_events, cfg).select(F.col("user_id").alias("_uid"), "site", "day", F.lit("view").alias("what"), product, stage),
        fn.product_clicks(t.card_clicks, cfg).select(cast_key("cust_id").alias("_uid"), "site", "day", F.lit("click").alias("what"), "product", stage),
        steps.groupBy(F.col("cust_id").alias("_uid"), "site", "day").agg(F.max("stage").cast("int").alias("stage")).select(
            "_uid", "site", "day", F.lit("step").alias("what"), product, "stage"
        ),
        credits.select(cast_key("cust_id").alias("_uid"), "site", F.col("created").alias("day")).distinct().select(
            "_uid", "site", "day", F.lit("credit").alias("what"), product, stage
        ),
    )
    return days.groupBy("_uid", "site").agg(F.collect_list(F.struct("what", "day", "product", "stage")).alias("_history"))


def offer_features(t: Tables, cfg: RunConfig) -> DataFrame:
    """One row per eligible latest offer: what was known before the offer's day, and the attributed-credit label."""
    credited = fn.attributed_credits(t.credits, t.page_events, t.card_clicks, cfg).groupBy("prop_id", "site").agg(F.max("created").alias("_credited"))
    kyc = t.kyc.select("cust_id", F.lower(F.trim("entity_type")).alias("entity"))
    df = (
        fn.eligible_offers(t.proposals, t.seller_months, cfg)
        .withColumn("_uid", cast_key("cust_id"))
        .join(seller_history(t, cfg), ["_uid", "site"], "left")
        .join(credited, ["prop_id", "site"], "left")
        .join(kyc, ["cust_id"], "left")
        .withColumn("_before", F.filter("_history", lambda h: h["day"] < F.col("created")))
    )

    def days(matches) -> Column:
        return F.log1p(F.coalesce(F.array_size(F.filter("_before", matches)), F.lit(0)))

    stage = F.array_max(F.transform("_before", lambda h: h["stage"]))
    return df.select(
        "prop_id",
        "cust_id",
        "site",
        "month",
        "product",
        F.coalesce(segment_label("segment"), F.lit("none")).alias("segment"),
        F.coalesce(borrower_kind("user_status"), F.lit("unknown")).alias("kind"),
        F.coalesce("entity", F.lit("unknown")).alias("entity"),
        F.log1p(F.coalesce(F.col("amt_usd").cast("double"), F.lit(0.0))).alias("log_amount"),
        days(lambda h: h["what"] == "view").alias("view_days"),
        days(lambda h: h["what"] == "click").alias("click_days"),
        days(lambda h: h["product"] == F.col("product")).alias("product_click_days"),
        days(lambda h: h["what"] == "credit").alias("credit_days"),
        F.coalesce(stage, F.lit(-1)).cast("double").alias("stage"),
        F.coalesce(F.col("_credited") >= F.col("created"), F.lit(False)).cast("double").alias("label"),
    )


def _estimator() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES])
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORIES] + NUMBERS,
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def conversion_propensity(t: Tables, cfg: RunConfig, holdout_from: dt.date | None = None) -> DataFrame:
    """Score every eligible offer; the model is fit on offers of months before ``holdout_from``.

    ``holdout_from`` defaults to the first day of the ``as_of`` month, so the
    newest month is scored out of sample.  ``in_training`` tells which rows
    the model saw.
    """
    holdout_from = holdout_from or cfg.as_of.replace(day=1)
    checkpoint_root(t.spark)
    # Fitting makes many passes (one per indexer, then the optimiser's); they
    # read this checkpoint in the shared folder instead of redoing the joins.
    features = offer_features(t, cfg).checkpoint()
    train = features.where(F.col("month") < F.lit(holdout_from))
    model = _estimator().fit(train)
    scored = model.transform(features)
    return scored.select(
        "prop_id",
        "cust_id",
        "site",
        "month",
        "product",
        vector_to_array("probability")[1].alias("score"),
        F.col("label").cast("int").alias("originated"),
        (F.col("month") < F.lit(holdout_from)).alias("in_training"),
    )
