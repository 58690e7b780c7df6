"""Structured Streaming versions of the view, audience and attribution operators.

Sources are folders of Parquet files that land over time (the tracking
stream in arrival order, the click feed and the credit feed), read with
the declared input schemas.  Every streaming job ends in Spark's file sink,
whose commit log makes output exactly-once: a query restarted from its
checkpoint neither loses nor repeats rows.

Lateness: events arrive at most 9 days after they happen, and files land at
least once a week, in any order within it.  So watermarks trail the largest
event time seen by ``LATENESS``, 17 days with a day of margin.  Nothing that
arrives within that bound is dropped, wherever a micro-batch ends, and state
stays bounded by about 17 days of keys however long the stream runs.  Rows
that come even later are left out and counted in the run log (``run_log``).

A hot user's rows are spread over ``SPREAD`` tasks, which drop most copies
before the last step compares what is left of a key in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..config import RunConfig
from ..functions.columns import cast_key, in_window, json_scalar_is, map_codes
from ..sources.schemas import INPUTS
from ..sources.sinks import Commit, PublishedMart

LATENESS = "17 days"
SPREAD = 32  # tasks that share the rows of one key in the first step of deduplication
BATCH_BYTES = 8 << 30  # most that one micro-batch reads from a landing folder

RUNS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("finished", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def event_time(c) -> "F.Column":
    """Watermarks need a session-zone TIMESTAMP; wall-clock times and days are cast to one."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp")


def read_stream(spark: SparkSession, landing: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first, with the table's declared schema.

    ``_part`` deals the rows of a file evenly into ``SPREAD`` parts, the same ones if a batch is read again.
    """
    return (
        spark.readStream.schema(INPUTS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .withColumn("_part", (F.col("_metadata.row_index") % SPREAD).cast("int"))
    )


def run_available(spark: SparkSession, writer: DataStreamWriter, out: str, name: str) -> None:
    """Process everything that has landed, then stop, and add the run to the log in ``out``.

    The checkpoint records offsets and state, so the next run resumes where this one stopped.
    """
    checkpoint = f"{out}/_checkpoints/{name}"
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name).start()
    batches = {}
    done = False
    while not done:
        done = query.awaitTermination(10)  # only the last hundred batches are remembered, so look often
        for p in query.recentProgress:
            batches[p.batchId] = (p.numInputRows, sum(s.numRowsDroppedByWatermark for s in p.stateOperators))
    if query.exception() is not None:
        raise query.exception()
    rows, late = (sum(b[i] for b in batches.values()) for i in (0, 1))
    run = [(name, dt.datetime.now(dt.timezone.utc), rows, late)]
    spark.createDataFrame(run, RUNS).coalesce(1).write.mode("append").json(f"{out}/_runs")


def run_log(spark: SparkSession, out: str) -> DataFrame:
    """Finished runs of the streams in ``out``: rows read, and rows left out because they came later than ``LATENESS``."""
    return spark.read.schema(RUNS).json(f"{out}/_runs")


def append_available(df: DataFrame, out: str, name: str) -> str:
    """Append what has landed to the Parquet sink ``out/name``, each row exactly once, and return its path."""
    sink = f"{out}/{name}"
    run_available(df.sparkSession, df.writeStream.format("parquet").option("path", sink).outputMode("append"), out, name)
    return sink


def _once(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each of ``keys``, in two steps so that no task receives every row of a hot key."""
    return df.dropDuplicatesWithinWatermark([*keys, "_part"]).dropDuplicatesWithinWatermark(keys).drop("_part")


def dedup_events(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each event once, however often it is redelivered (copies are identical)."""
    return (
        events.withColumn("_et", event_time("ts"))
        .withWatermark("_et", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .drop("_et")
    )


def view_stream(events: DataFrame, cfg: RunConfig, lateness: str = LATENESS) -> DataFrame:
    """Distinct (user_id, site, day) card views, each emitted once; ``ts`` kept as event time."""
    views = events.where(
        F.col("usr.user_id").isNotNull()
        & F.col("site").isin(*cfg.sites)
        & in_window("day", cfg.start, cfg.as_of)
        & (F.col("path") == cfg.view_path)
    ).where(json_scalar_is("payload", "$.component_id", cfg.view_component))
    views = (
        views.select(F.col("usr.user_id").alias("user_id"), "site", "day", event_time("ts").alias("ts"), "_part")
        .withWatermark("ts", lateness)
    )
    return _once(views, ["user_id", "site", "day"])


def click_stream(clicks: DataFrame, cfg: RunConfig, lateness: str = LATENESS) -> DataFrame:
    """Distinct (cust_id, site, day, product) clicks on funnel cards, with the click day as event time."""
    scoped = clicks.where(
        F.col("site").isin(*cfg.sites)
        & in_window("day", cfg.start, cfg.as_of)
        & F.col("card_key").isin(*cfg.card_products.keys())
    )
    clicks = scoped.select(
        "cust_id", "site", "day", map_codes("card_key", cfg.card_products).alias("product"), event_time("day").alias("click_ts"), "_part"
    ).withWatermark("click_ts", lateness)
    return _once(clicks, ["cust_id", "site", "day", "product"])


def audience_stream(events: DataFrame, clicks: DataFrame, cfg: RunConfig, lateness: str = LATENESS) -> DataFrame:
    """Same-day view-and-click audience as a stream-stream join; either side may arrive first.

    The view time must fall inside the click's day, which lets Spark evict
    join state once the watermark passes that day.
    """
    v = view_stream(events, cfg, lateness).alias("v")
    c = click_stream(clicks, cfg, lateness).alias("c")
    cond = (
        (F.col("v.user_id") == cast_key(F.col("c.cust_id")))
        & (F.col("v.site") == F.col("c.site"))
        & (F.col("v.day") == F.col("c.day"))
        & (F.col("v.ts") >= F.col("c.click_ts"))
        & (F.col("v.ts") < F.col("c.click_ts") + F.expr("INTERVAL 1 DAY"))
    )
    return v.join(c, cond, "inner").select(
        F.col("v.user_id").alias("user_id"), F.col("v.site").alias("site"), F.col("v.day").alias("day"),
        F.col("c.product").alias("product"), F.col("c.click_ts").alias("touch_ts"),
    )


def attribution_stream(
    credits: DataFrame, audience: DataFrame, cfg: RunConfig, lateness: str = LATENESS
) -> DataFrame:
    """Credits granted 0..N days after a same-day touch, each credit emitted once."""
    scoped = credits.where(
        F.col("site").isin(*cfg.sites)
        & F.col("product").isin(*cfg.products)
        & in_window("created", cfg.start, cfg.as_of)
    ).select(
        "credit_id", "prop_id", "cust_id", "site", "product", "created", "amt_lc", "amt_usd", "first_credit_flag",
        event_time("created").alias("credit_ts"),
    ).withWatermark("credit_ts", lateness)
    # touch_ts keeps the click stream's watermark through the audience join.
    a = audience.alias("a")
    c = scoped.alias("c")
    cond = (
        (cast_key(F.col("c.cust_id")) == F.col("a.user_id"))
        & (F.col("c.site") == F.col("a.site"))
        & (F.col("c.product") == F.col("a.product"))
        & (F.col("c.credit_ts") >= F.col("a.touch_ts"))
        & (F.col("c.credit_ts") <= F.col("a.touch_ts") + F.expr(f"INTERVAL {cfg.attribution_days} DAYS"))
    )
    matched = c.join(a, cond, "inner").select("c.*")
    return matched.dropDuplicatesWithinWatermark(["credit_id"]).drop("credit_ts")


# --- runnable streaming jobs --------------------------------------------------------------


VIEWER_COUNTS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("day", T.DateType()),
        T.StructField("viewers", T.LongType()),
    ]
)


def _add_viewers(store: PublishedMart, cfg: RunConfig, tag: str):
    """foreachBatch handler: add a micro-batch's newly seen viewers to the daily counts table.

    Deduplication upstream emits each (user, site, day) in exactly one
    batch, so counts only ever grow by the batch's rows.  Only the months
    the batch touches are rewritten (a new version of those month folders),
    and the commit is tagged with the batch id: a batch replayed after a
    failure finds its own commit and changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{tag}-batch-{batch_id:012d}"
        last = store.latest()
        if last is not None and last.run_id.startswith(f"{tag}-batch-") and last.run_id >= run_id:
            return
        # One row per site and day, read twice below: kept so that the batch itself is processed once.
        added = batch.groupBy("site", "day").agg(F.count(F.lit(1)).alias("viewers")).persist()
        try:
            add(added, run_id, last)
        finally:
            added.unpersist()

    def add(added: DataFrame, run_id: str, last: Commit | None) -> None:
        since = added.agg(F.min(F.trunc("day", "month"))).first()[0]
        if since is None:
            return
        current = store.read(last).where(F.col("month") >= F.lit(since)) if last else None
        parts = [added] if current is None else [current.select("site", "day", "viewers"), added]
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        counts = merged.groupBy("site", "day").agg(F.sum("viewers").cast("long").alias("viewers"))
        counts = counts.withColumn("month", F.trunc("day", "month"))
        store.publish(counts, cfg.as_of, source=tag, replace_from=since, run_id=run_id, snapshot=False)

    return apply


def card_views_stream(spark: SparkSession, events_landing: str, out: str, cfg: RunConfig) -> DataFrame:
    """Distinct card viewers per site and day, kept up to date in a table as events land.

    Each micro-batch adds its newly seen viewers to the counts of the days
    they fall on; the table always holds the counts of everything processed
    so far, and a restart resumes from the checkpoint without double counting.
    """
    store = PublishedMart(spark, out, "card_viewers_daily", VIEWER_COUNTS)
    events = read_stream(spark, events_landing, "page_events")
    viewers = view_stream(events, cfg).select("user_id", "site", "day")
    run_available(spark, viewers.writeStream.foreachBatch(_add_viewers(store, cfg, "card_views_stream")), out, "card_viewers_daily")
    return store.read().select("site", "day", "viewers")


def same_day_audience_stream(
    spark: SparkSession, events_landing: str, clicks_landing: str, out: str, cfg: RunConfig
) -> DataFrame:
    """Same-day view-and-click audience appended once per (user, site, day, product)."""
    events = read_stream(spark, events_landing, "page_events")
    clicks = read_stream(spark, clicks_landing, "card_clicks")
    audience = audience_stream(events, clicks, cfg).select("user_id", "site", "day", "product")
    return spark.read.parquet(append_available(audience, out, "same_day_audience"))


def attributed_credits_stream(
    spark: SparkSession, credits_landing: str, events_landing: str, clicks_landing: str, out: str, cfg: RunConfig
) -> DataFrame:
    """Credits attributed to same-day touches as credits and events land; each credit appended once."""
    events = read_stream(spark, events_landing, "page_events")
    clicks = read_stream(spark, clicks_landing, "card_clicks")
    credits = read_stream(spark, credits_landing, "credits")
    attributed = attribution_stream(credits, audience_stream(events, clicks, cfg), cfg)
    return spark.read.parquet(append_available(attributed, out, "attributed_credits"))


def event_dedup_stream(spark: SparkSession, events_landing: str, out: str) -> DataFrame:
    """Every tracked event appended exactly once downstream, however often it was delivered."""
    events = read_stream(spark, events_landing, "page_events").drop("_part")
    return spark.read.schema(INPUTS["page_events"]).parquet(append_available(dedup_events(events), out, "events_once"))
