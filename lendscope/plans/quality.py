"""Input quality: ingestion with quarantine, promise checks, event lateness and renewal chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import RunConfig
from ..functions.columns import date_lit, is_one_json_value
from ..sources.schemas import INPUTS, PROMISES
from ..sources.tables import Tables, scan_table

INGEST_SITES = ("BR", "MX", "AR", "CL", "CO")


# --- ingestion of the tracking stream ----------------------------------------------------


def _invalid_reason(sites=INGEST_SITES):
    """Why a raw event is rejected, or NULL when it is valid (first failing check wins)."""
    is_object = F.json_object_keys("payload").isNotNull() & F.coalesce(is_one_json_value("payload"), F.lit(False))
    payload_ok = F.col("payload").isNull() | is_object
    return (
        F.when(F.col("usr").isNull() | F.col("usr.user_id").isNull(), F.lit("missing user"))
        .when(~F.coalesce(F.col("site").isin(*sites), F.lit(False)), F.lit("unknown site"))
        .when(~payload_ok, F.lit("payload is not a JSON object"))
    )


def checked_events(raw: DataFrame, days: int = 200) -> DataFrame:
    """Raw events with the ``reason`` why they are invalid (NULL: valid), and of valid ones one per event_id.

    Redelivered copies are identical and so share their day.  The events are partitioned by day and
    part of a day, which both finds the copies and keeps files few when the rows are written by day.
    A log of about ``days`` days has as many such parts as ``spark.sql.shuffle.partitions``, so with more
    partitions each day is spread over more tasks.  Every invalid row is kept.
    """
    parts = max(1, int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) // days)
    tagged = raw.withColumn("reason", _invalid_reason())
    # invalid rows may lack an event_id, so their place depends on when they arrived
    place = F.when(F.col("reason").isNull(), F.xxhash64("event_id")).otherwise(F.xxhash64("received_ts", "ts", "usr"))
    placed = tagged.withColumn("_part", F.pmod(place, F.lit(parts))).repartition("day", "_part")
    copies = Window.partitionBy("day", "_part", "event_id", "reason").orderBy("received_ts")
    once = placed.withColumn("_copy", F.row_number().over(copies)).where(F.col("reason").isNotNull() | (F.col("_copy") == 1))
    return once.drop("_part", "_copy")


def _flat(valid: DataFrame) -> DataFrame:
    return valid.select("event_id", F.col("usr.user_id").alias("user_id"), "site", "day", "ts", "received_ts", "path", "payload")


def validate_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (clean, quarantine).

    Clean: valid rows, one per event_id (redelivered copies are identical),
    with ``user_id`` flattened out of ``usr``.  Quarantine: every invalid row
    with its reason.  Late rows are kept; nothing is dropped silently.
    """
    checked = checked_events(raw)
    return _flat(checked.where(F.col("reason").isNull())), checked.where(F.col("reason").isNotNull())


def ingest_page_events(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate, quarantine and deduplicate the tracking stream; returns the clean events.

    One pass over the raw events writes both kinds under ``out``: ``kind=clean`` and ``kind=quarantine``,
    each partitioned by day.
    """
    checked = checked_events(scan_table(spark, root, "page_events"))
    kind = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind", "day").parquet(out)
    stored = T.StructType([*INPUTS["page_events"], T.StructField("kind", T.StringType())])
    return _flat(spark.read.schema(stored).parquet(out).where("kind = 'clean'"))


# --- promise checks -----------------------------------------------------------------------

#: Rows that a task groups at once, which bounds its memory.
ROWS_PER_TASK = 250_000


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two independent hashes that differ for different rows; NULLs are marked, since hashes skip them."""
    values = [F.to_json(f.name) if isinstance(f.dataType, T.StructType) else F.col(f.name) for f in df.schema]
    values += [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


def promise_violations(df: DataFrame, tbl: str, promise: dict) -> DataFrame:
    """Rows ``tbl, promise, violations``, one per promise of the table.

    Only the columns under ``alike``, hashes of the rows and marks of their NULLs are shuffled, first spread by
    row, then by those columns: different rows with one key are counted before they meet.  Nearly all
    rows differ, so each is a group; there are as many tasks as leave each about ``ROWS_PER_TASK`` of them.
    A ``unique`` first column is also the table's ``alike`` column.  Rows with NULL there are neither
    repeated keys nor different versions of one another.
    """
    filled, alike = promise["filled"], promise["alike"]
    found = {f"filled:{c}": F.sum(f"_null_{c}") for c in filled}
    if not alike:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in filled])
    else:
        known = reduce(Column.__and__, [F.col(c).isNotNull() for c in alike])
        marks = reduce(Column.__add__, [F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(filled)])
        parts = 1 + df.count() // ROWS_PER_TASK
        slim = df.select(*alike, *_row_hashes(df), marks.alias("_nulls")).withColumn("_spread", F.pmod("_hash1", F.lit(parts)))
        rows = slim.repartition(parts, *alike, "_spread").groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("_rows"))
        nulls = [F.sum(F.when(F.col("_nulls").bitwiseAND(1 << i) > 0, F.col("_rows"))).alias(f"_null_{c}") for i, c in enumerate(filled)]
        some = rows.groupBy(*alike, "_spread").agg(F.count(F.lit(1)).alias("_kinds"), F.sum("_rows").alias("_rows"), *nulls).drop("_spread")
        sums = [F.sum(c).alias(c) for c in some.columns if c not in alike]
        counts = some.repartition(parts, *alike).groupBy(*alike).agg(*sums)
        if promise["unique"]:
            found["unique"] = F.sum(F.when(known & (F.col("_rows") > 1), F.col("_rows")))
        if promise["once"]:
            found["once"] = F.sum(F.col("_rows") - F.col("_kinds"))
        found["alike"] = F.sum(F.when(known & (F.col("_kinds") > 1), F.col("_rows")))
    pairs = [F.struct(F.lit(name).alias("promise"), F.coalesce(n, F.lit(0)).cast("long").alias("violations")) for name, n in found.items()]
    return counts.agg(F.array(*pairs).alias("found")).select(F.lit(tbl).alias("tbl"), F.inline("found"))


def input_promise_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows violating each declared promise, per input table and promise (0 on conforming data)."""
    return reduce(DataFrame.unionByName, [promise_violations(scan_table(spark, root, tbl), tbl, p) for tbl, p in PROMISES.items()])


# --- lateness ---------------------------------------------------------------------------------


def _delay_micros():
    return F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_ts"))


def event_lateness_daily(page_events: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per site and event day: events, events arriving more than a day late, and the largest delay in hours.

    Copies of a redelivered event count once (one row per event_id).
    """
    # copies are identical, so the largest times are those of any copy; unlike the first row they can be hashed
    events = page_events.groupBy("event_id", "site", "day").agg(F.max("ts").alias("ts"), F.max("received_ts").alias("received_ts"))
    delay = _delay_micros()
    return events.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > F.lit(late_after_hours * 3600 * 1_000_000), 1)).alias("late_events"),
        (F.max(delay) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )


# --- volume -----------------------------------------------------------------------------------

VOLUME_DAYS = {
    "page_events": "day", "card_clicks": "day", "nav_steps": "day", "proposals": "created", "credits": "created",
    "card_purchases": "op_ts", "fx_rates": "day",
}


def input_volume_check(t: Tables, cfg: RunConfig, weeks: int = 4) -> DataFrame:
    """Rows per input, site and day beside the median of the same weekday in the weeks before; ``low`` below half of it.

    Every day of the report window is listed, also where nothing arrived.  Each daily count is
    handed on to the following weeks, so no count is joined with another.
    """
    counts = []
    for name, day in VOLUME_DAYS.items():
        df = t[name].select("*", F.to_date(day).alias("_day")).where(F.col("site").isin(*cfg.sites))
        df = df.where(F.col("_day").between(F.date_sub(date_lit(cfg.start), 7 * weeks), date_lit(cfg.as_of)))
        if name == "page_events":  # a redelivered event counts once
            df = df.select("site", "_day", "event_id").distinct()
        counts.append(df.groupBy(F.lit(name).alias("tbl"), "site", F.col("_day").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    dealt = reduce(DataFrame.unionByName, counts).select("tbl", "site", "day", "n", later.alias("week"))
    seen = dealt.groupBy("tbl", "site", F.date_add("day", F.col("week") * 7).alias("day")).agg(
        *[F.sum(F.when(F.col("week") == w, F.col("n"))).alias(f"_{w}") for w in range(weeks + 1)]
    )
    names, sites = (F.explode(F.array(*[F.lit(v) for v in values])) for values in (VOLUME_DAYS, cfg.sites))
    grid = t.spark.range(1).select(names.alias("tbl")).select("tbl", sites.alias("site"))
    grid = grid.select("tbl", "site", F.explode(F.sequence(date_lit(cfg.start), date_lit(cfg.as_of))).alias("day"))
    filled = grid.join(seen, ["tbl", "site", "day"], "left").na.fill(0)
    earlier = F.array_sort(F.array(*[F.col(f"_{w}") for w in range(1, weeks + 1)]))
    usual = (earlier[(weeks - 1) // 2] + earlier[weeks // 2]) / 2
    return filled.select("tbl", "site", "day", F.col("_0").alias("rows"), usual.alias("usual"), (F.col("_0") * 2 < usual).alias("low"))


# --- renewal chains ---------------------------------------------------------------------------


def renewal_chains(credits: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Root credit and depth of every credit's renewal chain, by pointer doubling.

    Each round joins the table with itself so every unresolved credit jumps
    to its current ancestor's ancestor, doubling the distance covered: a
    chain of length d resolves in about log2(d) rounds, each one distributed
    join.  A round that resolves nothing new means the remaining credits
    run into a cycle; they get NULL root and depth.  Each round is
    checkpointed to the shared checkpoint folder so lineage stays short.
    """
    ids = credits.select(F.col("credit_id").alias("_id")).distinct()
    links = credits.select("credit_id", "renewed_credit_id")
    # The next credit up the chain, or NULL when the link is empty or points outside the table.
    nxt = links.join(ids, links["renewed_credit_id"] == ids["_id"], "left").select(
        "credit_id", F.when(F.col("_id").isNotNull(), F.col("renewed_credit_id")).alias("parent")
    )
    state = nxt.select(
        "credit_id",
        F.coalesce("parent", "credit_id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
    )
    # done: the ancestor has no parent.
    roots = nxt.where(F.col("parent").isNull()).select(F.col("credit_id").alias("_root"))
    state = state.join(roots, state["anc"] == roots["_root"], "left").select(
        "credit_id", "anc", "depth", F.col("_root").isNotNull().alias("done")
    )
    pending = state.where(~F.col("done")).count()
    while pending:
        hop = state.select(
            F.col("credit_id").alias("_mid"), F.col("anc").alias("_anc2"), F.col("depth").alias("_d2"),
            F.col("done").alias("_done2"),
        )
        stepped = state.join(hop, (state["anc"] == hop["_mid"]) & ~state["done"], "left")
        state = stepped.select(
            "credit_id",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("_anc2")).alias("anc"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("_d2")).alias("depth"),
            (F.col("done") | F.coalesce(F.col("_done2"), F.lit(False))).alias("done"),
        )
        if checkpoint:
            state = state.checkpoint()
        now = state.where(~F.col("done")).count()
        if now == pending:
            break
        pending = now
    return state.select(
        F.col("credit_id"),
        F.when(F.col("done"), F.col("anc")).alias("root_credit_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )
