"""Daily refresh: recompute the four marts with one ``as_of`` and publish each atomically.

The four marts share their most expensive inputs.  A refresh scans the
event log, the click feed and the navigation log once each, keeping only
the in-scope rows and needed columns, and persists those slices together
with the card views, product clicks, attributed credits and eligible
offers derived from them.  Every mart then reads the persisted data, so the
largest table is read once per run instead of several times per mart.  A
lost executor only costs a recomputation of its blocks from lineage.

Every mart is published as a new version plus a commit record
(``PublishedMart``), so a refresh interrupted at any point leaves each mart
either fully at the new version or untouched.  ``resume=True`` skips marts
whose latest commit already belongs to this ``as_of`` and these inputs,
which is how a restarted run finishes without redoing completed work.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LINE_STAGE_PATHS, RunConfig
from ..functions.columns import in_window, json_scalar_is
from ..operators import funnel as fn
from ..sources.schemas import MARTS
from ..sources.sinks import PublishedMart, RunLog, read_snapshot
from ..sources.tables import Tables
from . import marts, reports

MART_BUILDERS: dict[str, Callable[[Tables, RunConfig], DataFrame]] = {
    "funnel_monthly": marts.funnel_monthly,
    "reach_monthly": marts.reach_monthly,
    "funnel_cohort": marts.funnel_cohort,
    "portfolio_monthly": marts.portfolio_monthly,
}


REPORTS_AT_ONCE = 6


class RefreshInterrupted(RuntimeError):
    """Raised when a refresh is told to stop before a mart (used to exercise restarts)."""


def scoped_activity(t: Tables, cfg: RunConfig) -> dict[str, DataFrame]:
    """The slices of the activity tables that the funnel marts can use, scoped once.

    The event log is by far the largest input; only card views and credit-line
    steps inside the window matter to the marts, so one scan keeps those rows
    and the columns the operators read.  Payloads hold up to several kilobytes, of which
    the marts use one code; they are replaced by that code alone.  Clicks and navigation steps are
    scoped the same way.  The operators re-apply their own filters, so
    results are identical to running them on the raw tables.
    """
    window = in_window("day", cfg.start, cfg.as_of)
    view = (F.col("path") == cfg.view_path) & json_scalar_is("payload", "$.component_id", cfg.view_component)
    step = F.col("path").isin(*LINE_STAGE_PATHS) & json_scalar_is("payload", "$.credit_line.product", cfg.line_payload_product)
    codes = {"component_id": cfg.view_component, "credit_line": {"product": cfg.line_payload_product}}
    events = t.page_events.where(
        F.col("usr.user_id").isNotNull()
        & F.col("site").isin(*cfg.sites)
        & window
        & F.col("path").isin(cfg.view_path, *LINE_STAGE_PATHS.keys())
    )
    events = events.where(view | step).select("usr", "site", "day", "path", F.lit(json.dumps(codes)).alias("payload"))
    clicks = t.card_clicks.where(
        F.col("site").isin(*cfg.sites) & window & F.col("card_key").isin(*cfg.card_products.keys())
    )
    nav = t.nav_steps.where(F.col("site").isin(*cfg.sites) & window)
    return {"page_events": events, "card_clicks": clicks, "nav_steps": nav}


def _shared_inputs(t: Tables, cfg: RunConfig) -> list[DataFrame]:
    """Intermediates used by several marts; the cache manager reuses them wherever the same plan recurs."""
    return [
        fn.card_views(t.page_events, cfg),
        fn.product_clicks(t.card_clicks, cfg),
        fn.attributed_credits(t.credits, t.page_events, t.card_clicks, cfg),
        fn.eligible_offers(t.proposals, t.seller_months, cfg),
    ]


def refresh(
    spark: SparkSession,
    root: str,
    out: str,
    cfg: RunConfig,
    resume: bool = False,
    stop_before: int | None = None,
) -> DataFrame:
    """Recompute and publish the four marts; returns (mart, rows) as committed.

    Every refresh has an id, which its commits carry.  ``resume=True`` goes on with the last refresh
    if that is unfinished and has the same inputs and ``as_of``: only marts that it committed
    itself are skipped, so no mart stays from an earlier refresh, a single job or an upsert.

    ``stop_before=k`` raises ``RefreshInterrupted`` before the k-th mart, for
    testing restarts.
    """
    raw = Tables(spark, root)
    scoped = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in scoped_activity(raw, cfg).items()}
    t = raw.with_frames(**scoped)
    shared = list(scoped.values()) + [df.persist(StorageLevel.MEMORY_AND_DISK) for df in _shared_inputs(t, cfg)]
    counts: list[tuple[str, int]] = []
    log = RunLog(spark, out, "refreshes")
    refresh_id = log.unfinished(cfg.as_of, root) if resume else None
    if refresh_id is None:
        refresh_id = log.start(cfg.as_of, root)
    try:
        for i, (name, build) in enumerate(MART_BUILDERS.items()):
            mart = PublishedMart(spark, out, name, MARTS[name])
            if resume:
                done = mart.latest()
                if done is not None and done.run_id == refresh_id:
                    counts.append((name, done.rows))
                    continue
            if stop_before is not None and i >= stop_before:
                raise RefreshInterrupted(f"stopped before {name}")
            commit = mart.publish(build(t, cfg), cfg.as_of, source=root, run_id=refresh_id)
            counts.append((name, commit.rows))
        log.finish(refresh_id, cfg.as_of, root)
    finally:
        for df in shared:
            df.unpersist()
    return spark.createDataFrame(counts, "mart string, rows bigint")


def rebuild_reports(spark: SparkSession, stored: str, out: str, cfg: RunConfig) -> DataFrame:
    """Build every report from the marts' JSON snapshots under ``stored`` and publish it under ``out``; returns (report, rows).

    No input table is read.  Each report's new version replaces the one before when it is complete.
    Display text is left out, since it only renders another report.
    """
    snapshots = {}
    for name in MART_BUILDERS:
        commit = PublishedMart(spark, stored, name, MARTS[name]).latest()
        if commit is None or not commit.snapshot:
            raise FileNotFoundError(f"no snapshot of {name} under {stored}")
        snapshots[name] = read_snapshot(spark, commit.snapshot, MARTS[name]).persist(StorageLevel.MEMORY_AND_DISK)

    def build(name: str) -> tuple[str, int]:
        rows = reports.report(name, snapshots, cfg)
        table = PublishedMart(spark, out, name, rows.schema, part_col=None)
        return name, table.publish(rows, cfg.as_of, source=stored, snapshot=False).rows

    try:
        # The reports are small and don't depend on each other, so several share the cluster.
        with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
            counts = list(pool.map(build, [name for name in reports.REPORTS if name != "format_report"]))
    finally:
        for df in snapshots.values():
            df.unpersist()
    return spark.createDataFrame(counts, "report string, rows bigint")


def refresh_with_restart(spark: SparkSession, root: str, out: str, cfg: RunConfig, stop_before: int) -> DataFrame:
    """Run a refresh that is interrupted before mart ``stop_before``, then restart it to completion."""
    try:
        refresh(spark, root, out, cfg, stop_before=stop_before)
    except RefreshInterrupted:
        pass
    return refresh(spark, root, out, cfg, resume=True)


def upsert_recent_months(
    spark: SparkSession, root: str, out: str, cfg: RunConfig, since: dt.date, name: str = "funnel_monthly"
) -> DataFrame:
    """Recompute a mart with ``cfg`` and replace only its months from ``since`` in the stored version.

    Earlier months keep their stored folders; recomputed months replace the
    stored ones whole (rows without a recomputed counterpart disappear).
    Rerunning with the same inputs commits the same rows again.
    """
    t = Tables(spark, root)
    mart = PublishedMart(spark, out, name, MARTS[name])
    commit = mart.publish(MART_BUILDERS[name](t, cfg), cfg.as_of, source=root, replace_from=since)
    return mart.read(commit)
