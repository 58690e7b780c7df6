"""Streaming jobs end equal to the batch operators over the same rows, across a restart.

All rows here are made up for the test: a few card views (one redelivered,
one arriving eight days late), clicks and credits around them.
"""

import datetime as dt
from decimal import Decimal
import os
import tempfile

import pytest

from compare import same_rows, spark_pdf
from lendscope.config import DEFAULT
from lendscope.operators import funnel as fn
from lendscope.sources.schemas import INPUTS
from lendscope.streaming import incremental as sp

D = dt.date
T = dt.datetime
VIEW = '{"component_id": "loan_card"}'


def ev(eid, uid, site, ts, delay_h=0.01, path="/home/summary/component", payload=VIEW):
    return (eid, {"user_id": uid} if uid is not None else None, site, ts.date(), ts, ts + dt.timedelta(hours=delay_h),
            path, payload)


WAVE1_EVENTS = [
    ev(1, "11", "AR", T(2026, 3, 1, 10)),
    ev(1, "11", "AR", T(2026, 3, 1, 10)),  # redelivered copy
    ev(2, "12", "BR", T(2026, 3, 2, 9)),
    ev(3, "13", "CO", T(2026, 3, 2, 9)),  # site out of scope
    ev(4, "14", "MX", T(2026, 3, 3, 9), payload='{"component_id": "loan_ca'),  # truncated payload
    ev(5, "11", "AR", T(2026, 3, 1, 18)),  # second view the same day
]
WAVE2_EVENTS = [
    ev(6, "15", "CL", T(2026, 3, 4, 12), delay_h=8 * 24),  # arrives eight days late
    ev(7, "12", "BR", T(2026, 3, 12, 9)),
    ev(1, "11", "AR", T(2026, 3, 1, 10)),  # another redelivery, much later
    *[ev(100 + i, "11", "AR", T(2026, 3, 12, 10)) for i in range(200)],  # a hot account
]
CLICKS1 = [(11, "AR", D(2026, 3, 1), "FIXED_TERM"), (12, "BR", D(2026, 3, 3), "SALES_SHARE"),
           (11, "AR", D(2026, 3, 1), "FIXED_TERM"), (11, "AR", D(2026, 3, 1), "QUICK_CASH")]
CLICKS2 = [(15, "CL", D(2026, 3, 4), "SELLER_LINE_FUND"), (12, "BR", D(2026, 3, 12), "fixed_term"),
           (12, "BR", D(2026, 3, 12), "SALES_SHARE")]


def credit(cid, cust, site, product, created):
    return (cid, 900 + cid, cust, site, product, created, Decimal(100), Decimal(10), "NEW", "ACTIVE", "FTL-STD", None, None)


CREDITS1 = [credit(1, 11, "AR", "fixed", D(2026, 3, 1)), credit(2, 11, "AR", "fixed", D(2026, 3, 7)),
            credit(3, 11, "AR", "express", D(2026, 3, 6))]
CREDITS2 = [credit(4, 15, "CL", "line", D(2026, 3, 9)), credit(5, 12, "BR", "sales_pct", D(2026, 3, 17)),
            credit(6, 12, "BR", "sales_pct", D(2026, 3, 11))]


@pytest.fixture()
def landing(spark):
    base = tempfile.mkdtemp(prefix="lendscope-landing-")

    def drop(table, wave, rows):
        spark.createDataFrame(rows, INPUTS[table]).coalesce(1).write.parquet(os.path.join(base, table, f"{wave:03d}"))

    return base, drop


def _all(spark, table, *waves):
    return spark.createDataFrame([r for w in waves for r in w], INPUTS[table])


def test_streams_match_batch_after_restart(spark, landing):
    base, drop = landing
    out = tempfile.mkdtemp(prefix="lendscope-stream-out-")
    paths = {t: os.path.join(base, t) for t in ("page_events", "card_clicks", "credits")}
    drop("page_events", 1, WAVE1_EVENTS)
    drop("card_clicks", 1, CLICKS1)
    drop("credits", 1, CREDITS1)

    def run():
        views = sp.card_views_stream(spark, paths["page_events"], out + "/v", DEFAULT)
        audience = sp.same_day_audience_stream(spark, paths["page_events"], paths["card_clicks"], out + "/a", DEFAULT)
        credits = sp.attributed_credits_stream(
            spark, paths["credits"], paths["page_events"], paths["card_clicks"], out + "/c", DEFAULT
        )
        once = sp.event_dedup_stream(spark, paths["page_events"], out + "/d")
        return views, audience, credits, once

    run()
    drop("page_events", 2, WAVE2_EVENTS)
    drop("card_clicks", 2, CLICKS2)
    drop("credits", 2, CREDITS2)
    views, audience, credits, once = run()

    events = _all(spark, "page_events", WAVE1_EVENTS, WAVE2_EVENTS)
    clicks = _all(spark, "card_clicks", CLICKS1, CLICKS2)
    all_credits = _all(spark, "credits", CREDITS1, CREDITS2)
    batch_views = fn.card_views(events, DEFAULT).groupBy("site", "day").count().withColumnRenamed("count", "viewers")
    same_rows(spark_pdf(views), spark_pdf(batch_views))
    same_rows(spark_pdf(audience), spark_pdf(fn.same_day_audience(events, clicks, DEFAULT)))
    expected_credits = fn.attributed_credits(all_credits, events, clicks, DEFAULT)
    same_rows(spark_pdf(credits), spark_pdf(expected_credits))
    # 2 falls six days after its touch; 6 comes before its touch.
    assert sorted(r.credit_id for r in credits.collect()) == [1, 3, 4, 5]
    assert once.count() == events.select("event_id").distinct().count() == 207


def test_replayed_batch_does_not_double_count(spark):
    from lendscope.sources.sinks import PublishedMart

    store = PublishedMart(spark, tempfile.mkdtemp(prefix="lendscope-counts-"), "counts", sp.VIEWER_COUNTS)
    apply = sp._add_viewers(store, DEFAULT, "t")
    first = spark.createDataFrame([("1", "AR", D(2026, 3, 1)), ("2", "AR", D(2026, 3, 1))], "user_id string, site string, day date")
    second = spark.createDataFrame([("3", "AR", D(2026, 3, 1)), ("3", "BR", D(2026, 4, 2))], "user_id string, site string, day date")
    apply(first, 0)
    apply(first, 0)  # replay after a failure
    apply(second, 1)
    apply(second, 1)
    got = {(r.site, r.day): r.viewers for r in store.read().collect()}
    assert got == {("AR", D(2026, 3, 1)): 3, ("BR", D(2026, 4, 2)): 1}


def test_batch_retried_after_a_failed_commit_still_applies(spark, monkeypatch):
    from lendscope.sources.sinks import PublishedMart

    store = PublishedMart(spark, tempfile.mkdtemp(prefix="lendscope-counts-"), "counts", sp.VIEWER_COUNTS)
    apply = sp._add_viewers(store, DEFAULT, "t")
    batch = spark.createDataFrame([("1", "AR", D(2026, 3, 1))], "user_id string, site string, day date")

    def fail(commit):
        raise RuntimeError("lost before the commit")  # a failure made up for the test

    monkeypatch.setattr(store, "_append_commit", fail)
    with pytest.raises(RuntimeError):
        apply(batch, 0)
    monkeypatch.undo()
    apply(batch, 0)
    assert [(r.site, r.viewers) for r in store.read().collect()] == [("AR", 1)]


def test_rows_beyond_the_lateness_are_counted(spark, landing):
    base, drop = landing
    out = tempfile.mkdtemp(prefix="lendscope-stream-out-")
    events = os.path.join(base, "page_events")
    drop("page_events", 1, [ev(1, "11", "AR", T(2026, 4, 1, 10))])
    sp.event_dedup_stream(spark, events, out)
    # nine days late is fine, forty are too many
    drop("page_events", 2, [ev(2, "12", "AR", T(2026, 3, 23, 10)), ev(3, "12", "AR", T(2026, 2, 20, 10))])
    once = sp.event_dedup_stream(spark, events, out)
    assert sorted(r.event_id for r in once.collect()) == [1, 2]
    assert sorted((r.rows, r.late_rows) for r in sp.run_log(spark, out).collect()) == [(1, 0), (2, 1)]
