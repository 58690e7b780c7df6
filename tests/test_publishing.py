"""Snapshots, exports, JSON rows and the refresh jobs give back exactly the marts they publish.

The few rows built inline here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from datadirs import sf_dir
from compare import same_rows, spark_pdf
from lendscope import jobs
from lendscope.config import DEFAULT
from lendscope.plans import marts, refresh
from lendscope.sources import sinks
from lendscope.sources.schemas import MARTS
from lendscope.sources.tables import Tables

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, sf_dir(ROOT))


def _out():
    return tempfile.mkdtemp(prefix="lendscope-pub-")


def test_snapshot_round_trip_is_exact(spark):
    back = jobs.mart_snapshot_round_trip(spark, sf_dir(ROOT))
    direct = jobs.funnel_monthly(spark, sf_dir(ROOT))
    assert back.schema == MARTS["funnel_monthly"]
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_export_reads_back_as_text(spark):
    back = jobs.export_funnel_table(spark, sf_dir(ROOT))
    expected = sinks.as_text(jobs.funnel_cohort(spark, sf_dir(ROOT)))
    assert back.columns == list(MARTS["funnel_cohort"].names)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert back.where("month = '' or site = ''").count() == 0


def test_export_writes_header_and_blanks(spark):
    df = spark.createDataFrame([("a,b", None, dt.date(2026, 3, 1))], "s string, n bigint, m date")
    path = sinks.export_table(df, os.path.join(_out(), "x"))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "s,n,m"
    assert '"a,b",,2026-03-01' in text


def test_json_rows_parse_to_the_mart(spark):
    rows = jobs.mart_json_rows(spark, sf_dir(ROOT)).collect()
    mart = {(r.site, r.month): r for r in jobs.portfolio_monthly(spark, sf_dir(ROOT)).collect()}
    assert len(rows) == len(mart)
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == ["site", "month", "offered", "offer_usd", "originated", "credit_usd"]
        m = mart[(r.site, r.month)]
        assert obj["month"] == m.month.isoformat()
        assert obj["offered"] == m.offered and obj["originated"] == m.originated
        assert obj["offer_usd"] == pytest.approx(m.offer_usd) and obj["credit_usd"] == pytest.approx(m.credit_usd)


def test_json_rows_keep_nulls(spark):
    df = spark.createDataFrame([("AR", None)], "site string, v double")
    assert json.loads(sinks.to_json_rows(df, ["site"]).first().json) == {"site": "AR", "v": None}


def _published(spark, out, name):
    return sinks.PublishedMart(spark, out, name, MARTS[name]).read()


def test_full_refresh_publishes_each_mart(spark, tables):
    out = _out()
    counts = {r.mart: r.rows for r in refresh.refresh(spark, sf_dir(ROOT), out, DEFAULT).collect()}
    assert set(counts) == set(refresh.MART_BUILDERS)
    for name, build in refresh.MART_BUILDERS.items():
        live = _published(spark, out, name)
        expected = build(tables, DEFAULT)
        assert live.count() == counts[name] == expected.count()
        assert live.exceptAll(expected).count() == 0
        snap = sinks.read_snapshot(
            spark, sinks.PublishedMart(spark, out, name, MARTS[name]).latest().snapshot, MARTS[name]
        )
        assert snap.exceptAll(expected).count() == 0 and snap.count() == counts[name]
    again = {r.mart: r.rows for r in refresh.refresh(spark, sf_dir(ROOT), out, DEFAULT).collect()}
    assert again == counts


def test_restart_finishes_an_interrupted_refresh(spark):
    out = _out()
    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh(spark, sf_dir(ROOT), out, DEFAULT, stop_before=2)
    assert sinks.PublishedMart(spark, out, "funnel_cohort", MARTS["funnel_cohort"]).latest() is None
    first_commit = sinks.PublishedMart(spark, out, "funnel_monthly", MARTS["funnel_monthly"]).latest()
    resumed = {r.mart: r.rows for r in refresh.refresh(spark, sf_dir(ROOT), out, DEFAULT, resume=True).collect()}
    # The completed mart was not recomputed.
    assert sinks.PublishedMart(spark, out, "funnel_monthly", MARTS["funnel_monthly"]).latest().run_id == first_commit.run_id
    clean = {r.mart: r.rows for r in refresh.refresh(spark, sf_dir(ROOT), _out(), DEFAULT).collect()}
    assert resumed == clean


def test_upsert_replaces_recent_months_only(spark, tables):
    out = _out()
    early = DEFAULT.with_as_of(dt.date(2026, 4, 10))
    since = dt.date(2026, 3, 1)
    refresh.upsert_recent_months(spark, sf_dir(ROOT), out, early, since=dt.date(1900, 1, 1))
    merged = refresh.upsert_recent_months(spark, sf_dir(ROOT), out, DEFAULT, since=since)
    expected = marts.funnel_monthly(tables, early).where(f"month < '{since}'").unionByName(
        marts.funnel_monthly(tables, DEFAULT).where(f"month >= '{since}'")
    )
    same_rows(spark_pdf(merged), spark_pdf(expected))
    again = refresh.upsert_recent_months(spark, sf_dir(ROOT), out, DEFAULT, since=since)
    same_rows(spark_pdf(again), spark_pdf(expected))


def test_upsert_drops_stored_rows_without_counterpart(spark):
    out = _out()
    mart = sinks.PublishedMart(spark, out, "m", MARTS["reach_monthly"])
    row = ("AR", dt.date(2026, 3, 1), "fixed", 1, 1, 1)
    old = spark.createDataFrame([row, ("AR", dt.date(2026, 4, 1), "line", 2, 2, 2)], MARTS["reach_monthly"])
    mart.publish(old, dt.date(2026, 4, 10), "test")
    new = spark.createDataFrame([("AR", dt.date(2026, 2, 1), "x", 9, 9, 9)], MARTS["reach_monthly"])
    mart.publish(new, dt.date(2026, 4, 25), "test", replace_from=dt.date(2026, 3, 1))
    assert mart.read().collect() == []


def test_reports_from_snapshots_equal_reports_from_live_marts(spark, tables):
    from lendscope.plans import reports

    out = _out()
    refresh.refresh(spark, sf_dir(ROOT), out, DEFAULT)
    snaps = {
        name: sinks.read_snapshot(spark, sinks.PublishedMart(spark, out, name, MARTS[name]).latest().snapshot, MARTS[name])
        for name in ("funnel_cohort", "portfolio_monthly")
    }
    live_cohort = marts.funnel_cohort(tables, DEFAULT)
    live_portfolio = marts.portfolio_monthly(tables, DEFAULT)
    same_rows(spark_pdf(reports.kpi_summary(snaps["funnel_cohort"])), spark_pdf(reports.kpi_summary(live_cohort)))
    same_rows(
        spark_pdf(reports.penetration(snaps["funnel_cohort"], snaps["portfolio_monthly"])),
        spark_pdf(reports.penetration(live_cohort, live_portfolio)),
    )


def test_resumed_refresh_keeps_no_mart_of_an_earlier_run(spark):
    out, root = _out(), sf_dir("sf0.001")
    refresh.refresh(spark, root, out, DEFAULT)
    first = {name: sinks.PublishedMart(spark, out, name, MARTS[name]).latest().run_id for name in refresh.MART_BUILDERS}
    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh(spark, root, out, DEFAULT, stop_before=1)
    refresh.refresh(spark, root, out, DEFAULT, resume=True)
    second = {name: sinks.PublishedMart(spark, out, name, MARTS[name]).latest().run_id for name in refresh.MART_BUILDERS}
    assert len(set(first.values())) == len(set(second.values())) == 1
    assert set(first.values()) != set(second.values())


def test_export_keeps_white_space(spark):
    df = spark.createDataFrame([("NEW ",), (" x",)], "s string")
    back = sinks.read_export(spark, sinks.export_table(df, os.path.join(_out(), "x")), ["s"])
    assert sorted(r.s for r in back.collect()) == [" x", "NEW "]


def test_rebuilt_reports_replace_the_earlier_ones(spark):
    """The marts hold a few rows made up for the test; no input table exists."""
    from lendscope.plans import reports

    stored, out = _out(), _out()
    with pytest.raises(FileNotFoundError):
        refresh.rebuild_reports(spark, stored, out, DEFAULT)
    day, live = dt.date(2026, 3, 1), {}
    known = dict(site="AR", month=day, product="fixed", segment="2.SMB", stage=5, offered=4, originated=2, views=3, clicks=2, views_all=3)
    for name, schema in MARTS.items():
        live[name] = spark.createDataFrame([tuple(known.get(c) for c in schema.names)], schema)
        sinks.PublishedMart(spark, stored, name, schema).publish(live[name], DEFAULT.as_of, "made up")
    first = {r.report: r.rows for r in refresh.rebuild_reports(spark, stored, out, DEFAULT).collect()}
    assert set(first) == set(reports.REPORTS) - {"format_report"}
    expected = reports.kpi_summary(live["funnel_cohort"])
    table = sinks.PublishedMart(spark, out, "kpi_summary", expected.schema, part_col=None)
    assert table.read().collect() == expected.collect() and first["kpi_summary"] == 1


def test_an_export_is_replaced_when_complete(spark):
    export = sinks.PublishedExport(spark, _out(), "x", MARTS["reach_monthly"])
    for site in ("AR", "BR"):
        rows = spark.createDataFrame([(site, dt.date(2026, 3, 1), "fixed", 1, 1, 1)], MARTS["reach_monthly"])
        export.publish(rows, DEFAULT.as_of, "made up")
    assert [r.site for r in export.read().collect()] == ["BR"]
