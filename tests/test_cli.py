"""The command line runs a job to Parquet and runs a resumable refresh."""

import datetime as dt
import os
import tempfile

import pytest
from datadirs import sf_dir
from lendscope.__main__ import main
from lendscope.config import DEFAULT
from lendscope.plans import refresh
from lendscope.sources import sinks
from lendscope.sources.schemas import MARTS


def test_run_writes_a_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lendscope-cli-"), "kpi")
    main(["run", "kpi_summary", "--tables", sf_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert "cvr" in written.columns and written.count() > 0


def test_resume_finishes_an_interrupted_refresh_and_repeats_a_finished_one(spark):
    out = tempfile.mkdtemp(prefix="lendscope-cli-refresh-")
    mart = sinks.PublishedMart(spark, out, "funnel_monthly", MARTS["funnel_monthly"])
    with pytest.raises(refresh.RefreshInterrupted):
        refresh.refresh(spark, sf_dir("sf0.001"), out, DEFAULT.with_as_of(dt.date(2026, 4, 25)), stop_before=2)
    first = mart.latest()
    resume = ["refresh", "--tables", sf_dir("sf0.001"), "--out", out, "--as-of", "2026-04-25", "--resume"]
    main(resume)
    last = sinks.PublishedMart(spark, out, "portfolio_monthly", MARTS["portfolio_monthly"]).latest()
    assert first.run_id == mart.latest().run_id == last.run_id and first.as_of == "2026-04-25"
    main(resume)  # the inputs may have changed since
    assert mart.latest().run_id != first.run_id


def test_catalog_tables_give_the_same_result(spark):
    from lendscope import jobs
    from lendscope.sources.schemas import INPUTS

    root = sf_dir("sf0.001")
    for name in INPUTS:
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).createOrReplaceTempView(name)
    from_catalog = jobs.offer_conversion_summary(spark, "catalog:")
    from_files = jobs.offer_conversion_summary(spark, root)
    assert from_catalog.count() > 0
    assert from_catalog.exceptAll(from_files).count() == 0 and from_files.exceptAll(from_catalog).count() == 0


def test_report_from_published_marts(spark):
    from compare import same_rows, spark_pdf
    from lendscope import jobs

    marts_dir = tempfile.mkdtemp(prefix="lendscope-cli-marts-")
    main(["refresh", "--tables", sf_dir("sf0.001"), "--out", marts_dir, "--as-of", "2026-04-25"])
    for name in ("penetration", "funnel_steps"):
        out = os.path.join(tempfile.mkdtemp(prefix="lendscope-cli-report-"), name)
        main(["report", name, "--marts", marts_dir, "--out", out])
        same_rows(spark_pdf(spark.read.parquet(out)), spark_pdf(getattr(jobs, name)(spark, sf_dir("sf0.001"))))
