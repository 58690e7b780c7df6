"""Scalar column helpers on single values made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from lendscope.functions import columns
from lendscope.plans import reports


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_json_with_text_after_the_object_has_no_scalars(spark):
    read = lambda text: value(spark, columns.json_scalar(F.lit(text), "$.a"))
    assert [read(t) for t in ('{"a":"b"}', '{"a":"b"} x', '{"a":"b"},{"a":"c"}', '{"a":"b', None)] == ["b", None, None, None, None]


def test_json_comparison_equals_the_scalar(spark):
    found = [value(spark, columns.json_scalar_is(F.lit(text), "$.a", "b")) for text in ('{"a":"b"}', '{"a":"c"}', '{"a":"b"} x', '{"a":"b', None)]
    assert [bool(f) for f in found] == [True, False, False, False, False]


def test_last_day_of_a_month(spark):
    days = [dt.date(2024, 2, 1), dt.date(2025, 2, 28), None]
    assert [value(spark, columns.month_end(F.lit(d).cast("date"))) for d in days] == [dt.date(2024, 2, 29), dt.date(2025, 2, 28), None]


def test_labels_lose_their_rank(spark):
    assert [value(spark, columns.strip_rank_prefix(F.lit(s))) for s in ("2.SMB", "10.BIG SELLERS", "SMB 2.0", None)] == ["SMB", "BIG SELLERS", "SMB 2.0", None]


def test_clamped_share_keeps_null(spark):
    assert [value(spark, columns.round_clamp(F.lit(x).cast("double"))) for x in (None, 12.5, 130.0)] == [None, 13.0, 100.0]


def test_unit_fits_the_rounded_number(spark):
    shown = [value(spark, reports._abbrev(F.lit(float(x)))) for x in (999, 1000, 999_949, 999_999, 1_500_000)]
    assert shown == ["999", "1.0K", "999.9K", "1.0M", "1.5M"]


def test_payloads_must_be_one_json_object(spark):
    from test_marts_cases import frame, view
    from lendscope.plans.quality import validate_events

    day = dt.date(2026, 3, 1)
    payloads = ['{"a":1}', None, '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "{", ""]
    events = frame(spark, "page_events", [view(i, "7", "AR", day) | {"payload": p} for i, p in enumerate(payloads)])
    clean, quarantine = validate_events(events)
    assert {r.event_id for r in clean.collect()} == {0, 1}
    assert quarantine.count() == 6
