"""Approximate reports against exact answers, within their stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.text import utc_day, utf16_units
from sluice.plans import intake, viewport
from sluice.plans.inputs import normalized
from sluice.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _within(pairs, tight=0.05, loose=0.15, share=0.95):
    errors = [abs(a - e) / e for a, e in pairs if e]
    assert errors
    assert max(errors) <= loose
    assert sum(err <= tight for err in errors) >= share * len(errors)


def test_distinct_submitters(spark, root):
    exact = {
        r.day: (r.users, r.requests)
        for r in read_table(spark, root, "quote_requests")
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count_distinct("user_id").alias("users"), F.count_distinct("submission_id").alias("requests"))
        .filter("users > 0")
        .collect()
    }
    got = {r.day: (r.submitters, r.requests) for r in intake.approx_distinct_submitters_daily(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(got[d][1] == exact[d][1] for d in got)
    _within([(got[d][0], exact[d][0]) for d in got])


def test_daily_item_viewers(spark, root):
    exact = {
        (r.day, r.item): r.n
        for r in read_table(spark, root, "viewport_events")
        .groupBy(utc_day("ts").alias("day"), "item").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    got = {(r.day, r.item): r.viewers for r in viewport.approx_daily_item_viewers(spark, root).collect()}
    assert set(got) == set(exact)
    _within([(got[k], exact[k]) for k in got])


def _rank_ok(values, got, q):
    """``got`` occurs in ``values`` and its rank is within 0.01 n of q n."""
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_message_length_quantiles(spark, root):
    lengths = {}
    for r in normalized(spark, root).select("service", utf16_units("message").alias("u")).collect():
        lengths.setdefault(r.service, []).append(r.u)
    for r in intake.approx_message_length_quantiles(spark, root).collect():
        vals = lengths[r.service]
        assert r.requests == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vals, int(got), q), (r.service, q, got)


def test_scroll_depth_quantiles(spark, root):
    depths = {}
    rows = (
        read_table(spark, root, "viewport_events")
        .groupBy(utc_day("ts").alias("day"), "user_id").agg(F.max("value").alias("d")).collect()
    )
    for r in rows:
        depths.setdefault(r.day, []).append(r.d)
    for r in viewport.approx_scroll_depth_quantiles(spark, root).collect():
        vals = depths[r.day]
        assert r.users == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q), (r.day, q, got)
