"""Runs of rows against plain loops, with every history cut into many parts."""

import datetime as dt
import os
import random

from sluice.operators.delivery import outages
from sluice.operators.runs import with_run_start
from sluice.plans.visits import page_flow, visitor_sessions

START = dt.datetime(2026, 3, 1)


def test_run_starts(spark):
    rng = random.Random(2)
    rows = [(k, START + dt.timedelta(minutes=rng.choice([10, 30, 31]) * rng.randrange(60)), i) for i in range(400) for k in (1, 2)]
    rows = [r for r in rows if r[0] == 1 or r[2] < 9]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, seq bigint")
    expected, last = {}, {}
    for k, ts, seq in sorted(rows):
        start = last[k][1] if k in last and ts - last[k][0] <= dt.timedelta(minutes=30) else ts
        last[k] = ts, start
        expected[k, seq] = start
    for hot_rows in (20, 10_000):
        got = with_run_start(df, "k", ["ts", "seq"], 1800, hot_rows=hot_rows, chunk_micros=3_600_000_000).collect()
        assert {(r.k, r.seq): r.start_ts for r in got} == expected


def test_outage_across_parts(spark):
    # Made-up attempts every ten minutes; the receiver is away for five hours, and at the end.
    rows = []
    for i in range(60):
        away = 10 <= i < 40 or i >= 58
        rows += [(i % 7, START + dt.timedelta(minutes=10 * i), "connection_error" if away or j else "server_error") for j in range(2)]
    df = spark.createDataFrame(rows, "submission_id bigint, ts timestamp, outcome string")
    at = lambda i: START + dt.timedelta(minutes=10 * i)
    expected = [(at(10), at(39), 60, 7, at(40), 18000.0), (at(58), at(59), 4, 2, None, None)]
    for width in (1_800_000_000, 3_600_000_000, 10**15):
        assert sorted(map(tuple, outages(df, width).collect())) == expected
    assert outages(df.limit(0)).count() == 0


def test_visits_do_not_depend_on_the_parts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    for job in (visitor_sessions, page_flow):
        whole, cut = (sorted(map(str, job(spark, folder, **how).collect())) for how in ({}, {"hot_rows": 5, "chunk_micros": 600_000_000}))
        assert whole == cut
