"""Neighbour scans per key, with hot keys split into time chunks, against a brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators.ordered import numbered, previous_values


def _events(n_hot=400, n_cold=60, seed=7):
    # Made-up readings: one key holds most rows and spans many hours; ties in ts
    # are broken by seq.
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for key, n in ((1, n_hot), (2, n_cold), (3, 1)):
        for _ in range(n):
            seq += 1
            ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 30))
            rows.append((key, ts, seq, float(rnd.randrange(-5, 400)), rnd.random() < 0.4))
    rnd.shuffle(rows)
    return rows


def _brute(rows, direction, only_flag):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        seq = rs if direction == "previous" else list(reversed(rs))
        last = None
        for r in seq:
            out[r[2]] = last
            if not only_flag or r[4]:
                last = r[3]
    return out


@pytest.mark.parametrize("direction", ["previous", "next"])
@pytest.mark.parametrize("only_flag", [False, True])
@pytest.mark.parametrize("hot_rows", [10, 10_000_000])
def test_previous_values_matches_brute_force(spark, direction, only_flag, hot_rows):
    rows = _events()
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, seq bigint, v double, flag boolean")
    got = previous_values(
        df, ["k"], ["ts", "seq"], ["v"], only_from=F.col("flag") if only_flag else None,
        direction=direction, prefix="n_", hot_rows=hot_rows, chunk_micros=3_600_000_000,
    )
    result = {r.seq: r.n_v for r in got.collect()}
    assert result == _brute(rows, direction, only_flag)
    assert got.count() == len(rows)


def test_numbers_run_through_all_parts(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, seq bigint, v double, flag boolean")
    expected = {r[2]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])), 1)}
    assert {r.seq: r.position for r in numbered(df, ["ts", "seq"]).collect()} == expected
