"""The text archive of requests: exact values, reruns, single days and broken lines."""

import datetime as dt
import os

import pytest

from sluice.plans.archive import quarantined_lines, restore_archive, write_archive
from sluice.sources.tables import QUOTE_REQUESTS


@pytest.fixture
def requests(spark):
    day = dt.datetime(2026, 3, 1, 23, 59, 59, 999_999)
    values = [None, "", "  \t", "a\r\nb \x00\x7f", '"\\u00e9\\ é 😀"', "x" * 50_000]  # made up to be hard to write
    rows = [(i, day + dt.timedelta(microseconds=i), None if i % 2 else 2**62, v, v, v, v, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[:2], QUOTE_REQUESTS)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_round_trip_and_reruns(spark, requests, scratch):
    archive, out = f"{scratch}/archive", f"{scratch}/out"
    for part in (requests, requests, requests.where("ts >= '2026-03-02'")):
        write_archive(part, archive)
        assert _rows(restore_archive(spark, archive, out)) == _rows(requests.distinct())
    assert sorted(d for d in os.listdir(archive) if "=" in d) == ["day=2026-03-01", "day=2026-03-02"]
    first = restore_archive(spark, archive, out, day="2026-03-01")
    assert _rows(first) == _rows(requests.distinct().where("ts < '2026-03-02'"))
    assert quarantined_lines(spark, out).count() == 0


def test_broken_lines_are_kept_apart(spark, requests, scratch):
    archive, out = f"{scratch}/archive", f"{scratch}/out"
    write_archive(requests, archive)
    broken = ['{"submission_id":1', "", '{"submission_id":"7"}']  # deliberately broken, made up
    with open(f"{archive}/day=2026-03-01/more.txt", "w") as f:
        f.write("\n".join(broken) + "\n")
    assert _rows(restore_archive(spark, archive, out)) == _rows(requests.distinct())
    found = quarantined_lines(spark, out).collect()
    assert sorted(r.line for r in found) == sorted(broken) and all(r.file.endswith("more.txt") for r in found)
