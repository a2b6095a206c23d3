"""Streams restarted from their checkpoints end equal to the batch jobs over all input."""

import os

import pytest
from pyspark.sql import functions as F

from compare import canonical_rows, spark_rows
from sluice.operators.delivery import classify_deliveries, final_status, pending
from sluice.operators.intake import check_requests
from sluice.operators.localization import latest_language
from sluice.operators.normalize import normalize_quotes
from sluice.plans.field_checks import checked_events, open_errors
from sluice.plans.lines import process_lines
from sluice.plans.viewport import first_seen, threshold_flags
from sluice.sources.intake_lines import first_line_per_request, parse_lines
from sluice.sources.tables import read_table
from sluice.streaming import jobs
from sluice.streaming.intake import stream_quote_intake


def same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    assert canonical_rows(spark_rows(a), cols) == canonical_rows(spark_rows(b.select(*cols)), cols)


def arrive_in_two_runs(spark, table_df, folder, run, order_by="ts"):
    """Later rows arrive first, then the rest plus copies of some rows, with a restart between."""
    late, early = table_df.randomSplit([0.6, 0.4], seed=11)
    late.orderBy(F.col(order_by).desc()).repartition(3).write.mode("append").parquet(folder)
    run()
    early.unionByName(late.limit(25)).repartition(2).write.mode("append").parquet(folder)
    return run()


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_stream_latest_language(spark, odd, scratch):
    src = read_table(spark, odd, "language_choices")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in", lambda: jobs.stream_latest_language(spark, f"{scratch}/in", f"{scratch}/out", max_files=1)
    )
    same(out, latest_language(src))


def test_stream_first_seen(spark, odd, scratch):
    src = read_table(spark, odd, "viewport_events")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in", lambda: jobs.stream_first_seen(spark, f"{scratch}/in", f"{scratch}/out", max_files=2)
    )
    same(out, first_seen(src))


def test_stream_open_field_errors(spark, odd, scratch):
    src = read_table(spark, odd, "field_checks")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in", lambda: jobs.stream_open_field_errors(spark, f"{scratch}/in", f"{scratch}/out", max_files=1)
    )
    same(out, open_errors(checked_events(src)))


def test_stream_delivery_status(spark, odd, scratch):
    src = read_table(spark, odd, "delivery_log")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in", lambda: jobs.stream_delivery_status(spark, f"{scratch}/in", f"{scratch}/out", max_files=1)
    )
    same(out, final_status(classify_deliveries(src)))


def test_stream_hourly_accepted(spark, odd, scratch):
    from sluice.functions.text import utc_hour

    src = read_table(spark, odd, "quote_requests")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in", lambda: jobs.stream_hourly_accepted(spark, f"{scratch}/in", f"{scratch}/out", max_files=1)
    )
    expected = (
        check_requests(normalize_quotes(src)).filter("accepted")
        .groupBy(utc_hour("ts").alias("hour"), "service").agg(F.count(F.lit(1)).alias("accepted"))
    )
    same(out, expected)


def test_stream_pending_quotes(spark, odd, scratch):
    reqs = read_table(spark, odd, "quote_requests")
    log = read_table(spark, odd, "delivery_log")
    # Replies arrive first, then requests and the remaining replies.
    log.write.mode("append").parquet(f"{scratch}/log")
    run = lambda: jobs.stream_pending_quotes(spark, f"{scratch}/req", f"{scratch}/log", f"{scratch}/out", max_files=2)
    out = arrive_in_two_runs(spark, reqs, f"{scratch}/req", run)
    acc = check_requests(normalize_quotes(reqs)).filter("accepted").select("submission_id", "ts", "user_id", "service")
    same(out, pending(acc, classify_deliveries(log)).select("submission_id", "ts", "user_id", "service", "attempts"))


def test_stream_threshold_flags(spark, odd, scratch):
    src = read_table(spark, odd, "viewport_events")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in",
        lambda: jobs.stream_threshold_flags(
            spark, f"{scratch}/in", f"{scratch}/out", max_files=2, compact_every=2, hot_rows=50
        ),
    )
    same(out, threshold_flags(src.dropDuplicates(["seq"])))


class Recorder:
    """An in-process receiver: every post succeeds and is counted."""

    def post(self, submission_id, payload):
        return 200, '{"result":"success"}'


def test_stream_quote_intake(spark, odd, scratch):
    src = read_table(spark, odd, "quote_requests")
    out = arrive_in_two_runs(
        spark, src, f"{scratch}/in",
        lambda: stream_quote_intake(spark, f"{scratch}/in", f"{scratch}/out", Recorder(), max_files=1),
    )
    expected = check_requests(normalize_quotes(src))
    same(out, expected)
    log = spark.read.parquet(f"{scratch}/out/delivery_log")
    # Each accepted request was posted exactly once, across batches and the restart.
    assert log.count() == expected.filter("accepted").count()
    assert log.select("submission_id").distinct().count() == log.count()


def test_file_intake_runs_each_line_once(spark, odd, scratch):
    lines = read_table(spark, odd, "intake_lines")
    out = arrive_in_two_runs(
        spark, lines, f"{scratch}/in", lambda: process_lines(spark, f"{scratch}/in", f"{scratch}/out", max_files=1),
        order_by="line_id",
    )
    first = first_line_per_request(parse_lines(lines)).drop("line_id")
    same(out, check_requests(normalize_quotes(first)))
    bad = spark.read.parquet(f"{scratch}/out/unparseable").select("line_id").distinct().count()
    assert bad == parse_lines(lines).filter(~F.col("valid")).count()
