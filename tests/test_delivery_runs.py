"""Delivery runs with an in-process receiver: each payload is posted once and logged."""

import os

from pyspark.sql import functions as F

from sluice.operators.delivery import classify_deliveries, pending
from sluice.operators.transport import deliver
from sluice.plans import inputs
from sluice.plans.resend import deliver_payloads, resend_pending_deliveries
from sluice.sources.tables import read_table


class FlakyReceiver:
    """Made-up receiver replies: every third post fails in transport, every fifth is rejected."""

    def post(self, submission_id, payload):
        if submission_id % 3 == 0:
            raise OSError("connection reset")
        if submission_id % 5 == 0:
            return 200, '{"result":"error","error":"sheet is locked"}'
        return 200, '{"result":"success"}'


def test_deliver_logs_every_attempt(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    log = deliver_payloads(spark, root, FlakyReceiver(), f"{scratch}/log", partitions=3)
    accepted = inputs.accepted(spark, root)
    assert log.count() == accepted.count()
    assert log.select("submission_id").distinct().count() == log.count()
    failed = log.filter(F.col("status").isNull())
    assert failed.count() == accepted.filter(F.col("submission_id") % 3 == 0).count()
    assert failed.filter(F.col("body").isNotNull()).count() == 0


def test_resend_posts_only_pending(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    before = pending(
        inputs.accepted(spark, root).select("submission_id", "ts", "user_id", "service"),
        classify_deliveries(read_table(spark, root, "delivery_log")),
    )
    still = resend_pending_deliveries(spark, root, FlakyReceiver(), f"{scratch}/log", partitions=2)
    sent = spark.read.parquet(f"{scratch}/log")
    assert sent.count() == before.count()
    ids = {r.submission_id for r in before.collect()}
    expected_still = {i for i in ids if i % 3 == 0 or i % 5 == 0}
    assert {r.submission_id for r in still.collect()} == expected_still


def test_deliver_empty_input(spark):
    empty = spark.createDataFrame([], "submission_id bigint, payload string")
    assert deliver(empty, FlakyReceiver()).count() == 0
