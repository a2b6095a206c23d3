"""Delivery runs: post accepted payloads, or resend the pending ones, and log the replies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.delivery import LOG_COLUMNS, classify_deliveries, pending
from sluice.operators.transport import Transport, deliver, write_log
from sluice.plans import inputs
from sluice.plans.delivery import payloads, resend_batch
from sluice.sources.tables import SCHEMAS, read_table


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All attempts appended under ``log_path`` by earlier runs (empty if none yet)."""
    try:
        return spark.read.parquet(log_path).select(*LOG_COLUMNS)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], SCHEMAS["delivery_log"])
        raise


def deliver_payloads(
    spark: SparkSession, root: str, transport: Transport, log_path: str, partitions: int | None = None
) -> DataFrame:
    """Post every accepted request's payload once and log each reply; return this run's log rows."""
    run_id = uuid.uuid4().hex
    folder = write_log(deliver(payloads(inputs.accepted(spark, root)), transport, partitions), log_path, run_id)
    return spark.read.parquet(folder).select(*LOG_COLUMNS)


def resend_pending_deliveries(
    spark: SparkSession, root: str, transport: Transport, log_path: str, partitions: int | None = None
) -> DataFrame:
    """Resend every pending accepted request once, append the replies, and return what is still pending.

    The stored ``delivery_log`` and the replies appended under ``log_path`` together
    are the log; pending is computed from it before and after the run.
    """
    stored = read_table(spark, root, "delivery_log")
    acc = inputs.accepted(spark, root)
    batch = resend_batch(acc, classify_deliveries(stored.unionByName(read_log(spark, log_path))))
    write_log(deliver(batch, transport, partitions), log_path, uuid.uuid4().hex)
    full_log = stored.unionByName(read_log(spark, log_path))
    return pending(acc.select("submission_id", "ts", "user_id", "service"), classify_deliveries(full_log)).select(
        "submission_id", "ts", "user_id", "service", F.col("attempts")
    )
