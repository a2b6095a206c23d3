"""Continuous quote intake: clean, check, split, export, deliver and classify as requests arrive.

Repeated requests are dropped by the stream's own de-duplication state, so a copy
that arrives in a later batch or after a restart is never processed again.  Each
micro-batch writes its accepted rows, quarantine, payloads, delivery log and
classified outcomes into per-batch folders.  Delivery of a batch is skipped when its
log folder is already complete, so a replayed batch does not post twice; a failure
between posting and logging can still repeat a post, and the submission id sent as
idempotency key lets the receiver drop it.  A failed delivery is logged with a null
status and never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.delivery import classify_replies
from sluice.operators.intake import REQUEST_COLUMNS, check_requests
from sluice.operators.normalize import clean_fields
from sluice.operators.rules import VIOLATION_TYPE
from sluice.operators.transport import LOG_SCHEMA, Transport, deliver
from sluice.plans.delivery import payloads
from sluice.streaming.jobs import COMPACT_EVERY, REQUEST_RANGE, run_until_caught_up, source_stream
from sluice.streaming.state_table import KeyedTable, path_exists

CHECKED_SCHEMA = (
    "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
    f"service string, message string, accepted boolean, reasons {VIOLATION_TYPE}"
)


class IntakeOutputs:
    def __init__(self, out: str):
        self.accepted = KeyedTable(
            f"{out}/accepted", ["submission_id"], CHECKED_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE
        )
        self.quarantine = KeyedTable(
            f"{out}/quarantine", ["submission_id"], CHECKED_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE
        )
        self.payloads = KeyedTable(
            f"{out}/payloads", ["submission_id"], "submission_id bigint, payload string", COMPACT_EVERY,
            bucket_range=REQUEST_RANGE,
        )
        self.log = f"{out}/delivery_log"
        self.outcomes = f"{out}/outcomes"
        self.checkpoint = f"{out}/checkpoint"

    def requests(self, spark: SparkSession) -> DataFrame:
        return self.accepted.read(spark).unionByName(self.quarantine.read(spark))


def stream_quote_intake(
    spark: SparkSession, folder: str, out: str, transport: Transport | None = None,
    file_glob: str | None = None, max_files: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """Run the continuous intake over request files in ``folder``; return accepted and quarantine.

    Without a transport, accepted payloads are exported but not delivered.
    """
    o = IntakeOutputs(out)
    stream = check_requests(
        clean_fields(source_stream(spark, folder, "quote_requests", file_glob, max_files)).dropDuplicates(
            ["submission_id"]
        )
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        batch = df.persist()
        try:
            o.accepted.write(batch.filter("accepted"), batch_id)
            o.quarantine.write(batch.filter(~F.col("accepted")), batch_id)
            sent = payloads(batch.filter("accepted").select(*REQUEST_COLUMNS))
            o.payloads.write(sent, batch_id)
            if transport is None:
                return
            log_folder = f"{o.log}/batch_id={batch_id}"
            if not path_exists(spark, f"{log_folder}/_SUCCESS"):
                deliver(spark.read.parquet(f"{o.payloads.path}/batch_id={batch_id}"), transport, partitions).write.mode(
                    "overwrite"
                ).parquet(log_folder)
            classify_replies(spark.read.schema(LOG_SCHEMA).parquet(log_folder)).write.mode("overwrite").parquet(
                f"{o.outcomes}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    run_until_caught_up(stream, on_batch, o.checkpoint, mode="append")
    return o.requests(spark)
