"""Structured Streaming jobs that keep keyed state tables equal to their batch results.

Every job reads a folder of Parquet files of one table as a stream with the table's
fixed schema, keeps its state in Spark's state store (RocksDB under the recommended
settings), and writes the changed keys of each micro-batch into a ``KeyedTable``.
Checkpoints and tables live under the job's folder, so a job stopped at any point
resumes from its checkpoint without losing or repeating input.

The results do not depend on arrival order: every state is a ``max``/``min`` of a
``(ts, seq)`` struct or a count over de-duplicated rows, none of which needs a
watermark.  State therefore grows with the number of keys, as the stored preference
of a visitor never expires.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import utc_hour
from sluice.operators.delivery import LOG_COLUMNS, classify_replies
from sluice.operators.intake import check_requests
from sluice.operators.normalize import clean_fields
from sluice.plans.field_checks import KEYS as FIELD_KEYS, checked_events
from sluice.operators.localization import latest_language
from sluice.plans.viewport import first_seen, threshold_flags
from sluice.plans.sql_fragments import (
    ATTEMPT_STATS,
    CLASSIFIED,
    FIELD_CTES,
    FIRST_SEEN,
    FLAGS,
    INTAKE_CTES,
    LATEST,
)
from sluice.plans.sql_fragments import hour as _hour
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder
from sluice.sources.tables import SCHEMAS
from sluice.streaming.state_table import KeyedTable


# Every this many micro-batches, a state table also writes a snapshot of its rows.
COMPACT_EVERY = 50
# Tables of requests keep this many successive ids together: ids follow arrival, so new
# requests leave older ranges, and their snapshots, as they are.
REQUEST_RANGE = 1 << 22


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Fix the number of state partitions, which a query keeps from its first run."""
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def source_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Files of ``table`` arriving in ``folder`` as a stream.

    ``file_glob`` selects files, or folders of part files, inside ``folder``; nothing
    that matches is an error, not an empty stream.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if file_glob:
        folder = f"{folder.rstrip('/')}/{file_glob}"
        spark.read.schema(SCHEMAS[table]).parquet(folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "update",
    state_partitions: int | None = None,
) -> None:
    """Process everything available now, in micro-batches, then stop.

    The same query started with a processing-time trigger runs continuously; this
    form is what a scheduled job or a restart uses.
    """
    spark = stream.sparkSession
    with _state_partitions(spark, state_partitions):
        q = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


# ---------------------------------------------------------------- latest language

LANGUAGE_STATE = "user_id bigint, lang string, ts timestamp, seq bigint"


def latest_language_updates(choices: DataFrame) -> DataFrame:
    """The batch reduction of saved languages; on a stream it runs as a stateful aggregate."""
    return latest_language(choices)


def stream_latest_language(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
    max_files: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Keep each user's saved language current; a late, older choice never wins."""
    table = KeyedTable(f"{out}/state", ["user_id"], LANGUAGE_STATE, compact_every=COMPACT_EVERY)
    stream = latest_language_updates(source_stream(spark, folder, "language_choices", file_glob, max_files))
    run_until_caught_up(stream, lambda df, b: table.write(df, b), f"{out}/checkpoint", state_partitions=state_partitions)
    return table.read(spark)


# ---------------------------------------------------------------- first seen

FIRST_SEEN_STATE = "user_id bigint, item string, first_ts timestamp, first_seq bigint"


def stream_first_seen(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
    max_files: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Keep first-seen times current; a late event with an earlier time corrects them."""
    table = KeyedTable(f"{out}/state", ["user_id", "item"], FIRST_SEEN_STATE, compact_every=COMPACT_EVERY)
    stream = first_seen(source_stream(spark, folder, "viewport_events", file_glob, max_files))
    run_until_caught_up(stream, lambda df, b: table.write(df, b), f"{out}/checkpoint", state_partitions=state_partitions)
    return table.read(spark)


# ---------------------------------------------------------------- open field errors

OPEN_ERRORS_STATE = "record_id bigint, field string, code string, last_ts timestamp, last_seq bigint"


def stream_open_field_errors(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
    max_files: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Keep the set of fields in error current; a field that clears leaves the table."""
    table = KeyedTable(f"{out}/state", FIELD_KEYS, OPEN_ERRORS_STATE, compact_every=COMPACT_EVERY)
    pos = F.struct("ts", "seq")
    stream = (
        checked_events(source_stream(spark, folder, "field_checks", file_glob, max_files))
        .groupBy(*FIELD_KEYS)
        .agg(
            F.max(F.when(F.col("kind") == "blur", pos)).alias("last_blur"),
            F.max(F.when(~F.col("invalid"), pos)).alias("last_valid"),
            F.max(F.struct("ts", "seq", "code")).alias("last"),
        )
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        is_open = F.col("last_blur").isNotNull() & (
            F.col("last_valid").isNull() | (F.col("last_blur") > F.col("last_valid"))
        )
        rows = df.select(
            *FIELD_KEYS, F.col("last.code").alias("code"), F.col("last.ts").alias("last_ts"),
            F.col("last.seq").alias("last_seq"), is_open.alias("_open"),
        )
        table.write(rows, batch_id, deleted=~F.col("_open"))

    run_until_caught_up(stream, on_batch, f"{out}/checkpoint", state_partitions=state_partitions)
    return table.read(spark)


# ---------------------------------------------------------------- delivery status

DELIVERY_STATE = (
    "submission_id bigint, state string, attempts bigint, first_ts timestamp, "
    "last_ts timestamp, first_success_ts timestamp"
)


def stream_delivery_status(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
    max_files: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Classify replies as they are logged and keep each submission's delivery state."""
    from sluice.operators.delivery import attempt_stats

    table = KeyedTable(f"{out}/state", ["submission_id"], DELIVERY_STATE, COMPACT_EVERY, bucket_range=REQUEST_RANGE)
    attempts = classify_replies(
        source_stream(spark, folder, "delivery_log", file_glob, max_files).dropDuplicates(list(LOG_COLUMNS))
    )
    stream = attempt_stats(attempts).select(
        "submission_id", "state", "attempts", "first_ts", "last_ts", "first_success_ts"
    )
    run_until_caught_up(stream, lambda df, b: table.write(df, b), f"{out}/checkpoint", state_partitions=state_partitions)
    return table.read(spark)


# ---------------------------------------------------------------- hourly accepted

HOURLY_STATE = "hour timestamp, service string, accepted bigint"


def stream_hourly_accepted(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
    max_files: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Hourly accepted requests per service; a late row updates the hour of its own ts."""
    table = KeyedTable(f"{out}/state", ["hour", "service"], HOURLY_STATE, compact_every=COMPACT_EVERY)
    checked = check_requests(
        clean_fields(source_stream(spark, folder, "quote_requests", file_glob, max_files)).dropDuplicates(
            ["submission_id"]
        )
    )
    stream = (
        checked.filter("accepted")
        .groupBy(utc_hour("ts").alias("hour"), "service")
        .agg(F.count(F.lit(1)).alias("accepted"))
    )
    run_until_caught_up(stream, lambda df, b: table.write(df, b), f"{out}/checkpoint", state_partitions=state_partitions)
    return table.read(spark)


# ---------------------------------------------------------------- pending quotes

PENDING_STATE = "submission_id bigint, ts timestamp, user_id bigint, service string, attempts bigint"


def stream_pending_quotes(
    spark: SparkSession, requests_folder: str, log_folder: str, out: str,
    requests_glob: str | None = None, log_glob: str | None = None,
    max_files: int | None = None, state_partitions: int | None = None,
) -> DataFrame:
    """Keep accepted but undelivered requests current while requests and replies stream in.

    Both streams are unioned into one keyed aggregate per submission, so a success
    that arrives before its request still clears it.
    """
    table = KeyedTable(f"{out}/state", ["submission_id"], PENDING_STATE, COMPACT_EVERY, bucket_range=REQUEST_RANGE)
    reqs = check_requests(
        clean_fields(source_stream(spark, requests_folder, "quote_requests", requests_glob, max_files))
    ).select(
        "submission_id", F.lit("request").alias("source"), "ts", "user_id", "service", "accepted",
        F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("body"),
        F.lit(None).cast("string").alias("outcome"),
    )
    log = classify_replies(source_stream(spark, log_folder, "delivery_log", log_glob, max_files)).select(
        "submission_id", F.lit("log").alias("source"), "ts", F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("string").alias("service"), F.lit(None).cast("boolean").alias("accepted"),
        "status", "body", "outcome",
    )
    # A request is identified by its id (copies are identical); a log row by all its columns.
    events = reqs.unionByName(log).dropDuplicates(["source", "submission_id", "ts", "status", "body"])
    is_req, is_log = F.col("source") == "request", F.col("source") == "log"
    stream = events.groupBy("submission_id").agg(
        F.max(F.when(is_req, F.struct("ts", "user_id", "service", "accepted"))).alias("req"),
        F.count(F.when(is_log, 1)).alias("attempts"),
        F.max(F.when(is_log, F.col("outcome") == "success")).alias("delivered"),
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        keep = F.col("req").isNotNull() & F.col("req.accepted") & ~F.coalesce("delivered", F.lit(False))
        rows = df.select(
            "submission_id", F.col("req.ts").alias("ts"), F.col("req.user_id").alias("user_id"),
            F.col("req.service").alias("service"), "attempts", keep.alias("_keep"),
        )
        table.write(rows, batch_id, deleted=~F.coalesce("_keep", F.lit(False)))

    run_until_caught_up(stream, on_batch, f"{out}/checkpoint", state_partitions=state_partitions)
    return table.read(spark)


# ---------------------------------------------------------------- threshold flags

FLAGS_STATE = (
    "seq bigint, user_id bigint, ts timestamp, value double, previous double, above boolean, rising boolean"
)


def stream_threshold_flags(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
    max_files: int | None = None, compact_every: int = COMPACT_EVERY, **scan,
) -> DataFrame:
    """Header flags of readings as they arrive; a late reading corrects its successor.

    Each micro-batch recomputes the flags of the users it touches from their stored
    readings plus the new ones, and writes only rows that are new or changed.  Readings are
    stored by user, so only the buckets of these users are read.
    """
    table = KeyedTable(f"{out}/state", ["seq"], FLAGS_STATE, compact_every, bucket_by=["user_id"])

    def on_batch(df: DataFrame, batch_id: int) -> None:
        new = df.select("seq", "user_id", "ts", "value").dropDuplicates(["seq"])
        users = new.select("user_id").distinct()
        stored = table.read(spark, before=batch_id, only=users)
        readings = stored.select("seq", "user_id", "ts", "value").unionByName(new).dropDuplicates(["seq"])
        flags = threshold_flags(readings, **scan)
        old = stored.select(
            "seq", F.col("previous").alias("_old_prev"), F.col("rising").alias("_old_rising")
        )
        changed = flags.join(old, "seq", "left").filter(
            F.col("_old_prev").isNull() | (F.col("_old_prev") != F.col("previous"))
            | (F.col("_old_rising") != F.col("rising"))
        )
        table.write(changed.drop("_old_prev", "_old_rising"), batch_id)

    stream = source_stream(spark, folder, "viewport_events", file_glob, max_files)
    run_until_caught_up(stream, on_batch, f"{out}/checkpoint", mode="append")
    return table.read(spark)


# ---------------------------------------------------------------- (spark, root) forms


def dataset_glob(table: str) -> str:
    """Pattern of a stored table, be it one file or a folder of part files.

    A streaming source lists what a pattern matches but refuses the path of a single
    file, so the last letter is written as a pattern.
    """
    return f"{table}.parque[t]"


def latest_language_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_latest_language(spark, root, new_run_folder(spark, "stream_latest_language"), dataset_glob("language_choices"))


def first_seen_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_first_seen(spark, root, new_run_folder(spark, "stream_first_seen"), dataset_glob("viewport_events"))


def open_field_errors_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_open_field_errors(spark, root, new_run_folder(spark, "stream_open_field_errors"), dataset_glob("field_checks"))


def delivery_status_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_delivery_status(spark, root, new_run_folder(spark, "stream_delivery_status"), dataset_glob("delivery_log"))


def hourly_accepted_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_hourly_accepted(spark, root, new_run_folder(spark, "stream_hourly_accepted"), dataset_glob("quote_requests"))


def pending_quotes_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_pending_quotes(
        spark, root, root, new_run_folder(spark, "stream_pending_quotes"),
        dataset_glob("quote_requests"), dataset_glob("delivery_log"),
    )


def threshold_flags_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_threshold_flags(spark, root, new_run_folder(spark, "stream_threshold_flags"), dataset_glob("viewport_events"))


# Reference SQL (DuckDB): each stream's final table equals a batch statement -----

STREAM_LATEST_LANGUAGE_SQL = _with([("latest", LATEST)], "SELECT * FROM latest")

STREAM_FIRST_SEEN_SQL = _with([("first_seen", FIRST_SEEN)], "SELECT * FROM first_seen")

STREAM_OPEN_FIELD_ERRORS_SQL = _with(FIELD_CTES, "SELECT * FROM open_errors")

STREAM_DELIVERY_STATUS_SQL = _with(
    [("classified", CLASSIFIED), ("stats", ATTEMPT_STATS)],
    "SELECT submission_id, state, attempts, first_ts, last_ts, first_success_ts FROM stats",
)

STREAM_HOURLY_ACCEPTED_SQL = _with(
    INTAKE_CTES,
    f"SELECT {_hour('ts')} AS hour, service, count(*) AS accepted FROM checked WHERE accepted GROUP BY ALL",
)

STREAM_PENDING_QUOTES_SQL = _with(
    INTAKE_CTES + [("classified", CLASSIFIED), ("stats", ATTEMPT_STATS)],
    """
SELECT c.submission_id, c.ts, c.user_id, c.service, coalesce(s.attempts, 0) AS attempts
FROM checked c LEFT JOIN stats s USING (submission_id)
WHERE c.accepted AND s.first_success_ts IS NULL
""",
)

STREAM_THRESHOLD_FLAGS_SQL = _with([("flags", FLAGS)], "SELECT * FROM flags")

STREAM_QUOTE_INTAKE_SQL = _with(INTAKE_CTES, "SELECT * FROM checked")
