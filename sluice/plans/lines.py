"""File-channel jobs: parse intake lines, report their lateness, and run the full intake.

``intake_lines_to_requests`` processes each line once: its stream checkpoints record
which input files were handled, so a rerun or a restart after a failure only reads
new files.  A request keeps the line with the least ``line_id`` even when that line
arrives in a later run: the least line per request lives in the stream's state and
requests are upserted into keyed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import seconds_between, utc_day
from sluice.operators.intake import REQUEST_COLUMNS, check_requests
from sluice.operators.rules import VIOLATION_TYPE
from sluice.operators.normalize import clean_fields
from sluice.plans.sql_fragments import CHECKED, CODES, PARSED_LINES, normalized_from
from sluice.plans.sql_fragments import day as _day
from sluice.plans.sql_fragments import seconds as _seconds
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder
from sluice.sources.intake_lines import PARSED_COLUMNS, first_line_per_request, parse_lines
from sluice.sources.tables import read_table
from sluice.streaming.jobs import COMPACT_EVERY, REQUEST_RANGE, dataset_glob, run_until_caught_up, source_stream
from sluice.streaming.state_table import KeyedTable

CHECKED_SCHEMA = (
    "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
    f"service string, message string, accepted boolean, reasons {VIOLATION_TYPE}, line_id bigint"
)
UNPARSEABLE_SCHEMA = "line_id bigint, received_at timestamp, line string"


def read_intake_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every intake line once into ``out``: requests in ``valid=true``, the quarantine
    of lines that do not parse in ``valid=false``."""
    parsed = parse_lines(read_table(spark, root, "intake_lines"))
    out = out or new_run_folder(spark, "read_intake_lines")
    parsed.write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).select(*PARSED_COLUMNS)


def intake_lateness_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day of receipt: lines, valid lines, lines over a day late, valid lines without ts."""
    parsed = parse_lines(read_table(spark, root, "intake_lines"))
    v = F.col("valid")
    return parsed.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(v, 1)).alias("valid"),
        F.count(F.when(v & (seconds_between("received_at", "ts") > 86400), 1)).alias("late"),
        F.count(F.when(v & F.col("ts").isNull(), 1)).alias("no_ts"),
    )


class IntakeTables:
    """The keyed outputs of the file intake under one folder."""

    def __init__(self, out: str):
        self.accepted = KeyedTable(
            f"{out}/accepted", ["submission_id"], CHECKED_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE
        )
        self.quarantine = KeyedTable(
            f"{out}/quarantine", ["submission_id"], CHECKED_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE
        )
        self.unparseable = KeyedTable(
            f"{out}/unparseable", ["line_id"], UNPARSEABLE_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE
        )
        self.checkpoint = f"{out}/checkpoint"

    def requests(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self.accepted.read(spark, before).unionByName(self.quarantine.read(spark, before))


def process_lines(spark: SparkSession, folder: str, out: str, file_glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Run the file intake over new line files in ``folder``; return all requests so far.

    Two queries read the same files, each with its own checkpoint.  One writes the
    lines that do not parse to ``unparseable``.  The other keeps, in the state
    store, the least ``line_id`` of each request (a ``min`` of the line's struct,
    so a smaller line arriving later wins); every micro-batch cleans and checks the
    requests whose line changed and upserts them into ``accepted`` or
    ``quarantine``, removing them from the other table.
    """
    tables = IntakeTables(out)
    parsed = parse_lines(source_stream(spark, folder, "intake_lines", file_glob, max_files))

    run_until_caught_up(
        parsed.filter(~F.col("valid")).select("line_id", "received_at", "line"),
        lambda df, b: tables.unparseable.write(df, b),
        f"{tables.checkpoint}/unparseable",
        mode="append",
    )

    def on_batch(df: DataFrame, batch_id: int) -> None:
        checked = check_requests(clean_fields(df)).join(df.select("submission_id", "line_id"), "submission_id")
        staged = checked.persist()
        try:
            tables.accepted.write(staged, batch_id, deleted=~F.col("accepted"))
            tables.quarantine.write(staged, batch_id, deleted=F.col("accepted"))
        finally:
            staged.unpersist()

    run_until_caught_up(first_line_per_request(parsed), on_batch, f"{tables.checkpoint}/requests")
    return tables.requests(spark).select(*REQUEST_COLUMNS, "accepted", "reasons")


def intake_lines_to_requests(spark: SparkSession, root: str) -> DataFrame:
    """The whole file intake over the stored intake lines, in a fresh job folder."""
    return process_lines(spark, root, new_run_folder(spark, "intake_lines_to_requests"),
                         dataset_glob("intake_lines"))


# Reference SQL (DuckDB) ----------------------------------------------------------

READ_INTAKE_LINES_SQL = _with(
    [("parsed", PARSED_LINES)],
    "SELECT line_id, valid, submission_id, ts, user_id, name, email, phone, service, message FROM parsed",
)

INTAKE_LATENESS_DAILY_SQL = _with(
    [("parsed", PARSED_LINES)],
    f"""
SELECT {_day('received_at')} AS day, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid,
  count(*) FILTER (WHERE valid AND {_seconds('received_at', 'ts')} > 86400) AS late,
  count(*) FILTER (WHERE valid AND ts IS NULL) AS no_ts
FROM parsed GROUP BY ALL
""",
)

INTAKE_LINES_TO_REQUESTS_SQL = _with(
    [
        ("parsed", PARSED_LINES),
        ("first_lines", """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY line_id) AS rn FROM parsed WHERE valid
) WHERE rn = 1
"""),
        ("normalized", normalized_from("first_lines")),
        ("codes", CODES),
        ("checked", CHECKED),
    ],
    "SELECT * FROM checked",
)
