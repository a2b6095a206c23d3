"""Merging batches into stored keyed tables, so re-runs and overlaps never duplicate rows.

Each merge writes only the rows it changes, as one new batch of a ``KeyedTable``;
reading the table resolves the latest row per key.  A merge reads only the stored buckets
that its batch touches.  Merging the same batch twice adds no row the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.intake import REQUEST_COLUMNS, check_requests
from sluice.operators.normalize import normalize_quotes
from sluice.plans.sql_fragments import INTAKE_CTES, LATEST
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder
from sluice.sources.tables import read_table
from sluice.streaming.jobs import COMPACT_EVERY, LANGUAGE_STATE, REQUEST_RANGE, latest_language_updates
from sluice.streaming.state_table import KeyedTable

ACCEPTED_SCHEMA = (
    "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
    "service string, message string"
)
QUARANTINE_SCHEMA = ACCEPTED_SCHEMA + ", reasons array<struct<field:string,code:string>>"


def _next_batch(spark: SparkSession, *tables: KeyedTable) -> int:
    last = [t.last_batch(spark) for t in tables]
    return max([b for b in last if b is not None], default=-1) + 1


class AcceptedStore:
    """The stored accepted-request table and its quarantine, keyed by ``submission_id``."""

    def __init__(self, folder: str):
        self.accepted = KeyedTable(f"{folder}/accepted", ["submission_id"], ACCEPTED_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE)
        self.quarantine = KeyedTable(f"{folder}/quarantine", ["submission_id"], QUARANTINE_SCHEMA, COMPACT_EVERY, bucket_range=REQUEST_RANGE)

    def merge(self, batch: DataFrame) -> None:
        """Clean and check a batch of raw requests; insert ids not stored yet."""
        spark = batch.sparkSession
        checked = check_requests(normalize_quotes(batch.select(*REQUEST_COLUMNS)))
        ids = batch.select("submission_id").distinct()
        known = self.accepted.read(spark, only=ids).select("submission_id").unionByName(
            self.quarantine.read(spark, only=ids).select("submission_id")
        )
        fresh = checked.join(known, "submission_id", "left_anti").persist()
        try:
            n = _next_batch(spark, self.accepted, self.quarantine)
            self.accepted.write(fresh.filter("accepted"), n)
            self.quarantine.write(fresh.filter(~F.col("accepted")), n)
        finally:
            fresh.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.accepted.read(spark)


class LanguageStore:
    """The stored per-user language table ``(user_id, lang, ts, seq)``."""

    def __init__(self, folder: str):
        self.table = KeyedTable(f"{folder}/language", ["user_id"], LANGUAGE_STATE, COMPACT_EVERY)

    def merge(self, batch: DataFrame) -> None:
        """A user's row is replaced only by a choice with a later ``(ts, seq)``."""
        spark = batch.sparkSession
        incoming = latest_language_updates(batch)
        stored = self.table.read(spark, only=batch.select("user_id").distinct()).select(
            "user_id", F.struct("ts", "seq").alias("_stored")
        )
        newer = incoming.join(stored, "user_id", "left").filter(
            F.col("_stored").isNull() | (F.struct("ts", "seq") > F.col("_stored"))
        ).drop("_stored").persist()
        try:
            if not newer.isEmpty():
                self.table.write(newer, _next_batch(spark, self.table))
        finally:
            newer.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def upsert_accepted_quotes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the requests into the stored table of accepted ones; ``store`` names its folder."""
    s = AcceptedStore(store or new_run_folder(spark, "upsert_accepted_quotes"))
    s.merge(read_table(spark, root, "quote_requests"))
    return s.read(spark)


def upsert_language_state(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the language choices into the stored table of users; ``store`` names its folder."""
    s = LanguageStore(store or new_run_folder(spark, "upsert_language_state"))
    s.merge(read_table(spark, root, "language_choices"))
    return s.read(spark)


# Reference SQL (DuckDB) ----------------------------------------------------------

UPSERT_ACCEPTED_QUOTES_SQL = _with(
    INTAKE_CTES,
    "SELECT submission_id, ts, user_id, name, email, phone, service, message FROM checked WHERE accepted",
)

UPSERT_LANGUAGE_STATE_SQL = _with([("latest", LATEST)], "SELECT * FROM latest")
