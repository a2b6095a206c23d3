"""Deleting what is kept of contacts who have not written for a long time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.contacts import contact_clusters
from sluice.plans import inputs
from sluice.plans.sql_fragments import CONTACT_CTES, INTAKE_CTES
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder, stored
from sluice.sources.tables import read_table, table_path

KEEP_DAYS = 90
# Each table and the column that ties its rows to a contact's requests.
TIED_BY = {"quote_requests": "submission_id", "delivery_log": "submission_id", "language_choices": "user_id",
           "viewport_events": "user_id", "visitors": "user_id"}


def expire_contacts(spark: SparkSession, root: str, out: str | None = None, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Write the five tables under ``out`` without expired contacts; returns what went for each.

    A contact is expired when all its requests are over ``keep_days`` older than the latest
    request of the table.  ``out`` has the layout of ``root``, which is left as it is, so it
    can take its place.
    """
    out = out or new_run_folder(spark, "expire_contacts")
    requests = stored(inputs.normalized(spark, root).select("submission_id", "ts", "user_id", "email"), "expiry-requests")
    latest = requests.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
    linked = requests.join(contact_clusters(requests).select("submission_id", F.col("cluster_id").alias("contact_id")), "submission_id")
    expired = linked.groupBy("contact_id").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("requests")).where(
        F.unix_micros("last_ts") < latest - keep_days * 86_400_000_000)
    expired = stored(expired, "expired-contacts")
    rows = stored(linked.join(expired.select("contact_id"), "contact_id").select("contact_id", "submission_id", "user_id"), "expired-rows")
    # All requests of a user belong to one contact.
    owners = {"submission_id": rows.select("submission_id", "contact_id"),
              "user_id": rows.where("user_id is not null").select("user_id", "contact_id").distinct()}

    for name, column in TIED_BY.items():
        left = read_table(spark, root, name).join(owners[column].select(column), column, "left_anti")
        left.select(*read_table(spark, root, name).columns).write.mode("overwrite").parquet(table_path(out, name))

    report = expired
    for name, count in (("delivery_log", "attempts"), ("language_choices", "choices"), ("viewport_events", "views")):
        gone = read_table(spark, root, name).join(owners[TIED_BY[name]], TIED_BY[name]).distinct()
        report = report.join(gone.groupBy("contact_id").agg(F.count(F.lit(1)).alias(count)), "contact_id", "left")
    return report.select("contact_id", "last_ts", "requests", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("attempts", "choices", "views")])


# Reference SQL (DuckDB) ----------------------------------------------------------


def _gone(table: str, key: str) -> str:
    return (f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) t WHERE t.{key} IN "
            f"(SELECT {key} FROM linked l WHERE l.contact_id = e.contact_id))")


EXPIRE_CONTACTS_SQL = _with(
    INTAKE_CTES + CONTACT_CTES + [
        ("linked", "SELECT contact_id, submission_id, user_id, ts FROM normalized JOIN contacts USING (submission_id)"),
        ("expired", f"""
SELECT contact_id, max(ts) AS last_ts, count(*) AS requests FROM linked GROUP BY contact_id
HAVING max(ts) < (SELECT max(ts) FROM quote_requests) - INTERVAL {KEEP_DAYS * 24} HOUR
"""),
    ],
    f"""
SELECT e.*, {_gone('delivery_log', 'submission_id')} AS attempts, {_gone('language_choices', 'user_id')} AS choices,
  {_gone('viewport_events', 'user_id')} AS views
FROM expired e
""",
)
