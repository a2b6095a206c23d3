"""What is known of each contact and of each request, brought together in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import js_trim, utc_month
from sluice.operators.contacts import contact_clusters, near_duplicates
from sluice.operators.delivery import delivered_ids, final_status
from sluice.operators.rules import SERVICE_CODES
from sluice.plans import inputs
from sluice.plans.intake import NEAR_DUPLICATE_QUOTES_SQL
from sluice.plans.locale import REQUEST_LOCALE_AS_OF_SQL, locale_at_request
from sluice.plans.sql_fragments import ATTEMPT_STATS, CLASSIFIED, CONTACT_CTES, INTAKE_CTES, SERVICES
from sluice.plans.sql_fragments import jtrim as _jtrim
from sluice.plans.sql_fragments import month as _month
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder, stored
from sluice.sources.tables import read_table


def contact_book(spark: SparkSession, root: str) -> DataFrame:
    """One record for each contact with an accepted request, merged from all of them.

    Name, e-mail and phone each come from the latest request that fills them.  Everything
    is one aggregate of fixed size per contact, so a contact with very many requests is
    combined where its rows are read.
    """
    checked = stored(inputs.checked(spark, root).select(
        "submission_id", "ts", "user_id", "name", "email", "phone", "service", "accepted"), "contact-requests")
    contacts = contact_clusters(checked).select("submission_id", F.col("cluster_id").alias("contact_id"))
    delivered = delivered_ids(read_table(spark, root, "delivery_log")).withColumn("delivered", F.lit(True))
    rows = checked.where("accepted").join(contacts, "submission_id").join(delivered, "submission_id", "left")

    def latest(field: str) -> Column:
        filled = F.when(js_trim(field) != "", F.struct("ts", "submission_id", field))
        return F.coalesce(F.max(filled)[field], F.lit("")).alias(field)

    asked = [F.bool_or(F.col("service") == s).alias(f"asked_{s}") for s in SERVICE_CODES]
    merged = rows.groupBy("contact_id").agg(
        latest("name"), latest("email"), latest("phone"), *asked, F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("delivered").isNull(), 1)).alias("pending"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    services = F.array_compact(F.array(*[F.when(F.col(f"asked_{s}"), s) for s in SERVICE_CODES]))
    return merged.select("contact_id", "name", "email", "phone", services.alias("services"), "requests", "pending",
                         "first_ts", "last_ts")


def request_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every request with its verdict, locale, contact, original and delivery state.

    The table is written to ``out`` in one folder per UTC month and read back; writing it
    again replaces it.  Requests are read and checked once; everything joined to them has
    one row for each request at most.
    """
    out = out or new_run_folder(spark, "request_facts")
    checked = stored(inputs.checked(spark, root).select(
        "submission_id", "ts", "user_id", "email", "service", "message", "accepted"), "fact-requests")
    locales = locale_at_request(checked, read_table(spark, root, "language_choices"), read_table(spark, root, "visitors"))
    contacts = contact_clusters(checked).select("submission_id", F.col("cluster_id").alias("contact_id"))
    originals = near_duplicates(checked).select("submission_id", "original_id")
    states = final_status(inputs.classified(spark, root)).select(
        "submission_id", F.col("state").alias("delivery_state"), "attempts", "first_success_ts")
    facts = checked.join(locales.select("submission_id", "locale"), "submission_id").join(contacts, "submission_id") \
        .join(originals, "submission_id", "left").join(states, "submission_id", "left").select(
            "submission_id", "ts", "user_id", "service", "accepted", "locale", "contact_id", "original_id",
            "delivery_state", F.coalesce("attempts", F.lit(0)).alias("attempts"), "first_success_ts")
    by_month = facts.withColumn("month", utc_month("ts"))
    by_month.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(out)
    return spark.read.schema(by_month.schema).parquet(out).drop("month")


def contact_cluster_sizes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """For each month, how many contacts sent one, two, or more requests in it."""
    requests = stored(inputs.normalized(spark, root).select("submission_id", "ts", "user_id", "email"), "month-requests")
    sent = requests.join(contact_clusters(requests).select("submission_id", "cluster_id"), "submission_id") \
        .groupBy(utc_month("ts").alias("month"), "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return sent.groupBy("month").agg(
        F.count(F.lit(1)).alias("contacts"), F.count(F.when(F.col("n") == 1, 1)).alias("one"),
        F.count(F.when(F.col("n") == 2, 1)).alias("two"), F.count(F.when(F.col("n") > 2, 1)).alias("more"))


# Reference SQL (DuckDB) ----------------------------------------------------------

_DELIVERY_CTES = [("classified", CLASSIFIED), ("stats", ATTEMPT_STATS)]


def _last_filled(field: str) -> str:
    return f"coalesce(arg_max({field}, (ts, submission_id)) FILTER (WHERE {_jtrim(field)} <> ''), '') AS {field}"


CONTACT_BOOK_SQL = _with(
    INTAKE_CTES + CONTACT_CTES + _DELIVERY_CTES,
    f"""
SELECT contact_id, {", ".join(map(_last_filled, ("name", "email", "phone")))},
  list_filter([{SERVICES}], lambda s: list_contains(list(service), s)) AS services, count(*) AS requests,
  count(*) FILTER (WHERE first_success_ts IS NULL) AS pending, min(ts) AS first_ts, max(ts) AS last_ts
FROM checked JOIN contacts USING (submission_id) LEFT JOIN stats USING (submission_id)
WHERE accepted GROUP BY contact_id
""",
)

REQUEST_FACTS_SQL = _with(
    INTAKE_CTES + CONTACT_CTES + _DELIVERY_CTES + [("locales", REQUEST_LOCALE_AS_OF_SQL), ("originals", NEAR_DUPLICATE_QUOTES_SQL)],
    """
SELECT c.submission_id, c.ts, c.user_id, c.service, c.accepted, l.locale, k.contact_id, o.original_id,
  s.state AS delivery_state, coalesce(s.attempts, 0) AS attempts, s.first_success_ts
FROM checked c JOIN locales l USING (submission_id) JOIN contacts k USING (submission_id)
LEFT JOIN originals o USING (submission_id) LEFT JOIN stats s USING (submission_id)
""",
)

CONTACT_CLUSTER_SIZES_MONTHLY_SQL = _with(
    INTAKE_CTES + CONTACT_CTES,
    f"""
SELECT month, count(*) AS contacts, count(*) FILTER (WHERE n = 1) AS one, count(*) FILTER (WHERE n = 2) AS two,
  count(*) FILTER (WHERE n > 2) AS more
FROM (SELECT {_month('ts')} AS month, contact_id, count(*) AS n
      FROM normalized JOIN contacts USING (submission_id) GROUP BY ALL) GROUP BY month
""",
)
