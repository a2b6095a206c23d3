"""Delivery jobs: payload export, outcomes, pending requests and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import js_json_object
from sluice.functions.text import seconds_between, utc_day, utc_month
from sluice.operators.delivery import (
    attempt_stats,
    delivered_ids,
    failures_before_first_success,
    final_status,
    outages,
    pending,
)
from sluice.operators.intake import check_requests
from sluice.operators.ordered import numbered
from sluice.operators.rules import FORM_FIELDS
from sluice.plans import inputs
from sluice.plans.sql_fragments import ATTEMPT_STATS, CLASSIFIED, INTAKE_CTES
from sluice.plans.sql_fragments import day as _day
from sluice.plans.sql_fragments import month as _month
from sluice.plans.sql_fragments import seconds as _seconds
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder
from sluice.sources.tables import read_table


# Microsecond ISO-8601 with offset, so written timestamps read back unchanged.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def payloads(accepted: DataFrame) -> DataFrame:
    """``(submission_id, payload)``: the exact JSON text the form posts for each request."""
    return accepted.select("submission_id", js_json_object(list(FORM_FIELDS)).alias("payload"))


def export_payloads(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Payload of every accepted request; with ``path``, also written as JSON lines there."""
    out = payloads(inputs.accepted(spark, root))
    if path:
        out.select("payload").write.mode("overwrite").text(path)
    return out


def classify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct logged attempt labelled success, server_error or connection_error."""
    return inputs.classified(spark, root)


def delivery_final_status(spark: SparkSession, root: str) -> DataFrame:
    """Per submission in the log: delivered once any attempt succeeded, else the latest outcome."""
    return final_status(inputs.classified(spark, root))


def pending_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests without a successful attempt, to be sent again."""
    acc = inputs.accepted(spark, root).select("submission_id", "ts", "user_id", "service")
    return pending(acc, inputs.classified(spark, root)).select("submission_id", "ts", "user_id", "service", "attempts")


def resend_batch(accepted: DataFrame, classified: DataFrame) -> DataFrame:
    pend = pending(accepted.select("submission_id", "ts", *FORM_FIELDS), classified)
    return pend.select("submission_id", "ts", js_json_object(list(FORM_FIELDS)).alias("payload"), "attempts")


def resend_queue(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The resend batch: each pending request with its payload, written as JSON lines."""
    path = path or new_run_folder(spark, "resend_queue")
    batch = resend_batch(inputs.accepted(spark, root), inputs.classified(spark, root))
    batch.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP).json(path)
    return (
        spark.read.schema("submission_id bigint, ts timestamp, payload string, attempts bigint")
        .option("timestampFormat", JSON_TIMESTAMP)
        .json(path)
    )


# Upper bounds, in hours, of the waiting-time buckets of the backlog report.
BACKLOG_BUCKETS = ((1, "under 1 hour"), (24, "1 to 24 hours"), (168, "1 to 7 days"))
BACKLOG_OLDEST = "over 7 days"


def delivery_backlog_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Pending accepted requests by how long they have waited, to size resend jobs.

    Waiting time is measured up to the latest time seen in the request table or
    the delivery log, so the report is the same whenever it is run on the same
    tables.  Each bucket reports its requests and its oldest request time.
    """
    log = read_table(spark, root, "delivery_log")
    reqs = inputs.requests(spark, root)
    # One scalar: the latest time in either table, in epoch microseconds.
    latest = F.max(F.unix_micros("ts")).alias("t")
    as_of = reqs.select(latest).unionByName(log.select(latest)).agg(F.max("t").alias("as_of")).first()["as_of"]
    pend = pending_quotes(spark, root).select("submission_id", "ts")
    hours = (F.lit(as_of) - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    bucket = F.when(hours < BACKLOG_BUCKETS[0][0], BACKLOG_BUCKETS[0][1])
    for limit, label in BACKLOG_BUCKETS[1:]:
        bucket = bucket.when(hours < limit, label)
    bucket = bucket.otherwise(BACKLOG_OLDEST)
    return (
        pend.groupBy(bucket.alias("age"))
        .agg(F.count(F.lit(1)).alias("pending"), F.min("ts").alias("oldest_ts"))
    )


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from each accepted request to its first successful delivery."""
    acc = inputs.accepted(spark, root).select("submission_id", "ts")
    firsts = failures_before_first_success(inputs.classified(spark, root))
    return acc.join(firsts, "submission_id").select(
        "submission_id", "ts", "first_success_ts",
        seconds_between("first_success_ts", "ts").alias("seconds"), "failures",
    )


def double_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Submissions the receiver accepted at least twice."""
    return (
        inputs.classified(spark, root)
        .filter(F.col("outcome") == "success")
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("successes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .filter(F.col("successes") >= 2)
    )


def failures_before_success(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of failed attempts before the first success of delivered submissions."""
    return (
        failures_before_first_success(inputs.classified(spark, root))
        .groupBy("failures")
        .agg(F.count(F.lit(1)).alias("submissions"))
    )


def server_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Monthly attempts and submissions per reported rejection reason of server errors."""
    return (
        inputs.classified(spark, root)
        .filter(F.col("outcome") == "server_error")
        .groupBy(utc_month("ts").alias("month"), "error")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("submission_id").alias("submissions"))
    )


def delivery_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily attempts per outcome and the success rate."""
    o = F.col("outcome")
    return (
        inputs.classified(spark, root)
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(o == "success", 1)).alias("success"),
            F.count(F.when(o == "server_error", 1)).alias("server_error"),
            F.count(F.when(o == "connection_error", 1)).alias("connection_error"),
        )
        .withColumn("success_rate", F.col("success") / F.col("attempts"))
    )


def _delivered_flags(spark: SparkSession, root: str) -> DataFrame:
    """Checked requests with ``delivered``: accepted and at least one successful attempt."""
    delivered = delivered_ids(read_table(spark, root, "delivery_log")).withColumn("_success", F.lit(True))
    return (
        inputs.checked(spark, root)
        .select("submission_id", "ts", "user_id", "service", "accepted")
        .join(delivered, "submission_id", "left")
        .withColumn("delivered", F.col("accepted") & F.col("_success").isNotNull())
    )


def intake_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per request day: received, accepted, quarantined, delivered and still pending."""
    a, d = F.col("accepted"), F.col("delivered")
    return (
        _delivered_flags(spark, root)
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count(F.when(a, 1)).alias("accepted"),
            F.count(F.when(~a, 1)).alias("quarantined"),
            F.count(F.when(d, 1)).alias("delivered"),
        )
        .withColumn("pending", F.col("accepted") - F.col("delivered"))
    )


def monthly_intake_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report per service: received, accepted, delivered, pending, senders, quarantine rate."""
    a, d = F.col("accepted"), F.col("delivered")
    return (
        _delivered_flags(spark, root)
        .groupBy(utc_month("ts").alias("month"), "service")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count(F.when(a, 1)).alias("accepted"),
            F.count(F.when(~a, 1)).alias("quarantined"),
            F.count(F.when(d, 1)).alias("delivered"),
            F.count_distinct("user_id").alias("senders"),
        )
        .select(
            "month", "service", "received", "accepted", "quarantined", "delivered",
            (F.col("accepted") - F.col("delivered")).alias("pending"),
            "senders",
            (F.col("quarantined") / F.col("received")).alias("quarantine_rate"),
        )
    )


def delivery_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of unknown submissions, and accepted requests never attempted."""
    # Whether an id is known, accepted or logged takes three flags; log rows are compared in
    # full for the few ids in question only.
    log = read_table(spark, root, "delivery_log")
    flags = check_requests(inputs.cleaned(spark, root)).select(
        "submission_id", F.lit(True).alias("known"), "accepted", F.lit(False).alias("logged")
    ).union(log.select("submission_id", F.lit(False), F.lit(False), F.lit(True)))
    found = flags.groupBy("submission_id").agg(*[F.max(c).alias(c) for c in ("known", "accepted", "logged")])
    kind = F.when(~F.col("known"), "unknown_submission").when(F.expr("accepted and not logged"), "never_attempted")
    problems = found.select(kind.alias("kind"), "submission_id").where("kind is not null")
    return problems.join(log, "submission_id", "left").distinct().groupBy("kind", "submission_id").agg(
        F.count("ts").alias("attempts"))


def receiver_outages(spark: SparkSession, root: str) -> DataFrame:
    """When the receiver gave no usable reply to anyone, and when it answered again."""
    return outages(inputs.classified(spark, root))


def restore_receiver_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The requests the receiver took, one row for each time it did, in that order."""
    taken = inputs.classified(spark, root).where("outcome = 'success'").select("ts", "submission_id")
    values = inputs.normalized(spark, root).select("submission_id", *FORM_FIELDS)
    return numbered(taken, ["ts", "submission_id"]).join(values, "submission_id", "left").select(
        "position", "ts", "submission_id", *FORM_FIELDS)


# Reference SQL (DuckDB) ----------------------------------------------------------

_DELIVERY_CTES = [("classified", CLASSIFIED), ("stats", ATTEMPT_STATS)]
_BOTH_CTES = INTAKE_CTES + _DELIVERY_CTES

CLASSIFY_DELIVERIES_SQL = _with(_DELIVERY_CTES, "SELECT * FROM classified")

DELIVERY_FINAL_STATUS_SQL = _with(
    _DELIVERY_CTES,
    "SELECT submission_id, state, attempts, first_ts, last_ts, first_success_ts FROM stats",
)

PENDING_QUOTES_SQL = _with(
    _BOTH_CTES,
    """
SELECT c.submission_id, c.ts, c.user_id, c.service, coalesce(s.attempts, 0) AS attempts
FROM checked c LEFT JOIN stats s USING (submission_id)
WHERE c.accepted AND s.first_success_ts IS NULL
""",
)

_PAYLOAD = (
    "'{\"name\":' || to_json(name) || ',\"email\":' || to_json(email) || ',\"phone\":' || to_json(phone)"
    " || ',\"service\":' || to_json(service) || ',\"message\":' || to_json(message) || '}'"
)

RESEND_QUEUE_SQL = _with(
    _BOTH_CTES,
    """
SELECT c.submission_id, c.ts, {payload} AS payload, coalesce(s.attempts, 0) AS attempts
FROM checked c LEFT JOIN stats s USING (submission_id)
WHERE c.accepted AND s.first_success_ts IS NULL
""".format(payload=_PAYLOAD),
)

EXPORT_PAYLOADS_SQL = _with(
    INTAKE_CTES, "SELECT submission_id, {payload} AS payload FROM checked WHERE accepted".format(payload=_PAYLOAD)
)

_FIRSTS = """
SELECT c.submission_id, s.first_success_ts,
  count(*) FILTER (WHERE c.ts < s.first_success_ts) AS failures
FROM classified c JOIN stats s USING (submission_id)
WHERE s.first_success_ts IS NOT NULL
GROUP BY c.submission_id, s.first_success_ts
"""

DELIVERY_LATENCY_SQL = _with(
    _BOTH_CTES + [("firsts", _FIRSTS)],
    f"""
SELECT q.submission_id, q.ts, f.first_success_ts, {_seconds('f.first_success_ts', 'q.ts')} AS seconds, f.failures
FROM checked q JOIN firsts f USING (submission_id) WHERE q.accepted
""",
)

DOUBLE_DELIVERIES_SQL = _with(
    _DELIVERY_CTES,
    """
SELECT submission_id, count(*) AS successes, min(ts) AS first_ts, max(ts) AS last_ts
FROM classified WHERE outcome = 'success' GROUP BY submission_id HAVING count(*) >= 2
""",
)

FAILURES_BEFORE_SUCCESS_SQL = _with(
    _DELIVERY_CTES + [("firsts", _FIRSTS)],
    "SELECT failures, count(*) AS submissions FROM firsts GROUP BY failures",
)

SERVER_ERROR_REASONS_SQL = _with(
    _DELIVERY_CTES,
    f"""
SELECT {_month('ts')} AS month, error, count(*) AS attempts, count(DISTINCT submission_id) AS submissions
FROM classified WHERE outcome = 'server_error' GROUP BY ALL
""",
)

DELIVERY_OUTCOME_DAILY_SQL = _with(
    _DELIVERY_CTES,
    f"""
SELECT {_day('ts')} AS day, count(*) AS attempts,
  count(*) FILTER (WHERE outcome = 'success') AS success,
  count(*) FILTER (WHERE outcome = 'server_error') AS server_error,
  count(*) FILTER (WHERE outcome = 'connection_error') AS connection_error,
  count(*) FILTER (WHERE outcome = 'success') / count(*) AS success_rate
FROM classified GROUP BY ALL
""",
)

_FLAGGED = """
SELECT c.*, c.accepted AND s.first_success_ts IS NOT NULL AS delivered
FROM checked c LEFT JOIN stats s USING (submission_id)
"""

INTAKE_FUNNEL_DAILY_SQL = _with(
    _BOTH_CTES + [("flagged", _FLAGGED)],
    f"""
SELECT {_day('ts')} AS day, count(*) AS received, count(*) FILTER (WHERE accepted) AS accepted,
  count(*) FILTER (WHERE NOT accepted) AS quarantined, count(*) FILTER (WHERE delivered) AS delivered,
  count(*) FILTER (WHERE accepted) - count(*) FILTER (WHERE delivered) AS pending
FROM flagged GROUP BY ALL
""",
)

MONTHLY_INTAKE_REPORT_SQL = _with(
    _BOTH_CTES + [("flagged", _FLAGGED)],
    f"""
SELECT {_month('ts')} AS month, service, count(*) AS received, count(*) FILTER (WHERE accepted) AS accepted,
  count(*) FILTER (WHERE NOT accepted) AS quarantined, count(*) FILTER (WHERE delivered) AS delivered,
  count(*) FILTER (WHERE accepted) - count(*) FILTER (WHERE delivered) AS pending,
  count(DISTINCT user_id) AS senders,
  count(*) FILTER (WHERE NOT accepted) / count(*) AS quarantine_rate
FROM flagged GROUP BY ALL
""",
)

DELIVERY_ORPHANS_SQL = _with(
    _BOTH_CTES,
    """
SELECT 'unknown_submission' AS kind, submission_id, attempts FROM stats
WHERE submission_id NOT IN (SELECT submission_id FROM quote_requests)
UNION ALL
SELECT 'never_attempted', submission_id, 0 FROM checked
WHERE accepted AND submission_id NOT IN (SELECT submission_id FROM stats)
""",
)

DELIVERY_BACKLOG_BY_AGE_SQL = _with(
    _BOTH_CTES + [
        ("pend", """
SELECT c.submission_id, c.ts FROM checked c LEFT JOIN stats s USING (submission_id)
WHERE c.accepted AND s.first_success_ts IS NULL
"""),
        ("as_of", "SELECT greatest((SELECT max(ts) FROM quote_requests), (SELECT max(ts) FROM delivery_log)) AS as_of"),
    ],
    f"""
SELECT CASE WHEN h < 1 THEN 'under 1 hour' WHEN h < 24 THEN '1 to 24 hours' WHEN h < 168 THEN '1 to 7 days'
            ELSE 'over 7 days' END AS age,
  count(*) AS pending, min(ts) AS oldest_ts
FROM (SELECT p.ts, {_seconds('a.as_of', 'p.ts')} / 3600.0 AS h FROM pend p, as_of a)
GROUP BY 1
""",
)

RECEIVER_OUTAGES_SQL = _with(
    _DELIVERY_CTES + [
        ("times", "SELECT ts, bool_and(outcome = 'connection_error') AS down FROM classified GROUP BY ts"),
        ("runs", """
SELECT *, count(*) FILTER (WHERE NOT down) OVER (ORDER BY ts) AS run, lead(ts) OVER (ORDER BY ts) AS next_ts FROM times
"""),
        ("spans", """
SELECT min(ts) AS start_ts, max(ts) AS last_ts, arg_max({'t': next_ts}, ts).t AS answered_ts
FROM runs WHERE down GROUP BY run
"""),
    ],
    f"""
SELECT s.*, count(*) AS attempts, count(DISTINCT submission_id) AS submissions,
  {_seconds('answered_ts', 'start_ts')} AS seconds
FROM spans s JOIN classified c ON c.ts BETWEEN s.start_ts AND s.last_ts GROUP BY ALL
""",
)

RESTORE_RECEIVER_SHEET_SQL = _with(
    INTAKE_CTES + _DELIVERY_CTES,
    """
SELECT t.*, n.name, n.email, n.phone, n.service, n.message
FROM (SELECT row_number() OVER (ORDER BY ts, submission_id) AS position, ts, submission_id
      FROM classified WHERE outcome = 'success') t
LEFT JOIN normalized n USING (submission_id)
""",
)
