"""Intake jobs over ``quote_requests``: cleaning, both rule sets, the split and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.text import (
    has_line_break,
    is_js_whitespace_only,
    utc_day,
    utf16_units,
)
from sluice.operators.contacts import contact_clusters as clusters_of
from sluice.operators.contacts import near_duplicates
from sluice.operators.intake import (
    check_requests_strict,
    read_split,
    write_split,
)
from sluice.operators.rules import (
    ADVISORY_RULES,
    BLOCKING_RULES,
    FORM_FIELDS,
    field_code,
    violation_rows,
    with_violations,
)
from sluice.plans import inputs
from sluice.plans.sql_fragments import INTAKE_CTES, PER_FIELD, WS_CHARS
from sluice.plans.sql_fragments import jtrim as _jtrim
from sluice.plans.sql_fragments import seconds as _seconds
from sluice.plans.sql_fragments import day as _day
from sluice.plans.sql_fragments import u16 as _u16
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder
from sluice.sources.tables import read_table


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Raw requests cleaned as the form controls clean them, one row per submission."""
    return inputs.normalized(spark, root)


def blocking_violations(spark: SparkSession, root: str) -> DataFrame:
    """Each field that breaks the markup's declared constraints, with its first code."""
    return violation_rows(inputs.cleaned(spark, root), BLOCKING_RULES).dropDuplicates(["submission_id", "field"])


def advisory_violations(spark: SparkSession, root: str) -> DataFrame:
    """Each field that fails the page script's own checks (trimmed; never blocking)."""
    return violation_rows(inputs.cleaned(spark, root), ADVISORY_RULES).dropDuplicates(["submission_id", "field"])


def run_quote_intake(checked: DataFrame, out: str) -> DataFrame:
    """Write the accepted table and the quarantine under ``out`` and return both together."""
    spark = checked.sparkSession
    write_split(checked, out)
    return read_split(spark, out, checked.schema).select(*checked.columns)


def quote_intake_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batch intake: clean, apply the blocking constraints, write accepted and quarantine.

    ``out`` defaults to a fresh folder under the shared work folder; re-running with
    the same ``out`` overwrites both tables with the same rows.
    """
    out = out or new_run_folder(spark, "quote_intake_batch")
    return run_quote_intake(inputs.checked(spark, root), out)


def split_quotes_strict(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Strict intake: both rule sets reject; reasons carry every failing code and its rule set."""
    out = out or new_run_folder(spark, "split_quotes_strict")
    return run_quote_intake(check_requests_strict(inputs.normalized(spark, root)), out)


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily rejected requests per field and blocking code."""
    return (
        with_violations(inputs.cleaned(spark, root), BLOCKING_RULES, "_v")
        .select("submission_id", utc_day("ts").alias("day"), "_v").dropDuplicates(["submission_id"])
        .select("day", F.inline("_v"))
        .groupBy("day", "field", "code")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def advisory_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests per field and advisory code."""
    return (
        with_violations(inputs.cleaned(spark, root), ADVISORY_RULES, "_v")
        .select("submission_id", utc_day("ts").alias("day"), "_v").dropDuplicates(["submission_id"])
        .select("day", F.inline("_v"))
        .groupBy("day", "field", "code")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def _per_field_codes(df: DataFrame) -> DataFrame:
    """Long form ``(submission_id, field, blocking_code, advisory_code)`` for every field."""
    pairs = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            field_code(BLOCKING_RULES, f, F.col(f)).alias("blocking_code"),
            field_code(ADVISORY_RULES, f, F.col(f)).alias("advisory_code"),
        )
        for f in FORM_FIELDS
    ])
    return df.select("submission_id", pairs.alias("pairs")).dropDuplicates(["submission_id"]).select(
        "submission_id", F.inline("pairs"))


def rule_set_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Fields that exactly one of the two rule sets rejects."""
    return _per_field_codes(inputs.cleaned(spark, root)).filter(
        F.col("blocking_code").isNull() != F.col("advisory_code").isNull()
    )


def rule_set_agreement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per field: requests failing both rule sets, only one of them, or neither."""
    b, a = F.col("blocking_code").isNotNull(), F.col("advisory_code").isNotNull()
    return _per_field_codes(inputs.cleaned(spark, root)).groupBy("field").agg(
        F.count(F.when(b & a, 1)).alias("both"),
        F.count(F.when(b & ~a, 1)).alias("blocking_only"),
        F.count(F.when(~b & a, 1)).alias("advisory_only"),
        F.count(F.when(~b & ~a, 1)).alias("neither"),
    )


def accepted_daily_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Daily accepted and quarantined counts per cleaned service code."""
    return inputs.checked(spark, root).groupBy(utc_day("ts").alias("day"), "service").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("quarantined"),
    )


def intake_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per form column of the stored requests: nulls, blanks, white-space-only, line breaks, length."""
    seen, aggs = [], []
    for f in FORM_FIELDS:
        c = F.col(f)
        seen.append(F.struct(
            c.isNull().alias("nulls"), (c == "").alias("blanks"), is_js_whitespace_only(c).alias("whitespace_only"),
            has_line_break(c).alias("line_breaks"), utf16_units(c).alias("units"),
        ).alias(f"{f}_seen"))
        aggs += [
            F.count(F.lit(1)).alias(f"{f}__rows"),
            *[F.count_if(F.col(f"{f}_seen.{m}")).alias(f"{f}__{m}")
              for m in ("nulls", "blanks", "whitespace_only", "line_breaks")],
            F.max(f"{f}_seen.units").alias(f"{f}__max_units"),
        ]
    raw = inputs.requests(spark, root).select("submission_id", *seen).dropDuplicates(["submission_id"])
    wide = raw.agg(*aggs)
    metrics = ("rows", "nulls", "blanks", "whitespace_only", "line_breaks", "max_units")
    rows = F.array(*[
        F.struct(F.lit(f).alias("column_name"), *[F.col(f"{f}__{m}").cast("bigint").alias(m) for m in metrics])
        for f in FORM_FIELDS
    ])
    return wide.select(F.inline(rows))


def _message_lengths(spark: SparkSession, root: str) -> DataFrame:
    """``(submission_id, service, units)`` of every request once."""
    return inputs.cleaned(spark, root).select(
        "submission_id", "service", utf16_units("message").alias("units")).dropDuplicates(["submission_id"])


def message_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned service: message lengths in UTF-16 units, empties and over-limit counts."""
    units = F.col("units")
    return _message_lengths(spark, root).groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(units == 0).alias("empty_messages"),
        F.max(units).alias("max_units"),
        F.avg(units).alias("avg_units"),
        F.count(F.when(units > 500, 1)).alias("over_limit"),
    )


def approx_message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of message length per service."""
    q = F.percentile_approx("units", [0.25, 0.5, 0.75, 0.99], 10_000)
    return (
        _message_lengths(spark, root)
        .groupBy("service")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select(
            "service", "requests",
            *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))],
        )
    )


def repeated_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submission ids stored in more than one row, with their number of copies."""
    return (
        inputs.requests(spark, root)
        .groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def unknown_senders(spark: SparkSession, root: str) -> DataFrame:
    """Per day: requests, those with no sender, and those whose sender has no visitor row."""
    reqs = inputs.requests(spark, root).select("submission_id", "ts", "user_id").dropDuplicates(["submission_id"])
    known = read_table(spark, root, "visitors").select("user_id", F.lit(True).alias("known"))
    return (
        reqs.join(known, "user_id", "left")
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user"),
            F.count(F.when(F.col("user_id").isNotNull() & F.col("known").isNull(), 1)).alias("unknown_user"),
        )
    )


def top_submitters(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` users with most requests (ties by user_id), with accepted and distinct e-mails."""
    per_user = (
        inputs.checked(spark, root)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
            F.count_distinct("email").alias("distinct_emails"),
        )
    )
    top = per_user.orderBy(F.col("requests").desc(), F.col("user_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank_no"), "user_id", "requests", "accepted", "distinct_emails")


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests and distinct senders per lower-cased e-mail domain."""
    domain = F.lower(F.substring_index("email", "@", -1))
    return inputs.accepted(spark, root).groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id").alias("users"),
    )


def approx_distinct_submitters_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct senders per day from a sketch, with the exact request count, for monitoring."""
    per_request = inputs.requests(spark, root).groupBy(utc_day("ts").alias("day"), "submission_id").agg(
        F.any_value("user_id").alias("user_id"))
    senders = F.hll_sketch_estimate(F.hll_sketch_agg("user_id")).cast("double")
    return per_request.groupBy("day").agg(
        senders.alias("submitters"), F.count(F.lit(1)).alias("requests"), F.count("user_id").alias("known")
    ).where("known > 0").select("day", "submitters", "requests")


def near_duplicate_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Requests resubmitted within ten minutes by the same sender with the same content."""
    return near_duplicates(inputs.normalized(spark, root))


def resubmission_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per request day: requests, how many resubmit an earlier one, and their share.

    A high share means visitors send the form again, for example because they saw
    no confirmation; it is read next to the delivery outcomes of the same days.
    """
    n = inputs.normalized(spark, root)
    again = near_duplicates(n).select("submission_id", F.lit(True).alias("_again"))
    return (
        n.select("submission_id", "ts")
        .join(again, "submission_id", "left")
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count("_again").alias("resubmissions"))
        .withColumn("resubmission_rate", F.col("resubmissions") / F.col("requests"))
    )


def contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Requests grouped into contacts linked, transitively, by a shared sender or e-mail."""
    return clusters_of(inputs.normalized(spark, root))



# Reference SQL (DuckDB) ----------------------------------------------------------

NORMALIZE_QUOTES_SQL = _with(INTAKE_CTES, "SELECT * FROM normalized")

BLOCKING_VIOLATIONS_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    "SELECT submission_id, field, blocking_code AS code FROM per_field WHERE blocking_code IS NOT NULL",
)

ADVISORY_VIOLATIONS_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    "SELECT submission_id, field, advisory_code AS code FROM per_field WHERE advisory_code IS NOT NULL",
)

QUOTE_INTAKE_BATCH_SQL = _with(INTAKE_CTES, "SELECT * FROM checked")

SPLIT_QUOTES_STRICT_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    """
SELECT n.*, coalesce(len(r.reasons), 0) = 0 AS accepted, coalesce(r.reasons, []) AS reasons
FROM normalized n LEFT JOIN (
  SELECT submission_id, list({'field': field, 'code': code, 'rule_set': rule_set} ORDER BY pos, set_pos) AS reasons
  FROM (
    SELECT submission_id, field, blocking_code AS code, 'blocking' AS rule_set, 0 AS set_pos,
      list_position(['name', 'email', 'phone', 'service', 'message'], field) AS pos
    FROM per_field WHERE blocking_code IS NOT NULL
    UNION ALL
    SELECT submission_id, field, advisory_code, 'advisory', 1,
      list_position(['name', 'email', 'phone', 'service', 'message'], field)
    FROM per_field WHERE advisory_code IS NOT NULL
  ) GROUP BY submission_id
) r USING (submission_id)
""",
)

QUARANTINE_REASON_COUNTS_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    f"""
SELECT {_day('ts')} AS day, field, blocking_code AS code, count(DISTINCT submission_id) AS requests
FROM per_field WHERE blocking_code IS NOT NULL GROUP BY ALL
""",
)

ADVISORY_REASON_COUNTS_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    f"""
SELECT {_day('ts')} AS day, field, advisory_code AS code, count(DISTINCT submission_id) AS requests
FROM per_field WHERE advisory_code IS NOT NULL GROUP BY ALL
""",
)

RULE_SET_DISAGREEMENT_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    """
SELECT submission_id, field, blocking_code, advisory_code FROM per_field
WHERE (blocking_code IS NULL) <> (advisory_code IS NULL)
""",
)

RULE_SET_AGREEMENT_SUMMARY_SQL = _with(
    INTAKE_CTES + [("per_field", PER_FIELD)],
    """
SELECT field,
  count(*) FILTER (WHERE blocking_code IS NOT NULL AND advisory_code IS NOT NULL) AS both,
  count(*) FILTER (WHERE blocking_code IS NOT NULL AND advisory_code IS NULL) AS blocking_only,
  count(*) FILTER (WHERE blocking_code IS NULL AND advisory_code IS NOT NULL) AS advisory_only,
  count(*) FILTER (WHERE blocking_code IS NULL AND advisory_code IS NULL) AS neither
FROM per_field GROUP BY field
""",
)

ACCEPTED_DAILY_BY_SERVICE_SQL = _with(
    INTAKE_CTES,
    f"""
SELECT {_day('ts')} AS day, service,
  count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS quarantined
FROM checked GROUP BY ALL
""",
)


def _profile_sql() -> str:
    parts = []
    for f in FORM_FIELDS:
        parts.append(f"""
SELECT '{f}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {f} IS NULL) AS nulls,
  count(*) FILTER (WHERE {f} = '') AS blanks,
  count(*) FILTER (WHERE {f} <> '' AND trim({f}, {WS_CHARS}) = '') AS whitespace_only,
  count(*) FILTER (WHERE contains({f}, chr(13)) OR contains({f}, chr(10))) AS line_breaks,
  CAST(max({_u16(f)}) AS BIGINT) AS max_units
FROM raw""")
    return _with([("raw", "SELECT DISTINCT * FROM quote_requests")], "\nUNION ALL\n".join(parts))


INTAKE_DATA_PROFILE_SQL = _profile_sql()

MESSAGE_LENGTH_PROFILE_SQL = _with(
    INTAKE_CTES,
    f"""
SELECT service, count(*) AS requests, count(*) FILTER (WHERE message = '') AS empty_messages,
  CAST(max({_u16('message')}) AS BIGINT) AS max_units, avg({_u16('message')}) AS avg_units,
  count(*) FILTER (WHERE {_u16('message')} > 500) AS over_limit
FROM normalized GROUP BY service
""",
)

REPEATED_SUBMISSIONS_SQL = """
SELECT submission_id, count(*) AS copies FROM quote_requests GROUP BY submission_id HAVING count(*) > 1
"""

UNKNOWN_SENDERS_SQL = f"""
SELECT {_day('r.ts')} AS day, count(*) AS requests,
  count(*) FILTER (WHERE r.user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE r.user_id IS NOT NULL AND v.user_id IS NULL) AS unknown_user
FROM (SELECT DISTINCT submission_id, ts, user_id FROM quote_requests) r
LEFT JOIN visitors v ON v.user_id = r.user_id
GROUP BY ALL
"""

TOP_SUBMITTERS_SQL = _with(
    INTAKE_CTES,
    """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id) AS INTEGER) AS rank_no, *
FROM (
  SELECT user_id, count(*) AS requests, count(*) FILTER (WHERE accepted) AS accepted,
    count(DISTINCT email) AS distinct_emails
  FROM checked WHERE user_id IS NOT NULL GROUP BY user_id
) ORDER BY requests DESC, user_id LIMIT 20
""",
)

EMAIL_DOMAIN_COUNTS_SQL = _with(
    INTAKE_CTES,
    """
SELECT lower(split_part(email, '@', 2)) AS domain, count(*) AS requests, count(DISTINCT user_id) AS users
FROM checked WHERE accepted GROUP BY 1
""",
)

_RESUBMITTED = f"""
SELECT *, lower({_jtrim('email')}) AS email_key FROM normalized WHERE user_id IS NOT NULL
"""

NEAR_DUPLICATE_QUOTES_SQL = _with(
    INTAKE_CTES + [("keyed", _RESUBMITTED)],
    f"""
SELECT r.submission_id, arg_min(c.submission_id, {{'t': c.ts, 'i': c.submission_id}}) AS original_id,
  {_seconds('r.ts', 'min(c.ts)')} AS gap_seconds
FROM keyed r JOIN keyed c
  ON c.user_id = r.user_id AND c.email_key = r.email_key AND c.service = r.service AND c.message = r.message
 AND (c.ts < r.ts OR (c.ts = r.ts AND c.submission_id < r.submission_id))
 AND epoch_us(r.ts) - epoch_us(c.ts) <= 600000000
GROUP BY r.submission_id, r.ts
""",
)

RESUBMISSION_RATE_DAILY_SQL = _with(
    INTAKE_CTES + [("keyed", _RESUBMITTED)],
    f"""
SELECT {_day('n.ts')} AS day, count(*) AS requests, count(r.submission_id) AS resubmissions,
  count(r.submission_id) / count(*) AS resubmission_rate
FROM normalized n LEFT JOIN (
  SELECT DISTINCT r.submission_id FROM keyed r JOIN keyed c
    ON c.user_id = r.user_id AND c.email_key = r.email_key AND c.service = r.service AND c.message = r.message
   AND (c.ts < r.ts OR (c.ts = r.ts AND c.submission_id < r.submission_id))
   AND epoch_us(r.ts) - epoch_us(c.ts) <= 600000000
) r USING (submission_id)
GROUP BY ALL
""",
)
