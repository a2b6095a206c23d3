"""Localization jobs: the catalog, saved and resolved locales, and localized texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import blank_if_null, utc_day
from sluice.operators.localization import (
    DEFAULT_LOCALE,
    OUTCOME_MESSAGE_KEYS,
    flag_supported,
    label_services,
    locale_rule,
    lookup_text,
    sender_locale,
)
from sluice.operators.ordered import hot_key_table, previous_values
from sluice.plans import inputs
from sluice.plans.sql_fragments import CLASSIFIED, INTAKE_CTES, LOCALE_CTES
from sluice.plans.sql_fragments import day as _day
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.sources.tables import read_table


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The flattened translation catalog ``(locale, key, text)``."""
    return inputs.catalog(spark, root)


def catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Keys some catalog locale has and another lacks, with the Spanish fallback text."""
    cat = inputs.catalog(spark, root)
    locales = cat.select("locale").distinct()
    keys = cat.select("key").distinct()
    # The candidates are the product of the catalog's locales and its keys, two
    # dimensions bounded by the size of the translation bundles.
    grid = locales.crossJoin(keys)
    missing = grid.join(cat.select("locale", "key"), ["locale", "key"], "left_anti")
    es = cat.filter(F.col("locale") == DEFAULT_LOCALE).select("key", F.col("text").alias("fallback_text"))
    return missing.join(es, "key", "left").select("locale", "key", "fallback_text")


def latest_language(spark: SparkSession, root: str) -> DataFrame:
    """Each user's saved language: their last choice in ``(ts, seq)`` order."""
    return inputs.latest(spark, root)


def resolve_visitor_locale(spark: SparkSession, root: str) -> DataFrame:
    """The locale each visitor's page shows, flagged when the catalog lacks it."""
    return inputs.resolved(spark, root)


def service_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each request's service in the sender's language; a blank code gets the placeholder."""
    return label_services(inputs.normalized(spark, root), inputs.resolved(spark, root), inputs.catalog(spark, root))


def requests_by_service_locale(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests per (sender locale, service), with the label in that locale."""
    labelled = label_services(
        inputs.accepted(spark, root).select("submission_id", "user_id", "service"),
        inputs.resolved(spark, root),
        inputs.catalog(spark, root),
    )
    return labelled.groupBy("locale", "service", "label").agg(F.count(F.lit(1)).alias("requests")).select(
        "locale", "service", "label", "requests"
    )


def service_share_by_locale(spark: SparkSession, root: str) -> DataFrame:
    """Share of each service within the accepted requests of each locale."""
    counts = requests_by_service_locale(spark, root).select("locale", "service", "requests")
    totals = counts.groupBy("locale").agg(F.sum("requests").alias("locale_total"))
    return counts.join(totals, "locale").select(
        "locale", "service", "requests", "locale_total",
        (F.col("requests") / F.col("locale_total")).alias("share"),
    )


def localize_delivery_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each attempt with the message its sender would read, in the sender's language."""
    keys = F.create_map(*[F.lit(x) for kv in OUTCOME_MESSAGE_KEYS.items() for x in kv])
    senders = inputs.requests(spark, root).select("submission_id", "user_id").dropDuplicates(["submission_id"])
    attempts = inputs.classified(spark, root).join(senders, "submission_id")
    located = sender_locale(attempts, inputs.resolved(spark, root)).withColumn("msg_key", keys[F.col("outcome")])
    return lookup_text(located, inputs.catalog(spark, root), key="msg_key", out="message").select(
        "submission_id", "ts", "status", "body", "outcome", "locale", "message"
    )


def localized_site_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog key for every locale in use, with fallback text and visitor counts."""
    cat = inputs.catalog(spark, root)
    in_use = inputs.resolved(spark, root).groupBy("locale").agg(F.count(F.lit(1)).alias("used_by"))
    keys = cat.select("key").distinct()
    # The result is the product of the locales in use and the catalog's keys, so the
    # product is the output itself; the keys are bounded by the bundles.
    grid = in_use.crossJoin(keys)
    return lookup_text(grid, cat).select("locale", "key", "text", "used_by")


def visitor_locale_daily(spark: SparkSession, root: str) -> DataFrame:
    """New visitors per landing day and resolved locale."""
    visitors = read_table(spark, root, "visitors").select("user_id", "landed_at")
    return (
        visitors.join(inputs.resolved(spark, root), "user_id")
        .groupBy(utc_day("landed_at").alias("day"), "locale", "supported")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def unsupported_locale_values(spark: SparkSession, root: str) -> DataFrame:
    """Resolved locale values the catalog lacks, with how many visitors see them."""
    return (
        inputs.resolved(spark, root)
        .filter(~F.col("supported"))
        .groupBy("locale")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def language_switch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: choices made, choices that changed the language, distinct values used."""
    raw = read_table(spark, root, "language_choices")
    choices = raw.dropDuplicates(["seq"]).select("user_id", "ts", "seq", blank_if_null("lang").alias("lang"))
    with_prev = previous_values(choices, ["user_id"], ["ts", "seq"], ["lang"], hot=hot_key_table(raw, ["user_id"]))
    changed = F.col("prev_lang").isNotNull() & (F.col("lang") != F.col("prev_lang"))
    return with_prev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("choices"),
        F.count(F.when(changed, 1)).alias("changes"),
        F.count_distinct("lang").alias("distinct_langs"),
    )


def request_locale_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The locale the sender's page showed at the time of each request."""
    found = locale_at_request(inputs.normalized(spark, root), read_table(spark, root, "language_choices"),
                              read_table(spark, root, "visitors"))
    return flag_supported(found, inputs.catalog(spark, root)).select("submission_id", "user_id", "ts", "locale", "supported")


def locale_at_request(requests: DataFrame, choices: DataFrame, visitors: DataFrame) -> DataFrame:
    """``(submission_id, user_id, ts, locale)``: what each sender's page showed when it sent.

    The saved language as of a request is the sender's last choice at or before the
    request's time.  Requests and choices of a user are merged into one ordered
    stream per user, and each request takes the last choice before it: an as-of join
    written as an ordered scan, so no pair of rows is ever materialized.
    """
    reqs = requests.select("submission_id", "user_id", "ts")
    senders = reqs.select("user_id").union(choices.select("user_id"))
    choices = choices.dropDuplicates(["seq"]).select("user_id", "ts", "seq", blank_if_null("lang").alias("lang"))
    # A choice at the same time as a request counts as saved before it: choices sort
    # first at equal ts, then by seq.
    events = reqs.select(
        "user_id", "ts", F.lit(1).alias("kind"), F.col("submission_id").alias("seq"),
        F.lit(None).cast("string").alias("lang"), "submission_id",
    ).filter(F.col("user_id").isNotNull()).unionByName(
        choices.select(
            "user_id", "ts", F.lit(0).alias("kind"), "seq", "lang",
            F.lit(None).cast("bigint").alias("submission_id"),
        )
    )
    scanned = previous_values(
        events, ["user_id"], ["ts", "kind", "seq"], ["lang"], only_from=F.col("kind") == 0, inclusive=False,
        hot=hot_key_table(senders, ["user_id"]),
    ).filter(F.col("kind") == 1).select("submission_id", F.col("prev_lang").alias("saved"))
    return (
        reqs.join(scanned, "submission_id", "left")
        .join(visitors.select("user_id", "has_selector"), "user_id", "left")
        .withColumn(
            "locale",
            F.when(F.col("has_selector").isNull(), F.lit(DEFAULT_LOCALE)).otherwise(
                locale_rule(F.col("has_selector"), F.col("saved"))
            ),
        )
        .select("submission_id", "user_id", "ts", "locale")
    )


# Reference SQL (DuckDB) ----------------------------------------------------------

# Text of (locale, key) with the Spanish fallback, for any locale value.
_LABEL_JOIN = """
LEFT JOIN catalog ex ON ex.locale = x.locale AND ex.key = x.k
LEFT JOIN catalog es ON es.locale = 'es' AND es.key = x.k
"""

_SENDER_LOCALE = """
SELECT r.*, coalesce(rv.locale, 'es') AS locale FROM {src} r LEFT JOIN resolved rv USING (user_id)
"""

LOAD_CATALOG_SQL = _with(LOCALE_CTES, "SELECT locale, key, text FROM catalog")

CATALOG_GAPS_SQL = _with(
    LOCALE_CTES,
    """
SELECT l.locale, k.key, es.text AS fallback_text
FROM (SELECT DISTINCT locale FROM catalog) l, (SELECT DISTINCT key FROM catalog) k
LEFT JOIN catalog c ON c.locale = l.locale AND c.key = k.key
LEFT JOIN catalog es ON es.locale = 'es' AND es.key = k.key
WHERE c.key IS NULL
""",
)

LATEST_LANGUAGE_SQL = _with(LOCALE_CTES, "SELECT * FROM latest")

RESOLVE_VISITOR_LOCALE_SQL = _with(LOCALE_CTES, "SELECT * FROM resolved")

SERVICE_LABELS_SQL = _with(
    INTAKE_CTES + LOCALE_CTES + [("located", _SENDER_LOCALE.format(src="normalized"))],
    """
SELECT x.submission_id, x.service, x.locale, coalesce(ex.text, es.text) AS label
FROM (SELECT *, CASE WHEN service = '' THEN 'formPlaceholders.selectService'
                     ELSE 'serviceOptions.' || service END AS k FROM located) x
""" + _LABEL_JOIN,
)

REQUESTS_BY_SERVICE_LOCALE_SQL = _with(
    INTAKE_CTES + LOCALE_CTES + [("located", _SENDER_LOCALE.format(src="(SELECT * FROM checked WHERE accepted)"))],
    """
SELECT x.locale, x.service, coalesce(ex.text, es.text) AS label, count(*) AS requests
FROM (SELECT *, CASE WHEN service = '' THEN 'formPlaceholders.selectService'
                     ELSE 'serviceOptions.' || service END AS k FROM located) x
""" + _LABEL_JOIN + "GROUP BY ALL",
)

SERVICE_SHARE_BY_LOCALE_SQL = _with(
    INTAKE_CTES + LOCALE_CTES + [("located", _SENDER_LOCALE.format(src="(SELECT * FROM checked WHERE accepted)"))],
    """
SELECT locale, service, requests, sum(requests) OVER (PARTITION BY locale) AS locale_total,
  requests / sum(requests) OVER (PARTITION BY locale) AS share
FROM (SELECT locale, service, count(*) AS requests FROM located GROUP BY ALL)
""",
)

LOCALIZE_DELIVERY_MESSAGES_SQL = _with(
    LOCALE_CTES + [
        ("classified", CLASSIFIED),
        ("senders", "SELECT DISTINCT submission_id, user_id FROM quote_requests"),
        ("attempts", "SELECT c.*, s.user_id FROM classified c JOIN senders s USING (submission_id)"),
        ("located", _SENDER_LOCALE.format(src="attempts")),
    ],
    """
SELECT x.submission_id, x.ts, x.status, x.body, x.outcome, x.locale, coalesce(ex.text, es.text) AS message
FROM (SELECT *, CASE outcome WHEN 'success' THEN 'formMessages.success' WHEN 'server_error' THEN 'formMessages.error'
                     ELSE 'formMessages.connectionError' END AS k FROM located) x
""" + _LABEL_JOIN,
)

LOCALIZED_SITE_TEXTS_SQL = _with(
    LOCALE_CTES,
    """
SELECT x.locale, x.k AS key, coalesce(ex.text, es.text) AS text, x.used_by
FROM (SELECT u.locale, u.used_by, k.key AS k
      FROM (SELECT locale, count(*) AS used_by FROM resolved GROUP BY locale) u,
           (SELECT DISTINCT key FROM catalog) k) x
""" + _LABEL_JOIN,
)

VISITOR_LOCALE_DAILY_SQL = _with(
    LOCALE_CTES,
    f"""
SELECT {_day('v.landed_at')} AS day, r.locale, r.supported, count(*) AS visitors
FROM visitors v JOIN resolved r USING (user_id) GROUP BY ALL
""",
)

UNSUPPORTED_LOCALE_VALUES_SQL = _with(
    LOCALE_CTES, "SELECT locale, count(*) AS users FROM resolved WHERE NOT supported GROUP BY locale"
)

LANGUAGE_SWITCH_COUNTS_SQL = """
SELECT user_id, count(*) AS choices,
  count(*) FILTER (WHERE prev IS NOT NULL AND lang <> prev) AS changes,
  count(DISTINCT lang) AS distinct_langs
FROM (
  SELECT user_id, coalesce(lang, '') AS lang,
    lag(coalesce(lang, '')) OVER (PARTITION BY user_id ORDER BY ts, seq) AS prev
  FROM (SELECT DISTINCT * FROM language_choices)
) GROUP BY user_id
"""

REQUEST_LOCALE_AS_OF_SQL = _with(
    INTAKE_CTES + LOCALE_CTES + [
        ("choices", "SELECT DISTINCT user_id, ts, seq, coalesce(lang, '') AS lang FROM language_choices"),
        ("saved", """
SELECT n.submission_id, arg_max(c.lang, (c.ts, c.seq)) AS lang
FROM normalized n JOIN choices c ON c.user_id = n.user_id AND c.ts <= n.ts
GROUP BY n.submission_id
"""),
    ],
    """
SELECT n.submission_id, n.user_id, n.ts,
  CASE WHEN v.user_id IS NULL THEN 'es' WHEN NOT v.has_selector THEN 'en'
       ELSE coalesce(nullif(s.lang, ''), 'es') END AS locale,
  (CASE WHEN v.user_id IS NULL THEN 'es' WHEN NOT v.has_selector THEN 'en'
        ELSE coalesce(nullif(s.lang, ''), 'es') END) IN (SELECT DISTINCT locale FROM catalog) AS supported
FROM normalized n LEFT JOIN visitors v USING (user_id) LEFT JOIN saved s USING (submission_id)
""",
)
