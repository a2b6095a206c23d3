"""Saved language, resolved locale and localized texts.

The page keeps one saved language per browser, shows English when it has no
selector, and falls back to Spanish text for anything it cannot translate.  Here
those rules run over tables: the saved language is a last-write-wins reduction of
the choice log per user, and texts are looked up in the flattened catalog.  The
catalog comes from a handful of small bundles, so Spark's size estimate puts it
under the broadcast threshold and every lookup is a broadcast hash join; a catalog
that outgrew the threshold would fall back to a shuffle join on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import blank_if_null
from sluice.operators.keyed import latest_values

DEFAULT_LOCALE = "es"
NO_SELECTOR_LOCALE = "en"
SERVICE_KEY_PREFIX = "serviceOptions."
PLACEHOLDER_KEY = "formPlaceholders.selectService"

# Outcome of a delivery attempt to the catalog key of the message the visitor reads.
OUTCOME_MESSAGE_KEYS = {
    "success": "formMessages.success",
    "server_error": "formMessages.error",
    "connection_error": "formMessages.connectionError",
}


def latest_language(choices: DataFrame) -> DataFrame:
    """Last choice per user in ``(ts, seq)`` order; null reads as ``''`` and still counts.

    ``max`` of a ``(ts, seq, lang)`` struct is exact under repeats and arrival order,
    and its partial aggregate keeps a heavy user from landing in one task.
    """
    blanked = choices.withColumn("lang", blank_if_null("lang"))
    return latest_values(blanked, ["user_id"], ["ts", "seq"], ["lang"]).select("user_id", "lang", "ts", "seq")


def catalog_locales(catalog: DataFrame) -> DataFrame:
    return catalog.select("locale").distinct()


def locale_rule(has_selector: Column, saved: Column) -> Column:
    """English without a selector; otherwise the saved value, Spanish when none or empty."""
    return F.when(~has_selector, F.lit(NO_SELECTOR_LOCALE)).otherwise(
        F.coalesce(F.nullif(saved, F.lit("")), F.lit(DEFAULT_LOCALE))
    )


def flag_supported(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``supported``: the locale exactly matches a catalog locale."""
    locales = catalog_locales(catalog).withColumn("supported", F.lit(True))
    return df.join(locales, "locale", "left").withColumn("supported", F.coalesce("supported", F.lit(False)))


def resolve_visitor_locale(visitors: DataFrame, latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(user_id, locale, supported)`` for every visitor; values are kept exactly."""
    resolved = visitors.join(latest.select("user_id", "lang"), "user_id", "left").select(
        "user_id", locale_rule(F.col("has_selector"), F.col("lang")).alias("locale")
    )
    return flag_supported(resolved, catalog).select("user_id", "locale", "supported")


def sender_locale(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach the sender's resolved locale; a null or unknown sender reads Spanish."""
    return rows.join(resolved.select("user_id", "locale"), "user_id", "left").withColumn(
        "locale", F.coalesce("locale", F.lit(DEFAULT_LOCALE))
    )


def lookup_text(rows: DataFrame, catalog: DataFrame, key: str = "key", out: str = "text") -> DataFrame:
    """Catalog text of each row's ``(locale, key)``, else the Spanish text, else null."""
    exact = catalog.select("locale", F.col("key").alias(key), F.col("text").alias("_exact"))
    fallback = catalog.filter(F.col("locale") == DEFAULT_LOCALE).select(
        F.col("key").alias(key), F.col("text").alias("_es")
    )
    return (
        rows.join(exact, ["locale", key], "left")
        .join(fallback, key, "left")
        .withColumn(out, F.coalesce("_exact", "_es"))
        .drop("_exact", "_es")
    )


def service_label_key(service: Column) -> Column:
    return F.when(service == "", F.lit(PLACEHOLDER_KEY)).otherwise(F.concat(F.lit(SERVICE_KEY_PREFIX), service))


def label_services(requests: DataFrame, resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(submission_id, service, locale, label)``: the service in the sender's language."""
    located = sender_locale(requests, resolved).withColumn("label_key", service_label_key(F.col("service")))
    return lookup_text(located, catalog, key="label_key", out="label").select(
        "submission_id", "service", "locale", "label"
    )
