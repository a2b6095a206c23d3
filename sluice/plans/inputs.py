"""Shared inputs of the jobs: each table read once with its schema, plus derived views.

Every job takes ``root``, a folder holding ``<table>.parquet`` datasets, and builds a
lazy plan; nothing here runs an action except the size checks of broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.delivery import classify_deliveries
from sluice.operators.intake import check_requests
from sluice.operators.localization import latest_language, resolve_visitor_locale
from sluice.operators.normalize import clean_fields, normalize_quotes
from sluice.sources.catalog import load_catalog
from sluice.sources.tables import read_table


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_requests")


def normalized(spark: SparkSession, root: str) -> DataFrame:
    return normalize_quotes(requests(spark, root))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows as stored, copies included, for jobs that reduce a row before de-duplicating."""
    return clean_fields(requests(spark, root))


def checked(spark: SparkSession, root: str) -> DataFrame:
    """Every request once, with its verdict.

    Copies of a request are identical, so the rules run before the de-duplication: a
    report that only counts verdicts then shuffles no form texts.
    """
    return check_requests(cleaned(spark, root)).dropDuplicates(["submission_id"])


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return checked(spark, root).filter("accepted")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(read_table(spark, root, "locale_bundles"))


def latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_language(read_table(spark, root, "language_choices"))


def resolved(spark: SparkSession, root: str) -> DataFrame:
    return resolve_visitor_locale(read_table(spark, root, "visitors"), latest(spark, root), catalog(spark, root))


def classified(spark: SparkSession, root: str) -> DataFrame:
    return classify_deliveries(read_table(spark, root, "delivery_log"))
