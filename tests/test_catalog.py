"""Flattening translation bundles and looking texts up with fallbacks."""

import json

from pyspark.sql import functions as F

from sluice.operators.localization import (
    label_services,
    latest_language,
    resolve_visitor_locale,
)
from sluice.sources.catalog import load_catalog

# A small made-up pair of bundles: top-level keys, one level of groups, a key only
# one locale has, and leaves that are not strings.
BUNDLES = {
    "es": {
        "inicio": "Inicio",
        "formPlaceholders": {"selectService": "Seleccione un servicio"},
        "serviceOptions": {"oficinas": "Limpieza de Oficinas", "pisos": "Pisos", "nieve": "Nieve"},
        "count": 3, "flag": True, "nothing": None, "list": ["a"],
    },
    "en": {
        "inicio": "Home",
        "formPlaceholders": {"selectService": "Select a service", "n": 1},
        "serviceOptions": {"oficinas": "Office Cleaning", "pisos": "Floors"},
        "onlyEn": " padded ",
    },
}


def bundles_df(spark):
    return spark.createDataFrame([(k, json.dumps(v)) for k, v in BUNDLES.items()], "locale string, bundle string")


def test_load_catalog(spark):
    rows = {(r.locale, r.key): r.text for r in load_catalog(bundles_df(spark)).collect()}
    assert rows[("es", "serviceOptions.pisos")] == "Pisos"
    assert rows[("en", "onlyEn")] == " padded "
    assert ("es", "count") not in rows and ("es", "list") not in rows and ("en", "formPlaceholders.n") not in rows
    assert len(rows) == 5 + 5


def test_locale_resolution_and_labels(spark):
    catalog = load_catalog(bundles_df(spark))
    visitors = spark.createDataFrame(
        [(1, True), (2, False), (3, True), (4, True), (5, True)], "user_id bigint, has_selector boolean"
    )
    choices = spark.createDataFrame(
        [(1, None, 10, "en"), (1, None, 11, "es"), (2, None, 1, "es"), (3, None, 5, "fr"), (4, None, 7, None)],
        "user_id bigint, ts timestamp, seq bigint, lang string",
    ).withColumn("ts", F.lit("2026-03-01 00:00:00").cast("timestamp"))
    resolved = resolve_visitor_locale(visitors, latest_language(choices), catalog)
    got = {r.user_id: (r.locale, r.supported) for r in resolved.collect()}
    assert got == {1: ("es", True), 2: ("en", True), 3: ("fr", False), 4: ("es", True), 5: ("es", True)}
    reqs = spark.createDataFrame(
        [(100, 2, "pisos"), (101, 2, "nieve"), (102, 3, "oficinas"), (103, None, ""), (104, 99, "Pisos"), (105, 2, "")],
        "submission_id bigint, user_id bigint, service string",
    )
    labels = {r.submission_id: (r.locale, r.label) for r in label_services(reqs, resolved, catalog).collect()}
    assert labels == {
        100: ("en", "Floors"),
        101: ("en", "Nieve"),
        102: ("fr", "Limpieza de Oficinas"),
        103: ("es", "Seleccione un servicio"),
        104: ("es", None),
        105: ("en", "Select a service"),
    }
