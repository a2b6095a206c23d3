"""Translation bundles flattened into a ``(locale, key, text)`` lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import variant_type

CATALOG_COLUMNS = ("locale", "key", "text")


def _entries(v):
    return F.try_variant_get(v, "$", "map<string,variant>")


def load_catalog(bundles: DataFrame) -> DataFrame:
    """One row per ``(locale, key)`` string leaf of each locale's JSON bundle.

    Top-level keys stay as they are and one level of groups becomes ``parent.child``.
    Strings are kept exactly; objects themselves and non-string leaves give no row.
    """
    top = bundles.select(
        "locale", F.explode(_entries(F.try_parse_json("bundle"))).alias("key", "value")
    )
    leaves = top.filter(variant_type(F.col("value")) == "STRING").select(
        "locale", "key", F.variant_get("value", "$", "string").alias("text")
    )
    nested = (
        top.filter(variant_type(F.col("value")) == "OBJECT")
        .select("locale", F.col("key").alias("parent"), F.explode(_entries(F.col("value"))).alias("child", "value"))
        .filter(variant_type(F.col("value")) == "STRING")
        .select(
            "locale",
            F.concat_ws(".", "parent", "child").alias("key"),
            F.variant_get("value", "$", "string").alias("text"),
        )
    )
    return leaves.unionByName(nested)
