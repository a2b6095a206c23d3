"""Raw JSON lines of requests from the file channel, parsed into the request schema.

A line is valid when it is exactly one JSON object without repeated keys whose
``submission_id`` is an integer that fits 64 bits and whose other known keys are
absent, null or of their type: ``ts`` an ISO text ``YYYY-MM-DDTHH:MM:SS[.f{1,6}]Z``,
``user_id`` a 64-bit integer, the form fields strings.  Keys match case-sensitively
and unknown keys are ignored.  Values are taken unchanged.  Parsing is done by
Spark's JSON-to-VARIANT parser plus a structural check for trailing text, so it
stays on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import member, strict_json, variant_type
from sluice.operators.rules import FORM_FIELDS

PARSED_COLUMNS = ("line_id", "valid", "submission_id", "ts", "user_id", *FORM_FIELDS)

ISO_UTC = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z\z"


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line: ``valid`` and the record columns (all null for invalid lines).

    Further columns of ``lines`` named in ``keep`` stay.
    """
    v = strict_json(F.col("line"))
    typed = lines.select("line_id", "received_at", "line", *keep, v.alias("_v")).select(
        "*",
        *[variant_type(member(F.col("_v"), k)).alias(f"_t_{k}") for k in ("submission_id", "ts", "user_id", *FORM_FIELDS)],
        F.try_variant_get(F.col("_v"), "$.ts", "string").alias("_ts_text"),
    )
    ts_value = F.col("_ts_text").try_cast("timestamp")
    ts_ok = _absent_or_null(F.col("_t_ts")) | (
        (F.col("_t_ts") == "STRING") & F.col("_ts_text").rlike(ISO_UTC) & ts_value.isNotNull()
    )
    valid = (
        F.col("_v").isNotNull()
        & (variant_type(F.col("_v")) == "OBJECT")
        & (F.col("_t_submission_id") == "BIGINT")
        & ts_ok
        & (_absent_or_null(F.col("_t_user_id")) | (F.col("_t_user_id") == "BIGINT"))
    )
    for f in FORM_FIELDS:
        valid = valid & (_absent_or_null(F.col(f"_t_{f}")) | (F.col(f"_t_{f}") == "STRING"))
    valid = F.coalesce(valid, F.lit(False))

    def value(path: str, typ: str) -> Column:
        return F.when(F.col("valid"), F.try_variant_get(F.col("_v"), path, typ))

    return typed.withColumn("valid", valid).select(
        "line_id", "received_at", "line", *keep, "valid",
        value("$.submission_id", "bigint").alias("submission_id"),
        F.when(F.col("valid"), ts_value).alias("ts"),
        value("$.user_id", "bigint").alias("user_id"),
        *[value(f"$.{f}", "string").alias(f) for f in FORM_FIELDS],
    )


def first_line_per_request(parsed: DataFrame) -> DataFrame:
    """Valid lines reduced to one per ``submission_id``: the one with the least ``line_id``."""
    cols = ("ts", "user_id", *FORM_FIELDS)
    return (
        parsed.filter("valid")
        .groupBy("submission_id")
        .agg(F.min(F.struct("line_id", *cols)).alias("_first"))
        .select("submission_id", F.col("_first.line_id").alias("line_id"), *[F.col(f"_first.{c}").alias(c) for c in cols])
    )
