"""Fixed schemas of the intake tables and readers that apply them.

Reading with a declared schema keeps the plan independent of file metadata, lets
Spark prune columns at the Parquet scan and push filters into it, and fails loudly
when a file's types drift instead of silently widening them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sluice.session import in_small_tasks


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


QUOTE_REQUESTS = _schema(
    ("submission_id", LongType()), ("ts", TimestampType()), ("user_id", LongType()),
    ("name", StringType()), ("email", StringType()), ("phone", StringType()),
    ("service", StringType()), ("message", StringType()),
)
DELIVERY_LOG = _schema(
    ("submission_id", LongType()), ("ts", TimestampType()), ("status", IntegerType()), ("body", StringType()),
)
FIELD_CHECKS = _schema(
    ("seq", LongType()), ("ts", TimestampType()), ("record_id", LongType()),
    ("field", StringType()), ("kind", StringType()), ("value", StringType()),
)
LANGUAGE_CHOICES = _schema(
    ("seq", LongType()), ("ts", TimestampType()), ("user_id", LongType()), ("lang", StringType()),
)
VISITORS = _schema(("user_id", LongType()), ("has_selector", BooleanType()), ("landed_at", TimestampType()))
VIEWPORT_EVENTS = _schema(
    ("seq", LongType()), ("ts", TimestampType()), ("user_id", LongType()),
    ("item", StringType()), ("visible", BooleanType()), ("value", DoubleType()),
)
INTAKE_LINES = _schema(("line_id", LongType()), ("received_at", TimestampType()), ("line", StringType()))
LOCALE_BUNDLES = _schema(("locale", StringType()), ("bundle", StringType()))

SCHEMAS: dict[str, StructType] = {
    "quote_requests": QUOTE_REQUESTS,
    "delivery_log": DELIVERY_LOG,
    "field_checks": FIELD_CHECKS,
    "language_choices": LANGUAGE_CHOICES,
    "visitors": VISITORS,
    "viewport_events": VIEWPORT_EVENTS,
    "intake_lines": INTAKE_LINES,
    "locale_bundles": LOCALE_BUNDLES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one intake table with its fixed schema."""
    return in_small_tasks(spark).read.schema(SCHEMAS[name]).parquet(table_path(root, name))


CORRUPT_COLUMN = "_corrupt_record"


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load form submissions into the fixed request schema.

    ``fmt="json"`` reads JSON lines in permissive mode: a line that does not fit the
    schema keeps its raw text in ``_corrupt_record`` (null for good lines), so it can
    be quarantined instead of failing the job or vanishing.
    """
    if fmt == "parquet":
        return spark.read.schema(QUOTE_REQUESTS).parquet(path)
    if fmt == "json":
        schema = StructType(QUOTE_REQUESTS.fields + [StructField(CORRUPT_COLUMN, StringType(), True)])
        return (
            spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .json(path)
        )
    raise ValueError(f"unsupported format: {fmt}")
