"""Splitting cleaned requests into accepted rows and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.rules import ADVISORY_RULES, BLOCKING_RULES, FORM_FIELDS, RuleSet, with_violations

REQUEST_COLUMNS = ("submission_id", "ts", "user_id", *FORM_FIELDS)

STRICT_REASON_TYPE = "array<struct<field:string,code:string,rule_set:string>>"


def check_requests(cleaned: DataFrame, rules: RuleSet = BLOCKING_RULES) -> DataFrame:
    """Add ``accepted`` and ``reasons``: only ``rules`` (the markup's blocking constraints) reject.

    ``reasons`` lists ``(field, code)`` in form order and is empty for accepted rows.
    """
    return with_violations(cleaned.select(*REQUEST_COLUMNS), rules, "reasons").select(
        *REQUEST_COLUMNS, (F.size("reasons") == 0).alias("accepted"), "reasons"
    )


def check_requests_strict(cleaned: DataFrame) -> DataFrame:
    """Like ``check_requests`` but the advisory checks reject too.

    ``reasons`` holds ``(field, code, rule_set)``, by form position, blocking first.
    """
    def tagged(rules):
        return F.transform(
            F.col(f"_{rules.name}"),
            lambda r: F.struct(
                r["field"].alias("field"), r["code"].alias("code"), F.lit(rules.name).alias("rule_set")
            ),
        )

    order = F.array(*[F.lit(f) for f in FORM_FIELDS])
    both = F.concat(tagged(BLOCKING_RULES), tagged(ADVISORY_RULES))
    ranked = F.transform(
        both,
        lambda r: F.struct(
            F.array_position(order, r["field"]).alias("pos"),
            F.when(r["rule_set"] == "blocking", 0).otherwise(1).alias("set_pos"),
            r.alias("r"),
        ),
    )
    reasons = F.transform(F.array_sort(ranked), lambda x: x["r"]).cast(STRICT_REASON_TYPE)
    both_sets = with_violations(
        with_violations(cleaned.select(*REQUEST_COLUMNS), BLOCKING_RULES, "_blocking"), ADVISORY_RULES, "_advisory"
    )
    return (
        both_sets.select(*REQUEST_COLUMNS, reasons.alias("reasons"))
        .select(*REQUEST_COLUMNS, (F.size("reasons") == 0).alias("accepted"), "reasons")
    )


def accepted_path(out: str) -> str:
    """The accepted table of a split written under ``out``."""
    return f"{out.rstrip('/')}/accepted=true"


def quarantine_path(out: str) -> str:
    """The quarantine table (rows with their reasons) of a split written under ``out``."""
    return f"{out.rstrip('/')}/accepted=false"


def write_split(checked: DataFrame, out: str) -> None:
    """Write accepted rows and the quarantine as two tables in one pass over the data.

    The rows are written partitioned by ``accepted``, so ``accepted_path(out)`` and
    ``quarantine_path(out)`` are two Parquet tables of the same schema and nothing
    is cached.  ``out`` is overwritten as a whole, so running the job again on the
    same input leaves both tables unchanged.
    """
    checked.write.mode("overwrite").partitionBy("accepted").parquet(out)


def read_split(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Both written tables together, with the schema of what was written."""
    return spark.read.schema(schema).parquet(out)
