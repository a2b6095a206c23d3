"""Leads that would otherwise be lost: repairable requests, and those of another channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import js_trim
from sluice.operators.contacts import first_matches
from sluice.operators.intake import REQUEST_COLUMNS, read_split, write_split
from sluice.operators.rules import BLOCKING_RULES, FORM_FIELDS, field_code
from sluice.plans import inputs
from sluice.plans.lines import INTAKE_LINES_TO_REQUESTS_SQL, intake_lines_to_requests
from sluice.plans.sql_fragments import INTAKE_CTES, blocking_code
from sluice.plans.sql_fragments import jtrim as _jtrim
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.session import new_run_folder, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHANNELS = ("web", "file")  # at equal times the first comes first


def repaired_value(field: str) -> Column:
    """What a sender most likely meant: no padding, no phone brackets, a service code in lower case."""
    value = F.col(field)
    if field == "phone":
        value = F.translate(value, "()", "")
    if field == "service":
        value = F.translate(value, UPPER, LOWER)
    return js_trim(value)


def repair_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined requests with every repair that makes a field valid.

    Those without reasons left go to the accepted table under ``out``, the others to the
    quarantine beside it, in one pass; both are read back.
    """
    out = out or new_run_folder(spark, "repair_quarantine")
    rows = inputs.checked(spark, root).where("not accepted")
    rows = rows.withColumns({f"new_{f}": repaired_value(f) for f in FORM_FIELDS})
    failed = F.transform("reasons", lambda r: r["field"])
    rows = rows.withColumns({f"mended_{f}": F.array_contains(failed, f) & field_code(BLOCKING_RULES, f, F.col(f"new_{f}")).isNull()
                             for f in FORM_FIELDS})
    mended = F.array_compact(F.array(*[F.when(F.col(f"mended_{f}"), f) for f in FORM_FIELDS]))
    rows = rows.withColumn("repaired", mended).withColumn(
        "reasons", F.filter("reasons", lambda r: ~F.array_contains(F.col("repaired"), r["field"])))
    values = [F.when(F.col(f"mended_{f}"), F.col(f"new_{f}")).otherwise(F.col(f)).alias(f) for f in FORM_FIELDS]
    result = rows.select("submission_id", "ts", "user_id", *values, "repaired", (F.size("reasons") == 0).alias("accepted"), "reasons")
    write_split(result, out)
    return read_split(spark, out, result.schema).select(*result.columns)


def unify_request_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests of the web form and of the file channel in one table, repeats marked.

    A repeat names the first request it matches, in whichever channel, by the rule for
    resubmissions.  Unparseable lines stay in the quarantine of the file intake.
    """
    out = out or new_run_folder(spark, "unify_request_channels")
    web, file = (df.select(F.lit(i).alias("rank"), *REQUEST_COLUMNS, "accepted", "reasons")
                 for i, df in enumerate((inputs.checked(spark, root), intake_lines_to_requests(spark, root))))
    both = stored(web.union(file), "channels")
    ids = ["rank", "submission_id"]
    repeats = first_matches(both, ids).where("first_rank != rank or first_submission_id != submission_id")
    name = F.create_map(*[F.lit(x) for pair in enumerate(CHANNELS) for x in pair])
    result = both.join(repeats.select(*ids, "first_rank", F.col("first_submission_id").alias("original_id")), ids, "left").select(
        name[F.col("rank")].alias("channel"), *REQUEST_COLUMNS, "accepted", "reasons",
        name[F.col("first_rank")].alias("original_channel"), "original_id")
    result.write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


# Reference SQL (DuckDB) ----------------------------------------------------------

_MEANT = {f: _jtrim({"phone": "replace(replace(phone, '(', ''), ')', '')",
                     "service": f"translate(service, '{UPPER}', '{LOWER}')"}.get(f, f)) for f in FORM_FIELDS}

REPAIR_QUARANTINE_SQL = _with(
    INTAKE_CTES + [
        ("meant", "SELECT *, " + ", ".join(f"{v} AS n_{f}" for f, v in _MEANT.items()) + " FROM checked WHERE NOT accepted"),
        ("judged", "SELECT *, list_filter([" + ", ".join(
            f"CASE WHEN list_contains(list_transform(reasons, lambda r: r.field), '{f}') AND ({blocking_code(f, f'n_{f}')}) IS NULL THEN '{f}' END"
            for f in FORM_FIELDS) + "], lambda x: x IS NOT NULL) AS repaired FROM meant"),
        ("kept", "SELECT * REPLACE (list_filter(reasons, lambda r: NOT list_contains(repaired, r.field)) AS reasons) FROM judged"),
    ],
    "SELECT submission_id, ts, user_id, " + ", ".join(
        f"CASE WHEN list_contains(repaired, '{f}') THEN n_{f} ELSE {f} END AS {f}" for f in FORM_FIELDS)
    + ", repaired, len(reasons) = 0 AS accepted, reasons FROM kept",
)

UNIFY_REQUEST_CHANNELS_SQL = _with(
    INTAKE_CTES + [
        ("filed", INTAKE_LINES_TO_REQUESTS_SQL),
        ("everything", "SELECT 0 AS rank, * FROM checked UNION ALL SELECT 1, * FROM filed"),
        ("keyed", f"SELECT *, lower({_jtrim('email')}) AS k FROM everything WHERE user_id IS NOT NULL AND ts IS NOT NULL"),
        ("repeats", """
SELECT r.rank, r.submission_id, min({'t': c.ts, 'rank': c.rank, 'id': c.submission_id}) AS o
FROM keyed r JOIN keyed c ON c.user_id = r.user_id AND c.k = r.k AND c.service = r.service AND c.message = r.message
 AND (c.ts, c.rank, c.submission_id) < (r.ts, r.rank, r.submission_id) AND epoch_us(r.ts) - epoch_us(c.ts) <= 600000000
GROUP BY ALL
"""),
    ],
    """
SELECT ['web', 'file'][e.rank + 1] AS channel, e.*, ['web', 'file'][r.o.rank + 1] AS original_channel, r.o.id AS original_id
FROM everything e LEFT JOIN repeats r USING (rank, submission_id)
""",
)
