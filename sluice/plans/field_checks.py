"""Field-check jobs: which form fields are shown in error, and how errors come and go.

The page validates a field when the visitor leaves it (``blur``) and, while the
field is in error, on every edit (``input``); an edit of a field not in error does
nothing.  So the state after any event is decided by the latest event that is
either a blur or a valid value: in error exactly when that event is an invalid
blur.  Events of the other kind (invalid edits) never change the state.  This
turns the replay into aggregates and filtered neighbour scans instead of a
sequential fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import blank_if_null, seconds_between, utc_day
from sluice.operators.normalize import clean_fields
from sluice.operators.ordered import HOT_KEY_ROWS, hot_key_table, previous_values
from sluice.operators.rules import ADVISORY_RULES, BLOCKING_RULES, FORM_FIELDS, RuleSet, field_code, with_violations
from sluice.plans.sql_fragments import CHECKED, CODES, FIELD_CTES, normalized_from
from sluice.plans.sql_fragments import day as _day
from sluice.plans.sql_fragments import seconds as _seconds
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.sources.tables import read_table

KEYS = ["record_id", "field"]


def advisory_code_of(field: Column, value: Column, rules: RuleSet = ADVISORY_RULES) -> Column:
    """The code of ``value`` under ``rules`` for the row's own field, null when valid."""
    expr = None
    for f in FORM_FIELDS:
        code = field_code(rules, f, value)
        expr = F.when(field == f, code) if expr is None else expr.when(field == f, code)
    return expr


def checked_events(events: DataFrame, rules: RuleSet = ADVISORY_RULES) -> DataFrame:
    """Field events with ``code`` and ``invalid`` under ``rules`` (the page's checks); null reads as empty."""
    return events.filter(F.col("kind").isin("blur", "input")).withColumn(
        "code", advisory_code_of(F.col("field"), blank_if_null("value"), rules)
    ).withColumn("invalid", F.col("code").isNotNull())


def field_events(spark: SparkSession, root: str) -> DataFrame:
    return checked_events(read_table(spark, root, "field_checks"))


def open_errors(events: DataFrame) -> DataFrame:
    """Fields in error after their last event, with that event's code, ts and seq.

    In error exactly when the latest blur is later than the latest valid event.
    Every part is a ``max`` of ``(ts, seq)``, exact under repeats and arrival order.
    """
    pos = F.struct("ts", "seq")
    state = events.groupBy(*KEYS).agg(
        F.max(F.when(F.col("kind") == "blur", pos)).alias("last_blur"),
        F.max(F.when(~F.col("invalid"), pos)).alias("last_valid"),
        F.max(F.struct("ts", "seq", "code")).alias("last"),
    )
    is_open = F.col("last_blur").isNotNull() & (
        F.col("last_valid").isNull() | (F.col("last_blur") > F.col("last_valid"))
    )
    return state.filter(is_open).select(
        *KEYS, F.col("last.code").alias("code"), F.col("last.ts").alias("last_ts"), F.col("last.seq").alias("last_seq")
    )


def open_field_errors(spark: SparkSession, root: str) -> DataFrame:
    """Form fields still shown in error after replaying each form's field events."""
    return open_errors(field_events(spark, root))


def forms_with_open_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per form: the fields still in error, in form order, and the latest of their events."""
    order = F.array(*[F.lit(f) for f in FORM_FIELDS])
    fields = F.transform(
        F.array_sort(F.collect_list(F.struct(F.array_position(order, F.col("field")).alias("p"), F.col("field").alias("f")))),
        lambda x: x["f"],
    )
    return open_field_errors(spark, root).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("open_fields"), fields.alias("fields"), F.max("last_ts").alias("last_ts")
    )


def field_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per field and day: blur checks, invalid ones and the invalid rate."""
    blurs = field_events(spark, root).dropDuplicates(["seq"]).filter(F.col("kind") == "blur")
    return (
        blurs.groupBy(utc_day("ts").alias("day"), "field")
        .agg(F.count(F.lit(1)).alias("checks"), F.count(F.when(F.col("invalid"), 1)).alias("invalid"))
        .withColumn("invalid_rate", F.col("invalid") / F.col("checks"))
    )


def _with_hot_keys(events: DataFrame, scan: dict) -> dict:
    """Find the hot (form, field) keys once, on the raw events, for every scan that follows."""
    if "hot" not in scan:
        scan = {**scan, "hot": hot_key_table(events, KEYS, scan.get("hot_rows", HOT_KEY_ROWS))}
    return scan


def transitions(events: DataFrame, **scan) -> DataFrame:
    """State-changing events with ``was_error``, the state just before each of them.

    Only blurs and valid events can change the state, and the state before one of
    them is whether the previous such event was an invalid blur.
    """
    scan = _with_hot_keys(events, scan)
    deciding = events.dropDuplicates(["seq"]).filter((F.col("kind") == "blur") | ~F.col("invalid")).withColumn(
        "err_after", (F.col("kind") == "blur") & F.col("invalid")
    )
    scanned = previous_values(deciding, KEYS, ["ts", "seq"], ["err_after"], **scan)
    return scanned.withColumn("was_error", F.coalesce("prev_err_after", F.lit(False)))


def error_transitions(events: DataFrame, **scan) -> DataFrame:
    t = transitions(events, **_with_hot_keys(events, scan))
    was, after = F.col("was_error"), F.col("err_after")
    counts = t.groupBy("field").agg(
        F.count(F.when(~was & after, 1)).alias("raised"),
        F.count(F.when(was & ~after & (F.col("kind") == "input"), 1)).alias("cleared_by_input"),
        F.count(F.when(was & ~after & (F.col("kind") == "blur"), 1)).alias("cleared_by_blur"),
    )
    still = open_errors(events).groupBy("field").agg(F.count(F.lit(1)).alias("still_open"))
    fields = events.select("field").distinct()
    return (
        fields.join(counts, "field", "left")
        .join(still, "field", "left")
        .select(
            "field",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("raised", "cleared_by_input", "cleared_by_blur", "still_open")],
        )
    )


def error_transitions_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Per field: errors raised, cleared while typing, cleared on leaving, and still open."""
    return error_transitions(field_events(spark, root))


def error_episodes(events: DataFrame, **scan) -> DataFrame:
    """Completed periods in error: from the raising event to the next valid event."""
    scan = _with_hot_keys(events, scan)
    t = transitions(events, **scan)
    with_end = previous_values(
        t, KEYS, ["ts", "seq"], ["ts"], only_from=~F.col("invalid"), direction="next", prefix="end_", **scan
    )
    return with_end.filter(~F.col("was_error") & F.col("err_after") & F.col("end_ts").isNotNull()).select(
        *KEYS,
        F.col("seq").alias("start_seq"),
        F.col("ts").alias("start_ts"),
        "end_ts",
        seconds_between("end_ts", "ts").alias("seconds"),
    )


def field_error_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each completed period during which a form field was shown in error."""
    return error_episodes(field_events(spark, root))


def rebuild_form_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Each form as its visitor left it, with what keeps it from being sent.

    Every field has the value of its last event.  All five are found in one aggregate that
    is combined where the events are read, so a form with very many events costs no more.
    """
    events = read_table(spark, root, "field_checks").where(F.col("field").isin(*FORM_FIELDS))
    last = [F.max(F.when(F.col("field") == f, F.struct("ts", "seq", "value"))).alias(f) for f in FORM_FIELDS]
    forms = events.groupBy("record_id").agg(F.max("ts").alias("last_ts"), *last)
    cleaned = clean_fields(forms.select("record_id", "last_ts", *[F.col(f"{f}.value").alias(f) for f in FORM_FIELDS]))
    return with_violations(cleaned, BLOCKING_RULES, "reasons").select(
        "record_id", "last_ts", *FORM_FIELDS, (F.size("reasons") == 0).alias("ready"), "reasons")


# Reference SQL (DuckDB) ----------------------------------------------------------

OPEN_FIELD_ERRORS_SQL = _with(FIELD_CTES, "SELECT * FROM open_errors")

FORMS_WITH_OPEN_ERRORS_SQL = _with(
    FIELD_CTES,
    """
SELECT record_id, count(*) AS open_fields,
  list(field ORDER BY list_position(['name', 'email', 'phone', 'service', 'message'], field)) AS fields,
  max(last_ts) AS last_ts
FROM open_errors GROUP BY record_id
""",
)

FIELD_ERROR_RATES_SQL = _with(
    FIELD_CTES,
    f"""
SELECT {_day('ts')} AS day, field, count(*) AS checks, count(*) FILTER (WHERE invalid) AS invalid,
  count(*) FILTER (WHERE invalid) / count(*) AS invalid_rate
FROM field_events WHERE kind = 'blur' GROUP BY ALL
""",
)

ERROR_TRANSITIONS_BY_FIELD_SQL = _with(
    FIELD_CTES,
    """
SELECT f.field,
  coalesce(t.raised, 0) AS raised, coalesce(t.cleared_by_input, 0) AS cleared_by_input,
  coalesce(t.cleared_by_blur, 0) AS cleared_by_blur, coalesce(o.still_open, 0) AS still_open
FROM (SELECT DISTINCT field FROM field_events) f
LEFT JOIN (
  SELECT field,
    count(*) FILTER (WHERE NOT was_error AND err_after) AS raised,
    count(*) FILTER (WHERE was_error AND NOT err_after AND kind = 'input') AS cleared_by_input,
    count(*) FILTER (WHERE was_error AND NOT err_after AND kind = 'blur') AS cleared_by_blur
  FROM replayed GROUP BY field
) t USING (field)
LEFT JOIN (SELECT field, count(*) AS still_open FROM open_errors GROUP BY field) o USING (field)
""",
)

FIELD_ERROR_EPISODES_SQL = _with(
    FIELD_CTES,
    f"""
SELECT s.record_id, s.field, s.seq AS start_seq, s.ts AS start_ts, e.ts AS end_ts,
  {_seconds('e.ts', 's.ts')} AS seconds
FROM (SELECT *, row_number() OVER (PARTITION BY record_id, field ORDER BY ts, seq) AS n
      FROM replayed WHERE NOT was_error AND err_after) s
JOIN (SELECT *, row_number() OVER (PARTITION BY record_id, field ORDER BY ts, seq) AS n
      FROM replayed WHERE was_error AND NOT err_after) e
  ON e.record_id = s.record_id AND e.field = s.field AND e.n = s.n
""",
)

REBUILD_FORM_DRAFTS_SQL = _with(
    [
        ("last_values", """
SELECT record_id, field, max(ts) AS last_ts, arg_max({'v': value}, (ts, seq)).v AS value
FROM field_checks WHERE field IN ('name', 'email', 'phone', 'service', 'message') GROUP BY ALL
"""),
        ("drafts", "SELECT record_id AS submission_id, max(last_ts) AS ts, NULL AS user_id, " + ", ".join(
            f"max(value) FILTER (WHERE field = '{f}') AS {f}" for f in FORM_FIELDS) + " FROM last_values GROUP BY record_id"),
        ("normalized", normalized_from("drafts")), ("codes", CODES), ("checked", CHECKED),
    ],
    "SELECT * EXCLUDE (user_id, accepted) RENAME (submission_id AS record_id, ts AS last_ts), accepted AS ready FROM checked",
)
