"""Delivery attempts: outcome classification and per-submission delivery state.

A reply counts as ``success`` only when the status is 2xx and the body is exactly one
JSON object whose ``result`` member is the string ``success``.  A 2xx reply with any
other JSON is a ``server_error``; everything else, including a transport failure, a
non-2xx status, a body that is not exactly one JSON value and the JSON literal
``null``, is a ``connection_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.json import (
    array_elements,
    blank_strings,
    first_json_char,
    object_members,
    parse_json_value,
    single_value_of_blanked,
    variant_type,
)
from sluice.functions.text import seconds_between
from sluice.operators.ordered import CHUNK_MICROS
from sluice.operators.runs import runs_between

LOG_COLUMNS = ("submission_id", "ts", "status", "body")

# Rank of an outcome among attempts with the same time: a server error wins.
_OUTCOME_RANK = {"connection_error": 1, "server_error": 2}


def classify_replies(log: DataFrame) -> DataFrame:
    """Add ``outcome`` and the receiver's ``error`` text to each log row; no shuffle.

    Object bodies are read member-wise, so a repeated ``result`` key resolves to
    its last value; arrays are read element-wise as text, so repeated keys inside
    them are accepted as a browser accepts them; any other body is parsed as one
    JSON value.  Either way the text
    must be exactly one JSON value.  Each parse runs once per row, in its own
    projection, and only for the body shape that needs it.
    """
    good_status = F.col("status").between(200, 299)
    shaped = log.select(
        *LOG_COLUMNS,
        F.when(good_status, first_json_char("body")).alias("_first"),
        F.when(good_status, blank_strings("body")).alias("_blanked"),
    )
    parsed = shaped.select(
        *LOG_COLUMNS,
        "_first",
        F.when(F.col("_first") == "{", object_members("body", ["result"])).alias("_obj"),
        F.when(F.col("_first") == "{", object_members("body", ["error"], "variant")).alias("_typed"),
        F.when(F.col("_first") == "[", array_elements("body")).alias("_arr"),
        F.when(~F.col("_first").isin("{", "["), parse_json_value("body")).alias("_other"),
        single_value_of_blanked(F.col("_blanked")).alias("_single"),
    )
    obj, other = F.col("_obj"), F.col("_other")
    obj_ok = obj.isNotNull() & obj["_corrupt"].isNull() & F.col("_single")
    other_ok = (F.col("_arr").isNotNull() | (other.isNotNull() & ~F.is_variant_null(other))) & F.col("_single")

    def string_of(v: Column) -> Column:
        return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))

    judged = parsed.select(
        *LOG_COLUMNS,
        F.coalesce(obj_ok, F.lit(False)).alias("_obj_ok"),
        F.coalesce(other_ok, F.lit(False)).alias("_other_ok"),
        obj["result"].alias("_result"),
        string_of(F.col("_typed")["error"]).alias("_error"),
    )
    outcome = (
        F.when(F.col("_obj_ok") & (F.col("_result") == F.lit("success")), "success")
        .when(F.col("_obj_ok") | F.col("_other_ok"), "server_error")
        .otherwise("connection_error")
    )
    return judged.select(
        *LOG_COLUMNS,
        outcome.alias("outcome"),
        F.when(F.col("_obj_ok") & ~F.coalesce(F.col("_result") == F.lit("success"), F.lit(False)), F.col("_error"))
        .alias("error"),
    )


def classify_deliveries(log: DataFrame) -> DataFrame:
    """Distinct attempts with their outcome; an exact repeat of a log row counts once."""
    return classify_replies(log.select(*LOG_COLUMNS).distinct())


def delivered_ids(log: DataFrame) -> DataFrame:
    """Submissions with at least one successful attempt, one row each.

    Only a 2xx reply can be a success, so that filter runs first (and reaches the
    Parquet scan); repeated log rows need no de-duplication for an existence test.
    """
    replies = log.filter(F.col("status").between(200, 299)).select(*LOG_COLUMNS)
    return classify_replies(replies).filter(F.col("outcome") == "success").select("submission_id").distinct()


def attempt_stats(classified: DataFrame) -> DataFrame:
    """Per submission: attempts, first and last attempt, first success and final state.

    All parts are plain aggregates, so a submission's attempts combine map-side and
    arrival order does not matter.  The latest outcome is the maximum of the attempt
    time in microseconds times four plus the outcome's rank: one long, so the
    aggregate keeps fixed-width buffers and runs as a hash aggregate.
    """
    rank = F.create_map(*[F.lit(x) for kv in _OUTCOME_RANK.items() for x in kv])
    by_rank = F.create_map(*[F.lit(x) for kv in _OUTCOME_RANK.items() for x in reversed(kv)])
    success = F.col("outcome") == "success"
    stats = classified.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(F.when(success, F.col("ts"))).alias("first_success_ts"),
        F.count(F.when(success, 1)).alias("successes"),
        F.max(F.unix_micros("ts") * 4 + F.coalesce(rank[F.col("outcome")], F.lit(0))).alias("_latest"),
    )
    state = F.when(F.col("first_success_ts").isNotNull(), "success").otherwise(
        by_rank[(F.col("_latest") % 4).cast("int")]
    )
    return stats.withColumn("state", state).drop("_latest")


def final_status(classified: DataFrame) -> DataFrame:
    return attempt_stats(classified).select(
        "submission_id", "state", "attempts", "first_ts", "last_ts", "first_success_ts"
    )


def pending(accepted: DataFrame, classified: DataFrame) -> DataFrame:
    """Accepted requests with no successful attempt, with their attempt count (0 if none)."""
    stats = attempt_stats(classified).select("submission_id", "attempts", "first_success_ts")
    return (
        accepted.join(stats, "submission_id", "left")
        .filter(F.col("first_success_ts").isNull())
        .withColumn("attempts", F.coalesce("attempts", F.lit(0)).cast("bigint"))
    )


def failures_before_first_success(classified: DataFrame) -> DataFrame:
    """Per delivered submission: first success time and attempts strictly before it."""
    first = classified.groupBy("submission_id").agg(
        F.min(F.when(F.col("outcome") == "success", F.col("ts"))).alias("first_success_ts")
    ).filter(F.col("first_success_ts").isNotNull())
    return (
        classified.select("submission_id", "ts")
        .join(first, "submission_id")
        .groupBy("submission_id", "first_success_ts")
        .agg(F.count(F.when(F.col("ts") < F.col("first_success_ts"), 1)).alias("failures"))
    )


def outages(classified: DataFrame, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Periods in which no attempt of any submission got a usable reply.

    A time is down when every attempt at it failed to connect.  An outage is a run of
    successive attempt times that are down; it ends with the next time that is not.
    """
    failed = F.col("outcome") == "connection_error"
    times = classified.groupBy("ts").agg(F.bool_and(failed).alias("down"), F.count(F.lit(1)).alias("n"))
    times = runs_between(times, "ts", ~F.col("down"), chunk_micros)
    down = F.col("down")
    found = times.groupBy("after_ts").agg(
        F.min(F.when(down, F.col("ts"))).alias("start_ts"), F.max(F.when(down, F.col("ts"))).alias("last_ts"),
        F.sum(F.when(down, F.col("n"))).alias("attempts"), F.max(F.when(~down, F.col("ts"))).alias("answered_ts"),
    ).where("start_ts is not null")
    # A submission counts once in an outage, however often it was tried.
    tried = classified.where(failed).select("ts", "submission_id").join(times.where(down).select("ts", "after_ts"), "ts")
    senders = tried.groupBy("after_ts").agg(F.count_distinct("submission_id").alias("submissions")) \
        .withColumnRenamed("after_ts", "of_ts")
    return found.join(senders, F.expr("after_ts <=> of_ts")).select(
        "start_ts", "last_ts", "attempts", "submissions", "answered_ts",
        seconds_between("answered_ts", "start_ts").alias("seconds"))
