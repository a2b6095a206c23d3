"""Visits: what visitors do between arriving at the page and leaving it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.operators.ordered import CHUNK_MICROS, HOT_KEY_ROWS, hot_key_table, previous_values
from sluice.operators.rules import SERVICE_CODES
from sluice.operators.runs import with_run_start
from sluice.plans import inputs
from sluice.plans.sql_fragments import FIRST_SEEN, INTAKE_CTES
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.plans.viewport import first_seen_items
from sluice.sources.tables import read_table

VISIT_GAP_SECONDS = 30 * 60
VIEW, CHOICE, REQUEST = 0, 1, 2


def activities(spark: SparkSession, root: str) -> DataFrame:
    """Every view, language choice and request of a known user: ``(user_id, ts, kind, id, item, accepted)``.

    ``item`` is set for visible elements only and ``accepted`` for requests only.
    """
    def rows(df: DataFrame, kind: int, key: str, item=F.lit(None).cast("string"), accepted=F.lit(None).cast("boolean")):
        return df.select("user_id", "ts", F.lit(kind).alias("kind"), F.col(key).alias("id"), item.alias("item"),
                         accepted.alias("accepted"))

    # Spread by ``seq`` first: copies are then looked for in small tasks, not in those that read large files.
    views, choices = (read_table(spark, root, t).repartition("seq").dropDuplicates(["seq"])
                      for t in ("viewport_events", "language_choices"))
    requests = inputs.checked(spark, root).where("user_id is not null")
    return rows(views, VIEW, "seq", item=F.when(F.col("visible"), F.col("item"))).union(
        rows(choices, CHOICE, "seq")).union(rows(requests, REQUEST, "submission_id", accepted=F.col("accepted")))


def _heavy_users(spark: SparkSession, root: str, hot_rows: int) -> tuple[DataFrame, int]:
    users = [read_table(spark, root, t).select("user_id") for t in ("viewport_events", "language_choices", "quote_requests")]
    return hot_key_table(users[0].union(users[1]).union(users[2]).where("user_id is not null"), ["user_id"], hot_rows)


def with_visits(spark: SparkSession, root: str, hot_rows: int = HOT_KEY_ROWS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Every activity with the start of its visit; a gap of over 30 minutes begins a new one."""
    return with_run_start(activities(spark, root), "user_id", ["ts", "kind", "id"], VISIT_GAP_SECONDS,
                          chunk_micros=chunk_micros, hot=_heavy_users(spark, root, hot_rows))


def visitor_sessions(spark: SparkSession, root: str, hot_rows: int = HOT_KEY_ROWS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """One row for each visit: when it was, what was seen and chosen, and what was asked for."""
    kind = F.col("kind")
    return with_visits(spark, root, hot_rows, chunk_micros).groupBy("user_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.when(kind == VIEW, 1)).alias("views"),
        F.count_distinct("item").alias("items_seen"),
        F.count(F.when(kind == CHOICE, 1)).alias("choices"),
        F.count(F.when(kind == REQUEST, 1)).alias("requests"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
    )


def page_flow(spark: SparkSession, root: str, hot_rows: int = HOT_KEY_ROWS, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """How often visitors go from one page element to the next, and which of these visits bring a request.

    A null stands for the start of a visit before its first element, and for its end after
    the last.  Looking again at the same element is no move.
    """
    visits = with_visits(spark, root, hot_rows, chunk_micros)
    # The views of a user are one line; a neighbour in another visit stands for its border.
    line = {"keys": ["user_id"], "order": ["ts", "kind", "id"], "only_from": F.col("item").isNotNull(),
            "hot": _heavy_users(spark, root, hot_rows), "chunk_micros": chunk_micros}
    near = previous_values(visits, values=["item", "start_ts"], **line)
    near = previous_values(near, values=["start_ts"], direction="next", **line)
    before = F.when(F.col("prev_start_ts") == F.col("start_ts"), F.col("prev_item"))
    nothing, item = F.lit(None).cast("string"), F.col("item")
    arrival = F.when(item.isNotNull() & ~before.eqNullSafe(item), F.struct(before.alias("from_item"), item.alias("to_item")))
    leaving = F.when(item.isNotNull() & ~F.col("next_start_ts").eqNullSafe(F.col("start_ts")),
                     F.struct(item.alias("from_item"), nothing.alias("to_item")))
    # An accepted request is noted as a move from nothing to nothing, which no path has.
    request = F.when(F.col("accepted"), F.struct(nothing.alias("from_item"), nothing.alias("to_item")))
    moves = near.select("user_id", "start_ts", F.inline(F.array_compact(F.array(arrival, leaving, request))))
    per_visit = moves.groupBy("user_id", "start_ts", "from_item", "to_item").agg(F.count(F.lit(1)).alias("moves"))
    real = F.expr("from_item is not null or to_item is not null")
    asked = F.max(~real).over(Window.partitionBy("user_id", "start_ts"))
    return per_visit.withColumn("asked", asked).where(real).groupBy("from_item", "to_item").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("asked"), 1)).alias("requested"))


def service_interest(spark: SparkSession, root: str) -> DataFrame:
    """For each service, who saw its card on the page and who of them then asked for it."""
    cards = F.create_map(*[F.lit(x) for i, s in enumerate(SERVICE_CODES, 1) for x in (f"service-item-{i}", s)])
    seen = first_seen_items(spark, root).select("user_id", cards[F.col("item")].alias("service"), "first_ts") \
        .where("service is not null")
    asked = inputs.accepted(spark, root).where("user_id is not null").groupBy("user_id", "service").agg(F.max("ts").alias("last_ts"))
    n = seen.join(asked, ["user_id", "service"], "full").groupBy("service").agg(
        F.count("first_ts").alias("viewers"), F.count("last_ts").alias("requesters"),
        F.count(F.when(F.col("last_ts") >= F.col("first_ts"), 1)).alias("converted"))
    services = spark.createDataFrame([(s,) for s in SERVICE_CODES], "service string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("viewers", "requesters", "converted")]
    return services.join(n, "service", "left").select("service", *counts).withColumn(
        "conversion_rate", F.try_divide("converted", "viewers"))


# Reference SQL (DuckDB) ----------------------------------------------------------

_ACTIVITIES = """
SELECT user_id, ts, 0 AS kind, seq AS id, CASE WHEN visible THEN item END AS item, CAST(NULL AS BOOLEAN) AS accepted
FROM (SELECT DISTINCT * FROM viewport_events)
UNION ALL SELECT user_id, ts, 1, seq, CAST(NULL AS VARCHAR), CAST(NULL AS BOOLEAN) FROM (SELECT DISTINCT * FROM language_choices)
UNION ALL SELECT user_id, ts, 2, submission_id, CAST(NULL AS VARCHAR), accepted FROM checked WHERE user_id IS NOT NULL
"""

_VISITS = """
SELECT *, min(ts) OVER (PARTITION BY user_id, visit) AS start_ts FROM (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000000)
    OVER (PARTITION BY user_id ORDER BY ts, kind, id) AS visit
  FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, kind, id)) AS gap
        FROM activities)
)
"""

_VISIT_CTES = INTAKE_CTES + [("activities", _ACTIVITIES), ("visits", _VISITS)]

VISITOR_SESSIONS_SQL = _with(
    _VISIT_CTES,
    """
SELECT user_id, start_ts, max(ts) AS end_ts, count(*) FILTER (WHERE kind = 0) AS views,
  count(DISTINCT item) AS items_seen, count(*) FILTER (WHERE kind = 1) AS choices,
  count(*) FILTER (WHERE kind = 2) AS requests, count(*) FILTER (WHERE accepted) AS accepted
FROM visits GROUP BY user_id, start_ts
""",
)

PAGE_FLOW_SQL = _with(
    _VISIT_CTES + [
        ("asking", "SELECT user_id, visit, coalesce(bool_or(accepted), false) AS asked FROM visits GROUP BY ALL"),
        ("steps", """
SELECT * FROM (SELECT *, lag(item) OVER (PARTITION BY user_id, visit ORDER BY ts, id) AS before
               FROM visits WHERE item IS NOT NULL) WHERE before IS DISTINCT FROM item
"""),
        ("moves", """
SELECT user_id, visit, before AS from_item, item AS to_item FROM steps
UNION ALL SELECT user_id, visit, arg_max(item, (ts, id)), CAST(NULL AS VARCHAR) FROM steps GROUP BY user_id, visit
"""),
    ],
    """
SELECT from_item, to_item, count(*) AS moves, count(DISTINCT (user_id, visit)) AS visits,
  count(DISTINCT (user_id, visit)) FILTER (WHERE asked) AS requested
FROM moves JOIN asking USING (user_id, visit) GROUP BY from_item, to_item
""",
)

SERVICE_INTEREST_SQL = _with(
    INTAKE_CTES + [
        ("first_seen", FIRST_SEEN),
        ("cards", "SELECT * FROM (VALUES " + ", ".join(
            f"('service-item-{i}', '{s}')" for i, s in enumerate(SERVICE_CODES, 1)) + ") AS t(item, service)"),
        ("seen", "SELECT user_id, service, first_ts FROM first_seen JOIN cards USING (item)"),
        ("asked", "SELECT user_id, service, max(ts) AS last_ts FROM checked WHERE accepted AND user_id IS NOT NULL GROUP BY ALL"),
    ],
    """
SELECT *, converted / nullif(viewers, 0) AS conversion_rate FROM (
  SELECT service, (SELECT count(*) FROM seen s WHERE s.service = c.service) AS viewers,
    (SELECT count(*) FROM asked a WHERE a.service = c.service) AS requesters,
    (SELECT count(*) FROM seen s JOIN asked a USING (user_id, service)
     WHERE s.service = c.service AND a.last_ts >= s.first_ts) AS converted
  FROM cards c)
""",
)
