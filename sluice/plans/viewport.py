"""Viewport jobs: first views of page elements, header scroll flags and visitor profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import seconds_between, utc_day
from sluice.operators.keyed import first_values
from sluice.operators.ordered import hot_key_table, previous_values
from sluice.plans import inputs
from sluice.plans.sql_fragments import FIRST_SEEN, FLAGS, INTAKE_CTES, LOCALE_CTES
from sluice.plans.sql_fragments import day as _day
from sluice.plans.sql_fragments import seconds as _seconds
from sluice.plans.sql_fragments import with_ctes as _with
from sluice.sources.tables import read_table

QUOTE_FORM_ITEM = "quote-form"
# Scroll offsets, in pixels, past which the header counts as scrolled over and may hide.
ABOVE_THRESHOLD = 100.0
HIDE_THRESHOLD = 200.0


def viewport(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "viewport_events")


def first_seen(events: DataFrame, keys: tuple[str, ...] = ("user_id", "item"), condition=None) -> DataFrame:
    """First event per key meeting ``condition`` (default: visible): least ts, then least seq.

    A ``min`` of ``(ts, seq)`` is exact under repeats and any arrival order, and
    its partial aggregate keeps a heavy user spread over many tasks.  Later events
    never undo a first sighting.
    """
    cond = F.col("visible") if condition is None else condition
    return first_values(events, list(keys), ["ts", "seq"], condition=cond).select(
        *keys, F.col("ts").alias("first_ts"), F.col("seq").alias("first_seq")
    )


def first_seen_items(spark: SparkSession, root: str) -> DataFrame:
    """The first time each visitor saw each page element."""
    return first_seen(viewport(spark, root))


def item_reach_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per element and day, the visitors whose first view of it fell on that day."""
    return (
        first_seen_items(spark, root)
        .groupBy(utc_day("first_ts").alias("day"), "item")
        .agg(F.count(F.lit(1)).alias("viewers"))
    )


def threshold_flags(events: DataFrame, low: float = ABOVE_THRESHOLD, high: float = HIDE_THRESHOLD, **scan) -> DataFrame:
    """``above = value > low`` and ``rising = value > previous and value > high`` per reading.

    ``previous`` is the value of the user's preceding reading in ``(ts, seq)`` order,
    0 for the first; every comparison is strict.
    """
    readings = events.select("seq", "user_id", "ts", "value")
    scanned = previous_values(readings, ["user_id"], ["ts", "seq"], ["value"], **scan)
    prev = F.coalesce(F.col("prev_value"), F.lit(0.0))
    return scanned.select(
        "seq", "user_id", "ts", "value", prev.alias("previous"),
        (F.col("value") > low).alias("above"),
        ((F.col("value") > prev) & (F.col("value") > high)).alias("rising"),
    )


def scroll_threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """Header flags of each distinct scroll reading."""
    events = viewport(spark, root)
    return threshold_flags(events.dropDuplicates(["seq"]), hot=hot_key_table(events, ["user_id"]))


def scroll_summary_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: readings, how often above and rising, and the scroll range."""
    return scroll_threshold_flags(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("above"), 1)).alias("above_count"),
        F.count(F.when(F.col("rising"), 1)).alias("rising_count"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
    )


def time_to_quote_form(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from landing to the first view of the quote form, per visitor."""
    visitors = read_table(spark, root, "visitors").filter(F.col("landed_at").isNotNull()).select("user_id", "landed_at")
    seen = first_seen(viewport(spark, root).filter(F.col("item") == QUOTE_FORM_ITEM))
    return visitors.join(seen.select("user_id", "first_ts"), "user_id").select(
        "user_id", "landed_at", "first_ts", seconds_between("first_ts", "landed_at").alias("seconds")
    )


def approx_daily_item_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day and element from one sketch each, for dashboards."""
    viewers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id")).cast("double")
    return viewport(spark, root).groupBy(utc_day("ts").alias("day"), "item").agg(viewers.alias("viewers"))


def approx_scroll_depth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day: visitors and approximate median, 90th and 99th percentile of their deepest scroll."""
    depths = (
        viewport(spark, root)
        .groupBy(utc_day("ts").alias("day"), "user_id")
        .agg(F.max("value").alias("depth"))
    )
    q = F.percentile_approx("depth", [0.5, 0.9, 0.99], 10_000)
    return depths.groupBy("day").agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "day", "users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def visitor_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per visitor: locale, requests sent and accepted, elements seen, scroll depth."""
    resolved = inputs.resolved(spark, root)
    sent = (
        inputs.checked(spark, root)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("accepted"), 1)).alias("accepted"))
    )
    seen = first_seen_items(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items_seen"),
        F.max(F.col("item") == QUOTE_FORM_ITEM).alias("saw_quote_form"),
    )
    depth = viewport(spark, root).groupBy("user_id").agg(F.max("value").alias("max_value"))
    return (
        resolved.join(sent, "user_id", "left")
        .join(seen, "user_id", "left")
        .join(depth, "user_id", "left")
        .select(
            "user_id", "locale",
            F.coalesce("requests", F.lit(0)).alias("requests"),
            F.coalesce("accepted", F.lit(0)).alias("accepted"),
            F.coalesce("items_seen", F.lit(0)).alias("items_seen"),
            "max_value",
            F.coalesce("saw_quote_form", F.lit(False)).alias("saw_quote_form"),
        )
    )


def conversion_by_locale(spark: SparkSession, root: str) -> DataFrame:
    """Per locale: visitors, the share who saw the quote form and the share who converted."""
    return (
        visitor_summary(spark, root)
        .groupBy("locale")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count(F.when(F.col("saw_quote_form"), 1)).alias("saw_form"),
            F.count(F.when(F.col("accepted") >= 1, 1)).alias("converted"),
        )
        .withColumn("form_rate", F.col("saw_form") / F.col("visitors"))
        .withColumn("conversion_rate", F.col("converted") / F.col("visitors"))
    )


# Reference SQL (DuckDB) ----------------------------------------------------------

FIRST_SEEN_ITEMS_SQL = _with([("first_seen", FIRST_SEEN)], "SELECT * FROM first_seen")

ITEM_REACH_DAILY_SQL = _with(
    [("first_seen", FIRST_SEEN)],
    f"SELECT {_day('first_ts')} AS day, item, count(*) AS viewers FROM first_seen GROUP BY ALL",
)

SCROLL_THRESHOLD_FLAGS_SQL = _with([("flags", FLAGS)], "SELECT * FROM flags")

SCROLL_SUMMARY_BY_USER_SQL = _with(
    [("flags", FLAGS)],
    """
SELECT user_id, count(*) AS readings, count(*) FILTER (WHERE above) AS above_count,
  count(*) FILTER (WHERE rising) AS rising_count, max(value) AS max_value, min(value) AS min_value
FROM flags GROUP BY user_id
""",
)

TIME_TO_QUOTE_FORM_SQL = _with(
    [("first_seen", FIRST_SEEN)],
    f"""
SELECT v.user_id, v.landed_at, f.first_ts, {_seconds('f.first_ts', 'v.landed_at')} AS seconds
FROM visitors v JOIN first_seen f ON f.user_id = v.user_id AND f.item = 'quote-form'
WHERE v.landed_at IS NOT NULL
""",
)

_SUMMARY = """
SELECT r.user_id, r.locale, coalesce(q.requests, 0) AS requests, coalesce(q.accepted, 0) AS accepted,
  coalesce(f.items_seen, 0) AS items_seen, d.max_value, coalesce(f.saw_quote_form, false) AS saw_quote_form
FROM resolved r
LEFT JOIN (SELECT user_id, count(*) AS requests, count(*) FILTER (WHERE accepted) AS accepted
           FROM checked WHERE user_id IS NOT NULL GROUP BY user_id) q USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS items_seen, bool_or(item = 'quote-form') AS saw_quote_form
           FROM first_seen GROUP BY user_id) f USING (user_id)
LEFT JOIN (SELECT user_id, max(value) AS max_value FROM viewport_events GROUP BY user_id) d USING (user_id)
"""

VISITOR_SUMMARY_SQL = _with(
    INTAKE_CTES + LOCALE_CTES + [("first_seen", FIRST_SEEN), ("summary", _SUMMARY)], "SELECT * FROM summary"
)

CONVERSION_BY_LOCALE_SQL = _with(
    INTAKE_CTES + LOCALE_CTES + [("first_seen", FIRST_SEEN), ("summary", _SUMMARY)],
    """
SELECT locale, count(*) AS visitors, count(*) FILTER (WHERE saw_quote_form) AS saw_form,
  count(*) FILTER (WHERE accepted >= 1) AS converted,
  count(*) FILTER (WHERE saw_quote_form) / count(*) AS form_rate,
  count(*) FILTER (WHERE accepted >= 1) / count(*) AS conversion_rate
FROM summary GROUP BY locale
""",
)
