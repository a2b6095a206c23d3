"""Grouping requests by contact: resubmissions and transitively linked requests.

Resubmissions are found with one ordered scan per (sender, e-mail, service, message):
every request also sends a probe back in time, and the request next to it is the first
one it repeats.  No pair of rows is ever made, and a group that sends a great many
requests is scanned in time chunks.

Contacts are the connected components of the "shares a sender or an e-mail" relation.
Linking every request to the least one of its sender and of its e-mail gives the same
components as linking all pairs, with at most two edges a request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.patterns import ADVISORY_EMAIL_FOLDED
from sluice.functions.text import fold_js_whitespace, js_trim, seconds_between
from sluice.operators.components import connected_components
from sluice.operators.ordered import previous_values

# Two requests are resubmissions when at most this many seconds apart.
RESUBMIT_SECONDS = 600


def email_key(email: Column) -> Column:
    """Trimmed, lower-cased e-mail when it passes the page's e-mail check, else null."""
    t = js_trim(email)
    return F.when(fold_js_whitespace(t).rlike(ADVISORY_EMAIL_FOLDED), F.lower(t))


def first_matches(requests: DataFrame, ids: Sequence[str], seconds: int = RESUBMIT_SECONDS, **scan) -> DataFrame:
    """``ids`` of every request with a sender, those of its first match, and their times.

    A match has the same non-null sender, the same e-mail after trimming and lower-casing,
    the same service and message, and a time at most ``seconds`` earlier.  Requests are
    ordered by time, then by ``ids``; one without an earlier match is its own.  The columns
    of the match are called ``first_<id>`` and ``first_ts``.
    """
    group = ["user_id", "email_key", "service", "message"]
    rows = requests.where("user_id is not null and ts is not null").select(
        *ids, "ts", "user_id", F.lower(js_trim("email")).alias("email_key"), "service", "message")
    # A probe stands before all requests of its time; the next request of its group is the
    # first match of the one that sent it.
    sent = rows.select(*group, F.col("ts").alias("at"), F.lit(True).alias("real"), *ids, "ts")
    probes = rows.select(*group, F.timestamp_micros(F.unix_micros("ts") - seconds * 1_000_000), F.lit(False), *ids, "ts")
    found = previous_values(sent.union(probes), group, ["at", "real", *ids], ["ts", *ids], only_from=F.col("real"),
                            direction="next", prefix="first_", **scan)
    return found.where("not real").select(*ids, "ts", *[f"first_{c}" for c in ids], "first_ts")


def near_duplicates(requests: DataFrame, seconds: int = RESUBMIT_SECONDS, **scan) -> DataFrame:
    """``(submission_id, original_id, gap_seconds)`` for each request matching an earlier one."""
    found = first_matches(requests, ["submission_id"], seconds, **scan).where("first_submission_id != submission_id")
    return found.select("submission_id", F.col("first_submission_id").alias("original_id"),
                        seconds_between("ts", "first_ts").alias("gap_seconds"))


def contact_clusters(requests: DataFrame) -> DataFrame:
    """``(submission_id, cluster_id, cluster_size)``: contacts linked by sender or e-mail."""
    base = requests.select("submission_id", "user_id", email_key(F.col("email")).alias("_email"))
    groups = [F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"))
              for kind, c in (("user", "user_id"), ("email", "_email"))]
    members = base.select(F.col("submission_id").alias("node"), F.explode(F.array(*groups)).alias("shared")).select(
        "node", "shared.*").where(F.col("value").isNotNull())
    # ``kind`` is no grouping column of ``least``: both sides are shuffled for the join,
    # so the rows of a sender with very many requests can be split.
    keyed = members.withColumn("key", F.concat_ws(":", "kind", "value"))
    least = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("kind").alias("kind"))
    edges = keyed.join(least, ["key", "kind"]).select("node", "least")
    alone = base.select(F.col("submission_id").alias("node"), F.col("submission_id").alias("least"))
    comps = connected_components(edges.union(alone))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("submission_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
