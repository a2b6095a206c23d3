"""Not-modified web captures, resolved to the full response they refer to.

A crawl stores "304 Not Modified" answers without a body.  Each takes the latest earlier
full response with the same canonical URL (an as-of join, written as one ordered scan
that splits very frequent URLs), its validators are compared with that response's, and
the headers a 304 may update are merged into the stored ones.  Bodies are not moved:
``attach_bodies`` adds them where they are needed.

Defined cases: a revisit without an earlier response is ``no_response``; one whose ETag,
or without one whose Last-Modified, differs is ``changed``; one with neither validator is
``resolved``, as nothing contradicts it; of responses at one time the one with the larger
id is later; captures without a URL or time never match; repeated rows resolve alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.bitmap import flag_keys
from sluice.operators.ordered import previous_values

# Headers that describe one connection or the body's own form; a 304 does not update them.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
# Query parameters that only tell where a visitor came from.
TRACKING = "utm_[a-z]+|gclid|fbclid"


def canonical_url(url: Column) -> Column:
    """Host and path that identify a resource: no scheme, ``www.``, default port, fragment,
    tracking parameters or final slash; the remaining parameters sorted."""
    parts = F.regexp_extract_all(F.trim(url), F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"), F.lit(0))
    bare = F.regexp_replace(F.element_at(parts, 1), "^[^:]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "/.*$", 0), "/+$", "")
    query = F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~F.lower(p).rlike(f"^({TRACKING})(=|$)")))
    return F.when(F.size(parts) > 0, F.concat_ws("?", F.concat(host, path), F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def _header(headers: str, name: str) -> Column:
    return F.element_at(F.col(headers), name)


def _strong(etag: Column) -> Column:
    """An ETag without the mark of a weak one; revisits compare weakly."""
    return F.regexp_replace(etag, "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``(capture_id, url, ts, outcome, response_id, headers)`` of every 304 capture.

    ``captures`` has capture_id, url, ts, status and headers, a map with lower-case names.
    """
    rows = captures.select("capture_id", "url", "ts", "status", "headers", F.map_entries("headers").alias("entries"),
                           canonical_url(F.col("url")).alias("resource")) \
        .where(F.col("resource").isNotNull() & F.col("ts").isNotNull())
    known = previous_values(rows, ["resource"], ["ts", "capture_id"], ["capture_id", "entries"],
                            only_from=F.col("status") == 200, prefix="stored_") \
        .withColumn("stored_headers", F.map_from_entries("stored_entries"))
    etag, stored_etag = _header("headers", "etag"), _header("stored_headers", "etag")
    same = F.when(etag.isNotNull(), _strong(etag).eqNullSafe(_strong(stored_etag))) \
        .when(_header("headers", "last-modified").isNotNull(),
              _header("headers", "last-modified").eqNullSafe(_header("stored_headers", "last-modified"))) \
        .otherwise(F.lit(True))
    outcome = F.when(F.col("stored_capture_id").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    update = F.map_filter("headers", lambda k, v: ~k.isin(NOT_MERGED))
    merged = F.map_concat(F.map_filter("stored_headers", lambda k, v: ~F.map_contains_key(update, k)), update)
    found = known.where("status = 304").select("capture_id", "url", "ts", "stored_capture_id", outcome.alias("outcome"),
                                                "headers", merged.alias("merged"))
    resolved = F.col("outcome") == "resolved"
    never = captures.where((F.col("status") == 304) & (canonical_url(F.col("url")).isNull() | F.col("ts").isNull()))
    return found.select(
        "capture_id", "url", "ts", "outcome", F.when(resolved, F.col("stored_capture_id")).alias("response_id"),
        F.when(resolved, F.col("merged")).otherwise(F.col("headers")).alias("headers"),
    ).unionByName(never.select("capture_id", "url", "ts", F.lit("no_response").alias("outcome"),
                               F.lit(None).cast("long").alias("response_id"), "headers"))


def attach_bodies(resolved: DataFrame, captures: DataFrame, body: str = "body") -> DataFrame:
    """``resolved`` with the body of each response; only bodies that are asked for move."""
    ids = resolved.where(F.col("response_id").isNotNull()).select("response_id").distinct()
    bodies = flag_keys(captures.select("capture_id", body), ids, "capture_id", "asked").where("asked")
    return resolved.join(bodies.select(F.col("capture_id").alias("response_id"), body), "response_id", "left")
