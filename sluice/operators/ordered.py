"""Ordered scans per key that stay balanced when one key holds a large share of rows.

``previous_values`` gives each row the values of the nearest earlier (or later) row of
its key, optionally among rows that satisfy a condition.  It is ``lag``/``lead`` with
a filter, written as ``max``/``min`` of a struct over a window frame, so it is exact
under ties broken by the order columns.

A plain window puts every row of a key into one task.  Keys with more than
``hot_rows`` rows are therefore split into time chunks: each chunk is scanned on its
own, and the rows at a chunk's start take their neighbour from a small carry table
with one row per (hot key, chunk).  The hot keys are found with a partial
aggregate that reads only the key columns; their list is broadcast only after it
is counted, and when no key is hot the scan is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Keys with more rows than this are scanned in time chunks.
HOT_KEY_ROWS = 2_000_000
# Width of one time chunk of a hot key, in microseconds (one hour).
CHUNK_MICROS = 3_600_000_000
# Most hot keys whose list is broadcast; beyond it the list is joined by a shuffle.
HOT_KEY_LIMIT = 100_000


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, flagged ``_hot``; a partial aggregate."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > hot_rows)
        .select(*keys, F.lit(True).alias("_hot"))
    )


def hot_key_table(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS, limit: int = HOT_KEY_LIMIT
) -> tuple[DataFrame, int]:
    """The hot keys and how many there are (counted, up to ``limit + 1``).

    Any frame with the key columns will do, for example the raw rows before a
    de-duplication: splitting a key that is not hot costs a little and never
    changes a result.
    """
    hot = hot_keys(df, keys, hot_rows)
    return hot, hot.limit(limit + 1).count()


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    only_from: Column | None = None,
    inclusive: bool = False,
    direction: str = "previous",
    prefix: str | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    chunk_micros: int = CHUNK_MICROS,
    hot: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Add ``<prefix><value>`` columns: the values of the nearest matching row of the key.

    ``order`` sorts rows within a key and must be unique per key; its first column is
    a timestamp that defines the chunks of hot keys.  ``only_from`` restricts which
    rows may be the neighbour; ``inclusive`` lets a row be its own neighbour.
    ``direction`` is ``previous`` (nearest earlier row) or ``next`` (nearest later row).
    Rows without a neighbour get nulls.  ``hot`` passes a ``hot_key_table`` found
    earlier, so several scans over the same keys check for hot keys once.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    keys, order, values = list(keys), list(order), list(values)
    forward = direction == "previous"
    pick = F.max if forward else F.min

    cand = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    if only_from is not None:
        cand = F.when(only_from, cand)
    sort = [F.col(c).asc() if forward else F.col(c).desc() for c in order]
    frame_end = Window.currentRow if inclusive else -1

    def outputs(near: Column) -> list[Column]:
        return [*df.columns, *[near[f"_v{i}"].alias(f"{prefix}{v}") for i, v in enumerate(values)]]

    hot, n_hot = hot if hot is not None else hot_key_table(df, keys, hot_rows)
    if n_hot == 0:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select(*outputs(pick(cand).over(w)))

    # Hot keys exist: scan every (key, chunk) on its own, then carry the best
    # candidate of all earlier chunks of a hot key into the chunks after it.
    hot = F.broadcast(hot) if n_hot <= HOT_KEY_LIMIT else hot
    tagged = (
        df.join(hot.select(*keys, F.lit(True).alias("_hot")), keys, "left")
        .withColumn("_hot", F.coalesce("_hot", F.lit(False)))
        .withColumn(
            "_chunk",
            F.when(F.col("_hot"), F.floor(F.unix_micros(F.col(order[0])) / F.lit(chunk_micros)))
            .otherwise(F.lit(0)).cast("bigint"),
        )
        .withColumn("_cand", cand)
    )
    w = Window.partitionBy(*keys, "_chunk").orderBy(*sort).rowsBetween(Window.unboundedPreceding, frame_end)
    scanned = tagged.withColumn("_near", pick("_cand").over(w))
    per_chunk = tagged.filter("_hot").groupBy(*keys, "_chunk").agg(pick("_cand").alias("_best"))
    cw = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc() if forward else F.col("_chunk").desc())
    carry = per_chunk.select(
        *keys, "_chunk", pick("_best").over(cw.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    joined = scanned.join(carry, keys + ["_chunk"], "left")
    return joined.select(*outputs(F.coalesce("_near", "_carry")))


def numbered(df: DataFrame, order: Sequence[str], name: str = "position", chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on over the whole table in ``order``, a timestamp first.

    Rows are numbered within time chunks, each a task's work, and the sizes of the chunks
    before are added; only one row for each chunk is brought into a common order.
    """
    rows = df.withColumn("_chunk", F.floor(F.unix_micros(order[0]) / F.lit(chunk_micros)))
    sizes = rows.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_chunk")) - F.col("_n")
    own = F.row_number().over(Window.partitionBy("_chunk").orderBy(*order))
    return rows.withColumn("_own", own).join(sizes.select("_chunk", before.alias("_before")), "_chunk").select(
        *df.columns, (F.col("_before") + F.col("_own")).alias(name))
