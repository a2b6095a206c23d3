"""Runs of consecutive rows: visits of one key, and outages over a whole log.

Both find the nearest earlier row that ends a run with ``previous_values``, which cuts
long histories into time chunks, and then group by it.  No task needs a whole key, nor
the whole log in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordered import CHUNK_MICROS, HOT_KEY_ROWS, hot_key_table, previous_values


def with_run_start(rows: DataFrame, key: str, order: list[str], gap_seconds: int, hot_rows: int = HOT_KEY_ROWS,
                   chunk_micros: int = CHUNK_MICROS, hot: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Add ``start_ts``: the time of the first row of each row's run.

    A row belongs to the run of the row before it when it comes at most ``gap_seconds``
    later.  ``order`` is unique within a key and starts with the timestamp, which must not
    be called ``start_ts``.
    """
    ts, columns = order[0], rows.columns
    scan = {"hot": hot or hot_key_table(rows, [key], hot_rows), "chunk_micros": chunk_micros}
    near = previous_values(rows, [key], order, [ts], prefix="before_", **scan)
    apart = F.unix_micros(ts) - F.unix_micros(f"before_{ts}")
    marked = near.withColumn("starts", F.coalesce(apart > gap_seconds * 1_000_000, F.lit(True)))
    found = previous_values(marked, [key], order, [ts], only_from=F.col("starts"), inclusive=True, prefix="run_", **scan)
    return found.select(*columns, F.col(f"run_{ts}").alias("start_ts"))


def runs_between(times: DataFrame, ts: str, ends: Column, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Add ``after_ts``: the latest earlier time with ``ends``, over the whole table in order.

    All rows with one value of it (null before the first such time) are a run, followed by
    the row that ends it.  ``times`` holds every time once.  Each time chunk is a task of
    its own; only one row for each chunk is brought into a common order.
    """
    whole = times.withColumn("whole", F.lit(0))
    always = times.sparkSession.range(1).select(F.col("id").cast("int").alias("whole"), F.lit(True).alias("_hot")), 1
    found = previous_values(whole, ["whole"], [ts], [ts], only_from=ends, prefix="after_", hot=always, chunk_micros=chunk_micros)
    return found.withColumnRenamed(f"after_{ts}", "after_ts").drop("whole")
