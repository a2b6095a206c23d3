"""Per-key reductions that do not depend on arrival order.

``latest_values`` keeps, per key, the values of the row with the greatest ordering
(last write wins); ``first_values`` those of the row with the least.  Both are one
``max``/``min`` of a struct whose leading fields are the ordering columns, so ties
are broken by the later ordering columns, repeated rows change nothing, and the
partial aggregate combines a heavy key's rows map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reduce(pick, df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
            condition: Column | None) -> DataFrame:
    rows = df.filter(condition) if condition is not None else df
    names = [*order, *[v for v in values if v not in order]]
    best = pick(F.struct(*[F.col(n) for n in names])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{n}").alias(n) for n in names])


def latest_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = (),
                  condition: Column | None = None) -> DataFrame:
    """Per key, the ordering and values of its last row (optionally among rows meeting ``condition``)."""
    return _reduce(F.max, df, keys, order, values, condition)


def first_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = (),
                 condition: Column | None = None) -> DataFrame:
    """Per key, the ordering and values of its first row (optionally among rows meeting ``condition``)."""
    return _reduce(F.min, df, keys, order, values, condition)
