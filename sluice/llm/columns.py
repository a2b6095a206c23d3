"""How operators take the frames they are given: their columns, and their batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """The frame without columns that an operator is about to add; case does not matter."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def boxed(df: DataFrame) -> DataFrame:
    """The caller's whole row in one column ``caller_row``.

    Whatever the operator adds, ``select("caller_row.*")`` gives the caller's columns back.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("caller_row"))


def text_of(column: str) -> Column:
    """The column's text, a null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with 1,000 rows a batch for Python workers where the session keeps Spark's 10,000.

    Texts are long rows: ten thousand of them are single buffers of many megabytes, which
    an executor then holds several times over.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_ROWS) == "10000":
        conf.set(BATCH_ROWS, "1000")
    return docs
