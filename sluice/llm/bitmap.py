"""Bloom filters as small tables, built and asked with Spark's own functions.

A filter has ``bits`` positions, kept as arrays of 64-bit words, so it takes ``bits / 8``
bytes and can be broadcast.  A row that misses one of its positions is certainly not in the
filter; an overfull filter only lets more rows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import boxed

BITS = 1 << 26
MAX_BITS = 1 << 31  # 256 MB
HASHES = 2
WORDS = 128  # in one row of a filter


def bits_for(values: int) -> int:
    """Positions that let few other values through: 16 for each value, up to ``MAX_BITS``."""
    return min(max(BITS, 1 << (16 * values - 1).bit_length()), MAX_BITS) if values else BITS


def positions(value: Column, bits: int = BITS) -> list[Column]:
    return [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def bitmap_words(hits: DataFrame, bits: int = BITS) -> DataFrame:
    """``(part, words)`` with the bits of all values of the column ``position``."""
    hit = hits.selectExpr("position div 64 as word", "shiftleft(1L, cast(position % 64 as int)) as bits")
    unset = hits.sparkSession.range(-(-bits // (64 * WORDS)) * WORDS).selectExpr("id as word", "0L as bits")
    words = hit.union(unset).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy(F.expr(f"word div {WORDS}").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


def flag_hits(rows: DataFrame, name: str, asked: list[Column], words: DataFrame) -> DataFrame:
    """``rows`` with a boolean column ``name``: all asked positions are set."""
    words, names = F.broadcast(words), rows.columns
    rows = rows.select("*", *[p.alias(f"{name}_p{i}") for i, p in enumerate(asked)])
    for i in range(len(asked)):
        p, part, w, bit = (f"{name}_{x}{i}" for x in ("p", "part", "w", "bit"))
        rows = rows.join(words.select(F.col("part").alias(part), F.col("words").alias(w)),
                         F.expr(f"{part} = {p} div {64 * WORDS}"), "left")
        rows = rows.withColumn(bit, F.expr(f"getbit({w}[cast({p} div 64 % {WORDS} as int)], cast({p} % 64 as int)) = 1")).drop(part, w, p)
    found = F.expr(" and ".join(f"{name}_bit{i}" for i in range(len(asked))))
    return rows.select(*[f"`{c}`" for c in names], found.alias(name))


def flag_keys(docs: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` with a column that is true for every key in ``keys`` and for few others."""
    hits = keys.select(F.explode(F.array(*positions(F.col(keys.columns[0])))).alias("position"))
    return flag_hits(docs, name, positions(F.col(key)), bitmap_words(hits))


def drop_keys(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in ``keys``; only rows that pass a filter are shuffled."""
    rows = boxed(docs).withColumn("own_key", F.col(f"caller_row.`{key}`"))
    flagged = flag_keys(rows, keys, "own_key", "in_keys")
    left = flagged.where("in_keys").join(keys.toDF("own_key"), "own_key", "left_anti")
    return flagged.where("not in_keys").unionByName(left).select("caller_row.*")
