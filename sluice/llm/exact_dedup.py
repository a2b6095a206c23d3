"""Exact duplicates with a two-pass Bloom filter, in Spark's own functions.

The first pass counts, over all rows, how often each position of a Bloom filter is hit
and keeps the positions hit more than once.  The second looks every row up in them: a
row with a position nobody else hit is certainly the only one of its text and goes
straight through.  Only the rest is shuffled, as digests, to find the groups of equal
texts.  The filter has 16 positions a row, so nearly all unique rows go straight through,
up to the 256 MB that every executor can hold.  Those serve some 500 million rows; with
many more, most rows take the shuffle, with the same result.

Defined cases: a null text equals the empty text; of equal texts the row with the
largest id stays; rows repeated with the same id and text are one document, of which
``drop_duplicates`` returns one row; null ids are smaller than any other; an empty table
gives an empty result; columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.bitmap import BITS, bits_for, bitmap_words, flag_hits, positions
from sluice.llm.columns import boxed, text_of, without

ADDED = ("text_sha256", "keep_id", "group_size", "kept")


def repeated_positions(docs: DataFrame, text: str, filter_bits: int = BITS) -> DataFrame:
    """A Bloom filter with every position that the texts hit more than once."""
    hits = docs.select(F.explode(F.array(*positions(text_of(text), filter_bits))).alias("position"))
    return bitmap_words(hits.groupBy("position").agg(F.count("*").alias("n")).where("n > 1"), filter_bits)


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    filter_bits: int | None = None) -> DataFrame:
    """Every row with its text's digest, the id that stays, the group's size and ``kept``.

    Without ``filter_bits`` the rows are counted to choose them.
    """
    filter_bits = filter_bits or bits_for(docs.count())
    docs = without(docs, ADDED)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       F.col(key).alias("id"), text_of(text).alias("content"))
    rows = flag_hits(rows, "maybe", positions(F.col("content"), filter_bits), repeated_positions(docs, text, filter_bits))
    rows = rows.select("row", "id", F.sha2("content", 256).alias("text_sha256"),
                       F.octet_length("content").alias("size"), "maybe")
    single = rows.where("not maybe").select(
        "row.*", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    shared = rows.where("maybe")
    groups = shared.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"), F.max("size").alias("size"))
    # The size is part of the join key so that both sides are shuffled for the join and a
    # large group's rows can be split over tasks.
    matched = shared.join(groups, ["text_sha256", "size"]).select(
        "row.*", "text_sha256", "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"))
    return single.unionByName(matched)


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    filter_bits: int | None = None) -> DataFrame:
    """One row of each text, with the columns of ``docs``."""
    rows = boxed(docs).withColumns({"own_key": F.col(f"caller_row.`{key}`"), "own_text": F.col(f"caller_row.`{text}`")})
    kept = mark_duplicates(rows, "own_key", "own_text", filter_bits).where("kept")
    repeated = kept.where("group_size > 1").dropDuplicates(["own_key", "text_sha256"])
    return kept.where("group_size = 1").unionByName(repeated).select("caller_row.*")
