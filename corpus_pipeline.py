"""From raw documents to packed training sequences, one corpus operator a stage.

Toxic documents go first, then repeated and nearly repeated ones, then those that hold
benchmark text; what is left is tokenised and packed.  Every stage's result is written as
Parquet in the shared work folder and read back, so a lost executor or a restart of a
stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import queries
from sluice.llm.decontaminate import drop_contaminated
from sluice.llm.exact_dedup import drop_duplicates
from sluice.llm.near_dedup import drop_near_duplicates
from sluice.llm.toxicity_cnn import drop_toxic
from sluice.session import stored


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity network does not reject."""
    return drop_toxic(docs, queries.toxicity_network(spark, root, docs))


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without a notable share of benchmark text."""
    return drop_contaminated(docs, queries.table(spark, root, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the documents that are left, each with its place in a sequence."""
    return queries.pack_documents(spark, docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
