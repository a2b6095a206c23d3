"""The corpus jobs over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, exact_dedup, near_dedup, packing, page_text, repeats, quality_cnn, toxicity_cnn
from sluice.llm.personal_data import KINDS, find_personal_data
from sluice.llm.ranked_search import rank_documents
from sluice.llm.token_files import read_token_files, write_token_files
from sluice.session import new_run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(modulus: int):
    """A document's fold by its id, which decides whether its label may be learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; every fifth fold of ids is held out of the fit."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    network = quality_cnn.train(docs, table(spark, root, "labels").where(_fold(5) != 0), label="quality")
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                         quality_cnn.quality_score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_network(spark: SparkSession, root: str, docs: DataFrame) -> toxicity_cnn.ToxicityNetwork:
    """The toxicity network fitted on the labelled ones of ``docs`` outside the held-out fold."""
    return toxicity_cnn.train(docs, table(spark, root, "labels").where(_fold(3) != 1), label="toxic")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; every third fold of ids is held out of the fit."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    network = toxicity_network(spark, root, docs)
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                         toxicity_cnn.toxicity_score(network, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity_cnn.DECISION).cast("int"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies inside benchmark windows, and of which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, table(spark, root, "benchmark"))
    ids = F.expr("array_join(array_sort(transform(overlap.item_ids, i -> cast(i as string))), ',')")
    return found.select(
        "doc_id", "overlap.n_words", decontaminate.hit_words().alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"), "overlap.spans")


def byte_ranks() -> str:
    """The file of byte-level BPE ranks in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the token files, and a checksum of its ids as read from them."""
    folder = new_run_folder(spark, "tokens")
    files = write_token_files(table(spark, root, "documents"), folder, byte_ranks())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document placed in sequences of 2048 tokens."""
    return pack_documents(spark, table(spark, root, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise once into a table under the shared work folder, then pack its pieces.

    ``vocabulary`` is a file of byte-level BPE ranks, by default the one in TOKENIZER_DIR.
    """
    vocabulary = vocabulary or byte_ranks()
    path = new_run_folder(spark, "pieces")
    packing.pieces(docs, vocabulary).write.parquet(path)
    return packing.pack(spark.read.parquet(path))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_dedup.group_near_duplicates(table(spark, root, "documents"), near_dedup.Matching(words=2))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(table(spark, root, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    left = repeats.remove_repeats(table(spark, root, "documents"))
    n_removed = F.expr("aggregate(removed, 0L, (n, s) -> n + s.b - s.a)")
    return left.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
