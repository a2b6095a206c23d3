"""Packing tokenised documents into sequences by vector best fit.

Every document becomes its token ids and an end token.  One longer than a sequence is
cut into full sequences, with the shorter rest as its first piece.  Pieces are dealt at
random into groups of bounded size, and each group is packed on its own: pieces in
falling length, each into the open sequence that has room under every capacity (tokens,
documents, attention cost) and fits best.  Only the last few sequences of a group stay
partly filled, so larger groups waste less.

Defined cases: a null or empty text is one piece with only the end token; texts of any
length are tokenised to their end; repeated rows are packed as often as they occur; an
empty table gives no pieces; other columns of the input are not carried along.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import in_small_batches

END_TOKEN = bytes(4)  # id 0
SPECIAL = {"<|endoftext|>": 50256}  # one token wherever a text holds it

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT_SPACE = r"\s+(?!\S)|\s+"

LONGER_WHITE_SPACE = re.compile(r"\s\s")


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds.  A piece's attention cost is the square of its length."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048

    def needs(self, length: int) -> np.ndarray:
        return np.array([length, 1, length * length], float) / [self.tokens, self.documents, self.attention]


class Tokenizer:
    """Token ids of whole texts as little-endian 32-bit values.

    The split pattern looks ahead only to part longer runs of white space; texts without
    any take the same pattern without that part, which is matched much faster.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.full, self.plain = (
            tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=SPECIAL)
            for pattern in (f"{SPLIT_WORDS}|{SPLIT_SPACE}", f"{SPLIT_WORDS}|\\s")
        )

    def ids(self, text: str) -> bytes:
        encoding = self.full if LONGER_WHITE_SPACE.search(text) else self.plain
        special = any(s in text for s in SPECIAL)
        return array("I", encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=1)
def shared_tokenizer(ranks_file: str) -> Tokenizer:
    """The vocabulary's tokenizer, built once in each Python worker."""
    return Tokenizer(ranks_file)


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first can be short."""
    first = length % size or size
    return [(0, first), *((s, size) for s in range(first, length, size))] if length > size else [(0, length)]


def pieces(docs: DataFrame, ranks_file: str, size: int = 2048, key: str = "doc_id", text: str = "text",
           keep_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every piece, and its ``ids`` if wanted."""
    extra = ", ids: array<int>" if keep_ids else ""

    @F.arrow_udf(f"array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint{extra}>>")
    def tokenize(texts: pa.Array) -> pa.Array:
        tokenizer = shared_tokenizer(ranks_file)
        rows = []
        for t in texts:
            ids = np.frombuffer(tokenizer.ids(t.as_py() or "") + END_TOKEN, "<u4")
            rows.append([
                {"piece": i, "start": a, "length": n, "ids_crc32": zlib.crc32(ids[a:a + n].tobytes())}
                | ({"ids": ids[a:a + n].astype(np.int32)} if keep_ids else {})
                for i, (a, n) in enumerate(cut(len(ids), size))
            ])
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(fields + [("ids", pa.list_(pa.int32()))] * keep_ids)))

    # Every text has a piece.  Without "outer", Spark looks for empty lists first and so tokenises twice.
    return in_small_batches(docs).select(F.col(key).alias("key"), F.inline_outer(tokenize(F.col(text)))).withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, capacities: Capacities, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    ``rule`` picks among the open sequences with room: ``norm`` the one with the smallest
    residual vector after placing, ``dot`` the one whose residual points most the way of
    the piece's needs, weighted by how scarce each capacity is overall.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    total = sum((capacities.needs(int(n)) * c for n, c in zip(*np.unique(lengths, return_counts=True))), np.zeros(3))
    weights = total / max(total.sum(), 1e-9)
    room, used, number = np.zeros((1024, 3)), np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    n_open = n_all = 0
    smallest = capacities.needs(int(lengths.min())) if len(lengths) else np.zeros(3)
    for i in np.argsort(-lengths, kind="stable"):
        need = capacities.needs(int(lengths[i]))
        left = room[:n_open] - need
        fits = np.flatnonzero((left > -1e-9).all(1))
        if len(fits):
            score = -(left[fits] ** 2 @ weights) if rule == "norm" else room[fits] @ (weights * need)
            at = fits[score.argmax()]
        else:
            if n_open == len(room):
                room, used, number = (np.concatenate([x, np.zeros_like(x)]) for x in (room, used, number))
            at, n_open = n_open, n_open + 1
            room[at], used[at], number[at] = 1, 0, n_all
            n_all += 1
        sequence[i], offset[i] = number[at], used[at]
        room[at] -= need
        used[at] += lengths[i]
        if (room[at] < smallest - 1e-9).any():  # nothing fits any more: close it
            n_open -= 1
            for x in (room, used, number):
                x[at] = x[n_open]
    return sequence, offset


def pack(rows: DataFrame, capacities: Capacities = Capacities(), rule: str = "norm", group_pieces: int = 5000,
         key: str = "doc_id") -> DataFrame:
    """``rows`` of ``pieces`` with the sequence and offset each is placed at."""
    groups = max(1, -(-rows.count() // group_pieces))
    dealt = rows.withColumn("pack_group", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups)))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(frame["length"].to_numpy(), capacities, rule)
        return frame.assign(sequence_id=frame["pack_group"] + groups * sequence, offset=offset).drop(columns="pack_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return dealt.groupBy("pack_group").applyInPandas(place, f"{fields}, sequence_id bigint, offset bigint")
