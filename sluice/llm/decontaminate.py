"""Benchmark text inside training documents, found with one Aho-Corasick automaton.

Every run of ``window`` consecutive words of a benchmark text is one pattern (a shorter
text is one pattern as a whole).  A document is normalised the same way and scanned
once; each hit is mapped back to words and character offsets of the original text.

The automaton holds at most ``block_texts`` benchmark texts, which bounds what is sent
to the executors; a larger benchmark is scanned in several blocks over the same rows.

Defined cases: a null or wordless text, on either side, has no hits; repeated benchmark
texts count by their ids; benchmark rows with a null id mark words but are not listed;
texts are scanned to their end; an empty benchmark or table gives no hits; a column
named like the added one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import boxed, in_small_batches, without

WINDOW = 13
ONE_IN = 20  # contaminated: one word in so many lies inside a benchmark window
BLOCK_TEXTS = 2000

# Words are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)

_HITS = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()),
                                  ("start", pa.int64()), ("end", pa.int64())]))),
    ("item_ids", pa.list_(pa.int64())),
])
HITS = "struct<n_words: bigint, spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, item_ids: array<bigint>>"


def _words(text: str | None) -> list[str]:
    return (text or "").encode().translate(_NORMAL).decode("latin-1").split(" ") if text else []


class Scanner:
    """An automaton over benchmark windows and the mapping back to a scanned text."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        patterns: dict[str, tuple[int, set[int]]] = {}
        for item_id, text in items:
            words = [w for w in _words(text) if w]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                ids = patterns.setdefault(" " + " ".join(words[i:i + size]) + " ", (size, set()))[1]
                if item_id is not None:
                    ids.add(item_id)
        self.automaton = ahocorasick.Automaton()
        for pattern, value in patterns.items():
            self.automaton.add_word(pattern, value)
        self.automaton.make_automaton()
        self.empty = not patterns

    def scan(self, text: str | None) -> dict:
        """Word count, merged hit spans and ids of the benchmark texts found."""
        words = [w for w in _words(text) if w]
        found = {"n_words": len(words), "spans": [], "item_ids": []}
        if self.empty or not words:
            return found
        line = " " + " ".join(words) + " "
        hits = list(self.automaton.iter(line))
        if not hits:
            return found
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        ends = np.searchsorted(blanks, [at for at, _ in hits])
        starts = ends - np.array([size for _, (size, _) in hits])
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, starts, 1)
        np.add.at(covered, ends, -1)
        inside = np.concatenate([[False], np.cumsum(covered)[:-1] > 0, [False]])
        first, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        found["spans"] = self._located(text, first, end)
        found["item_ids"] = sorted(set().union(*(ids for _, (_, ids) in hits)))
        return found

    @staticmethod
    def _located(text: str, first: np.ndarray, end: np.ndarray) -> list[dict]:
        """Word ranges with their code-point offsets in the original text."""
        raw = np.frombuffer(text.encode(), np.uint8)
        word = np.concatenate([[False], np.frombuffer(bytes(raw).translate(_NORMAL), np.uint8) != 32, [False]])
        starts, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(~word[1:] & word[:-1])
        points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        return [
            {"first_word": int(a), "end_word": int(b), "start": int(points[starts[a]]), "end": int(points[ends[b - 1]])}
            for a, b in zip(first, end)
        ]


@lru_cache(maxsize=2)
def _scanner(items: Broadcast, window: int) -> Scanner:
    """The block's automaton, built once in each Python worker."""
    return Scanner(items.value, window)


def _blocks(benchmark: DataFrame, key: str, text: str, size: int) -> Iterator[list[tuple]]:
    rows = benchmark.select(F.col(key).cast("long"), F.col(text)).toLocalIterator()
    while block := [tuple(r) for r in islice(rows, size)]:
        yield block


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``docs`` with ``overlap``: word count, spans inside benchmark windows, item ids.

    Spans of one block are disjoint; with several blocks use ``hit_words`` to count.
    """
    docs = without(in_small_batches(docs), ["overlap"])
    context = docs.sparkSession.sparkContext
    blocks = list(_blocks(benchmark, item_key, item_text, block_texts)) or [[]]
    parts = F.array(*[_scan_column(context.broadcast(block), window)(F.col(text)) for block in blocks])
    return docs.withColumn("overlap", parts).withColumn("overlap", F.struct(
        F.expr("overlap[0].n_words").alias("n_words"),
        F.expr("array_sort(flatten(transform(overlap, p -> p.spans)))").alias("spans"),
        F.expr("array_distinct(flatten(transform(overlap, p -> p.item_ids)))").alias("item_ids"),
    ))


def _scan_column(items: Broadcast, window: int):
    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(items, window)
        return pa.array([scanner.scan(t.as_py()) for t in texts], _HITS)

    return scan


def hit_words(overlap: str = "overlap") -> Column:
    """Number of words inside any span; spans of different blocks may overlap."""
    return F.expr(f"""aggregate({overlap}.spans, named_struct('n', 0L, 'upto', 0L),
        (a, s) -> named_struct('n', a.n + greatest(0L, s.end_word - greatest(a.upto, s.first_word)),
                               'upto', greatest(a.upto, s.end_word)), a -> a.n)""")


def is_contaminated(one_in: int = ONE_IN, overlap: str = "overlap") -> Column:
    """One word in ``one_in``, and one at least, lies inside a benchmark window."""
    hits = hit_words(overlap)
    return (hits > 0) & (hits * one_in >= F.col(f"{overlap}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, one_in: int = ONE_IN, text: str = "text", **how) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    rows = boxed(docs).withColumn("own_text", F.col(f"caller_row.`{text}`"))
    found = find_overlaps(rows, benchmark, text="own_text", **how)
    return found.where(~is_contaminated(one_in)).select("caller_row.*")
