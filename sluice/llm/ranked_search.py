"""The highest-scoring documents for every text of a query table, by their words.

Documents are searched in blocks.  A block is a grid of terms and documents, kept as a
compressed quadtree: only cells that hold something exist, and each stores the largest
impact below it.  All terms of a query descend together, each along the path of its row,
over ranges of documents; the sum of their cells bounds what any document of a range can
score.  The ranges with the highest bounds are opened first, and the search ends when no
bound reaches the worst of the documents found so far.

A batch of queries needs only its own terms, so those are the rows of the grid.  Queries
are read in blocks of bounded size; each block is one pass over the documents.

Words are runs of ASCII letters, digits and all other characters beyond ASCII, in lower
case for A to Z.  Their 64-bit hashes stand for them.  Scores follow BM25 in whole numbers.

Defined cases: null, empty and wordless documents are neither counted nor found; a query
without words finds nothing; a query repeated with its id counts once; equal scores rank
by rising document key, a null key first; documents repeated with one key are ranked each;
an empty table gives an empty result; other columns are not carried along.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.text_arrays import LOWER, SpanHasher, distinct, text_blocks, word_bounds
from sluice.session import stored

WORD = np.zeros(256, bool)
WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

BLOCK_SIZE = 1 << 22  # characters of query texts in one pass over the documents
GRID_CELLS = 1 << 18
RANGES = 512  # document ranges opened together
NO_KEY = -(1 << 63)
_ONES = np.array([bin(i).count("1") for i in range(16)])


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order and with repeats."""
    for data, offsets in text_blocks(texts):
        starts, ends, ranges = word_bounds(WORD[data], offsets)
        hashes = SpanHasher(LOWER[data])(starts, ends)
        for a, b in zip(ranges[:-1], ranges[1:]):
            yield hashes[a:b]


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 31-bit numbers with a free place before each."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


class ImpactTree:
    """Quadtree over (row, column) cells; every node knows the greatest value below it."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        codes = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(codes)
        codes, best = codes[order], values[order]
        self.best, self.first, self.quadrants = [best], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _ in range(self.height):
            above = codes >> 2
            first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            self.first.append(first)
            self.quadrants.append(np.bitwise_or.reduceat(1 << (codes & 3), first))
            best = np.maximum.reduceat(best, first)
            self.best.append(best)
            codes = above[first]

    def below(self, level: int, nodes: np.ndarray, quadrant: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the nodes have a child in their quadrant, and these children."""
        kinds = self.quadrants[level][nodes]
        there = np.flatnonzero(kinds >> quadrant & 1)
        kinds, quadrant = kinds[there], quadrant[there]
        return there, self.first[level][nodes[there]] + _ONES[kinds & ((1 << quadrant) - 1)]


class Best:
    """The ``size`` documents with the highest scores so far, ties by the lower key."""

    def __init__(self, size: int):
        self.size, self.scores, self.keys = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must score to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.concatenate([self.scores, scores]), np.concatenate([self.keys, keys])
        order = np.lexsort((keys, -scores))[:self.size]
        self.scores, self.keys = scores[order], keys[order]


def search(tree: ImpactTree, rows: np.ndarray, weights: np.ndarray, keys: np.ndarray, best: Best) -> None:
    """Add to ``best`` what the documents (columns) of a tree score for one query (its rows).

    ``keys`` are the documents' keys in rising order.
    """
    n = len(rows)
    # Of every group of ranges: level, first documents (as node columns), and one entry for
    # each range and term with a cell there: (range, term, node).
    heap = [(-math.inf, 0, tree.height, np.zeros(1, np.int64), np.zeros(n, np.int64), np.arange(n), np.zeros(n, np.int64))]
    pushed = 0
    while heap and -heap[0][0] >= best.least:
        _, _, level, columns, ranges, terms, nodes = heappop(heap)
        side = 2 * (rows[terms] >> (level - 1) & 1)
        (left, left_nodes), (right, right_nodes) = (tree.below(level, nodes, side + c) for c in (0, 1))
        columns = np.concatenate([2 * columns, 2 * columns + 1])
        ranges = np.concatenate([ranges[left], ranges[right] + len(columns) // 2])
        terms, nodes = np.concatenate([terms[left], terms[right]]), np.concatenate([left_nodes, right_nodes])
        level -= 1
        bounds = np.bincount(ranges, weights[terms] * tree.best[level][nodes], len(columns)).astype(np.int64)
        open_ = np.flatnonzero(bounds >= best.least)
        if len(best.keys) == best.size:  # of equal scores only lower keys matter
            open_ = open_[(bounds[open_] > best.least) | (keys[columns[open_] << level] < best.keys[-1])]
        if level == 0:
            best.add(bounds[open_], keys[columns[open_]])
            continue
        open_ = open_[np.argsort(-bounds[open_], kind="stable")]
        place = np.full(len(columns), len(open_))
        place[open_] = np.arange(len(open_))
        order = np.argsort(place[ranges], kind="stable")
        ranges, terms, nodes = place[ranges][order], terms[order], nodes[order]
        for a in range(0, len(open_), RANGES):
            b = min(a + RANGES, len(open_))
            part = slice(*np.searchsorted(ranges, [a, b]))
            pushed += 1
            heappush(heap, (-int(bounds[open_[a]]), pushed, level, columns[open_[a:b]], ranges[part] - a, terms[part], nodes[part]))


def _query_blocks(queries: DataFrame, key: str, text: str, most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and distinct word hashes of the queries, in blocks of about ``most`` characters."""
    keys, texts, size = [], [], 0
    for k, t in queries.select(key, text).dropna(subset=[text]).distinct().toLocalIterator():
        keys.append(k)
        texts.append(t)
        size += len(t)
        if size > most:
            yield keys, [distinct(h) for h in word_hashes(pa.array(texts))]
            keys, texts, size = [], [], 0
    if keys:
        yield keys, [distinct(h) for h in word_hashes(pa.array(texts))]


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(key, n, terms, tfs) of the documents with words; terms are places in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n: bigint, terms: array<int>, tfs: array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        known, n, terms, tfs = shared.value, [], [], []
        for hashes in word_hashes(texts):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found, times = np.unique(at[known[at] == hashes], return_counts=True)
            n.append(len(hashes))
            terms.append(found.astype(np.int32))
            tfs.append(times.astype(np.int32))
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, c)]).astype(np.int32), np.concatenate([np.zeros(0, np.int32), *c]))
                 for c in (terms, tfs)]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lists], ["n", "terms", "tfs"])

    return docs.select("key", count("text").alias("p")).select("key", "p.*").where("n > 0")


def _search_block(docs: DataFrame, queries: list[np.ndarray], size: int, cells: int) -> DataFrame:
    """(query, key, score) of the ``size`` best documents for each query of a block, from each task."""
    vocabulary = distinct(np.concatenate([np.zeros(0, np.uint64), *queries]))
    postings = stored(_postings(docs, vocabulary), "search-postings")
    n_docs, n_words = postings.agg(F.count("*"), F.sum("n")).first()
    found = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[found["term"].to_numpy()] = found["df"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast([(at := np.searchsorted(vocabulary, q), weights[at]) for q in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in shared.value]

        def look(table: pa.RecordBatch) -> None:
            keys, n, terms, tfs = (table.sort_by("key")[c] for c in ("key", "n", "terms", "tfs"))
            owner = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
            rows, tf = terms.flatten().to_numpy(), tfs.flatten().to_numpy().astype(np.int64)
            m = 10 + 90 * n.to_numpy() * n_docs // n_words
            tree = ImpactTree(rows, owner, 1_000_000_000 * tf // (1000 * tf + 8 * m[owner]))
            for (at, w), top in zip(shared.value, best):
                if len(at):
                    search(tree, at, w, keys.to_numpy(), top)

        for batch in batches:
            grid = np.cumsum(batch["terms"].value_lengths().to_numpy()) // cells
            edges = [0, *(np.flatnonzero(grid[1:] != grid[:-1]) + 1).tolist(), len(grid)]
            for a, b in zip(edges[:-1], edges[1:]):
                look(batch.slice(a, b - a))
        rows = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(
            *((np.full(len(b.keys), i), b.keys, b.scores) for i, b in enumerate(best)))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["query", "key", "score"])

    return postings.where("size(terms) > 0").mapInArrow(run, "query bigint, key bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text", block_size: int = BLOCK_SIZE,
                   grid_cells: int = GRID_CELLS) -> DataFrame:
    """(query key, rank, key, score) of the ``size`` best documents with a score for every query."""
    spark, name = docs.sparkSession, queries.schema[query_key].dataType.simpleString()
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    result = spark.createDataFrame([], f"name {name}, rank int, key bigint, score bigint")
    for keys, terms in _query_blocks(queries, query_key, query_text, block_size):
        if any(map(len, terms)):
            found = _search_block(docs, terms, size, grid_cells)
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
            ranked = found.withColumn("rank", rank).where(F.col("rank") <= size)
            names = spark.createDataFrame(list(enumerate(keys)), f"query bigint, name {name}")
            result = result.union(ranked.join(F.broadcast(names), "query").select("name", "rank", "key", "score"))
    return result.select(F.col("name").alias(query_key), "rank", F.when(F.col("key") != NO_KEY, F.col("key")).alias(key), "score")
