"""Byte strings that repeat across or within documents, removed exactly.

A suffix array over a whole corpus fits no machine, so equal strings are first brought
together.  In every window of ``length`` bytes the 64-byte grams with the least hash are
anchors; equal windows have equal anchors.  Anchors are counted with a hash of the bytes
that any window around them can reach.  Where these are the same everywhere, they repeat as
a whole.  Of the others every distinct surrounding is cut out once and sent to the task of
its anchor.  There an enhanced suffix array (suffixes in order, with the lengths of their
common prefixes) is scanned with a stack for the intervals of its common-prefix tree; those whose occurrences
are preceded by different bytes are the maximal repeats, reported with all occurrences.

Near the ends of a passage that very many texts share, an anchor has other surroundings in
each of them.  Beyond ``group_contexts`` surroundings, the digests of all windows around the
anchor are counted instead, which finds the same bytes and spreads over all tasks.

Defined cases: null, empty and short texts have no repeats; matches never cross texts;
overlapping occurrences count; repeated rows with one id get equal results; an empty
table gives an empty result; other columns are not carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.bitmap import flag_keys
from sluice.llm.columns import in_small_batches
from sluice.llm.text_arrays import SpanHasher, mix
from sluice.session import stored

SHUFFLED = "merge"  # Spark would judge these tables by their small files, and send them whole to the driver
LENGTH = 200
GRAM = 64
BATCH_BYTES = 1 << 18
GROUP_CONTEXTS = 10000  # some three megabytes, sorted in under a hundred
END = b"\xff"  # no byte of UTF-8
_PARTS = "array<struct<a: bigint, b: bigint>>"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, SpanHasher | None]:
    """Positions and hashes of the grams that are least in some window of ``length`` bytes.

    The third value hashes any other spans of the text.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), None
    at = np.arange(len(text) - GRAM + 1)
    span = SpanHasher(np.frombuffer(text, np.uint8))
    hashes = span(at, at + GRAM)
    width = length - GRAM + 1
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return chosen, hashes[chosen], span


def _ahead(values: np.ndarray, step: int) -> np.ndarray:
    """For every place the value ``step`` places further on."""
    out = np.zeros_like(values)
    out[:-step] = values[step:]
    return out


def _suffixes(strings: list[bytes], groups: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``shortest`` bytes or more in order, and how much each shares with the next.

    Ranks of level k order all places by 2**k bytes.  Up to eight, these are a number.
    """
    sizes, n = np.diff(first), first[-1]
    owner = np.repeat(np.arange(len(strings)), sizes)
    ranks = [np.frombuffer(END.join(strings) + END, np.uint8).astype(np.uint64)]
    for k in range(3):
        ranks.append(ranks[k] << np.uint64(8 << k) | _ahead(ranks[k], 1 << k))
    ranks[3] = np.unique(ranks[3], return_inverse=True)[1]
    while 1 << len(ranks) < sizes.max():
        ranks.append(np.unique(ranks[-1] * (n + 1) + _ahead(ranks[-1], 1 << (len(ranks) - 1)), return_inverse=True)[1])
    rest, group = first[1:][owner] - 1 - np.arange(n), groups[owner]
    order, beyond = np.flatnonzero(rest >= shortest), _ahead(ranks[-1], min(1 << (len(ranks) - 1), n))
    order = order[np.lexsort((beyond[order], ranks[-1][order], group[order]))]
    x, y = order[:-1], order[1:]
    a, b = x, y
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)]) & (np.maximum(a, b) < n)
        a, b = a + (same << k), b + (same << k)
    return order, np.append(np.minimum(a - x, np.minimum(rest[x], rest[y])) * (group[x] == group[y]), 0)


def _aligned_suffixes(strings: list[bytes], groups: np.ndarray, first: np.ndarray, shortest: int,
                      origins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for suffixes at one distance from the origins of their strings, place by place.

    The order at one place follows from that at the next and the byte between them.
    """
    sizes = np.diff(first) - 1
    begin = origins.max() - origins
    end = begin + sizes
    table = np.full((len(strings), end.max() + 1), END[0], np.uint8)
    for row, s, a, b in zip(table, strings, begin.tolist(), end.tolist()):
        row[a:b] = np.frombuffer(s, np.uint8)
    groups = groups.astype(np.min_scalar_type(int(groups.max())))
    columns, order = np.ascontiguousarray(table.T), np.arange(len(strings))
    found, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(len(columns) - 1, -1, -1):
        order = order[np.argsort(columns[at][order], kind="stable")]
        here = order[(begin[order] <= at) & (end[order] - at >= shortest)]
        if len(here) < 2:
            continue
        here = here[np.argsort(groups[here], kind="stable")]
        x, y = here[:-1], here[1:]
        pairs = np.flatnonzero(groups[x] == groups[y])
        x, y = x[pairs], y[pairs]
        differ = table[x, at:] != table[y, at:]
        differ[:, -1] = True
        common = np.zeros(len(here), np.int64)
        common[pairs] = np.minimum(differ.argmax(axis=1), np.minimum(end[x], end[y]) - at)
        found.append(first[here] + at - begin[here])
        shared.append(common)
    return np.concatenate(found), np.concatenate(shared)


def _repeat_intervals(strings: list[bytes], groups: np.ndarray, shortest: int,
                      origins: np.ndarray | None) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, positions)`` of every maximal repeat, longer ones before those they extend.

    Positions count through all strings, each with one byte more for its end.
    """
    first = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])
    if origins is None:
        order, common = _suffixes(strings, groups, first, shortest)
    else:
        order, common = _aligned_suffixes(strings, groups, first, shortest, origins)
    if not len(order):
        return
    n, data = first[-1], np.frombuffer(END.join(strings) + END, np.uint8)
    starts = np.zeros(n, bool)
    starts[first[:-1]] = True
    before = np.where(starts[order], -1 - order, data[order - 1])
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    # Neighbours with long common prefixes stand together; most such stretches can be
    # extended to the left as a whole and hold no maximal repeat.
    long = np.flatnonzero(common >= shortest)
    if not len(long):
        return
    edges = np.flatnonzero(np.diff(long) > 1)
    low, high = long[np.concatenate([[0], edges + 1])], long[np.concatenate([edges, [len(long) - 1]])] + 1
    diverse = changes[high] > changes[low]
    stack: list[tuple[int, int]] = []
    for x, y in zip(low[diverse].tolist(), high[diverse].tolist()):
        for i, here in enumerate([*common[x:y].tolist(), 0], x):
            start = i
            while stack and stack[-1][0] > here:
                length, start = stack.pop()
                if changes[i] > changes[start]:
                    yield length, order[start:i + 1]
            if here and (not stack or stack[-1][0] < here):
                stack.append((here, start))


def maximal_repeats(strings: list[bytes], groups: np.ndarray, shortest: int,
                    origins: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, strings, offsets)`` of every maximal repeat within a group of strings.

    With ``origins``, an offset in each string, occurrences only count as the same repeat at
    one distance from them.
    """
    first = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])
    for length, found in _repeat_intervals(strings, groups, shortest, origins):
        which = np.searchsorted(first, found, "right") - 1
        yield length, which, found - first[which]


def _longest_repeats(strings: list[bytes], groups: np.ndarray, shortest: int, origins: np.ndarray) -> tuple[np.ndarray, ...]:
    """String, start and end of what the maximal repeats cover, merged and in order."""
    first = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])
    ends = np.zeros(first[-1], np.int64)
    for length, found in _repeat_intervals(strings, groups, shortest, origins):
        ends[found] = np.maximum(ends[found], found + length)
    a = np.flatnonzero(ends)
    b = np.maximum.accumulate(ends[a]) if len(a) else a
    new = np.concatenate([[True], a[1:] > b[:-1]])[:len(a)]
    a, b = a[new], b[np.concatenate([new[1:], [True]])[:len(a)]]
    which = np.searchsorted(first, a, "right") - 1
    return which, a - first[which], b - first[which]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, with overlapping and touching ones as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    """Every anchor of every text, and where the bytes lie that windows around it can reach.

    ``key`` is a hash of these bytes and of the anchor's place among them.
    """

    @F.arrow_udf("array<struct<anchor: bigint, key: bigint, at: int, left: int, size: int>>")
    def find(texts: pa.Array) -> pa.Array:
        found, columns = [0], [[np.zeros(0, np.int64)] for _ in range(5)]
        for t in texts:
            text = (t.as_py() or "").encode()
            at, hashes, span = anchors(text, length)
            left = np.minimum(at, length - GRAM)
            end = np.minimum(at + length, len(text))
            key = mix(span(at - left, end) + left.astype(np.uint64)) if len(at) else hashes
            for column, values in zip(columns, (hashes.astype(np.int64), key.astype(np.int64), at, left, end - at + left)):
                column.append(values)
            found.append(found[-1] + len(at))
        kinds = [pa.int64()] * 2 + [pa.int32()] * 3
        arrays = [pa.array(np.concatenate(c), k) for c, k in zip(columns, kinds)]
        return pa.ListArray.from_arrays(pa.array(found, pa.int32()),
                                        pa.StructArray.from_arrays(arrays, ["anchor", "key", "at", "left", "size"]))

    return docs.select("id", F.inline(find("text")))


def _with_contexts(chosen: DataFrame, docs: DataFrame) -> DataFrame:
    """``(anchor, left, key, n, context)``: the bytes around one occurrence of every context."""
    wanted = chosen.groupBy("id").agg(F.collect_list(F.struct("anchor", "left", "key", "n", "at", "size")).alias("w"))
    texts = flag_keys(docs, chosen.select("id").distinct(), "id", "asked").where("asked").drop("asked")

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for t, a, b in zip(texts, starts.to_pylist(), ends.to_pylist()):
            text = t.as_py().encode()
            rows.append([text[i:j] for i, j in zip(a, b)])
        return pa.array(rows, pa.list_(pa.binary()))

    begin, end = F.expr("transform(w, x -> x.at - x.left)"), F.expr("transform(w, x -> x.at - x.left + x.size)")
    both = texts.join(wanted.hint(SHUFFLED), "id").select("w", cut("text", begin, end).alias("context"))
    return both.select(F.inline(F.arrays_zip("w", "context"))).select("w.anchor", "w.left", "w.key", "w.n", "context")


def _repeated_parts(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Parts of each context that occur again; contexts of one anchor arrive together."""

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [[(0, len(c))] if n > 1 and len(c) >= length else [] for c, n in zip(rows["context"], rows["n"])]
        left, groups = rows["left"].to_numpy(), pd.factorize(rows["anchor"])[0]
        company = np.flatnonzero(np.bincount(groups)[groups] > 1)
        if len(company):
            strings = [rows["context"].iloc[i] for i in company]
            # The same bytes of a text can lie in two contexts; different places keep their
            # distance to the anchor.
            for i, a, b in zip(*(x.tolist() for x in _longest_repeats(strings, groups[company], length, left[company]))):
                parts[company[i]].append((a, b))
        out = rows[["anchor", "left", "key"]].assign(parts=[[{"a": a, "b": b} for a, b in merged(p)] for p in parts])
        return out[[bool(p) for p in parts]]

    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if held["context"].map(len).sum() > BATCH_BYTES:
            last = held["anchor"] == held["anchor"].iloc[-1]
            if not last.all():
                yield judge(held[~last].reset_index(drop=True))
                held = held[last].reset_index(drop=True)
    if held is not None and len(held):
        yield judge(held)


def _counted_parts(contexts: DataFrame, length: int) -> DataFrame:
    """What ``_repeated_parts`` finds, by counting the windows of every context."""

    @F.arrow_udf("array<struct<at: int, window: binary>>")
    def windows(column: pa.Array) -> pa.Array:
        rows = [[{"at": i, "window": blake2b(c[i:i + length], digest_size=16).digest()} for i in range(len(c) - length + 1)]
                for c in column.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("at", pa.int32()), ("window", pa.binary())])))

    @F.arrow_udf(_PARTS)
    def joined(starts: pa.Array) -> pa.Array:
        rows = [[{"a": a, "b": b} for a, b in merged([(i, i + length) for i in s])] for s in starts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    # Equal windows at one distance from the anchor lie in different places.
    found = contexts.select("anchor", "left", "key", "n", F.inline(windows("context"))).withColumn(
        "distance", F.col("left") - F.col("at"))
    again = stored(found.groupBy("distance", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n"), "repeat-windows")
    return found.join(again.hint(SHUFFLED), ["distance", "window"]).groupBy("anchor", "left", "key").agg(
        F.collect_list("at").alias("starts")).select("anchor", "left", "key", joined("starts").alias("parts"))


def find_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                 group_contexts: int = GROUP_CONTEXTS) -> DataFrame:
    """``(id, parts)`` with the byte ranges ``[a, b)`` of every text that occur elsewhere."""
    docs = in_small_batches(docs).select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = stored(_occurrences(docs, length), "repeat-anchors").withColumn("side", F.col("anchor") % 2)
    # ``side`` is no grouping column, so both tables are shuffled for the join and an anchor
    # that occurs very often can be split over tasks.
    again = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("key") != F.max("key")).alias("mixed"),
                                        F.max("side").alias("side")).where("n > 1").drop("n")
    again = stored(found.join(again.hint(SHUFFLED), ["anchor", "side"]).drop("side"), "repeat-again")

    # All occurrences of these anchors have the same surroundings, which repeat as a whole.
    equal = again.where(F.expr("not mixed") & (F.col("size") >= length)).select(
        "id", F.expr("array(struct(bigint(at - left) as a, bigint(at - left + size) as b))").alias("parts"))
    mixed = again.where("mixed").drop("mixed")
    contexts = mixed.groupBy("anchor", "left", "key").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "at", "size")).alias("one"))
    contexts = stored(_with_contexts(contexts.select("anchor", "left", "key", "n", "one.*"), docs), "repeat-contexts")
    large = stored(contexts.groupBy("anchor").count().where(F.col("count") > group_contexts).select("anchor"), "repeat-large")
    small = contexts if large.isEmpty() else contexts.join(large, "anchor", "left_anti")
    parts = small.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        lambda frames: _repeated_parts(frames, length), f"anchor bigint, left int, key bigint, parts {_PARTS}")
    if not large.isEmpty():
        parts = parts.union(_counted_parts(stored(contexts.join(large, "anchor", "left_semi"), "repeat-counted"), length))
    parts = stored(parts, "repeat-parts")
    placed = mixed.select("id", "at", "left", "anchor", "key").join(parts.drop("left").hint(SHUFFLED), ["anchor", "key"]).select(
        "id", F.expr("transform(parts, p -> struct(p.a + at - left as a, p.b + at - left as b))").alias("parts"))
    return placed.union(equal).groupBy("id").agg(F.flatten(F.collect_set("parts")).alias("parts"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                   group_contexts: int = GROUP_CONTEXTS) -> DataFrame:
    """``(key, n_bytes, removed, kept)``: removed byte ranges, merged, and the bytes left."""
    parts = stored(find_repeats(docs, length, key, text, group_contexts), "repeats")
    docs = docs.select(F.col(key).alias("id"), F.encode(F.coalesce(text, F.lit("")), "utf-8").alias("bytes"))
    flagged = flag_keys(docs, parts.select("id").distinct(), "id", "asked")
    touched = flagged.where("asked").join(parts.hint(SHUFFLED), "id", "left").drop("asked")

    @F.arrow_udf("struct<removed: array<struct<a: bigint, b: bigint>>, kept: binary>")
    def cut(data: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for d, spans in zip(data.to_pylist(), found.to_pylist()):
            removed = merged([(s["a"], s["b"]) for s in spans or []])
            edges = [0, *(x for span in removed for x in span), len(d)]
            rows.append({"removed": [{"a": a, "b": b} for a, b in removed],
                         "kept": b"".join(d[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        span = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    touched = touched.select("id", F.octet_length("bytes").alias("n_bytes"), cut("bytes", "parts").alias("c")).select(
        "id", "n_bytes", "c.removed", "c.kept")
    rest = flagged.where("not asked").select(
        "id", F.octet_length("bytes"), F.expr("cast(array() as array<struct<a: bigint, b: bigint>>)"), "bytes")
    return touched.union(rest).withColumnRenamed("id", key)
