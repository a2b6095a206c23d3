"""Near-duplicate documents by MinHash, confirmed on the full shingle sets.

1. One-permutation hashing: a document's shingles are dealt into bins and the least hash
   of each bin is its signature.  An empty bin borrows from a non-empty one that a hash of
   the two bins picks (optimal densification), so short texts compare as fairly as long.
2. Bands of the signature are buckets.  Documents with equal sets count as one from here.
3. In every bucket a hub is compared with the other members: edges form a star, never all
   pairs.  The hub is the set that meets the most others over all its buckets, the usual
   origin of a group, so most buckets of a group agree on it.
4. Buckets that still join documents which no confirmed link connects are finished by a
   prefix filter: shingles are ranked from rare to common, and two sets can only be similar
   enough if they share one among the first of both.  Every such pair of different
   components is compared, so no link within a bucket depends on the choice of its hub.

Defined cases: null, empty and wordless texts have no shingles and link with nothing; a
one-word text has that word as its shingle; rows repeated with one id count as one
document; extra columns are ignored and not returned by ``group_near_duplicates``; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.bitmap import drop_keys, flag_keys
from sluice.llm.columns import in_small_batches
from sluice.llm.text_arrays import LOWER, SPACE, SpanHasher, distinct, mix, text_blocks, word_bounds
from sluice.operators.components import connected_components
from sluice.session import stored

RARITY_BINS = 1 << 20  # counters of shingles by hash; fewer only make rare ones look common


@dataclass(frozen=True)
class Matching:
    """Documents link when ``percent`` or more of their joint shingles are shared.

    At 80 percent a link misses every one of 28 bands of 5 bins once in 70,000 times.
    """

    words: int = 5
    percent: int = 80
    bands: int = 28
    rows: int = 5


def shingle_sets(texts: pa.Array, words: int):
    """Each text's distinct shingles as sorted 64-bit hashes."""
    for data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, ranges = word_bounds(~SPACE[data], offsets)
        hashed = SpanHasher(data)(starts, ends)
        joined = hashed.copy()
        for k in range(1, words):
            joined[:-k or None] = joined[:-k or None] * np.uint64(0x9DDFEA08EB382D69) + hashed[k:]
        joined = mix(joined)
        for a, b in zip(ranges[:-1], ranges[1:]):
            if b - a >= words:
                yield distinct(joined[a:b - words + 1])
            elif b > a:
                yield mix(np.array([sum((int(h) * 31**i for i, h in enumerate(hashed[a:b], 1)), 0) % 2**64], np.uint64))
            else:
                yield joined[:0]


class Signer:
    """Signatures of one-permutation hashing with optimal densification."""

    def __init__(self, how: Matching):
        self.how, self.bins = how, how.bands * how.rows
        n = np.arange(self.bins * self.bins, dtype=np.uint64)
        self.choice = mix(n + np.uint64(1)).reshape(self.bins, self.bins)  # [empty bin, donor]
        self.odd = mix(np.arange(self.bins, dtype=np.uint64)) | np.uint64(1)

    def bands(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """A hash of every band, and the signature with one byte a bin."""
        bin_of = (mix(shingles) % np.uint64(self.bins)).astype(np.int64)
        least, full = np.zeros(self.bins, np.uint64), np.zeros(self.bins, bool)
        least[bin_of[::-1]] = shingles[::-1]  # sorted, so the least is written last
        full[bin_of] = True
        if not full.all():
            donors = np.flatnonzero(full)
            empty = np.flatnonzero(~full)
            least[empty] = least[donors[self.choice[np.ix_(empty, donors)].argmin(1)]]
        mixed = mix(least)
        hashes = mix((mixed * self.odd).reshape(self.how.bands, -1).sum(1)).astype(np.int64)
        return hashes, (mixed & np.uint64(255)).astype(np.uint8).tobytes()


def sketch(text: Column, how: Matching) -> Column:
    """Size of the shingle set, a hash of the whole set, and its buckets."""

    @F.arrow_udf("struct<n: bigint, set_key: bigint, buckets: array<bigint>, signature: binary>")
    def of(texts: pa.Array) -> pa.Array:
        signer = Signer(how)
        n, keys, buckets, signatures = [], [], [], []
        for s in shingle_sets(texts, how.words):
            n.append(len(s))
            keys.append(int(mix(s + np.uint64(len(s))).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None)
            bands, signature = signer.bands(s) if len(s) else ([], b"")
            buckets.append(bands)
            signatures.append(signature)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(buckets, pa.list_(pa.int64())),
             pa.array(signatures, pa.binary())], ["n", "set_key", "buckets", "signature"])

    return of(text)


def _shared(a: Column, b: Column, words: int) -> Column:
    """Number of shingles that two texts have in common."""

    @F.arrow_udf("bigint")
    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        both = zip(shingle_sets(left, words), shingle_sets(right, words))
        return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in both], pa.int64())

    return count(a, b)


def _plausible(left: Column, right: Column, n_sum: Column, how: Matching) -> Column:
    """Whether two signatures agree in as many bins as linked documents' do.

    The bar lies five standard deviations below their mean, fewer filled bins counting as
    a smaller sample, so that only hopeless pairs are spared the comparison of full sets.
    """
    bins, p = how.bands * how.rows, how.percent / 100

    @F.arrow_udf("boolean")
    def test(a: pa.Array, b: pa.Array, n: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, bins) for c in (a, b))
        filled = bins * (1 - np.exp(-n.to_numpy(zero_copy_only=False) / 2 / bins))
        return pa.array((x == y).mean(1) >= p - 5 * np.sqrt(p * (1 - p) / filled))

    return test(left, right, n_sum)


def _confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame, how: Matching) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    signed = pairs.join(sets.select(F.col("node").alias("a"), F.col("signature").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("signature").alias("y")), "b")
    pairs = stored(signed.where(_plausible(F.col("x"), F.col("y"), F.col("n_sum"), how)).select("a", "b", "n_sum"),
                   "near-plausible")
    texts = flag_keys(docs, pairs.select("a").union(pairs.select("b")).distinct(), "id", "asked").where("asked").drop("asked")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    shared = both.select("a", "b", "n_sum", _shared(F.col("text_a"), F.col("text_b"), how.words).alias("n"))
    return shared.where(F.col("n") * 100 >= how.percent * (F.col("n_sum") - F.col("n"))).select("a", "b")


def _pairs(members: DataFrame, hubs: DataFrame, how: Matching) -> DataFrame:
    """Hubs with the members of their buckets that are not connected with them yet."""
    near = F.least("n", "hub.n") * 100 >= how.percent * F.greatest("n", "hub.n")
    return members.join(hubs, ["bucket", "side"]).where(near & (F.col("component") != F.col("hub.component"))).select(
        F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"),
        (F.col("n") + F.col("hub.n")).alias("n_sum")).distinct()


def _rare_pairs(nodes: DataFrame, docs: DataFrame, how: Matching) -> DataFrame:
    """All pairs of ``nodes`` in different components that can be similar enough.

    A link shares ``percent`` of the larger set, so the least shared shingle in any common
    order lies within the first ``100 - percent`` percent of both sets, plus one.
    """
    flagged = flag_keys(docs, nodes.select("node"), "id", "asked").where("asked").drop("asked")
    texts = stored(nodes.join(flagged.toDF("node", "text"), "node").dropDuplicates(["node"]), "near-open")

    @F.arrow_udf("array<int>")
    def bins(column: pa.Array) -> pa.Array:
        found = [(s % np.uint64(RARITY_BINS)).astype(np.int32) for s in shingle_sets(column, how.words)]
        return pa.array(found, pa.list_(pa.int32()))

    counted = texts.select(F.explode(bins("text")).alias("bin")).groupBy("bin").agg(F.count("*").alias("n")).where("n > 1")
    counted = counted.select("bin", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")).toArrow()
    counts = np.ones(RARITY_BINS, np.int32)
    counts[counted["bin"].to_numpy()] = counted["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("array<struct<shingle: bigint, place: int>>")
    def prefix(column: pa.Array) -> pa.Array:
        shingles, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for s in shingle_sets(column, how.words):
            often = shared.value[(s % np.uint64(RARITY_BINS)).astype(np.int64)]
            first = np.lexsort((s, often))[:len(s) - -(-how.percent * len(s) // 100) + 1]
            places.append(np.flatnonzero(often[first] > 1))
            shingles.append(s[first[places[-1]]])
        rows = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(shingles).astype(np.int64)), pa.array(np.concatenate(places).astype(np.int32))], ["shingle", "place"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([len(p) for p in places]).astype(np.int32)), rows)

    rare = stored(texts.select("node", "n", "component", F.inline(prefix("text"))), "near-rare")
    a, b = rare.alias("a"), rare.alias("b")
    # What two sets share after their first common shingle is bounded by what is left of them.
    enough = F.expr(f"least(a.n - a.place, b.n - b.place) * {100 + how.percent} >= {how.percent} * (a.n + b.n)")
    return a.join(b, F.expr("a.shingle = b.shingle and a.node < b.node and a.component != b.component") & enough).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.expr("a.n + b.n").alias("n_sum")).distinct()


def _linked_sets(sets: DataFrame, docs: DataFrame, how: Matching) -> DataFrame:
    """``(node, component)`` of the sets with a confirmed link."""
    # ``side`` follows from the bucket but is no grouping column, so joins on both shuffle
    # both tables and a bucket with very many members can be split over tasks.
    members = sets.select("node", "n", F.explode("buckets").alias("bucket")) \
        .withColumn("component", F.col("node")).withColumn("side", F.col("bucket") % 2)
    peers = members.groupBy("bucket").agg(F.count("*").alias("size"), F.max("side").alias("side")).where("size > 1")
    members = stored(members.join(peers, ["bucket", "side"]), "near-met")
    met = members.groupBy("node").agg((-F.sum("size")).alias("rank"))
    members = stored(members.drop("size").join(met, "node"), "near-members")
    hub = F.struct("rank", F.xxhash64("node", "bucket").alias("tie"), "node", "n", "component")
    hubs = members.groupBy("bucket").agg(F.min(hub).alias("hub"), F.max("side").alias("side"))
    tested = stored(_pairs(members, hubs, how), "near-pairs")
    found = stored(_confirm(tested, sets, docs, how), "near-links")
    components = stored(connected_components(found), "near-components")

    members = stored(members.drop("component", "rank").join(components, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "near-members")
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.max("side").alias("side")).where("lo != hi")
    nodes = stored(members.join(mixed.select("bucket", "side"), ["bucket", "side"]).select("node", "n", "component").distinct(),
                   "near-nodes")
    pairs = stored(_rare_pairs(nodes, docs, how).join(tested, ["a", "b"], "left_anti"), "near-pairs")
    found = stored(_confirm(pairs, sets, docs, how), "near-links")
    return stored(connected_components(components.union(found)), "near-components")


def group_near_duplicates(docs: DataFrame, how: Matching = Matching(), key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` of every row.

    ``component_id`` is the least key reachable over links; its document is the one kept.
    """
    docs = in_small_batches(docs).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(docs.select("id", sketch(F.col("text"), how).alias("s")).select("id", "s.*"), "near-sketches")
    sets = stored(
        sketches.where("n > 0").groupBy("set_key")
        .agg(F.min(F.struct("id", "buckets", "signature")).alias("first"), F.max("n").alias("n"))
        .select("set_key", "n", F.col("first.id").alias("node"), "first.buckets", "first.signature"), "near-sets")
    components = _linked_sets(sets, docs, how)
    grouped = (
        sketches.where("n > 0").join(sets.select("set_key", "n", "node"), ["set_key", "n"])
        .join(components, "node", "left").select("id", "n", F.coalesce("component", "node").alias("component_id"))
        .union(sketches.where("n = 0").select("id", "n", "id"))
    )
    return grouped.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                          F.expr("id <=> component_id").alias("kept"))


def drop_near_duplicates(docs: DataFrame, how: Matching = Matching(), key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One document of each group, with the columns of ``docs``."""
    dropped = stored(group_near_duplicates(docs, how, key, text).where("not kept").select(key), "near-dropped")
    return drop_keys(docs, dropped, key)
