"""Toxicity from a convolutional text classifier with hashed word embeddings, in NumPy.

A word's vector is the sum of the hashed embeddings of the word and of its first bytes,
so inflected forms of an insult share most of it.  Filters one, two and three words wide
run over the whole text, the strongest response of each is kept, and a logistic unit
combines them.  Each language gets its own decision threshold, found on rows held back
from the fit; the published score is shifted so that every language's threshold lies at
``DECISION``.  The language is read off the text's own function words.

Defined cases: a null, empty or wordless text has no responses and gets the score of the
bias alone; texts of any length are read to their end; repeated rows get equal scores up to
rounding;
other columns are untouched, except that one named like the score column is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.labelled import Params, labelled_texts, learn_from_all
from sluice.llm.text_arrays import LOWER, Adam, SpanHasher, segment_max, sigmoid, text_blocks, word_bounds

DECISION = 0.7
BUCKETS = 1 << 15
PREFIXES = (4, 5, 6)
WIDTHS = (1, 2, 3)

# Frequent function words that tell these languages apart.
FUNCTION_WORDS = {
    "en": "the and of to in is that it was for on are with this be by or".split(),
    "de": "der die und das den ist ein zu mit von für nicht dem im sich auf".split(),
    "fr": "le les et des est une dans pour qui du pas sur au avec ce".split(),
    "es": "el los y las que del por con una su para al lo como es".split(),
}
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class Training:
    """``steps`` form a new network; one that goes on learning sees each text ``passes`` times."""

    dimensions: int = 8
    filters: int = 6
    steps: int = 2500
    passes: int = 2
    rate: float = 0.01
    keep: float = 0.5  # share of a word's codes used in a step, so that none is learned by heart
    held_back: float = 0.2
    seed: int = 7


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (itself first, then its prefixes), and each text's range."""
    data = LOWER[data]
    starts, ends, ranges = word_bounds(_WORD[data], offsets)
    hashed = SpanHasher(data)
    codes = np.empty((len(starts), 1 + len(PREFIXES)), np.int64)
    for i, stop in enumerate([ends, *(np.minimum(starts + n, ends) for n in PREFIXES)]):
        codes[:, i] = ((hashed(starts, stop) + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int64)
    return codes, ranges


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS, np.int64)
    for i, words in enumerate(FUNCTION_WORDS.values(), 1):
        for data, offsets in text_blocks(pa.array([" ".join(words)])):
            table[_word_codes(data, offsets)[0][:, 0]] = i
    return table


def _languages(codes: np.ndarray, ranges: np.ndarray, table: np.ndarray) -> np.ndarray:
    """0 for a text without known function words, else 1 + the position in FUNCTION_WORDS."""
    n = len(FUNCTION_WORDS) + 1
    text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    counts = np.bincount(text * n + table[codes[:, 0]], minlength=(len(ranges) - 1) * n).reshape(-1, n)
    counts[:, 0] = 0
    return counts.argmax(1)


def _windows(vectors: np.ndarray, ranges: np.ndarray, width: int) -> np.ndarray:
    """Each word's vector with those of the words after it, zeros beyond the text's end."""
    parts = [vectors]
    last = np.repeat(ranges[1:], np.diff(ranges))
    at = np.arange(len(vectors))
    for k in range(1, width):
        shifted = np.zeros_like(vectors)
        shifted[:-k] = vectors[k:]
        shifted[at + k >= last] = 0
        parts.append(shifted)
    return np.concatenate(parts, axis=1)


@dataclass
class ToxicityNetwork:
    params: dict[str, np.ndarray]
    thresholds: np.ndarray  # logits, by language
    languages: np.ndarray

    def logits(self, codes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        p = self.params
        vectors = p["words"][codes[:, 0]]
        for i in range(1, codes.shape[1]):
            vectors += p["words"][codes[:, i]]
        pooled = [segment_max(np.maximum(_windows(vectors, ranges, w) @ p[f"w{w}"] + p[f"b{w}"], 0), ranges)
                  for w in WIDTHS]
        return np.concatenate(pooled, axis=1) @ p["out"] + p["bias"][0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for data, offsets in text_blocks(texts):
            codes, ranges = _word_codes(data, offsets)
            shift = self.thresholds[_languages(codes, ranges, self.languages)]
            out.append(sigmoid(self.logits(codes, ranges) - shift + np.log(DECISION / (1 - DECISION))))
        return np.concatenate(out)


def _step(p: dict[str, np.ndarray], codes: np.ndarray, ranges: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over some texts."""
    vectors = p["words"][codes].sum(1)
    windows = {w: _windows(vectors, ranges, w) for w in WIDTHS}
    responses = {w: np.maximum(windows[w] @ p[f"w{w}"] + p[f"b{w}"], 0) for w in WIDTHS}
    pooled = np.concatenate([segment_max(responses[w], ranges) for w in WIDTHS], axis=1)
    error = (sigmoid(pooled @ p["out"] + p["bias"]) - y) / len(y)
    grads = {"out": error @ pooled + 1e-4 * p["out"], "bias": error.sum(keepdims=True), "words": np.zeros_like(p["words"])}
    back = error[:, None] * p["out"] * (pooled > 0)
    full = np.flatnonzero(np.diff(ranges) > 0)
    d = vectors.shape[1]
    for k, w in enumerate(WIDTHS):
        n = p[f"w{w}"].shape[1]
        g = back[full, k * n:(k + 1) * n]
        best = np.array([a + responses[w][a:b].argmax(0) for a, b in zip(ranges[full], ranges[full + 1])]).reshape(-1, n)
        grads[f"b{w}"] = g.sum(0)
        grads[f"w{w}"] = np.stack([g[:, f] @ windows[w][best[:, f]] for f in range(n)], axis=1)
        for f in range(n):
            to_words = g[:, f, None] * p[f"w{w}"][:, f]
            for j in range(w):
                at = best[:, f] + j
                inside = at < ranges[full + 1]
                for i in range(codes.shape[1]):
                    np.add.at(grads["words"], codes[at[inside], i], to_words[inside, j * d:(j + 1) * d])
    return grads


def _threshold(logits: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The middle of the widest-margin cut with the best F1; each logit stands for some rows."""
    order = np.argsort(-logits)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(rows[order]) + max(toxic.sum(), 1))
    k = int(f1.argmax())
    below = logits[order[k + 1]] if k + 1 < len(logits) else logits[order[k]] - 1
    return float((logits[order[k]] + below) / 2)


def _set_thresholds(network: ToxicityNetwork, language: np.ndarray, logits: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> None:
    """A threshold for every language with ten toxic rows, one common one for the others."""
    network.thresholds[:] = _threshold(logits, toxic, rows)
    for k in range(len(network.thresholds)):
        own = language == k
        if toxic[own].sum() >= 10:
            network.thresholds[k] = _threshold(logits[own], toxic[own], rows[own])


def _untaught(how: Training) -> ToxicityNetwork:
    shapes = {"words": (BUCKETS + 1, how.dimensions), "out": (how.filters * len(WIDTHS),)}
    for w in WIDTHS:
        shapes |= {f"w{w}": (w * how.dimensions, how.filters), f"b{w}": (how.filters,)}
    params = {k: np.zeros(shape, np.float32) for k, shape in shapes.items()} | {"bias": np.full(1, -1, np.float32)}
    return ToxicityNetwork(params, np.zeros(len(FUNCTION_WORDS) + 1), _language_table())


def _learn(texts: list[str | None], labels: list[int], how: Training, start: Params | None = None) -> Params:
    """Fit by gradient descent."""
    rng = np.random.default_rng(how.seed)
    blocks = (_word_codes(d, o) for d, o in text_blocks(pa.array(texts, pa.string())))
    codes, sizes = map(np.concatenate, zip(*[(c.astype(np.int32), np.diff(r)) for c, r in blocks]))
    first = np.concatenate([[0], np.cumsum(sizes)])
    y = np.asarray(labels, np.float32)
    p = {"words": rng.normal(0, 0.1, (BUCKETS + 1, how.dimensions)), "out": rng.normal(0, 0.5, how.filters * len(WIDTHS)),
         "bias": np.full(1, -1.0)}
    for w in WIDTHS:
        p[f"w{w}"] = rng.normal(0, 0.5 / np.sqrt(w), (w * how.dimensions, how.filters))
        p[f"b{w}"] = np.zeros(how.filters)
    p = {k: v.astype(np.float32) for k, v in (start or p).items()}
    p["words"][BUCKETS] = 0  # what a dropped code points to

    def of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (codes[np.concatenate([np.arange(first[i], first[i + 1]) for i in rows])],
                np.concatenate([[0], np.cumsum(sizes[rows])]))

    rate, steps = (how.rate / 4, -(-how.passes * len(y) // 32)) if start else (how.rate, how.steps)
    adam, order = Adam(p, rate), np.zeros(0, np.int64)
    for step in range(steps):
        adam.rate = rate * (1 - step / steps)
        if not len(order):
            order = rng.permutation(len(y))
        batch, order = order[:32], order[32:]
        seen, ranges = of(batch)
        seen[rng.random(seen.shape) > how.keep] = BUCKETS
        grads = _step(p, seen, ranges, y[batch])
        grads["words"][BUCKETS] = 0
        adam.step(grads)
    return p


def _network(params: Params, how: Training) -> ToxicityNetwork:
    return ToxicityNetwork(params | {"words": params["words"] * np.float32(how.keep)}, np.zeros(len(FUNCTION_WORDS) + 1), _language_table())


def _judged(network: ToxicityNetwork, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and logit of every text."""
    found = [(np.zeros(0, np.int64), np.zeros(0))]
    for data, offsets in text_blocks(texts):
        codes, ranges = _word_codes(data, offsets)
        found.append((_languages(codes, ranges, network.languages), network.logits(codes, ranges)))
    return tuple(np.concatenate(x) for x in zip(*found))


def fit_network(texts: list[str | None], labels: list[int], how: Training = Training()) -> ToxicityNetwork:
    """Fit on texts in memory, then set each language's threshold on rows held back.

    Without any texts, the network finds no text toxic.
    """
    if not texts:
        return _untaught(how)
    order, y = np.random.default_rng(how.seed).permutation(len(texts)), np.asarray(labels)
    n_back = int(len(y) * how.held_back)
    held, used = order[:n_back], order[n_back:]
    network = _network(_learn([texts[i] for i in used], y[used].tolist(), how), how)
    held = held if y[held].sum() >= 5 else order
    _set_thresholds(network, *_judged(network, pa.array([texts[i] for i in held], pa.string())), y[held], np.ones(len(held)))
    return network


def train(docs: DataFrame, labels: DataFrame, how: Training = Training(), **columns: str) -> ToxicityNetwork:
    """Fit on all labelled documents, see ``learn_from_all``, and set the thresholds on all rows held back.

    These are counted by language and logit, in steps of a 64th.
    """
    texts = labelled_texts(docs, labels, **columns)
    back = F.col("fold") < int(1000 * how.held_back)
    params = learn_from_all(texts.where(~back), lambda t, y, start: _learn(t, y, how, start))
    if params is None:
        return _untaught(how)
    network = _network(params, how)

    @F.arrow_udf("struct<language: int, step: int>")
    def judge(column: pa.Array) -> pa.Array:
        language, logits = _judged(network, column)
        steps = np.floor(logits * 64)
        return pa.StructArray.from_arrays([pa.array(language, pa.int32()), pa.array(steps.astype(np.int32))], ["language", "step"])

    held = texts.where(back)
    if (held.marks.agg(F.sum("y")).first()[0] or 0) < 5:
        held = texts
    judged = held.texts.select("id", judge("t").alias("j")).dropDuplicates(["id"]).join(held.marks, "id")
    counts = judged.groupBy("j").agg(F.sum("y").alias("toxic"), F.count("*").alias("rows")).select(
        "j.*", "toxic", "rows").orderBy("language", "step").collect()
    language, steps, toxic, rows = (np.array(x) for x in zip(*counts))
    _set_thresholds(network, language, (steps + 0.5) / 64, toxic, rows)
    return network


def toxicity_score(network: ToxicityNetwork, text: Column) -> Column:
    """Probability that the text is toxic; ``DECISION`` or more means toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    return score(text)


def drop_toxic(docs: DataFrame, network: ToxicityNetwork, text: str = "text") -> DataFrame:
    """The documents that score below ``DECISION``, with their own columns."""
    return docs.where(toxicity_score(network, F.col(text)) < DECISION)
