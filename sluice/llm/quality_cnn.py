"""Text quality from a byte-level convolutional network, written in NumPy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.  A chunk is
described by how often each hashed three-byte sequence occurs in it; learned filters
respond to every chunk, the strongest response of each filter over the text is kept,
and one logistic unit turns those maxima into a probability.

Defined cases: a null or empty text has one chunk without bytes and so gets a score; a
text of any length is read to its end; repeated rows get equal scores up to
rounding; other columns
are untouched, except that one named like the score column is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.labelled import Params, labelled_texts, learn_from_all
from sluice.llm.text_arrays import Adam, segment_max, sigmoid, text_blocks

CODES = 512
STRIDE = 128  # a chunk is two strides long


@dataclass(frozen=True)
class Training:
    """``steps`` form a new network; one that goes on learning sees each text ``passes`` times."""

    filters: int = 16
    steps: int = 2000
    passes: int = 2
    rate: float = 0.01
    seed: int = 7


def _chunks(sizes: np.ndarray) -> np.ndarray:
    """Number of chunks of texts with so many bytes."""
    return np.maximum(-(-sizes.astype(np.int64) // STRIDE), 1)


def chunk_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every chunk, and each text's range among the chunks."""
    sizes = np.diff(offsets)
    cells = _chunks(sizes) + 1  # the last cell of a text stays empty
    first_cell = np.concatenate([[0], np.cumsum(cells)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    cell = first_cell[text] + (np.arange(len(data)) - offsets[text]) // STRIDE
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    code = ((wide[:-2] * 65536 + wide[1:-1] * 256 + wide[2:]) * np.uint32(2654435761)) >> np.uint32(23)
    counts = np.bincount(cell * CODES + code, minlength=first_cell[-1] * CODES)
    counts = counts.reshape(-1, CODES).astype(np.float32)
    chunks = counts[:-1] + counts[1:]
    keep = np.ones(len(counts), bool)
    keep[first_cell[1:] - 1] = False
    chunks = chunks[keep[:-1]]
    total = chunks.sum(1, keepdims=True)
    features = np.empty((len(chunks), CODES + 1), np.float32)
    np.sqrt(chunks / np.maximum(total, 1), out=features[:, :CODES])
    features[:, CODES:] = np.sqrt(total / (2 * STRIDE))
    return features, np.concatenate([[0], np.cumsum(cells - 1)])


@dataclass
class QualityNetwork:
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for data, offsets in text_blocks(texts):
            x, ranges = chunk_features(data, offsets)
            pooled = segment_max(np.maximum(x @ self.filters + self.bias, 0), ranges)
            out.append(sigmoid(pooled @ self.weights + self.offset[0]))
        return np.concatenate(out)


def _learn(texts: list[str | None], labels: list[int], how: Training, start: Params | None = None) -> Params:
    """Fit the filters and the logistic unit together by gradient descent."""
    rng = np.random.default_rng(how.seed)
    texts = pa.array(texts, pa.string())
    sizes = _chunks(pc.binary_length(texts).fill_null(0).to_numpy())
    first = np.concatenate([[0], np.cumsum(sizes)])
    x, at = np.empty((first[-1], CODES + 1), np.float32), 0  # filled in place: it is by far the largest array
    for data, offsets in text_blocks(texts):
        features, _ = chunk_features(data, offsets)
        x[at:at + len(features)] = features
        at += len(features)
    y = np.asarray(labels, np.float32)
    p = {k: v.copy() for k, v in start.items()} if start else {
        "filters": rng.normal(0, 0.3, (x.shape[1], how.filters)).astype(np.float32),
        "bias": np.zeros(how.filters, np.float32),
        "weights": rng.normal(0, 0.5, how.filters).astype(np.float32),
        "offset": np.zeros(1, np.float32),
    }
    rate = how.rate / 4 if start else how.rate
    adam = Adam(p, rate)
    batches = max(1, len(y) // 32)
    epochs = how.passes if start else -(-how.steps // batches)
    for epoch in range(epochs):
        adam.rate = rate * (1 - epoch / epochs)
        order = rng.permutation(len(y))
        for batch in np.array_split(order, batches):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            ranges = np.concatenate([[0], np.cumsum(sizes[batch])])
            r = np.maximum(x[rows] @ p["filters"] + p["bias"], 0)
            pooled = segment_max(r, ranges)
            error = (sigmoid(pooled @ p["weights"] + p["offset"]) - y[batch]) / len(batch)
            back = error[:, None] * p["weights"] * (pooled > 0)
            g_filters = np.zeros_like(p["filters"])
            for f in range(how.filters):  # only the chunk with the strongest response learns
                best = np.array([a + r[a:b, f].argmax() for a, b in zip(ranges[:-1], ranges[1:])])
                g_filters[:, f] = back[:, f] @ x[rows[best]]
            adam.step({
                "filters": g_filters + 1e-5 * p["filters"], "bias": back.sum(0),
                "weights": error @ pooled + 1e-4 * p["weights"], "offset": error.sum(keepdims=True),
            })
    return p


def _network(params: Params | None, how: Training) -> QualityNetwork:
    """Without anything learned, the network gives every text a half."""
    if params is None:
        return QualityNetwork(*(np.zeros(s, np.float32) for s in ((CODES + 1, how.filters), how.filters, how.filters, 1)))
    return QualityNetwork(**params)


def fit_network(texts: list[str | None], labels: list[int], how: Training = Training()) -> QualityNetwork:
    """Fit on texts in memory."""
    return _network(_learn(texts, labels, how) if texts else None, how)


def train(docs: DataFrame, labels: DataFrame, how: Training = Training(), **columns: str) -> QualityNetwork:
    """Fit on all labelled documents; see ``learn_from_all``."""
    texts = labelled_texts(docs, labels, **columns)
    return _network(learn_from_all(texts, lambda t, y, start: _learn(t, y, how, start)), how)


def quality_score(network: QualityNetwork, text: Column) -> Column:
    """Probability that the text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    return score(text)
