"""Texts of an Arrow batch as flat byte arrays, so NumPy can work on many at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16  # arrays of larger blocks go back to the system and are mapped anew each time

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive runs of whole texts as (UTF-8 bytes, offsets), nulls as empty texts.

    A block holds at most ``block_bytes`` unless one text alone is longer.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each text's range among them.

    ``is_word`` marks the bytes that belong to words; no word crosses two texts.
    """
    cut = np.zeros(len(is_word) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], is_word[:-1]]) if len(is_word) else is_word
    after = np.concatenate([is_word[1:], [False]]) if len(is_word) else is_word
    starts = np.flatnonzero(is_word & (~before | cut[:-1]))
    ends = np.flatnonzero(is_word & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _new_powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


_POWERS = {base: _new_powers(base, BLOCK_BYTES + 1) for base in (_MULTIPLIER, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; kept for a block, made anew only for one longer text."""
    return _POWERS[base][:n] if n <= BLOCK_BYTES + 1 else _new_powers(base, n)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than ``np.unique``, which hashes before it sorts."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


class SpanHasher:
    """64-bit hashes of many byte ranges of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_MULTIPLIER, n), out=self.sums[1:])
        self.undo = _powers(_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Column maxima of each run of rows; zeros for an empty run."""
    out = np.zeros((len(offsets) - 1, values.shape[1]), values.dtype)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.maximum.reduceat(values, offsets[full], axis=0)
    return out


class Adam:
    """Adam steps over a dictionary of parameter arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in grads.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            m, v = self.m[k] / (1 - 0.9**self.t), self.v[k] / (1 - 0.999**self.t)
            self.params[k] -= (self.rate * m / (np.sqrt(v) + 1e-8)).astype(self.params[k].dtype)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
