"""Fitting a classifier on all labelled texts, spread over tasks.

The texts are dealt into shards of bounded size.  One shard gives a first network; then
every shard goes on learning from it on its own, and the networks are averaged.  Labels
find their texts by small rows without the text, so each text is shuffled once, straight
into its shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.bitmap import bitmap_words, flag_hits, positions
from sluice.llm.columns import in_small_batches
from sluice.session import stored

SHARD_TEXTS = 4096
SHARD_BYTES = 1 << 23
PART = 1 << 13  # values of a parameter that are averaged together
Params = dict[str, np.ndarray]
Learn = Callable[[list[str | None], list[int], Params | None], Params]
_SCHEMA = "name string, part int, shape array<int>, data binary"


@dataclass(frozen=True)
class LabelledTexts:
    """Labels and their texts, which share the columns ``id`` and ``fold``.

    ``fold`` deals the rows into a thousand parts.
    """

    texts: DataFrame  # (t, id, fold); a few of them have no label
    marks: DataFrame  # (k, y, size, id, fold) for every label of every text

    def where(self, condition: Column) -> LabelledTexts:
        """Those whose ``id`` and ``fold`` meet the condition."""
        return LabelledTexts(self.texts.where(condition), self.marks.where(condition))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "label") -> LabelledTexts:
    """Every text that has a label.  Rows with a null key or label have none.

    ``docs`` is read again whenever the texts are.
    """
    marks = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).dropna()
    hits = marks.select(F.explode(F.array(*positions(F.col("k")))).alias("position"))
    asked = stored(bitmap_words(hits), "labelled-keys")
    texts = in_small_batches(docs).select(F.col(key).alias("k"), F.col(text).alias("t")).dropna(subset=["k"])
    texts = flag_hits(texts, "asked", positions(F.col("k")), asked).where("asked").select(
        "k", "t", F.xxhash64("k", "t").alias("id"), F.pmod(F.xxhash64("t", "k"), F.lit(1000)).alias("fold"))
    found = texts.select("k", "id", "fold", F.octet_length("t").alias("size")).join(marks, "k")
    return LabelledTexts(texts.drop("k"), stored(found, "labelled-marks"))


def _to_rows(params: Params) -> pd.DataFrame:
    rows = [(name, i // PART, list(v.shape), v.ravel()[i:i + PART].astype(np.float32).tobytes())
            for name, v in params.items() for i in range(0, v.size, PART)]
    return pd.DataFrame(rows, columns=["name", "part", "shape", "data"])


def _to_params(rows: DataFrame) -> Params:
    found: dict[str, list] = {}
    for r in sorted(rows.collect(), key=lambda r: (r["name"], r["part"])):
        found.setdefault(r["name"], []).append(r)
    return {name: np.frombuffer(b"".join(r["data"] for r in parts), np.float32).reshape(parts[0]["shape"]).copy()
            for name, parts in found.items()}


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    data = np.mean([np.frombuffer(d, np.float32) for d in rows["data"]], axis=0, dtype=np.float64)
    return rows.iloc[:1].assign(data=[data.astype(np.float32).tobytes()])


def learn_from_all(labelled: LabelledTexts, learn: Learn, shard_texts: int = SHARD_TEXTS) -> Params | None:
    """What ``learn`` finds in all labelled texts; nothing if there are none.

    ``learn`` gets texts, labels and the parameters to go on from, at first none.
    """
    n, size = labelled.marks.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not n:
        return None
    shards = max(-(-n // shard_texts), -(-size // SHARD_BYTES))
    shard = F.pmod("id", F.lit(shards))

    def taught(rows: LabelledTexts, start: Params | None) -> DataFrame:
        def fit(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
            own = marks.merge(texts.drop_duplicates("id"), on="id").sort_values(["k", "y"], kind="stable")
            known = [t if isinstance(t, str) else None for t in own["t"]]
            return _to_rows(learn(known, own["y"].tolist(), start) if known else {})

        texts, marks = rows.texts.select("id", "t", shard.alias("shard")), rows.marks.select("id", "k", "y", shard.alias("shard"))
        return texts.groupBy("shard").cogroup(marks.groupBy("shard")).applyInPandas(fit, _SCHEMA)

    first = _to_params(taught(labelled.where(shard == labelled.marks.agg(F.min(shard)).first()[0]), None))
    if shards == 1:
        return first
    return _to_params(taught(labelled, first).groupBy("name", "part").applyInPandas(_mean, _SCHEMA))
