"""Ranked search against scoring every document, on made-up words and on odd tables."""

import math
import random
import re
from collections import Counter

import pytest

from sluice.llm.queries import benchmark_matches
from sluice.llm.ranked_search import rank_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs, items, size=10):
    counts = {k: Counter(words(t)) for k, t in docs}
    counts = {k: c for k, c in counts.items() if c}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    rows = []
    for item, text in items:
        scores = []
        for k, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(words(text)) & c.keys())
            if score:
                scores.append((-score, k))
        rows += [(item, i, k, -s) for i, (s, k) in enumerate(sorted(scores)[:size], 1)]
    return sorted(rows)


@pytest.mark.parametrize("cells, block", [(1 << 20, 1 << 22), (50, 20)])
def test_equals_scoring_every_document(spark, cells, block):
    rng = random.Random(5)
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice("abcdefghijÉéXYZ") + rng.choice("ab1ß") for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40, 2000]))) for i in range(300)] + [(300, None), (301, "--- ...")]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # equal scores
    items = [(i, text(rng.choice([1, 3, 12]))) for i in range(12)] + [(20, None), (21, "?!"), (22, "unknown")]
    frames = [spark.createDataFrame([(*r, 1) for r in rng.sample(rows, len(rows))], f"{key} bigint, text string, score int")
              for key, rows in (("doc_id", docs), ("item_id", items))]
    got = rank_documents(*frames, block_size=block, grid_cells=cells).collect()
    assert sorted(map(tuple, got)) == every_score(docs, items)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c " * 50_000)], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "A"), ("x", "A"), (None, "c")], "item_id string, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()]
    assert sorted(got, key=str) == sorted([("x", 1, None), ("x", 2, 2), ("x", 3, 2), (None, 1, 3)], key=str)
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_every_item_of_a_table(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/odd/{t}.parquet").select(k, "text").collect()
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_matches(spark, f"{data_dir}/odd").collect())) == every_score(docs, items)
