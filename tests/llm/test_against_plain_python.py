"""Results over whole tables with odd rows, compared with plain Python over the same texts."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm import bitmap, exact_dedup, queries


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, root):
    """``(doc_id, text)`` of every row, a null text as the empty one."""
    return [(r.doc_id, r.text or "") for r in queries.table(spark, root, "documents").select("doc_id", "text").collect()]


def digest(text):
    return sha256(text.encode()).hexdigest()


def compare(df, expected):
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected)


def test_exact_duplicates(spark, root, texts):
    ids = defaultdict(list)
    for i, t in texts:
        ids[t].append(i)
    last = {t: max((i for i in found if i is not None), default=None) for t, found in ids.items()}
    got = queries.exact_duplicates(spark, root).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    compare(got, [(i, last[t], len(ids[t]), i == last[t], digest(t)) for i, t in texts])


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
}


def test_fixed_formats_of_personal_data(spark, root, texts):
    expected = []
    for i, text in texts:
        spans = [
            (m.start(), rank, kind, m.end()) for rank, (kind, (pattern, valid)) in enumerate(FORMATS.items())
            for m in re.finditer(pattern, text) if valid(m.group(), re.sub("[^0-9]", "", m.group()))
        ]
        count = Counter(s[2] for s in spans)
        expected.append((i, *(count[k] for k in FORMATS), digest(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)))))
    got = queries.personal_data(spark, root).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    compare(got, expected)


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_overlaps(spark, root, texts):
    items = defaultdict(set)
    for r in queries.table(spark, root, "benchmark").collect():
        w = words_of(r.text)
        for at in range(max(len(w) - 12, 1) if w else 0):
            items[tuple(w[at:at + 13])].add(r.item_id)
    expected = []
    for i, text in texts:
        w, hit, found = words_of(text), set(), set()
        for size in {len(window) for window in items}:
            for at in range(len(w) - size + 1):
                if (window := tuple(w[at:at + size])) in items:
                    hit.update(range(at, at + size))
                    found |= items[window]
        names = ",".join(sorted(str(x) for x in found if x is not None))
        expected.append((i, len(w), len(hit), digest(names), bool(hit) and 20 * len(hit) >= len(w)))
    got = queries.benchmark_overlaps(spark, root).select("doc_id", "n_words", "n_hit", "items_sha256", "contaminated")
    compare(got, expected)


def test_unique_texts_pass_the_filter(spark):
    docs = spark.range(20000).selectExpr("id < 200 as repeated", "concat('text ', if(id < 200, id div 2, id)) as text")
    bits = 1 << 19
    rows = bitmap.flag_hits(docs, "maybe", bitmap.positions(F.col("text"), bits), exact_dedup.repeated_positions(docs, "text", bits))
    assert rows.where("repeated and not maybe").count() == 0
    assert rows.where("maybe and not repeated").count() < 400


def test_filters_grow_with_the_rows():
    assert bitmap.bits_for(0) == bitmap.bits_for(1000) == bitmap.BITS
    assert bitmap.bits_for(10**7) >= 16 * 10**7
    assert bitmap.bits_for(10**12) == bitmap.MAX_BITS
