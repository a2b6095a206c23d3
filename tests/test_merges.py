"""Merging overlapping batches into stored tables, in any order, equals the batch result."""

import os

from compare import canonical_rows, spark_rows
from sluice.operators.intake import check_requests
from sluice.operators.localization import latest_language
from sluice.operators.normalize import normalize_quotes
from sluice.plans.upserts import AcceptedStore, LanguageStore
from sluice.sources.tables import read_table


def same(a, b):
    cols = a.columns
    assert canonical_rows(spark_rows(a), cols) == canonical_rows(spark_rows(b.select(*cols)), cols)


def test_accepted_store_with_overlaps(spark, data_dir, scratch):
    reqs = read_table(spark, os.path.join(data_dir, "odd"), "quote_requests")
    a, b, c = reqs.randomSplit([0.3, 0.3, 0.4], seed=5)
    store = AcceptedStore(scratch)
    for batch in (c, a.unionByName(c.limit(50)), b, a):
        store.merge(batch)
    expected = check_requests(normalize_quotes(reqs)).filter("accepted").drop("accepted", "reasons")
    same(store.read(spark), expected)
    quarantine = store.quarantine.read(spark)
    assert quarantine.count() == check_requests(normalize_quotes(reqs)).filter("NOT accepted").count()


def test_language_store_keeps_latest_and_is_idempotent(spark, data_dir, scratch):
    choices = read_table(spark, os.path.join(data_dir, "odd"), "language_choices")
    late, early = choices.randomSplit([0.5, 0.5], seed=9)
    store = LanguageStore(scratch)
    store.merge(late)
    store.merge(early)
    batches = store.table.last_batch(spark)
    store.merge(early)
    assert store.table.last_batch(spark) == batches
    same(store.read(spark), latest_language(choices))
