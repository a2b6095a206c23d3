"""The keyed state table: latest row per key, deletions, replays and snapshots."""

from pyspark.sql import functions as F

from sluice.streaming.state_table import KeyedTable

SCHEMA = "k bigint, v string"


def _write(spark, table, batch_id, rows, deleted=()):
    df = spark.createDataFrame([(k, v, k in deleted) for k, v in rows], "k bigint, v string, gone boolean")
    table.write(df, batch_id, deleted=F.col("gone"))


def test_latest_row_per_key_with_deletes_and_replay(spark, scratch):
    t = KeyedTable(f"{scratch}/t", ["k"], SCHEMA)
    _write(spark, t, 0, [(1, "a"), (2, "b"), (3, "x")])
    _write(spark, t, 1, [(1, "c"), (3, "d")], deleted={3})
    _write(spark, t, 1, [(1, "c"), (3, "d")], deleted={3})
    assert {r.k: r.v for r in t.read(spark).collect()} == {1: "c", 2: "b"}
    assert {r.k: r.v for r in t.read(spark, before=1).collect()} == {1: "a", 2: "b", 3: "x"}


def test_snapshots_give_the_same_rows(spark, scratch):
    plain = KeyedTable(f"{scratch}/plain", ["k"], SCHEMA)
    compacted = KeyedTable(f"{scratch}/compacted", ["k"], SCHEMA, compact_every=2)
    batches = [
        ([(1, "a"), (2, "b")], ()), ([(2, "c")], ()), ([(3, "d"), (1, "e")], ()),
        ([(4, "f"), (1, "g")], {1}), ([(2, "h"), (1, "i")], {2}),
    ]
    for i, (rows, deleted) in enumerate(batches):
        for t in (plain, compacted):
            _write(spark, t, i, rows, deleted)
    assert compacted.latest_snapshot(spark) == 3
    for before in (None, 2, 4, 5):
        a = sorted(tuple(r) for r in plain.read(spark, before).collect())
        b = sorted(tuple(r) for r in compacted.read(spark, before).collect())
        assert a == b


def test_a_snapshot_rewrites_changed_buckets_only(spark, scratch):
    t = KeyedTable(f"{scratch}/t", ["k"], SCHEMA, compact_every=2, bucket_range=10)
    _write(spark, t, 0, [(1, "a"), (11, "b"), (21, "c")])
    _write(spark, t, 1, [(2, "d")])
    _write(spark, t, 2, [(22, "e"), (11, "")], deleted={11})
    _write(spark, t, 3, [(21, "f")])
    folders = {b: f.split("upto=")[1].split("/")[0] for b, f in t.snapshot_folders(spark, 3).items()}
    assert folders == {0: "1", 1: "3", 2: "3"}
    assert {r.k: r.v for r in t.read(spark).collect()} == {1: "a", 2: "d", 21: "f", 22: "e"}
    _write(spark, t, 4, [(12, "g")])
    _write(spark, t, 5, [(12, "g")])
    assert {r.k: r.v for r in t.read(spark).collect()} == {1: "a", 2: "d", 12: "g", 21: "f", 22: "e"}


def test_a_replayed_batch_can_write_its_snapshot_again(spark, scratch):
    t = KeyedTable(f"{scratch}/t", ["k"], SCHEMA, compact_every=2)
    _write(spark, t, 0, [(1, "a"), (2, "b")])
    for _ in range(2):
        _write(spark, t, 1, [(1, "c")])
    assert {r.k: r.v for r in t.read(spark).collect()} == {1: "c", 2: "b"}


def test_unfinished_batches_do_not_count(spark, scratch):
    t = KeyedTable(f"{scratch}/t", ["k"], SCHEMA)
    _write(spark, t, 0, [(1, "a")])
    spark.createDataFrame([(1, "half", False, 0)], "k bigint, v string, _deleted boolean, _bucket long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("_bucket").parquet(f"{t.path}/batch_id=1")
    assert t.last_batch(spark) == 0
    assert [r.v for r in t.read(spark).collect()] == ["a"]


def test_only_buckets_of_the_asked_rows_are_read(spark, scratch):
    t = KeyedTable(f"{scratch}/t", ["seq"], "seq bigint, user_id bigint", compact_every=2, bucket_by=["user_id"])
    for batch in range(3):
        rows = spark.range(batch * 100, batch * 100 + 100).selectExpr("id as seq", "id % 40 as user_id")
        t.write(rows, batch)
    asked = spark.createDataFrame([(7,)], "user_id bigint")
    found = t.read(spark, only=asked)
    assert sorted(r.seq for r in found.collect()) == [s for s in range(300) if s % 40 == 7]
    bucket = asked.select(t.bucket()).first()[0]
    assert all(f"_bucket={bucket}/" in f for f in found.inputFiles())
