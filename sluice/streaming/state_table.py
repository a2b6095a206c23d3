"""A keyed table kept current by micro-batches of upserts and deletions.

Each micro-batch writes the rows it changed into its own folder
``<path>/batch_id=<n>``, overwriting that folder.  A batch that Spark replays after a
failure or restart therefore rewrites the same folder with the same rows, so the
table never loses or repeats a change.  Readers resolve the table by keeping, per
key, the row of the highest batch and dropping keys whose latest row is a deletion;
that is one aggregate with map-side combine, not a scan per key.

Rows lie in buckets, which are folders inside those of the batches.  All rows of a key
fall into one bucket: a hash of the columns in ``bucket_by``, or with ``bucket_range`` that
many successive values of one column.  Ranges suit ids assigned in order of arrival, since
new rows then change the latest buckets only.

This is a merge-on-read table in plain Parquet.  To keep reads bounded, the table can be
compacted: buckets that changed since the last time are resolved and written as a snapshot
in the sibling folder ``<path>_snapshots/upto=<n>``; the others keep the snapshot they
have.  Readers take each bucket's newest snapshot and the batches after the last
compaction.  Folders count once Spark has written their ``_SUCCESS`` marker.  Nothing is
deleted; old folders are left to the storage's retention policy.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELETED = "_deleted"
BUCKET = "_bucket"
HASH_BUCKETS = 16


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    fs, hpath = _file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def _number(folder: str) -> int:
    """The ``n`` of a folder ``name=n``."""
    return int(folder.rsplit("=", 1)[1])


class KeyedTable:
    """Rows of ``schema`` keyed by ``keys``, stored under ``path`` as per-batch folders.

    With ``compact_every``, every that many batches a write also writes a snapshot.  The
    columns in ``bucket_by`` (by default the keys) must never change for a key.  How a table
    is bucketed is fixed by its first write.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: StructType | str, compact_every: int | None = None,
                 bucket_by: Sequence[str] | None = None, bucket_range: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every
        self.snapshots = f"{self.path}_snapshots"
        self.bucket_by = list(bucket_by or keys)
        self.bucket_range = bucket_range

    def _schema(self, spark: SparkSession) -> StructType:
        return self.schema if isinstance(self.schema, StructType) else spark.createDataFrame([], self.schema).schema

    def _values(self, spark: SparkSession) -> list[str]:
        return [f.name for f in self._schema(spark).fields if f.name not in self.keys]

    def bucket(self) -> Column:
        """The bucket of a row that has the columns ``bucket_by``."""
        if self.bucket_range:
            number = F.floor(F.col(self.bucket_by[0]) / self.bucket_range)
        else:
            number = F.pmod(F.xxhash64(*self.bucket_by), F.lit(HASH_BUCKETS))
        return F.coalesce(number.cast("long"), F.lit(-1))

    def _save(self, rows: DataFrame, folder: str) -> None:
        """Write rows by bucket, in few files, with a large bucket split over tasks."""
        rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)

    def write(self, changes: DataFrame, batch_id: int, deleted: Column | None = None) -> None:
        """Store the changed rows of one batch; ``deleted`` marks keys to remove."""
        flagged = changes.withColumn(DELETED, deleted if deleted is not None else F.lit(False))
        # A deletion needs no more than what finds its key.
        values = [F.col(v) if v in self.bucket_by else F.when(~F.col(DELETED), F.col(v)).alias(v)
                  for v in self._values(changes.sparkSession)]
        self._save(flagged.select(*self.keys, *values, DELETED, self.bucket().alias(BUCKET)), f"{self.path}/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(changes.sparkSession, batch_id)

    def _complete(self, spark: SparkSession, folders: str, before: int | None = None) -> list[int]:
        """Numbers below ``before`` of the finished folders ``<folders>=<n>``, in order."""
        done = [_number(marker.rsplit("/", 1)[0]) for marker in _matching(spark, f"{folders}=*/_SUCCESS")]
        return sorted(n for n in done if before is None or n < before)

    def latest_snapshot(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Batch id of the newest complete snapshot below ``before``, if any."""
        return max(self._complete(spark, f"{self.snapshots}/upto", before), default=None)

    def last_batch(self, spark: SparkSession) -> int | None:
        return max(self._complete(spark, f"{self.path}/batch_id"), default=None)

    def _load(self, spark: SparkSession, root: str, number: str, folders: list[str]) -> DataFrame:
        """Rows of ``folders`` below ``root``, with the number of their batch or snapshot."""
        kinds = f"{DELETED} boolean, {BUCKET} long, {number} long"
        schema = StructType(self._schema(spark).fields + spark.createDataFrame([], kinds).schema.fields)
        if not folders:
            return spark.createDataFrame([], schema).withColumnRenamed(number, "batch_id")
        rows = spark.read.schema(schema).option("basePath", root).parquet(*folders)
        return rows.select(*[F.col(f.name) for f in schema.fields]).withColumnRenamed(number, "batch_id")

    def snapshot_folders(self, spark: SparkSession, upto: int | None) -> dict[int, str]:
        """For every bucket, the folder of its newest snapshot that is not after ``upto``."""
        if upto is None:
            return {}
        newest: dict[int, str] = {}
        for n in self._complete(spark, f"{self.snapshots}/upto", upto + 1):
            newest |= {_number(f): f for f in _matching(spark, f"{self.snapshots}/upto={n}/{BUCKET}=*")}
        return newest

    def _changed(self, spark: SparkSession, after: int | None, before: int | None) -> list[str]:
        """Bucket folders of the complete batches between two numbers."""
        batches = [n for n in self._complete(spark, f"{self.path}/batch_id", before) if after is None or n > after]
        return [f for n in batches for f in _matching(spark, f"{self.path}/batch_id={n}/{BUCKET}=*")]

    def _latest(self, spark: SparkSession, snapshot: int | None, before: int | None,
                buckets: Collection[int] | None = None, only: DataFrame | None = None) -> DataFrame:
        """The latest row of every key, deletions included, from a snapshot and later batches."""
        base = [f for b, f in self.snapshot_folders(spark, snapshot).items() if buckets is None or b in buckets]
        recent = [f for f in self._changed(spark, snapshot, before) if buckets is None or _number(f) in buckets]
        rows = self._load(spark, self.path, "batch_id", recent)
        if base:
            rows = self._load(spark, self.snapshots, "upto", base).unionByName(rows)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self._values(spark), DELETED, BUCKET), F.col("batch_id")).alias("_row"),
            F.max("batch_id").alias("batch_id"),
        )

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the buckets that changed since the last snapshot as of batch ``upto`` (inclusive)."""
        last = self.latest_snapshot(spark, upto)
        changed = {_number(folder) for folder in self._changed(spark, last, upto + 1)}
        rows = self._latest(spark, last, upto + 1, changed)
        # New deletions stay until the next snapshot, so that an emptied bucket has one too.
        kept = rows.where(~F.col(f"_row.{DELETED}") | (F.col("batch_id") > (-1 if last is None else last)))
        self._save(kept.select(*self.keys, "_row.*"), f"{self.snapshots}/upto={upto}")

    def read(self, spark: SparkSession, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The current rows: the latest write per key, without deleted keys.

        ``before`` limits the view to batches below that id, which is what a batch
        that is being (re)processed must see of the table.  ``only`` has the columns
        ``bucket_by``; just the buckets of its rows are read, and of these just the rows
        that match it.
        """
        buckets = None
        if only is not None:
            buckets = {r[0] for r in only.select(self.bucket()).distinct().collect()}
        latest = self._latest(spark, self.latest_snapshot(spark, before), before, buckets, only)
        return latest.filter(~F.col(f"_row.{DELETED}")).select(
            *self.keys, *[F.col(f"_row.{v}").alias(v) for v in self._values(spark)]
        )
