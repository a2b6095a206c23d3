"""Token ids of documents in compressed files that can be read one document at a time.

A file follows the public layout of seekable zstandard: every document is a frame of its
own, holding its ids as little-endian 32-bit values, and a seek table at the end gives
each frame's size and checksum.  A frame that decoders skip stands before the table and
holds the documents' keys.  Any zstandard decoder turns a file into the ids of all its
documents in a row; ``TokenFile`` reads and unpacks only those that are asked for.

Files are written in rising order of the keys.  A task names its files anew on every
attempt and reports them in the table of files, which Spark commits, so what a lost or
repeated attempt wrote is never read.

Defined cases: a null or empty text has only the end token; documents with a null key come
first; repeated keys are all kept, next to each other; an empty table gives no files; a
document has fewer than 2^30 ids; other columns are not carried along.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.llm.packing import shared_tokenizer
from sluice.session import stored

# The seekable layout: magic numbers, and the entries of its table.
KEYS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")

FILE_BYTES = 1 << 28
READ_BYTES = 1 << 20
_FILES = "part int, nth int, path string, n_docs bigint, n_ids bigint"
_DOCUMENTS = [("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to one file; the file is complete once it is closed."""

    def __init__(self, path: str, level: int = 3):
        system, at = fs.FileSystem.from_uri(path)
        system.create_dir(at.rpartition("/")[0], recursive=True)
        self.path, self.zip = path, zstandard.ZstdCompressor(level=level)
        self.out = system.open_output_stream(at, compression=None)  # the name alone would have it compress again
        self.keys: list = []
        self.entries: list[tuple[int, int, int]] = []
        self.packed = self.n_ids = 0

    def add(self, key: object, ids: bytes) -> None:
        frame = self.zip.compress(ids)
        self.out.write(frame)
        self.keys.append(key)
        self.entries.append((len(frame), len(ids), _checksum(ids)))
        self.packed += len(frame)
        self.n_ids += len(ids) // 4

    def close(self, key_type: pa.DataType) -> None:
        batch = pa.RecordBatch.from_arrays([pa.array(self.keys, key_type)], ["key"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), CHECKSUMS, FOOTER_MAGIC)
        for magic, content in ((KEYS_MAGIC, sink.getvalue().to_pybytes()), (TABLE_MAGIC, table)):
            self.out.write(struct.pack("<II", magic, len(content)) + content)
        self.out.close()


class TokenFile:
    """Documents of one file by their place in it; only what is asked for is unpacked."""

    def __init__(self, path: str):
        system, at = fs.FileSystem.from_uri(path)
        self.path, self.file = path, system.open_input_file(at)
        end = self.file.size()
        n, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = end - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(n * ENTRY.itemsize, table), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.starts = np.concatenate([[0], np.cumsum(self.entries["size"] // 4, dtype=np.int64)])
        keys = int(self.offsets[-1]) + 8
        self.keys = pa.ipc.open_stream(self.file.read_at(table - 8 - keys, keys)).read_all()["key"]

    def read(self, places: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """(place, ids) of the documents at ``places``, which rise; by default of all."""
        unzip, places = zstandard.ZstdDecompressor(), list(range(len(self.entries)) if places is None else places)
        first = 0
        while first < len(places):
            last = first + 1  # neighbours are fetched together
            while last < len(places) and places[last] == places[last - 1] + 1 and \
                    self.offsets[places[last] + 1] - self.offsets[places[first]] <= READ_BYTES:
                last += 1
            at = int(self.offsets[places[first]])
            data = self.file.read_at(int(self.offsets[places[last - 1] + 1]) - at, at)
            for place in places[first:last]:
                a, b = (int(x) - at for x in self.offsets[place:place + 2])
                size, checksum = int(self.entries["size"][place]), int(self.entries["checksum"][place])
                ids = unzip.decompress(data[a:b], max_output_size=size)
                if len(ids) != size or _checksum(ids) != checksum:
                    raise ValueError(f"document {place} of {self.path} is damaged")
                yield place, ids
            first = last


def write_token_files(docs: DataFrame, folder: str, ranks_file: str, end_id: int = 2, key: str = "doc_id",
                      text: str = "text", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the ids of every text under ``folder``; returns the table of files, in order.

    ``folder`` is a path or address that every executor can write to.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokenizer, out, nth = TaskContext.get().partitionId(), shared_tokenizer(ranks_file), None, 0

        def closed() -> pa.RecordBatch:
            out.close(key_type)
            return pa.RecordBatch.from_pylist([{"part": part, "nth": nth, "path": out.path, "n_docs": len(out.keys),
                                                "n_ids": out.n_ids}], schema)

        schema = pa.schema([("part", pa.int32()), ("nth", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()),
                            ("n_ids", pa.int64())])
        for batch in batches:
            keys, texts = batch.columns
            key_type = keys.type
            for k, t in zip(keys, texts):
                out = out or TokenFileWriter(f"{folder.rstrip('/')}/{part:05d}-{nth:03d}-{uuid.uuid4().hex}.zst")
                out.add(k.as_py(), tokenizer.ids(t.as_py() or "") + end)
                if out.packed >= file_bytes:
                    yield closed()
                    out, nth = None, nth + 1
        if out:
            yield closed()

    rows = docs.select(F.col(key), F.col(text)).repartitionByRange(key).sortWithinPartitions(key)
    return stored(rows.mapInArrow(write, _FILES), "token-files")


def read_token_files(files: DataFrame, wanted: list | None = None, key: str = "doc_id",
                     key_type: str = "bigint") -> DataFrame:
    """(key, start, n_tokens, ids) of every document, or of those whose key is in ``wanted``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit
    values.  A file is one task's work.  The table of files has a row for each file only,
    so its running total may be taken in one task.
    """
    before = F.sum("n_ids").over(Window.orderBy("part", "nth")) - F.col("n_ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                places = None
                if wanted is not None:
                    among = pa.compute.is_in(file.keys, pa.array(wanted, file.keys.type))
                    places = np.flatnonzero(among.to_numpy()).tolist()
                schema = pa.schema([(key, file.keys.type), *_DOCUMENTS])
                held: list[tuple[int, bytes]] = []

                def table() -> pa.RecordBatch:
                    at = np.array([place for place, _ in held])
                    columns = [file.keys.take(pa.array(at)).combine_chunks(), pa.array(row["before"] + file.starts[at]),
                               pa.array(file.starts[at + 1] - file.starts[at]), pa.array([ids for _, ids in held], pa.binary())]
                    return pa.RecordBatch.from_arrays(columns, schema=schema)

                size = 0
                for found in file.read(places):
                    held.append(found)
                    size += len(found[1])
                    if size > READ_BYTES:
                        yield table()
                        held, size = [], 0
                if held:
                    yield table()

    n_files = files.count()
    return files.select("path", before.alias("before")).repartition(max(1, n_files)).mapInArrow(
        read, f"`{key}` {key_type}, start bigint, n_tokens bigint, ids binary")
