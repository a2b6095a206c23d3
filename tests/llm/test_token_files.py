"""Token files: an exact round trip, reads of single documents, damage, and the public layout."""

import os
import struct
import zlib

import numpy as np
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from sluice.llm import queries
from sluice.llm.token_files import TokenFile, TokenFileWriter, read_token_files, write_token_files

TEXTS = {5: "A made-up text.", 1: "", 9: None, 3: "é " * 30_000, 7: "a <|endoftext|> b", 8: "A made-up text."}


@pytest.fixture(scope="module")
def ids():
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: public.encode(text or "", add_special_tokens=False).ids + [2]


def test_round_trip(spark, scratch, ids):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()], "doc_id bigint, text string, ids string")
    files = write_token_files(docs, scratch, queries.byte_ranks(), file_bytes=100)
    assert files.count() > 1
    rows = sorted(read_token_files(files).collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [ids(TEXTS[k]) for k in sorted(TEXTS)]
    sizes = [len(ids(TEXTS[k])) for k in sorted(TEXTS)]
    assert [(r.start, r.n_tokens) for r in rows] == list(zip(np.cumsum([0, *sizes]).tolist(), sizes))
    some = {r.doc_id: r.start for r in read_token_files(files, wanted=[8, 3, 4]).collect()}
    assert some == {r.doc_id: r.start for r in rows if r.doc_id in (3, 8)}


def test_odd_tables(spark, scratch):
    docs = spark.createDataFrame([(None, "b"), (2, "b"), (2, "b"), (2, None)], "doc_id bigint, text string")
    got = read_token_files(write_token_files(docs, scratch, queries.byte_ranks())).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (2, 1), (2, 2), (2, 2)]
    assert min(got, key=lambda r: r.start).doc_id is None
    assert read_token_files(write_token_files(docs.limit(0), scratch, queries.byte_ranks())).count() == 0


def test_layout_and_damage(scratch):
    import pyarrow as pa

    writer = TokenFileWriter(f"{scratch}/one.zst")
    documents = [struct.pack("<3I", 1, 2, 3), b"", struct.pack("<I", 7) * 1000]
    for key, data in zip("abc", documents):
        writer.add(key, data)
    writer.close(pa.string())
    with open(f"{scratch}/one.zst", "rb") as f:
        raw = f.read()
    whole = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
    assert whole == b"".join(documents)
    file = TokenFile(f"{scratch}/one.zst")
    assert file.keys.to_pylist() == ["a", "b", "c"] and list(file.read([2])) == [(2, documents[2])]
    entries = file.entries.copy()
    entries["checksum"][0] ^= 1
    file.entries = entries
    with pytest.raises(ValueError, match="document 0 .* is damaged"):
        list(file.read([0]))
    assert [place for place, _ in file.read([1, 2])] == [1, 2]
    with fs.LocalFileSystem().open_output_stream(f"{scratch}/cut.zst", compression=None) as out:
        out.write(raw[:-1])
    with pytest.raises(ValueError, match="no seek table"):
        TokenFile(f"{scratch}/cut.zst")


def test_every_document_of_a_table(spark, data_dir, ids):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    got = sorted(queries.token_files(spark, f"{data_dir}/odd").collect())
    assert [r.doc_id for r in got] == sorted(docs)
    start = 0
    for r in got:
        data = np.array(ids(docs[r.doc_id]), "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)
