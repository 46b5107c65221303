"""Token ids of a corpus as binary files that can be read one document at a time.

A file holds one zstandard frame per document, in ascending order of document id, each
with its own checksum. Two skippable frames close it: the document ids, and a seek table
in zstandard's seekable format (compressed size, size and checksum of every frame). Any
zstandard tool can unpack a file whole; a reader that wants some documents loads the
tables from the end and decompresses only their frames.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.llm.bpe import codec, vocabulary_path
from wipflow.session import materialize, work_dir

SKIPPABLE, ID_FRAME, SEEK_MAGIC = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
NO_ID = -(1 << 63)  # stands for a null document id
MANIFEST = "file string, part int, first_id long, n_docs long, n_ids long"


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI; plain paths and ``file:`` URIs are local or mounted folders."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


class TokenFile:
    """Reads single documents of one token file."""

    def __init__(self, uri: str):
        fs, path = _open(uri)
        self.f = fs.open_input_file(path)
        end = self.f.size()
        self.f.seek(end - 9)
        n, _, magic = struct.unpack("<IBI", self.f.read(9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        self.f.seek(end - 9 - 12 * n)
        table = np.frombuffer(self.f.read(12 * n), "<u4").reshape(n, 3)
        self.ends = np.cumsum(table[:, 0].astype(np.int64))
        self.sizes, self.sums = table[:, 1], table[:, 2]
        self.f.seek(end - 9 - 12 * n - 8 - 8 * n)
        self.doc_ids = np.frombuffer(self.f.read(8 * n), "<i8")
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.ends)

    def ids(self, i: int) -> np.ndarray:
        """Ids of the i-th document; a damaged frame raises an error."""
        start = int(self.ends[i - 1]) if i else 0
        self.f.seek(start)
        raw = self.unpacker.decompress(self.f.read(int(self.ends[i]) - start), max_output_size=int(self.sizes[i]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.sums[i]:
            raise ValueError(f"frame {i} is damaged")
        return np.frombuffer(raw, "<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of each document with this id."""
        lo, hi = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.ids(i) for i in range(lo, hi)]


def _write_part(path: str, part: int, rows, encode, end_id: int):
    """Write one file and return its manifest row; a name of its own keeps a repeated attempt apart."""
    packer = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True)
    uri = f"{path}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
    fs, name = _open(uri)
    table, doc_ids, n_ids = [], [], 0
    with fs.open_output_stream(name, compression=None) as out:
        for doc_id, text in rows:
            raw = np.append(encode(text), np.uint32(end_id)).astype("<u4").tobytes()
            frame = packer.compress(raw)
            out.write(frame)
            table.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
            doc_ids.append(NO_ID if doc_id is None else doc_id)
            n_ids += len(raw) // 4
        out.write(struct.pack("<II", ID_FRAME, 8 * len(doc_ids)) + np.array(doc_ids, "<i8").tobytes())
        out.write(struct.pack("<II", SKIPPABLE, 12 * len(table) + 9) + np.array(table, "<u4").tobytes()
                  + struct.pack("<IBI", len(table), 0x80, SEEK_MAGIC))
    return {"file": uri, "part": part, "first_id": doc_ids[0], "n_docs": len(doc_ids), "n_ids": n_ids}


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, add ``end_id`` to each and write them under ``path`` in order of document id.

    Returns the manifest, one row per file with ``start``, the number of ids in all files
    before it. Only files that the manifest names count: what a lost or repeated task left
    is never read. Null texts are empty documents, null ids come first, repeated ids are
    all written, and an empty table gives no file. ``path`` must be reachable by every executor.
    """
    vocab = vocabulary_path(vocabulary)
    fs, folder = _open(path)
    fs.create_dir(folder, recursive=True)

    def run(batches):
        from pyspark import TaskContext

        rows = ((i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column(0), b.column(1)))
        first = next(rows, None)
        if first is not None:
            every = (r for source in ((first,), rows) for r in source)
            row = _write_part(path, TaskContext.get().partitionId(), every, codec(vocab).encode, end_id)
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("file", pa.string()), ("part", pa.int32()), ("first_id", pa.int64()),
                 ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    src = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    written = materialize(
        src.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, MANIFEST), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in a manifest: ``doc_id``, ``start`` (ids before it), ``ids``."""

    def run(batches):
        for b in batches:
            for row in b.to_pylist():
                f, start = TokenFile(row["file"]), row["start"]
                for lo in range(0, len(f), 500):
                    parts = [f.ids(i) for i in range(lo, min(lo + 500, len(f)))]
                    at = start + np.cumsum([0, *(len(p) for p in parts)])
                    keys = f.doc_ids[lo:lo + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_ID), pa.array(at[:-1]),
                         pa.array([p.tobytes() for p in parts], pa.binary())], ["doc_id", "start", "ids"])
                    start = int(at[-1])

    files = manifest.select("file", "start")
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read every file back and report each document's place and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    back = read_token_files(write_token_files(docs, work_dir(spark, "corpus")))
    return back.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
