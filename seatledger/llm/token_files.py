"""Store token ids in compact binary files and read them back.

A file holds the ids of whole documents, one after the other. They are cut into chunks of a
fixed number of ids, and each chunk is transposed: first the lowest byte of every id, then the
next one, and so on. The high bytes hardly vary, so these planes compress well one by one.
An index of the compressed sizes lets a reader unpack only the chunks it needs.

The layout, with all numbers little-endian: ``HEADER``, four plane sizes for each chunk
(unsigned 32-bit), the compressed table of documents, then the planes.

Spark's own text writer stores the files, one for each row. So a file appears only once its
task has succeeded, on any file system that Spark can write to, and ends with a line feed that
readers ignore.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.llm.bpe_chunks import load_encoding
from seatledger.llm.tables import id_and_text, read_input
from seatledger.operators.sizing import broadcast_if_small
from seatledger.session import job_folder

#: Mark, part, place within the part, documents, ids, ids in a chunk, bytes of the document table.
HEADER = "<8s6q"
HEADER_SIZE = struct.calcsize(HEADER)
MARK = b"IDPLANES"
PLANES = 4
CHUNK_IDS = 65_536
FILE_IDS = 4_000_000
END_ID = 0


def pack_file(part: int, place: int, names: list[int | None], documents: list[np.ndarray],
              chunk_ids: int = CHUNK_IDS) -> bytes:
    """One file with the token ids of some documents, in the order given."""
    squeeze = zstandard.ZstdCompressor().compress
    ids = np.concatenate(documents).astype("<u4")
    planes = [squeeze(plane.tobytes()) for at in range(0, len(ids), chunk_ids)
              for plane in ids[at:at + chunk_ids].view(np.uint8).reshape(-1, PLANES).T]
    table = squeeze(np.array([[name or 0 for name in names], [name is None for name in names],
                              [len(document) for document in documents]], "<i8").tobytes())
    sizes = np.array([len(plane) for plane in planes], "<u4").tobytes()
    header = struct.pack(HEADER, MARK, part, place, len(names), len(ids), chunk_ids, len(table))
    return b"".join([header, sizes, table, *planes])


class TokenFile:
    """Reads one file of token ids, whole or in part."""

    def __init__(self, content: bytes):
        mark, self.part, self.place, documents, self.n_ids, self.chunk_ids, size = (
            struct.unpack_from(HEADER, content))
        if mark != MARK:
            raise ValueError("not a file of token ids")
        chunks = -(-self.n_ids // self.chunk_ids)
        sizes = np.frombuffer(content, "<u4", chunks * PLANES, HEADER_SIZE)
        start = HEADER_SIZE + sizes.nbytes
        table = np.frombuffer(self._unpacked(content[start:start + size]), "<i8").reshape(3, -1)
        self.names = pa.array(table[0], mask=table[1].astype(bool))
        self.lengths = table[2]
        self.bounds = start + size + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.content = content

    @staticmethod
    def _unpacked(data: bytes) -> bytes:
        return zstandard.ZstdDecompressor().decompress(data)

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``, unpacking only the chunks they are in."""
        first = start // self.chunk_ids
        chunks = []
        for chunk in range(first, -(-stop // self.chunk_ids)):
            bounds = self.bounds[chunk * PLANES:(chunk + 1) * PLANES + 1]
            planes = b"".join(self._unpacked(self.content[a:b]) for a, b in zip(bounds, bounds[1:]))
            rows = np.frombuffer(planes, np.uint8).reshape(PLANES, -1).T
            chunks.append(np.ascontiguousarray(rows).view("<u4").ravel())
        ids = np.concatenate(chunks) if chunks else np.empty(0, "<u4")
        return ids[start - first * self.chunk_ids:stop - first * self.chunk_ids]


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str,
                      id_col: str = "doc_id", text_col: str = "text",
                      file_ids: int = FILE_IDS) -> None:
    """Encode every whole text and store all ids under the new folder ``path``.

    Documents come in ascending order of their ids, null ids first; equal ids are ordered by
    their texts' hashes. Each ends with ``END_ID``, also a null or empty text, which has no
    other ids. A file is closed once it holds ``file_ids`` ids, so only a single very long
    document makes a larger one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        end = np.array([END_ID], np.uint32)
        part, place, held, names, encoded = TaskContext.get().partitionId(), 0, 0, [], []

        def packed() -> pa.RecordBatch:
            return pa.record_batch({"content": pa.array(
                [pack_file(part, place, names, encoded)], pa.binary())})

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py(), allowed_special="all")
                names.append(name.as_py())
                encoded.append(np.concatenate([ids, end]))
                held += len(ids) + 1
                if held >= file_ids:
                    yield packed()
                    place, held, names, encoded = place + 1, 0, [], []
        if names:
            yield packed()

    rows = id_and_text(documents, id_col, text_col).withColumn("hash", F.xxhash64("text"))
    # The row number spreads rows that repeat both id and text over several parts.
    ordered = rows.repartitionByRange("doc_id", "hash", F.monotonically_increasing_id())
    files = ordered.sortWithinPartitions("doc_id", "hash").select("doc_id", "text").mapInArrow(
        run, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document stored under ``path``.

    ``start`` counts the ids of all documents before it, over all files; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack(HEADER, header.as_py()) for header in batch["header"]]
            yield pa.record_batch({
                "path": batch["path"], "part": pa.array([x[1] for x in found], pa.int64()),
                "place": pa.array([x[2] for x in found], pa.int64()),
                "n_ids": pa.array([x[4] for x in found], pa.int64())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"]):
                file = TokenFile(content.as_py())
                bounds = np.concatenate([[0], np.cumsum(file.lengths)])
                for at in range(0, len(file.names), 1000):
                    own = bounds[at:at + 1001]
                    ids = file.read(int(own[0]), int(own[-1])).tobytes()
                    places = 4 * (own - own[0])
                    yield pa.record_batch({
                        "doc_id": file.names[at:at + 1000], "start": pa.array(start + own[:-1]),
                        "n_tokens": pa.array(np.diff(own)),
                        "ids": pa.array([ids[a:b] for a, b in zip(places, places[1:])],
                                        pa.binary())})

    # A table without rows leaves one empty file.
    files = spark.read.format("binaryFile").load(path).where(F.col("length") >= HEADER_SIZE)
    totals = files.select("path", F.substring("content", 1, HEADER_SIZE).alias("header")).mapInArrow(
        sizes, "path string, part long, place long, n_ids long")
    # One row for each file, so a single task can add them up.
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return files.select("path", "content").join(broadcast_if_small(starts), "path").select(
        "start", "content").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_digests(spark: SparkSession, tables_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Store the token ids of all documents; return each one's place and checksum as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = job_folder(spark, "token-files")
    write_token_files(read_input(spark, tables_dir, "documents"), path,
                      os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
