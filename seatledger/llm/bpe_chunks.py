"""Encode and decode texts with byte-level BPE, reusing chunks that documents share.

A text is cut where a rolling hash over its last bytes says so, which puts the cuts of a
shared passage at the same places in every document. Each distinct chunk that a task meets
is encoded once. Tokens may span a cut, so every joint is repaired: the stretch between the
last sure token border before the cut and the first one after it is encoded anew. If the
tokens of either chunk do not agree on these borders, the whole text is encoded anew.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from seatledger.llm.tables import id_and_text, read_input

#: How a byte-level BPE of this family splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 16
CHUNK_BITS = 10
BYTES_HELD = 64_000_000


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE ``tokenizer.json`` whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    # Such files write each byte as one printable character; bytes that are not printable
    # take the characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable}
    byte_of |= {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def chunks(data: bytes, bits: int = CHUNK_BITS) -> list[tuple[int, int, int, int]]:
    """Cut a text into chunks of about ``2**bits`` bytes or more by its content.

    Each chunk comes as its start, its first and last sure token border, and its end. A
    sure border is a single space between two other printable ASCII characters: a token
    begins there whatever stands further away. A chunk without one is joined to the next.
    """
    values = np.frombuffer(data, np.uint8)
    printable = (values > 32) & (values < 127)
    borders = np.flatnonzero((values[1:-1] == 32) & printable[:-2] & printable[2:]) + 1
    if len(values) <= WINDOW or not len(borders):
        return []
    rolling = np.zeros(len(values) - WINDOW, np.uint32)
    for i in range(WINDOW):
        rolling = rolling * np.uint32(0x01000193) + values[i:i + len(rolling)]
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    # The byte after a cut must not continue a character.
    chosen = (rolling >> np.uint32(32 - bits) == 0) & (values[WINDOW:] & 0xC0 != 0x80)
    found, start = [], 0
    for end in [*(np.flatnonzero(chosen) + WINDOW).tolist(), len(values)]:
        first, after = np.searchsorted(borders, (start + 1, end - 1))
        if first < after:
            found.append((start, int(borders[first]), int(borders[after - 1]), end))
            start = end
    if start < len(values):
        begin, first, _, _ = found.pop()
        found.append((begin, first, int(borders[-1]), len(values)))
    return found


class ChunkEncoder:
    """Encodes whole texts from remembered chunks, up to a fixed amount of memory."""

    def __init__(self, path: str, bits: int = CHUNK_BITS):
        self.encoding = load_encoding(path)
        self.special = sorted(self.encoding.special_tokens_set)
        self.bits = bits
        self.sizes = np.array([len(self.encoding.decode_single_token_bytes(token))
                               for token in range(self.encoding.n_vocab)])
        self.known: dict[bytes, array | None] = {}
        self.held = 0

    def _between_borders(self, chunk: bytes, first: int, last: int) -> array | None:
        """The chunk's ids from its first to its last sure border; None if they disagree."""
        if chunk in self.known:
            return self.known[chunk]
        if self.held > BYTES_HELD:
            self.known.clear()
            self.held = 0
        ids = self.encoding.encode_ordinary(chunk.decode())
        starts = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        a, b = np.searchsorted(starts, (first, last))
        agrees = starts[a] == first and starts[b] == last
        self.known[chunk] = array("I", ids[a:b]) if agrees else None
        self.held += 3 * len(chunk)
        return self.known[chunk]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, exactly as if it had been encoded at once."""
        if any(token in text for token in self.special):
            return self.encoding.encode(text, allowed_special="all")
        data = text.encode()
        ids: list[int] = []
        done = 0
        for start, first, last, end in chunks(data, self.bits):
            inner = self._between_borders(data[start:end], first - start, last - start)
            if inner is None:
                return self.encoding.encode_ordinary(text)
            ids += self.encoding.encode_ordinary(data[done:first].decode())
            ids += inner
            done = last
        return ids + self.encoding.encode_ordinary(data[done:].decode())

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included."""
        return self.encoding.decode_bytes(ids).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every whole text, null being empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text.as_py()) for text in part["text"]]
                yield pa.record_batch({"doc_id": part["doc_id"],
                                       "ids": pa.array(ids, pa.list_(pa.int32()))})

    return id_and_text(documents, id_col, text_col).mapInArrow(
        run, "doc_id long, ids array<int>")


def round_trip_digests(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode it again, and describe both.

    Columns: ``doc_id, n_tokens, ids_sha256`` (over the decimal ids joined by commas),
    ``decoded_sha256``. Null and empty texts have no tokens. Each row is taken by itself,
    so repeated ids and rows each give a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path)
        names = [str(i) for i in range(encoder.encoding.n_vocab)]
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                listed = ",".join([names[i] for i in ids])
                of_ids.append(hashlib.sha256(listed.encode()).hexdigest())
                of_texts.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_texts, pa.string())})

    return id_and_text(documents, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def chunked_bpe(spark: SparkSession, tables_dir: str,
                tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_input(spark, tables_dir, "documents"),
                              os.path.join(folder, "byte_bpe_50k.json"))
