"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A 64-bit fingerprint is cut into two halves. If two fingerprints differ in at most three
bits, one of the halves differs in at most one. So each half is indexed as it is and once
for each of its bits with that bit left open: an equality join on these variants finds all
candidates, whose full distance is then checked. Only distinct fingerprints are indexed;
copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.components import connected_components, local_stars
from seatledger.llm.tables import id_and_text, parts_for, read_input, stored

HALF_BITS = 32
#: Two halves with at most one differing bit in one of them find up to three bits.
MAX_DISTANCE = 3
#: Groups above this size are cut further before their members are compared.
LARGE_GROUP = 512
LINKS_HELD = 4_000_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash over word shingles: a bit is set if it is in over half of their hashes.

    A to Z are lower-cased, words end at ASCII white space, repeated shingles count each
    time, a text of fewer words is one shingle, and a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], 42)
                       for start, end in zip(starts, ends[width - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_hash, bits`` for every document; ``bits`` is the fingerprint as a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                   "bits": pa.array(bits)})

    return id_and_text(documents, id_col, text_col).withColumn(
        "text_hash", F.xxhash64("text")).mapInArrow(
        run, "doc_id long, text_hash long, bits long")


def _variants():
    """For both halves: the half itself, and the half with each of its bits left open.

    A key holds the half's bits, above them the number of the open bit (32: none), above
    that which half it is.
    """
    keys = []
    for half in (0, 1):
        value = F.shiftrightunsigned("bits", half * HALF_BITS).bitwiseAND(F.lit(2**32 - 1))
        for open_bit in range(HALF_BITS + 1):
            mask = 2**32 - 1 - (1 << open_bit if open_bit < HALF_BITS else 0)
            tag = (half << 6 | open_bit) << HALF_BITS
            keys.append(value.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(tag)))
    return F.explode(F.array(*keys))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.diff(np.append(starts, len(keys)))


def _close_pairs(keys: np.ndarray, bits: np.ndarray, distance: int, depth: int = 0
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs under one key whose fingerprints differ in at most ``distance`` bits."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    starts, lengths = _runs(keys)
    left = np.repeat(starts + lengths, lengths) - np.arange(len(keys)) - 1
    if depth == 0:
        large = np.repeat(lengths > LARGE_GROUP, lengths)
        if large.any():
            # At most three bits differ, so of the eight bytes at least five are equal:
            # one of any four bytes of the other half is among them.
            group = np.repeat(np.arange(len(starts)), lengths)[large].astype(np.int64)
            other = np.where(keys[large] >> (HALF_BITS + 6) & 1, 0, HALF_BITS)
            for byte in range(4):
                value = bits[large] >> (other + 8 * byte).astype(np.int64) & 255
                yield from _close_pairs(group << 8 | value, bits[large], distance, 1)
            left[large] = 0
    at = np.flatnonzero(left)
    step = 1
    while len(at):
        near = np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= distance
        yield bits[at[near]], bits[at[near] + step]
        step += 1
        at = at[left[at] >= step]


def _links(table: pa.Table, distance: int) -> pa.Table:
    keys, bits = (table[c].to_numpy() for c in ("key", "bits"))
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    starts, lengths = _runs(keys)
    open_bit = keys >> HALF_BITS & 63
    shift = open_bit % HALF_BITS + np.where(keys >> (HALF_BITS + 6) & 1, HALF_BITS, 0)
    side = bits >> shift & 1
    # Under an open bit only fingerprints that differ there are new: equal halves meet
    # under the half itself.
    mixed = (np.minimum.reduceat(side, starts) != np.maximum.reduceat(side, starts)) | (
        open_bit[starts] == HALF_BITS)
    useful = np.repeat((lengths > 1) & mixed, lengths)
    a = b = np.empty(0, np.int64)
    held, found = 0, []
    for pair in _close_pairs(keys[useful], bits[useful], distance):
        found.append(pair)
        held += len(pair[0])
        if held > LINKS_HELD:
            a, b = local_stars(*(np.concatenate(x) for x in zip((a, b), *found)))
            held, found = 0, []
    a, b = local_stars(*(np.concatenate(x) for x in zip((a, b), *found)))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _grouped(documents: DataFrame, id_col: str, text_col: str, shingle_words: int,
             distance: int, rows_per_part: int) -> DataFrame:
    """``doc_id, text_hash, bits, component, component_id`` for every document.

    ``component`` names the group by a fingerprint, so groups that share an id stay apart.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")
    rows = stored(fingerprints(documents, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")),
                      "distinct-fingerprints")
    variants = distinct.select("bits", _variants().alias("key"))
    parts = parts_for(distinct.count() * 2 * (HALF_BITS + 1), rows_per_part)
    links = variants.groupBy(F.pmod(F.xxhash64("key"), F.lit(parts))).applyInArrow(
        lambda table: _links(table, distance), "a long, b long")
    components = connected_components(links)
    named = distinct.join(components, distinct.bits == components.node, "left").select(
        "bits", "doc_id", F.coalesce("component", "bits").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = stored(named.join(smallest, "component").select(
        "bits", "component", "component_id"), "fingerprint-components")
    return rows.join(labels, "bits")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = MAX_DISTANCE,
                    rows_per_part: int = 400_000) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` (0 to 3)
    bits. ``component_id`` is the smallest id reachable over any number of links, the
    document's own included. ``fingerprint`` is written as 16 hexadecimal digits. Null and
    empty texts have fingerprint 0 and are linked like others. Rows that repeat an id are
    rows of their own; null ids are never a ``component_id`` unless all ids are null.
    """
    return _grouped(documents, id_col, text_col, shingle_words, distance, rows_per_part).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", shingle_words: int = 3,
                         distance: int = MAX_DISTANCE, rows_per_part: int = 400_000
                         ) -> DataFrame:
    """One document of each group stays, with all its columns: the one with the smallest id.

    If that id is on several rows of the group, one of them stays. Rows that repeat an id
    but belong to different groups are different documents, and each group keeps its own.
    """
    groups = _grouped(documents, id_col, text_col, shingle_words, distance, rows_per_part)
    number = F.coalesce("doc_id", F.lit(-2**63)).alias("id")
    staying = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(
        "component").agg(F.min(F.struct(number, "text_hash")).alias("first")).select("first.*")
    rows = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        F.struct("*").alias("row"))
    keys = ["id", "text_hash"]
    return rows.join(staying, keys, "left_semi").dropDuplicates(keys).select("row.*")


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles nearly agree."""
    return near_duplicates(read_input(spark, tables_dir, "documents"))
