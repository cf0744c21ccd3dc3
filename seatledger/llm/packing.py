"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces; what is left of each document
is packed by a grouping genetic algorithm. The pieces are dealt by hash into blocks of
bounded size. Several islands evolve packings of the same block as separate tasks, and
after each epoch every island passes its best packing on to the next one. A child packing
takes over whole well-filled sequences from one parent, loses the sequences of the other
parent that hold the same pieces, and places the displaced pieces by best fit.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatledger.llm.tables import id_and_text, parts_for, read_input, stored

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
STATE = ("block int, island int, pieces array<long>, lengths array<int>, "
         "packings array<array<int>>")
WORDS_HELD = 600_000
CHARS_AT_ONCE = 6_000_000


class WordEncoder:
    """Encode texts word by word, each distinct word once.

    For tokenizers that lower-case, never join characters across white space, and take
    letters and punctuation apart: the ids of a text are then those of its words in order.
    The words met so far are kept up to a fixed number.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        """Start anew: ``known`` numbers the words, ``ends`` says where their ids end."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids start (one more entry than texts)."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            # Without special tokens, which are told by their case, capitals and closing
            # punctuation need not make words of their own.
            texts = pc.replace_substring_regex(
                pc.ascii_lower(texts), r"(\pL)([.,!?;:]+)(\s|$)", r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        coded = pc.list_flatten(split).dictionary_encode()
        if len(self.known) > WORDS_HELD:
            self._forget()
        numbers = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        borders = np.array(self.ends)
        begins, lengths = borders[numbers], borders[numbers + 1] - borders[numbers]
        ends = np.cumsum(lengths)
        at = np.repeat(begins - ends + lengths, lengths) + np.arange(lengths.sum())
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        text_ends = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64)
        ids = np.array(self.ids, "<u4")[at]
        return ids, np.concatenate([[0], ends])[text_ends]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word; new words of letters only are encoded many at a time."""
        letters = pc.match_substring_regex(words, r"^\pL+$").to_pylist()
        words = words.to_pylist()
        known = self.known
        alone = [w for w, plain in zip(words, letters) if not plain and w not in known]
        together = [w for w, plain in zip(words, letters) if plain and w not in known]
        for first in range(0, len(together), 1000):
            some = together[first:first + 1000]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            if encoding.word_ids[-1] != len(some) - 1:
                alone += some  # lower-casing put a mark that is no letter into a word
                continue
            ends = np.searchsorted(encoding.word_ids, np.arange(1, len(some) + 1))
            self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
            self.ends.extend((ends + len(self.ids)).tolist())
            self.ids.extend(encoding.ids)
        for word in alone:
            self.known[word] = len(self.known)
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            self.ends.append(len(self.ids))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def slices(texts: pa.Array, chars: int = CHARS_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``chars`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + chars, "right")))
        yield start, end
        start = end


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text",
                 chars_at_once: int = CHARS_AT_ONCE) -> DataFrame:
    """Every document's ids with a closing 0, cut into pieces of at most ``capacity``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Spark reuses Python workers, which may still hold the memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            for first, last in slices(batch["text"], chars_at_once):
                ids, starts = encoder.encode(batch["text"][first:last])
                rows = []
                for doc_id, a, b in zip(batch["doc_id"][first:last].to_pylist(),
                                        starts[:-1].tolist(), starts[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(0)).astype("<u4")
                    rows += [(doc_id, i, at, min(capacity, len(own) - at),
                              zlib.crc32(own[at:at + capacity].tobytes()))
                             for i, at in enumerate(range(0, len(own), capacity))]
                columns = list(zip(*rows))
                yield pa.record_batch([
                    pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                    *(pa.array(c, pa.int64()) for c in columns[2:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(documents, id_col, text_col).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, order: np.ndarray, packing: np.ndarray, capacity: int,
             room: np.ndarray) -> int:
    """Place the pieces ``order`` one by one where the least room stays free.

    ``packing`` (piece to sequence) is filled in; ``room`` holds the free places of the
    sequences that are there already. Returns the number of sequences then.
    """
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    for sequence, left in enumerate(room.tolist()):
        free[left].append(sequence)
    open_rooms = sum(1 << left for left in range(capacity + 1) if free[left])
    count = len(room)
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = free[left].pop()
            if not free[left]:
                open_rooms ^= 1 << left
        else:
            left, sequence = capacity, count
            count += 1
        packing[piece] = sequence
        free[left - length].append(sequence)
        open_rooms |= 1 << (left - length)
    return count


def _refit(lengths, packing, keep, capacity):
    """Keep the sequences marked in ``keep``, renumbered, and best-fit all other pieces."""
    number = np.cumsum(keep) - 1
    stays = keep[packing]
    child = np.where(stays, number[packing], -1)
    filled = np.bincount(child[stays], lengths[stays], int(keep.sum())).astype(np.int64)
    displaced = np.flatnonzero(~stays)
    order = displaced[np.argsort(-lengths[displaced], kind="stable")]
    best_fit(lengths, order, child, capacity, capacity - filled)
    return child


def cross(lengths, one, other, capacity, rng):
    """Inject well-filled sequences of ``other`` into ``one`` and repair the rest."""
    fill = np.bincount(other, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True
    mixed = np.where(injected, one.max() + 1 + other, one)
    keep = np.zeros(mixed.max() + 1, bool)
    keep[:len(broken)] = ~broken
    keep[mixed[injected]] = True
    return _refit(lengths, mixed, keep, capacity)


def fitness(lengths, packing, capacity):
    """Fewer sequences first, then fuller ones."""
    fill = np.bincount(packing, lengths) / capacity
    return len(fill), -float((fill**2).sum())


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int,
           population: int, generations: int) -> list[np.ndarray]:
    """Breed packings; the best come first. Stops when no packing can be better."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    pool = list(packings)
    while len(pool) < population:
        noise = rng.uniform(1, 1 + 0.1 * len(pool), len(lengths))
        packing = np.empty(len(lengths), np.int64)
        best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), packing, capacity,
                 np.empty(0, np.int64))
        pool.append(packing)
        if packing.max() + 1 <= least:
            break
    ranked = sorted(pool, key=lambda p: fitness(lengths, p, capacity))
    for _ in range(generations):
        if ranked[0].max() + 1 <= least or len(ranked) < 2:
            break
        one, other = rng.choice(len(ranked), 2, replace=False)
        child = cross(lengths, ranked[one], ranked[other], capacity, rng)
        fill = np.bincount(child, lengths)
        child = _refit(lengths, child, fill > np.quantile(fill, 0.05), capacity)
        ranked = sorted([*ranked, child], key=lambda p: fitness(lengths, p, capacity))
        ranked = ranked[:population]
    return ranked


def _epoch(state: DataFrame, capacity: int, epoch: int, population: int,
           generations: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                known = [np.array(p, np.int64) for p in row["packings"]]
                seed = (row["block"] * 64 + row["island"]) * 64 + epoch
                best = evolve(lengths, known, capacity, seed, population, generations)
                row["packings"] = [p.tolist() for p in best[:2]]
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    return state.mapInArrow(run, STATE)


def _migrate(state: DataFrame, islands: int) -> DataFrame:
    """Give every island the best packing of the island before it."""
    guests = state.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                          F.slice("packings", 1, 1).alias("guests"))
    return state.join(guests, ["block", "island"]).select(
        "block", "island", "pieces", "lengths",
        F.concat("packings", "guests").alias("packings"))


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048,
         id_col: str = "doc_id", text_col: str = "text", block_pieces: int = 4096,
         islands: int = 2, epochs: int = 2, population: int = 4, generations: int = 8,
         chars_at_once: int = CHARS_AT_ONCE) -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A document
    is its token ids followed by id 0, so an empty or null text is the single id 0. Rows
    that repeat an id are packed as documents of their own. ``ids_crc32`` is taken over the
    piece's ids as little-endian unsigned 32-bit numbers. An empty table gives no rows. A
    task encodes about ``chars_at_once`` bytes of text at a time; fewer need less memory.
    """
    pieces = stored(token_pieces(documents, tokenizer_path, capacity, id_col, text_col,
                                 chars_at_once)
                    .withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    loose = pieces.where(F.col("length") < capacity)
    blocks = parts_for(loose.count(), block_pieces)
    dealt = loose.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"))
    state = dealt.agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("p")).select(
        "block", F.explode(F.array(*map(F.lit, range(islands)))).alias("island"),
        F.col("p.row").alias("pieces"), F.col("p.length").cast("array<int>").alias("lengths"),
        F.array().cast("array<array<int>>").alias("packings"))
    for epoch in range(epochs):
        # Islands of one block are dealt to different tasks.
        spread = (_migrate(state, islands) if epoch else state).repartition(
            blocks * islands if blocks < 64 else blocks, "block", "island")
        state = stored(_epoch(spread, capacity, epoch, population, generations), "packings")
    best = state.select("block", "pieces", "lengths", F.col("packings")[0].alias("packing"))
    best = best.groupBy("block").agg(F.min_by(
        F.struct("pieces", "packing"), F.array_max("packing")).alias("best"))
    places = best.select("block", F.explode(F.arrays_zip("best.pieces", "best.packing"))).select(
        F.col("col.pieces").alias("row"),
        (F.col("block").cast("long") * 2**31 + F.col("col.packing")).alias("sequence_id"))
    return _offsets(pieces, places, capacity)


def _offsets(pieces: DataFrame, places: DataFrame, capacity: int) -> DataFrame:
    """Join pieces with their sequences; full pieces are sequences of their own."""
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(
        Window.unboundedPreceding, -1)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = pieces.join(places, "row").withColumn(
        "offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.select(columns).unionByName(full.select(columns))


def genetic_packing(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_input(spark, tables_dir, "documents"),
                os.path.join(folder, "word_bpe_49k.json"))
