"""Remove passages of text that occur more than once anywhere in the corpus.

Every byte covered by a ``width``-byte string that also starts elsewhere is removed. The
exact answer comes from sorting suffixes, but only those that can have an equal:

1. Each window of ``width`` bytes names an anchor, the ``GRAM``-byte string in it with the
   smallest hash. Equal windows name equal anchors, so windows that follow one another and
   share an anchor form a run, and only runs whose anchor occurs again matter.
2. If all runs of an anchor have the same bytes, all their windows repeat.
3. Of the others, one run for each distinct content is fetched. Their windows are sorted as
   suffixes by merge sort; two suffixes are compared by finding their common extension with
   prefix hashes and binary search. Neighbours that agree over ``width`` bytes are compared
   byte by byte before they count as equal.

An anchor with very many different runs is made longer before anything is sorted: its windows
are parted by their distance from the anchor, and those at nearly the same distance have most
of their bytes in common, which together are the new anchor. Windows that reach beyond a
repeated passage then drop out by counting. In the last step the anchor is the whole window.

Runs, and not texts, are joined and counted, with map-side counts and joins between stored
tables that adaptive execution can split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.tables import id_and_text, parts_for, read_input, stored

WIDTH = 200
GRAM = 50
#: Texts are scanned in stretches of this many bytes, so positions fit into 24 bits.
STRETCH = 2_000_000
BASE = 0x9E3779B97F4A7C15
NO_ID = -2**63
RUNS = "anchor long, context long, id long, digest long, start long, windows int, before int"
SPANS = "id long, digest long, start long, stop long"
#: How many distances longer anchors stand for, step by step.
NARROWER = (16, 4, 1)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte string, modulo 2**64."""

    def __init__(self, size: int):
        self.up = _powers(BASE, size + 1)
        self.down = _powers(pow(BASE, -1, 2**64), size + 1)

    def of(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        return sums

    def strings(self, sums: np.ndarray, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position that has so many."""
        count = max(0, len(sums) - length)
        return (sums[length:] - sums[:count]) * self.down[:count]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs(data: np.ndarray, hashes: PrefixHashes, width: int = WIDTH
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut all windows of ``data`` into runs: anchor hash, start, windows, bytes before anchor."""
    grams = hashes.strings(hashes.of(data), GRAM)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    # The smallest hash in a window, and below it in the same number, where it stands.
    low = np.uint64(24)
    ranked = (grams >> low << low) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_minimum(ranked, width - GRAM + 1)
               & np.uint64(2**24 - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    windows = np.diff(np.append(starts, len(anchors)))
    at = anchors[starts]
    return grams[at].view(np.int64), starts, windows, at - starts


def runs(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """All runs of texts given as ``id, digest, text``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = PrefixHashes(STRETCH + width)
        for batch in batches:
            held, count = [], 0
            for id_, digest, text in zip(*(batch[c] for c in ("id", "digest", "text"))):
                data = text.as_buffer()
                for at in range(0, max(0, len(data) - width + 1), STRETCH):
                    part = bytes(data[at:at + STRETCH + width - 1])
                    anchor, start, windows, before = find_runs(
                        np.frombuffer(part, np.uint8), hashes, width)
                    context = np.array([
                        xxhash.xxh3_64_intdigest(part[s:s + n + width - 1], b)
                        for s, n, b in zip(start.tolist(), windows.tolist(), before.tolist())
                    ], np.uint64).view(np.int64)
                    held.append((anchor, context, np.full(len(anchor), id_.as_py()),
                                 np.full(len(anchor), digest.as_py()), start + at,
                                 windows.astype(np.int32), before.astype(np.int32)))
                    count += len(anchor)
                if count > 100_000:
                    yield _batch(held)
                    held, count = [], 0
            if held:
                yield _batch(held)

    def _batch(held):
        names = [column.split()[0] for column in RUNS.split(", ")]
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)

    return texts.mapInArrow(scan, RUNS)


def merge_sort(at: np.ndarray, groups: np.ndarray, compare) -> np.ndarray:
    """Sort positions within groups (a sorted array of group numbers) by merging.

    ``compare(a, b)`` tells for arrays of positions which suffixes ``a`` come before ``b``
    (-1), are equal (0) or come after (1). All merges of one level are done together: a
    suffix moves behind those of the neighbouring piece that a binary search finds before it.
    """
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(first, len(groups)))
    begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(at)) - begin
    at = at.copy()
    length = 1
    while (some := np.flatnonzero(
            (size > length) & ((place // length ^ 1) * length < size))).size:
        piece = place[some] // length
        low = (piece ^ 1) * length
        other = low.copy()
        high = np.minimum(low + length, size[some])
        later = piece % 2
        searching = np.arange(len(some))
        while searching.size:
            middle = (low[searching] + high[searching]) // 2
            order = compare(at[begin[some[searching]] + middle], at[some[searching]])
            before = order < later[searching]
            low[searching] = np.where(before, middle + 1, low[searching])
            high[searching] = np.where(before, high[searching], middle)
            searching = searching[low[searching] < high[searching]]
        moved = begin[some] + np.minimum(piece, piece ^ 1) * length + (
            place[some] - piece * length) + (low - other)
        at[moved] = at[some]
        length *= 2
    return at


class Suffixes:
    """Suffixes of a byte string, compared over their first ``width`` bytes."""

    def __init__(self, data: np.ndarray, width: int):
        self.data, self.width = data, width
        hashes = PrefixHashes(len(data))
        sums = hashes.of(data)
        self.steps = [2**k for k in range(width.bit_length() - 1, -1, -1)]
        self.tables = [hashes.strings(sums, step) for step in self.steps]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes agree, by binary search over hashes."""
        found = np.zeros(len(a), np.int64)
        for step, table in zip(self.steps, self.tables):
            longer = np.flatnonzero(found + step <= self.width)
            reach = found[longer]
            same = table[a[longer] + reach] == table[b[longer] + reach]
            found[longer[same]] += step
        return found

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = self.common(a, b)
        reach = np.minimum(common, self.width - 1)
        signs = np.sign(self.data[a + reach].astype(np.int16) - self.data[b + reach])
        return np.where(common == self.width, 0, signs)

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes themselves agree."""
        same = np.ones(len(a), bool)
        for i in range(self.width):
            same &= self.data[a + i] == self.data[b + i]
        return same


def match_windows(table: pa.Table, width: int = WIDTH) -> pa.Table:
    """Spans of the runs in ``table`` whose windows have an equal in another run of it."""
    columns = {name: table[name].to_numpy() for name in (
        "anchor", "id", "digest", "start", "windows", "before")}
    pieces = table["bytes"].to_pylist()
    data = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum([0] + [len(p) for p in pieces[:-1]])
    run = np.repeat(np.arange(len(pieces)), columns["windows"])
    nth = np.arange(len(run)) - np.repeat(
        np.cumsum(columns["windows"]) - columns["windows"], columns["windows"])
    # Equal windows have their anchor at the same distance.
    anchor = np.unique(columns["anchor"], return_inverse=True)[1]
    group = anchor[run] * width + columns["before"][run] - nth
    order = np.argsort(group, kind="stable")
    at, group = (begins[run] + nth)[order], group[order]
    suffixes = Suffixes(data, width)
    at = merge_sort(at, group, suffixes.compare)
    near = np.flatnonzero(group[1:] == group[:-1])
    near = near[suffixes.common(at[near], at[near + 1]) == width]
    near = near[suffixes.equal(at[near], at[near + 1])]
    matched = np.zeros(len(data) + 1, bool)
    matched[at[near]] = matched[at[near + 1]] = True

    position = begins[run] + nth
    hit = matched[position]
    edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    same_run = np.concatenate([[True], run[1:] != run[:-1], [True]])
    opens = np.flatnonzero(hit & ((edge[:-1] == 1) | same_run[:-1]))
    closes = np.flatnonzero(hit & ((edge[1:] == -1) | same_run[1:]))
    owner = run[opens]
    return pa.table({
        "id": columns["id"][owner], "digest": columns["digest"][owner],
        "start": columns["start"][owner] + nth[opens],
        "stop": columns["start"][owner] + nth[closes] + width})


def longer_anchors(table: pa.RecordBatch, distances: int, width: int = WIDTH) -> pa.RecordBatch:
    """The runs of ``table`` cut where the distance to the anchor passes a multiple of
    ``distances``, each with the bytes that all windows at such distances share as its anchor."""
    rows = []
    for anchor, id_, digest, start, windows, before, data in zip(
            *(table[c].to_pylist() for c in ("anchor", "id", "digest", "start", "windows",
                                             "before", "bytes"))):
        nth = 0
        while nth < windows:
            distance = before - nth
            low = distance // distances * distances
            count = min(distance - low + 1, windows - nth)
            shared = data[max(0, before - low):before - low - distances + 1 + width]
            own = data[nth:nth + count + width - 1]
            rows.append((xxhash.xxh3_64_intdigest(shared, (anchor + low) % 2**64),
                         xxhash.xxh3_64_intdigest(own, distance), id_, digest, start + nth, count,
                         distance))
            nth += count
    columns = list(zip(*rows)) or [[]] * 7
    hashes = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns[:2]]
    return pa.record_batch(
        [*hashes, *(pa.array(c, pa.int64()) for c in columns[2:5]),
         *(pa.array(c, pa.int32()) for c in columns[5:])],
        names=[column.split()[0] for column in RUNS.split(", ")])


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = id_and_text(documents, id_col, text_col)
    return texts.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                        F.xxhash64("text").alias("digest"), "text")


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = WIDTH, runs_per_block: int = 2000) -> DataFrame:
    """Byte spans to remove: ``id, digest, start, stop``, where ``digest`` tells texts of one
    id apart. Spans may overlap."""
    texts = _texts(documents, id_col, text_col)
    spans, contents = _repeats_by_counting(runs(texts, width), width)
    for distances in NARROWER:
        sizes = stored(_anchors_to_compare(contents), "anchors-to-compare")
        spans = spans.unionByName(_repeats_by_sorting(contents.join(
            sizes.where(F.col("runs") <= runs_per_block), "anchor"), texts, width, runs_per_block))
        busy = sizes.where(F.col("runs") > runs_per_block)
        if busy.isEmpty():
            return spans
        longer = _with_bytes(contents.join(busy, "anchor"), texts, width).mapInArrow(
            lambda batches: (longer_anchors(batch, distances, width) for batch in batches), RUNS)
        more, contents = _repeats_by_counting(stored(longer, "longer-anchors"), width)
        spans = spans.unionByName(more)
    # Anchors are whole windows now, so counting has found all repeats.
    return spans


def _repeats_by_counting(all_runs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Spans of runs whose whole content repeats, and what is left to compare.

    The latter has one run for each content of an anchor: ``anchor, context, n, run``.
    """
    anchors = stored(all_runs.groupBy("anchor").agg(
        F.count("*").alias("n"),
        (F.min("context") != F.max("context")).alias("mixed")).where("n > 1").drop("n"),
        "repeated-anchors")
    shared = stored(all_runs.join(anchors, "anchor"), "shared-runs")
    end = F.col("start") + F.col("windows") + (width - 1)
    spans = shared.where("NOT mixed").select("id", "digest", "start", end.alias("stop"))
    mixed = shared.where("mixed").drop("mixed")
    contents = stored(mixed.groupBy("anchor", "context").agg(
        F.count("*").alias("n"),
        F.min(F.struct("id", "digest", "start", "windows", "before")).alias("run")),
        "distinct-runs")
    repeated = contents.where("n > 1").select("anchor", "context")
    return spans.unionByName(mixed.join(repeated, ["anchor", "context"]).select(
        "id", "digest", "start", end.alias("stop"))), contents


def _anchors_to_compare(contents: DataFrame) -> DataFrame:
    """``anchor, runs``: how many different runs the anchors have that left some unmatched."""
    return contents.groupBy("anchor").agg(
        F.min("n").alias("fewest"), F.count("*").alias("runs")).where("fewest = 1").drop("fewest")


def _repeats_by_sorting(open_runs: DataFrame, texts: DataFrame, width: int,
                        runs_per_block: int) -> DataFrame:
    open_runs = stored(open_runs, "open-runs")
    parts = parts_for(open_runs.count(), runs_per_block)
    return stored(_with_bytes(open_runs, texts, width).groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(parts))).applyInArrow(
        lambda table: match_windows(table, width), SPANS), "matched-windows")


def _with_bytes(open_runs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The runs, each with the bytes that its windows cover."""
    fields = ["anchor", "run.start", "run.windows", "run.before"]
    wanted = open_runs.groupBy("run.id", "run.digest").agg(
        F.collect_list(F.struct(*fields)).alias("runs"))
    # Rows that repeat both id and text give the same bytes; one of them is enough.
    rows = texts.join(wanted, ["id", "digest"]).select(
        "id", "digest", F.encode("text", "utf-8").alias("data"), F.explode("runs").alias("run"))
    return rows.select("id", "digest", "run.*", F.substring(
        "data", F.col("run.start").cast("int") + 1, F.col("run.windows") + (width - 1)
    ).alias("bytes")).dropDuplicates(["id", "digest", "start"])


def cut(data: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int]:
    """What is left without the spans, and how many separate pieces were removed."""
    kept, done, pieces = [], 0, 0
    reach = -1
    for start, stop in sorted(zip(starts, stops)):
        if start > reach:
            kept.append(data[done:start])
            pieces += 1
        reach = max(reach, stop)
        done = reach
    kept.append(data[done:])
    return b"".join(kept), pieces


def _with_spans(documents: DataFrame, spans: DataFrame, id_col: str, text_col: str
                ) -> DataFrame:
    """Each document (as ``row``) with its text and its lists of span starts and stops."""
    lists = spans.groupBy("id", "digest").agg(F.collect_set(F.struct("start", "stop")).alias("s"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("digest"), F.struct("*").alias("row"))
    return rows.join(lists, ["id", "digest"], "left").select("row", F.col("s.start").alias(
        "starts"), F.col("s.stop").alias("stops"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = WIDTH) -> DataFrame:
    """The documents with repeated passages cut out of their texts, all columns kept.

    Where a cut leaves part of a character, that part goes too.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, starts, stops in batches:
            yield pa.array([
                cut(text.encode(), a, b)[0].decode("utf-8", "ignore") if a else text
                for text, a, b in zip(texts.to_pylist(), starts.to_pylist(),
                                      stops.to_pylist())], pa.string())

    spans = repeated_spans(documents, id_col, text_col, width)
    rows = _with_spans(documents, spans, id_col, text_col)
    left = F.arrow_udf(run, "string")(F.col("row")[text_col], "starts", "stops")
    return rows.select(F.col("row").withField(text_col, left).alias("row")).select("row.*")


def repeat_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Null texts count as empty; texts shorter than ``width`` bytes lose nothing. Equal texts,
    also in rows that repeat an id, are repeats of each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(*(batch[c] for c in (
                    "doc_id", "text", "starts", "stops"))):
                data = (text.as_py() or "").encode()
                kept, pieces = cut(data, starts.as_py() or [], stops.as_py() or [])
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), pieces,
                             hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = repeated_spans(documents, id_col, text_col, width)
    texts = id_and_text(documents, id_col, text_col)
    return _with_spans(texts, spans, "doc_id", "text").select(
        "row.doc_id", "row.text", "starts", "stops").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return repeat_report(read_input(spark, tables_dir, "documents"))
