"""Find phrases whose words occur together far more often than apart.

1. Tasks count all phrases of their texts in automata, one for each language and about a
   million words (``seatledger.llm.phrase_automata``), and store them.
2. The phrases of a language are divided into ranges of about equal size, by marks that every
   automaton sets at equal steps. A very frequent word or phrase is thus divided among several
   ranges by the words that follow. Stretches of one range are united and their counts summed.
3. Every frequent phrase is cut after each of its words. Its beginnings are counted in the same
   automaton; the rest is looked up in the automaton of the range that it belongs to.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.llm.phrase_automata import Automaton
from seatledger.llm.tables import read_input, stored
from seatledger.operators.sizing import broadcast_if_small

PIECE_ENDS = b".,;:!?\n\v\f\r"
GAPS = b" \t"
NO_LANGUAGE = "und"
#: Texts are read in stretches of about so many bytes, and counted after so many words.
STRETCH, WORDS_HELD = 2_000_000, 1_000_000
#: Phrases between two marks, and marks in a range.
MARK, RANGE_MARKS = 50_000, 20
LOOKUPS = 200_000


def _kinds() -> np.ndarray:
    """What each byte is: 0 for part of a word, 1 for a gap, 2 for the end of a piece."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(GAPS)] = 1
    kinds[list(PIECE_ENDS)] = 2
    return kinds


def words_and_pieces(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a text given as bytes, A to Z in lower case, and the piece each is in."""
    kinds = _kinds()[data]
    inside = kinds == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    letters = data[inside]
    letters[(letters >= 65) & (letters <= 90)] += 32
    starts = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(letters))
    return words, np.cumsum(kinds == 2)[begins]


def stretches(data: np.ndarray, size: int = STRETCH) -> Iterator[np.ndarray]:
    """Parts of about ``size`` bytes that end where a piece ends."""
    ends = np.flatnonzero(_kinds()[data] == 2) + 1
    start = 0
    while start < len(data):
        at = int(np.searchsorted(ends, start + size, "right"))
        if at and ends[at - 1] > start:
            stop = int(ends[at - 1])
        else:
            stop = int(ends[at]) if at < len(ends) else len(data)
        if len(data) - start <= size:
            stop = len(data)
        yield data[start:stop]
        start = stop


def _marks(counted: Automaton, step: int) -> list[list[str]]:
    """Every ``step``-th phrase, from a first one that varies, so that small automata count too."""
    rng = np.random.default_rng([len(codes) for codes in counted.codes])
    return [phrase for length, codes in enumerate(counted.codes)
            for phrase in counted.phrases(length, np.arange(rng.integers(step), len(codes), step))]


def counted_shards(documents: DataFrame, lang_col: str, text_col: str, longest: int,
                   words_held: int = WORDS_HELD, mark: int = MARK) -> DataFrame:
    """``lang, counted, marks``: an automaton for each language and ``words_held`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = defaultdict(list), 0

        def flushed() -> Iterator[pa.RecordBatch]:
            while held:
                lang, parts = held.popitem()
                words, pieces = zip(*parts)
                # The next part begins a new piece.
                last = np.cumsum([0, *(int(p[-1]) + 1 for p in pieces)])
                counted = Automaton.of_text(pa.concat_arrays(words), np.concatenate(
                    [p + add for p, add in zip(pieces, last)]), longest)
                yield pa.record_batch({
                    "lang": pa.array([lang]), "counted": pa.array([counted.to_bytes()]),
                    "marks": pa.array([_marks(counted, mark)], pa.list_(pa.list_(pa.string())))})

        for batch in batches:
            for at in range(0, len(batch), 1000):
                texts = defaultdict(list)
                part = batch.slice(at, 1000)
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    texts[lang].append(text)
                for lang, some in texts.items():
                    for data in stretches(np.frombuffer("\n".join(some).encode(), np.uint8)):
                        words, pieces = words_and_pieces(data)
                        if len(words):
                            held[lang].append((words, pieces))
                            n_held += len(words)
                        if n_held >= words_held:
                            yield from flushed()
                            n_held = 0
        yield from flushed()

    return documents.select(
        F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        run, "lang string, counted binary, marks array<array<string>>")


def range_bounds(shards: DataFrame, range_marks: int) -> dict[str, list[tuple[str, ...]]]:
    """The phrases at which the ranges of each language start, but for the first.

    There is one for about ``MARK * range_marks`` phrases, so they are few.
    """
    marks = shards.select("lang", F.explode("marks").alias("mark")).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("mark")))
    bounds = defaultdict(set)
    for row in marks.where(F.col("place") % range_marks == 0).collect():
        bounds[row.lang].add(tuple(row.mark))
    return {lang: sorted(phrases) for lang, phrases in bounds.items()}


def frequent_phrases(shards: DataFrame, bounds: dict[str, list[tuple[str, ...]]],
                     least: int) -> DataFrame:
    """``lang, range, counted, n_words``: the frequent phrases and all words of each range."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch["lang"].to_pylist(), batch["counted"]):
                parts = Automaton.from_bytes(data.as_py()).split(bounds.get(lang, []))
                for number, part in enumerate(parts):
                    if part:
                        yield pa.record_batch({"lang": pa.array([lang]),
                                               "range": pa.array([number]),
                                               "counted": pa.array([part.to_bytes()])})

    def unite(key: tuple, table: pa.Table) -> pa.Table:
        whole = Automaton.union([Automaton.from_bytes(x.as_py()) for x in table["counted"]])
        n_words = int(whole.counts[0][int(whole.context[0]):].sum())
        return pa.table({"lang": pa.array([key[0].as_py()]), "range": pa.array([key[1].as_py()]),
                         "counted": pa.array([whole.pruned(least).to_bytes()]),
                         "n_words": pa.array([n_words])})

    return shards.select("lang", "counted").mapInArrow(
        cut, "lang string, range long, counted binary").groupBy("lang", "range").applyInArrow(
        unite, "lang string, range long, counted binary, n_words long")


def phrase_cuts(frequent: DataFrame, bounds: dict[str, list[tuple[str, ...]]]) -> DataFrame:
    """Every frequent phrase of two words and more, cut after each of its words.

    ``lang, phrase, n_parts, a, k, first, l, rest, range``: the phrase and its count, the first
    ``k`` words and their count, the other words and the range that counts them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch["lang"].to_pylist(), batch["counted"]):
                counted, starts = Automaton.from_bytes(data.as_py()), bounds.get(lang, [])
                for length in range(1, len(counted.codes)):
                    own = np.arange(int(counted.context[length]), len(counted.codes[length]))
                    counts = counted.beginnings(length)[:, own]
                    phrases = counted.phrases(length, own)
                    for k in range(1, length + 1):
                        rests = [words[k:] for words in phrases]
                        yield pa.record_batch({
                            "lang": pa.array([lang] * len(own), pa.string()),
                            "phrase": pa.array([" ".join(words) for words in phrases], pa.string()),
                            "size": pa.array([length + 1] * len(own), pa.int32()),
                            "a": pa.array(counts[-1]), "k": pa.array([k] * len(own), pa.int32()),
                            "first": pa.array([" ".join(words[:k]) for words in phrases],
                                              pa.string()),
                            "l": pa.array(counts[k - 1]),
                            "rest": pa.array([" ".join(words) for words in rests], pa.string()),
                            "range": pa.array([bisect_right(starts, tuple(words))
                                               for words in rests], pa.int64())})

    return frequent.select("lang", "counted").mapInArrow(
        run, "lang string, phrase string, size int, a long, k int, first string, l long, "
             "rest string, range long")


def with_rests_counted(cuts: DataFrame, frequent: DataFrame, lookups: int = LOOKUPS) -> DataFrame:
    """Add ``r``, the count of each cut's ``rest``, from the automata of the ranges.

    A range that is asked very often serves several tasks, each with about ``lookups`` rests.
    """
    def look_up(rests: pa.Table, automata: pa.Table) -> pa.Table:
        counts = np.zeros(len(rests), np.int64)
        if len(rests) and len(automata):
            counts = Automaton.from_bytes(automata["counted"][0].as_py()).look_up(
                rests["rest"].combine_chunks())
        return rests.select(["lang", "phrase", "size", "a", "k", "first", "l", "rest"]).append_column(
            "r", pa.array(counts))

    place = ["lang", "range"]
    sizes = broadcast_if_small(stored(cuts.groupBy(place).agg(
        F.ceil(F.count("*") / lookups).alias("blocks")), "phrase-lookups"))
    asked = cuts.join(sizes, place).withColumn("block", F.pmod(F.xxhash64("phrase"), "blocks"))
    asked_automata = frequent.join(sizes, place).select(*place, "counted", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    keys = [*place, "block"]
    return asked.groupBy(keys).cogroup(asked_automata.groupBy(keys)).applyInArrow(
        look_up, "lang string, phrase string, size int, a long, k int, first string, l long, "
                 "rest string, r long")


def collocations(documents: DataFrame, lang_col: str = "lang", text_col: str = "text",
                 longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000,
                 range_marks: int = RANGE_MARKS, mark: int = MARK,
                 words_held: int = WORDS_HELD) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts (A to Z in lower case) are split into pieces at punctuation marks and line ends, and
    pieces into words at spaces and tabs. A phrase has two to ``longest`` words within a piece and
    occurs ``a`` times, at least ``least``. Cutting it in two, which occur ``l`` and ``r`` times,
    scores ``2000000 * a / (l + r)``, rounded down; its worst cut counts, the earliest of equal
    ones. Phrases within a longer one that occurs at least ``percent`` % as often are left out.
    ``n`` counts the words of the language. Equal scores go by ``a``, then by phrase.

    A null language is ``und``; null and empty texts have no words. Rows that repeat count like
    others. A table without frequent phrases gives no rows.
    """
    shards = stored(counted_shards(documents, lang_col, text_col, longest, words_held, mark),
                    "phrase-shards", large_rows=True)
    bounds = range_bounds(shards, range_marks)
    frequent = stored(frequent_phrases(shards, bounds, least), "frequent-phrases", large_rows=True)
    cuts = stored(phrase_cuts(frequent, bounds), "phrase-cuts")
    counted = stored(with_rests_counted(cuts, frequent), "counted-cuts")

    def exact(column: str):
        # Products of counts may not fit into 64 bits.
        return F.col(column).cast("decimal(19,0)")

    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) "
                   "div (cast(l as decimal(19,0)) + r)")
    scored = counted.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")
    # Whatever holds a phrase as often holds it with one more word as often, at either end.
    longer = counted.where("size > 2")
    inner = longer.where((F.col("k") == 1) & (exact("a") * 100 >= exact("r") * percent)).select(
        "lang", F.col("rest").alias("phrase")).unionByName(
        longer.where((F.col("k") == F.col("size") - 1)
                     & (exact("a") * 100 >= exact("l") * percent)).select(
            "lang", F.col("first").alias("phrase"))).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.join(inner, ["lang", "phrase"], "left_anti").withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = frequent.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_input(spark, tables_dir, "documents"))
