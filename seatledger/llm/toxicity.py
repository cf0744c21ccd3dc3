"""Score documents for toxicity, reading through disguised words.

Writers hide words by swapping letters for look-alike signs, by spacing letters out or by
repeating them. Such spans are read as a noisy channel: every sign may stand for several
letters or for none, and a Viterbi search picks the reading that a character language
model, counted over all documents, finds likeliest. Words as written and as restored are
then scored by a logistic regression over whole words and their beginnings, so that
inflected forms count, also of words that differ from harmless ones only near their end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.tables import id_and_text, read_input, stored

#: Letters the language model tells apart; 0 is a word border, 1 any other letter.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýßœ"
KINDS = 64
#: Which letters a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb",
              "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il",
              "+": "t", "€": "e", "*": "aeiou"}
SEPARATORS = " .-_~*/'"
SWAP_COST, DROP_COST, KEEP_COST = 0.7, 0.3, 3.0

LETTER = r"[^\W\d_]"
SIGN = r"[0-9@$!|+€*]"
#: Words that may be disguised: a sign beside a letter, letters set apart, or repeats.
DISGUISED = re.compile(
    rf"{LETTER}{SIGN}+\w|(?:^|\W){SIGN}+{LETTER}|{LETTER}[013-57@$]+$|(\w)\1\1"
    rf"|\w(?:[.\-_~*/]\w){{2,}}(?!\w)|(?:(\w)\2\w?){{2,}}")
#: Three or more single signs with a space between each two.
SPACED = rf"(?:^|\s)(?:\pL|{SIGN})(?: +(?:\pL|{SIGN})){{2,}}(?:$|[\s.,!?;:])"
SPACED_OUT = re.compile(rf"(?<!\S)(?:{LETTER}|{SIGN})(?: +(?:{LETTER}|{SIGN})){{2,}}(?!\w)")
BEGINNINGS = range(4, 11)
WORDS_HELD = 100_000
#: Texts read together, and characters and word beginnings counted together.
TEXTS, CHARACTERS, COUNTS_HELD = 64, 1_000_000, 50_000
#: A word beginning must tell toxic from clean documents at least this well.
LEAST_GAIN = 20.0


def _kinds() -> np.ndarray:
    """The kind of every code point of the basic plane."""
    kinds = np.array([1 if chr(c).isalpha() else 0 for c in range(0x10000)], np.int32)
    for kind, letter in enumerate(LETTERS, start=2):
        kinds[ord(letter)] = kind
        if len(letter.upper()) == 1:
            kinds[ord(letter.upper())] = kind
    return kinds


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for at in range(0, len(batch), TEXTS))


def letter_counts(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three kinds of characters follow one another, over all documents.

    The result has one number for each combination of kinds, whatever the input's size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, total = _kinds(), np.zeros(KINDS**3, np.int64)
        for batch in batches:
            for part in _parts(batch):
                text, start = " ".join(part["text"].to_pylist()), 0
                while start < len(text):
                    stop = text.find(" ", start + CHARACTERS)
                    stop = len(text) if stop < 0 else stop
                    signs = np.frombuffer(f" {text[start:stop]} ".encode("utf-32-le"), np.uint32)
                    seen = kinds[np.minimum(signs, 0xFFFF)]
                    seen = seen[np.concatenate([[True], (seen[1:] > 0) | (seen[:-1] > 0)])]
                    triples = (seen[:-2] * KINDS + seen[1:-1]) * KINDS + seen[2:]
                    total += np.bincount(triples, minlength=KINDS**3)
                    start = stop
        found = np.flatnonzero(total)
        yield pa.record_batch({"triple": pa.array(found.astype(np.int32)),
                               "n": pa.array(total[found])})

    texts = documents.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = texts.mapInArrow(run, "triple int, n long").groupBy("triple").agg(F.sum("n"))
    counts = np.zeros(KINDS**3)
    for triple, n in counted.collect():
        counts[triple] = n
    return counts


class LetterModel:
    """Costs (negative log probabilities) of a character after the two before it."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(KINDS, KINDS, KINDS)
        pairs = counts.sum(axis=0)
        backed = (pairs + 0.1) / (pairs.sum(axis=1, keepdims=True) + 0.1 * KINDS)
        smoothed = (counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5)
        self.costs = -np.log(smoothed)
        self.kind = {letter: kind for kind, letter in enumerate(LETTERS, start=2)}

    def restore(self, span: str) -> str:
        """The likeliest reading of a disguised span, in lower case."""
        span = span.lower()
        # The best way to each pair of last kinds, as its cost and what was read so far.
        paths = {(0, 0): (0.0, "")}
        before = ""
        for sign in span:
            options = self._readings(sign, before)
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (two, one), (cost, read) in paths.items():
                for letter, paid in options:
                    if letter == "":
                        state, total = (two, one), cost + paid
                    else:
                        kind = 0 if letter == " " else self.kind.get(letter, 1)
                        state = (one, kind)
                        total = cost + paid + self.costs[two, one, kind]
                    if state not in following or total < following[state][0]:
                        following[state] = (total, read + letter)
            paths, before = following, sign
        return min((cost + self.costs[two, one, 0], read)
                   for (two, one), (cost, read) in paths.items())[1]

    @staticmethod
    def _readings(sign: str, before: str) -> list[tuple[str, float]]:
        options = [(letter, SWAP_COST) for letter in LOOKALIKES.get(sign, "")]
        if sign.isalpha():
            options.append((sign, 0.0))
            if sign == before:
                options.append(("", DROP_COST))
        elif sign in SEPARATORS:
            options += [("", DROP_COST), (" ", KEEP_COST)]
        else:
            options.append((" ", KEEP_COST))
            if sign == before:
                options.append(("", DROP_COST))
        return options


@dataclass
class ToxicityModel:
    """Weights of word beginnings, the bias, and the counts of the language model."""

    weights: dict[str, float]
    bias: float
    counts: np.ndarray


class Reader:
    """Finds word beginnings in texts, disguised words included."""

    def __init__(self, counts: np.ndarray, wanted: dict[str, int] | None = None):
        self.letters = LetterModel(counts)
        self.wanted = wanted
        self.known: dict[str, tuple] = {}

    def beginnings(self, word: str) -> tuple:
        """The beginnings of a word as written and as restored; only wanted ones if given.

        The whole word is one of them, marked by a space at its end.
        """
        found = self.known.get(word)
        if found is None:
            words = re.findall(rf"{LETTER}+", word)
            if DISGUISED.search(word):
                words += self.letters.restore(word.strip(".,;:!?\"'()[]")).split()
            starts = {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}
            starts.update(w + " " for w in words)
            if self.wanted is not None:
                starts = {self.wanted[s] for s in starts if s in self.wanted}
            found = self.known[word] = tuple(starts)
        return found

    def read(self, texts: pa.Array) -> list[set]:
        """For each text, the set of its (wanted) beginnings."""
        if len(self.known) > WORDS_HELD:
            self.known.clear()
        texts = pc.utf8_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        coded = pc.list_flatten(split).dictionary_encode()
        each = [self.beginnings(word) for word in coded.dictionary.to_pylist()]
        telling = np.fromiter(map(bool, each), bool, len(each))
        codes = coded.indices.to_numpy()
        places = np.flatnonzero(telling[codes])
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        found: list[set] = [set() for _ in range(len(texts))]
        for row, code in zip(np.searchsorted(ends, places, "right").tolist(),
                             codes[places].tolist()):
            found[row].update(each[code])
        spaced = pc.match_substring_regex(texts, SPACED).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(spaced).tolist():
            for span in SPACED_OUT.findall(texts[row].as_py()):
                for word in self.letters.restore(span).split():
                    found[row].update(self.beginnings(word))
        return found


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000
          ) -> ToxicityModel:
    """Fit the model on labelled documents that are not held out.

    The language model counts all documents. The classifier is fitted on at most
    ``max_labelled`` labelled documents, chosen by the hash of their ids; equal texts count
    once, so copies cannot crowd out other words. Without labels of both kinds,
    every document gets the same score, below one half.
    """
    counts = letter_counts(documents)
    sample = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled pairs of numbers, so this side is always small.
    examples = stored(id_and_text(documents).join(F.broadcast(sample), "doc_id").select(
        "toxic", "text").distinct(), "labelled-texts")
    totals = Counter(dict(examples.groupBy("toxic").count().collect()))
    if not totals[0] or not totals[1]:
        return ToxicityModel({}, -2.0, counts)
    chosen = _telling_beginnings(examples, counts, totals)
    number = {beginning: i for i, beginning in enumerate(chosen)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(counts, number)
        for batch in batches:
            for part in _parts(batch):
                found = [sorted(s) for s in reader.read(part["text"])]
                yield pa.record_batch({"toxic": part["toxic"],
                                       "found": pa.array(found, pa.list_(pa.int32()))})

    rows = examples.mapInArrow(run, "toxic int, found array<int>").collect()
    toxic = np.array([row.toxic for row in rows], bool)
    found = [np.array(row.found, np.int64) for row in rows]
    kept = covering(chosen, found, toxic)
    present = np.array([np.isin(kept, row) for row in found], float).reshape(len(rows), -1)
    # Toxic documents tend to hold several telling words. Each word also counts as a few
    # documents that hold it alone, so that one is enough.
    alone = np.repeat(np.eye(len(kept)), 3, axis=0)
    weights, bias = fit_logistic(np.vstack([present, alone]),
                                 np.concatenate([toxic, np.ones(len(alone), bool)]))
    return ToxicityModel(dict(zip([chosen[i] for i in kept], weights.tolist())), bias, counts)


def _telling_beginnings(examples, counts, totals):
    """The word beginnings that tell toxic documents best, by a likelihood-ratio test."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = Reader(counts), (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            names = sorted(seen[0].keys() | seen[1].keys())
            return pa.record_batch({
                "beginning": pa.array(names, pa.string()),
                "toxic": pa.array([seen[1][n] for n in names], pa.int64()),
                "clean": pa.array([seen[0][n] for n in names], pa.int64())})

        for batch in batches:
            for part in _parts(batch):
                for toxic, found in zip(part["toxic"].to_pylist(), reader.read(part["text"])):
                    seen[toxic].update(found)
                    # Spark adds the counts up, so they need not be kept until the end.
                    if len(seen[0]) + len(seen[1]) > COUNTS_HELD:
                        yield counted()
                        seen = (Counter(), Counter())
        yield counted()

    a, b = F.col("toxic"), F.col("clean")
    share = F.lit(totals[1] / (totals[0] + totals[1]))
    gain = 2 * (a * F.log(a / ((a + b) * share))
                + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0))
    counted = examples.mapInArrow(run, "beginning string, toxic long, clean long").groupBy(
        "beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Of equally telling ones, a beginning of about six letters also fits inflected forms.
    best = counted.where((a > 1) & (a / (a + b) > 2 * share)).withColumn("gain", gain).where(
        F.col("gain") >= LEAST_GAIN).orderBy(
        F.desc("gain"), F.col("beginning").endswith(" "),
        F.abs(F.length("beginning") - 6), "beginning")
    return [row.beginning for row in best.collect()]


def _gain(a, b, share):
    """Likelihood ratio of ``a`` toxic and ``b`` clean documents against a toxic share."""
    both = np.maximum(a + b, 1)
    return 2 * (a * np.log(np.maximum(a, 1) / (both * share))
                + b * np.log(np.maximum(b, 1) / (both * (1 - share))))


def covering(names: list[str], found: list[np.ndarray], toxic: np.ndarray, times: int = 4
             ) -> list[int]:
    """Features that explain the toxic documents, each judged on those left unexplained.

    A document is explained once it holds ``times`` chosen features, so words that merely
    came along in copies of a toxic document add nothing. Of features where one begins
    another only the better one is chosen.
    """
    def in_documents(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = [found[i] for i in np.flatnonzero(which)]
        return (np.concatenate([np.empty(0, np.int64), *rows]),
                np.repeat(np.arange(len(rows)), [len(row) for row in rows]))

    clean = np.bincount(in_documents(~toxic)[0], minlength=len(names))
    features, owners = in_documents(toxic)
    share, kept = toxic.mean(), []
    explained = np.zeros(int(toxic.sum()), int)
    open_to = np.ones(len(names), bool)
    while open_to.any():
        seen = np.bincount(features[explained[owners] < times], minlength=len(names))
        gain = np.where(open_to & (seen > 2 * clean), _gain(seen, clean, share), 0)
        best = int(np.argmax(gain))
        if gain[best] < LEAST_GAIN:
            break
        kept.append(best)
        explained[owners[features == best]] += 1
        open_to &= np.array([not (n.startswith(names[best]) or names[best].startswith(n))
                             for n in names])
    return kept


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 60,
                 penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with a slight penalty, by Newton steps."""
    inputs = np.column_stack([features, np.ones(len(labels))])
    signs = np.where(labels, 1.0, -1.0)
    ridge = np.array([penalty] * features.shape[1] + [1e-6])

    def loss(weights):
        return np.logaddexp(0, -signs * (inputs @ weights)).sum() + (ridge * weights**2).sum() / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ weights, -500, 500)))
        slope = inputs.T @ (expected - labels) + ridge * weights
        bend = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text from 0 to 1, higher meaning likelier toxic; null counts as empty."""
    number = {beginning: i for i, beginning in enumerate(model.weights)}
    weights = np.array(list(model.weights.values()))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(model.counts, number)
        for texts in batches:
            logits = [model.bias + sum(weights[i] for i in sorted(found))
                      for at in range(0, len(texts), 4 * TEXTS)
                      for found in reader.read(texts.slice(at, 4 * TEXTS))]
            yield pa.array(1 / (1 + np.exp(-np.array(logits, float))), pa.float64())

    return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def score_documents(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``."""
    return documents.select(
        F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
        toxicity(F.col(text_col), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text"
               ) -> DataFrame:
    """The documents that the model does not find toxic, with all their columns."""
    return documents.where(toxicity(F.col(text_col), model) < 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labels and score every document."""
    documents = read_input(spark, tables_dir, "documents")
    return score_documents(documents, train(documents, read_input(spark, tables_dir, "labels")))
