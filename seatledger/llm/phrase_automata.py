"""Acyclic automata that hold how often each phrase occurs.

A state stands for the words read so far, and every transition adds a word and carries the
number of times the phrase up to there occurs. The transitions of one length lie together,
sorted by the state they leave and then by word, so all phrases are in order and everything
between two phrases is one stretch of each length.

No two states are merged, since their counts differ.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, the place of each given key among them, and summed counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[starts], places, np.add.reduceat(counts[order], starts) if len(keys) else counts


def sorted_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words in byte order, and the number of each given word among them."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    numbers = np.empty(len(order), np.int64)
    numbers[order.to_numpy()] = np.arange(len(order))
    return coded.dictionary.take(order), numbers[coded.indices.to_numpy()]


def _narrow(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


@dataclass
class Automaton:
    """``parents``, ``codes`` and ``counts`` have an array for each phrase length.

    ``parents`` are places among the transitions that are one word shorter, ``codes`` places in
    ``words``. ``context`` says for each length whether the first phrase is only there to be
    extended: it comes before the stretch that the automaton covers.
    """

    words: pa.Array
    parents: list[np.ndarray]
    codes: list[np.ndarray]
    counts: list[np.ndarray]
    context: list[bool]

    @classmethod
    def of_text(cls, words: pa.Array, pieces: np.ndarray, longest: int) -> Automaton:
        """Count all phrases up to ``longest`` words that stay within one piece."""
        words, codes = sorted_words(words)
        built = cls(words, [], [], [], [False] * longest)
        at, states = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for length in range(longest):
            inside = at + length < len(codes)
            at, states = at[inside], states[inside]
            inside = pieces[at] == pieces[at + length]
            at, states = at[inside], states[inside]
            keys, states, counts = _summed(states * len(words) + codes[at + length],
                                           np.ones(len(at), np.int64))
            built._add(keys, counts)
        return built

    @classmethod
    def union(cls, automata: list[Automaton]) -> Automaton:
        """All phrases of several automata with their counts added up."""
        words, codes = sorted_words(pa.concat_arrays([one.words for one in automata]))
        numbers = np.split(codes, np.cumsum([len(one.words) for one in automata])[:-1])
        built = cls(words, [], [], [], [any(c) for c in zip(*(one.context for one in automata))])
        states = [np.zeros(1, np.int64)] * len(automata)
        for length in range(len(built.context)):
            keys = [state[one.parents[length]] * len(words) + number[one.codes[length]]
                    for one, state, number in zip(automata, states, numbers)]
            found, places, counts = _summed(
                np.concatenate(keys),
                np.concatenate([one.counts[length] for one in automata], dtype=np.int64))
            states = np.split(places, np.cumsum([len(key) for key in keys])[:-1])
            built._add(found, counts)
        return built

    def _add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        parents, codes = np.divmod(keys, max(1, len(self.words)))
        self.parents.append(parents)
        self.codes.append(codes)
        self.counts.append(counts)

    def pruned(self, least: int) -> Automaton:
        """Only the phrases that occur ``least`` times or more (so do all their beginnings)."""
        kept = [counts >= least for counts in self.counts]
        places = [np.zeros(1, np.int64)] + [np.cumsum(keep) - 1 for keep in kept]
        context = [flag and bool(keep[0]) for flag, keep in zip(self.context, kept)]
        return Automaton(self.words, [place[parents[keep]] for place, parents, keep in zip(
            places, self.parents, kept)], [c[k] for c, k in zip(self.codes, kept)],
            [c[k] for c, k in zip(self.counts, kept)], context)._with_own_words()

    def _with_own_words(self) -> Automaton:
        used = np.zeros(len(self.words), bool)
        for codes in self.codes:
            used[codes] = True
        numbers = np.cumsum(used) - 1
        return Automaton(self.words.filter(pa.array(used)), self.parents,
                         [numbers[codes] for codes in self.codes], self.counts, self.context)

    def _cut(self, phrase: tuple[str, ...]) -> tuple[list[int], list[bool]]:
        """For each length, the first phrase not before ``phrase``, and whether the one before
        it is a beginning of ``phrase``."""
        starts, context = [], []
        low, high, follows = 0, len(self.codes[0]), True
        for length, codes in enumerate(self.codes):
            if length:
                # What extends the beginning found so far, or everything from the cut on.
                last = starts[-1] - context[-1]
                low, high = np.searchsorted(self.parents[length], (last, last + 1)).tolist()
            if not follows:
                starts.append(low)
                context.append(False)
                continue
            number, known = self._find(phrase[length])
            at = low + int(np.searchsorted(codes[low:high], number))
            follows = (known and length + 1 < len(phrase) and at < high
                       and int(codes[at]) == number)
            starts.append(at + follows)
            context.append(follows)
        return starts, context

    def _find(self, word: str) -> tuple[int, bool]:
        """The number of the first word not before ``word``, and whether it is that word."""
        low, high = 0, len(self.words)
        while low < high:
            middle = (low + high) // 2
            if self.words[middle].as_py() < word:
                low = middle + 1
            else:
                high = middle
        return low, low < len(self.words) and self.words[low].as_py() == word

    def split(self, bounds: list[tuple[str, ...]]) -> list[Automaton | None]:
        """One automaton for each stretch between the ordered phrases ``bounds``.

        Each also holds the beginnings of the phrase it starts at, with their counts.
        """
        lengths = range(len(self.codes))
        cuts = [([0] * len(self.codes), [False] * len(self.codes)), *map(self._cut, bounds),
                ([len(codes) for codes in self.codes], None)]
        found = []
        for (starts, context), (stops, _) in zip(cuts, cuts[1:]):
            first = [start - flag for start, flag in zip(starts, context)]
            part = [slice(a, b) for a, b in zip(first, stops)]
            before = [0, *first[:-1]]
            found.append(Automaton(
                self.words, [self.parents[i][part[i]] - before[i] for i in lengths],
                [self.codes[i][part[i]] for i in lengths],
                [self.counts[i][part[i]] for i in lengths],
                context)._with_own_words() if any(a < b for a, b in zip(first, stops)) else None)
        return found

    def phrases(self, length: int, places: np.ndarray) -> list[list[str]]:
        """The words of the phrases of ``length + 1`` words at ``places``."""
        columns = []
        for step in range(length, -1, -1):
            columns.append(self.words.take(pa.array(self.codes[step][places])).to_pylist())
            places = self.parents[step][places]
        return [list(words) for words in zip(*columns[::-1])]

    def beginnings(self, length: int) -> np.ndarray:
        """How often each phrase of ``length + 1`` words occurs, and its first words alone.

        One row for each number of words, from one on.
        """
        places, rows = np.arange(len(self.codes[length])), []
        for step in range(length, -1, -1):
            rows.append(self.counts[step][places])
            places = self.parents[step][places]
        return np.array(rows[::-1], np.int64).reshape(length + 1, -1)

    def look_up(self, phrases: pa.Array) -> np.ndarray:
        """How often each phrase (words joined by spaces) occurs, 0 if it is not here."""
        split = pc.split_pattern(phrases, " ")
        sizes = pc.list_value_length(split).to_numpy()
        codes = pc.index_in(split.flatten(), self.words).fill_null(-1).to_numpy()
        starts = np.cumsum(sizes) - sizes
        counts, states = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        going = np.arange(len(phrases))
        for length in range(len(self.codes)):
            own = codes[starts[going] + length]
            keys = self.parents[length] * len(self.words) + self.codes[length]
            wanted = states[going] * len(self.words) + own
            places = np.searchsorted(keys, wanted)
            hit = (own >= 0) & (places < len(keys))
            hit[hit] = keys[places[hit]] == wanted[hit]
            going, places = going[hit], places[hit]
            ends = sizes[going] == length + 1
            counts[going[ends]] = self.counts[length][places[ends]]
            states[going] = places
            going = going[~ends]
        return counts

    def to_bytes(self) -> bytes:
        steps = [_narrow(np.diff(parents, prepend=0)) for parents in self.parents]
        return zstandard.ZstdCompressor().compress(pickle.dumps(
            (self.words, steps, [_narrow(c) for c in self.codes],
             [_narrow(c) for c in self.counts], self.context), protocol=5))

    @classmethod
    def from_bytes(cls, data: bytes) -> Automaton:
        words, steps, codes, counts, context = pickle.loads(
            zstandard.ZstdDecompressor().decompress(data))
        return cls(words, [np.cumsum(s, dtype=np.int64) for s in steps], codes, counts, context)
