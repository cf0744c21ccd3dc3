"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from seatledger.llm.collocations import collocations, stretches, words_and_pieces
from seatledger.llm.phrase_automata import Automaton

SCHEMA = "text string, lang string, phrase string, range int, n string"


def counted_phrases(text, longest=4):
    found = Counter()
    text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    for piece in re.split("[.,;:!?\x0a-\x0d]", text):
        words = re.findall("[^\x20\x09]+", piece)
        for size in range(1, longest + 1):
            found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return found


def plain_collocations(rows, least, top):
    by_lang = defaultdict(Counter)
    for text, lang in rows:
        by_lang[lang or "und"] += counted_phrases(text)
    result = []
    for lang, counts in by_lang.items():
        n = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        inner = {p[i:i + size] for p, c in frequent.items() for size in range(2, len(p))
                 for i in range(len(p) - size + 1) if 100 * c >= 80 * frequent[p[i:i + size]]}
        scored = []
        for phrase in frequent.keys() - inner:
            a = counts[phrase]
            score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase), counts[phrase[:k]], counts[phrase[k:]]))
        result += [(lang, rank, phrase, -a, left, right, n, -score) for rank, (
            score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up_texts():
    """Few words, so that phrases repeat; some hold signs that sort before a space."""
    rng = random.Random(4)
    words = ["the", "The", "of", "a\x01", "a", "ÉCOLE", "école", "\x00", "new", "york", "漢字", "x-y"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "? "]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "en", None, "und", "fr"])) for _ in range(300)]
    rows += [(None, "en"), ("", "de"), (" . ", None), ("the " * 20_000, "en")]
    return rows + [("new york city hall", "en")] * 500


def test_equals_plain_counts(spark):
    rows = made_up_texts()
    table = spark.createDataFrame([(t, g, "x", 1, None) for t, g in rows], SCHEMA).repartition(6)
    wanted = plain_collocations(rows, 8, 100)
    assert sorted(map(tuple, collocations(table, least=8, top=100).collect())) == wanted
    # Many small automata and ranges, so that frequent words and phrases are divided.
    small = collocations(table, least=8, top=100, range_marks=2, mark=20, words_held=700)
    assert sorted(map(tuple, small.collect())) == wanted
    assert collocations(table.where("false")).count() == 0


def _automaton(text):
    return Automaton.of_text(*words_and_pieces(np.frombuffer(text.encode(), np.uint8)), 4)


def _content(automaton, with_context=True):
    return {tuple(phrase): int(count) for size, counts in enumerate(automaton.counts)
            for phrase, count in list(zip(automaton.phrases(size, np.arange(len(counts))), counts))[
                0 if with_context else int(automaton.context[size]):]}


def test_automata_split_and_unite():
    texts = [text or "" for text, _ in made_up_texts()[:40]]
    wanted = counted_phrases("\n".join(texts))
    whole = Automaton.union([_automaton(text) for text in texts])
    assert _content(whole) == wanted
    asked = [*map(" ".join, wanted), "missing", "the missing", "the of a new york"]
    assert whole.look_up(pa.array(asked)).tolist() == [*wanted.values(), 0, 0, 0]
    bounds = sorted(random.Random(1).sample(sorted(wanted), 30) + [("b",), ("the", "b", "of")])
    parts = [[Automaton.from_bytes(part.to_bytes()) if part else None for part in
              _automaton(text).split(bounds)] for text in texts]
    seen = {}
    for i, stretch in enumerate(zip(*parts)):
        united = Automaton.union([part for part in stretch if part])
        own = _content(united, with_context=False)
        assert all((not i or p >= bounds[i - 1]) and (i == len(bounds) or p < bounds[i]) for p in own)
        assert all(wanted[p] == count for p, count in _content(united).items())
        assert not seen.keys() & own.keys()
        seen |= own
    assert seen == wanted


def test_stretches_keep_pieces_whole():
    data = np.frombuffer(b"one two. three four five six seven eight. nine. ten", np.uint8)
    parts = [bytes(part) for part in stretches(data, 12)]
    assert b"".join(parts) == bytes(data) and len(parts) > 2
    assert all(part.endswith(b".") for part in parts[:-1])
