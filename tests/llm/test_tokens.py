"""Tokenised output against the tokenizers library itself."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seatledger.llm import bpe_chunks, packing

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "the", " and", " ", "  ", "\n", "\r\n", "'s", "'", "É", "é", "é", "漢字", "1", "23",
         "!!", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\x00", "Σ", "İ", "क्ष", "word ", ", ", ". "]


@pytest.fixture(scope="module")
def mixed_texts():
    rng = random.Random(9)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 80))) for _ in range(3000)]


def test_chunked_ids_equal_whole_encoding(mixed_texts):
    encoder, whole = bpe_chunks.ChunkEncoder(BYTES, bits=4), Tokenizer.from_file(BYTES)
    for text in mixed_texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == whole.decode(ids, skip_special_tokens=False)


def test_round_trip_digests(odd_documents, passages, no_documents):
    whole = Tokenizer.from_file(BYTES)
    wanted = Counter()
    for doc_id, text in passages:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        wanted[doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
               hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, bpe_chunks.round_trip_digests(odd_documents, BYTES).collect())) == wanted
    assert bpe_chunks.encode_documents(no_documents, BYTES).count() == 0


def test_word_encoder_equals_whole_encoding(mixed_texts):
    import pyarrow as pa
    encoder, whole = packing.WordEncoder(WORDS), Tokenizer.from_file(WORDS)
    for at in range(0, len(mixed_texts), 7):
        some = mixed_texts[at:at + 7]
        ids, starts = encoder.encode(pa.array(some))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            whole.encode(text, add_special_tokens=False).ids for text in some]


def test_packing(odd_documents, passages, no_documents):
    whole, wanted = Tokenizer.from_file(WORDS), Counter()
    for doc_id, text in passages:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            wanted[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack(odd_documents, WORDS, capacity=256, block_pieces=40).collect()
    assert Counter(tuple(row)[:5] for row in rows) == wanted
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= -(-sum(row.length for row in rows) // 256) + 5
    assert packing.pack(no_documents, WORDS).count() == 0


def test_children_hold_every_piece_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 900, 400)
    pool = packing.evolve(lengths, [], 1000, 1, population=4, generations=0)
    child = packing.cross(lengths, pool[0], pool[-1], 1000, rng)
    assert child.min() == 0 and len(child) == 400
    assert np.bincount(child, lengths).max() <= 1000
