"""Token files against the tokenizers library, read back whole and in part."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from seatledger.llm import token_files

RNG = np.random.default_rng(3)


def test_one_file_in_part():
    documents = [RNG.integers(0, 2**32, n, np.uint64).astype(np.uint32)
                 for n in (1, 0, 700, 64, 1, 5000)]
    whole = np.concatenate(documents)
    file = token_files.TokenFile(token_files.pack_file(
        4, 2, [7, None, -1, 2**40, 8, 9], documents, chunk_ids=64) + b"\n")
    assert (file.part, file.place, file.n_ids) == (4, 2, len(whole))
    assert file.names.to_pylist() == [7, None, -1, 2**40, 8, 9]
    assert file.lengths.tolist() == [len(d) for d in documents]
    for start, stop in [(0, len(whole)), (0, 0), (63, 65), (64, 128), (5000, len(whole)), (9, 10)]:
        assert (file.read(start, stop) == whole[start:stop]).all()


def test_documents_come_back_in_order(spark, odd_documents, passages, no_documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # So few ids to a file that every part has several.
    token_files.write_token_files(odd_documents, scratch + "/files", path, file_ids=2000)
    rows = token_files.read_token_files(spark, scratch + "/files").orderBy("start").collect()
    encoder, wanted, start = Tokenizer.from_file(path), [], 0
    for doc_id, text in passages:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        wanted.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, zlib.crc32(r.ids))
                  for r in rows) == sorted((-1 if d is None else d, n, c) for d, n, c in wanted)
    assert [r.doc_id for r in rows[:2]] == [None, None]
    assert [r.doc_id for r in rows[2:]] == sorted(r.doc_id for r in rows[2:])
    for row in rows:
        assert row.start == start
        start += row.n_tokens
    token_files.write_token_files(no_documents, scratch + "/none", path)
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0
