"""Exact, near and passage de-duplication against plain counts over small tables."""

import hashlib
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from seatledger.llm import exact_dedup, simhash_dedup, substring_dedup
from tests.support import assert_same_multiset, duck_rows, spark_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_duplicates(odd_documents, passages):
    groups = defaultdict(list)
    for doc_id, text in passages:
        groups[(text or "").translate(LOWER)].append(doc_id)
    found = exact_dedup.exact_duplicates(odd_documents, salts=3).collect()
    assert len(found) == len(passages)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows = [row for row in found if row.text_sha256 == digest]
        assert Counter(row.doc_id for row in rows) == Counter(ids)
        best = max((i for i in ids if i is not None), default=None)
        assert {(row.keep_id, row.group_size) for row in rows} == {(best, len(ids))}
        assert [row.doc_id for row in rows if row.kept] == [best]
    kept = exact_dedup.drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len(groups)


def test_exact_duplicates_match_sql(spark, sf001, duck001):
    duck001.execute(f"CREATE OR REPLACE VIEW documents AS FROM '{sf001}/documents.parquet'")
    assert_same_multiset(spark_rows(exact_dedup.exact_dedup(spark, sf001)),
                         duck_rows(duck001, exact_dedup.EXACT_DEDUP_SQL))


def _plain_groups(prints):
    component = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in component:
            for b in component:
                if (a ^ b).bit_count() <= 3 and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_near_duplicates(odd_documents, passages):
    found = simhash_dedup.near_duplicates(odd_documents, rows_per_part=500).collect()
    assert len(found) == len(passages)
    component = _plain_groups({int(row.fingerprint, 16) for row in found})
    smallest = {}
    for row in found:
        group = component[int(row.fingerprint, 16)]
        smallest[group] = min((i for i in (smallest.get(group), row.doc_id) if i is not None),
                              default=None)
    assert all(row.component_id == smallest[component[int(row.fingerprint, 16)]]
               for row in found)
    empty = {row.component_id for row in found if row.doc_id in (0, 1, 2, 3)}
    assert empty == {0}
    kept = simhash_dedup.drop_near_duplicates(odd_documents)
    assert kept.count() == len(set(component.values())) and kept.columns == odd_documents.columns


def test_different_texts_under_one_id_both_stay(spark):
    one, other = "many small boats left the harbour at dawn", "a train crossed the old iron bridge"
    rows = [(5, one), (5, other), (5, other), (6, one), (7, other.upper()), (None, other)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(5, other), (5, one)]


def test_large_groups_of_close_fingerprints_lose_no_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 3)
    flips = 1 << rng.integers(0, 62, (1500, 4))
    bits = np.unique(np.concatenate([b ^ np.bitwise_xor.reduce(flips[:, :k], axis=1)
                                     for b in base for k in (1, 2, 4)]))
    keys = np.zeros(len(bits), np.int64) + (simhash_dedup.HALF_BITS << simhash_dedup.HALF_BITS)
    same_half = bits & 0xFFFFFFFF == bits[0] & 0xFFFFFFFF
    some = bits[same_half] if same_half.sum() > 600 else (
        bits & ~np.int64(0xFFFFFFFF)) | (bits[0] & 0xFFFFFFFF)
    some = np.unique(some)
    pairs = {frozenset((int(a), int(b))) for x, y in simhash_dedup._close_pairs(
        keys[:len(some)], some, 3) for a, b in zip(x, y)}
    wanted = {frozenset((int(a), int(b))) for i, a in enumerate(some) for b in some[i + 1:]
              if int(a ^ b).bit_count() <= 3}
    assert pairs == wanted


@pytest.mark.parametrize("runs_per_block", [2000, 2])
def test_repeated_passages(odd_documents, passages, runs_per_block, monkeypatch):
    if runs_per_block == 2:  # anchors are then dealt to several blocks
        default = substring_dedup.repeated_spans
        monkeypatch.setattr(substring_dedup, "repeated_spans", lambda d, i, t, w: default(
            d, i, t, w, runs_per_block=2))
    width, count, wanted = 200, Counter(), Counter()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in passages]
    for _, data in texts:
        count.update(data[p:p + width] for p in range(len(data) - width + 1))
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for p in range(len(data) - width + 1):
            if count[data[p:p + width]] > 1:
                gone[p:p + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        pieces = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        wanted[doc_id, len(data), sum(gone), pieces, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, substring_dedup.repeat_report(odd_documents).collect())) == wanted


def test_spans_grow_with_the_texts_that_share_a_passage(spark):
    # Made-up texts: one passage with other words around it each time.
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh ", k=500))
    texts = [(i, "".join(rng.choices("klmnopqr ", k=300)) + passage
              + "".join(rng.choices("stuvwxyz ", k=300))) for i in range(800)]
    counts = []
    for n in (200, 800):
        spans = substring_dedup.repeated_spans(
            spark.createDataFrame(texts[:n], "doc_id long, text string"), runs_per_block=50).collect()
        reach = {}
        for span in spans:
            low, high = reach.get(span.id, (span.start, span.stop))
            reach[span.id] = min(low, span.start), max(high, span.stop)
        # A few letters beside the passage agree by chance.
        assert reach.keys() == set(range(n))
        assert all(290 < low <= 300 and 800 <= high < 810 for low, high in reach.values())
        counts.append(len(spans))
    assert counts[1] < 5 * counts[0]


def test_passages_are_cut_from_texts(odd_documents, passages):
    rows = substring_dedup.remove_repeats(odd_documents)
    assert rows.columns == odd_documents.columns and rows.count() == len(passages)
    assert {row.text for row in rows.where("doc_id = 11").collect()} == {""}


def _plain_edits(one, other):
    row = list(range(len(other) + 1))
    for i, sign in enumerate(one, 1):
        left = row
        row = [i]
        for j, mine in enumerate(other, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (sign != mine)))
    return row[-1]


def _shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
    files = blocks.diskBlockManager().getAllFiles().mkString("\n").split("\n")
    return {name for name in files if "shuffle_" in name}
