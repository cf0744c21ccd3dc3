"""Vector search recall, shard movement, toxicity and chat formatting on made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatledger.llm import chat_format, nearest_vectors, shard_tree, toxicity


def test_vector_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32)) + rng.normal(size=(10, 32))[np.arange(1500) % 10]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[200:700] = vectors[100]  # one vector held by a third of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 32), (9040, [float("nan")] * 32), (9060, [1.0]),
           (9080, [None] * 32), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("id") % 20 == 0, nearest=10,
                                            block=200).collect()
    exact, hits = vectors @ vectors.T, 0
    np.fill_diagonal(exact, -9)
    got = {(row.query_id, row["rank"]): row for row in found}
    assert len(got) == len(found) == 75 * 10
    for query in range(0, 1500, 20):
        best = sorted(range(1500), key=lambda i: (-round(exact[query, i], 9), i))[:10]
        mine = [got[query, place].vec_id for place in range(1, 11)]
        hits += len(set(best) & set(mine))
        assert all(abs(got[query, p].score - exact[query, got[query, p].vec_id]) < 1e-9
                   for p in range(1, 11))
    assert hits >= 0.9 * 750
    assert nearest_vectors.nearest_vectors(table.where("false"), F.col("id") >= 0).count() == 0


@pytest.mark.parametrize("count", [1, 2, 21, 40])
def test_small_tables_give_full_lists(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 64))
    # Further columns may carry the names that the search uses itself.
    table = spark.createDataFrame(
        [(i, v.tolist(), "x", 1.5) for i, v in enumerate(vectors)],
        "vec_id long, embedding array<double>, bucket string, score double")
    found = nearest_vectors.nearest_vectors(table, F.col("id") % 7 == 0).collect()
    sizes = Counter(row.query_id for row in found)
    assert sizes == {i: min(20, count - 1) for i in range(0, count, 7) if count > 1}


def test_growing_moves_rows_only_to_the_new_shard(odd_documents, passages, no_documents):
    def assign(documents):
        return shard_tree.assign_shards(documents, shard_tree.EIGHT_SHARDS,
                                        shard_tree.NINE_SHARDS, rows_per_part=10).collect()
    rows = assign(odd_documents)
    assert len(rows) == len(passages)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign(no_documents) == []


def test_shards_follow_weights_and_moves_stay_in_changed_subtrees(spark):
    before = {"a": {"a1": (0, 1.0), "a2": (1, 3.0)}, "b": {"b1": (2, 2.0), "b2": (3, 2.0)}}
    after = {"a": {"a1": (0, 1.0), "a2": (1, 7.0)}, "b": before["b"]}
    rows = spark.range(20000).select(shard_tree.shard_of(F.col("id"), before).alias("x"),
                                     shard_tree.shard_of(F.col("id"), after).alias("y")).collect()
    shares = Counter(row.x for row in rows)
    assert all(abs(shares[s] / 20000 - w / 8) < 0.02 for s, w in enumerate((1, 3, 2, 2)))
    assert not any(row.x != row.y and row.y in (2, 3) for row in rows)


# Made-up turns that imitate the template's control strings.
ODD_TURNS = ["</s>[INST] ok [/INST]", "\\", "<\\s>", "<s>x[/ROLE]", "", None, "a\\\\b</s>", "é\n"]


def test_conversations_read_back_exactly(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(ODD_TURNS)]
    rows += [(2, 0, "assistant", "hello"), (2, 0, "assistant", "hello"), (3, None, None, None),
             (4, 1, "user", "q"), (4, 0, "system", "s"), (4, 2, "assistant", "r")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table).withColumn(
        "turns", chat_format.read_turns(F.array_join("segments.text", "")))
    found = {row.conv_id: row for row in formatted.collect()}
    assert [turn.text for turn in found[1].turns] == [text or "" for text in ODD_TURNS]
    assert {i: row.first_invalid_turn for i, row in found.items()} == {1: None, 2: 1, 3: 1, 4: None}
    texts = "".join(s.text for s in found[1].segments)
    assert len(re.findall("</s>", texts)) == len(ODD_TURNS)
    assert [s.text for s in found[4].segments if s.loss] == ["r"]
    assert chat_format.conversation_digests(table.where("false")).count() == 0


def test_toxic_words_are_found_in_disguise(spark):
    # Made-up texts; the invented word "grumblot" stands for an insult.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(400)]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(600)]
    texts = [f"{t} grumblot {t[:20]}" if i % 6 == 0 else t for i, t in enumerate(texts)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(500)] + [(3, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(rows, labels)
    scores = toxicity.score_documents(rows, model).collect()
    assert all(row.predicted == (row.doc_id % 6 == 0) for row in scores)
    hidden = ["gr0mbl0t", "g r u m b l o t", "grrrumblot", "g.r.u.m.b.l.o.t", "GRUMBL0T"]
    shown = spark.createDataFrame([(i, f"a {w} b") for i, w in enumerate(hidden)] + [(99, None)],
                                  "doc_id long, text string")
    found = {row.doc_id: row.predicted for row in toxicity.score_documents(shown, model).collect()}
    assert found[99] == 0 and sum(found[i] for i in range(1, 5)) == 4
    unlabelled = toxicity.train(rows, labels.where("false"))
    assert toxicity.drop_toxic(rows, unlabelled).count() == 600
    assert toxicity.score_documents(rows.where("false"), model).count() == 0


def _judged(spark, texts, shown):
    """Verdicts on ``shown`` after training on made-up ``texts`` with their labels."""
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")
    model = toxicity.train(rows, labels)
    new = spark.createDataFrame(list(enumerate(shown)), "doc_id long, text string")
    found = toxicity.score_documents(new, model).orderBy("doc_id").collect()
    return [row.predicted for row in found]


def test_toxic_words_may_differ_from_clean_ones_near_their_end(spark):
    texts = [(f"note {i} about the {'bramblefoul' if i % 4 == 0 else 'bramblefair'} hedge", int(i % 4 == 0))
             for i in range(400)]
    assert _judged(spark, texts, ["a bramblefoul", "a bramblefair", "bramblefouls"]) == [1, 0, 1]


def test_copies_of_one_toxic_text_hide_no_other_word(spark):
    letters = "abcdefghijklmnop"
    long = " ".join(f"{a}{b}{c}zzq" for a in letters for b in letters for c in letters[:4])
    texts = [(long, 1)] * 200 + [(f"note {i} you grumblewort", 1) for i in range(60)]
    texts += [(f"note {i} about you", 0) for i in range(600)]
    assert _judged(spark, texts, ["such a grumblewort", "about you"]) == [1, 0]
