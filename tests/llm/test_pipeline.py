"""The stages of the corpus pipeline over a small table of made-up documents."""

import random

import corpus_pipeline


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 9))) for _ in range(2000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage = prose(70)
    texts = [prose(80) for _ in range(300)]
    # The invented word stands for an insult.
    texts += [f"{prose(40)} grumblot {prose(40)}" for _ in range(100)]
    texts += [texts[0], texts[1].upper(), texts[2].replace(" ", " so ", 1), None, "", passage]
    texts += [f"{prose(60)} {passage} {prose(60)}" for _ in range(2)]
    rows = [(i, text, "en", None, None) for i, text in enumerate(texts)]
    _write(spark, scratch, rows, [(i, 1, int(300 <= i < 400)) for i in range(400)])

    docs = corpus_pipeline.read_input(spark, scratch, "documents")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns
        left.append({row.doc_id: row.text for row in docs.collect()})
    toxic, exact, near, cut = left
    assert not toxic.keys() & set(range(300, 400)) and len(toxic) == len(texts) - 100
    assert len(exact) == len(toxic) - 3 and len(near) == len(exact) - 1
    assert set(range(3, 300)) < cut.keys() and all(cut[i] == texts[i] for i in range(3, 300))
    # A document that only held the passage has nothing left.
    assert 405 not in cut and all(cut.values())
    assert not any(passage in text for text in cut.values())
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {piece.doc_id for piece in pieces} == cut.keys()


def test_empty_tables(spark, scratch):
    _write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
