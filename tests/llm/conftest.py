import random

import pytest

SCHEMA = "doc_id long, text string, id string, row int, digest string, text_sha256 int"


@pytest.fixture(scope="session")
def passages():
    """Made-up prose: texts that repeat, nearly repeat or share passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
             for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared, copy, near = prose(60), prose(150), prose(400).split()
    texts = [None, "", "", " \n ", "é", "Word", "wORD", "ÉCOLE", "école", "a" * 900,
             "漢字" * 400, copy, copy, copy.upper(), prose(30_000)]
    texts += [f"{prose(20)} {shared} {prose(30)}" for _ in range(6)]
    texts += [" ".join([*near[:i * 30], "changed", *near[i * 30 + 1:]]) for i in range(5)]
    texts += [prose(rng.randint(1, 300)) for _ in range(40)]
    rows = list(enumerate(texts))
    return rows + [rows[11], rows[20], (None, copy), (None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, passages):
    """The passages with further columns whose names an operator might use itself."""
    return spark.createDataFrame(
        [(i, text, "x", 1, None, 2) for i, text in passages], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
