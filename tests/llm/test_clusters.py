"""Clusters of integer vectors against a plain numpy version."""

import hashlib
import math

import numpy as np

from seatledger.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, vector int, cluster string"


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions
            and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(),
                                        r[1]))
    centroids = np.array([v for _, v in order[:clusters]])
    vectors = np.array([v for _, v in kept])
    for last in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if last < rounds:
            for number in set(nearest.tolist()):
                own = vectors[nearest == number]
                centroids[number] = own.sum(axis=0) // len(own)
    found = [(i, int(c), int(d)) for (i, _), c, d in zip(kept, nearest, distances.min(axis=1))]
    return found, centroids


def test_equals_plain_clusters(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(i % 5, 0.4, 6).tolist()) for i in range(400)]
    # Odd rows: copies, ties, missing and unusable vectors, a repeated and a null id.
    rows += [(1000 + i, [0.5] * 6) for i in range(150)] + [(1, [0.0] * 6), (None, [1.0] * 6)]
    rows += [(2001, None), (2002, []), (2003, [1.0] * 5), (2004, [None] + [1.0] * 5),
             (2005, [math.nan] * 6), (2006, [math.inf] * 6), (2007, [1e300] * 6), (2008, [-3e5] * 6)]
    table = spark.createDataFrame([(i, v, "x", 1, None) for i, v in rows], SCHEMA).repartition(7)
    for clusters, rounds in [(7, 4), (1, 1), (3, 0), (10_000, 1)]:
        found, centroids = cluster_vectors(table, clusters, rounds, 6, seed="2")
        wanted, centres = plain_clusters(rows, clusters, rounds, 6)
        key = lambda row: (row[0] is None, row)
        assert sorted(map(tuple, found.collect()), key=key) == sorted(wanted, key=key)
        assert (centroids == centres).all()


def test_without_vectors(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None, "", 0, "")], SCHEMA), 4, 2, 6)
    assert found.count() == 0 and len(centroids) == 0
