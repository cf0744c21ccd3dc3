"""Cluster vectors of integers around centroids with exact arithmetic.

Vectors are stored in blocks. A block lists the different values that occur in each dimension
and gives every component as its place in that list. In each round a block tabulates, for
each dimension, the squared difference between every occurring value and every centroid. A
distance is then a sum of numbers taken from these tables, one for each dimension.

Tasks hand on only the sums and counts of each cluster, so the driver never sees more than the
centroids, and a vector that very many rows share needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.tables import read_input, stored

BLOCK = 4096
#: Components must stay below this, or squared distances might not fit into 64 bits.
LARGEST = 2**27
BLOCKS = "names array<long>, n_values array<int>, occurring binary, places binary"


def integer_vectors(rows: DataFrame, dimensions: int, scale: int, id_col: str,
                    vector_col: str) -> DataFrame:
    """``id, vector`` with every component x as the integer ``floor(scale * x)``."""
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull()
                                                         & (F.abs(x * scale) < LARGEST))
    return rows.select(F.col(id_col).cast("long").alias("id"),
                       F.col(vector_col).cast("array<double>").alias("vector")).where(
        usable).select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Vectors in blocks that name the values occurring in each dimension."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            matrix = part["vector"].flatten().to_numpy().reshape(-1, dimensions)
            values, places = zip(*(np.unique(column, return_inverse=True) for column in matrix.T))
            yield pa.record_batch({
                "names": pa.array([part["id"]], pa.list_(pa.int64())),
                "n_values": pa.array([[len(v) for v in values]], pa.list_(pa.int32())),
                "occurring": pa.array([np.concatenate(values).astype("<i4").tobytes()]),
                "places": pa.array([np.concatenate(places).astype("<u2").tobytes()])})


def nearest_centroids(values: list[np.ndarray], places: np.ndarray,
                      centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its distance.

    ``values`` lists the occurring values of each dimension, ``places`` (one row for each
    dimension) says which of them every vector has.
    """
    distances = np.zeros((places.shape[1], len(centroids)), np.int64)
    for own, column, centre in zip(values, places, centroids.T):
        distances += ((own[:, None] - centre) ** 2).take(column, axis=0)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Each block with its vectors' values, nearest centroids and distances."""
    for batch in batches:
        for row in batch.to_pylist():
            values = np.split(np.frombuffer(row["occurring"], "<i4").astype(np.int64),
                              np.cumsum(row["n_values"])[:-1])
            places = np.frombuffer(row["places"], "<u2").reshape(len(values), -1)
            yield (row["names"], values, places, *nearest_centroids(values, places, centroids))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; empty clusters stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, values, places, nearest, _ in _assigned(batches, centroids):
            order = np.argsort(nearest, kind="stable")
            present, starts = np.unique(nearest[order], return_index=True)
            for d, (own, column) in enumerate(zip(values, places)):
                totals[present, d] += np.add.reduceat(own[column[order]], starts)
            totals[:, -1] += np.bincount(nearest, minlength=len(centroids))
        cluster, place = np.indices(totals.shape)
        yield pa.record_batch({"cluster": pa.array(cluster.ravel()),
                               "place": pa.array(place.ravel()), "total": pa.array(totals.ravel())})

    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for row in blocks.mapInArrow(sums, "cluster long, place long, total long").groupBy(
            "cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.place] = row.total
    return np.array([old if not row[-1] else [x // row[-1] for x in row[:-1]]
                     for old, row in zip(centroids, totals)], np.int64)


def cluster_vectors(rows: DataFrame, clusters: int, rounds: int, dimensions: int,
                    scale: int = 256, seed: str = "0", id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every vector, and the final centroids.

    Components become the integers ``floor(scale * x)``. The first centroids are the vectors
    whose ids have the smallest SHA-256 of ``seed:id``, fewer if there are fewer vectors. In
    each round all vectors go to their nearest centroid (smallest squared distance, then
    smallest number), and centroids move to the rounded-down means.

    Left out are null vectors, those without exactly ``dimensions`` components and those with
    components that are null, not finite or, scaled, at or beyond ``LARGEST``. Rows that repeat
    an id or a vector count one by one. Null ids come last when centroids are chosen. Without
    vectors the result is empty.
    """
    vectors = integer_vectors(rows, dimensions, scale, id_col, vector_col)
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
                             .asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([row.vector for row in chosen.select("vector").collect()],
                         np.int64).reshape(-1, dimensions)
    blocks = stored(vectors.mapInArrow(lambda batches: _blocks(batches, dimensions), BLOCKS),
                    "vector-blocks")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, _, _, nearest, distances in _assigned(batches, centroids):
            yield pa.record_batch({"id": pa.array(names, pa.int64()),
                                   "cluster": pa.array(nearest.astype(np.int32)),
                                   "distance": pa.array(distances)})

    return blocks.mapInArrow(assign, "id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, with how closely each one and all of them fit."""
    found, centroids = cluster_vectors(read_input(spark, tables_dir, "embeddings"), clusters=40,
                                       rounds=5, dimensions=64, seed="2")
    found = stored(found, "vector-clusters")
    fits = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(number, fits.get(number, 0), sum(fits.values()),
          hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
         for number, centre in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return found.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
