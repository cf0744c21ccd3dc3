"""Approximate nearest neighbours by cross-polytope hashing.

A vector scaled to length one is turned by a fast pseudo-rotation (random signs and a
Hadamard transform, three times) and put under the signed axis it then lies closest to.
Several tables use different rotations, and a query also looks under its next closest axes.
All candidates found are ranked by their exact inner product.

A table's key joins ``hashes`` such axes. More of them make finer buckets, which suits more
vectors; raise ``hashes`` and ``probes`` together and measure the recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.llm.tables import read_input, stored

KEYED = "bucket long, vector_id long, embedding array<double>"
#: As many probes as this reach every bucket of a table with one hash.
ALL_AXES = 2**31


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-rotate rows, padded with zeros to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        turned = turned * sign
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1],
                               pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), size)
            half *= 2
        turned /= np.sqrt(size)
    return turned


def buckets(vectors: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` best bucket keys of each vector in one table, the closest first."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    keys, scores = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for i in range(hashes):
        turned = rotate(vectors / lengths, table * hashes + i)
        axes = np.concatenate([turned, -turned], axis=1)
        best = np.argsort(-axes, axis=1, kind="stable")[:, :probes]
        gained = np.take_along_axis(axes, best, 1)
        keys = (keys[:, :, None] * axes.shape[1] + best[:, None, :]).reshape(len(keys), -1)
        scores = (scores[:, :, None] + gained[:, None, :]).reshape(len(keys), -1)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
        keys, scores = (np.take_along_axis(x, order, 1) for x in (keys, scores))
    return keys


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1)


def _keyed(vectors: DataFrame, tables: int, hashes: int, probes: int) -> DataFrame:
    """A row for each table and probed bucket of ``vector_id, embedding``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                matrix = _matrix(part["embedding"])
                for table in range(tables):
                    keys = buckets(matrix, table, hashes, probes)
                    rows = np.repeat(np.arange(len(part)), keys.shape[1])
                    yield pa.record_batch({
                        "bucket": pa.array(keys.ravel() * tables + table),
                        "vector_id": part["vector_id"].take(pa.array(rows)),
                        "embedding": part["embedding"].take(pa.array(rows))})

    return vectors.select("vector_id", "embedding").mapInArrow(run, KEYED)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, embedding`` of the rows whose vectors can be compared.

    Null, empty and zero vectors and those with null or non-finite components are left out,
    as are vectors of another length than most. An id on several rows keeps its smallest
    vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    vectors = rows.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("embedding")).where(
        F.col("id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).groupBy(
        "id").agg(F.min("embedding").alias("embedding"))
    vectors = stored(vectors, "vectors")
    usual = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    return vectors.where(F.size("embedding") == (usual["size"] if usual else 0))


def _compare(queries: pa.Table, candidates: pa.Table, nearest: int) -> pa.Table:
    """The best candidates of each query within one bucket."""
    found = []
    if len(queries) and len(candidates):
        names = candidates["vector_id"].to_numpy()
        order = np.argsort(names)
        names, matrix = names[order], _matrix(candidates["embedding"])[order]
        asked, wanted = queries["vector_id"].to_numpy(), _matrix(queries["embedding"])
        for at in range(0, len(asked), 512):
            scores = wanted[at:at + 512] @ matrix.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :nearest]
            found.append((np.repeat(asked[at:at + 512], best.shape[1]), names[best].ravel(),
                          np.take_along_axis(scores, best, 1).ravel()))
    query, vector, score = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
    return pa.table({"query": pa.array(query, pa.int64()), "vector": pa.array(vector, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def _search(distinct: DataFrame, wanted: DataFrame, nearest: int, tables: int, hashes: int,
            probes: int, block: int) -> DataFrame:
    """``query, vector, score``: the best candidates of ``wanted`` within each bucket."""
    candidates = stored(_keyed(distinct, tables, hashes, 1), "indexed-vectors")
    probing = stored(_keyed(wanted, tables, hashes, probes), "probing-vectors")

    def blocks(keyed: DataFrame, name: str) -> DataFrame:
        return keyed.groupBy("bucket").agg(F.ceil(F.count("*") / block).alias(name))

    sizes = stored(blocks(candidates, "mine").join(blocks(probing, "theirs"), "bucket"),
                   "bucket-sizes")

    def dealt(keyed: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return keyed.join(sizes, "bucket").select(
            "bucket", "vector_id", "embedding",
            F.pmod(F.xxhash64("vector_id"), own).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    keys = ["bucket", "mine", "theirs"]
    return dealt(probing, "theirs", "mine").groupBy(keys).cogroup(
        dealt(candidates, "mine", "theirs").groupBy(keys)).applyInArrow(
        lambda queries, some: _compare(queries, some, nearest + 1),
        "query long, vector long, score double")


def nearest_vectors(rows: DataFrame, is_query, id_col: str = "vec_id",
                    vector_col: str = "embedding", nearest: int = 20, tables: int = 10,
                    hashes: int = 1, probes: int = 12, block: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query.

    ``is_query`` is a condition on the column ``id``. All usable vectors but the query's own
    are candidates (see :func:`usable_vectors`). Nearest means the largest inner product in
    double precision, ties going to the smaller id. Equal vectors are searched once, under
    their smallest ids, so a vector that very many rows share costs no more than others.
    Buckets are compared in blocks of about ``block`` candidates by as many queries. A query
    that meets fewer than ``nearest`` candidates looks under every axis of one more table, so
    its list is only shorter if there are no more candidates.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    by_vector = Window.partitionBy("embedding").orderBy("id")
    # A query needs its nearest ones and itself, so no vector needs more ids than that.
    first_ids = vectors.withColumn("place", F.row_number().over(by_vector)).where(
        F.col("place") <= nearest + 1)
    distinct = stored(first_ids.groupBy("embedding").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).withColumn(
        "vector_id", F.col("ids")[0]), "distinct-vectors")
    asked = stored(vectors.where(is_query).join(
        distinct.select("embedding", "vector_id"), "embedding").select("id", "vector_id"),
        "queries")
    wanted = distinct.join(asked.select("vector_id").distinct(), "vector_id", "left_semi")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
    ids = distinct.select(F.col("vector_id").alias("vector"), "ids")

    def lists(found: DataFrame) -> DataFrame:
        found = found.groupBy("query", "vector").agg(F.max("score").alias("score"))
        return stored(found.withColumn("place", F.row_number().over(best)).where(
            F.col("place") <= nearest + 1).join(ids, "vector"), "nearest-found")

    found = lists(_search(distinct, wanted, nearest, tables, hashes, probes, block))
    # Every query also finds itself.
    full = found.groupBy("query").agg(F.sum(F.size("ids")).alias("met")).where(
        F.col("met") > nearest).select(F.col("query").alias("vector_id"))
    short = stored(wanted.join(full, "vector_id", "left_anti"), "short-of-candidates")
    if not short.isEmpty():
        everything = lists(_search(distinct, short, nearest, 1, 1, ALL_AXES, block))
        found = found.join(short.select(F.col("vector_id").alias("query")), "query",
                           "left_anti").unionByName(everything)
    ranked = asked.join(found, F.col("vector_id") == F.col("query")).select(
        F.col("id").alias("query_id"), "score", F.explode("ids").alias("vec_id")).where(
        "query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def cross_polytope_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_input(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
