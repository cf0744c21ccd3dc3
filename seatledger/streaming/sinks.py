"""Stream sources and exactly-once result folders for Structured Streaming jobs.

Append-only results go to Spark's file sink, whose commit log in the checkpoint
makes every input row land exactly once across restarts.

Results that change as data arrives (running totals, the current exposure list)
are written by ``foreachBatch`` as one complete snapshot per micro-batch, in a new
folder ``<folder>/batch=<id>/attempt=<uuid>``, followed by an entry in the
append-only ``<folder>/_manifest``.  Nothing is overwritten or deleted: a batch
replayed after a failure writes another attempt, and readers take the newest
attempt of the newest batch named in the manifest.  Jobs that merge each batch into
the previous snapshot read the newest snapshot strictly before the current batch
id, so a replayed batch is never merged twice.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatledger.sources.tables import path_exists

MANIFEST = "_manifest"


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        # A single file is given as a glob that matches exactly that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def write_part(df: DataFrame, folder: str, batch_id: int) -> str:
    """Store ``df`` as a new attempt for ``batch_id`` and record it in the manifest.

    Nothing is overwritten or deleted: a batch replayed after a failure writes a new
    attempt folder, and readers take the newest attempt recorded for each batch.
    """
    path = f"{folder}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(int(batch_id), path, time.time_ns())],
                          "batch_id long, path string, written_ns long") \
        .write.mode("append").parquet(f"{folder}/{MANIFEST}")
    return path


def write_snapshot(df: DataFrame, folder: str, batch_id: int) -> str:
    """Store the complete result as of ``batch_id``; returns where it was written."""
    return write_part(df, folder, batch_id)


def _manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    if not path_exists(spark, f"{folder}/{MANIFEST}"):
        return None
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def latest_part(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest recorded attempt of the newest batch (optionally below ``before``)."""
    manifest = _manifest(spark, folder)
    if manifest is None:
        return None
    if before is not None:
        manifest = manifest.where(F.col("batch_id") < before)
    newest = manifest.orderBy(F.col("batch_id").desc(), F.col("written_ns").desc()).first()
    return None if newest is None else newest["path"]


def committed_parts(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The newest recorded attempt of every batch (optionally of batches below ``before``)."""
    manifest = _manifest(spark, folder)
    if manifest is None:
        return []
    if before is not None:
        manifest = manifest.where(F.col("batch_id") < before)
    newest = manifest.groupBy("batch_id").agg(
        F.max_by("path", "written_ns").alias("path"))
    return [row["path"] for row in newest.collect()]


def read_parts(spark: SparkSession, folder: str, schema: StructType,
               before: int | None = None) -> DataFrame:
    """Everything stored batch by batch under ``folder``, one attempt per batch."""
    paths = committed_parts(spark, folder, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest(spark: SparkSession, folder: str, schema: StructType,
                before: int | None = None) -> DataFrame:
    """The newest snapshot, or an empty frame of ``schema`` when there is none yet."""
    path = latest_part(spark, folder, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_batch(batch: DataFrame, folder: str, batch_id: int, keys: list[str],
                sums: list[str], mins: list[str] | None = None) -> DataFrame:
    """Fold a batch of partial aggregates into the previous snapshot and store the result.

    ``sums`` are added and ``mins`` take the minimum; the merged table is written as
    this batch's snapshot and returned.
    """
    spark = batch.sparkSession
    mins = mins or []
    previous = read_latest(spark, folder, batch.schema, before=batch_id)
    merged = (previous.unionByName(batch).groupBy(*keys)
              .agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in mins]))
    return spark.read.parquet(write_snapshot(merged, folder, batch_id))
