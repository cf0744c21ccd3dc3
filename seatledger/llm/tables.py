"""Helpers shared by the training-data operators: input columns and stored steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.session import job_folder


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(documents: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the whole text (as ``text``, null becoming empty).

    Operators start from these two columns, so further columns of the input, whatever
    their names, cannot clash with theirs.
    """
    return documents.select(F.col(id_col).cast("long").alias("doc_id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    text = F.col(text) if isinstance(text, str) else text
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


#: Parquet checks its buffers only every 100 rows, which is late when a row holds megabytes.
LARGE_ROWS = {"parquet.block.size": 16_000_000, "parquet.enable.dictionary": False,
              "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}


def stored(df: DataFrame, name: str, large_rows: bool = False,
           compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then read the files instead of repeating the work, also after an
    executor is lost, and every one of them sees the same rows. Say if ``large_rows`` hold
    about a megabyte or more each.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark (from 4.1 on) delete the shuffle files of each step as soon as it has ended.

    Otherwise they stay until the driver happens to collect garbage. Meant for steps that are
    :func:`stored`, whose shuffles nothing reads again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def parts_for(rows: int, rows_per_part: int) -> int:
    """How many parts of about ``rows_per_part`` rows hold ``rows`` rows (at least one)."""
    return max(1, -(-rows // rows_per_part))
