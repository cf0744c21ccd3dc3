"""CSV folders that read back exactly what was written.

Spark's CSV defaults lose data on a round trip: the writer trims white space,
escapes quotes with a backslash and writes timestamps to the millisecond, and an
inferred read turns every column into whatever it guesses.  These options keep
leading and trailing spaces, double embedded quotes (RFC 4180), write timestamps
to the microsecond with their offset, keep null (an empty unquoted field) apart
from the empty string (a quoted ``""``), and read back with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quoted fields may hold line breaks, so folders are read back with ``multiLine``,
# which reads each file in one task; capping rows per file keeps that parallel.
MAX_ROWS_PER_FILE = 2_000_000

WRITE_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# Spark's reader turns a field equal to ``nullValue`` into null, whether quoted or
# not, so the default "" would also turn the empty string (written as a quoted "")
# into null.  The parser hands an unquoted empty field over as ``nullValue`` itself,
# so naming a NUL character here makes exactly the empty unquoted fields null; only
# a text value consisting of a single NUL character would be misread.
READ_NULL_VALUE = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": READ_NULL_VALUE,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as a folder of CSV part files with a header; return the row count.

    The count is gathered while writing (an ``Observation``), not by a second scan.
    By default an existing folder is an error; jobs write to a fresh folder each run.
    """
    observation = Observation("csv_write")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.options(**WRITE_OPTIONS).mode(mode).csv(path)
    return int(observation.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file or folder with a header.

    With a ``schema`` (always preferred) nothing is guessed; without one, column
    types are inferred, which costs an extra pass over the data.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write ``df`` as a Parquet table; return the row count observed while writing."""
    observation = Observation("parquet_write")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(observation.get["rows"])
