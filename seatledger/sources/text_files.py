"""Reading comma-separated text files directly.

``read_delimited_text`` is the file-based counterpart of the upload parsers: it
reads every line of the files under ``path``, takes each file's first line as its
header, drops lines equal to it (after trimming) and blank lines, splits at every comma
with quotes meaning nothing, trims the fields and keeps ids as text.  Lines with too few
fields go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.functions.text import strip_ws
from seatledger.operators.skew import balanced_join
from seatledger.sources.upload_lines import BLANK, DATA, HEADER, Ingested, parse_plain_lines


def read_delimited_text(spark: SparkSession, path: str, columns: list[str]) -> Ingested:
    """Typed text rows, quarantined short lines and line counts for files under ``path``."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), "value",
        strip_ws("value").alias("_trimmed"),
        (F.col("_metadata.file_block_start") == 0).alias("_opens"),
        F.monotonically_increasing_id().alias("_n"))
    # A file's first line is the first one read from the part that opens the file.
    headers = lines.where("_opens").groupBy("source_file").agg(
        F.min_by("_trimmed", "_n").alias("_header"))
    kind = (F.when(F.col("_trimmed") == F.col("_header"), F.lit(HEADER))
            .when(F.col("_trimmed") == F.lit(""), F.lit(BLANK))
            .otherwise(F.lit(DATA)))
    return parse_plain_lines(balanced_join(lines, headers, "source_file").select(
        "source_file", F.lit(None).cast("int").alias("line_no"), "value", kind.alias("kind")),
        columns)
