"""Stored tables whose content can be replaced or extended without touching old files.

A table is a folder. Every load writes its rows into a new folder inside it and then records a
new version: a small file under ``_versions`` that names the data folders the table now
consists of. Readers use the newest version, so they see a load either whole or not at all, and
a load that stopped half-way leaves the table as it was. Nothing is deleted or written over.

A version file can only be created once. If two loads build on the same version, the second
one fails instead of hiding what the first one did.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

LOG = "_versions"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def current_version(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """The newest version's number and data folders; 0 and none for a table not yet written."""
    jvm = spark.sparkContext._jvm
    fs, log = _file_system(spark, f"{table}/{LOG}")
    if not fs.exists(log):
        return 0, []
    files = sorted((status.getPath() for status in fs.listStatus(log)),
                   key=lambda path: path.getName(), reverse=True)
    for file in files:
        stream = fs.open(file)
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        # A writer that was stopped may have left a file without its whole content.
        if text.endswith("\n"):
            return int(file.getName()), [f"{table}/{name}" for name in json.loads(text)]
    return 0, []


def record_version(spark: SparkSession, table: str, folders: list[str], after: int) -> int:
    """Make ``folders`` the content of the table, which must still be at version ``after``."""
    fs, log = _file_system(spark, f"{table}/{LOG}")
    taken = [int(s.getPath().getName()) for s in fs.listStatus(log)] if fs.exists(log) else []
    if current_version(spark, table)[0] != after:
        raise RuntimeError(f"{table} was changed by another load; load again")
    number = max([after, *taken]) + 1
    _, path = _file_system(spark, f"{table}/{LOG}/{number:010d}")
    stream = fs.create(path, False)
    names = [folder.rsplit("/", 1)[1] for folder in folders]
    stream.write(bytearray((json.dumps(names) + "\n").encode()))
    stream.close()
    return number


def new_data_folder(table: str) -> str:
    return f"{table}/data-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, table: str, write: Callable[[DataFrame, str], int]) -> tuple[str, int]:
    """Replace what ``table`` holds by the rows of ``df``; return their folder and number.

    ``write`` stores rows in a new folder and counts them, for example ``write_csv``. ``df`` may
    come from the table itself.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    version, _ = current_version(spark, table)
    folder = new_data_folder(table)
    rows = write(df, folder)
    record_version(spark, table, [folder], version)
    return folder, rows
