"""Read the input tables from a folder of Parquet files with their explicit schemas, or query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger import schemas


#: Views that queries may use besides the tables: the purchases of at most 100.00.
VIEWS = {"T1": "SELECT * FROM purchases WHERE TransTotal <= 100.0D"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def sql_over_tables(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    """The result of an SQL ``query`` in which the tables and ``VIEWS`` go by their names.

    The names are views of a session of their own, so views of the caller's session are
    neither seen nor replaced.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in schemas.TABLES:
        if path_exists(session, table_path(tables_dir, name)):
            read_table(session, tables_dir, name).createOrReplaceTempView(name)
    for name, view in VIEWS.items():
        if session.catalog.tableExists("purchases"):
            session.sql(view).createOrReplaceTempView(name)
    return session.sql(query)
