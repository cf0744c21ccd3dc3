"""Exact de-duplication of whole texts, with no task holding a large group of copies.

Copies are combined in three steps. Each map task first combines the copies it reads;
what is left is grouped by digest, text and a salt taken from the document id, so that
a text held by a third of all documents is spread over ``salts`` groups; the winners of
the salts are then combined globally. These steps group by the normalised text itself.
Documents are then matched with their groups by the SHA-256 digest alone, so the result
relies on no two different texts sharing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm.tables import ascii_lower, id_and_text, read_input, stored


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A to Z only; a null text counts as
    empty. Of equal texts the row with the largest id stays (``keep_id``). If that very id
    occurs on several equal rows, one of them stays. A null id is smaller than any other.
    An empty table gives an empty result.
    """
    texts = id_and_text(documents, id_col, text_col).withColumn("text", ascii_lower("text"))
    digested = texts.withColumn("text_sha256", F.sha2("text", 256))
    salted = digested.groupBy(
        "text_sha256", "text",
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    ).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    # Both sides of the join are plain shuffles, so a text with very many copies is split.
    members = digested.groupBy("text_sha256", "doc_id").count()
    joined = members.join(stored(groups.drop("text"), "text-groups"), "text_sha256")
    return joined.select(
        "doc_id", "keep_id", "group_size", "text_sha256",
        F.explode(F.sequence(F.lit(1), "count")).alias("copy"),
    ).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; one row of each group of copies."""
    def document(id_value):
        return F.coalesce(id_value, F.lit(-2**63)).alias("id")

    staying = exact_duplicates(documents, id_col, text_col).where("kept").select(
        document(F.col("doc_id")), "text_sha256")
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = documents.select(document(F.col(id_col).cast("long")),
                            F.sha2(text, 256).alias("text_sha256"),
                            F.struct("*").alias("row"))
    keys = ["id", "text_sha256"]
    return rows.join(staying, keys, "left_semi").dropDuplicates(keys).select("row.*")


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_duplicates(read_input(spark, tables_dir, "documents"))


#: What :func:`exact_dedup` returns, for tables without repeated document ids.
EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""
