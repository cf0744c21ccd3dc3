"""Shared pieces of the DuckDB SQL that states what several jobs return.

The SQL constants beside each job state its result: the test suite runs them
in DuckDB over the same Parquet tables and compares the rows with the Spark job.
"""

from seatledger.functions.text import UNICODE_WHITESPACE

# The Unicode white space set as a DuckDB character list, for trim(x, chars).
WS_CHARS = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)


def strip_sql(expr: str) -> str:
    """DuckDB expression removing Unicode white space at both ends."""
    return f"trim({expr}, {WS_CHARS})"


def cents_sql(expr: str) -> str:
    return f"CAST(round({expr} * 100) AS BIGINT)"


def amount_sql(cents_expr: str) -> str:
    return f"CAST(CAST({cents_expr} AS BIGINT) AS DOUBLE) / 100"


def utc_date_sql(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / 86400000000) AS INTEGER))"


def md5_prefix_sql(expr: str, seed: int = 42) -> str:
    return f"substr(md5('{seed}:' || CAST({expr} AS VARCHAR)), 1, 8)"


# Trimmed views of the roster tables, used by the contact-tracing SQL.
ATTENDEES_TRIMMED = (
    f"(SELECT {strip_sql('pi_id')} AS pi_id, {strip_sql('pi_name')} AS pi_name, "
    f"{strip_sql('pi_table')} AS pi_table, {strip_sql('pi_test')} AS pi_test FROM attendees)"
)
SEATING_TRIMMED = (
    f"(SELECT {strip_sql('pi_id')} AS pi_id, {strip_sql('pi_name')} AS pi_name, "
    f"{strip_sql('pi_table')} AS pi_table FROM seating)"
)
REPORTS_TRIMMED = (
    f"(SELECT {strip_sql('pi_id')} AS pi_id, {strip_sql('pi_test')} AS pi_test, "
    f"reported_at, received_at FROM reports)"
)
