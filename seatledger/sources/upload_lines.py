"""Parsing uploaded CSV files that arrive as one table row per text line.

An upload is a set of files; each row of ``upload_lines`` holds one line with its
``source_file`` and ``line_no``.  Line 1 of each file is its header, and every line
equal to it after trimming (headers repeated mid-file) is dropped along with blank
lines.  Two parsers turn the remaining lines into typed rows:

* ``split_plain`` splits at every comma (quotes mean nothing) and trims each
  field, for the roster and report files;
* ``split_quoted`` reads RFC 4180 style fields (a field wrapped in double quotes
  may hold commas, and a doubled quote inside it is one quote), for the customer
  and purchase files.

Both are Spark SQL expressions (regular expressions and array functions), so the
parse runs in the JVM with no Python workers.  Finding each file's header is a
join on ``source_file`` against one row per file; adaptive execution splits the
partition of a very large file and broadcasts the header table when it is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seatledger.functions.text import UNICODE_WHITESPACE, field, split_fields, strip_ws
from seatledger.operators.skew import balanced_join

HEADER, BLANK, DATA = "header", "blank", "data"
KEPT = "kept"
#: The kind of a line whose file's header is still on its way (in a stream).
PENDING = "pending"

# One Java regex character class holding every Unicode white space character.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in UNICODE_WHITESPACE) + "]"
# A quoted field ("" inside is one quote; white space may follow the closing quote),
# an unquoted field (not starting with a quote, no comma), or an empty field.
_QUOTED = '"(?:[^"]|"")*+"' + _WS_CLASS + "*+"
_FIELD = f"(?:{_QUOTED}|[^,\"][^,]*+|)"
VALID_QUOTED_LINE = f"^{_FIELD}(?:,{_FIELD})*+$"
# Each field, found between a line start or comma and the next comma or line end.
QUOTED_TOKEN = f"(?<=^|,)({_QUOTED}|[^,\"][^,]*+|)(?=,|$)"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


@dataclass
class Ingested:
    """Parsed upload lines, each with its ``outcome``.

    ``lines`` holds ``source_file, line_no``, the typed ``columns`` (null unless the line is
    kept), ``raw_line`` (null if it is kept) and ``outcome``: 'kept', the reason for the
    quarantine, or the kind of a line that is not data.
    """

    lines: DataFrame
    columns: list[str]

    @property
    def rows(self) -> DataFrame:
        """The typed rows of the lines that were kept."""
        return self.lines.where(_is(KEPT)).select("source_file", "line_no", *self.columns)

    @property
    def quarantine(self) -> DataFrame:
        """Lines that could not be read, with their raw text and the reason."""
        return self.lines.where(~_is(*NOT_QUARANTINED)).select(
            "source_file", "line_no", F.col("raw_line").alias("value"),
            F.col("outcome").alias("reason"))

    def store(self, path: str) -> tuple[Ingested, dict[str, int]]:
        """Write rows and quarantine to the new folder ``path`` and count all lines.

        Lines are parsed once: the write is partitioned by outcome, and the counts are
        gathered while writing. Returns what was stored, read back, and the counts.
        """
        counts = Observation("upload_lines")
        self.lines.observe(
            counts, F.count(F.lit(1)).alias("lines_read"),
            F.count_if(_is(HEADER, BLANK)).alias("lines_dropped"),
            F.count_if(~_is(*NOT_QUARANTINED)).alias("lines_quarantined"),
            F.count_if(_is(KEPT)).alias("lines_kept"),
        ).where(~_is(HEADER, BLANK)).write.partitionBy("outcome").parquet(path)
        stored = self.lines.sparkSession.read.schema(self.lines.schema).parquet(path)
        return Ingested(stored, self.columns), dict(counts.get)


NOT_QUARANTINED = (KEPT, HEADER, BLANK, PENDING)


def _is(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def files_named(lines: DataFrame, file_name: str) -> DataFrame:
    """Lines of every uploaded file called ``file_name`` (in any batch folder)."""
    return lines.where(F.col("source_file").endswith("/" + file_name))


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's trimmed line 1, as (source_file, _header)."""
    return (lines.where(F.col("line_no") == 1)
            .select("source_file", strip_ws("value").alias("_header")))


def kind_of_line(with_header: DataFrame, wait: bool = False) -> DataFrame:
    """Add ``kind`` to lines that carry their file's ``_header``.

    Lines without one are blank or data, or 'pending' if they are to ``wait`` for it.
    """
    trimmed = strip_ws("value")
    kind = (F.when(F.col("_header").isNull() & F.lit(wait), F.lit(PENDING))
            .when(trimmed == F.col("_header"), F.lit(HEADER))
            .when(trimmed == F.lit(""), F.lit(BLANK))
            .otherwise(F.lit(DATA)))
    return with_header.select("source_file", "line_no", "value", kind.alias("kind"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``: 'header' (equal to the file's trimmed line 1), 'blank' or 'data'."""
    return kind_of_line(balanced_join(lines.select("source_file", "line_no", "value"),
                                    file_headers(lines), "source_file", "left"))


def split_plain(value: str | Column = "value") -> Column:
    """Fields split at every comma, each trimmed of Unicode white space."""
    return F.transform(split_fields(value), lambda f: strip_ws(f))


def _unquote(token: Column) -> Column:
    """A raw field token as its value: quotes removed and un-doubled, empty as null."""
    closed = F.regexp_replace(token, _WS_CLASS + "+$", "")
    inner = F.regexp_replace(F.substring(closed, 2, 1 << 30), '"$', "")
    unquoted = F.regexp_replace(inner, '""', '"')
    value = F.when(token.startswith('"'), unquoted).otherwise(token)
    return F.when(value == F.lit(""), F.lit(None)).otherwise(value)


def split_quoted(value: str | Column = "value") -> Column:
    """Fields of a quoted CSV line (null for an empty field); valid lines only."""
    col = F.col(value) if isinstance(value, str) else value
    return F.transform(F.regexp_extract_all(col, F.lit(QUOTED_TOKEN), 1), _unquote)


def quoting_is_valid(value: str | Column = "value") -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.rlike(VALID_QUOTED_LINE)


def parse_integer(text: Column, to: str = "long") -> tuple[Column, Column]:
    """(value, ok) for an integer field after trimming; an empty field is a valid null."""
    t = strip_ws(text)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast(to))
    return value, t.isNull() | (t == F.lit("")) | value.isNotNull()


def parse_decimal(text: Column) -> tuple[Column, Column]:
    """(value, ok) for a decimal number field after trimming, read as a double."""
    t = strip_ws(text)
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return value, t.isNull() | (t == F.lit("")) | value.isNotNull()


def _finish(assessed: DataFrame, values: dict[str, Column]) -> Ingested:
    """Lines assessed with ``_outcome``, with their values or their raw text."""
    kept = F.col("_outcome") == F.lit(KEPT)
    lines = assessed.select(
        "source_file", "line_no", *[F.when(kept, v).alias(name) for name, v in values.items()],
        F.when(~kept, F.col("value")).alias("raw_line"), F.col("_outcome").alias("outcome"))
    return Ingested(lines, list(values))


def ingest_plain(lines: DataFrame, file_name: str, columns: list[str]) -> Ingested:
    """Parse plain comma-separated files into text columns; short lines are quarantined."""
    return parse_plain_lines(classify_lines(files_named(lines, file_name)), columns)


def parse_plain_lines(classified: DataFrame, columns: list[str]) -> Ingested:
    """Split classified lines at every comma into trimmed text ``columns``."""
    assessed = classified.withColumn("_fields", split_plain("value")).withColumn(
        "_outcome",
        F.when(F.col("kind") != F.lit(DATA), F.col("kind"))
         .when(F.size("_fields") >= len(columns), F.lit(KEPT))
         .otherwise(F.lit("short line")))
    values = {name: field(F.col("_fields"), i) for i, name in enumerate(columns)}
    return _finish(assessed, values)


@dataclass
class TypedField:
    name: str
    kind: str  # 'text', 'long', 'int' or 'double'
    required: bool = False  # lines without a value go to quarantine


def ingest_quoted(lines: DataFrame, file_name: str, fields: list[TypedField]) -> Ingested:
    """Parse quoted CSV files into typed columns.

    Lines with broken quoting or a number that does not parse go to quarantine;
    missing trailing fields and empty fields are null, extra fields are ignored,
    and text fields keep their characters exactly.
    """
    return parse_quoted_lines(classify_lines(files_named(lines, file_name)), fields)


def parse_quoted_lines(classified: DataFrame, fields: list[TypedField]) -> Ingested:
    """Parse classified lines of quoted CSV files (see ``ingest_quoted``)."""
    tokens = F.col("_fields")
    values, numbers_ok = {}, F.lit(True)
    for i, spec in enumerate(fields):
        raw = field(tokens, i)
        if spec.kind == "text":
            values[spec.name] = raw
            continue
        if spec.kind == "double":
            value, ok = parse_decimal(raw)
        else:
            value, ok = parse_integer(raw, "long" if spec.kind == "long" else "int")
        values[spec.name] = value
        numbers_ok = numbers_ok & ok
    missing = F.lit(False)
    for spec in fields:
        if spec.required:
            missing = missing | values[spec.name].isNull()
    assessed = (classified
              .withColumn("_valid", quoting_is_valid("value"))
              .withColumn("_fields", F.when(F.col("_valid"), split_quoted("value")))
              .withColumn("_outcome",
                          F.when(F.col("kind") != F.lit(DATA), F.col("kind"))
                           .when(~F.col("_valid"), F.lit("bad quoting"))
                           .when(~numbers_ok, F.lit("bad number"))
                           .when(missing, F.lit("missing value"))
                           .otherwise(F.lit(KEPT))))
    return _finish(assessed, values)
