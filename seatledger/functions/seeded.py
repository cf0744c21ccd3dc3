"""Reproducible random values derived from a row key, for generating tables in parallel.

A single sequential random stream cannot be split across executors, so every
value here is a pure function of (seed, salt, key): the same row gets the same
value on any number of partitions and in any order.  Draws come from hex digits of
an MD5 or SHA-512 digest of '<seed>:<salt>:<key>'; use a different salt per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII letters, lower case then upper case.
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TWO_TO_32 = float(2 ** 32)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(seed: int, salt: str, key: Column) -> Column:
    return F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))


def seeded_fraction(key: str | Column, seed: int, salt: str) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<salt>:<key>')."""
    bits = F.conv(F.substring(F.md5(_text(seed, salt, _col(key))), 1, 8), 16, 10).cast("double")
    return bits / F.lit(_TWO_TO_32)


def seeded_uniform(key: str | Column, low: float, high: float, seed: int, salt: str,
                   integer: bool = False) -> Column:
    """Uniform draw: an integer in [low, high] (both ends) or a real in [low, high)."""
    u = seeded_fraction(key, seed, salt)
    if integer:
        return (F.floor(F.lit(low) + u * F.lit(high - low + 1))).cast("long")
    return F.lit(float(low)) + u * F.lit(float(high - low))


def seeded_string(key: str | Column, alphabet: str, min_len: int, max_len: int, seed: int,
                  salt: str) -> Column:
    """Random text of ``min_len``..``max_len`` characters drawn from ``alphabet``.

    Character i takes one byte of a SHA-512 digest of '<seed>:<salt>:<key>:<i div 64>'
    modulo the alphabet size, so one digest serves 64 characters.
    """
    k = _col(key)
    length = seeded_uniform(k, min_len, max_len, seed, f"{salt}:len", integer=True)
    size = len(alphabet)

    def char(i: Column) -> Column:
        block = F.sha2(F.concat(_text(seed, salt, k), F.lit(":"),
                                F.floor(i / F.lit(64)).cast("string")), 512)
        byte = F.conv(F.substring(block, (i % F.lit(64)) * F.lit(2) + F.lit(1), 2), 16, 10)
        return F.substring(F.lit(alphabet), byte.cast("int") % F.lit(size) + F.lit(1), 1)

    indexes = F.sequence(F.lit(0), length.cast("int") - F.lit(1))
    return F.when(length > 0, F.array_join(F.transform(indexes, char), "")).otherwise(F.lit(""))
