"""Hash-based row assignment that does not depend on partitioning.

``randomSplit`` draws per partition, so the same rows split differently on a
different number of partitions.  These expressions derive the side or fold of a
row from its key alone, so every run and every engine agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row trains when the first 8 hex digits of its hash sort below this value,
# which is 80% of the range 00000000..ffffffff (0xcccccccd / 2**32).
TRAIN_BELOW = "cccccccd"
DEFAULT_SEED = 42


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_hash_prefix(key: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """First 8 lower-case hex digits of md5('<seed>:<key as decimal text>')."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.substring(F.md5(text), 1, 8)


def split_side(key: str | Column, seed: int = DEFAULT_SEED,
               train_below: str = TRAIN_BELOW) -> Column:
    """'train' or 'test' for a key."""
    return F.when(key_hash_prefix(key, seed) < F.lit(train_below), F.lit("train")) \
        .otherwise(F.lit("test"))


def hash_fold(key: str | Column, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """The 32-bit hash prefix read as a number, modulo ``folds``."""
    number = F.conv(key_hash_prefix(key, seed), 16, 10).cast("long")
    return (number % F.lit(folds)).cast("int")
