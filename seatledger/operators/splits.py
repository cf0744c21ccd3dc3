"""Train/test splits: keyed and reproducible when a key exists, random otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.hashing import DEFAULT_SEED, key_hash_prefix


def train_test_split(df: DataFrame, weights: tuple[float, ...] = (0.8, 0.2),
                     seed: int = DEFAULT_SEED, key: str | None = None) -> list[DataFrame]:
    """Disjoint parts of ``df`` in proportion to ``weights``.

    With a ``key`` a row's part comes from the first 32 bits of the MD5 of
    '<seed>:<key>', so rows sharing a key stay together and the split is the same on
    any partitioning.  Without one, Spark's ``randomSplit`` is used, whose parts
    depend on the partitioning of ``df``.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    position = F.conv(key_hash_prefix(key, seed), 16, 10).cast("double") / F.lit(2.0 ** 32)
    parts, low = [], 0.0
    for i, weight in enumerate(weights):
        high = low + weight / total
        upper = position < F.lit(high) if i < len(weights) - 1 else F.lit(True)
        parts.append(df.where((position >= F.lit(low)) & upper))
        low = high
    return parts
