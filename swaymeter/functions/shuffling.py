"""Seeded random ordering based on row identifiers and independent of partitioning."""

from hashlib import md5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, substring

from swaymeter.study import SEED

BUCKET_DIGITS = 3


def shuffle_key(*id_cols: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom sort key: the MD5 hex digest of the seed and ID columns, joined by colons."""
    return F.md5(concat_ws(":", lit(seed), *id_cols))


def shuffle_bucket(key_col: str) -> Column:
    """Map a shuffle key to one of 4,096 uniformly distributed buckets that preserve key order."""
    return substring(key_col, 1, BUCKET_DIGITS)


def sort_by_shuffle_key(numbers: range, seed: int = SEED) -> list[int]:
    """Return the numbers sorted by :func:`shuffle_key`."""
    return sorted(
        numbers,
        key=lambda number: md5(
            f"{seed}:{number}".encode(), usedforsecurity=False
        ).hexdigest(),
    )
