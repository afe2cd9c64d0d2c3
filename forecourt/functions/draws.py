"""Deterministic random values hashed from a row's key, stable across retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int(
    key: Column, seed: int, tag: str, low: Column | int, high: Column | int
) -> Column:
    """Return a uniform integer in [`low`, `high`]. Each `tag` gives an independent sample."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (bits % (high - low + 1) + low).cast("int")


def random_choice(key: Column, seed: int, tag: str, values: Sequence[str]) -> Column:
    """Sample one of `values`; repeat a value to increase its weight."""
    return F.element_at(F.lit(list(values)), random_int(key, seed, tag, 1, len(values)))
