"""Shared helpers for corpus operators: text normalization, document keys and materialization."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def single_spaced(text: Column | str) -> Column:
    """Collapse whitespace and trim. Most texts are already normalized and skip the regex."""
    needs_normalizing = reduce(
        or_, [F.contains(text, F.lit(sep)) for sep in [*"\n\t\v\f\r", "  "]]
    )
    normalized = F.regexp_replace(
        text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )
    return F.trim(F.coalesce(F.when(needs_normalizing, normalized), text))


def document_key() -> Column:
    """Build `doc`, a sort and join key that works even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "doc"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage to survive executor loss, and delete its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_hash_join(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Hash join with `lookup` (one row per key) as the build side, so `df` needs no costly sort.

    Use `groups.SkewAwareGroups` instead if many documents may share a join key.
    """
    return df.join(lookup.hint("shuffle_hash"), key, how)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in `TOKENIZER_DIR`, which must exist on every node."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
