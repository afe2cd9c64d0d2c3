"""Skew-tolerant joins of per-key aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from forecourt.sources.scratch import materialize, materialize_with_metrics

# Session config key for the maximum size of a broadcast lookup, in uncompressed bytes.
BROADCAST_LIMIT = "spark.forecourt.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Size of one Bloom filter row (a word index and its 64 bits), as estimated by `_max_size_sql`.
_FILTER_ROW_BYTES = 32

# A key is salted once its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.25


def _max_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for an upper bound on a value's size in a row, in bytes."""
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _max_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_size_sql = _max_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_size_sql}), 0)"
    return "16L"


class Lookup:
    """A materialized lookup table that is broadcast only if its measured size is within the limit.

    Otherwise both sides are shuffled, and each hot key is salted in proportion to its row count.
    Joins are null-safe: filter null keys out of the table if they should not match.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **metrics: Column):
        """Materialize `table` and evaluate any table-level `metrics` into `self.totals`."""
        self.on = list(on)
        row_size_sql = " + ".join(
            _max_size_sql(f"`{field.name}`", field.dataType) for field in table.schema
        )
        self.table, self.totals = materialize_with_metrics(
            table, bytes=F.expr(f"sum({row_size_sql})"), **metrics
        )
        limit_bytes = table.sparkSession.conf.get(
            BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT)
        )
        self.is_small = (self.totals["bytes"] or 0) <= int(limit_bytes)
        self._filter_words = max(int(limit_bytes) // _FILTER_ROW_BYTES, 1)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to matching rows without shuffling it; false positives are possible.

        Uses a single-hash Bloom filter that fits the broadcast limit regardless of table size.
        Join keys are hashed, so they must have the same types on both sides.
        """
        key_hash = F.xxhash64(*self.on)
        word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(self._filter_words))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        bloom_filter = self.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to `df`; `how` is inner, left, left_semi or left_anti."""
        join_key = F.struct(*self.on)
        left = df.withColumn("_key", join_key)
        right = self.table.withColumn("_key", join_key).drop(*self.on)
        if self.is_small:
            return left.join(F.broadcast(right), "_key", how).drop("_key")
        return _salted_join(left, right, how).drop("_key")


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a single-use lookup table to `df`; see `Lookup`."""
    return Lookup(table, on).attach(df, how)


def _salted_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    hot_keys = F.broadcast(_find_hot_keys(left))
    num_splits = F.coalesce("_splits", F.lit(1))

    def with_split_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64("_key")).join(
            hot_keys, "_hash", "left"
        )

    # Derive the salt from the row's content so it stays deterministic when a task is recomputed.
    salt = F.when(
        F.col("_splits") > 1, F.pmod(F.hash(*left.columns), num_splits)
    ).otherwise(0)
    left = with_split_counts(left).withColumn("_salt", salt).drop("_splits")
    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    right = with_split_counts(right).withColumn("_salt", all_salts).drop("_splits")
    # Force a sort-merge join: the table is too large to broadcast, even if it compresses well.
    return left.join(right.hint("merge"), ["_hash", "_salt", "_key"], how).drop(
        "_hash", "_salt"
    )


def _find_hot_keys(df: DataFrame) -> DataFrame:
    """Return hot key hashes and split counts. There are at most four keys per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(F.xxhash64("_key").alias("_hash")).count()
    rows_per_split = F.ceil(
        key_counts.agg(F.sum("count")).scalar()
        * _HOT_KEY_PARTITION_FRACTION
        / num_partitions
    )
    num_splits = F.ceil(F.col("count") / rows_per_split).cast("int").alias("_splits")
    return materialize(key_counts.select("_hash", num_splits).filter("_splits > 1"))
