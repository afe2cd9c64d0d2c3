"""Join per-group aggregates back to their rows, salting hot keys to handle data skew."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import (
    freeing_shuffles,
    shuffle_hash_join,
    num_shuffle_partitions,
)
from forecourt.sources.scratch import materialize_with_metrics

# A key is salted once it has more than 1 / _PARTS_PER_TASK of an average task's rows.
_PARTS_PER_TASK = 4


def group_size() -> Column:
    """Return the row count aggregate required by `SkewAwareGroups`."""
    return F.count("*").alias("group_size")


class SkewAwareGroups:
    """A materialized `table` with one row per key and that key's row count in `group_size`.

    Keys must be fixed-width and non-null. The counts identify the `hot` keys without another scan
    of the rows. Only the hot keys are broadcast, and there are always fewer than four per task.
    """

    def __init__(self, table: DataFrame, *key: str):
        spark, self.key = table.sparkSession, list(key)
        with freeing_shuffles(spark):
            self.table, metrics = materialize_with_metrics(
                table, rows=F.sum("group_size")
            )
        rows_per_split = math.ceil(
            (metrics["rows"] or 1) / (_PARTS_PER_TASK * num_shuffle_partitions(spark))
        )
        self._splits = F.ceil(F.col("group_size") / rows_per_split).cast("int")
        hot_groups = self.table.filter(F.col("group_size") > rows_per_split)
        self.hot = F.broadcast(hot_groups.select(*key, self._splits.alias("splits")))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to `df`, salting hot keys; `how` is inner, left, semi or anti."""
        # Derive the salt from the row's content so partitioning is deterministic across task retries.
        salt = F.coalesce(F.pmod(F.hash(*df.columns), "splits"), F.lit(0))
        salted = (
            df.join(self.hot, self.key, "left").withColumn("salt", salt).drop("splits")
        )
        replicated = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), self._splits - 1))
        )
        return shuffle_hash_join(salted, replicated, [*self.key, "salt"], how).drop(
            "salt"
        )
