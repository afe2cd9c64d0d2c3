"""Row numbers, ranks, running totals and neighbours without sorting a whole group in one task.

Rows are split into bands, which are contiguous ranges of the sort order. Each band is sorted
independently, and its offset from the preceding bands comes from a summary with one row per band.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize

Order = Sequence[Column | str]

# Low bits of `monotonically_increasing_id` that hold the row index; the rest hold the partition ID.
_SLOT_BITS = 33

# Up to this rank, Spark applies a per-group limit before the shuffle as well as after it.
MAP_SIDE_LIMIT = 1000


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


def in_sorted_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `_range` and row index `_slot`.

    Spark resamples range boundaries for every job, so the result is materialized to fix them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _SLOT_BITS) - 1)
    return materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_slot": row_index})
    )


def with_row_id(
    df: DataFrame, order_by: Order, name: str = "id", start: int = 1
) -> DataFrame:
    """Add consecutive row IDs in the given order."""
    partitioned_df = in_sorted_ranges(df, order_by)
    row_counts = dict(
        partitioned_df.groupBy("_range").count().collect()
    )  # One row per shuffle partition.
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    row_id = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _slot"
    )
    return partitioned_df.withColumn(name, row_id).drop("_range", "_slot")


def _with_band_offsets(
    df: DataFrame,
    value_cols: Mapping[str, Column | str],
    by: Sequence[str],
    band: Column,
    fold: MergeableAggregate,
) -> DataFrame:
    """Add `_band` and, for each of `value_cols`, its aggregate over the group's preceding bands."""
    banded_df = df.withColumn("_band", F.struct(*by, band.alias("_number")))
    preceding_window = (
        Window.partitionBy(*[f"_band.{key}" for key in by])
        .orderBy("_band._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = banded_df.groupBy("_band").agg(
        *[fold.aggregate(value).alias(name) for name, value in value_cols.items()]
    )
    offsets = offsets.withColumns(
        {name: fold.aggregate(name).over(preceding_window) for name in value_cols}
    )
    return banded_df.join(offsets, "_band")


def with_preceding_aggregates(
    df: DataFrame,
    value_cols: Mapping[str, Column | str],
    *,
    order_by: Order,
    band: Column,
    by: Sequence[str] = (),
    fold: MergeableAggregate = SUM,
) -> DataFrame:
    """Add running aggregates over each group's preceding rows, excluding the current row.

    `value_cols` maps output names to the columns to aggregate. `order_by` must be unique within a
    group, and `band` must be non-decreasing in that order.
    """
    band_window = (
        Window.partitionBy("_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        name: fold.merge(F.col(name), fold.aggregate(value).over(band_window))
        for name, value in value_cols.items()
    }
    return (
        _with_band_offsets(df, value_cols, by, band, fold)
        .withColumns(running_aggs)
        .drop("_band")
    )


def with_rank(
    df: DataFrame, name: str, *, order_by: Order, band: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the rows of each group from 1; ties share a rank and leave a gap.

    `band` must be non-decreasing in `order_by` order, and must be equal for ties.
    """
    rank_in_band = F.rank().over(Window.partitionBy("_band").orderBy(*order_by))
    offset_df = _with_band_offsets(df, {name: F.lit(1)}, by, band, SUM)
    return offset_df.withColumn(name, F.zeroifnull(name) + rank_in_band).drop("_band")


def with_neighbours(
    df: DataFrame,
    name: str,
    value_col: str,
    k: int,
    *,
    order_by: Order,
    band: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Collect `value_col` into the array `name` from each row and the `k` rows on either side.

    Neighbours come from the same group. `order_by` must be unique within a group, and `band` must
    be non-decreasing in that order. Interior rows find their neighbours within their own band. The
    few rows near band boundaries are handled in one extra window partition per group.
    """
    band_window = Window.partitionBy(*by, "_band").orderBy(*order_by)
    full_band_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumn("_band", band).withColumns(
        {
            "_place": F.row_number().over(band_window),
            "_size": F.count("*").over(full_band_window),
        }
    )
    boundary_distance = F.least("_place", F.col("_size") + 1 - F.col("_place"))
    boundary_flags = F.array(
        F.when(F.col("_size") > 2 * k, False), F.when(boundary_distance <= 2 * k, True)
    )
    neighbour_window = Window.partitionBy(
        *by, F.when(~F.col("_at_ends"), F.col("_band"))
    ).orderBy(*order_by)
    return (
        numbered_df.withColumn("_at_ends", F.explode(boundary_flags))
        .filter(F.col("_at_ends").isNotNull())
        .withColumn(
            name, F.collect_list(value_col).over(neighbour_window.rowsBetween(-k, k))
        )
        .filter(F.col("_at_ends") == (boundary_distance <= k))
        .select(*df.columns, name)
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the top `k` rows per group, ranked in column `name`. `order_by` must break all ties."""
    if k <= MAP_SIDE_LIMIT:
        ranked_df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        partitioned_df = in_sorted_ranges(df, [*by, *order_by])
        ranked_df = with_rank(
            partitioned_df, name, order_by=["_slot"], band=F.col("_range"), by=by
        )
    return ranked_df.filter(F.col(name) <= k).drop("_range", "_slot")


def first_per_group(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group. Each map task shuffles at most one row per group."""
    return top_per_group(df, by, order_by, 1, "_place").drop("_place")
