"""Exact price quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory, so this module
uses two passes instead. The first counts each group's rows per price band to find the bands that
contain the quantile positions. The second counts rows per price and sorts only those target bands.
Rows in other bands are filtered out before aggregation, using a broadcast join on the target bands
or, if those are too large to broadcast, a Bloom filter.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import mean_money, price_band, to_money
from forecourt.operators.joins import Lookup

# Fractions are fixed-point with four decimal places, so positions use integer arithmetic.
_POSITION_SCALE = 10_000


def price_summary(
    df: DataFrame,
    by: Sequence[str],
    *,
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's `listings_count` and mean, median, min and max `price_rub`.

    Prices are rounded to two decimal places. See `price_quantiles` for `weight` and `sums`.
    """
    summary = price_quantiles(df, by, {"median_price": 0.5}, weight=weight, sums=sums)
    return summary.withColumn("median_price", to_money(F.col("median_price")))


def price_quantiles(
    df: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, float],
    *,
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute continuous `price_rub` quantiles per group as exact decimals, named by `fractions`.

    The result also has `listings_count`, `avg_price`, `min_price`, `max_price` and the total of
    each column in `sums`. `weight` optionally names a column with the number of listings that each
    row represents. `df` is scanned twice.
    """
    positions = {
        name: _quantile_position(fraction) for name, fraction in fractions.items()
    }
    band_predicates = [
        _contains_row(index)
        for pos in positions.values()
        for index in _bounding_rows(pos)
    ]
    target_bands = Lookup(
        _aggregate_price_bands(df, by, weight, sums)
        .filter(reduce(or_, band_predicates))
        .drop("held"),
        ["band"],
    )

    banded_df = df.withColumn(
        "band", F.struct(*by, price_band(F.col("price_rub")).alias("number"))
    )
    listing_count = _weighted_count(weight).alias("held")
    if target_bands.is_small:
        price_counts = (
            target_bands.attach(banded_df)
            .groupBy(*target_bands.table.columns, "price_rub")
            .agg(listing_count)
        )
    else:
        candidate_counts = (
            target_bands.candidates(banded_df)
            .groupBy("band", "price_rub")
            .agg(listing_count)
        )
        price_counts = candidate_counts.join(target_bands.table.hint("merge"), "band")
    running_count = F.sum("held").over(Window.partitionBy("band").orderBy("price_rub"))
    offset_df = price_counts.withColumn(
        "cheaper", F.col("cheaper") + running_count - F.col("held")
    )
    quantiles = [_interpolate_price(pos).alias(name) for name, pos in positions.items()]
    quantiles_df = (
        offset_df.select("band.*", "*").groupBy(*by, "figures").agg(*quantiles)
    )
    return quantiles_df.select(*by, "figures.*", *fractions)


def _quantile_position(fraction: float) -> Column:
    """Return a quantile's zero-based position in its sorted group, scaled by `_POSITION_SCALE`."""
    return (F.col("figures.listings_count") - 1) * round(fraction * _POSITION_SCALE)


def _bounding_rows(position: Column) -> list[Column]:
    """Return the floor and ceiling row indices of a scaled position."""
    return [
        F.call_function("div", pos, F.lit(_POSITION_SCALE))
        for pos in (position, position + (_POSITION_SCALE - 1))
    ]


def _interpolate_price(position: Column) -> Column:
    """Build an aggregate that linearly interpolates the price between a position's bounding rows."""
    low, high = (
        F.max(F.when(_contains_row(index), F.col("price_rub")))
        for index in _bounding_rows(position)
    )
    return low + (high - low) * (position % _POSITION_SCALE / _POSITION_SCALE).cast(
        "decimal(5,4)"
    )


def _contains_row(row_index: Column) -> Column:
    """Check whether `row_index` falls within the `held` rows starting at offset `cheaper`."""
    return (row_index - F.col("cheaper")).between(0, F.col("held") - 1)


def _weighted_count(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")


def _aggregate_price_bands(
    df: DataFrame, by: Sequence[str], weight: str | None, sums: Sequence[str]
) -> DataFrame:
    """Compute each price band's count (`held`), offset (`cheaper`) and group stats (`figures`)."""
    price = F.col("price_rub")
    total_price = (
        F.sum(price * F.col(weight)).cast("decimal(22,2)") if weight else F.sum(price)
    )
    band_stats = df.groupBy(*by, price_band(price).alias("number")).agg(
        _weighted_count(weight).alias("held"),
        total_price.alias("amount"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        *[F.sum(name).alias(name) for name in sums],
    )
    running_window = Window.partitionBy(*by).orderBy("number")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_count = F.sum("held").over(group_window)
    group_stats = F.struct(
        group_count.alias("listings_count"),
        mean_money(F.sum("amount").over(group_window), group_count).alias("avg_price"),
        F.min("min_price").over(group_window).alias("min_price"),
        F.max("max_price").over(group_window).alias("max_price"),
        *[F.sum(name).over(group_window).alias(name) for name in sums],
    )
    return band_stats.select(
        F.struct(*by, "number").alias("band"),
        "held",
        (F.sum("held").over(running_window) - F.col("held")).alias("cheaper"),
        group_stats.alias("figures"),
    )
