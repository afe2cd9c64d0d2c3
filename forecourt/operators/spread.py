"""Means, standard deviations and z-scores of prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import mean_money

# Floating-point tolerance in roubles, so a price exactly on the threshold is not an outlier.
_EPSILON = 1e-8


def compute_price_stats(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute summary statistics of `price_rub` per group, or for the whole table.

    Returns `listings_count`, `min_price`, `max_price`, `avg_price` rounded to two decimal places,
    and the unrounded `mean` and sample `stddev`. Sums are exact decimals, so results do not depend
    on partitioning and identical prices give a standard deviation of exactly 0. `weight` optionally
    names a column with the number of listings that each row represents.
    """
    weight_sql = f" * CAST({weight} AS DECIMAL(12,0))" if weight else ""
    totals_df = df.groupBy(*by).agg(
        (F.sum(weight) if weight else F.count("*")).alias("listings_count"),
        F.expr("min(price_rub) AS min_price"),
        F.expr("max(price_rub) AS max_price"),
        F.expr(f"CAST(sum(price_rub{weight_sql}) AS DECIMAL(22,2)) AS total"),
        F.expr(
            f"CAST(sum(price_rub * price_rub{weight_sql}) AS DECIMAL(35,4)) AS squares"
        ),
    )
    # Centre the squares on the rounded mean in decimal to avoid catastrophic cancellation in doubles.
    residual_sql = "CAST(total - listings_count * avg_price AS DECIMAL(14,2))"
    centred_squares_sql = f"double(squares - avg_price * (total + {residual_sql})) - pow({residual_sql}, 2) / listings_count"
    return totals_df.withColumn(
        "avg_price", mean_money(F.col("total"), F.col("listings_count"))
    ).selectExpr(
        *by,
        "listings_count",
        "min_price",
        "max_price",
        "avg_price",
        "double(try_divide(total, listings_count)) AS mean",
        f"IF(listings_count > 1, sqrt(({centred_squares_sql}) / (listings_count - 1)), NULL) AS stddev",
    )


def as_scalar(single_row_df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery, usable without a join."""
    return single_row_df.select(F.struct(*single_row_df.columns)).scalar()


def z_score(price: Column, mean: Column, stddev: Column) -> Column:
    """Return the signed z-score of a price, or null if `stddev` is 0 or null."""
    return F.try_divide(price - mean, stddev)


def is_outlier(
    price: Column, mean: Column, stddev: Column, threshold: float = 2
) -> Column:
    """Check whether a price is strictly more than `threshold` standard deviations from the mean."""
    return (
        stddev.isNotNull()
        & (stddev > 0)
        & (F.abs(price - mean) > stddev * threshold + _EPSILON)
    )
