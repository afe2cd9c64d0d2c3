"""Exact arithmetic on prices and counts.

Means divide a decimal sum by a count and round once. `avg` on decimals first rounds to six
places, so rounding its result again can be off by a cent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schemas import MONEY

# Valid prices fall into 1,001 bands of this width, each with at most a million distinct prices.
PRICE_BAND_RUB = 10_000


def to_money(amount: Column) -> Column:
    """Round half up to cents."""
    return amount.cast(MONEY)


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return (price * 100).cast("long")


def mean_money(total: Column, count: Column) -> Column:
    """Compute the mean from a decimal total and a count, rounded half up to cents."""
    return to_money(F.try_divide(total, count))


def mean_whole(total: Column, count: Column) -> Column:
    """Compute the mean from an integer total and a count, rounded half up to an integer."""
    return F.round(F.try_divide(total.cast("decimal(20,0)"), count)).cast("int")


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two decimal places."""
    return F.try_divide(count.cast("decimal(20,0)") * 100, total).cast("decimal(5,2)")


def price_band(price: Column) -> Column:
    """Return an order-preserving price bucket, for range partitioning ordered operations."""
    return F.floor(price.cast("long") / PRICE_BAND_RUB)


def format_money(amount: Column) -> Column:
    """Format as whole roubles with comma thousands separators, rounding half to even."""
    return F.format_number(F.bround(amount), 0)
