"""Standard market-wide reports: price rankings, cities, outliers and seller types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.etl.mart import price_metrics
from forecourt.functions.money import mean_money, mean_whole, percentage, price_band
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import with_preceding_aggregates, with_rank
from forecourt.operators.spread import (
    as_scalar,
    is_outlier,
    compute_price_stats,
    z_score,
)
from forecourt.sources.scratch import materialize

_DISPLAY_COLUMNS = ("id", "title", "price_rub", "mileage_km", "city")


def price_position_columns(count: Column, mean: Column) -> dict[str, Column]:
    """Build columns for a ranked listing's percentile in `count` rows and deviation from `mean`."""
    percentile = F.try_divide(F.col("price_rank") - 1, count - 1)
    return {
        "price_percentile": F.coalesce(percentile, F.lit(0.0)),
        "deviation_from_avg": F.col("price_rub") - mean,
    }


def _with_market_position(ranked: DataFrame, ods: DataFrame) -> DataFrame:
    stats = as_scalar(compute_price_stats(ods).select("listings_count", "mean"))
    return ranked.withColumns(
        price_position_columns(stats["listings_count"], stats["mean"])
    )


def cheapest_listings(ods: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` cheapest listings with their market position, breaking ties by lowest id.

    The top `k` include every listing cheaper than any of them, so ranking only these rows is exact.
    """
    cheapest = ods.select(*_DISPLAY_COLUMNS).orderBy("price_rub", "id").limit(k)
    ranked = cheapest.withColumn(
        "price_rank", F.rank().over(Window.orderBy("price_rub")).cast("long")
    )
    return _with_market_position(ranked, ods).orderBy("price_rub", "id")


def price_ranking(ods: DataFrame) -> DataFrame:
    """Compute each listing's exact price rank, percentile and deviation from the market mean.

    Ranks distinct prices rather than listings, so a frequent price is sorted only once.
    """
    prices = with_preceding_aggregates(
        ods.groupBy("price_rub").count(),
        {"cheaper": "count"},
        order_by=["price_rub"],
        band=price_band(F.col("price_rub")),
    )
    ranks = prices.selectExpr("price_rub", "cheaper + 1 AS price_rank")
    return _with_market_position(
        join_lookup(ods.select("id", "price_rub"), ranks, ["price_rub"]), ods
    )


def city_stats(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate listing count, mean price and mean mileage per city within each `by` group."""
    count = F.count("*")
    return listings.groupBy(*by, "city").agg(
        count.alias("listings_count"),
        mean_money(F.sum("price_rub"), count).alias("avg_price"),
        mean_whole(F.sum("mileage_km"), count).alias("avg_mileage"),
    )


def with_descending_price_rank(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `price_rank` by rounded `avg_price`. City is free text, so cardinality may be high."""
    band = -price_band(F.col("avg_price"))
    return with_rank(
        groups, "price_rank", order_by=[F.desc("avg_price")], band=band, by=by
    )


def city_report(ods: DataFrame) -> DataFrame:
    """Return per-city stats with market share and price rank, by descending listing count."""
    cities = materialize(city_stats(ods))
    share = percentage(
        F.col("listings_count"), cities.agg(F.sum("listings_count")).scalar()
    )
    ranked = with_descending_price_rank(cities.withColumn("market_share", share))
    return ranked.orderBy(F.desc("listings_count"), F.asc_nulls_last("city"))


def price_outliers(ods: DataFrame, threshold: float = 2) -> DataFrame:
    """Return listings whose absolute price z-score exceeds `threshold`, most extreme first."""
    stats = as_scalar(compute_price_stats(ods).select("mean", "stddev"))
    z_score_args = (F.col("price_rub"), stats["mean"], stats["stddev"])
    outliers = ods.filter(is_outlier(*z_score_args, threshold))
    scored = outliers.select(*_DISPLAY_COLUMNS, z_score(*z_score_args).alias("z_score"))
    ordered = scored.orderBy(F.abs("z_score").desc(), "id")
    return ordered.withColumn("z_score", F.col("z_score").cast("decimal(10,2)"))


def seller_comparison(ods: DataFrame) -> DataFrame:
    """Return price and mileage metrics per seller type, ordered by descending mean price."""
    metrics = price_metrics(ods, ["seller_type"]).selectExpr(
        "seller_type",
        "listings_count",
        "avg_price",
        "median_price",
        "min_price",
        "max_price",
        "avg_mileage_km AS avg_mileage",
    )
    return metrics.orderBy(F.desc("avg_price"), F.asc_nulls_last("seller_type"))
