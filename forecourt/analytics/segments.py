"""Price reports by model, model year, region and seller type.

A segment is the set of listings with the same brand, model and year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.analytics.reports import price_position_columns
from forecourt.functions.money import percentage, to_money
from forecourt.operators.joins import Lookup, join_lookup
from forecourt.operators.ordering import top_per_group
from forecourt.operators.quantiles import price_quantiles, price_summary
from forecourt.operators.spread import is_outlier, compute_price_stats, z_score
from forecourt.schemas import MODEL_KEY, SEGMENT_KEY
from forecourt.sources.scratch import materialize

GUIDE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def cheapest_per_model(ods: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` cheapest listings per brand and model, with their position in that group."""
    join_key = F.struct(*MODEL_KEY).alias("key")
    listings = ods.select("id", *MODEL_KEY, "price_rub", "mileage_km", "city")
    cheapest = top_per_group(listings, MODEL_KEY, ["price_rub", "id"], k).drop("place")
    rank = (
        F.rank().over(Window.partitionBy(*MODEL_KEY).orderBy("price_rub")).cast("long")
    )
    stats = compute_price_stats(ods, MODEL_KEY).select(
        join_key, "listings_count", "mean"
    )
    return (
        cheapest.select("*", rank.alias("price_rank"), join_key)
        .join(stats, "key")
        .withColumns(price_position_columns(F.col("listings_count"), F.col("mean")))
        .drop("key", "listings_count", "mean")
    )


def segment_outliers(ods: DataFrame, threshold: float = 2) -> DataFrame:
    """Return listings priced more than `threshold` standard deviations from their segment mean."""
    stats = (
        compute_price_stats(ods, SEGMENT_KEY)
        .filter("stddev > 0")
        .selectExpr(
            *SEGMENT_KEY,
            "listings_count AS segment_count",
            "avg_price AS segment_avg_price",
            "mean",
            "stddev",
        )
    )
    listings = join_lookup(
        ods.select("id", *SEGMENT_KEY, "price_rub"), stats, SEGMENT_KEY
    )
    z_score_args = (F.col("price_rub"), F.col("mean"), F.col("stddev"))
    outliers = listings.filter(is_outlier(*z_score_args, threshold))
    return outliers.withColumn("z_score", z_score(*z_score_args)).drop("mean", "stddev")


def sigma_clipped_prices(
    ods: DataFrame, threshold: float = 2, iterations: int = 5
) -> DataFrame:
    """Compute price statistics per model after iterative sigma clipping.

    The remaining prices always form a contiguous range, so each iteration needs only the previous
    statistics and one scan of the price counts. `rounds` counts the iterations that removed rows.
    """
    price_counts = materialize(ods.groupBy(*MODEL_KEY, "price_rub").count())
    price = F.col("price_rub")
    is_inlier = price.between(F.col("min_price"), F.col("max_price")) & ~is_outlier(
        price, F.col("mean"), F.col("stddev"), threshold
    )
    stats = compute_price_stats(price_counts, MODEL_KEY, "count").withColumn(
        "sizes", F.array("listings_count")
    )
    for _ in range(iterations):
        inliers = Lookup(stats, MODEL_KEY).attach(price_counts).filter(is_inlier)
        stats = compute_price_stats(inliers, [*MODEL_KEY, "sizes"], "count")
        stats = stats.withColumn(
            "sizes", F.array_union("sizes", F.array("listings_count"))
        )
    return stats.selectExpr(
        *MODEL_KEY,
        "sizes[0] AS listings_count",
        "listings_count AS kept_count",
        "size(sizes) - 1 AS rounds",
        "avg_price",
        "min_price",
        "max_price",
    )


def price_guide(ods: DataFrame) -> DataFrame:
    """Compute each segment's exact price quantiles and its median's ratio to the next year's."""
    quantiles = price_quantiles(ods, SEGMENT_KEY, GUIDE_QUANTILES).select(
        *SEGMENT_KEY,
        "listings_count",
        *[F.col(name).cast("double") for name in GUIDE_QUANTILES],
    )
    next_year_window = Window.partitionBy(*MODEL_KEY).orderBy("year").rangeBetween(1, 1)
    return quantiles.withColumn(
        "value_kept", F.try_divide("p50", F.max("p50").over(next_year_window))
    )


def region_rollup(ods: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up listing count, mean and median price, and market share by city, region and total.

    Cities are joined to `regions` on their trimmed, lowercased names. Unmatched listings are
    grouped under a null region and city.
    """
    city_key = F.lower(F.trim("city")).alias("name")
    city_lookup = regions.groupBy(city_key).agg(
        F.min(F.struct("city", "region")).alias("place")
    )
    price_counts = (
        ods.groupBy("city", "price_rub").count().select(city_key, "price_rub", "count")
    )
    levels = F.expr("""inline(array(
            struct('city' AS level, place.region AS region, place.city AS city),
            struct('region' AS level, place.region AS region, NULL AS city),
            struct('total' AS level, NULL AS region, NULL AS city)))""")
    exploded = price_counts.join(city_lookup, "name", "left").select(
        levels, "price_rub", "count"
    )
    summary = price_summary(exploded, ["level", "region", "city"], weight="count")
    market_size = ods.agg(F.count("*")).scalar()
    share = percentage(F.col("listings_count"), market_size).alias("market_share")
    return summary.select(
        "level", "region", "city", "listings_count", "avg_price", "median_price", share
    )


def regional_price_gaps(
    ods: DataFrame, regions: DataFrame, min_listings: int = 3
) -> DataFrame:
    """Find each segment's regions with the lowest and highest median price, and the price gap.

    A region needs at least `min_listings` listings in the segment to qualify, and a segment needs
    two qualifying regions. Ties on the median are broken by region code.
    """
    with_region = ods.dropna(subset=MODEL_KEY).join(regions, "city")
    region_stats = price_summary(with_region, [*SEGMENT_KEY, "region"])
    region_median = F.struct("median_price", "region")
    lowest = F.min(region_median)
    highest = F.max(region_median)
    return (
        region_stats.filter(F.col("listings_count") >= min_listings)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.count("*").alias("regions_count"),
            lowest["region"].alias("cheapest_region"),
            lowest["median_price"].alias("cheapest_median"),
            highest["region"].alias("dearest_region"),
            highest["median_price"].alias("dearest_median"),
            to_money(highest["median_price"] - lowest["median_price"]).alias(
                "price_gap"
            ),
        )
        .filter(F.col("regions_count") > 1)
    )


def seller_premium(ods: DataFrame) -> DataFrame:
    """Compare each seller type's mean price with the mean expected price of its listings.

    A listing's expected price is its segment mean. Only segments with multiple seller types are
    included, so newer inventory isn't mistaken for a price premium.
    """
    valid_listings = ods.filter("brand != '' AND model != '' AND seller_type != ''")
    segment_seller_totals = valid_listings.groupBy(*SEGMENT_KEY, "seller_type").agg(
        F.count("*").alias("count"), F.sum("price_rub").alias("total")
    )
    window = Window.partitionBy(*SEGMENT_KEY)
    multi_seller_segments = segment_seller_totals.withColumns(
        {
            "sellers": F.count("*").over(window),
            "expected": (
                F.sum("total").over(window).cast("double") / F.sum("count").over(window)
            ),
        }
    ).filter("sellers > 1")
    seller_stats = multi_seller_segments.groupBy("seller_type").agg(
        F.expr("sum(count) AS listings_count"),
        F.expr("count(*) AS segments_count"),
        F.expr("double(sum(total)) / sum(count) AS avg_price"),
        F.expr("sum(expected * count) / sum(count) AS avg_expected_price"),
    )
    return seller_stats.withColumn(
        "price_ratio", F.try_divide("avg_price", "avg_expected_price")
    )


def price_histogram(
    ods: DataFrame, width: int = 250_000, num_bands: int = 40
) -> DataFrame:
    """Count listings per seller type and price band, including empty bands.

    Out-of-range prices are clamped to the first or last band.
    """
    max_band = (num_bands - 1) * width
    band = F.expr(
        f"greatest(0, least(bigint(price_rub) DIV {width} * {width}, {max_band}))"
    )
    counts = ods.groupBy("seller_type", band.alias("band_from")).count()
    sellers = counts.groupBy("seller_type").agg(
        F.map_from_entries(F.collect_list(F.struct("band_from", "count"))).alias(
            "counts"
        ),
        F.sum("count").alias("total"),
    )
    dense = sellers.withColumn(
        "band_from", F.expr(f"explode(sequence(0L, {max_band}L, {width}L))")
    )
    dense = dense.withColumn(
        "listings_count", F.zeroifnull(F.try_element_at("counts", "band_from"))
    )
    cumulative_count = F.sum("listings_count").over(
        Window.partitionBy("seller_type").orderBy("band_from")
    )
    return dense.select(
        "seller_type",
        "band_from",
        "listings_count",
        percentage(F.col("listings_count"), F.col("total")).alias("share"),
        percentage(cumulative_count, F.col("total")).alias("cumulative_share"),
    )
