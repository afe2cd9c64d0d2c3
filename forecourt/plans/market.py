"""Reporting plans for active listings."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import (
    duplicates,
    matching,
    reports,
    searches,
    segments,
    sketches,
    valuation,
)
from forecourt.sources.inputs import read_input


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest listings with market-wide price metrics.

    Each row includes its rank, percentile and deviation from the mean price.
    """
    return reports.cheapest_listings(read_input(spark, data_dir, "ods_listings"))


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count, mean price and mileage, market share and price rank by city.

    Sorted by market size, descending. City names are used as is; `region_rollup` normalizes them.
    """
    return reports.city_report(read_input(spark, data_dir, "ods_listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced more than two standard deviations from the market mean.

    Sorted by absolute deviation, descending. These prices skew the mart's means the most.
    """
    return reports.price_outliers(read_input(spark, data_dir, "ods_listings"))


def seller_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices and mileage by seller type.

    Sorted by price, descending. See `seller_premium` for a like-for-like comparison.
    """
    return reports.seller_comparison(read_input(spark, data_dir, "ods_listings"))


def price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's exact price rank, percentile and deviation from the mean.

    These show what share of the market is priced below a given listing.
    """
    return reports.price_ranking(read_input(spark, data_dir, "ods_listings"))


def cheapest_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest listings per model with model-level price metrics.

    More useful to buyers than the cheapest overall, which are all old cars or placeholder prices.
    """
    return segments.cheapest_per_model(read_input(spark, data_dir, "ods_listings"))


def segment_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each brand, model and year.

    Catches outliers that the market-wide report misses, such as a luxury car at half its value.
    """
    return segments.segment_outliers(read_input(spark, data_dir, "ods_listings"))


def sigma_clipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's typical price using iterative sigma clipping.

    This keeps placeholder and mistyped prices from distorting the mean, minimum and maximum.
    """
    return segments.sigma_clipped_prices(read_input(spark, data_dir, "ods_listings"))


def price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quantiles per brand, model and year.

    Gives sellers the typical price range and the value retained relative to a car one year newer.
    """
    return segments.price_guide(read_input(spark, data_dir, "ods_listings"))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price statistics by city, region and overall market.

    City names are normalized, and each rollup level covers every listing.
    """
    regions = read_input(spark, data_dir, "city_regions")
    return segments.region_rollup(read_input(spark, data_dir, "ods_listings"), regions)


def seller_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller type's price premium over other sellers of comparable cars.

    Dealers stock newer cars, so their unadjusted mean price overstates the premium.
    """
    return segments.seller_premium(read_input(spark, data_dir, "ods_listings"))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price histogram for each seller type.

    Includes empty buckets and cumulative shares, so the result can be charted directly.
    """
    return segments.price_histogram(read_input(spark, data_dir, "ods_listings"))


def best_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Pareto frontier over price, mileage and year.

    The frontier contains the best listing for any weighting of the three.
    """
    return valuation.best_value_frontier(read_input(spark, data_dir, "ods_listings"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's value from its five nearest comparables.

    Comparables match on model and year and are closest in mileage, so the estimate is explainable.
    """
    return valuation.comparable_listings(read_input(spark, data_dir, "ods_listings"))


def rule_based_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's value using the fixed depreciation rule.

    The rule needs only the catalog base price, so it also covers cars without comparables.
    """
    catalog = read_input(spark, data_dir, "car_catalog")
    return valuation.rule_based_valuation(
        read_input(spark, data_dir, "ods_listings"), catalog
    )


def catalog_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing title to a catalog entry.

    Unlike splitting on spaces, catalog matching handles multi-word names such as Land Rover.
    """
    catalog = read_input(spark, data_dir, "car_catalog")
    return matching.match_titles(read_input(spark, data_dir, "ods_listings"), catalog)


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog entry for each misspelled car name using fuzzy matching.

    Returns one row per unmatched name with its listing count, so fixes can be prioritized.
    """
    catalog = read_input(spark, data_dir, "car_catalog")
    return matching.suggest_models(read_input(spark, data_dir, "ods_listings"), catalog)


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest matching listings for each saved search.

    All searches are evaluated in a single ODS scan. Returns one row per search and result.
    """
    tables = ("saved_searches", "ods_listings", "city_regions")
    return searches.search_results(
        *[read_input(spark, data_dir, table) for table in tables]
    )


def duplicate_car_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate listings of the same car posted under different URLs.

    Counting one listing per cluster keeps cross-posted cars from inflating the supply.
    """
    return duplicates.duplicate_clusters(read_input(spark, data_dir, "ods_listings"))


def approx_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart with approximate price quartiles in a single pass.

    Intended for exploring large tables where the exact mart's second pass is too expensive.
    """
    return sketches.approx_price_mart(read_input(spark, data_dir, "ods_listings"))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's approximate market-wide price percentile.

    Accurate to about half a percent. Unlike the exact ranking, it does not shuffle the listings.
    """
    return sketches.approx_price_percentiles(
        read_input(spark, data_dir, "ods_listings")
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count and price statistics for each saved search.

    The shortfall against the requested number of results indicates unmet demand.
    """
    tables = ("saved_searches", "ods_listings", "city_regions")
    return searches.search_coverage(
        *[read_input(spark, data_dir, table) for table in tables]
    )


def regional_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest and most expensive region for each model and year.

    The gap between their median prices shows when buying in another region is worthwhile.
    """
    regions = read_input(spark, data_dir, "city_regions")
    return segments.regional_price_gaps(
        read_input(spark, data_dir, "ods_listings"), regions
    )


def price_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect prices that have an extra or missing digit, or were entered in thousands.

    Each row includes a suggested price, so the listing can be corrected instead of dropped.
    """
    return valuation.price_typos(read_input(spark, data_dir, "ods_listings"))
