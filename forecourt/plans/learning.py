"""Plans that train and apply models on market data."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import (
    city_effects,
    clustering,
    depreciation,
    fair_price,
    forecast,
    quick_sale,
    sellers,
    suspicion,
)
from forecourt.plans.workspace import load_observations
from forecourt.sources.inputs import read_input


def depreciation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each car model's price when new and its depreciation per year and per kilometre.

    These are the parameters of the fixed depreciation rule, fitted to market data per car model.
    """
    return depreciation.depreciation_fit(read_input(spark, data_dir, "ods_listings"))


def city_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's price level for comparable cars.

    A city's mean price mostly reflects its mix of cars; the price level controls for that mix.
    """
    return city_effects.city_price_effects(read_input(spark, data_dir, "ods_listings"))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fair price model on market data and predict a price for every listing.

    Every fifth listing is held out from training, so the result also shows the model's accuracy.
    """
    return fair_price.fair_prices(read_input(spark, data_dir, "ods_listings"))


def fair_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an 80% prediction interval for each listing's price.

    Labelling a price as below, within or above it reflects uncertainty that a point estimate hides.
    """
    return fair_price.fair_price_ranges(read_input(spark, data_dir, "ods_listings"))


def seller_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seller type of every listing.

    Used to impute seller types missing from the feed. Every fifth listing is held out from training.
    """
    return sellers.predict_seller_types(read_input(spark, data_dir, "ods_listings"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight market segments by age, mileage and price.

    Segments group cars that compete for the same buyers across brands. Returns one row per listing.
    """
    return clustering.market_segments(read_input(spark, data_dir, "ods_listings"))


def quick_sale_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on a listing's first day whether it will be delisted within a week.

    Shows buyers which cars are likely to sell fast. The newest listings are held out from training.
    """
    observations = load_observations(spark, data_dir)
    return quick_sale.predict_quick_sale_probabilities(observations)


def model_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each car model's daily mean price one week ahead.

    The archive's last week is held out and returned alongside the forecast as a backtest.
    """
    observations = load_observations(spark, data_dir)
    return forecast.forecast_model_prices(observations)


def suspicious_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listings by anomaly score for manual review.

    Price, mileage, title and history are scored separately. Rank 1 is the most suspicious, and the
    main signal tells moderators what to check.
    """
    observations = load_observations(spark, data_dir)
    return suspicion.score_suspicious_listings(
        read_input(spark, data_dir, "ods_listings"), observations
    )
