"""Plans that replay the feed archive through a streaming job, with a stop and a restart."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import scratch_path
from forecourt.streaming.alerts import OutlierAlerts, PriceDropAlerts
from forecourt.streaming.feed import replay
from forecourt.streaming.health import FeedHealth
from forecourt.streaming.ingest import CurrentListings, StagingIngest
from forecourt.streaming.market import DailyModelPrices, ListingSpells, SearchBestOffers


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed records into staging as they arrive, exactly once.

    Redeliveries and restarts add no duplicates, however late they occur. Returns the staging table.
    """
    job = StagingIngest(spark, scratch_path(spark, "stream"))
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_ods_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each listing's latest state from the live feed.

    Readers see changes without waiting for the daily run. A late record never overwrites a newer
    one, and invalid records are quarantined.
    """
    job = CurrentListings(spark, scratch_path(spark, "stream"))
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_daily_model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily price aggregates per model from the live feed.

    Records more than three days late are excluded, so each day's aggregates eventually become final.
    """
    job = DailyModelPrices(spark, scratch_path(spark, "stream"))
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every price drop of 5% or more.

    Buyers watching a listing are alerted once per drop, as soon as it is collected.
    """
    job = PriceDropAlerts(spark, scratch_path(spark, "stream"))
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming record that is a price outlier among comparable ODS listings.

    Catches bargains, bait listings and data entry errors before the next daily run.
    """
    baseline_listings = read_input(spark, data_dir, "ods_listings")
    job = OutlierAlerts(spark, scratch_path(spark, "stream"), baseline_listings)
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the live feed into each listing's continuous periods on the market.

    The feed has no delete events, so a withdrawal is inferred when a session closes.
    """
    job = ListingSpells(spark, scratch_path(spark, "stream"))
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_search_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the all-time lowest price for each saved search from the live feed.

    Gives the search's owner a benchmark for evaluating new offers.
    """
    searches = read_input(spark, data_dir, "saved_searches")
    regions = read_input(spark, data_dir, "city_regions")
    job = SearchBestOffers(spark, scratch_path(spark, "stream"), searches, regions)
    return replay(job, read_input(spark, data_dir, "listing_feed"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, invalid and late records per hour from the live feed.

    Surfaces collector failures within the hour instead of in the next day's report.
    """
    job = FeedHealth(spark, scratch_path(spark, "stream"))
    return replay(job, read_input(spark, data_dir, "listing_feed"))
