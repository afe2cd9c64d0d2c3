"""Plans for the feed archive: storage, listing lifecycles and market trends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import duplicates, lifecycle, sketches, trends, turnover
from forecourt.etl import history as archive
from forecourt.plans.workspace import RUN_DATE, load_observations
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import scratch_path


def _read_weekly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.weekly_observations(read_input(spark, data_dir, "listing_feed"))


def archive_feed_by_day(
    spark: SparkSession, data_dir: str, second_load_from: str = "2024-05-01"
) -> DataFrame:
    """Archive the feed by event date and return record counts for each archived day.

    The daily run retains no history, so all historical data comes from this archive. The feed is
    loaded in two batches and the second is replayed, to show that late-arriving records land under
    their event date and that loads are idempotent.
    """
    history = archive.History(spark, scratch_path(spark, "history"))
    feed = read_input(spark, data_dir, "listing_feed")
    is_first_batch = feed["received_at"] < second_load_from
    for batch_df in (
        feed.filter(is_first_batch),
        feed.filter(~is_first_batch),
        feed.filter(~is_first_batch),
    ):
        history.archive(batch_df)
    return history.archive_summary()


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed price history, with one observation per listing and day.

    Deduplicates records and applies corrections. The other history plans build on these rows.
    """
    history = archive.History(spark, scratch_path(spark, "history"))
    history.rebuild_observations(read_input(spark, data_dir, "listing_feed"))
    return history.observations.read()


def history_retention(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 5, 15), RUN_DATE, RUN_DATE),
    keep_days: int = 30,
) -> DataFrame:
    """Roll up price history older than `keep_days` into monthly summaries per listing.

    This limits storage growth. Retention runs as of each of `run_dates`; the defaults roll up one
    month in two increments and repeat one run. Returns the summaries and the remaining daily rows.
    """
    history = archive.History(spark, scratch_path(spark, "history"))
    history.rebuild_observations(read_input(spark, data_dir, "listing_feed"))
    for run_date in run_dates:
        history.fold_old_days(run_date, keep_days)
    return history.price_history()


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price mart for every historical day.

    Adds a date dimension to the mart. Late-arriving records count towards their event date.
    """
    history = archive.History(spark, scratch_path(spark, "history"))
    history.rebuild_marts(load_observations(spark, data_dir))
    return history.marts.read()


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each listing's daily prices into validity periods.

    Returns one row per period with the change from the previous price, for point-in-time lookups.
    """
    return lifecycle.price_periods(load_observations(spark, data_dir))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listing's days on the market and its price changes.

    A long time on the market with several price cuts suggests room to negotiate.
    """
    return lifecycle.listing_lifetimes(load_observations(spark, data_dir))


def mileage_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose mileage dropped below a previously reported value.

    Mileage should never decrease, so each row is a data correction or a possible odometer rollback.
    """
    return lifecycle.mileage_rollbacks(load_observations(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long listings stay on the market, by seller type.

    Active listings are treated as right-censored; averaging only closed ones would be biased low.
    """
    return lifecycle.listing_survival(load_observations(spark, data_dir))


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link cars that were withdrawn and relisted to their original listing.

    Relisting resets a listing's apparent age; the chain gives the car's true time on the market.
    """
    return duplicates.relisting_chains(load_observations(spark, data_dir))


def daily_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's active, new, returning and removed listings, and price cuts.

    The flows reconcile with the change in inventory, separating growing supply from slowing sales.
    """
    return trends.daily_market_flow(load_observations(spark, data_dir))


def rolling_model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's seven-day rolling prices and their week-over-week change.

    Daily means are noisy as listings are added and removed; the rolling window shows the trend.
    """
    return trends.rolling_model_prices(load_observations(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per brand from listings matched across successive days.

    The index reflects only repricing, not changes in the mix of listings.
    """
    return trends.matched_price_index(load_observations(spark, data_dir))


def entry_price_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's initial price with the market median known before it appeared.

    Measures the seller's initial premium using point-in-time data, avoiding look-ahead bias.
    """
    return trends.entry_price_vs_market(load_observations(spark, data_dir))


def weekly_city_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the city report for every week, including each city's rank in the previous week.

    Distinguishes consistently expensive cities from those with a single unusual week.
    """
    return trends.weekly_city_ranks(_read_weekly_observations(spark, data_dir))


def weekly_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the week-over-week drift in each brand's price distribution.

    A sudden large drift indicates a market shift or a data quality issue in the feed.
    """
    return trends.weekly_price_drift(_read_weekly_observations(spark, data_dir))


def approx_rolling_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's distinct listing count per day and over a rolling 30-day window.

    Listings recur daily, so distinct counts are not additive; daily sketches are merged instead.
    """
    return sketches.approx_listing_counts(read_input(spark, data_dir, "listing_feed"))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent titles in the raw feed.

    Shows the most traded cars, and exposes placeholder or spam titles before they reach the mart.
    """
    return sketches.frequent_titles(read_input(spark, data_dir, "listing_feed"))


def model_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's inventory with its sales rate.

    Low days of supply indicate a seller's market; high values suggest prices are likely to fall.
    """
    return turnover.model_turnover(load_observations(spark, data_dir))


def price_cut_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price cuts and their size by seller type and week on the market.

    Helps buyers decide how long to wait, and sellers anticipate competitors' price cuts.
    """
    return turnover.price_cut_timing(load_observations(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and prices for each weekly cohort of new listings.

    Comparing cohorts of the same age shows whether the market is speeding up or slowing down.
    """
    return turnover.cohort_retention(load_observations(spark, data_dir))
