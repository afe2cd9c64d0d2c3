"""The date-partitioned feed archive, and the price history and daily marts derived from it."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecourt import schemas
from forecourt.etl import retention
from forecourt.etl.cleaning import parse_listings
from forecourt.etl.mart import price_metrics
from forecourt.etl.staging import RAW_NAMES
from forecourt.functions.parsing import has_text, parse_date
from forecourt.operators.ordering import first_per_group
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import AppendTable, DailyTable, collect_distinct_dates


def validate_records(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse a batch or streaming feed and set a rejection `reason` on invalid records."""
    records = feed.withColumnsRenamed(RAW_NAMES).withColumn(
        "parsing_date", parse_date(F.col("parsing_date"))
    )
    reason = (
        F.when(~has_text("url"), "missing_url")
        .when(F.col("parsing_date").isNull(), "bad_date")
        .otherwise(F.col("fault"))
    )
    return parse_listings(records, rules).withColumn("reason", reason)


def valid_records(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return parsed records with a URL, a valid date and valid numbers, including redeliveries."""
    valid = validate_records(feed, rules).filter("reason IS NULL")
    return valid.select(*schemas.OBSERVATIONS.names, "received_at")


def daily_observations(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest valid record per URL and day, since later arrivals are corrections."""
    latest_first = [F.desc("received_at"), F.desc("record_id")]
    latest = first_per_group(
        valid_records(feed, rules), ["url", "parsing_date"], latest_first
    )
    return latest.drop("received_at")


def weekly_observations(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest observation per URL and week, with the week's Monday as `week_start`."""
    records = valid_records(feed, rules).withColumn(
        "week_start", F.trunc("parsing_date", "week")
    )
    latest_first = [F.desc("parsing_date"), F.desc("received_at"), F.desc("record_id")]
    return first_per_group(records, ["url", "week_start"], latest_first).drop(
        "received_at"
    )


class History:
    """Date-partitioned history tables stored under a common root folder."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        self.rules = rules
        schema = StructType(
            [*schemas.FEED_ARCHIVE, StructField("feed_date", schemas.DATE)]
        )
        self.records = AppendTable(
            spark, f"{root}/records", schema, "record_id", "feed_date"
        )
        self.observations = DailyTable(
            spark, f"{root}/observations", schemas.OBSERVATIONS, "parsing_date"
        )
        self.marts = DailyTable(
            spark, f"{root}/marts", schemas.MART_HISTORY, "report_date"
        )
        self.months = DailyTable(
            spark, f"{root}/months", retention.SUMMARY_SCHEMA, "period_start"
        )

    def archive(self, feed: DataFrame) -> None:
        """Append new records to their feed date partitions, skipping those already archived."""
        self.records.append_new(
            feed.withColumn("feed_date", parse_date(F.col("parsing_date")))
        )

    def update(self, feed: DataFrame) -> None:
        """Archive a batch, then rebuild the affected days from all their archived records."""
        self.archive(feed)
        days = [
            day
            for day in collect_distinct_dates(feed, parse_date(F.col("parsing_date")))
            if day
        ]
        if days:
            records = self.records.read().filter(F.col("feed_date").isin(days))
            self.rebuild_observations(records, days)
            self.rebuild_marts(self.observations.read(), days)

    def archive_summary(self) -> DataFrame:
        """Return the record count and the first and last arrival times for each feed date."""
        return (
            self.records.read()
            .groupBy("feed_date")
            .agg(
                F.count("*").alias("record_count"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
        )

    def rebuild_observations(self, feed: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the observation partitions for `days` (default: every day in `feed`)."""
        if days:
            feed = feed.filter(
                F.col("parsing_date").isin([day.isoformat() for day in days])
            )
        self.observations.replace_days(daily_observations(feed, self.rules), days)

    def rebuild_marts(self, observations: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite only the mart partitions for `days` (default: every day in `observations`)."""
        if days:
            observations = observations.filter(F.col("parsing_date").isin(*days))
        prices = observations.select(
            F.col("parsing_date").alias("report_date"),
            *schemas.MODEL_KEY,
            "price_rub",
            "mileage_km",
        )
        metrics = price_metrics(
            materialize(prices), ["report_date", *schemas.MODEL_KEY]
        )
        self.marts.replace_days(metrics, days)

    def fold_old_days(self, run_date: date, retention_days: int = 30) -> None:
        """Roll up observations more than `retention_days` before `run_date` into monthly summaries.

        Daily partitions are dropped only after the summaries are written. Each summary tracks the
        days it covers, so an interrupted run is safe to retry.
        """
        cutoff = run_date - timedelta(retention_days)
        expired = self.observations.read().filter(F.col("parsing_date") < cutoff)
        if days := collect_distinct_dates(expired, "parsing_date"):
            months = list({day.replace(day=1) for day in days})
            summaries = self.months.read().filter(F.col("period_start").isin(months))
            self.months.replace_days(
                retention.merge_monthly_summaries(summaries, expired), keep=0
            )
            self.observations.replace_days(expired.limit(0), days, keep=0)

    def price_history(self) -> DataFrame:
        """Return the monthly summaries and remaining observations in a common period schema."""
        return retention.as_periods(self.months.read(), self.observations.read())
