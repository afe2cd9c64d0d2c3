"""Hourly health metrics for the live feed, to detect a failing collector within hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.etl.history import validate_records
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schemas import DATE, INT, LONG, TEXT, TIMESTAMP, schema
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import AppendTable, DailyTable
from forecourt.streaming.feed import FeedJob, StreamOutput

ARRIVALS = schema(
    record_id=LONG, hour=INT, reason=TEXT, days_late=INT, received_on=DATE
)
HOURLY_HEALTH = schema(
    arrival_hour=TIMESTAMP,
    records=LONG,
    unusable=LONG,
    late=LONG,
    max_days_late=INT,
    received_on=DATE,
)


class FeedHealth(FeedJob):
    """Count new, invalid and late records (those dated before their arrival day) per hour.

    Each record is counted once, however late it or its duplicates arrive: record IDs are stored by
    arrival date, and each batch recomputes the hourly counts for the partitions that it touches.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.seen = AppendTable(
            spark, f"{folder}/arrivals", ARRIVALS, "record_id", "received_on"
        )
        self.hours = DailyTable(spark, f"{folder}/hours", HOURLY_HEALTH, "received_on")

    def outputs(self, feed_df: DataFrame) -> dict[str, StreamOutput]:
        arrivals_df = validate_records(feed_df, self.rules).select(
            "record_id",
            F.hour("received_at").alias("hour"),
            "reason",
            F.datediff("received_at", "parsing_date").alias("days_late"),
            F.col("received_at").cast("date").alias("received_on"),
        )
        return {"hours": StreamOutput(arrivals_df, self._store)}

    def result(self) -> DataFrame:
        return self.hours.read().drop("received_on")

    def _store(self, batch_df: DataFrame) -> None:
        arrivals_df = materialize(batch_df)
        self.seen.append_new(arrivals_df)
        hourly_stats = self.seen.read_beside(arrivals_df).groupBy("received_on", "hour")
        hourly_stats = hourly_stats.agg(
            F.count("*").alias("records"),
            F.count("reason").alias("unusable"),
            F.count_if(F.col("days_late") > 0).alias("late"),
            F.max("days_late").alias("max_days_late"),
        )
        hour_start = F.timestamp_add(
            "HOUR", "hour", F.col("received_on").cast(TIMESTAMP)
        )
        self.hours.replace_days(hourly_stats.withColumn("arrival_hour", hour_start))
