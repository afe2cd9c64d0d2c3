"""Streaming ingestion of the live feed into the staging layer and the current listings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecourt import schemas
from forecourt.etl.history import validate_records
from forecourt.etl.staging import as_staged, raw_json
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.session import run_concurrently
from forecourt.sources.tables import AppendTable, MergeTable, RecordLog
from forecourt.streaming.feed import FeedJob, StreamOutput

UNUSABLE_RECORDS = schemas.schema(
    record_id=schemas.LONG,
    received_at=schemas.TIMESTAMP,
    raw_json=schemas.TEXT,
    reason=schemas.TEXT,
)


class StagingIngest(FeedJob):
    """Stage every record exactly once, however late its duplicates arrive.

    Batches are deduplicated against the table itself, which avoids unbounded executor state. A
    duplicate has the same arrival time as its original, so only a batch's own partitions are read.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        partitioned_schema = StructType(
            [*schemas.LIVE_STAGING, StructField("received_on", schemas.DATE)]
        )
        self.staging = AppendTable(
            spark, f"{folder}/staging", partitioned_schema, "record_id", "received_on"
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, StreamOutput]:
        with_date_df = feed_df.withColumn(
            "received_on", F.col("received_at").cast("date")
        )
        return {"staging": StreamOutput(with_date_df, self._store)}

    def result(self) -> DataFrame:
        return self.staging.read().drop("received_on")

    def _store(self, batch_df: DataFrame) -> None:
        self.staging.append(self.staging.unseen(batch_df), finish=as_staged)


def _get_latest_state(records: DataFrame) -> DataFrame:
    """Return the latest record for each URL, with that URL's earliest `first_seen`."""
    order_cols = ["parsing_date", "received_at", "record_id"]
    latest_df = records.groupBy("url").agg(
        F.max(F.struct(*order_cols, *schemas.CAR_FIELDS)).alias("newest"),
        F.min("first_seen").alias("first_seen"),
    )
    return latest_df.select("url", "first_seen", "newest.*")


class CurrentListings(FeedJob):
    """Upsert the latest state of each URL. A late record never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder, rules)
        self.listings = MergeTable(
            spark, f"{folder}/listings", schemas.LIVE_LISTINGS, _get_latest_state
        )
        self.quarantine = RecordLog(
            spark, f"{folder}/quarantine", UNUSABLE_RECORDS, "received_at"
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, StreamOutput]:
        return {"listings": StreamOutput(feed_df, self._store)}

    def result(self) -> DataFrame:
        return self.listings.read().drop("received_at")

    def _store(self, batch_df: DataFrame) -> None:
        validated_df = validate_records(
            batch_df.withColumn("raw", F.struct(*schemas.FEED_FIELDS)), self.rules
        )
        valid_df = validated_df.filter("reason IS NULL").withColumn(
            "first_seen", F.col("parsing_date")
        )
        invalid_df = validated_df.filter("reason IS NOT NULL").select(
            "record_id", "received_at", "reason", "raw.*"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.listings.merge(valid_df),
            lambda: self.quarantine.append_new(
                invalid_df.withColumn("raw_json", raw_json())
            ),
        )
