"""Streaming source for the live feed, the base class for feed jobs, and archive replay."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.functions.clock import as_utc_instant
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def read_feed_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream feed records from Parquet files in a folder, at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schemas.FEED_ARCHIVE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


class StreamOutput(NamedTuple):
    """A streaming DataFrame and the function that writes each batch of its new or updated rows."""

    rows: DataFrame
    store: Callable[[DataFrame], None]


class FeedJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoints in one shared folder.

    Spark retries the last micro-batch after a failure. Every job writes batches idempotently, so
    restarting a job on the same folder neither loses nor duplicates output.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def outputs(self, feed_df: DataFrame) -> dict[str, StreamOutput]:
        """Return the job's output streams, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, feed_df: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job with a trigger such as `processingTime="1 minute"`."""
        return [
            self._start(name, output, trigger)
            for name, output in self.outputs(feed_df).items()
        ]

    def catch_up(self, feed_df: DataFrame) -> None:
        """Process all records that have arrived since the last run, then stop."""
        queries = self.start(feed_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, name: str, output: StreamOutput, trigger: dict) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                output.store(batch_df)
            log.info("Stored batch %d of %s", batch_id, name)

        return (
            output.rows.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def replay(job: FeedJob, archive_df: DataFrame, num_batches: int = 2) -> DataFrame:
    """Replay archived records through a job in arrival order and return its result.

    The records are split into `num_batches` batches of similar size. The job stops after each one
    and resumes from its checkpoint for the next.
    """
    input_dir = f"{job.folder}/inbox"
    arrival_micros = F.unix_micros(as_utc_instant(F.col("received_at")))
    boundaries = []
    if num_batches > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            archive_df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[
                0
            ]
            or []
        )
    for lower, upper in pairwise([-(2**63), *boundaries, 2**63 - 1]):
        archive_df.filter(
            (arrival_micros > lower) & (arrival_micros <= upper)
        ).write.mode("append").parquet(input_dir)
        job.catch_up(read_feed_stream(job.spark, input_dir))
    return job.result()
