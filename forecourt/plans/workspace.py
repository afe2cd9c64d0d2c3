"""Shared plan helpers: the default run date, scratch warehouse setup and price history loading."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.etl.daily import DailyRun
from forecourt.etl.history import History, daily_observations
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import scratch_path
from forecourt.sources.warehouse import Warehouse

# Default business date for the offers and staged batch in a data folder.
RUN_DATE = date(2024, 6, 1)

# Session config key for the stored history path, which lets plans skip parsing the raw feed.
HISTORY_FOLDER = "spark.forecourt.historyFolder"


def create_run(spark: SparkSession, run_date: date, keep_versions: int = 1) -> DailyRun:
    """Create a daily run with an empty, isolated warehouse in the cluster's shared folder."""
    namespace = f"forecourt_{uuid4().hex[:12]}"
    warehouse = Warehouse(
        spark, scratch_path(spark, "warehouse"), namespace, keep_versions
    )
    return DailyRun(warehouse, run_date)


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price history from `HISTORY_FOLDER` if configured, else parse it from the feed."""
    if folder := spark.conf.get(HISTORY_FOLDER, None):
        return History(spark, folder).observations.read()
    return daily_observations(read_input(spark, data_dir, "listing_feed"))
