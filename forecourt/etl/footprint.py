"""Measure a run's storage footprint across all data files, not just current table versions."""

from pyspark.sql import DataFrameReader, SparkSession

from forecourt import schemas
from forecourt.etl.daily import PostRunChecks, DailyRun
from forecourt.session import run_concurrently
from forecourt.sources import filesystem
from forecourt.sources.csv_feed import FILE_OPTIONS, PARSING_OPTIONS

RUN_REPORT_SCHEMA = (
    "staging_rows long, quarantine_rows long, ods_rows long, mart_rows long, "
    "unique_cities long, unique_seller_types long, sample_brand string, sample_model string, "
    "sample_avg_price string, sample_median_price string, sample_listings_count long, "
    "stored_rows long, feed_rows long"
)

_SAMPLE_COLUMNS = ("brand", "model", "avg_price", "median_price", "listings_count")


def run_report(run: DailyRun, checks: PostRunChecks, feed_folder: str) -> tuple:
    """Return a completed run's metrics as a row matching `RUN_REPORT_SCHEMA`.

    `stored_rows` counts the rows in all staging, quarantine, ODS and mart data files, including
    superseded versions. `feed_rows` counts the rows in all CSV files found under the feed folder.
    """
    warehouse = run.warehouse
    spark = run.warehouse.spark
    tables = (warehouse.staging, warehouse.quarantine, warehouse.ods, warehouse.mart)
    parquet_reader = spark.read.format("parquet").schema("id long")
    csv_reader = spark.read.format("csv").schema(schemas.FEED)
    csv_reader = csv_reader.options(**FILE_OPTIONS, **PARSING_OPTIONS, multiLine=True)
    quarantine_rows, stored_rows, feed_rows = run_concurrently(
        spark,
        warehouse.quarantine.read().count,
        lambda: _count_rows_in_folders(
            spark, parquet_reader, [table.folder for table in tables]
        ),
        lambda: _count_rows_in_folders(spark, csv_reader, [feed_folder]),
    )
    staging_rows, ods_rows, mart_rows = (layer["row_count"] for layer in checks.layers)
    profile = [
        checks.ods_profile[name] for name in ("unique_cities", "unique_seller_types")
    ]
    sample = map((checks.mart_sample or {}).get, _SAMPLE_COLUMNS)
    return (
        staging_rows,
        quarantine_rows,
        ods_rows,
        mart_rows,
        *profile,
        *sample,
        stored_rows,
        feed_rows,
    )


def _count_rows_in_folders(
    spark: SparkSession, reader: DataFrameReader, folders: list[str]
) -> int:
    existing = [folder for folder in folders if filesystem.exists(spark, folder)]
    return reader.load(existing, recursiveFileLookup=True).count() if existing else 0
