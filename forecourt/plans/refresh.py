"""Plans that run all or part of the daily pipeline and return its persisted output."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.etl import daily, mart, merge
from forecourt.etl.cleaning import rejected_rows
from forecourt.etl.curation import curate
from forecourt.etl.export import export_layers
from forecourt.etl.footprint import RUN_REPORT_SCHEMA, run_report
from forecourt.plans.workspace import RUN_DATE, create_run
from forecourt.session import run_concurrently
from forecourt.sources.csv_feed import read_feed, unpack_files
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import scratch_path


def _prepare_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the delivered CSV files into a scratch folder and return its path."""
    folder = scratch_path(spark, "delivery")
    unpack_files(read_input(spark, data_dir, "feed_files"), folder)
    return folder


def _seed_warehouse(run: daily.DailyRun, ods: DataFrame) -> DataFrame:
    """Seed the warehouse with an existing ODS and return the mart built from it."""
    _, stored_mart = run_concurrently(
        ods.sparkSession,
        lambda: run.warehouse.ods.replace(ods),
        lambda: run.warehouse.mart.replace(mart.price_mart(ods, run.run_date)),
    )
    return stored_mart


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full daily pipeline, from source offers through the CSV feed to the mart.

    Schedule this job every morning. Each step overwrites its table and is retried once on failure.
    Returns the mart, with one row per brand and model.
    """
    run = create_run(spark, run_date)
    offers = read_input(spark, data_dir, "source_offers")
    run.run(run.steps(scratch_path(spark, "feed"), offers))
    return run.warehouse.mart.read()


def consecutive_runs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline three times on one warehouse and report each run's storage footprint.

    An operational check with no previous versions retained: the first run loads the delivered files
    and the others load the source offers. Returns one row per run with its final checks and the row
    counts across all remaining files of the four tables and the feed. No stale rows should remain.
    """
    run = create_run(spark, run_date, keep_versions=0)
    feed_dir = scratch_path(spark, "feed")
    delivery_steps = run.steps(_prepare_delivery_folder(spark, data_dir))
    offer_steps = run.steps(feed_dir, read_input(spark, data_dir, "source_offers"))
    reports = [
        (run_number, *run_report(run, run.run(steps), feed_dir))
        for run_number, steps in enumerate(
            [delivery_steps, offer_steps, offer_steps], 1
        )
    ]
    return spark.createDataFrame(reports, f"run_number int, {RUN_REPORT_SCHEMA}")


def export_feed_csv(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the source offers as a CSV feed and read it back.

    The feed is the interface between collector and warehouse, so nothing is filtered or trimmed:
    every offer is returned as nine string fields.
    """
    folder = scratch_path(spark, "feed")
    daily.extract(read_input(spark, data_dir, "source_offers"), folder, run_date)
    return read_feed(spark, folder)


def load_staging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the delivered CSV files into the staging table without cleaning.

    Staging preserves the raw data so it can be reprocessed with different rules. Each file is
    parsed using its own header, and records are numbered in delivery order.
    """
    run = create_run(spark, run_date)
    run.load(_prepare_delivery_folder(spark, data_dir))
    return run.warehouse.staging.read()


def clean_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean the staged batch into the ODS table and quarantine invalid rows.

    All reports depend on this table: numeric fields are cast and range-checked, titles are split
    into brand and model, and rows are deduplicated by URL.
    """
    return create_run(spark, run_date).clean(
        read_input(spark, data_dir, "staging_listings")
    )


def rejected_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Quarantine the staged rows rejected by cleaning, each with its rejection reason.

    Together with the ODS they account for the whole batch. The site's listing ID is extracted from
    the raw record so that errors can be traced to their source.
    """
    rejected = rejected_rows(read_input(spark, data_dir, "staging_listings"))
    return create_run(spark, run_date).warehouse.quarantine.replace(rejected)


def replay_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Normalize number formats in quarantined rows and move the repaired rows to the ODS.

    Recovers valid listings rejected for units, spaces as thousands separators or decimal commas.
    Returns the outcome for each row quarantined as malformed. The replay is idempotent and runs
    twice to simulate a restart.
    """
    run = create_run(spark, run_date)
    staging = read_input(spark, data_dir, "staging_listings")
    run.clean(staging)
    outcomes = run.replay(staging)
    run.replay(staging)
    return outcomes


def transform_to_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the ODS, the mart and the four standard reports from the staged batch.

    Runs the second half of the daily pipeline. Use it when staging is already loaded or the rules
    have changed. Returns the stored mart.
    """
    return create_run(spark, run_date).transform(
        read_input(spark, data_dir, "staging_listings")
    )


def price_mart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the price mart from the ODS.

    For each brand and model, the mart holds the mean, exact median, minimum and maximum price, the
    listing count and the mean mileage.
    """
    mart_df = mart.price_mart(read_input(spark, data_dir, "ods_listings"), run_date)
    return create_run(spark, run_date).warehouse.mart.replace(mart_df)


def strict_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the ODS and the mart only if the staged batch passes all data quality checks.

    For consumers that prioritize correctness over freshness. Returns one row with the check
    results, whether the batch was published, and the resulting ODS row count and price total.
    """
    run = create_run(spark, run_date)
    _seed_warehouse(run, read_input(spark, data_dir, "ods_listings"))
    validation = run.refresh_strictly(read_input(spark, data_dir, "staging_listings"))
    return run.warehouse.ods.read().agg(
        *[
            F.lit(count).cast("long").alias(name)
            for name, count in asdict(validation).items()
        ],
        F.lit(not validation.causes).alias("published"),
        F.count("*").alias("ods_rows"),
        F.zeroifnull(F.sum("price_rub")).cast("decimal(24,2)").alias("ods_price_total"),
    )


def refresh_after_stop(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stop a run after the staging load, resume it, and return row counts for each layer.

    A recovery check: the counts and maximum IDs must match those of an uninterrupted run.
    """
    run = create_run(spark, run_date)
    steps = run.steps(_prepare_delivery_folder(spark, data_dir))
    run.run(steps, run_id=run_date.isoformat(), stop_after="load")
    run.run(steps, run_id=run_date.isoformat())
    return run.layer_counts()


def ods_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the staged batch into the stored ODS, keyed by URL.

    Unlike a full refresh, this preserves IDs, load timestamps and listings missing from the batch.
    Returns the merged table.
    """
    run = create_run(spark, run_date)
    run.warehouse.ods.replace(read_input(spark, data_dir, "ods_listings"))
    return run.merge(read_input(spark, data_dir, "staging_listings"))


def mart_incremental_update(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Incrementally update the mart after an upsert and compare each model's old and new metrics.

    Only models affected by the batch are recomputed, but the result matches a full rebuild.
    """
    run = create_run(spark, run_date)
    previous_mart = _seed_warehouse(run, read_input(spark, data_dir, "ods_listings"))
    run.merge(read_input(spark, data_dir, "staging_listings"), with_mart=True)
    return mart.compare_marts(run.warehouse.mart.read(), previous_mart)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staged batch against the stored ODS.

    Returns one row per new, removed, repriced or edited URL, for consumers that need only changes.
    """
    ods = read_input(spark, data_dir, "ods_listings")
    return merge.snapshot_diff(ods, read_input(spark, data_dir, "staging_listings"))


def mean_price_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's mean price change between the stored ODS and the staged batch.

    The change is attributed to removed, repriced and new listings, which separates mix effects
    from actual price changes.
    """
    ods = read_input(spark, data_dir, "ods_listings")
    return merge.mean_price_bridge(ods, read_input(spark, data_dir, "staging_listings"))


def curate_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the ODS by matching catalog models, deduplicating cars and removing price outliers.

    The output is intended for publication. Every excluded listing is stored with its reason.
    Returns one row per catalog model, plus one for unmatched listings.
    """
    ods, catalog = (
        read_input(spark, data_dir, name) for name in ("ods_listings", "car_catalog")
    )
    return curate(create_run(spark, RUN_DATE).warehouse, ods, catalog)


def export_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export staging, ODS and mart as CSV files and DDL for a relational database.

    Returns a manifest for reconciling the loaded database: each column's constraints, plus the
    counts and control total computed by reading the exported files back.
    """
    run = create_run(spark, run_date)
    staging = read_input(spark, data_dir, "staging_listings")
    layers = {"staging": staging, "ods": run.clean(staging), "mart": run.build_mart()}
    return export_layers(scratch_path(spark, "export"), **layers)
