"""Daily pipeline steps. Each step is idempotent and replaces its tables atomically."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.analytics import reports
from forecourt.etl import quality
from forecourt.etl.cleaning import clean_batch
from forecourt.etl.mart import mart_preview, price_mart, update_mart
from forecourt.etl.merge import merge_batch
from forecourt.etl.repair import replay_quarantine
from forecourt.etl.staging import stage_folder, to_feed
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.session import run_concurrently
from forecourt.sources import filesystem
from forecourt.sources.csv_feed import write_feed
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Timestamp rows with the scheduled time instead of the wall clock to keep reruns deterministic.
RUN_TIME = time(8, 0)

REPORTS = {
    "cheapest_listings": reports.cheapest_listings,
    "city_report": reports.city_report,
    "price_outliers": reports.price_outliers,
    "seller_comparison": reports.seller_comparison,
}

# All warehouse tables that a run may write.
TABLES = ("staging", "skipped_files", "ods", "quarantine", "mart", *REPORTS)

Steps = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class BatchValidationResult:
    """Row and violation counts from validating a batch for a strict refresh."""

    staged_rows: int
    valid_rows: int
    malformed_rows: int
    overlong_rows: int
    duplicate_urls: int

    @property
    def causes(self) -> dict[str, int]:
        """Violation counts for each failed check; empty if the batch passes validation."""
        check_names = ("malformed_rows", "overlong_rows", "duplicate_urls")
        return {
            name: getattr(self, name) for name in check_names if getattr(self, name)
        }


class PostRunChecks(NamedTuple):
    """Table summaries collected after a run. `mart_sample` is None if the mart is empty."""

    layers: list[dict]
    ods_profile: dict
    mart_sample: dict | None


def extract(offers: DataFrame, feed_folder: str, run_date: date) -> str:
    """Overwrite the CSV feed with the day's offers and return its path."""
    path = write_feed(to_feed(offers, run_date), feed_folder)
    log.info("Feed written to %s", path)
    return path


def _log_summary(title: str, summary: DataFrame) -> list[dict]:
    """Collect and log a small summary DataFrame, and return its rows as dicts."""
    rows = [row.asDict() for row in summary.collect()]
    log.info("%s: %s", title, rows)
    return rows


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run against a warehouse for a single date."""

    warehouse: Warehouse
    run_date: date
    rules: Rules = DEFAULT_RULES
    run_time: time = RUN_TIME

    @property
    def created_at(self) -> datetime:
        """The load timestamp for ODS rows inserted by this run."""
        return datetime.combine(self.run_date, self.run_time)

    def load(self, feed_folder: str, staging: Table | None = None) -> dict:
        """Overwrite the staging table with the folder's records and return its price profile.

        Files missing a feed column are skipped and recorded in the `skipped_files` table.
        """
        spark = self.warehouse.spark
        staged = stage_folder(spark, feed_folder)
        skipped_metrics = Observation()
        skipped_files = staged.skipped.observe(
            skipped_metrics, F.count("*").alias("files")
        )
        staging_df, _ = run_concurrently(
            spark,
            lambda: (staging or self.warehouse.staging).replace(staged.rows),
            lambda: self.warehouse.store("skipped_files", skipped_files),
        )
        if skipped_count := skipped_metrics.get["files"]:
            log.warning(
                "%d files lack a feed column; see the table skipped_files",
                skipped_count,
            )
        return _log_summary("Staging", quality.staging_price_profile(staging_df))[0]

    def clean(self, staging: DataFrame | None = None) -> DataFrame:
        """Overwrite the ODS with the cleaned batch and the quarantine with its rejected rows."""
        batch = clean_batch(self._staged(staging), self.rules, self.created_at)
        return self._store_listings(batch.listings, batch.rejected)

    def build_mart(self) -> DataFrame:
        """Rebuild the mart from the stored ODS."""
        return self.warehouse.mart.replace(
            price_mart(self.warehouse.ods.read(), self.run_date)
        )

    def build_reports(self) -> None:
        """Build each report in `REPORTS` from the ODS and write it to a table of the same name."""
        ods = self.warehouse.ods.read()

        def write_report(name: str) -> None:
            self.warehouse.store(name, REPORTS[name](ods))

        run_concurrently(
            self.warehouse.spark, *[partial(write_report, name) for name in REPORTS]
        )

    def transform(self, staging: DataFrame | None = None) -> DataFrame:
        """Rebuild the ODS, the mart and the reports from a staged batch, and return the mart."""
        ods = self.clean(staging)
        mart, _, _ = run_concurrently(
            self.warehouse.spark,
            self.build_mart,
            self.build_reports,
            lambda: _log_summary("ODS", quality.ods_profile(ods)),
        )
        _log_summary(f"Mart of {mart.count()} rows, starting with", mart_preview(mart))
        return mart

    def refresh_strictly(
        self, staging: DataFrame | None = None
    ) -> BatchValidationResult:
        """Overwrite the ODS and the mart only if the whole batch passes validation.

        Failed checks are listed in the result's `causes`. Missing and out-of-range numbers do not
        fail the batch; those rows are quarantined as usual.
        """
        staging = self._staged(staging)
        result = BatchValidationResult(
            **quality.batch_violations(staging, self.rules).first().asDict()
        )
        if result.causes:
            log.warning("Batch refused, stored tables unchanged: %s", result.causes)
            return result
        ods = self.warehouse.ods
        mart = self.warehouse.mart
        batch = clean_batch(staging, self.rules, self.created_at)
        ods_version = ods.draft(batch.listings)
        mart_version = mart.draft(price_mart(ods.read(ods_version), self.run_date))
        self.warehouse.quarantine.replace(batch.rejected)
        ods.publish(ods_version)
        mart.publish(mart_version)
        return result

    def merge(
        self, staging: DataFrame | None = None, with_mart: bool = False
    ) -> DataFrame:
        """Upsert the batch into the ODS by URL, and optionally update the mart to match."""
        ods = self.warehouse.ods
        mart = self.warehouse.mart
        merged = merge_batch(
            ods.read(), self._staged(staging), self.rules, self.created_at
        )
        if not with_mart:
            return self._store_listings(merged.listings, merged.rejected)
        ods_version = self._draft_listings(merged.listings, merged.rejected)
        # Publish the ODS last so that a retry can still find the groups that listings moved out of.
        mart.replace(
            update_mart(
                mart.read(), ods.read(ods_version), merged.touched, self.run_date
            )
        )
        ods.publish(ods_version)
        return ods.read()

    def replay(self, staging: DataFrame | None = None) -> DataFrame:
        """Move repairable rows from the quarantine into the ODS and return each row's outcome.

        `staging` is the batch that the quarantined rows came from. Replaying is idempotent.
        """
        current_dfs = self.warehouse.ods.read(), self.warehouse.quarantine.read()
        result = replay_quarantine(
            *current_dfs, self._staged(staging), self.rules, self.created_at
        )
        ods = self.warehouse.ods
        quarantine = self.warehouse.quarantine
        ods_version, quarantine_version = run_concurrently(
            self.warehouse.spark,
            lambda: ods.draft(result.listings),
            lambda: quarantine.draft(result.rejected),
        )
        ods.publish(ods_version)
        quarantine.publish(quarantine_version)
        return result.outcomes

    def closing_checks(self) -> PostRunChecks:
        """Log and return the layer counts, the ODS profile and the mart's first row."""
        layers, profile, sample = run_concurrently(
            self.warehouse.spark,
            lambda: _log_summary("Layers", self.layer_counts()),
            lambda: _log_summary("ODS", quality.ods_profile(self.warehouse.ods.read())),
            lambda: _log_summary(
                "Mart sample", mart_preview(self.warehouse.mart.read())
            ),
        )
        return PostRunChecks(layers, profile[0], sample[0] if sample else None)

    def layer_counts(self) -> DataFrame:
        """Return the row count and maximum ID of each stored layer."""
        warehouse = self.warehouse
        return quality.layer_counts(
            staging=warehouse.staging.read(),
            ods=warehouse.ods.read(),
            mart=warehouse.mart.read(),
        )

    def steps(self, feed_folder: str, offers: DataFrame | None = None) -> Steps:
        """Return the ordered steps from feed to mart. With `offers`, an extract step runs first."""
        steps = {
            "load": partial(self.load, feed_folder),
            "clean": self.clean,
            "mart": self.build_mart,
        }
        if offers is None:
            return steps
        return {
            "extract": partial(extract, offers, feed_folder, self.run_date),
            **steps,
        }

    def run(
        self,
        steps: Steps,
        run_id: str | None = None,
        stop_after: str | None = None,
        retries: int = 1,
        retry_seconds: float = 0,
    ) -> PostRunChecks:
        """Run the steps in order, through `stop_after` if given, then run the post-run checks.

        A failed step is retried after `retry_seconds` and raises once its retries are exhausted.
        With `run_id`, completed steps write a marker file and are skipped when that run restarts.
        """
        spark = self.warehouse.spark
        self.warehouse.create_layers()
        for name, step in steps.items():
            marker_path = f"{self.warehouse.root}/_runs/{run_id}/{name}"
            if run_id and filesystem.exists(spark, marker_path):
                log.info("Step %s of run %s is already done", name, run_id)
            else:
                with scratch_scope(spark):
                    _run_with_retries(name, step, retries, retry_seconds)
            if run_id:
                filesystem.touch(spark, marker_path)
            if name == stop_after:
                break
        return self.closing_checks()

    def _staged(self, staging: DataFrame | None) -> DataFrame:
        return self.warehouse.staging.read() if staging is None else staging

    def _draft_listings(self, listings: DataFrame, rejected: DataFrame) -> str:
        version, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.ods.draft(listings),
            lambda: self.warehouse.quarantine.replace(rejected),
        )
        return version

    def _store_listings(self, listings: DataFrame, rejected: DataFrame) -> DataFrame:
        self.warehouse.ods.publish(self._draft_listings(listings, rejected))
        return self.warehouse.ods.read()


def _run_with_retries(
    name: str, step: Callable[[], object], retries: int, retry_seconds: float
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            step()
            return
        except Exception:
            if not retries_left:
                raise
            log.warning("Step %s failed and is tried again", name, exc_info=True)
            sleep(retry_seconds)
