"""Data quality plans that profile and audit the feed and the warehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.etl import mart, monitoring, quality
from forecourt.sources.inputs import read_input


def staging_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged batch's row count and its min, max and mean raw price.

    A post-load sanity check: no range validation has been applied yet, so unit errors stand out.
    """
    return quality.staging_price_profile(
        read_input(spark, data_dir, "staging_listings")
    )


def ods_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ODS row count, distinct cities and seller types, and price statistics.

    A sanity check after cleaning. The outlier report uses the same mean and standard deviation.
    """
    return quality.ods_profile(read_input(spark, data_dir, "ods_listings"))


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's first row, with formatted prices.

    This sample is logged at the end of a run as a quick sanity check of the output.
    """
    return mart.preview_from_ods(read_input(spark, data_dir, "ods_listings"))


def duplicate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged URLs that would violate the ODS uniqueness constraint.

    Returns one row per URL. The distinct price count separates harmless duplicates from conflicts.
    """
    return quality.duplicate_urls(read_input(spark, data_dir, "staging_listings"))


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed their ODS column length limits.

    Returns one row per staged row and column, to diagnose a rejection or a limit that is too low.
    """
    return quality.overlong_values(read_input(spark, data_dir, "staging_listings"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an all-or-nothing load would accept each delivered file, and if not, why.

    Returns one row per file, so only the invalid files need to be redelivered.
    """
    return quality.audit_files(read_input(spark, data_dir, "feed_files"))


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's redeliveries, invalid numeric values and late-arriving records per day.

    Indicates how reliable each day's data is. Unparseable dates are grouped under a null day.
    """
    return quality.feed_quality_by_day(read_input(spark, data_dir, "listing_feed"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct values and lengths of each raw feed field.

    Run this before loading a new source: a field's most frequent value reveals placeholders.
    """
    return quality.column_profile(read_input(spark, data_dir, "listing_feed"))


def feed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed days that follow missed runs, or have unusually low volume or many invalid numbers.

    Each day is compared with the preceding week, so the thresholds scale with market size.
    """
    return monitoring.detect_feed_incidents(read_input(spark, data_dir, "listing_feed"))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's data was corrected by later records.

    Shows which fields the collector initially gets wrong, and when a day's data is final.
    """
    return monitoring.feed_corrections(read_input(spark, data_dir, "listing_feed"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new records in each delivered file.

    Detects redelivered and overlapping files, even if their column order or line endings differ.
    """
    return monitoring.redelivered_records(read_input(spark, data_dir, "feed_files"))


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that appear in the feed in multiple variants.

    Tracking parameters and case differences split a listing's history. Each row gives the most
    common variant, to which the collector can normalize the others.
    """
    return monitoring.url_variants(read_input(spark, data_dir, "listing_feed"))
