"""Convert collected offers to feed records, and load feed records into the staging layer."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.clock import date_or_today
from forecourt.functions.parsing import parse_date
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import in_sorted_ranges, with_preceding_aggregates
from forecourt.sources.csv_feed import read_chunks, read_written_feed, parse_records
from forecourt.sources.tables import create_empty_df

URL_PREFIX = "https://listings.example/"

# Staging stores the feed's numeric fields as strings, under these names.
RAW_NAMES = {"price": "price_raw", "year": "year_raw", "mileage": "mileage_raw"}


class StagedFiles(NamedTuple):
    """The staged `rows`, and the `skipped` files with their missing columns in `lacking`."""

    rows: DataFrame
    skipped: DataFrame


def to_feed(
    offers: DataFrame, run_date: date | None = None, url_prefix: str = URL_PREFIX
) -> DataFrame:
    """Convert typed offers to nine-field string records. Nulls become ''; no rows are dropped."""
    stringified = offers.selectExpr(
        *[f"coalesce(string({c}), '') AS {c}" for c in schemas.OFFERS.names]
    )
    return stringified.withColumns(
        {
            "url": F.concat(F.lit(url_prefix), "listing_id"),
            "title": F.expr("concat(brand, ' ', model, ', ', year)"),
            "parsing_date": F.date_format(date_or_today(run_date), "yyyy-MM-dd"),
        }
    ).select(*schemas.FEED_FIELDS)


def raw_json() -> Column:
    """Serialize the nine feed fields as a JSON object, including nulls, for row-level lineage."""
    return F.to_json(F.struct(*schemas.FEED_FIELDS), {"ignoreNullFields": "false"})


def as_staged(records: DataFrame) -> DataFrame:
    """Map feed records to the staging columns, except `id`. Only the date is parsed."""
    staging_columns = {
        "raw_json": raw_json(),
        "parsing_date": parse_date(F.col("parsing_date")),
    }
    return records.withColumns(staging_columns).withColumnsRenamed(RAW_NAMES)


def _with_cumulative_offsets(sorted_counts: DataFrame) -> DataFrame:
    """Add `earlier`, the total `size` of preceding files or chunks, to `in_sorted_ranges` output."""
    return with_preceding_aggregates(
        sorted_counts, {"earlier": "size"}, order_by=["_slot"], band=F.col("_range")
    )


def stage_folder(spark: SparkSession, folder: str) -> StagedFiles:
    """Stage a feed folder, whether written by `write_feed` or delivered externally."""
    written_feed = read_written_feed(spark, folder)
    if written_feed is None:
        return stage_files(read_chunks(spark, folder))
    return StagedFiles(
        _stage_written_feed(written_feed), create_empty_df(spark, schemas.SKIPPED_FILES)
    )


def _stage_written_feed(records: DataFrame) -> DataFrame:
    """Stage records with sequential ids in file order, using per-file counts from a first pass."""
    indexed = records.withColumn("line", F.monotonically_increasing_id())
    counts = indexed.groupBy("file").agg(
        F.count("*").alias("size"), F.min("line").alias("first")
    )
    counts = in_sorted_ranges(counts, ["file"])
    offsets = _with_cumulative_offsets(counts).select(
        "file", "size", "first", "earlier"
    )
    # Each file is read by a single task, so its `line` values are consecutive. If they start at a
    # different value in the second pass, the modulo still yields each of the file's ids exactly once.
    position = F.pmod(F.col("line") - F.col("first"), "size")
    staged = as_staged(join_lookup(indexed, offsets, ["file"]))
    return staged.withColumn("id", F.col("earlier") + position + 1).select(
        *schemas.STAGING.names
    )


def stage_files(chunks: DataFrame) -> StagedFiles:
    """Stage the output of `read_chunks`, assigning ids by file and then by position in the file.

    Files with numeric names are ordered numerically, others by name. Only the per-chunk record
    counts are sorted, never the records themselves.
    """
    sort_keys = [F.substring_index("file", ".", 1).try_cast("long"), "file", "piece"]
    counts = in_sorted_ranges(
        chunks.select("file", "piece", "size", "lacking"), sort_keys
    )
    offsets = _with_cumulative_offsets(counts)
    with_offsets = join_lookup(
        chunks, offsets.select("file", "piece", "earlier"), ["file", "piece"]
    )
    records = as_staged(parse_records(with_offsets, "earlier"))
    rows = records.withColumn("id", F.col("earlier") + F.col("position") + 1)
    skipped = counts.filter("size(lacking) > 0").select("file", "lacking").distinct()
    return StagedFiles(rows.select(*schemas.STAGING.names), skipped)
