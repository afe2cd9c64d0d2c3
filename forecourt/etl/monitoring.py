"""Monitor the feed collector for incidents, corrections, redeliveries and inconsistent URLs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.etl.history import validate_records
from forecourt.etl.quality import feed_quality_by_day, file_records
from forecourt.functions.money import mean_money, percentage
from forecourt.functions.parsing import has_text
from forecourt.operators.joins import join_lookup
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schemas import FEED_FIELDS
from forecourt.sources.scratch import materialize


def detect_feed_incidents(
    feed: DataFrame,
    rules: Rules = DEFAULT_RULES,
    baseline_days: int = 7,
    min_volume_ratio: float = 0.5,
    max_share_drop: int = 10,
) -> DataFrame:
    """Compare each feed date with a rolling baseline of the previous `baseline_days` feed dates.

    `status` is the first match: 'after_gap' if runs were missed immediately before the date,
    'low_volume' if the record count is below `min_volume_ratio` of the baseline, 'bad_numbers' if
    the share of valid records fell by more than `max_share_drop` percentage points, else 'ok'.
    """
    daily_quality = feed_quality_by_day(feed, rules).filter(
        F.col("feed_date").isNotNull()
    )
    date_window = Window.orderBy(
        "feed_date"
    )  # Unpartitioned, but only one row per day.
    baseline = date_window.rowsBetween(-baseline_days, -1)
    gap_days = F.datediff("feed_date", F.lag("feed_date").over(date_window))
    baseline_share = percentage(
        F.sum("valid").over(baseline), F.sum("records").over(baseline)
    )
    metrics = daily_quality.select(
        "feed_date",
        F.zeroifnull(gap_days - 1).alias("days_missed"),
        "records",
        F.avg("records").over(baseline).alias("usual_records"),
        percentage(F.col("valid"), F.col("records")).alias("valid_share"),
        baseline_share.alias("usual_valid_share"),
    )
    status = (
        F.when(F.col("days_missed") > 0, "after_gap")
        .when(
            F.col("records") < F.col("usual_records") * min_volume_ratio, "low_volume"
        )
        .when(
            F.col("valid_share") < F.col("usual_valid_share") - max_share_drop,
            "bad_numbers",
        )
        .otherwise("ok")
    )
    return metrics.withColumn("status", status)


def feed_corrections(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize corrected observations, changed fields and correction latency per feed date.

    Compares the first and last valid record of each listing and day. Listings are keyed by URL and
    `listing_id`, since different cars can share a placeholder URL. `settled_after_days` is the
    number of days during which that date's published metrics could still change.
    """
    version = F.struct("received_at", "record_id", "price_rub", "mileage_km", "title")
    observations = (
        validate_records(feed, rules)
        .filter("reason IS NULL")
        .groupBy("url", "listing_id", F.col("parsing_date").alias("feed_date"))
        .agg(F.min(version).alias("original"), F.max(version).alias("final"))
    )

    def has_changed(field: str) -> Column:
        return ~F.col("original")[field].eqNullSafe(F.col("final")[field])

    price_diff = F.abs(F.col("final.price_rub") - F.col("original.price_rub"))
    return observations.groupBy("feed_date").agg(
        F.count("*").alias("observations"),
        F.count_if(has_changed("record_id")).alias("corrected"),
        F.count_if(has_changed("price_rub")).alias("price_changes"),
        F.count_if(has_changed("mileage_km")).alias("mileage_changes"),
        F.count_if(has_changed("title")).alias("title_changes"),
        mean_money(F.sum(price_diff), F.count_if(has_changed("price_rub"))).alias(
            "avg_price_shift"
        ),
        F.max(F.datediff("final.received_at", "feed_date")).alias("settled_after_days"),
    )


def redelivered_records(files: DataFrame) -> DataFrame:
    """Count the total and previously unseen records in each non-empty (`file_id`, `content`) file.

    Records are compared on the nine feed fields, so a resent file has a `new_count` of 0 even if
    its column order, quoting or line endings changed. `first_source_id` is the earliest prior file
    that shares a record with it. Only digests are shuffled, and files are never compared pairwise.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*FEED_FIELDS)), 256)).alias("digest")
    records = file_records(files).filter(F.col("position").isNotNull())
    digest_counts = materialize(records.groupBy(digest, "file_id").count())
    shared_digests = (
        digest_counts.groupBy("digest")
        .agg(F.min("file_id").alias("source_id"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
        .drop("files")
    )
    earlier_file_id = F.when(F.col("source_id") < F.col("file_id"), F.col("source_id"))
    return (
        join_lookup(digest_counts, shared_digests, ["digest"], "left")
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("record_count"),
            F.count_if(earlier_file_id.isNull()).alias("new_count"),
            F.min(earlier_file_id).alias("first_source_id"),
        )
    )


def canonical_url(url: Column) -> Column:
    """Lowercase a URL and strip surrounding spaces, query string, fragment and trailing slashes."""
    base_url = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.rtrim(F.lower(F.trim(base_url)), F.lit("/"))


def url_variants(feed: DataFrame) -> DataFrame:
    """Return canonical URLs that have multiple variants, each with its most frequent variant.

    URLs are matched exactly everywhere else, so each extra variant splits a listing's history.
    `stray_count` is the number of rows that use a variant other than `usual_url`.
    """
    url_counts = feed.filter(has_text("url")).groupBy("url").count()
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), "url", "count"))
    variant_stats = url_counts.groupBy(
        canonical_url(F.col("url")).alias("canonical_url")
    ).agg(
        most_frequent["url"].alias("usual_url"),
        F.count("*").alias("spellings"),
        F.sum("count").alias("row_count"),
        (F.sum("count") - most_frequent["count"]).alias("stray_count"),
    )
    return variant_stats.filter(F.col("spellings") > 1)
