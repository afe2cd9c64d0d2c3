"""Read-only data quality checks and profiles for the feed and each layer."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from forecourt import schemas
from forecourt.etl.cleaning import is_overlong, parse_listings, text_length
from forecourt.etl.staging import RAW_NAMES
from forecourt.functions import parsing
from forecourt.functions.money import format_money
from forecourt.operators.spread import as_scalar, compute_price_stats
from forecourt.rules import DEFAULT_RULES, TEXT_LIMITS, Rules
from forecourt.sources.csv_feed import parse_records, split_documents, rebalance_chunks


def layer_counts(**layers: DataFrame) -> DataFrame:
    """Return each layer's row count and maximum ID, which match after a successful refresh."""
    counts = [
        df.agg(
            F.lit(name).alias("layer"),
            F.count("*").alias("row_count"),
            F.max("id").alias("max_id"),
        )
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def staging_price_profile(staging: DataFrame) -> DataFrame:
    """Return the row count and the min, max and mean raw price, both numeric and formatted.

    Range rules are not applied. Unparseable prices and magnitudes of 1e20 or more are skipped.
    """
    text = F.col("text")
    price = F.when(
        parsing.is_decimal(text), parsing.to_decimal(text, DecimalType(38, 18))
    )
    raw_prices = staging.select(parsing.remove_spaces(F.col("price_raw")).alias("text"))
    stats = raw_prices.select(price.alias("price")).selectExpr(
        "count(*) AS row_count",
        "count(price) AS price_count",
        "min(price) AS min",
        "max(price) AS max",
        # Reduce the decimal scale so that summing many large prices does not overflow.
        "try_divide(sum(CAST(price AS DECIMAL(38,8))), count(price)) AS avg",
    )
    stat_names = ("min", "max", "avg")
    return stats.select(
        "row_count",
        "price_count",
        *[F.col(name).cast("double").alias(f"{name}_price") for name in stat_names],
        *[format_money(F.col(name)).alias(f"{name}_text") for name in stat_names],
    )


def ods_profile(ods: DataFrame) -> DataFrame:
    """Return the row count, distinct city and seller type counts, and price mean and stddev."""
    stats = as_scalar(compute_price_stats(ods).select("mean", "stddev"))
    counts = (
        ods.groupBy("city", "seller_type")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS total_cleaned",
            "count(DISTINCT city) AS unique_cities",
            "count(DISTINCT seller_type) AS unique_seller_types",
        )
    )
    return counts.withColumns(
        {"avg_price": stats["mean"], "stddev_price": stats["stddev"]}
    )


def duplicate_urls(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return URLs shared by multiple valid rows, which would violate the ODS unique constraint."""
    valid = parse_listings(staging, rules).filter("fault IS NULL AND url IS NOT NULL")
    url_stats = valid.groupBy("url").agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_distinct("price_rub").alias("distinct_prices"),
    )
    return url_stats.filter("row_count > 1")


def overlong_values(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ODS column length violations in valid rows, with the actual and maximum lengths."""
    lengths = [
        F.struct(
            F.lit(column).alias("column_name"),
            text_length(column).alias("value_length"),
            F.lit(limit).alias("max_length"),
        )
        for column, limit in TEXT_LIMITS.items()
    ]
    overlong = parse_listings(staging, rules).filter(
        F.col("fault").isNull() & is_overlong()
    )
    return overlong.select("id", F.inline(F.array(*lengths))).filter(
        "value_length > max_length"
    )


def _count_violations(
    parsed: DataFrame, group_cols: list[str], **extra_conditions: Column
) -> DataFrame:
    """Count strict refresh violations and rows matching each of `extra_conditions`, per batch."""
    is_valid = F.col("fault").isNull()
    conditions = {
        "staged_rows": F.lit(True),
        "valid_rows": is_valid,
        "malformed_rows": F.col("fault") == "malformed",
        "overlong_rows": is_valid & is_overlong(),
        **extra_conditions,
    }
    per_url = parsed.groupBy(
        *group_cols, F.when(is_valid, F.col("url")).alias("valid_url")
    ).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return per_url.groupBy(*group_cols).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in conditions],
        F.expr("count_if(valid_url IS NOT NULL AND valid_rows > 1) AS duplicate_urls"),
    )


def batch_violations(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with counts of staged, valid, malformed and overlong rows and duplicate URLs."""
    return _count_violations(parse_listings(staging, rules), [])


def audit_files(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate each (`file_id`, `content`) CSV file as a separate batch.

    `verdict` is 'ok' or the first reason an all-or-nothing load would reject the file.
    """
    file_columns = ["file_id", "layout_fault"]
    records = file_records(files).withColumnsRenamed(RAW_NAMES)
    raw_date = F.col("parsing_date")
    is_invalid_date = (raw_date != "") & parsing.parse_date(raw_date).isNull()
    verdict_expr = """coalesce(layout_fault, CASE
        WHEN bad_dates > 0 THEN 'bad_date'
        WHEN malformed_rows > 0 THEN 'malformed'
        WHEN overlong_rows > 0 THEN 'overlong'
        WHEN duplicate_urls > 0 THEN 'duplicate_url'
        ELSE 'ok' END) AS verdict"""
    counts = _count_violations(
        parse_listings(records, rules),
        file_columns,
        bad_dates=is_invalid_date,
        record_count=F.col("position").isNotNull(),
    )
    return counts.selectExpr(
        "file_id", "record_count", "valid_rows AS valid_count", verdict_expr
    )


def file_records(files: DataFrame) -> DataFrame:
    """Parse each file into records tagged with the file's `layout_fault`.

    A file with no records yields one row with a null `position`.
    """
    with_size = files.withColumn("bytes", F.octet_length("content"))
    layout_fault = F.when(F.col("bytes") == 0, "empty").when(
        F.size("lacking") > 0, "missing_column"
    )
    chunks = split_documents(with_size).withColumn("layout_fault", layout_fault)
    return parse_records(
        rebalance_chunks(chunks), "file_id", "layout_fault", keep_empty=True
    )


def feed_quality_by_day(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count delivered, distinct, valid, invalid (by error type) and late records per feed date."""
    parsed = parse_listings(feed.withColumnsRenamed(RAW_NAMES), rules)
    with_feed_date = parsed.withColumn(
        "feed_date", parsing.parse_date(F.col("parsing_date"))
    )
    is_late = F.expr("date(received_at) > feed_date AS is_late")
    records = with_feed_date.groupBy("record_id", "feed_date", "fault", is_late).count()
    return records.groupBy("feed_date").agg(
        F.expr("sum(count) AS delivered"),
        F.expr("count(*) AS records"),
        F.expr("count_if(fault = 'missing') AS missing"),
        F.expr("count_if(fault = 'malformed') AS malformed"),
        F.expr("count_if(endswith(fault, '_range')) AS out_of_range"),
        F.expr("count_if(fault IS NULL) AS valid"),
        F.expr("count_if(is_late) AS late"),
    )


def column_profile(
    records: DataFrame, columns: tuple[str, ...] = schemas.FEED_FIELDS
) -> DataFrame:
    """Return each string column's null, empty and distinct counts, maximum length and mode."""
    unpivoted = records.unpivot([], list(columns), "column_name", "value")
    # Add a zero-count row per column so the profile lists every column of an empty table.
    dummy_rows = records.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    counts = unpivoted.groupBy("column_name", "value").count()
    profile = (
        counts.unionByName(dummy_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(value = '', count, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(char_length(value)) AS max_length"),
            F.expr(
                "min(IF(value != '', struct(-count AS rarity, value), NULL)) AS top"
            ),
        )
    )
    mode_cols = {
        "top_value": F.col("top.value"),
        "top_count": F.expr("coalesce(-top.rarity, 0)"),
    }
    return profile.withColumns(mode_cols).drop("top")
