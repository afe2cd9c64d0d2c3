"""Parse staged text into typed listings and quarantine rejected rows with a reason."""

from datetime import datetime
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions import parsing
from forecourt.functions.clock import time_or_now
from forecourt.functions.titles import extract_brand, extract_model
from forecourt.operators.ordering import first_per_group, with_row_id
from forecourt.rules import DEFAULT_RULES, TEXT_LIMITS, Rules


class CleanedBatch(NamedTuple):
    """ODS rows and quarantine rows, which together account for every staged row."""

    listings: DataFrame
    rejected: DataFrame


def parse_listings(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse `brand`, `model`, `year`, `price_rub` and `mileage_km`, and add a `fault` column.

    `fault` is the first failed numeric check: 'missing', 'malformed', 'price_range', 'year_range'
    or 'mileage_range', or null for a valid row. The price is validated before rounding to cents.
    """
    price_text = F.col("_price")
    is_numeric = F.col("_numeric")
    price = F.col("price_rub")
    year = F.col("year")
    mileage = F.col("mileage_km")
    parsed = (
        staged.withColumn("_price", parsing.remove_spaces(F.col("price_raw")))
        .withColumn("_numeric", parsing.is_decimal(price_text))
        .withColumns(
            {
                "price_rub": F.when(
                    is_numeric, parsing.to_decimal(price_text, schemas.MONEY)
                ),
                "year": parsing.parse_int(F.col("year_raw")),
                "mileage_km": parsing.parse_int(F.col("mileage_raw")),
            }
        )
    )
    is_parseable = (
        year.isNotNull()
        & mileage.isNotNull()
        & (is_numeric | parsing.is_not_finite(price_text))
    )
    price_in_range = parsing.is_strictly_between(
        price_text, price, rules.price_above, rules.price_below
    )
    fault = (
        F.when(~parsing.has_text("price_raw", "year_raw", "mileage_raw"), "missing")
        .when(~is_parseable, "malformed")
        .when(~price_in_range, "price_range")
        .when(~year.between(rules.min_year, rules.max_year), "year_range")
        .when(
            ~mileage.between(rules.min_mileage, rules.mileage_below - 1),
            "mileage_range",
        )
    )
    # A one-row generator blocks predicate pushdown, which would repeat the parsing in every filter.
    pushdown_barrier = F.inline(
        F.array(F.struct(year, price, mileage, fault.alias("fault")))
    )
    title = F.col("title")
    return parsed.select(*staged.columns, pushdown_barrier).withColumns(
        {
            "brand": extract_brand(title),
            "model": extract_model(title, rules.strip_comma),
        }
    )


def text_length(column: str) -> Column:
    """Return the length in characters, excluding trailing spaces since they can be truncated."""
    return F.char_length(F.rtrim(column))


def is_overlong() -> Column:
    """Check whether any text field of a parsed row exceeds its ODS column's length limit."""
    too_long = [text_length(column) > limit for column, limit in TEXT_LIMITS.items()]
    return F.coalesce(reduce(or_, too_long), F.lit(False))


def validate_listings(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse staged rows and add a rejection `reason` to those that fail row-level validation."""
    reason = F.coalesce("fault", F.when(is_overlong(), "overlong"))
    truncated = {
        column: F.substring(column, 1, limit) for column, limit in TEXT_LIMITS.items()
    }
    return parse_listings(staging, rules).withColumns({"reason": reason, **truncated})


def deduplicate_by_url(validated: DataFrame) -> DataFrame:
    """Return the valid row with the lowest staging `id` per URL, dropping rows with a null URL."""
    valid_rows = validated.filter("reason IS NULL AND url IS NOT NULL")
    return first_per_group(
        valid_rows.select("id", "parsing_date", "url", *schemas.CAR_FIELDS),
        ["url"],
        ["id"],
    )


def first_ids_per_url(valid_rows: DataFrame) -> DataFrame:
    """Return the lowest `id` per `url`. Null URLs are not duplicates, so all their ids are kept."""
    url_groups = valid_rows.groupBy("url", F.when(F.col("url").isNull(), F.col("id")))
    return url_groups.agg(F.min("id").alias("id")).select("url", "id")


def quarantine_rows(validated: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return rows whose `id` is not in `accepted`, with a rejection reason and source listing id.

    Rows are projected to the quarantine columns before the anti-join, which drops the raw record.
    Invalid rows also go through the join, since a separate branch for them would read and parse
    the whole batch again.
    """
    rows = validated.withColumn(
        "listing_id", F.get_json_object("raw_json", "$.listing_id")
    )
    rejected = rows.select(*schemas.QUARANTINE.names).join(
        accepted.select("id"), "id", "left_anti"
    )
    url_reason = F.when(F.col("url").isNull(), "missing_url").otherwise("duplicate_url")
    return rejected.withColumn("reason", F.coalesce("reason", url_reason))


def rejected_rows(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that `clean_batch` would quarantine, without assigning ODS ids."""
    validated = validate_listings(staging, rules)
    return quarantine_rows(
        validated, first_ids_per_url(validated.filter("reason IS NULL"))
    )


def clean_batch(
    staging: DataFrame,
    rules: Rules = DEFAULT_RULES,
    created_at: datetime | None = None,
    on_malformed: Literal["drop", "error"] = "drop",
) -> CleanedBatch:
    """Clean a staged batch, keeping the first valid row per URL and reassigning ids from 1.

    Deduplication and id assignment use only URLs and ids. Full rows are then joined once on their
    unique id, which avoids skew even if one URL accounts for a third of the batch.
    """
    validated = validate_listings(staging, rules)
    is_valid = F.col("reason").isNull()
    if on_malformed == "error":
        error_message = F.format_string("Staged row %d holds a malformed number", "id")
        is_valid = F.when(
            F.col("reason") == "malformed", F.raise_error(error_message)
        ).otherwise(is_valid)
    accepted = with_row_id(
        first_ids_per_url(validated.filter(is_valid)).select("id"),
        ["id"],
        name="ods_id",
    )
    listings = validated.join(accepted, "id").withColumns(
        {"id": F.col("ods_id"), "created_at": time_or_now(created_at)}
    )
    return CleanedBatch(
        listings.select(*schemas.ODS.names), quarantine_rows(validated, accepted)
    )
