"""Incremental loads: upsert a staged batch into the ODS by URL, or diff it against the ODS."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.etl.cleaning import (
    deduplicate_by_url,
    validate_listings,
    quarantine_rows,
)
from forecourt.functions.clock import time_or_now
from forecourt.functions.money import to_money
from forecourt.operators.ordering import first_per_group, with_row_id
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import materialize

# A change in any of these columns counts as an edit if the price is unchanged.
_DETAIL_COLUMNS = ("title", "year", "mileage_km", "city", "seller_type")


class MergedBatch(NamedTuple):
    """The merged ODS, the quarantined rows, and the brand and model of every row that changed."""

    listings: DataFrame
    rejected: DataFrame
    touched: DataFrame


def merge_batch(
    ods: DataFrame,
    staging: DataFrame,
    rules: Rules = DEFAULT_RULES,
    created_at: datetime | None = None,
) -> MergedBatch:
    """Upsert the staged batch into the ODS by URL.

    Updated rows keep their `id` and `created_at`. Incoming rows dated before the existing row are
    ignored. New IDs continue from the maximum existing ID. The merge is idempotent.

    The ODS is shuffled once, in a full outer join on URL. Rows with a null URL bypass the join.
    """

    def nest_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select("url", F.struct(*df.drop("url").columns).alias(alias))

    validated = validate_listings(staging, rules)
    target = nest_columns(ods.filter("url IS NOT NULL"), "old")
    joined = materialize(
        target.join(nest_columns(deduplicate_by_url(validated), "new"), "url", "full")
    )

    is_stale = F.expr("(new.parsing_date < old.parsing_date) IS TRUE")
    is_update = F.col("new").isNotNull() & ~is_stale
    existing = joined.filter("old IS NOT NULL")
    replaced = existing.filter(is_update)
    updates = replaced.select("url", "old", "new.*").withColumns(
        {"id": F.col("old.id"), "created_at": F.col("old.created_at")}
    )
    next_id = (ods.agg(F.max("id")).first()[0] or 0) + 1
    inserts = with_row_id(
        joined.filter("old IS NULL").select("url", "new.*"), ["id"], start=next_id
    )
    inserts = inserts.withColumn("created_at", time_or_now(created_at))
    upserts = updates.drop("old").unionByName(inserts)
    unchanged = existing.filter(~is_update).select("url", "old.*")
    return MergedBatch(
        listings=ods.filter("url IS NULL").unionByName(unchanged).unionByName(upserts),
        rejected=quarantine_rows(
            validated, joined.filter("new IS NOT NULL").select("new.id")
        ),
        touched=replaced.select("old.brand", "old.model").union(
            upserts.select(*schemas.MODEL_KEY)
        ),
    )


def snapshot_diff(
    ods: DataFrame, staging: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the batch's 'new', 'removed', 'repriced' and 'edited' URLs with old and new prices."""

    def select_for_diff(listings: DataFrame, prefix: str) -> DataFrame:
        details = F.struct(*_DETAIL_COLUMNS).alias(f"{prefix}_details")
        return listings.select(
            "url", F.col("price_rub").alias(f"{prefix}_price"), details
        )

    old = select_for_diff(
        first_per_group(ods.filter("url IS NOT NULL"), ["url"], ["id"]), "old"
    )
    new = select_for_diff(deduplicate_by_url(validate_listings(staging, rules)), "new")
    change_type = F.expr("""CASE WHEN old_price IS NULL THEN 'new'
                WHEN new_price IS NULL THEN 'removed'
                WHEN old_price != new_price THEN 'repriced'
                WHEN old_details != new_details THEN 'edited' END AS change_type""")
    price_change = to_money(F.col("new_price") - F.col("old_price")).alias(
        "price_change"
    )
    diff = old.join(new, "url", "full").select(
        "url", change_type, "old_price", "new_price", price_change
    )
    return diff.filter("change_type IS NOT NULL")


def mean_price_bridge(
    ods: DataFrame, staging: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose the change in each model's mean price between the ODS and the batch.

    The effects are the changes in the mean from dropping removed listings, repricing retained ones
    and adding new ones, in that order, so they sum to the total change. They are null if no listing
    is retained. A URL whose model changes is a departure from one model and an arrival in another.
    """
    key_cols = ["url", *schemas.MODEL_KEY]
    existing = ods.filter(F.col("url").isNotNull())
    batch = deduplicate_by_url(validate_listings(staging, rules))
    prices = existing.select(*key_cols, F.col("price_rub").alias("old")).unionByName(
        batch.select(*key_cols, F.col("price_rub").alias("new")),
        allowMissingColumns=True,
    )
    listings = prices.groupBy(*key_cols).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )

    def mean(price: Column) -> Column:
        return F.try_divide(F.sum(price).cast("double"), F.count(price))

    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    retained_old_avg = mean(F.when(in_both, old))
    retained_new_avg = mean(F.when(in_both, new))
    return listings.groupBy(*schemas.MODEL_KEY).agg(
        F.count(old).alias("old_count"),
        F.count_if(in_both).alias("stayed_count"),
        F.count(new).alias("new_count"),
        mean(old).alias("old_avg_price"),
        (retained_old_avg - mean(old)).alias("departures_effect"),
        (retained_new_avg - retained_old_avg).alias("repricing_effect"),
        (mean(new) - retained_new_avg).alias("arrivals_effect"),
        mean(new).alias("new_avg_price"),
    )
