"""Inventory turnover, price cut timing and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.analytics.lifecycle import url_history_window, with_previous_observation
from forecourt.functions.money import percentage
from forecourt.schemas import MODEL_KEY
from forecourt.sources.scratch import materialize

# A listing first seen within this many days of the archive's start may predate the archive.
WARM_UP_DAYS = 7


def model_turnover(
    observations: DataFrame, inactive_days: int = 7, sales_window_days: int = 28
) -> DataFrame:
    """Compute inventory, recent sales and days of supply per brand and model.

    A listing is assigned to the model of its latest observation and counts as sold once it has
    been absent for `inactive_days`. Metrics are therefore computed as of a cutoff that many days
    before the archive ends, the last date with known outcomes. Inventory is the listings first
    seen by the cutoff and seen again after it. Sales cover the `sales_window_days` ending at the
    cutoff. `days_of_supply` is null if there are no sales.
    """
    lifespans = observations.groupBy("url").agg(
        F.max_by(F.struct(*MODEL_KEY), "parsing_date").alias("car"),
        F.min("parsing_date").alias("first_seen"),
        F.max("parsing_date").alias("last_seen"),
    )
    span_counts = materialize(
        lifespans.groupBy("car.brand", "car.model", "first_seen", "last_seen").count()
    )
    with_cutoff = span_counts.withColumn(
        "day", F.date_sub(span_counts.agg(F.max("last_seen")).scalar(), inactive_days)
    )
    is_sold = F.col("last_seen") <= F.col("day")
    listings_count = F.col("count")
    on_sale_count = F.sum(F.when(~is_sold, listings_count).otherwise(0))
    sold_count = F.sum(F.when(is_sold, listings_count).otherwise(0))
    days_listed = listings_count * (F.datediff("last_seen", "first_seen") + 1)
    return (
        with_cutoff.filter("first_seen <= day")
        .filter(F.datediff("day", "last_seen") < sales_window_days)
        .groupBy(*MODEL_KEY)
        .agg(
            on_sale_count.alias("on_sale_count"),
            sold_count.alias("sold_count"),
            F.try_divide(F.sum(F.when(is_sold, days_listed)), sold_count).alias(
                "avg_days_to_sell"
            ),
            F.try_divide(on_sale_count * sales_window_days, sold_count).alias(
                "days_of_supply"
            ),
        )
    )


def _with_known_start(totals: DataFrame, warm_up_days: int) -> DataFrame:
    """Add a `known_start` flag, true where `first_seen` falls after the warm-up period."""
    totals = materialize(totals)
    archive_start = totals.agg(F.min("first_seen")).scalar()
    return totals.withColumn(
        "known_start", F.datediff("first_seen", archive_start) >= warm_up_days
    )


def price_cut_timing(
    observations: DataFrame, warm_up_days: int = WARM_UP_DAYS
) -> DataFrame:
    """Compute price cut frequency and depth per seller type and week on the market (1-based).

    The week is null for listings with an unknown start date, meaning those first seen within
    `warm_up_days` of the archive's start. `cut_share` is the percentage of observations priced
    below the previous one, excluding each listing's first observation. `cut_depth` is the total
    reduction as a percentage of the pre-cut prices.
    """
    price_history = with_previous_observation(observations).withColumn(
        "first_seen", F.min("parsing_date").over(url_history_window())
    )
    week = F.floor(F.datediff("parsing_date", "first_seen") / 7).cast("int") + 1
    price = F.col("price_rub")
    previous_price = F.col("previous_price")
    totals = price_history.groupBy("seller_type", "first_seen", week.alias("week")).agg(
        F.count(previous_price).alias("followed"),
        F.count_if(price < previous_price).alias("cuts"),
        F.sum(F.when(price < previous_price, previous_price - price)).alias(
            "taken_off"
        ),
        F.sum(F.when(price < previous_price, previous_price)).alias("before_cuts"),
    )
    return (
        _with_known_start(totals, warm_up_days)
        .filter("followed > 0")
        .groupBy(
            "seller_type",
            F.when(F.col("known_start"), F.col("week")).alias("week_on_market"),
        )
        .agg(
            F.sum("followed").alias("observations"),
            F.sum("cuts").alias("cut_count"),
            percentage(F.sum("cuts"), F.sum("followed")).alias("cut_share"),
            (100 * F.sum("taken_off").cast("double") / F.sum("before_cuts")).alias(
                "cut_depth"
            ),
        )
    )


def cohort_retention(
    observations: DataFrame, warm_up_days: int = WARM_UP_DAYS
) -> DataFrame:
    """Compute weekly cohort retention from each listing's latest observation per week.

    For each `cohort_week` and `weeks_later`, return the number of listings still observed, their
    share of the cohort, and the ratio of their prices to the same listings' first-week prices.
    Listings first seen within `warm_up_days` of the archive's start have an unknown start date
    and form a separate cohort with a null `cohort_week`.
    """
    week = F.trunc("parsing_date", "week")
    weekly = observations.select(
        "url",
        "parsing_date",
        "price_rub",
        F.min("parsing_date").over(url_history_window()).alias("first_seen"),
        (~F.lead(week).over(url_history_window()).eqNullSafe(week)).alias("ends_week"),
    ).filter("ends_week")
    first_week = F.trunc("first_seen", "week")
    totals = (
        weekly.withColumn(
            "first_price", F.first("price_rub").over(url_history_window())
        )
        .groupBy(
            "first_seen",
            (F.datediff(week, first_week) / 7).cast("int").alias("weeks_later"),
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("price_rub").alias("prices"),
            F.sum("first_price").alias("first_prices"),
        )
    )
    cohorts = (
        _with_known_start(totals, warm_up_days)
        .groupBy(
            F.when(F.col("known_start"), first_week).alias("cohort_week"), "weeks_later"
        )
        .agg(
            F.sum("count").alias("listings_count"),
            F.expr("try_divide(double(sum(prices)), sum(first_prices)) AS price_ratio"),
        )
    )
    cohort_size = F.max("listings_count").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn(
        "retained_share", percentage(F.col("listings_count"), cohort_size)
    )
