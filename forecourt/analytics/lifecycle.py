"""Listing lifecycle metrics derived from daily observations.

Each URL has at most one observation per day, so window partition size is bounded by the number of
days, regardless of how many records the URL had in the feed.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.money import to_money
from forecourt.sources.scratch import materialize


def url_history_window() -> WindowSpec:
    """Return a window partitioned by URL and ordered by observation date."""
    return Window.partitionBy("url").orderBy("parsing_date")


def with_previous_observation(observations: DataFrame) -> DataFrame:
    """Add `previous_date` and `previous_price` from the URL's previous observation."""
    return observations.withColumns(
        {
            "previous_date": F.lag("parsing_date").over(url_history_window()),
            "previous_price": F.lag("price_rub").over(url_history_window()),
        }
    )


def price_periods(observations: DataFrame) -> DataFrame:
    """Build each URL's SCD Type 2 price history. `valid_to` is the next period's start date."""
    period_id = F.count_if(F.col("price_rub") != F.col("previous_price")).over(
        url_history_window()
    )
    numbered = with_previous_observation(observations).withColumn("period", period_id)
    periods = numbered.groupBy("url", "period", "price_rub").agg(
        F.min("parsing_date").alias("valid_from"),
        F.max("parsing_date").alias("last_seen"),
        F.count("*").alias("observations"),
    )
    period_window = Window.partitionBy("url").orderBy("period")
    return periods.select(
        "url",
        "valid_from",
        F.lead("valid_from").over(period_window).alias("valid_to"),
        "last_seen",
        "price_rub",
        to_money(F.col("price_rub") - F.lag("price_rub").over(period_window)).alias(
            "price_change"
        ),
        "observations",
    )


def listing_lifetimes(observations: DataFrame) -> DataFrame:
    """Summarize days on market and price changes per URL; `active` if seen on the latest date."""
    lifetimes = (
        with_previous_observation(observations)
        .groupBy("url")
        .agg(
            F.expr("min(parsing_date) AS first_seen"),
            F.expr("max(parsing_date) AS last_seen"),
            F.expr(
                "datediff(max(parsing_date), min(parsing_date)) + 1 AS days_on_market"
            ),
            F.expr("count(*) AS days_seen"),
            F.expr("min_by(price_rub, parsing_date) AS first_price"),
            F.expr("max_by(price_rub, parsing_date) AS last_price"),
            F.expr("count_if(price_rub < previous_price) AS price_cuts"),
            F.expr("count_if(price_rub > previous_price) AS price_rises"),
        )
    )
    lifetimes = materialize(lifetimes)
    return lifetimes.withColumn(
        "active", F.col("last_seen") == lifetimes.agg(F.max("last_seen")).scalar()
    )


def with_mileage_shortfall(observations: DataFrame) -> DataFrame:
    """Add `mileage_before`, the URL's maximum prior mileage, and the `shortfall` relative to it."""
    prior_window = url_history_window().rowsBetween(Window.unboundedPreceding, -1)
    with_max = observations.withColumn(
        "mileage_before", F.max("mileage_km").over(prior_window)
    )
    return with_max.withColumn(
        "shortfall", F.col("mileage_before") - F.col("mileage_km")
    )


def mileage_rollbacks(observations: DataFrame) -> DataFrame:
    """Summarize odometer rollbacks per URL: first occurrence, largest drop and days affected."""
    rollbacks = with_mileage_shortfall(observations).filter("shortfall > 0")
    return rollbacks.groupBy("url").agg(
        F.expr("min(parsing_date) AS first_rollback"),
        F.expr("min_by(mileage_before, parsing_date) AS mileage_before"),
        F.expr("min_by(mileage_km, parsing_date) AS mileage_after"),
        F.expr("max(shortfall) AS max_shortfall_km"),
        F.expr("count(*) AS days_below"),
    )


def listing_survival(observations: DataFrame, min_inactive_days: int = 7) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days on market for each seller type.

    A listing has ended if it was last seen at least `min_inactive_days` before the latest
    observation date. The rest are right-censored and count as at risk for their observed duration.
    """
    lifetimes = observations.groupBy("url").agg(
        F.expr("min_by(seller_type, parsing_date) AS seller_type"),
        F.expr("datediff(max(parsing_date), min(parsing_date)) + 1 AS duration_days"),
        F.expr("max(parsing_date) AS last_seen"),
    )
    cohorts = materialize(
        lifetimes.groupBy("seller_type", "duration_days", "last_seen").count()
    )
    inactive_days = F.datediff(cohorts.agg(F.max("last_seen")).scalar(), "last_seen")
    cohorts = cohorts.withColumn("is_over", inactive_days >= min_inactive_days)
    durations = cohorts.groupBy("seller_type", "duration_days").agg(
        F.expr("sum(IF(is_over, count, 0)) AS ended"),
        F.expr("sum(IF(is_over, 0, count)) AS censored"),
    )
    seller_window = Window.partitionBy("seller_type")
    at_risk = F.expr("sum(ended + censored)").over(
        seller_window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(F.expr("1 - ended / at_risk")).over(
        seller_window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "seller_type",
        "duration_days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )
