"""Forecast each car model's daily mean price one week ahead.

The mean price fluctuates as listings are added and removed, but is mean-reverting. The forecast
shrinks the last observed mean toward the four-week moving average. The shrinkage factor for each
horizon is fitted on the pooled history of all car models.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import mean_money
from forecourt.schemas import MODEL_KEY
from forecourt.sources.scratch import materialize

# Candidate shrinkage factors, and the relative tolerance for a tie with the minimum error.
_SHRINKAGE_FACTORS = [tenths / 10 for tenths in range(11)]
_ERROR_TOLERANCE = 0.005


def forecast_model_prices(
    observations: DataFrame, horizon: int = 7, history_days: int = 28
) -> DataFrame:
    """Backtest on the last `horizon` observed days, returning forecast and actual prices.

    Only car models observed on at least `history_days` days up to the cutoff are forecast.
    """
    daily_prices = observations.groupBy(
        *MODEL_KEY, F.col("parsing_date").alias("day")
    ).agg(mean_money(F.sum("price_rub"), F.count("*")).alias("price"))
    daily_prices = materialize(daily_prices)
    cutoff = F.date_sub(daily_prices.agg(F.max("day")).scalar(), horizon)
    history = (
        daily_prices.dropna(subset=MODEL_KEY)
        .withColumn("cutoff", cutoff)
        .filter("day <= cutoff")
    )

    date_window = Window.partitionBy(*MODEL_KEY).orderBy(F.unix_date("day"))
    series = history.withColumns(
        {
            "level": F.avg(F.col("price").cast("double")).over(
                date_window.rangeBetween(1 - history_days, 0)
            ),
            "later": F.collect_list(F.struct("day", "price")).over(
                date_window.rangeBetween(1, horizon)
            ),
            "days_seen": F.count("*").over(Window.partitionBy(*MODEL_KEY)),
            "is_last": F.lead("day").over(date_window).isNull(),
        }
    ).filter(F.col("days_seen") >= history_days)

    origins = series.filter("is_last").selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS ahead"
    )
    forecasts = origins.join(
        F.broadcast(_select_shrinkage_by_horizon(series)), "ahead", "left"
    ).selectExpr(
        *MODEL_KEY,
        "date_add(cutoff, ahead) AS forecast_date",
        "price + coalesce(pull, 0) * (level - price) AS forecast_price",
    )
    actuals = daily_prices.selectExpr(
        *MODEL_KEY, "day AS forecast_date", "price AS actual_price"
    )
    backtest = forecasts.join(actuals, [*MODEL_KEY, "forecast_date"], "left")
    return backtest.select(
        *MODEL_KEY, "forecast_date", "actual_price", "forecast_price"
    )


def _select_shrinkage_by_horizon(series: DataFrame) -> DataFrame:
    """Select the smallest shrinkage factor (`pull`) with near-minimal historical error per horizon.

    The error is nearly flat around its minimum, where a smaller factor is safer in any given week.
    """
    outcomes = series.select(
        F.explode("later").alias("outcome"),
        "day",
        F.col("price").cast("double"),
        "level",
    )
    price_change = F.col("outcome.price") - F.col("price")
    gap_to_mean = F.col("level") - F.col("price")
    errors = [
        F.sum(F.abs(price_change - factor * gap_to_mean))
        for factor in _SHRINKAGE_FACTORS
    ]
    error_threshold = F.least(*errors) * (1 + _ERROR_TOLERANCE)
    candidates = [
        F.when(error <= error_threshold, factor)
        for error, factor in zip(errors, _SHRINKAGE_FACTORS)
    ]
    days_ahead = F.datediff("outcome.day", "day").alias("ahead")
    return outcomes.groupBy(days_ahead).agg(F.coalesce(*candidates).alias("pull"))
