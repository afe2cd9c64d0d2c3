"""Incremental monthly rollups of each listing's daily prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import mean_money, to_money
from forecourt.schemas import DATE, LONG, MONEY, TEXT, schema

# `days` is a bitmask: bit n is set if the summary includes day n of the month.
SUMMARY_SCHEMA = schema(
    url=TEXT,
    period_start=DATE,
    days=LONG,
    first_seen=DATE,
    last_seen=DATE,
    first_price=MONEY,
    last_price=MONEY,
    min_price=MONEY,
    max_price=MONEY,
    total_price=MONEY,
)

_SUMMARY_KEY = ["url", "period_start"]
_PRICE_COLUMNS = ("first_price", "last_price", "min_price", "max_price")


def merge_monthly_summaries(summaries: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge observations into the monthly summaries, skipping days that are already included."""
    return (
        summaries.unionByName(_unsummarized_days(summaries, observations))
        .groupBy(_SUMMARY_KEY)
        .agg(
            F.bit_or("days").alias("days"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min_by("first_price", "first_seen").alias("first_price"),
            F.max_by("last_price", "last_seen").alias("last_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            to_money(F.sum("total_price")).alias("total_price"),
        )
    )


def as_periods(summaries: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per summary (`grain` 'month') and per unsummarized observation ('day')."""
    daily = _unsummarized_days(summaries, observations)
    daily = daily.withColumns(
        {"grain": F.lit("day"), "period_start": F.col("first_seen")}
    )
    days_seen = F.bit_count("days").cast("long")
    return daily.unionByName(summaries.withColumn("grain", F.lit("month"))).select(
        "url",
        "grain",
        "period_start",
        days_seen.alias("days_seen"),
        "first_seen",
        "last_seen",
        *_PRICE_COLUMNS,
        mean_money(F.col("total_price"), days_seen).alias("avg_price"),
    )


def _unsummarized_days(summaries: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the observations not yet included in a summary, each as a single-day summary."""
    daily = observations.selectExpr(
        "url",
        "trunc(parsing_date, 'month') AS period_start",
        "shiftleft(1L, day(parsing_date)) AS days",
        "parsing_date AS first_seen",
        "parsing_date AS last_seen",
        *[f"price_rub AS {name}" for name in (*_PRICE_COLUMNS, "total_price")],
    )
    joined = daily.join(
        summaries.select(*_SUMMARY_KEY, F.col("days").alias("folded")),
        _SUMMARY_KEY,
        "left",
    )
    return joined.filter("days & coalesce(folded, 0) = 0").drop("folded")
