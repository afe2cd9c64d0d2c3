"""The price mart: one row of price metrics per brand and model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.clock import date_or_today
from forecourt.functions.money import format_money, mean_whole
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import with_row_id
from forecourt.operators.quantiles import price_summary
from forecourt.operators.spread import as_scalar
from forecourt.schemas import MODEL_KEY

METRIC_COLUMNS = (
    "avg_price",
    "median_price",
    "min_price",
    "max_price",
    "listings_count",
    "avg_mileage_km",
)


def _mart_order():
    return [F.asc_nulls_last(name) for name in MODEL_KEY]


def price_metrics(
    listings: DataFrame, group_cols: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute each group's mean, exact median, min and max price, row count and mean mileage."""
    summary = price_summary(listings, group_cols, sums=["mileage_km"])
    avg_mileage = mean_whole(F.col("mileage_km"), F.col("listings_count"))
    return summary.withColumn("avg_mileage_km", avg_mileage).select(
        *group_cols, *METRIC_COLUMNS
    )


def _to_mart(metrics: DataFrame, report_date: date | None) -> DataFrame:
    numbered = with_row_id(metrics, _mart_order())
    return numbered.withColumn("report_date", date_or_today(report_date)).select(
        *schemas.MART.names
    )


def price_mart(ods: DataFrame, report_date: date | None = None) -> DataFrame:
    """Build the mart from the ODS, assigning row IDs in brand and model order."""
    return _to_mart(price_metrics(ods), report_date)


def update_mart(
    mart: DataFrame,
    ods: DataFrame,
    affected_keys: DataFrame,
    report_date: date | None = None,
) -> DataFrame:
    """Recompute the brand and model pairs in `affected_keys` from `ods`, keeping all other rows.

    Affected pairs with no remaining listings are dropped, so the result matches a full rebuild.
    """
    lookup = Lookup(affected_keys.select(*MODEL_KEY).distinct(), MODEL_KEY)
    recomputed = price_metrics(
        lookup.attach(ods.select(*MODEL_KEY, "price_rub", "mileage_km"), "left_semi")
    )
    unchanged = lookup.attach(mart.select(*MODEL_KEY, *METRIC_COLUMNS), "left_anti")
    return _to_mart(unchanged.unionByName(recomputed), report_date)


def compare_marts(mart: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Join each model's metrics to its previous count and mean price (0 and null if it is new)."""
    join_key = F.struct(*MODEL_KEY).alias("key")
    previous = previous_mart.select(
        join_key,
        F.col("listings_count").alias("previous_count"),
        F.col("avg_price").alias("previous_avg_price"),
    )
    joined = mart.select(join_key, *MODEL_KEY, *METRIC_COLUMNS).join(
        previous, "key", "left"
    )
    return joined.fillna({"previous_count": 0}).drop("key")


def mart_preview(mart: DataFrame, limit: int = 1) -> DataFrame:
    """Return the first `limit` mart rows by brand and model, with prices formatted for display."""
    prices = [
        format_money(F.col(name)).alias(name) for name in ("avg_price", "median_price")
    ]
    return (
        mart.orderBy(*_mart_order())
        .limit(limit)
        .select(*MODEL_KEY, *prices, "listings_count")
    )


def preview_from_ods(ods: DataFrame) -> DataFrame:
    """Compute the first `mart_preview` row from the ODS without building the full mart."""
    first_key = as_scalar(ods.select(*MODEL_KEY).orderBy(*_mart_order()).limit(1))
    return mart_preview(
        price_summary(ods.filter(F.struct(*MODEL_KEY) == first_key), MODEL_KEY)
    )
