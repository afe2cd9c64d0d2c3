"""Streaming alerts for price drops and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.etl.history import valid_records
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import (
    MAX,
    first_per_group,
    in_sorted_ranges,
    with_preceding_aggregates,
)
from forecourt.operators.spread import is_outlier, compute_price_stats, z_score
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MODEL_KEY,
    MONEY,
    SEGMENT_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import MergeTable, RecordLog
from forecourt.streaming.feed import FeedJob, StreamOutput

LAST_PRICES = schema(
    url=TEXT, parsing_date=DATE, received_at=TIMESTAMP, record_id=LONG, price_rub=MONEY
)
PRICE_DROPS = schema(
    record_id=LONG, url=TEXT, parsing_date=DATE, old_price=MONEY, new_price=MONEY
)
OUTLIERS = schema(
    record_id=LONG, url=TEXT, parsing_date=DATE, price_rub=MONEY, z_score=DOUBLE
)

# Field order determines which price record is the latest: event date first, then arrival time.
_PRICE_RECORD_FIELDS = ("parsing_date", "received_at", "record_id", "price_rub")


def _get_latest_prices(quotes: DataFrame) -> DataFrame:
    return first_per_group(
        quotes, ["url"], [F.desc(name) for name in _PRICE_RECORD_FIELDS]
    )


class PriceDropAlerts(FeedJob):
    """Alert when a URL's price drops by at least `percent`. Records for an older date are ignored.

    Each price is compared with the latest one received before it, computed as a running maximum.
    A URL's records can therefore span tasks, which avoids skew when a placeholder URL dominates the
    feed. Latest prices are hashed into `buckets` by URL, and a batch reads only those it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        percent: int = 5,
        buckets: int = 1024,
    ):
        super().__init__(spark, folder, rules)
        self.percent = percent
        self.last_prices = MergeTable(
            spark,
            f"{folder}/last_prices",
            LAST_PRICES,
            _get_latest_prices,
            buckets=buckets,
        )
        self.alerts = RecordLog(spark, f"{folder}/alerts", PRICE_DROPS, "parsing_date")

    def outputs(self, feed_df: DataFrame) -> dict[str, StreamOutput]:
        return {"alerts": StreamOutput(feed_df, self._store)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, batch_df: DataFrame) -> None:
        # The lookup needs only URLs, so the batch is parsed once and materialized only when sorted.
        incoming_df = (
            valid_records(batch_df, self.rules).select(*LAST_PRICES.names).distinct()
        )
        existing_df = materialize(self.last_prices.look_up(batch_df)).withColumn(
            "is_new", F.lit(False)
        )
        prices_df = existing_df.unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        prices_df = in_sorted_ranges(
            prices_df, ["url", "is_new", "received_at", "record_id"]
        )
        with_previous_df = with_preceding_aggregates(
            prices_df.withColumn("quote", F.struct(*_PRICE_RECORD_FIELDS)),
            {"last": "quote"},
            by=["url"],
            order_by=["_slot"],
            band=F.col("_range"),
            fold=MAX,
        )
        updates_df = with_previous_df.filter("quote > last").selectExpr(
            "record_id",
            "url",
            "parsing_date",
            "last.price_rub AS old_price",
            "price_rub AS new_price",
        )
        price_drops_df = updates_df.filter(
            f"new_price < old_price AND new_price * 100 <= old_price * {100 - self.percent}"
        )
        # Write alerts first: once the prices are merged, a retried batch would detect no drops.
        self.alerts.append_new(price_drops_df)
        self.last_prices.merge(prices_df)


class OutlierAlerts(FeedJob):
    """Alert on prices more than `threshold` standard deviations from their segment's mean.

    Statistics come from `market_df`. Segments with fewer than `min_listings` listings are too small
    to be reliable and raise no alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        market_df: DataFrame,
        rules: Rules = DEFAULT_RULES,
        threshold: float = 2,
        min_listings: int = 5,
    ):
        super().__init__(spark, folder, rules)
        self.threshold = threshold
        stats_df = compute_price_stats(market_df.dropna(subset=MODEL_KEY), SEGMENT_KEY)
        eligible_df = stats_df.filter(
            f"listings_count >= {min_listings} AND stddev > 0"
        )
        self.segments = Lookup(
            eligible_df.select(*SEGMENT_KEY, "mean", "stddev"), SEGMENT_KEY
        )
        self.alerts = RecordLog(spark, f"{folder}/alerts", OUTLIERS, "parsing_date")

    def outputs(self, feed_df: DataFrame) -> dict[str, StreamOutput]:
        valid_df = valid_records(feed_df, self.rules).select(
            "record_id", "url", "parsing_date", "price_rub", *SEGMENT_KEY
        )
        return {"alerts": StreamOutput(valid_df, self._store)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, batch_df: DataFrame) -> None:
        score_cols = (F.col("price_rub"), F.col("mean"), F.col("stddev"))
        outliers_df = self.segments.attach(batch_df).filter(
            is_outlier(*score_cols, self.threshold)
        )
        self.alerts.append_new(outliers_df.withColumn("z_score", z_score(*score_cols)))
