"""Streaming market views: daily prices, listing activity periods (spells) and best offers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.analytics.searches import cheapest_matches
from forecourt.etl.history import valid_records
from forecourt.functions.money import mean_money
from forecourt.operators.ordering import first_per_group
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schemas import DATE, LONG, MODEL_KEY, MONEY, TEXT, TIMESTAMP, schema
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import AppendTable, DailyTable, MergeTable, RecordLog
from forecourt.streaming.feed import FeedJob, StreamOutput

DAILY_PRICES = schema(
    report_date=DATE,
    brand=TEXT,
    model=TEXT,
    record_count=LONG,
    avg_price=MONEY,
    min_price=MONEY,
    max_price=MONEY,
)
LATE_RECORDS = schema(
    record_id=LONG,
    url=TEXT,
    parsing_date=DATE,
    received_at=TIMESTAMP,
    title=TEXT,
    price_rub=MONEY,
)
ON_TIME_RECORDS = schema(
    record_id=LONG, brand=TEXT, model=TEXT, price_rub=MONEY, parsing_date=DATE
)
SPELLS = schema(
    url=TEXT,
    seen=ArrayType(DATE),
    spells=ArrayType(schema(spell_start=DATE, spell_end=DATE, days_seen=LONG)),
)
BEST_OFFERS = schema(
    search_id=LONG, record_id=LONG, url=TEXT, parsing_date=DATE, price_rub=MONEY
)


class DailyModelPrices(FeedJob):
    """Maintain daily price aggregates per model, logging records past `max_days_late` separately.

    Lateness is computed from `received_at` and `parsing_date` rather than a watermark, so delivery
    delays never drop an on-time record. On-time records are partitioned by date and deduplicated
    by ID, so replays of any age are idempotent. Each batch recomputes the dates it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        max_days_late: int = 3,
    ):
        super().__init__(spark, folder, rules)
        self.max_days_late = max_days_late
        self.punctual = AppendTable(
            spark, f"{folder}/punctual", ON_TIME_RECORDS, "record_id", "parsing_date"
        )
        self.figures = DailyTable(
            spark, f"{folder}/figures", DAILY_PRICES, "report_date"
        )
        self.too_late = RecordLog(
            spark, f"{folder}/too_late", LATE_RECORDS, "received_at"
        )

    def outputs(self, feed: DataFrame) -> dict[str, StreamOutput]:
        records = valid_records(feed, self.rules).select(
            *LATE_RECORDS.names, *MODEL_KEY
        )
        return {"figures": StreamOutput(records, self._store)}

    def result(self) -> DataFrame:
        return self.figures.read()

    def _store(self, batch_df: DataFrame) -> None:
        records = materialize(batch_df)
        is_too_late = F.datediff("received_at", "parsing_date") > self.max_days_late
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._update_figures(records.filter(~is_too_late)),
            lambda: self.too_late.append_new(records.filter(is_too_late)),
        )

    def _update_figures(self, records: DataFrame) -> None:
        self.punctual.append_new(records)
        affected_df = self.punctual.read_beside(records).withColumnRenamed(
            "parsing_date", "report_date"
        )
        daily_prices = affected_df.groupBy("report_date", *MODEL_KEY).agg(
            F.count("*").alias("record_count"),
            mean_money(F.sum("price_rub"), F.count("*")).alias("avg_price"),
            F.min("price_rub").alias("min_price"),
            F.max("price_rub").alias("max_price"),
        )
        self.figures.replace_days(daily_prices)


def _split_into_spells(df: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each URL's sorted `seen` dates, splitting at gaps of more than `max_gap` days."""
    seen_dates = F.col("seen")
    boundaries = F.col("cuts")

    def is_boundary(index: Column) -> Column:
        gap = F.datediff(F.get(seen_dates, index), F.get(seen_dates, index - 1))
        return gap.isNull() | (gap > max_gap)

    def build_spell(stop: Column, spell_index: Column) -> Column:
        start = boundaries[spell_index]
        return F.struct(
            seen_dates[start].alias("spell_start"),
            seen_dates[stop - 1].alias("spell_end"),
            (stop - start).cast("long").alias("days_seen"),
        )

    boundaries_df = df.withColumn(
        "cuts", F.filter(F.sequence(F.lit(0), F.size(seen_dates)), is_boundary)
    )
    spells = F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_spell)
    return boundaries_df.select("url", "seen", spells.alias("spells"))


class ListingSpells(FeedJob):
    """Sessionize each URL's observations into spells with gaps of at most `max_gap` days.

    An arbitrarily late record can merge two spells, so the table stores the observed dates with
    the spells and executors stay stateless. A spell is closed once the latest date in the feed is
    more than `max_gap` days past its end.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        max_gap: int = 3,
    ):
        super().__init__(spark, folder, rules)
        self.max_gap = max_gap
        self.spells = MergeTable(spark, f"{folder}/spells", SPELLS, self._combine)

    def outputs(self, feed: DataFrame) -> dict[str, StreamOutput]:
        observations = valid_records(feed, self.rules).select(
            "url", F.array("parsing_date").alias("seen"), F.lit(None).alias("spells")
        )
        return {"spells": StreamOutput(observations, self.spells.merge)}

    def result(self) -> DataFrame:
        spells = self.spells.read().select("url", F.inline("spells"))
        inactive_days = F.datediff(spells.agg(F.max("spell_end")).scalar(), "spell_end")
        return spells.withColumn("closed", inactive_days > self.max_gap)

    def _combine(self, df: DataFrame) -> DataFrame:
        dates_by_url = df.select("url", F.explode("seen").alias("day")).groupBy("url")
        return _split_into_spells(
            dates_by_url.agg(F.sort_array(F.collect_set("day")).alias("seen")),
            self.max_gap,
        )


def _get_cheapest_offers(offers: DataFrame) -> DataFrame:
    return first_per_group(offers, ["search_id"], ["price_rub", "record_id"])


class SearchBestOffers(FeedJob):
    """Track the cheapest offer seen so far for each saved search."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        searches: DataFrame,
        regions: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self.searches = searches.withColumn("listings_count", F.lit(1))
        self.regions = regions
        self.offers = MergeTable(
            spark, f"{folder}/offers", BEST_OFFERS, _get_cheapest_offers
        )

    def outputs(self, feed: DataFrame) -> dict[str, StreamOutput]:
        records = valid_records(feed, self.rules).select(
            *BEST_OFFERS.names[1:], "title", "year", "city"
        )
        return {"offers": StreamOutput(records, self._store)}

    def result(self) -> DataFrame:
        return self.offers.read()

    def _store(self, batch_df: DataFrame) -> None:
        self.offers.merge(
            cheapest_matches(
                self.searches, batch_df, self.regions, "record_id", self.rules
            )
        )
