"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.analytics import matching, reports, searches, trends, valuation
from forecourt.etl.cleaning import clean_batch
from forecourt.etl.history import daily_observations, valid_records
from forecourt.etl.merge import merge_batch
from forecourt.functions.money import price_band
from forecourt.operators import ordering
from forecourt.operators.joins import BROADCAST_LIMIT
from forecourt.operators.quantiles import price_summary
from forecourt.sources.inputs import read_input
from tests.rows import create_df, listing


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def ods(spark, awkward_dir):
    return read_input(spark, awkward_dir, "ods_listings")


@pytest.fixture
def feed(spark, awkward_dir):
    return read_input(spark, awkward_dir, "listing_feed")


@pytest.mark.parametrize("report", [reports.price_outliers, reports.price_ranking])
def test_market_stats_are_joined_without_window_or_cross_join(plan_of, ods, report):
    assert not re.search("Window|NestedLoop|Cartesian|Python", plan_of(report(ods)))


def test_cheapest_listings_applies_limit_before_ranking(plan_of, ods):
    plan = plan_of(reports.cheapest_listings(ods))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


def test_daily_observations_partially_deduplicates_before_single_shuffle(plan_of, feed):
    plan = plan_of(daily_observations(feed))
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_valid_records_parses_price_once_and_prunes_unused_columns(plan_of, feed):
    plan = plan_of(
        valid_records(feed).filter("price_rub > 5").select("url", "price_rub")
    )
    assert plan.count("as decimal(12,2)") == 1
    assert not re.search("ReadSchema.*(title|city|seller_type)", plan)


def test_rule_based_valuation_uses_broadcast_join(spark, plan_of, ods, awkward_dir):
    plan = plan_of(
        valuation.rule_based_valuation(
            ods, read_input(spark, awkward_dir, "car_catalog")
        )
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture
def shuffles_of(plan_of, monkeypatch, no_broadcast):
    """Return a function listing each shuffle's columns, including those in intermediate writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    exchange_pattern = r"\) Exchange\nInput \[\d+\]: (.*)"
    return lambda dfs: re.findall(
        exchange_pattern, "".join([*plans, *map(plan_of, dfs)])
    )


def test_cleaning_shuffles_full_rows_once_without_raw_json(
    spark, awkward_dir, shuffles_of
):
    shuffles = shuffles_of(
        clean_batch(read_input(spark, awkward_dir, "staging_listings"))
    )
    assert sum("title" in columns for columns in shuffles) == 1
    assert not any("raw_json" in columns for columns in shuffles)


def test_quarantine_scans_and_parses_batch_once(spark, awkward_dir, plan_of):
    plan = plan_of(
        clean_batch(read_input(spark, awkward_dir, "staging_listings")).rejected
    )
    assert (
        len(re.findall("ReadSchema.*price_raw", plan))
        == plan.count("as decimal(12,2)")
        == 1
    )


def test_merge_shuffles_ods_once_without_raw_json(spark, ods, awkward_dir, shuffles_of):
    shuffles = shuffles_of(
        merge_batch(ods, read_input(spark, awkward_dir, "staging_listings"))
    )
    assert (
        sum(bool(re.search(r"\b(old|created_at)#", columns)) for columns in shuffles)
        == 1
    )
    assert not any("raw_json" in columns for columns in shuffles)


def test_search_with_large_limit_sorts_only_its_own_candidates(spark, monkeypatch):
    listings = [
        listing(i, i, title="Kia Rio" if i <= 3 else "Lada Niva") for i in range(1, 99)
    ]
    search_rows = [
        (1, "Kia", "Rio", None, None, None, 10**9),
        (2, "Lada", "Niva", None, None, None, 2),
    ]
    sorted_row_counts = []
    original_sort = ordering.in_sorted_ranges

    def count_and_sort(df, order):
        sorted_row_counts.append(df.count())
        return original_sort(df, order)

    monkeypatch.setattr(ordering, "in_sorted_ranges", count_and_sort)
    searches_df = create_df(spark, schemas.SEARCHES, search_rows)
    regions_df = create_df(spark, schemas.REGIONS, [])
    results_df = searches.search_results(
        searches_df, create_df(spark, schemas.ODS, listings), regions_df
    )
    assert dict(results_df.select("id", "search_id").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 2,
        5: 2,
    }
    assert set(sorted_row_counts) == {3}


@pytest.mark.usefixtures("many_partitions")
def test_each_rolling_window_price_band_is_aggregated_in_one_partition(
    spark, monkeypatch
):
    partition_bands = []

    def capture_bands_and_summarise(df, by, **options):
        bands_df = df.select(
            F.spark_partition_id(), *by, price_band(F.col("price_rub"))
        )
        partition_bands.extend(bands_df.distinct().collect())
        return price_summary(df, by, **options)

    monkeypatch.setattr(trends, "price_summary", capture_bands_and_summarise)
    observations_df = spark.range(4000).selectExpr(
        "string(id) AS url",
        "'Lada' AS brand",
        "'Niva' AS model",
        "date_add(DATE '2024-03-01', int(id % 10)) AS parsing_date",
        "CAST(1 + id * 50 AS decimal(12,2)) AS price_rub",
    )
    assert trends.rolling_model_prices(observations_df).count() == 10
    assert len({row[0] for row in partition_bands}) > 1
    assert len(partition_bands) == len({row[1:] for row in partition_bands})


def test_high_cardinality_medians_shuffle_only_prices_near_median(spark, plan_of):
    prices_df = spark.range(200 * 51).selectExpr(
        "nullif(id % 200, 0) AS key",
        "CAST(id div 200 * 10000 AS decimal(12,2)) AS price_rub",
    )
    spark.conf.set(BROADCAST_LIMIT, "10000")
    try:
        medians_df = price_summary(prices_df, ["key"]).select("key", "median_price")
    finally:
        spark.conf.unset(BROADCAST_LIMIT)
    assert dict(medians_df.collect()) == dict.fromkeys([None, *range(1, 200)], 250_000)
    plan = plan_of(medians_df)
    shuffle_row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    assert "SortMergeJoin" in plan and max(map(float, shuffle_row_counts)) < 1000


def test_ordinary_titles_are_matched_without_python_udf(
    spark, plan_of, ods, awkward_dir
):
    plan = plan_of(
        matching.match_titles(ods, read_input(spark, awkward_dir, "car_catalog"))
    )
    assert re.search(r"Union.*\n(.*Project.*\n)+.*Filter.*\n.*Scan parquet", plan)
