"""Tests for boundary conditions and edge cases in the analytics reports."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.analytics import duplicates, reports, searches, segments, valuation
from forecourt.etl.history import daily_observations
from forecourt.etl.merge import mean_price_bridge
from forecourt.plans import market
from forecourt.plans.sql import load_plan_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import (
    create_df,
    listing,
    make_ods_with_prices,
    make_feed_record,
    make_staging_row,
)


@pytest.mark.parametrize("prices", [["123456.78"], ["123456.78"] * 7])
def test_equal_prices_rank_first_and_are_not_outliers(spark, prices):
    ods_df = make_ods_with_prices(spark, prices)
    assert_rows(
        reports.price_ranking(ods_df).drop("id", "price_rub"),
        [(1, 0.0, 0.0)] * len(prices),
    )
    assert reports.price_outliers(ods_df).isEmpty()
    assert segments.segment_outliers(ods_df).isEmpty()


def test_outlier_requires_unrounded_z_score_to_exceed_threshold(spark):
    above_threshold_df = make_ods_with_prices(spark, [100, "300.50", *[200] * 7])
    assert_rows(
        reports.price_outliers(above_threshold_df).select("id", "z_score"),
        [(2, Decimal("2.00"))],
    )
    at_threshold_df = make_ods_with_prices(
        spark, ["9000000.00", "9000000.14", *["9000000.07"] * 7]
    )
    assert reports.price_outliers(at_threshold_df).isEmpty()


def test_ten_cheapest_listings_break_ties_by_id(spark):
    cheapest = reports.cheapest_listings(
        make_ods_with_prices(spark, [9, *[5] * 12])
    ).collect()
    assert [(row.id, row.price_rank) for row in cheapest] == [
        (i, 1) for i in range(2, 12)
    ]


def test_ranks_cities_by_rounded_mean_price(spark):
    rows = [
        listing(1, "10.01", city="a"),
        listing(2, "10.00", city="b"),
        listing(3, "10.01", city="b"),
    ]
    report_df = reports.city_report(
        create_df(spark, schemas.ODS, [*rows, listing(4, 1, city="c")])
    )
    assert_rows(report_df.select("city", "price_rank"), [("a", 1), ("b", 1), ("c", 3)])


def test_sigma_clipping_removes_outliers_iteratively(spark):
    ods_df = make_ods_with_prices(
        spark, [*[1] * 20, *[10**power for power in range(1, 8)]]
    )
    clipped_df = segments.sigma_clipped_prices(ods_df).select(
        "listings_count", "kept_count", "rounds", "max_price"
    )
    assert_rows(clipped_df, [(27, 22, 5, Decimal(100))])


def test_price_levels_are_exact_around_every_boundary(spark):
    boundaries = [Fraction(105, 100) ** level for level in range(430)]
    cents = sorted(
        {
            value
            for bound in boundaries
            for value in (math.floor(bound), math.ceil(bound))
        }
    )
    levels_df = create_df(spark, "cents long", zip(cents)).select(
        "cents", duplicates.price_level(F.col("cents"), 5)
    )
    assert_rows(
        levels_df,
        [(value, sum(bound <= value for bound in boundaries) - 1) for value in cents],
    )


def test_duplicate_clusters_are_transitive_with_inclusive_tolerances(spark):
    chain = [
        (400_000, 0),
        (420_000, 100),
        (400_000, 200),
        (420_000, 300),
        (441_000, 400),
    ]
    outside_tolerance = [("463050.01", 400), (441_000, 501)]
    rows = [
        listing(9 - i, price, mileage_km=km)
        for i, (price, km) in enumerate(chain + outside_tolerance)
    ]
    clusters_df = duplicates.duplicate_clusters(create_df(spark, schemas.ODS, rows))
    assert_rows(clusters_df, [(i, 5, 5) for i in range(5, 10)])


@pytest.mark.parametrize("band_km", [70, 1000])
@pytest.mark.parametrize(
    "plan",
    [
        market.duplicate_car_clusters,
        market.comparable_listings,
        market.best_value_frontier,
    ],
)
def test_mileage_bands_do_not_change_results(
    spark, awkward_dir, monkeypatch, plan, band_km
):
    monkeypatch.setattr(duplicates, "MILEAGE_BAND_KM", band_km)
    monkeypatch.setattr(valuation, "MILEAGE_BAND_KM", band_km)
    assert_matches_sql(
        plan(spark, awkward_dir), load_plan_sql(plan.__name__), awkward_dir
    )


def test_daily_relistings_resolve_to_original_url(spark):
    rows = [
        make_feed_record(day, day, url=f"u{day}", mileage=str(day * 100))
        for day in range(1, 21)
    ]
    chains_df = duplicates.relisting_chains(
        daily_observations(create_df(spark, schemas.FEED_ARCHIVE, rows))
    )
    assert_rows(
        chains_df,
        [(f"u{day}", f"u{day - 1}", "u1", day - 1, day) for day in range(2, 21)],
    )


def test_search_supports_arbitrary_result_limits(spark):
    ods_df = make_ods_with_prices(spark, range(1500, 0, -1))
    result_limits = {1: 2, 2: 1200, 3: 2**31 - 1}
    search_rows = [
        (i, "lada", "NIVA", None, None, None, limit)
        for i, limit in result_limits.items()
    ]
    regions_df = create_df(spark, schemas.REGIONS, [])
    result_df = searches.search_results(
        create_df(spark, schemas.SEARCHES, search_rows), ods_df, regions_df
    )
    expected = [
        (i, n, 1501 - n)
        for i in result_limits
        for n in range(1, min(result_limits[i], 1500) + 1)
    ]
    assert_rows(result_df.select("search_id", "result_rank", "id"), expected)


def test_suggests_price_corrections_only_for_known_typo_patterns(spark):
    ods_df = make_ods_with_prices(
        spark, [8_500_000, 79_000, 810, 1, 2_400_000, *[800_000] * 6]
    )
    typos_df = valuation.price_typos(ods_df).select("id", "typo", "suggested_price")
    assert_rows(
        typos_df,
        [
            (1, "extra_digit", 850_000),
            (2, "missing_digit", 790_000),
            (3, "in_thousands", 810_000),
        ],
    )


def test_mean_price_can_rise_despite_negative_repricing_effect(spark):
    batch_df = create_df(
        spark,
        schemas.STAGING,
        [make_staging_row(2, price_raw="280"), make_staging_row(3, price_raw="400")],
    )
    bridge_df = mean_price_bridge(
        make_ods_with_prices(spark, [100, 300]), batch_df
    ).drop(*schemas.MODEL_KEY)
    assert_rows(bridge_df, [(2, 1, 2, 200.0, 100.0, -20.0, 60.0, 340.0)])
