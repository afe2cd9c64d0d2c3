"""Test history reports on three listings against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.rows import make_feed_record

# (price, mileage) by URL and day of March 2024. The 4th and the 11th are Mondays.
OBSERVATIONS = {
    "a": {4: (100, 500), 5: (100, 400), 6: (80, 450), 12: (100, 300)},
    "b": {4: (200, 10), 5: (50, 20)},
    "c": {5: (300, 10), 12: (60, 10)},
}
CITIES = {"a": "Казань", "b": "Казань", "c": "Тула"}


def march(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def report(plan):
    observations = [
        (url, day, *OBSERVATIONS[url][day])
        for url in OBSERVATIONS
        for day in OBSERVATIONS[url]
    ]
    feed = [
        make_feed_record(
            i, day, url=url, price=str(price), mileage=str(mileage), city=CITIES[url]
        )
        for i, (url, day, price, mileage) in enumerate(observations)
    ]
    return lambda name: plan(name, listing_feed=feed)


def test_reverting_to_earlier_price_starts_new_period(report):
    assert_rows(
        report("price_periods").filter("url = 'a'").drop("url"),
        [
            (march(4), march(6), march(5), 100, None, 2),
            (march(6), march(12), march(6), 80, -20, 1),
            (march(12), None, march(12), 100, 20, 1),
        ],
    )


def test_lifetimes_count_calendar_days_and_observations_separately(report):
    assert_rows(
        report("listing_lifetimes"),
        [
            ("a", march(4), march(12), 9, 4, 100, 100, 1, 1, True),
            ("b", march(4), march(5), 2, 2, 200, 50, 1, 0, False),
            ("c", march(5), march(12), 8, 2, 300, 60, 1, 0, True),
        ],
    )


def test_mileage_rollback_is_measured_from_running_max(report):
    assert_rows(report("mileage_rollbacks"), [("a", march(5), 500, 400, 200, 3)])


def test_survival_curve_treats_active_listings_as_censored(report):
    expected = [(2, 3, 1, 0, 2 / 3), (8, 2, 0, 1, 2 / 3), (9, 1, 0, 1, 2 / 3)]
    assert_rows(report("listing_survival").drop("seller_type"), expected)


def test_daily_market_flow_skips_days_without_observations(report):
    expected = {
        4: (2, 2, 0, 0, 0),
        5: (3, 1, 0, 0, 1),
        6: (1, 0, 0, 2, 1),
        12: (2, 0, 1, 0, 1),
    }
    assert_rows(
        report("daily_market_flow"), [(march(day), *expected[day]) for day in expected]
    )


def test_rolling_prices_cover_seven_calendar_days(report):
    assert_rows(
        report("rolling_model_prices").drop("brand", "model"),
        [
            (march(4), 2, 2, 150, 150, None),
            (march(5), 5, 3, 150, 100, None),
            (march(6), 6, 3, Decimal("138.33"), 100, None),
            (march(12), 3, 2, 80, 80, -70),
        ],
    )


def test_price_index_chains_only_listings_observed_on_previous_day(report):
    expected = {
        4: (0, 1.0, 100.0),
        5: (2, 0.5, 50.0),
        6: (1, 0.8, 40.0),
        12: (0, 1.0, 40.0),
    }
    assert_rows(
        report("matched_price_index"),
        [("Lada", march(day), *expected[day]) for day in expected],
    )


def test_entry_price_is_compared_only_with_earlier_market_prices(report):
    assert_rows(
        report("entry_price_vs_market"),
        [
            ("a", march(4), 100, None, None, None, None),
            ("b", march(4), 200, None, None, None, None),
            ("c", march(5), 300, march(4), 2, 150, 150),
        ],
    )


def test_weekly_city_ranks_use_latest_price_per_listing(report):
    assert_rows(
        report("weekly_city_ranks"),
        [
            (march(4), "Казань", 2, 65, Decimal("66.67"), 2, None),
            (march(4), "Тула", 1, 300, Decimal("33.33"), 1, None),
            (march(11), "Казань", 1, 100, 50, 1, 2),
            (march(11), "Тула", 1, 60, 50, 2, 1),
        ],
    )


def test_price_drift_is_ks_statistic_between_weeks(report):
    assert_rows(report("weekly_price_drift"), [("Lada", march(11), 2, 3, 1 / 3)])
