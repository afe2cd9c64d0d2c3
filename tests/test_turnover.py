"""Test turnover, price cut and cohort reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from forecourt import schemas
from forecourt.analytics import turnover
from forecourt.etl.history import daily_observations
from tests.compare import assert_rows
from tests.rows import create_df, make_feed_record

# Price by URL and day of March 2024. The 4th, 11th and 18th are Mondays.
PRICES = {
    "sold at once": {4: 100, 5: 100},
    "sold after a cut": {4: 200, 11: 150},
    "unsold": {5: 300, 12: 300, 18: 240},
}

# Expected cohort for PRICES: (weeks since first seen, listings retained, price ratio, retention %).
COHORT = [
    (0, 3, 1.0, Decimal(100)),
    (1, 2, 0.9, Decimal("66.67")),
    (2, 1, 0.8, Decimal("33.33")),
]


def observe(spark, **extra_prices):
    prices = PRICES | extra_prices
    observations = [
        (url, day, price) for url in prices for day, price in prices[url].items()
    ]
    records = [
        make_feed_record(i, day, url=url, price=str(p))
        for i, (url, day, p) in enumerate(observations)
    ]
    return daily_observations(create_df(spark, schemas.FEED_ARCHIVE, records))


@pytest.mark.parametrize(
    "more", [{}, {"came and went in the last week": {13: 100, 14: 100}}]
)
def test_days_of_supply_uses_four_week_sales_rate(spark, more):
    turnover_df = turnover.model_turnover(observe(spark, **more))
    assert_rows(turnover_df, [("Lada", "Niva,", 1, 2, 5.0, 14.0)])


def test_price_cuts_are_grouped_by_listing_age_in_weeks(spark):
    weekly_cuts_df = turnover.price_cut_timing(observe(spark), warm_up_days=0).drop(
        "seller_type"
    )
    assert_rows(
        weekly_cuts_df, [(1, 1, 0, Decimal(0), None), (2, 3, 2, Decimal("66.67"), 22.0)]
    )


def test_cohort_price_ratio_uses_only_retained_listings(spark):
    cohorts_df = turnover.cohort_retention(observe(spark), warm_up_days=0)
    assert_rows(cohorts_df, [(date(2024, 3, 4), *week) for week in COHORT])


def test_listings_that_may_predate_archive_have_null_age(spark):
    observations_df = observe(spark, really_new={11: 500, 12: 400})
    weekly_cuts_df = turnover.price_cut_timing(observations_df).drop("seller_type")
    assert_rows(
        weekly_cuts_df, [(1, 1, 1, Decimal(100), 20.0), (None, 4, 2, Decimal(50), 22.0)]
    )
    new_cohort = (date(2024, 3, 11), 0, 1, 1.0, Decimal(100))
    assert_rows(
        turnover.cohort_retention(observations_df),
        [new_cohort, *[(None, *week) for week in COHORT]],
    )
