"""End-to-end golden tests that check 17 handwritten records against manually computed results."""

import csv
from decimal import Decimal as D

import pytest

from forecourt import schemas
from forecourt.analytics import reports
from forecourt.etl import quality
from forecourt.etl.cleaning import clean_batch
from forecourt.etl.mart import mart_preview, price_mart
from forecourt.etl.staging import stage_folder
from forecourt.sources.scratch import materialize
from tests.compare import assert_rows
from tests.rows import LOAD_TIME, RUN_DATE

DEALER = "Автосалон"
OWNER = "Частное лицо"

# title, year, price, mileage, city, seller_type
RECORDS = [
    ("Toyota Camry, 2018", "2018", "1500000.0", "90000", "Москва", DEALER),
    ("Toyota Camry, 2018", "2018", "1 500 000", "95002", "Казань", OWNER),
    ("Toyota Camry, 2020", "2020", "1800000.005", "60000", "Москва", DEALER),
    ("Toyota Camry, 2019", "2019", "", "70000", "Москва", DEALER),
    ("Toyota Camry, 2024", "2024", "2400000", "0", "Москва", DEALER),
    ("Lada Niva, 1990", "1990", "150000", "999999", "Казань", OWNER),
    ("Land Rover Defender, 2023", "2023", "9999999.99", "5000", "Новосибирск", DEALER),
    ("Moskvich", " 2022 ", "1.2e6", "30000", None, OWNER),
    ("Lada Niva, 2015", "2015", "450000.01", "120000", "Казань", OWNER),
    ("Toyota Camry, 2019", "2019", "0", "70000", "Москва", DEALER),
    ("Toyota Camry, 2019", "2019", "10000000", "70000", "Москва", DEALER),
    ("Toyota Camry, 2019", "1989", "1600000", "70000", "Москва", DEALER),
    ("Toyota Camry, 2019", "2025", "1600000", "70000", "Москва", DEALER),
    ("Toyota Camry, 2019", "2019", "1600000", "-1", "Москва", DEALER),
    ("Toyota Camry, 2019", "2019", "1600000", "1000000", "Москва", DEALER),
    ("Toyota Camry, 2019", None, "1600000", "70000", "Москва", DEALER),
    ("Toyota Camry, 2019", "2019", "1600000", "", "Москва", DEALER),
]


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    rows = [
        (str(i), f"u{i}", *fields, "2024-06-01") for i, fields in enumerate(RECORDS, 1)
    ]
    feed_dir = tmp_path_factory.mktemp("delivery")
    for name, records in {"9.csv": rows[:8], "10.csv": rows[8:]}.items():
        with open(feed_dir / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([schemas.FEED_FIELDS, *records])
    # CSV cannot represent nulls, so convert the empty city back to null.
    return materialize(
        stage_folder(spark, str(feed_dir)).rows.replace("", None, "city")
    )


@pytest.fixture(scope="module")
def batch(staging):
    return clean_batch(staging, created_at=LOAD_TIME, on_malformed="error")


@pytest.fixture(scope="module")
def ods(batch):
    return materialize(batch.listings)


@pytest.fixture(scope="module")
def mart(ods):
    return price_mart(ods, RUN_DATE)


def test_each_layer_assigns_its_own_sequential_ids(staging, ods, mart):
    counts = quality.layer_counts(staging=staging, ods=ods, mart=mart)
    assert_rows(counts, [("staging", 17, 17), ("ods", 8, 8), ("mart", 4, 4)])
    id_pairs = enumerate((1, 2, 3, 5, 6, 7, 8, 9), 1)
    assert_rows(
        ods.select("id", "url", "created_at"),
        [(i, f"u{n}", LOAD_TIME) for i, n in id_pairs],
    )


def test_rejected_rows_have_expected_reasons(batch):
    ids_by_reason = {
        "missing": (4, 16, 17),
        "price_range": (10, 11),
        "year_range": (12, 13),
        "mileage_range": (14, 15),
    }
    expected = [
        (i, str(i), reason) for reason, ids in ids_by_reason.items() for i in ids
    ]
    assert_rows(batch.rejected.select("id", "listing_id", "reason"), expected)


def test_profiles(staging, ods):
    expected_price_profile = (
        17,
        16,
        0.0,
        1e7,
        2412500.0003125,
        "0",
        "10,000,000",
        "2,412,500",
    )
    assert_rows(quality.staging_price_profile(staging), [expected_price_profile])
    assert_rows(quality.ods_profile(ods), [(8, 3, 2, 2375000.00125, 3163181.034463)])


def test_mart(mart):
    def to_decimals(*values):
        return map(D, values)

    assert_rows(
        mart.drop("report_date"),
        [
            (
                1,
                "Lada",
                "Niva,",
                *to_decimals("300000.01", "300000.01", 150000, "450000.01"),
                2,
                560000,
            ),
            (2, "Land", "Rover", *[D("9999999.99")] * 4, 1, 5000),
            (3, "Moskvich", "", *[D(1200000)] * 4, 1, 30000),
            (
                4,
                "Toyota",
                "Camry,",
                *to_decimals(1800000, "1650000.01", 1500000, 2400000),
                4,
                61251,
            ),
        ],
    )
    assert_rows(mart_preview(mart), [("Lada", "Niva,", "300,000", "300,000", 2)])


def test_cheapest_listings_are_sorted_by_price(ods):
    rows = reports.cheapest_listings(ods).collect()
    assert [row.id for row in rows] == [5, 8, 7, 1, 2, 3, 4, 6]
    assert [row.price_rank for row in rows] == [1, 2, 3, 4, 4, 6, 7, 8]
    assert [row.price_percentile for row in rows] == [
        n / 7 for n in (0, 1, 2, 3, 3, 5, 6, 7)
    ]
    assert rows[0].deviation_from_avg == pytest.approx(-2225000.00125, abs=1e-6)


def test_city_report_returns_sorted_rows(ods):
    assert reports.city_report(ods).collect() == [
        ("Казань", 3, D("700000.00"), 405000, D("37.50"), 4),
        ("Москва", 3, D("1900000.00"), 50000, D("37.50"), 2),
        ("Новосибирск", 1, D("9999999.99"), 5000, D("12.50"), 1),
        (None, 1, D("1200000.00"), 30000, D("12.50"), 3),
    ]


def test_only_most_expensive_listing_is_an_outlier(ods):
    assert_rows(reports.price_outliers(ods).select("id", "z_score"), [(6, D("2.41"))])


def test_seller_comparison_returns_sorted_rows(ods):
    assert reports.seller_comparison(ods).collect() == [
        (DEALER, 4, D(3925000), D("2100000.01"), D(1500000), D("9999999.99"), 38750),
        (OWNER, 4, D(825000), D("825000.01"), D(150000), D(1500000), 311250),
    ]
