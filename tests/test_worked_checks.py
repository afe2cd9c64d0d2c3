"""Test feed and batch data quality checks against hand-calculated results."""

from datetime import date

from forecourt.schemas import FEED_FIELDS
from tests.compare import assert_rows
from tests.rows import listing, make_feed_record, make_staging_row


def test_snapshot_diff_classifies_each_change_type(plan):
    ods_rows = [*map(listing, range(1, 6)), listing(9, url=None)]
    staging_rows = [
        make_staging_row(1),
        make_staging_row(2, price_raw="900000", city="Тула"),
        make_staging_row(3, city=None),
        make_staging_row(4, price_raw="free"),
        make_staging_row(6, price_raw="5"),
        make_staging_row(7, url="u6", price_raw="7"),
    ]
    assert_rows(
        plan("snapshot_diff", ods_listings=ods_rows, staging_listings=staging_rows),
        [
            ("u2", "repriced", 1_000_000, 900_000, -100_000),
            ("u3", "edited", 1_000_000, 1_000_000, 0),
            ("u4", "removed", 1_000_000, None, None),
            ("u5", "removed", 1_000_000, None, None),
            ("u6", "new", None, 5, None),
        ],
    )


def test_file_audit_reports_first_matching_status(plan):
    def make_csv_line(title="Lada Niva", price="5", day="2024-06-01"):
        return f"\n1,u,{title},2020,{price},1,c,s,{day}"

    header = ",".join(FEED_FIELDS)
    long_title = "x" * 51
    cases = [
        ("", 0, 0, "empty"),
        (header.replace("city", "town") + make_csv_line(), 0, 0, "missing_column"),
        (
            header + make_csv_line(day="2024-02-30") + make_csv_line(price="five"),
            2,
            1,
            "bad_date",
        ),
        (
            header + make_csv_line(price="five") + make_csv_line(long_title),
            2,
            1,
            "malformed",
        ),
        (header + make_csv_line(long_title) + make_csv_line(), 2, 2, "overlong"),
        (header + make_csv_line() + make_csv_line(), 2, 2, "duplicate_url"),
        (header + make_csv_line() + make_csv_line(long_title, price="NaN"), 2, 1, "ok"),
        (header, 0, 0, "ok"),
    ]
    audit_df = plan(
        "feed_file_audit", feed_files=[(i, case[0]) for i, case in enumerate(cases)]
    )
    assert_rows(audit_df, [(i, *case[1:]) for i, case in enumerate(cases)])


def test_daily_feed_quality_assigns_each_record_to_one_category(plan):
    feed = [
        *[make_feed_record(1, arrived=2)] * 3,
        make_feed_record(2, price="", year="old"),
        make_feed_record(3, mileage="3000000000"),
        make_feed_record(4, price="Infinity"),
        make_feed_record(5, year="1989"),
        make_feed_record(6, arrived=9, parsing_date="2024-3-1"),
    ]
    expected = [(date(2024, 3, 1), 7, 5, 1, 1, 2, 1, 1), (None, 1, 1, 0, 0, 0, 1, 0)]
    assert_rows(plan("feed_quality_by_day", listing_feed=feed), expected)


def test_column_profile_compares_values_exactly(plan):
    cities = [None, "", "", "", "b", "b", "a", "a", "Уфа "]
    feed = [make_feed_record(i, city=city, title=None) for i, city in enumerate(cities)]
    profile_df = plan("feed_column_profile", listing_feed=feed)
    profile_df = profile_df.filter("column_name IN ('city', 'title')")
    assert_rows(
        profile_df, [("city", 1, 3, 4, 4, "a", 2), ("title", 9, 0, 0, None, None, 0)]
    )


def test_duplicate_urls_counts_only_valid_rows(plan):
    prices = ["10.004", "10", "10.005", "0"]
    rows = [
        make_staging_row(i, url="", price_raw=price)
        for i, price in enumerate(prices, 1)
    ]
    rows += [
        make_staging_row(i, url=url) for i, url in enumerate([None, None, "a", "A"], 5)
    ]
    assert_rows(plan("duplicate_urls", staging_listings=rows), [("", 3, 1, 3, 2)])


def test_length_check_counts_characters_excluding_trailing_spaces(plan):
    rows = [
        make_staging_row(
            1, title=f"{'я' * 50} {'я' * 50}, 2020", city="c" * 100 + "  "
        ),
        make_staging_row(2, city=" " + "c" * 100, seller_type="s" * 60),
        make_staging_row(3, seller_type="s" * 60, price_raw="0"),
    ]
    expected = [(1, "model", 51, 50), (2, "city", 101, 100), (2, "seller_type", 60, 50)]
    assert_rows(plan("overlong_values", staging_listings=rows), expected)
