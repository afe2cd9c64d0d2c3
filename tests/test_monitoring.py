"""Test feed monitoring against manually computed results. The invalid values are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.etl import monitoring
from tests.compare import assert_rows
from tests.rows import create_df, make_feed_record


def test_detects_each_incident_type(spark):
    prices_by_day = {
        1: ["5"] * 10,
        2: ["5"] * 9 + ["ask"],
        3: ["5"] * 4,
        4: ["5", "ask"] * 5,
        7: ["5"] * 10,
    }
    records = [
        make_feed_record(day * 100 + i, day, price=price)
        for day, prices in prices_by_day.items()
        for i, price in enumerate(prices)
    ]
    result = monitoring.detect_feed_incidents(
        create_df(spark, schemas.FEED_ARCHIVE, records)
    )
    expected_statuses = {
        1: "ok",
        2: "ok",
        3: "low_volume",
        4: "bad_numbers",
        7: "after_gap",
    }
    assert_rows(result.select(F.day("feed_date"), "status"), expected_statuses.items())
    assert_rows(result.filter("days_missed > 0").select("days_missed"), [(2,)])


def test_exact_duplicates_are_not_corrections(spark):
    records = [
        make_feed_record(1, price="1000"),
        make_feed_record(2, arrived=2, price="5000"),
        make_feed_record(3, arrived=4, price="900", title=None),
        *[make_feed_record(4, url="u2")] * 2,
    ]
    corrections = monitoring.feed_corrections(
        create_df(spark, schemas.FEED_ARCHIVE, records)
    )
    assert_rows(corrections, [(date(2024, 3, 1), 2, 1, 1, 0, 1, Decimal(100), 3)])


def test_distinct_listings_sharing_placeholder_url_are_not_corrections(spark):
    records = [
        make_feed_record(1, url="-"),
        make_feed_record(2, url="-", listing_id="2", price="5", title="Kia Rio"),
    ]
    corrections = monitoring.feed_corrections(
        create_df(spark, schemas.FEED_ARCHIVE, records)
    )
    assert_rows(corrections, [(date(2024, 3, 1), 2, 0, 0, 0, 0, None, 0)])


def test_detects_redelivered_records_across_csv_layouts(spark):
    header = schemas.FEED_FIELDS
    old = tuple("123456789")
    new = tuple("abcdefghi")
    files = [
        (1, "\n".join(map(",".join, [header, old, old]))),
        (2, "".join('"' + '","'.join(line[::-1]) + '"\r\n' for line in (header, old))),
        (3, "\n".join(map(",".join, [header, new, old]))),
        (4, ",".join(header)),
    ]
    result = monitoring.redelivered_records(create_df(spark, schemas.FEED_FILES, files))
    assert_rows(result, [(1, 2, 1, None), (2, 1, 0, 1), (3, 2, 1, 1)])


def test_groups_url_variants_by_normalized_url(spark):
    urls = [
        "a/1?from=top",
        "a/1?from=top",
        "A/1/ ",
        "a/1#photos",
        "a/12",
        "a/12",
        "",
        None,
    ]
    feed = create_df(
        spark,
        schemas.FEED_ARCHIVE,
        [make_feed_record(i, url=url) for i, url in enumerate(urls)],
    )
    assert_rows(monitoring.url_variants(feed), [("a/1", "a/1?from=top", 3, 4, 2)])
