"""Edge case tests for parsing and cleaning. All malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.etl import quality
from forecourt.etl.cleaning import clean_batch, parse_listings
from forecourt.functions.money import format_money
from forecourt.functions.parsing import parse_date
from forecourt.rules import Rules
from tests.compare import assert_rows
from tests.rows import create_df, make_staging_row


def parse_field_values(
    spark, field: str, raw_values, *shown: str, rules: Rules = Rules()
) -> dict:
    rows = [make_staging_row(i, **{field: text}) for i, text in enumerate(raw_values)]
    parsed_df = parse_listings(create_df(spark, schemas.STAGING, rows), rules).select(
        field, *shown
    )
    return {
        row[0]: row[1] if len(shown) == 1 else row[1:] for row in parsed_df.collect()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "price_raw",
            {
                None: [
                    "1 500 000",
                    "\t+1.5E6\r\n",
                    "7.",
                    ".5",
                    "1e-400",
                    "1e-999999999",
                ],
                "missing": [None, ""],
                "malformed": [
                    "abc",
                    "1,5",
                    " ",
                    "1\xa0000",
                    "١٢٣",
                    "1e",
                    "0x10",
                    "5d",
                    "5\x85",
                ],
                "price_range": [
                    "NaN",
                    "-infinity",
                    "1e30",
                    "1e99999999999",
                    "-5",
                    "-0.001",
                    "0e50",
                ],
            },
        ),
        (
            "year_raw",
            {
                None: ["1990", "2024", " +02020\n"],
                "malformed": ["2020.0", "2e3", "２０２０", "2020\x00"],
                "year_range": ["1989", "2025", "-2020"],
            },
        ),
        (
            "mileage_raw",
            {
                None: ["0", "-0", "999999"],
                "malformed": ["45 000", "2147483648", "+"],
                "mileage_range": ["-1", "1000000", "2147483647"],
            },
        ),
    ],
)
def test_classifies_validation_errors(spark, field, cases, ansi):
    expected = {
        text: fault for fault, raw_values in cases.items() for text in raw_values
    }
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert parse_field_values(spark, field, expected, "fault") == expected
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


_EXACT_CONTEXT = Context(prec=100)
_NEAR_LIMITS = st.builds(
    lambda limit, unscaled_offset, scale, format_spec: format(
        _EXACT_CONTEXT.add(limit, Decimal(unscaled_offset).scaleb(-scale)), format_spec
    ),
    st.sampled_from(
        [Decimal(text) for text in ("0", "0.005", "1000", "250100", "10000000")]
    ),
    st.integers(-999, 999),
    st.integers(0, 45),
    st.sampled_from(["f", "e", "+E"]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(_NEAR_LIMITS, min_size=100, max_size=100),
    st.sampled_from([(0, 10**7), (1000, 250100)]),
)
def test_prices_are_validated_at_full_precision_and_rounded_once(
    spark, raw_prices, bounds
):
    rules = Rules(price_above=bounds[0], price_below=bounds[1])
    for text, (fault, price) in parse_field_values(
        spark, "price_raw", raw_prices, "fault", "price_rub", rules=rules
    ).items():
        assert (fault is None) == (bounds[0] < Decimal(text) < bounds[1]), text
        assert price == Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP), text


def test_parses_brand_and_model_from_first_two_title_tokens(spark):
    expected = {
        "Lada Niva, 2020": ("Lada", "Niva,"),
        "Land Rover Defender": ("Land", "Rover"),
        "Lada  Niva": ("Lada", ""),
        " Lada Niva": ("", "Lada"),
        "Lada\tNiva": ("Lada\tNiva", ""),
        "": ("", ""),
        None: (None, None),
    }
    assert parse_field_values(spark, "title", expected, "brand", "model") == expected


def test_cleaning_rules_are_configurable(spark):
    rules = Rules(max_year=2026, strip_comma=True)
    assert parse_field_values(
        spark, "year_raw", ["2026"], "fault", "model", rules=rules
    ) == {"2026": (None, "Niva")}


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    raw_dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        "",
    ]
    dates_df = create_df(spark, "text string", zip(raw_dates)).select(
        "text", parse_date(F.col("text"))
    )
    assert dict(dates_df.collect()) == {
        **dict.fromkeys(raw_dates),
        "2024-02-29": date(2024, 2, 29),
    }


def test_format_money_rounds_half_to_even(spark):
    expected = {
        "1250000.50": "1,250,000",
        "1.50": "2",
        "-1250001.50": "-1,250,002",
        "-0.40": "0",
    }
    amounts_df = create_df(spark, "text string", zip(expected))
    assert (
        dict(
            amounts_df.select(
                "text", format_money(F.col("text").cast(schemas.MONEY))
            ).collect()
        )
        == expected
    )


def test_deduplication_keeps_first_valid_row_per_url(spark):
    rows = [
        make_staging_row(-4, url="a", price_raw="0"),
        make_staging_row(2, url="a", city="x" * 101),
        make_staging_row(30, url="a", city="Омск" + " " * 200),
        make_staging_row(31, url="a"),
        make_staging_row(40, url=None, title="x" * 50),
        make_staging_row(41, url=None),
        make_staging_row(2**62, url=""),
        make_staging_row(2**62 + 1, url=""),
    ]
    batch = clean_batch(create_df(spark, schemas.STAGING, rows))
    expected_listings = [
        (1, "a", "Омск".ljust(100)),
        (2, None, "Казань"),
        (3, None, "Казань"),
        (4, "", "Казань"),
    ]
    assert_rows(batch.listings.select("id", "url", "city"), expected_listings)
    expected_rejections = [
        (-4, "price_range"),
        (2, "overlong"),
        (31, "duplicate_url"),
        (2**62 + 1, "duplicate_url"),
    ]
    assert_rows(batch.rejected.select("id", "reason"), expected_rejections)


def test_error_mode_raises_on_malformed_number_despite_other_violations(spark):
    rows = [make_staging_row(1), make_staging_row(7, price_raw="abc", year_raw="1900")]
    with pytest.raises(PySparkException, match="row 7 holds a malformed number"):
        clean_batch(create_df(spark, schemas.STAGING, rows), on_malformed="error")


def test_profiling_empty_tables_returns_summary_rows(spark):
    staging_df, ods_df, feed_df = (
        create_df(spark, s, []) for s in (schemas.STAGING, schemas.ODS, schemas.FEED)
    )
    assert_rows(quality.staging_price_profile(staging_df), [(0, 0, *[None] * 6)])
    assert_rows(quality.batch_violations(staging_df), [(0, 0, 0, 0, 0)])
    assert_rows(quality.ods_profile(ods_df), [(0, 0, 0, None, None)])
    assert_rows(
        quality.column_profile(feed_df),
        [(name, 0, 0, 0, None, None, 0) for name in schemas.FEED_FIELDS],
    )
