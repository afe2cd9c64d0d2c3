"""Explicit schemas for every table the library reads or writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine string fields of a feed record, in CSV header order.
FEED_FIELDS = (
    "listing_id",
    "url",
    "title",
    "year",
    "price",
    "mileage",
    "city",
    "seller_type",
    "parsing_date",
)

_RAW_COLUMNS = dict.fromkeys(FEED_FIELDS, TEXT)
_STAGING_COLUMNS = dict(
    parsing_date=DATE,
    url=TEXT,
    title=TEXT,
    price_raw=TEXT,
    year_raw=TEXT,
    mileage_raw=TEXT,
    city=TEXT,
    seller_type=TEXT,
    raw_json=TEXT,
)
_CAR_COLUMNS = dict(
    title=TEXT,
    brand=TEXT,
    model=TEXT,
    year=INT,
    price_rub=MONEY,
    mileage_km=INT,
    city=TEXT,
    seller_type=TEXT,
)
_MODEL_STATS_COLUMNS = dict(
    report_date=DATE,
    brand=TEXT,
    model=TEXT,
    avg_price=MONEY,
    median_price=MONEY,
    min_price=MONEY,
    max_price=MONEY,
    listings_count=LONG,
    avg_mileage_km=INT,
)

# Car attributes of a cleaned listing, and the two common grouping keys.
CAR_FIELDS = tuple(_CAR_COLUMNS)
MODEL_KEY = ("brand", "model")
SEGMENT_KEY = ("brand", "model", "year")

# Inputs.
OFFERS = schema(
    listing_id=LONG,
    brand=TEXT,
    model=TEXT,
    year=INT,
    price=LONG,
    mileage=INT,
    city=TEXT,
    seller_type=TEXT,
)
FEED = schema(**_RAW_COLUMNS)
FEED_FILES = schema(file_id=LONG, content=TEXT)
FEED_ARCHIVE = schema(record_id=LONG, **_RAW_COLUMNS, received_at=TIMESTAMP)
SEARCHES = schema(
    search_id=LONG,
    brand=TEXT,
    model=TEXT,
    region=TEXT,
    min_year=INT,
    max_year=INT,
    listings_count=INT,
)
CATALOG = schema(model_id=LONG, brand=TEXT, model=TEXT, base_price=LONG)
REGIONS = schema(city=TEXT, region=TEXT)

# Daily pipeline layers.
STAGING = schema(id=LONG, **_STAGING_COLUMNS)
SKIPPED_FILES = schema(file=TEXT, lacking=ArrayType(TEXT))
ODS = schema(id=LONG, parsing_date=DATE, url=TEXT, **_CAR_COLUMNS, created_at=TIMESTAMP)
MART = schema(id=LONG, **_MODEL_STATS_COLUMNS)
QUARANTINE = schema(
    id=LONG,
    listing_id=TEXT,
    url=TEXT,
    price_raw=TEXT,
    year_raw=TEXT,
    mileage_raw=TEXT,
    reason=TEXT,
)

# History.
OBSERVATIONS = schema(url=TEXT, parsing_date=DATE, record_id=LONG, **_CAR_COLUMNS)
MART_HISTORY = schema(**_MODEL_STATS_COLUMNS)

# Tables populated from the live feed.
LIVE_STAGING = schema(record_id=LONG, **_STAGING_COLUMNS, received_at=TIMESTAMP)
LIVE_LISTINGS = schema(
    url=TEXT,
    record_id=LONG,
    parsing_date=DATE,
    first_seen=DATE,
    **_CAR_COLUMNS,
    received_at=TIMESTAMP
)
