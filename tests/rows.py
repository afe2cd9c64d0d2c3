"""Test row builders with defaults, so each test specifies only the relevant fields."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.sources.inputs import INPUT_SCHEMAS

RUN_DATE = date(2024, 6, 1)
LOAD_TIME = datetime(2024, 6, 1, 8)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def listing(id: int, price: int | str = 1_000_000, **fields) -> dict:
    """Build an ODS row with optional field overrides."""
    return {
        "id": id,
        "parsing_date": date(2024, 5, 31),
        "url": f"u{id}",
        "title": "Lada Niva, 2020",
        "brand": "Lada",
        "model": "Niva,",
        "year": 2020,
        "price_rub": Decimal(price),
        "mileage_km": 50_000,
        "city": "Казань",
        "seller_type": "Дилер",
        "created_at": datetime(2024, 5, 31, 8),
        **fields,
    }


def make_ods_with_prices(spark: SparkSession, prices: Iterable[int | str]) -> DataFrame:
    """Build an ODS DataFrame for one car model with the given prices and IDs starting at 1."""
    return create_df(
        spark, schemas.ODS, [listing(i, price) for i, price in enumerate(prices, 1)]
    )


def make_staging_row(id: int, **fields) -> dict:
    """Build a valid staging row with optional field overrides."""
    return {
        "id": id,
        "parsing_date": RUN_DATE,
        "url": f"u{id}",
        "title": "Lada Niva, 2020",
        "price_raw": "1000000",
        "year_raw": "2020",
        "mileage_raw": "50000",
        "city": "Казань",
        "seller_type": "Дилер",
        "raw_json": f'{{"listing_id": "{id}"}}',
        **fields,
    }


def make_feed_record(
    record_id: int, day: int = 1, arrived: int | None = None, **fields
) -> dict:
    """Build a valid feed record for `day` in March 2024, received on `arrived` (default: `day`)."""
    return {
        "record_id": record_id,
        "listing_id": "1",
        "url": "u1",
        "title": "Lada Niva, 2020",
        "year": "2020",
        "price": "1000000",
        "mileage": "50000",
        "city": "Казань",
        "seller_type": "Дилер",
        "parsing_date": f"2024-03-{day:02d}",
        "received_at": datetime(2024, 3, arrived or day, 9),
        **fields,
    }
