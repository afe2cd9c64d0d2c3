"""Schemas and reader for the input tables, each stored as `<name>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas

INPUT_SCHEMAS = {
    "source_offers": schemas.OFFERS,
    "feed_files": schemas.FEED_FILES,
    "listing_feed": schemas.FEED_ARCHIVE,
    "staging_listings": schemas.STAGING,
    "ods_listings": schemas.ODS,
    "saved_searches": schemas.SEARCHES,
    "car_catalog": schemas.CATALOG,
    "city_regions": schemas.REGIONS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
