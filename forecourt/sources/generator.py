"""Synthetic offers for demos and load tests, deterministic regardless of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.draws import random_choice, random_int
from forecourt.rules import DEFAULT_DEPRECIATION, Depreciation

# Default number of offers and range of model years.
DEFAULT_COUNT = 50
DEFAULT_YEARS = (2015, 2023)

# Cities and seller types to sample from; dealers are listed twice to get two thirds of the offers.
CITIES = ("Москва", "Санкт-Петербург", "Казань", "Екатеринбург", "Новосибирск")
SELLER_TYPES = ("Частное лицо", "Автосалон", "Автосалон")

# Bounds of the random noise added to the depreciation rule, in kilometres and in roubles.
MILEAGE_NOISE = (-5_000, 10_000)
PRICE_NOISE = (-100_000, 100_000)


def generate_offers(
    spark: SparkSession,
    count: int = DEFAULT_COUNT,
    seed: int = 42,
    brand: str = "Toyota",
    model: str = "Camry",
    years: tuple[int, int] = DEFAULT_YEARS,
    rule: Depreciation = DEFAULT_DEPRECIATION,
) -> DataFrame:
    """Generate `count` offers for one car model, with listing IDs starting at 1."""
    params = {
        "brand": brand,
        "model": model,
        "min_year": years[0],
        "max_year": years[1],
    }
    base_df = spark.range(1, count + 1).selectExpr("id AS listing_id", "id AS draw_key")
    base_df = base_df.withColumns(
        {name: F.lit(value) for name, value in params.items()}
    )
    return _sample_offers(base_df, seed, rule).select(*schemas.OFFERS.names)


def _sample_offers(base_df: DataFrame, seed: int, rule: Depreciation) -> DataFrame:
    key, year = F.col("draw_key"), F.col("year")
    mileage = rule.expected_mileage(
        year, random_int(key, seed, "mileage", *MILEAGE_NOISE)
    )
    price = rule.expected_price(
        F.lit(rule.base_price),
        year,
        F.col("mileage"),
        random_int(key, seed, "price", *PRICE_NOISE),
    )
    return (
        base_df.withColumn(
            "year", random_int(key, seed, "year", F.col("min_year"), F.col("max_year"))
        )
        .withColumn("mileage", mileage)
        .withColumns(
            {
                "price": price,
                "city": random_choice(key, seed, "city", CITIES),
                "seller_type": random_choice(key, seed, "seller", SELLER_TYPES),
            }
        )
    )
