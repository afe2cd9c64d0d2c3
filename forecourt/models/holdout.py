"""Holdout split: listings excluded from training and reserved for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def with_holdout_flag(listings: DataFrame) -> DataFrame:
    """Flag every fifth ID as `held_out`. These listings still get predictions."""
    return listings.withColumn("held_out", F.col("id") % HOLDOUT_MODULUS == 0)
