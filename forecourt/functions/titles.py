"""Extract fields from listing titles, usually formatted as '<brand> <model>, <year>'."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_brand(title: Column) -> Column:
    """Return the title up to its first space."""
    return F.substring_index(title, " ", 1)


def extract_model(title: Column, strip_comma: bool = False) -> Column:
    """Return the title's second space-separated token, or '' if it has only one."""
    # `split_part` is equivalent, but compiles a regex for every row.
    model = F.substring_index(
        F.substring_index(F.concat(title, F.lit(" ")), " ", 2), " ", -1
    )
    return F.rtrim(model, F.lit(",")) if strip_comma else model


def extract_car_name(title: Column) -> Column:
    """Return the lowercased title up to its first comma, matching the format of `car_name`."""
    return F.lower(F.substring_index(title, ",", 1))


def car_name(brand: Column, model: Column) -> Column:
    """Return '<brand> <model>' in lowercase, or null if either input is null."""
    return F.lower(F.concat(brand, F.lit(" "), model))
