"""Business rules for listing validation and vehicle depreciation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum length, in characters, of each length-limited ODS column.
TEXT_LIMITS = {"brand": 50, "model": 50, "city": 100, "seller_type": 50}

# Lower prices are placeholders (e.g. 1 for "price on request"): stored, but not used in estimates.
MIN_REAL_PRICE = 1000


@dataclass(frozen=True)
class Rules:
    """Validation thresholds for a listing.

    Price bounds are exclusive and in whole roubles, year bounds are inclusive, and mileage includes
    only its lower bound. With `strip_comma`, the model of 'Lada Niva, 2015' is 'Niva', not 'Niva,'.
    """

    price_above: int = 0
    price_below: int = 10_000_000
    min_year: int = 1990
    max_year: int = 2024
    min_mileage: int = 0
    mileage_below: int = 1_000_000
    strip_comma: bool = False


@dataclass(frozen=True)
class Depreciation:
    """Heuristic depreciation model that estimates a car's mileage and price from its age."""

    base_year: int = 2024
    base_price: int = 2_500_000
    loss_per_year: int = 150_000
    loss_per_km: int = 1
    min_price: int = 800_000
    km_per_year: int = 15_000
    min_mileage: int = 5_000

    def expected_mileage(self, year: Column, noise: Column | int = 0) -> Column:
        """Return the expected mileage in km for the given model year."""
        mileage = (self.base_year - year) * self.km_per_year + noise
        return F.greatest(mileage, F.lit(self.min_mileage))

    def expected_price(
        self, base_price: Column, year: Column, mileage: Column, noise: Column | int = 0
    ) -> Column:
        """Return `base_price` depreciated for age and mileage, in roubles."""
        depreciation = (self.base_year - year).cast(
            "long"
        ) * self.loss_per_year + mileage * self.loss_per_km
        return F.greatest(base_price - depreciation + noise, F.lit(self.min_price))


DEFAULT_RULES = Rules()
DEFAULT_DEPRECIATION = Depreciation()
