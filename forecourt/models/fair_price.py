"""Estimate a fair price and a prediction interval for each listing.

Price effects are multiplicative, so log price is modelled as a sum: market-wide depreciation by
age and mileage, then a correction per brand, car, city and seller type. Each correction is fitted
in one aggregation over the residuals of the previous ones. Medians make it robust to placeholder
and mistyped prices, and unseen categories get no correction.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.titles import extract_car_name
from forecourt.models.depreciation import fit_linear_regression
from forecourt.models.holdout import with_holdout_flag
from forecourt.operators.joins import Lookup
from forecourt.rules import DEFAULT_DEPRECIATION, DEFAULT_RULES, MIN_REAL_PRICE
from forecourt.sources.scratch import materialize

# Pseudo-count per factor, used to shrink each category's correction toward zero.
PRIOR_LISTINGS = {"make": 1.0, "car": 0.25, "place": 2.0, "seller": 5.0}

# Each car's age slope is fitted on listings whose absolute log residual is below this threshold,
# and regularized with this ridge penalty, in squared years.
_MAX_TRUSTED_RESIDUAL = 0.5
_PRIOR_AGE_SPREAD = 60.0

# One in this many training listings is excluded from fitting and used to calibrate the interval.
_CALIBRATE_EVERY = 5
_MIN_CALIBRATION_ROWS = 20


def log_quantile(log_value: Column, quantile: float) -> Column:
    """Return a quantile of log values, first rounded to three decimals to limit cardinality."""
    return F.percentile(F.rint(log_value * 1000), quantile) / 1000


def with_price_factors(listings: DataFrame) -> DataFrame:
    """Add the price model's inputs: `age`, normalized categorical features and `log_price`."""
    name = F.regexp_replace(
        extract_car_name(F.col("title")), r"(?s)\s(19|20)\d\d\b.*", ""
    )
    car = F.coalesce(
        name, F.lower(F.concat_ws(" ", "brand", F.replace("model", F.lit(","))))
    )
    return listings.withColumn(
        "car", F.trim(F.regexp_replace(car, r"[\s\xA0]+", " "))
    ).withColumns(
        {
            "make": F.substring_index("car", " ", 1),
            "place": F.lower(F.trim("city")),
            "seller": F.lower(F.trim("seller_type")),
            "age": DEFAULT_DEPRECIATION.base_year - F.col("year"),
            "log_price": F.log(
                F.greatest(F.col("price_rub").cast("double"), F.lit(1.0))
            ),
        }
    )


def _apply_correction(listings: DataFrame, correction: Lookup) -> DataFrame:
    corrected = correction.attach(listings, "left").withColumns(
        {
            "estimate": F.expr("estimate + coalesce(level + per_year * age, 0)"),
            "is_known": F.expr(
                "is_known OR level IS NOT NULL"
                if correction.on == ["car"]
                else "is_known"
            ),
        }
    )
    return corrected.drop("level", "per_year")


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model: market-wide coefficients and materialized correction tables."""

    base: float
    per_year: float
    per_km: float
    corrections: tuple[Lookup, ...] = ()

    @classmethod
    def fit(cls, listings: DataFrame, stored: bool = False) -> "PriceModel":
        """Fit the model on the output of `with_price_factors`.

        The input is scanned several times, so it is materialized unless `stored` says it already is.
        """
        valid_listings = listings.filter(F.col("price_rub") >= MIN_REAL_PRICE)
        samples = valid_listings.selectExpr(
            *PRIOR_LISTINGS, "age", "mileage_km", "log_price AS value"
        )
        samples = samples if stored else materialize(samples)
        coefficients = (
            fit_linear_regression(samples)
            .selectExpr(
                "coalesce(base, mean.value, 0)",
                "coalesce(per_year, 0)",
                "coalesce(per_km, 0)",
            )
            .first()
        )
        samples = cls(*coefficients).with_estimate(samples)

        residual = F.col("value") - F.col("estimate")
        corrections = []
        for factor, prior_count in PRIOR_LISTINGS.items():
            effect = (
                log_quantile(residual, 0.5)
                * F.count("*")
                / (F.count("*") + prior_count)
            )
            effects = samples.groupBy(factor).agg(
                effect.alias("level"), F.lit(0.0).alias("per_year")
            )
            corrections.append(Lookup(effects, [factor]))
            samples = _apply_correction(samples, corrections[-1])

        slope = F.regr_sxy(residual, "age") / (
            F.regr_sxx(residual, "age") + _PRIOR_AGE_SPREAD
        )
        age_effects = (
            samples.filter(F.abs(residual) < _MAX_TRUSTED_RESIDUAL)
            .groupBy("car")
            .agg(
                (F.avg(residual) - slope * F.avg("age")).alias("level"),
                slope.alias("per_year"),
            )
        )
        return cls(*coefficients, (*corrections, Lookup(age_effects, ["car"])))

    def with_estimate(self, listings: DataFrame) -> DataFrame:
        """Add the predicted log price (`estimate`) and flag cars seen in training (`is_known`)."""
        baseline = (
            self.base - self.per_year * F.col("age") - self.per_km * F.col("mileage_km")
        )
        listings = listings.withColumns(
            {"estimate": baseline, "is_known": F.lit(False)}
        )
        for correction in self.corrections:
            listings = _apply_correction(listings, correction)
        return listings


def _log_to_price(log_price: Column) -> Column:
    return F.exp(F.least(log_price, F.lit(math.log(DEFAULT_RULES.price_below))))


def _prepare_features(ods: DataFrame) -> DataFrame:
    listings = with_price_factors(with_holdout_flag(ods))
    return listings.select(
        "id", "held_out", "price_rub", "log_price", "age", "mileage_km", *PRIOR_LISTINGS
    )


def fair_prices(ods: DataFrame) -> DataFrame:
    """Predict `fair_price` for every listing, excluding the holdout set from training."""
    listings = _prepare_features(ods)
    predictions = PriceModel.fit(listings.filter("NOT held_out")).with_estimate(
        listings
    )
    return predictions.select(
        "id",
        "held_out",
        "price_rub",
        _log_to_price(F.col("estimate")).alias("fair_price"),
    )


def fair_price_ranges(ods: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Return each listing's prediction interval and whether its price is below, within or above it.

    Intervals are calibrated to `coverage` on the residuals of training listings excluded from the
    fit. Unseen cars are calibrated separately because they need wider intervals.
    """
    listings = _prepare_features(ods)
    training = listings.filter("NOT held_out")
    is_calibration = F.pmod(F.xxhash64("id"), F.lit(_CALIBRATE_EVERY)) == 0
    model = PriceModel.fit(training.filter(~is_calibration))

    residual = F.col("log_price") - F.col("estimate")
    tail_probability = (1 - coverage) / 2
    margins = (
        model.with_estimate(training.filter(is_calibration))
        .rollup("is_known")
        .agg(
            F.count("*").alias("rows"),
            log_quantile(residual, tail_probability).alias("low"),
            log_quantile(residual, 1 - tail_probability).alias("high"),
        )
    )
    valid_margins = margins.filter(
        f"is_known IS NULL OR rows >= {_MIN_CALIBRATION_ROWS}"
    )
    margins_by_group = {
        row["is_known"]: row for row in valid_margins.collect()
    }  # Seen, unseen, overall.

    def compute_bound(side: str) -> Column:
        known_margin, unknown_margin = (
            margins_by_group.get(is_known, margins_by_group.get(None, {side: 0.0}))[
                side
            ]
            for is_known in (True, False)
        )
        return _log_to_price(
            F.col("estimate")
            + F.when(F.col("is_known"), known_margin).otherwise(unknown_margin)
        )

    intervals = model.with_estimate(listings).select(
        "id",
        "held_out",
        "price_rub",
        compute_bound("low").alias("low_price"),
        compute_bound("high").alias("high_price"),
    )
    verdict = """CASE WHEN price_rub < low_price THEN 'below'
                      WHEN price_rub > high_price THEN 'above'
                      ELSE 'within' END"""
    return intervals.withColumn("verdict", F.expr(verdict))
