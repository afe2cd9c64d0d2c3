"""Estimate each car model's depreciation by age and mileage using least squares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import join_lookup
from forecourt.rules import DEFAULT_DEPRECIATION
from forecourt.schemas import MODEL_KEY

# Above this squared correlation, age and mileage are too collinear to estimate separately.
MAX_COLLINEARITY = 0.999


def fit_linear_regression(
    samples: DataFrame, group_cols: Sequence[str] = (), min_rows: int = 10
) -> DataFrame:
    """Fit `value` = `base` - `per_year` * `age` - `per_km` * `mileage_km` for each group.

    The fit uses covariances, which support partial aggregation, so groups can be any size. All
    three coefficients are null for groups with fewer than `min_rows` rows or no unique solution.
    """
    moments = samples.groupBy(*group_cols).agg(
        F.expr("count(*) AS listings_count"),
        F.expr("min(age) < max(age) AND min(mileage_km) < max(mileage_km) AS varied"),
        F.expr(
            "struct(avg(age) AS age, avg(mileage_km) AS km, avg(value) AS value) AS mean"
        ),
        F.expr("var_pop(age) AS age_age"),
        F.expr("var_pop(mileage_km) AS km_km"),
        F.expr("covar_pop(age, mileage_km) AS age_km"),
        F.expr("covar_pop(age, value) AS age_value"),
        F.expr("covar_pop(mileage_km, value) AS km_value"),
    )
    not_collinear = f"age_km * age_km <= {MAX_COLLINEARITY} * age_age * km_km"
    is_solvable = f"listings_count >= {min_rows} AND varied AND {not_collinear}"
    determinant = f"IF({is_solvable}, age_age * km_km - age_km * age_km, NULL)"
    slopes = moments.selectExpr(
        *group_cols,
        "listings_count",
        "mean",
        f"(age_km * km_value - km_km * age_value) / {determinant} AS per_year",
        f"(age_km * age_value - age_age * km_value) / {determinant} AS per_km",
    )
    return slopes.withColumn(
        "base", F.expr("mean.value + per_year * mean.age + per_km * mean.km")
    )


def depreciation_fit(
    ods: DataFrame, base_year: int = DEFAULT_DEPRECIATION.base_year
) -> DataFrame:
    """Return the price when new, depreciation per year and per km, and RMSE by brand and model.

    RMSE is computed in a second pass, since deriving it from the covariances loses all precision
    for a close fit.
    """
    samples = ods.selectExpr(
        *MODEL_KEY,
        f"{base_year} - year AS age",
        "mileage_km",
        "double(price_rub) AS value",
    )
    coefficients = fit_linear_regression(samples, MODEL_KEY).selectExpr(
        *MODEL_KEY,
        "listings_count",
        "base AS base_price",
        "per_year AS loss_per_year",
        "per_km AS loss_per_km",
    )
    residual = "value - (base_price - loss_per_year * age - loss_per_km * mileage_km)"
    return (
        join_lookup(samples, coefficients, MODEL_KEY)
        .groupBy(*coefficients.columns)
        .agg(F.expr(f"sqrt(avg(pow({residual}, 2))) AS rmse"))
    )
