"""Estimate each city's price level, controlling for its mix of car models and years.

Log price is fitted as a segment effect plus a city effect, with an L2 penalty on the city effects
to make the solution unique. Given the city effects, each segment effect is just a mean. That leaves
one linear equation per city, solved by conjugate gradient in a few passes over the counts per
segment and city. Vectors stay in DataFrames; only scalar aggregates are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.rules import MIN_REAL_PRICE
from forecourt.schemas import SEGMENT_KEY
from forecourt.sources.scratch import materialize, materialize_with_metrics, release


def _demean_by_segment(column: str) -> Column:
    """Return the count-weighted deviation of `column` from its segment mean.

    Expects one row per segment and city.
    """
    window = Window.partitionBy(*SEGMENT_KEY)
    total = F.col("count") * F.col(column)
    return total - F.col("count") * F.sum(total).over(window) / F.sum("count").over(
        window
    )


def city_price_effects(
    ods: DataFrame, tolerance: float = 5e-4, max_iterations: int = 1000
) -> DataFrame:
    """Return each city's listing count and `price_level` (1.05 is 5% more for the same cars).

    The largest absolute residual bounds the error of every effect, so iteration stops once it is
    below `tolerance`.
    """
    valid_listings = ods.filter(F.col("price_rub") >= MIN_REAL_PRICE)
    segment_city_stats = materialize(
        valid_listings.groupBy(*SEGMENT_KEY, F.struct("city").alias("place")).agg(
            F.count("*").alias("count"), F.avg(F.log("price_rub")).alias("log_price")
        )
    )
    cities = _init_equations(segment_city_stats)
    residual_dot = step_size = None
    to_release: list[DataFrame] = []
    for _ in range(max_iterations):
        cities, metrics = materialize_with_metrics(
            _with_response(cities, segment_city_stats),
            worst=F.expr("max(abs(residual))"),
            centre=F.expr("avg(guess)"),
            progress=F.expr("sum(residual * guess)"),
            curvature=F.expr("sum(guess * response) - avg(guess) * sum(response)"),
        )
        release(*to_release)
        to_release = [cities]
        if (metrics["worst"] or 0) < tolerance:
            return cities.select(
                "place.city", "listings_count", F.exp("effect").alias("price_level")
            )
        momentum = metrics["progress"] / residual_dot if residual_dot else 0.0
        residual_dot = metrics["progress"]
        step_size = residual_dot / (
            metrics["curvature"]
            - (momentum * residual_dot / step_size if step_size else 0.0)
        )
        cities = _update_effects(cities, metrics["centre"], momentum, step_size)
    raise ArithmeticError(f"The city effects did not settle in {max_iterations} passes")


def _init_equations(segment_city_stats: DataFrame) -> DataFrame:
    """Initialize the solver state per city: a zero effect, its `residual` and diagonal `weight`."""
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*SEGMENT_KEY))
    terms = segment_city_stats.withColumns(
        {"residual": _demean_by_segment("log_price"), "share": share}
    )
    cities = terms.groupBy("place").agg(
        F.expr("sum(count) AS listings_count"),
        F.expr("1 + sum(count * (1 - share)) AS weight"),
        F.expr("sum(residual) AS residual"),
    )
    return cities.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS change")


def _with_response(cities: DataFrame, segment_city_stats: DataFrame) -> DataFrame:
    """Add the preconditioned residual (`guess`) and its matrix-vector product (`response`)."""
    preconditioned = cities.selectExpr("*", "residual / weight AS guess")
    terms = segment_city_stats.join(preconditioned, "place").withColumn(
        "part", _demean_by_segment("guess")
    )
    return terms.groupBy(*preconditioned.columns).agg(
        F.expr("guess + sum(part) AS response")
    )


def _update_effects(
    cities: DataFrame, mean_offset: float, momentum: float, step_size: float
) -> DataFrame:
    """Take one conjugate gradient step, updating the search direction, effects and residuals.

    The preconditioned residuals are mean-centered, so the effects always sum to zero.
    """
    direction = F.col("guess") - mean_offset + momentum * F.col("direction")
    residual_change = F.col("response") - mean_offset + momentum * F.col("change")
    updates = {
        "effect": F.col("effect") + step_size * direction,
        "residual": F.col("residual") - step_size * residual_change,
        "direction": direction,
        "change": residual_change,
    }
    return cities.withColumns(updates).drop("guess", "response")
