"""Rank listings for review by anomalies in their price, mileage, title and history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.lifecycle import (
    with_mileage_shortfall,
    with_previous_observation,
)
from forecourt.models.fair_price import (
    PRIOR_LISTINGS,
    PriceModel,
    log_quantile,
    with_price_factors,
)
from forecourt.operators.joins import Lookup, join_lookup
from forecourt.operators.ordering import with_row_id
from forecourt.operators.spread import as_scalar
from forecourt.rules import DEFAULT_DEPRECIATION
from forecourt.sources.scratch import materialize

SIGNALS = ("price", "mileage", "title", "history")

# Cap each signal so that several anomalies together outrank a single extreme one.
MAX_SIGNAL = 10

# Title checks and their penalties in standard deviations. A car name is rare if its make has over
# a thousand times as many listings, or if it appears in only one listing.
_TITLE_PENALTIES = {
    "title_length = 0": 3,
    "title_length > 300": 3,
    "title_year != year": 4,
    "title_year IS NULL": 1,
    "car_count = 1 OR car_count * 1000 < make_count": 3,
}

# History signal scales: the price jump (log ratio) and odometer rollback (km, log2-scaled) that
# each equal one standard deviation, and the penalty for a change of model year.
_TYPICAL_PRICE_JUMP = 0.07
_TYPICAL_ROLLBACK_KM = 250
_IDENTITY_CHANGE_PENALTY = 4

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.02


def score_suspicious_listings(ods: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each listing's four signals, combined `score`, `main_signal` and `review_rank`.

    Signals are in standard deviations, from 0 to `MAX_SIGNAL`. Price is scored against the fair
    price and mileage against the car's age, both using the median and IQR for robustness to
    outliers. The combined score is the L2 norm of the signals; rank 1 is reviewed first.
    """
    listings = materialize(_build_listing_features(ods))
    title_score = sum(
        F.when(F.expr(condition), penalty).otherwise(0)
        for condition, penalty in _TITLE_PENALTIES.items()
    )
    signals = {
        "price": _robust_z(listings, "price_miss"),
        "mileage": _robust_z(listings, "log_yearly_km"),
        "title": title_score,
        "history": F.zeroifnull("history"),
    }
    # Null URLs have no history and would skew the join by landing in a single partition.
    history_scores = _compute_history_signal(observations)
    with_history = listings.filter("url IS NOT NULL").join(
        history_scores, "url", "left"
    )
    features = with_history.unionByName(
        listings.filter("url IS NULL"), allowMissingColumns=True
    )
    scored = features.select(
        "id",
        "url",
        *[
            F.least(signals[name].cast("double"), F.lit(MAX_SIGNAL)).alias(
                f"{name}_score"
            )
            for name in SIGNALS
        ],
    )
    scores = {name: F.col(f"{name}_score") for name in SIGNALS}
    top_signal = F.greatest(
        *[
            F.struct(scores[name].alias("score"), F.lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    l2_norm = F.sqrt(sum(score * score for score in scores.values()))
    combined = scored.withColumns(
        {"score": F.round(l2_norm, 4), "main_signal": top_signal["name"]}
    )
    return with_row_id(combined, [F.desc("score"), "id"], name="review_rank")


def _robust_z(listings: DataFrame, column: str) -> Column:
    """Return the absolute robust z-score of `column`, based on its median and IQR."""
    value = F.col(column)
    robust_stddev = (
        log_quantile(value, 0.75) - log_quantile(value, 0.25)
    ) / _NORMAL_IQR
    stats = as_scalar(
        listings.agg(
            log_quantile(value, 0.5).alias("median"),
            F.greatest(robust_stddev, F.lit(_MIN_SPREAD)).alias("spread"),
        )
    )
    return F.abs(value - stats["median"]) / stats["spread"]


def _build_listing_features(ods: DataFrame) -> DataFrame:
    """Build the input features for the price, mileage and title signals."""
    listings = with_price_factors(ods).select(
        *(
            "id",
            "url",
            "year",
            "age",
            "price_rub",
            "log_price",
            "mileage_km",
            *PRIOR_LISTINGS,
        ),
        F.zeroifnull(F.char_length("title")).alias("title_length"),
        F.regexp_substr("title", F.lit(r"\b(19|20)\d\d\b"))
        .cast("int")
        .alias("title_year"),
    )
    listings = materialize(listings)
    car_key = ["make", "car"]
    car_counts = Lookup(
        listings.groupBy(*car_key).agg(F.count("*").alias("car_count")), car_key
    )
    make_counts = car_counts.table.groupBy("make").agg(
        F.sum("car_count").alias("make_count")
    )
    model = PriceModel.fit(listings, stored=True)

    # A mileage typo would make a valid price look anomalous too, so use the smaller of the
    # residuals at reported and expected mileage.
    residual = F.col("log_price") - F.col("estimate")
    excess_km = F.col("mileage_km") - DEFAULT_DEPRECIATION.expected_mileage(
        F.col("year")
    )
    adjusted_residual = residual - model.per_km * excess_km
    price_residual = F.when(
        F.abs(residual) < F.abs(adjusted_residual), residual
    ).otherwise(adjusted_residual)
    return model.with_estimate(
        join_lookup(car_counts.attach(listings), make_counts, ["make"])
    ).select(
        *("id", "url", "year", "title_length", "title_year", "car_count", "make_count"),
        price_residual.alias("price_miss"),
        # The offsets keep nearly new cars, whose mileage is uninformative, from becoming outliers.
        F.expr("ln((mileage_km + 15000) / (age + 1.5)) AS log_yearly_km"),
    )


def _compute_history_signal(observations: DataFrame) -> DataFrame:
    """Score each URL's `history` from its largest price jump and rollback, and any year change."""
    jump_score = (
        F.max(F.abs(F.log1p("price_rub") - F.log1p("previous_price")))
        / _TYPICAL_PRICE_JUMP
    )
    rollback_score = F.log2(
        1 + F.greatest(F.max("shortfall"), F.lit(0)) / _TYPICAL_ROLLBACK_KM
    )
    year_penalty = F.when(
        F.min("year") < F.max("year"), _IDENTITY_CHANGE_PENALTY
    ).otherwise(0)
    changes = with_mileage_shortfall(with_previous_observation(observations))
    return changes.groupBy("url").agg(
        (F.zeroifnull(jump_score) + rollback_score + year_penalty).alias("history")
    )
