"""Predict from first-day features the probability that a listing is delisted within a week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.models.depreciation import fit_linear_regression
from forecourt.models.fair_price import log_quantile, with_price_factors
from forecourt.operators.joins import join_lookup
from forecourt.operators.spread import as_scalar
from forecourt.sources.scratch import materialize, materialize_with_metrics

QUICK_SALE_DAYS = 7
# Listings first seen during warm-up may predate the archive, so they only set the market baseline.
WARM_UP_DAYS = 7
# Minimum listing ages for assigning a label and for inclusion in training, respectively.
LABEL_AGE_DAYS = 14
TRAINING_AGE_DAYS = 28

# Clip the log ratio of price to market price at this magnitude; larger values add no signal.
_MAX_MARKUP = 0.3
# Pseudo-count for smoothing each seller type's quick-sale rate toward the base rate.
_PRIOR_LISTINGS = 20


def predict_quick_sale_probabilities(observations: DataFrame) -> DataFrame:
    """Return the `gone_quickly` label and its `probability` for each URL first seen after warm-up.

    The logistic regression uses seller type and the initial price relative to the market as of
    that day. The most recent URLs are flagged `held_out` and excluded from training.
    """
    new_listings = _with_markup(_label_first_observations(observations)).filter(
        "NOT warming_up"
    )
    training = new_listings.filter("NOT held_out").withColumn(
        "label", F.col("gone_quickly").cast("double")
    )
    counts, metrics = materialize_with_metrics(
        training.groupBy("markup", "seller", "label").count(),
        all=F.sum("count"),
        quick=F.expr("sum(count * label)"),
    )
    positive_count = metrics["quick"] or 0
    total_count = metrics["all"] or 0
    base_rate = (positive_count + 1) / (total_count + 2)

    probability = F.lit(base_rate)
    if 0 < positive_count < total_count:
        smoothed_rate = F.expr(
            f"(sum(count * label) + {_PRIOR_LISTINGS * base_rate}) / (sum(count) + {_PRIOR_LISTINGS})"
        )
        seller_log_odds = counts.groupBy("seller").agg(
            (_logit(smoothed_rate) - _logit(F.lit(base_rate))).alias("seller_odds")
        )
        probability = _fit_logistic_regression(
            join_lookup(counts, seller_log_odds, ["seller"])
        )
        new_listings = join_lookup(
            new_listings, seller_log_odds, ["seller"], "left"
        ).fillna({"seller_odds": 0.0})
    return new_listings.select(
        "url",
        "first_seen",
        "held_out",
        "gone_quickly",
        probability.alias("probability"),
    )


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _fit_logistic_regression(counts: DataFrame) -> Column:
    """Fit on count-weighted samples and return the predicted probability as a column expression."""
    features = ["markup", "seller_odds"]
    samples = counts.withColumn("features", array_to_vector(F.array(*features)))
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=20, tol=1e-4
    ).fit(samples)
    linear_term = sum(
        float(weight) * F.col(name)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-(linear_term + model.intercept)))


def _label_first_observations(observations: DataFrame) -> DataFrame:
    """Return each URL's first observation with its label and its warm-up and holdout flags."""
    url_window = Window.partitionBy("url")
    with_seen_dates = observations.withColumns(
        {
            "first_seen": F.min("parsing_date").over(url_window),
            "last_seen": F.max("parsing_date").over(url_window),
        }
    )
    first_observations = materialize(
        with_price_factors(
            with_seen_dates.filter("parsing_date = first_seen")
        ).selectExpr(
            "url",
            "first_seen",
            "last_seen",
            "car",
            "seller",
            "age",
            "mileage_km",
            "log_price AS value",
        )
    )
    date_range = as_scalar(
        first_observations.selectExpr(
            "min(first_seen) AS start", "max(last_seen) AS end"
        )
    )
    age_days = F.datediff(date_range["end"], "first_seen")
    return first_observations.withColumns(
        {
            "warming_up": F.datediff("first_seen", date_range["start"]) < WARM_UP_DAYS,
            "held_out": age_days < TRAINING_AGE_DAYS,
            "gone_quickly": F.when(
                age_days >= LABEL_AGE_DAYS,
                F.datediff("last_seen", "first_seen") < QUICK_SALE_DAYS,
            ),
        }
    )


def _with_markup(first_observations: DataFrame) -> DataFrame:
    """Add `markup`: the log ratio of the initial price to the car's market price as of that day.

    Prices are first adjusted for age and mileage by a regression fitted on the warm-up period, so
    no data from after a listing's first day leaks into its markup.
    """
    slopes = as_scalar(
        fit_linear_regression(first_observations.filter("warming_up")).select(
            "per_year", "per_km"
        )
    )
    depreciation = slopes["per_year"] * F.col("age") + slopes["per_km"] * F.col(
        "mileage_km"
    )
    adjusted = first_observations.withColumn(
        "as_new", F.col("value") + F.zeroifnull(depreciation)
    )
    daily_stats = adjusted.groupBy("car", "first_seen").agg(
        log_quantile(F.col("as_new"), 0.5).alias("median"), F.count("*").alias("count")
    )
    running_window = Window.partitionBy("car").orderBy("first_seen")
    market_log_price = F.expr("sum(median * count)").over(running_window) / F.sum(
        "count"
    ).over(running_window)
    with_market_price = join_lookup(
        adjusted,
        daily_stats.select("car", "first_seen", market_log_price.alias("market")),
        ["car", "first_seen"],
    )
    markup = (
        f"round(greatest(-{_MAX_MARKUP}D, least({_MAX_MARKUP}D, as_new - market)), 2)"
    )
    return with_market_price.withColumn("markup", F.expr(markup))
