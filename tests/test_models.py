"""Evaluate the models on holdout data and check for data leakage."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.etl.history import daily_observations
from forecourt.models.city_effects import city_price_effects
from forecourt.models.clustering import market_segments
from forecourt.models.depreciation import depreciation_fit
from forecourt.models.fair_price import fair_price_ranges, fair_prices
from forecourt.models.forecast import forecast_model_prices
from forecourt.models.quick_sale import predict_quick_sale_probabilities
from forecourt.models.sellers import predict_seller_types
from forecourt.models.suspicion import score_suspicious_listings
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize
from tests.compare import assert_rows
from tests.rows import create_df, listing, make_feed_record


@pytest.fixture(scope="module")
def ods(spark, data_root):
    return read_input(spark, str(data_root / "sf0.01"), "ods_listings")


@pytest.fixture(scope="module")
def observations(spark, data_root):
    feed = read_input(spark, str(data_root / "sf0.1"), "listing_feed")
    return materialize(daily_observations(feed))


def table(df, index="id") -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with a sorted index, casting decimals to doubles."""
    casts = {
        name: F.col(name).cast("double")
        for name, dtype in df.dtypes
        if "decimal" in dtype
    }
    return df.withColumns(casts).toArrow().to_pandas().set_index(index).sort_index()


def overwrite_holdout_values(ods, column: str, value):
    return ods.withColumn(
        column, F.when(F.col("id") % 5 == 0, value).otherwise(F.col(column))
    )


def test_fair_prices_halve_median_baseline_error_without_leakage(ods):
    cars = table(ods).fillna({"brand": "?", "model": "?"})
    result = table(fair_prices(ods))
    train = cars[~result.held_out]
    test = cars[result.held_out]
    medians = train.groupby(["brand", "model"]).price_rub.median().rename("usual")
    baseline = test.join(medians, on=["brand", "model"]).usual.fillna(
        train.price_rub.median()
    )
    error = (result.fair_price - result.price_rub)[result.held_out].abs().median()
    assert error <= (baseline - test.price_rub).abs().median() / 2

    masked_result = table(fair_prices(overwrite_holdout_values(ods, "price_rub", 7777)))
    np.testing.assert_allclose(masked_result.fair_price, result.fair_price, rtol=1e-9)


def test_fair_price_ranges_cover_80_percent_of_holdout_without_leakage(ods):
    result = table(fair_price_ranges(ods))
    train = result[~result.held_out]
    test = result[result.held_out]
    assert 0.75 <= (test.verdict == "within").mean() <= 0.85
    market_range = train.price_rub.quantile(0.9) - train.price_rub.quantile(0.1)
    assert (test.high_price - test.low_price).median() <= market_range / 2
    assert ((result.verdict == "below") == (result.price_rub < result.low_price)).all()

    masked_result = table(
        fair_price_ranges(overwrite_holdout_values(ods, "price_rub", 7777))
    )
    bounds = ["low_price", "high_price"]
    np.testing.assert_allclose(masked_result[bounds], result[bounds], rtol=1e-9)


def test_seller_classifier_beats_majority_baseline_without_leakage(ods):
    result = table(predict_seller_types(ods))
    labelled = result[result.seller_type.fillna("") != ""]
    train = labelled[~labelled.held_out]
    test = labelled[labelled.held_out]
    baseline_accuracy = (test.seller_type == train.seller_type.mode()[0]).mean()
    assert (test.predicted_type == test.seller_type).mean() >= baseline_accuracy + 0.05
    assert set(result.predicted_type) <= set(train.seller_type)

    masked_result = table(
        predict_seller_types(overwrite_holdout_values(ods, "seller_type", "other"))
    )
    assert masked_result.predicted_type.equals(result.predicted_type)


def test_seller_classifier_predicts_rare_label_outside_top_40(spark):
    common = [listing(i, seller_type=f"dealer {i // 5 % 40}") for i in range(1, 2001)]
    rare = [listing(i, year=1995, seller_type="collector") for i in range(3001, 3031)]
    result = table(predict_seller_types(create_df(spark, schemas.ODS, common + rare)))
    assert set(result.predicted_type.loc[3001:]) == {"collector"}


@pytest.mark.parametrize("rows", ["awkward", "one", "held out only", "none"])
def test_listing_models_return_one_result_per_row(spark, awkward_dir, rows):
    small_inputs = {
        "one": [listing(1, title=None, city=None)],
        "held out only": [listing(5)],
        "none": [],
    }
    if rows in small_inputs:
        ods = create_df(spark, schemas.ODS, small_inputs[rows])
    else:
        ods = read_input(spark, awkward_dir, "ods_listings")
    models = (fair_prices, fair_price_ranges, predict_seller_types, market_segments)
    prices, ranges, sellers, segments = (table(model(ods)) for model in models)
    for result in (prices, ranges, sellers, segments):
        assert result.index.equals(table(ods).index)
    assert np.isfinite(prices.fair_price).all() and (prices.fair_price >= 0).all()
    assert ranges.low_price.between(0, ranges.high_price).all()
    assert (sellers.predicted_type.isna() == (rows == "held out only")).all()
    assert np.isfinite(segments.distance).all()


def test_market_segments_are_compact_and_ordered_by_price(ods):
    features = table(ods)[["year", "mileage_km", "price_rub"]]
    result = table(market_segments(ods))
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(result.segment).mean()
    assert (
        list(centroids.index) == list(range(1, 9))
        and centroids.price_rub.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result.distance, distances[range(len(features)), result.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= (scaled**2).to_numpy().sum() / 4


def test_depreciation_fit_recovers_known_coefficients(spark):
    rows = [
        listing(
            i,
            3_000_000 - 90_000 * (i % 7) - 2 * i * i,
            year=2024 - i % 7,
            mileage_km=i * i,
        )
        for i in range(30)
    ]
    collinear = [
        listing(100 + i, model="X", year=2024 - i, mileage_km=i * 1000)
        for i in range(12)
    ]
    fits = depreciation_fit(create_df(spark, schemas.ODS, rows + collinear)).drop(
        "brand"
    )
    assert_rows(
        fits, [("Niva,", 30, 3e6, 9e4, 2.0, 0.0), ("X", 12, None, None, None, None)]
    )


def exact_city_levels(rows) -> dict:
    """Compute city price levels by direct least squares, one-hot encoding segments and cities."""
    cities = list({row.city for row in rows})
    segments = {(row.brand, row.model, row.year) for row in rows}
    column_index = {key: i for i, key in enumerate([*cities, *segments])}
    design = np.vstack(
        [
            np.zeros((len(rows), len(column_index))),
            np.eye(len(cities), len(column_index)),
        ]
    )
    for i, row in enumerate(rows):
        design[
            i, [column_index[row.city], column_index[row.brand, row.model, row.year]]
        ] = 1
    target = [*np.log([float(row.price_rub) for row in rows]), *[0] * len(cities)]
    return dict(zip(cities, np.exp(np.linalg.lstsq(design, target)[0])))


@pytest.mark.parametrize("shape", ["awkward", "chain and island"])
def test_city_effects_match_direct_least_squares(spark, awkward_dir, shape):
    ods = read_input(spark, awkward_dir, "ods_listings")
    if shape == "chain and island":
        edges = [
            (year, year + offset, offset)
            for year in (1, 2, 3, 4, 9)
            for offset in (0, 1)
        ] * 40
        rows = [
            listing(
                i, 1_000_000 + 300_000 * offset + i, year=2000 + year, city=f"c{city}"
            )
            for i, (year, city, offset) in enumerate(edges)
        ]
        ods = create_df(spark, schemas.ODS, rows)
    valid_rows = ods.where("price_rub >= 1000").collect()
    result = city_price_effects(ods).collect()
    assert {row.city: row.listings_count for row in result} == Counter(
        row.city for row in valid_rows
    )
    assert {row.city: row.price_level for row in result} == pytest.approx(
        exact_city_levels(valid_rows), rel=1e-3
    )


def test_quick_sale_model_meets_auc_and_calibration_thresholds(observations):
    result = table(predict_quick_sale_probabilities(observations), "url")
    days = table(
        observations.select("url", F.unix_date("parsing_date").alias("day")), "url"
    ).day
    first_seen = days.groupby("url").min()
    last_seen = days.groupby("url").max()
    age = (days.max() - first_seen)[first_seen >= days.min() + 7]
    assert result.index.equals(age.index) and result.held_out.equals(age < 28)
    assert result.gone_quickly.isna().equals(age < 14)

    test = result[result.held_out].dropna()
    labels = test.gone_quickly.astype(bool)
    assert labels.equals((last_seen - first_seen < 7)[test.index])
    assert abs(test.probability.mean() - labels.mean()) <= 0.05
    auc = (test.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.62

    is_last_week = F.unix_date("parsing_date") > int(days.max()) - 7
    masked_df = observations.withColumn(
        "price_rub", F.when(is_last_week, 5000).otherwise(F.col("price_rub"))
    )
    masked_result = table(predict_quick_sale_probabilities(masked_df), "url")
    np.testing.assert_allclose(
        masked_result.probability[age >= 7], result.probability[age >= 7], rtol=1e-6
    )


def test_forecasts_match_or_beat_naive_baseline_without_leakage(observations):
    keys = ["brand", "model", "forecast_date"]
    result = table(forecast_model_prices(observations), keys)
    cutoff = observations.agg(F.max("parsing_date")).first()[0] - timedelta(7)
    is_past = F.col("parsing_date") <= cutoff
    means = (
        observations.where(is_past)
        .groupBy("brand", "model", "parsing_date")
        .avg("price_rub")
    )
    history = (
        table(means.dropna(), ["brand", "model", "parsing_date"])
        .iloc[:, 0]
        .groupby(keys[:2])
    )
    baseline = history.last()[history.size() >= 28].rename("last_mean")
    assert len(result) == 7 * len(baseline)
    errors = (
        result.join(baseline)
        .dropna()
        .pipe(lambda df: df.sub(df.actual_price, axis=0))
        .abs()
        .sum()
    )
    assert errors.forecast_price <= errors.last_mean

    masked_df = observations.withColumn(
        "price_rub", F.when(is_past, F.col("price_rub")).otherwise(1)
    )
    masked_result = table(forecast_model_prices(masked_df), keys)
    np.testing.assert_allclose(
        masked_result.forecast_price, result.forecast_price, rtol=1e-9
    )


@pytest.mark.parametrize("days_dropped", [10, 20, 30])
def test_backtest_error_is_within_tolerance_of_naive_baseline(
    observations, days_dropped
):
    end = observations.agg(F.max("parsing_date")).first()[0] - timedelta(days_dropped)
    keys = ["brand", "model"]
    day = F.col("parsing_date")
    result = table(
        forecast_model_prices(observations.where(day <= end)), [*keys, "forecast_date"]
    )
    means = (
        observations.where(day <= end - timedelta(7))
        .groupBy(*keys, day)
        .avg("price_rub")
    )
    baseline = (
        table(means.dropna(), [*keys, "parsing_date"]).iloc[:, 0].groupby(keys).last()
    )
    joined = result.join(baseline.rename("last_mean")).dropna()
    errors = joined.sub(joined.actual_price, axis=0).abs().sum()
    assert errors.forecast_price <= 1.1 * errors.last_mean


def test_injected_anomalies_rank_first_in_review_queue(spark):
    def make_listing(i: int, **overrides) -> dict:
        age = i % 8
        defaults = {
            "year": 2024 - age,
            "title": f"Lada Niva, {2024 - age}",
            "mileage_km": age * 14_000 + i * 41,
        }
        price = overrides.pop("price", int(2_000_000 * 0.92**age) + i * 37 % 23 * 5000)
        return listing(i, price, **{**defaults, **overrides})

    # The anomalies are synthetic.
    rows = [make_listing(i) for i in range(10, 300)] + [
        make_listing(1, price=1),
        make_listing(2, mileage_km=990_000),
        make_listing(3, title="Lado Nivo, 1999"),
        make_listing(4),
        make_listing(5, price=150_000, mileage_km=990_000, title=None),
        make_listing(6, url=None),
    ]
    history = [
        make_feed_record(1, 1, url="u4", mileage="250000"),
        make_feed_record(2, 2, url="u4", mileage="56000"),
    ]
    history += [
        make_feed_record(3, 1, url="u10"),
        make_feed_record(4, 2, url="u10", price="980000"),
    ]
    observations_df = daily_observations(
        create_df(spark, schemas.FEED_ARCHIVE, history)
    )
    queue = table(
        score_suspicious_listings(create_df(spark, schemas.ODS, rows), observations_df)
    )
    assert sorted(queue.review_rank) == list(range(1, len(rows) + 1))
    assert queue.review_rank[5] == 1 and set(queue.index[queue.review_rank <= 5]) == {
        1,
        2,
        3,
        4,
        5,
    }
    assert list(queue.main_signal.loc[1:4]) == ["price", "mileage", "title", "history"]
