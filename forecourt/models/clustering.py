"""Cluster listings into market segments by age, mileage and price."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize

_FEATURES = ("year", "mileage_km", "price_rub")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in _FEATURES)

# Grid cell width in standard deviations. Each cell becomes one weighted point for k-means.
_GRID_STEP = 0.2

# K-means initialization ignores weights, so dense cells are replicated to total about this many rows.
_INIT_SAMPLE_ROWS = 2000


def market_segments(ods: DataFrame, k: int = 8, starts: int = 3) -> DataFrame:
    """Return each listing's segment, numbered by ascending mean price, and its centroid distance.

    Year, mileage and price are standardized. K-means iterates over a grid of weighted points, so
    the listings are scanned only four times. The best of `starts` initializations is used.
    """
    row_count, scaled_columns = _standardize_features(ods)
    points = ods.select(
        "id",
        "price_rub",
        *[column.alias(name) for name, column in zip(_SCALED_FEATURES, scaled_columns)],
    )
    centroids = (
        _fit_centres(points, row_count, k, starts)
        if row_count
        else [[0.0] * len(_SCALED_FEATURES)]
    )

    distances = [
        F.struct(
            _distance(centroid).alias("distance"), F.lit(cluster_id).alias("centre")
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    # A non-nullable join key avoids recomputing the expression for the join's null check.
    assigned = points.withColumn(
        "centre", F.zeroifnull(F.array_min(F.array(*distances))["centre"])
    )
    segments = assigned.groupBy("centre").agg(
        F.array(*map(F.avg, _SCALED_FEATURES)).alias("mean")
    )
    price_window = Window.orderBy(F.col("mean")[_FEATURES.index("price_rub")], "centre")
    ranked = F.broadcast(
        segments.withColumn("segment", F.row_number().over(price_window))
    )  # k rows.
    distance = _distance([F.col("mean")[i] for i in range(len(_SCALED_FEATURES))])
    return assigned.join(ranked, "centre").select(
        "id", "segment", distance.alias("distance")
    )


def _distance(point: Sequence[Column | float]) -> Column:
    """Return the Euclidean distance from a listing's scaled features to `point`."""
    offsets = [
        F.col(feature) - value for feature, value in zip(_SCALED_FEATURES, point)
    ]
    return F.sqrt(sum(offset * offset for offset in offsets))


def _standardize_features(ods: DataFrame) -> tuple[int, list[Column]]:
    """Return the row count and a z-score expression for each feature."""

    def compute_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.avg(value), F.when(F.min(value) < F.max(value), F.stddev(value))
        )

    row_count, *feature_stats = ods.agg(
        F.count("*"), *map(compute_stats, _FEATURES)
    ).first()
    return row_count, [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]


def _fit_centres(
    points: DataFrame, row_count: int, k: int, starts: int
) -> list[list[float]]:
    cells = points.groupBy(
        *[F.floor(F.col(name) / _GRID_STEP) for name in _SCALED_FEATURES]
    ).agg(
        F.array(*[F.avg(name) for name in _SCALED_FEATURES]).alias("point"),
        F.count("*").alias("count"),
    )
    num_copies = F.ceil(F.col("count") * _INIT_SAMPLE_ROWS / row_count).cast("int")
    replicated = cells.select(
        F.explode(F.array_repeat("point", num_copies)).alias("point"),
        (F.col("count") / num_copies).alias("weight"),
    )
    grid = materialize(replicated).select(
        array_to_vector(F.col("point")).alias("features"), "weight"
    )

    def make_fit_task(seed: int):
        return lambda: KMeans(
            k=k, weightCol="weight", maxIter=40, tol=0.01, seed=seed
        ).fit(grid)

    models = run_concurrently(
        points.sparkSession, *[make_fit_task(seed) for seed in range(starts)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
