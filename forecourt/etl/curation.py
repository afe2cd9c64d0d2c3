"""Curate listings by matching them to catalog models, deduplicating and removing price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.duplicates import duplicate_clusters
from forecourt.analytics.matching import match_titles
from forecourt.etl.mart import price_metrics
from forecourt.operators.joins import join_lookup
from forecourt.operators.spread import is_outlier, compute_price_stats
from forecourt.schemas import MODEL_KEY
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.warehouse import Warehouse

TABLES = ("curated_listings", "set_aside_listings", "curated_summary")

_CATALOG_COLUMNS = ("model_id", *MODEL_KEY)
_SEGMENT_KEY = ("model_id", "year")


def classify_listings(
    ods: DataFrame, catalog: DataFrame, threshold: float = 2
) -> DataFrame:
    """Add each listing's catalog `model_id`, brand and model, and its exclusion `reason`, if any.

    A listing is 'unmatched' if its title matches no catalog entry. In each duplicate cluster, the
    cheapest listing is kept and the others are marked 'duplicate', with its id in `duplicate_of`.
    A remaining listing is an 'outlier' if its price is more than `threshold` standard deviations
    from the mean for its model and year.
    """
    matched = materialize(match_titles(ods, catalog, keep=ods.drop(*MODEL_KEY).columns))
    # Catalog entries can share a name, so use `model_id` to distinguish them.
    keyed_by_model_id = matched.withColumns(
        dict.fromkeys(MODEL_KEY, F.col("model_id").cast("string"))
    )
    cluster_members = duplicate_clusters(keyed_by_model_id).join(
        matched.select("id", "price_rub"), "id"
    )
    cheapest = cluster_members.groupBy("cluster_id").agg(
        F.min(F.struct("price_rub", "id"))["id"].alias("duplicate_of")
    )
    duplicates = join_lookup(cluster_members, cheapest, ["cluster_id"]).filter(
        "id != duplicate_of"
    )
    listings = join_lookup(
        matched, duplicates.select("id", "duplicate_of"), ["id"], "left"
    )

    deduplicated = listings.filter("model_id IS NOT NULL AND duplicate_of IS NULL")
    price_stats = compute_price_stats(deduplicated, _SEGMENT_KEY).select(
        *_SEGMENT_KEY, "mean", "stddev"
    )
    reason = (
        F.when(F.col("model_id").isNull(), "unmatched")
        .when(F.col("duplicate_of").isNotNull(), "duplicate")
        .when(
            is_outlier(F.col("price_rub"), F.col("mean"), F.col("stddev"), threshold),
            "outlier",
        )
    )
    classified = join_lookup(listings, price_stats, _SEGMENT_KEY, "left").withColumn(
        "reason", reason
    )
    return classified.drop("mean", "stddev")


def summarize_market(curated: DataFrame, excluded: DataFrame) -> DataFrame:
    """Compute listing counts by outcome and curated price metrics for each catalog entry."""
    reasons = excluded.select(*_CATALOG_COLUMNS, "reason").union(
        curated.select(*_CATALOG_COLUMNS, F.lit("kept"))
    )
    outcomes = ("duplicate", "outlier", "kept")
    counts = reasons.groupBy(*_CATALOG_COLUMNS).agg(
        F.count("*").alias("listings_count"),
        *[
            F.count_if(F.col("reason") == outcome).alias(f"{outcome}_count")
            for outcome in outcomes
        ],
    )
    metrics = price_metrics(curated, ["model_id"]).drop("listings_count")
    return counts.join(metrics, "model_id", "left")


def curate(warehouse: Warehouse, ods: DataFrame, catalog: DataFrame) -> DataFrame:
    """Overwrite the curated and excluded listings tables, then rebuild and return their summary."""
    curated_table, excluded_table, summary_table = TABLES
    with scratch_scope(warehouse.spark):
        classified = classify_listings(ods, catalog)
        accepted = classified.filter("reason IS NULL").drop("reason", "duplicate_of")
        curated, excluded = run_concurrently(
            warehouse.spark,
            lambda: warehouse.store(curated_table, accepted),
            lambda: warehouse.store(
                excluded_table, classified.filter("reason IS NOT NULL")
            ),
        )
        return warehouse.store(summary_table, summarize_market(curated, excluded))
