"""Classify listings by seller type. Owners use round numbers; dealers price just below them."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import to_cents
from forecourt.models.holdout import with_holdout_flag
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import first_per_group, with_row_id
from forecourt.sources.scratch import materialize

# All features have low cardinality, so any number of listings aggregates to a small count table.
FEATURE_EXPRESSIONS = {
    "price_zeros": "int(cents % 100 = 0) + int(cents % 100000 = 0) + int(cents % 1000000 = 0)",
    "price_just_below": "int(cents DIV 100 % 1000 IN (900, 990, 999))",
    "mileage_zeros": "int(mileage_km % 100 = 0) + int(mileage_km % 1000 = 0)",
    "model_year": "year",
    "price_class": "int(log2(cents + 100))",
    "mileage_class": "int(log2(mileage_km + 1000))",
}

_TREE_DEPTH = 5
_MIN_LEAF_SHARE = 0.01
_SPLIT_CLASSES = 64


def predict_seller_types(ods: DataFrame) -> DataFrame:
    """Return each listing's `predicted_type`, training on labelled rows outside the holdout set."""
    listings = with_holdout_flag(ods).withColumn("cents", to_cents(F.col("price_rub")))
    listings = listings.selectExpr(
        "id",
        "held_out",
        "seller_type",
        *[f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items()],
    )
    label = F.expr(
        "IF(NOT held_out AND seller_type != '', seller_type, NULL) AS seller_type"
    )
    counts = materialize(listings.groupBy(*FEATURE_EXPRESSIONS, label).count())
    predictions = join_lookup(
        listings, _predict_labels(counts), list(FEATURE_EXPRESSIONS)
    )
    return predictions.select("id", "held_out", "seller_type", "predicted_type")


def _predict_labels(counts: DataFrame) -> DataFrame:
    """Fit a decision tree and assign each feature combination its leaf's most frequent label.

    Any label can be predicted, regardless of label cardinality. For split selection only, labels
    are bucketed round-robin, most frequent first, into a fixed number of classes.
    """
    distinct_features = counts.select(*FEATURE_EXPRESSIONS).distinct()
    labelled = counts.filter("seller_type IS NOT NULL")
    if labelled.isEmpty():
        return distinct_features.withColumn(
            "predicted_type", F.lit(None).cast("string")
        )
    total = F.sum("count").alias("total")
    frequency_order = [F.desc("total"), "seller_type"]
    ranks = with_row_id(
        labelled.groupBy("seller_type").agg(total), frequency_order, "rank"
    )
    classes = ranks.select(
        "seller_type", (F.col("rank") % _SPLIT_CLASSES).alias("label")
    )

    assembler = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    )
    samples = assembler.transform(join_lookup(labelled, classes, ["seller_type"]))
    tree = DecisionTreeClassifier(
        weightCol="count",
        leafCol="leaf",
        maxDepth=_TREE_DEPTH,
        minWeightFractionPerNode=_MIN_LEAF_SHARE,
        seed=1,
    ).fit(samples)
    leaf_counts = tree.transform(samples).groupBy("leaf", "seller_type").agg(total)
    leaf_labels = first_per_group(leaf_counts, ["leaf"], frequency_order)
    predictions = tree.transform(assembler.transform(distinct_features)).join(
        leaf_labels, "leaf"
    )
    return predictions.select(
        *FEATURE_EXPRESSIONS, F.col("seller_type").alias("predicted_type")
    )
