"""Listing valuation based on the depreciation rule and on comparable listings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import to_money
from forecourt.functions.titles import car_name, extract_car_name
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import top_per_group, with_neighbours
from forecourt.operators.quantiles import price_summary
from forecourt.rules import DEFAULT_DEPRECIATION, MIN_REAL_PRICE, Depreciation
from forecourt.schemas import MODEL_KEY, SEGMENT_KEY
from forecourt.sources.scratch import materialize

# Common price typos, mapped to their correction factors.
PRICE_TYPOS = {
    "extra_digit": Decimal("0.1"),
    "missing_digit": Decimal(10),
    "in_thousands": Decimal(1000),
}

# Segments are partitioned into mileage bands of this width, which are sorted in parallel.
MILEAGE_BAND_KM = 10_000

_SEGMENT_MILEAGE_KEY = (*SEGMENT_KEY, "mileage_km")


def _mileage_band() -> Column:
    return F.floor(F.col("mileage_km") / MILEAGE_BAND_KM)


def rule_based_valuation(
    ods: DataFrame, catalog: DataFrame, rule: Depreciation = DEFAULT_DEPRECIATION
) -> DataFrame:
    """Compare each listing with its depreciated base price and expected mileage under `rule`."""
    base_prices = catalog.groupBy(
        car_name(F.col("brand"), F.col("model")).alias("car")
    ).agg(F.min_by("base_price", "model_id").alias("base_price"))
    listings = ods.withColumn("car", extract_car_name(F.col("title"))).join(
        base_prices, "car", "left"
    )
    year, mileage = F.col("year"), F.col("mileage_km")
    expected_price = rule.expected_price(F.col("base_price"), year, mileage)
    expected_mileage = rule.expected_mileage(year)
    return listings.fillna({"base_price": rule.base_price}).select(
        "id",
        "base_price",
        expected_price.alias("expected_price"),
        (F.col("price_rub") - expected_price).cast("decimal(22,2)").alias("price_gap"),
        expected_mileage.alias("expected_mileage_km"),
        (mileage - expected_mileage).alias("mileage_gap_km"),
    )


def price_typos(
    ods: DataFrame, min_listings: int = 5, tolerance_percent: int = 35
) -> DataFrame:
    """Return listings with a likely price typo, including the `typo` and the `suggested_price`.

    A price is flagged if a correction from `PRICE_TYPOS` brings it within `tolerance_percent` of
    its segment's median. Segments with fewer than `min_listings` are skipped as unreliable.

    Placeholder prices such as 111111 are excluded, even if a correction would fit. A price is a
    placeholder if it is out of tolerance and uncorrectable in multiple segments, and those
    occurrences outnumber the ones within tolerance.
    """
    segment_stats = price_summary(ods.dropna(subset=MODEL_KEY), SEGMENT_KEY).filter(
        (F.col("listings_count") >= min_listings)
        & (F.col("median_price") >= MIN_REAL_PRICE)
    )
    listings = join_lookup(
        ods.select("id", *SEGMENT_KEY, "price_rub"),
        segment_stats.select(*SEGMENT_KEY, "median_price"),
        SEGMENT_KEY,
    )
    price = F.col("price_rub")
    median = F.col("median_price")

    def is_within_tolerance(amount: Column) -> Column:
        return F.abs(amount - median) * 100 <= median * tolerance_percent

    def suggest_correction(typo: str, amount: Column) -> Column:
        suggestion = F.struct(
            F.lit(typo).alias("typo"), to_money(amount).alias("suggested_price")
        )
        return F.when(is_within_tolerance(amount), suggestion)

    corrections = [
        suggest_correction(typo, price * factor) for typo, factor in PRICE_TYPOS.items()
    ]
    with_corrections = listings.withColumn(
        "repair", F.when(~is_within_tolerance(price), F.coalesce(*corrections))
    )
    placeholder_prices = (
        with_corrections.groupBy("price_rub", *SEGMENT_KEY)
        .agg(
            F.count_if(is_within_tolerance(price)).alias("usual"),
            F.count_if(~is_within_tolerance(price) & F.col("repair").isNull()).alias(
                "senseless"
            ),
        )
        .groupBy("price_rub")
        .agg(
            F.expr(
                "count_if(senseless > 0) > 1 AND sum(senseless) > sum(usual) AS is_token"
            )
        )
        .filter("is_token")
    )
    typos = join_lookup(
        with_corrections.filter("repair IS NOT NULL"),
        placeholder_prices,
        ["price_rub"],
        "left_anti",
    )
    return typos.select(*listings.columns, "repair.*")


def best_value_frontier(ods: DataFrame) -> DataFrame:
    """Return the listings on each model's Pareto frontier of price, mileage and year.

    To avoid pairwise comparisons, an offer is kept if it is cheaper than all lower-mileage offers.
    The filter runs first within each year and mileage band, which prunes most offers, and then
    against the remaining offers of the same year or newer.
    """
    listings = ods.dropna(subset=MODEL_KEY).select(
        "id", *SEGMENT_KEY, "price_rub", "mileage_km"
    )
    offers = listings.groupBy(*_SEGMENT_MILEAGE_KEY).agg(
        F.min("price_rub").alias("price_rub")
    )
    offers = _pareto_frontier(offers, [*SEGMENT_KEY, _mileage_band()])
    min_year = ods.agg(F.min("year")).scalar()
    candidates = offers.withColumn("years", F.sequence(min_year, "year"))
    candidates = candidates.withColumn("rival_for", F.explode("years")).drop("years")
    frontier = _pareto_frontier(candidates, [*MODEL_KEY, "rival_for"]).filter(
        "year = rival_for"
    )
    join_key = [*SEGMENT_KEY, "price_rub", "mileage_km"]
    return join_lookup(listings, frontier.select(*join_key), join_key, "left_semi")


def _pareto_frontier(offers: DataFrame, by: list) -> DataFrame:
    """Keep offers cheaper than all preceding ones, ordered by mileage, price and newest year."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("mileage_km", "price_rub", F.desc("year"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_running_min = offers.withColumn(
        "to_beat", F.min("price_rub").over(preceding_window)
    )
    return with_running_min.filter("to_beat IS NULL OR price_rub < to_beat").drop(
        "to_beat"
    )


def _nearest_neighbours(listings: DataFrame, k: int) -> DataFrame:
    """Find the `k` + 1 `nearest` listings per segment and mileage, ordered by distance, then id.

    Only the `k` + 1 lowest ids at each mileage can qualify, so the search is limited to those,
    within `k` distinct mileages on either side.
    """
    candidates = top_per_group(listings, _SEGMENT_MILEAGE_KEY, ["id"], k + 1)
    mileage_groups = candidates.groupBy(*_SEGMENT_MILEAGE_KEY).agg(
        F.collect_list(F.struct("mileage_km", "id", "price_rub")).alias("cars")
    )
    mileage_groups = with_neighbours(
        mileage_groups,
        "around",
        "cars",
        k,
        by=SEGMENT_KEY,
        order_by=["mileage_km"],
        band=_mileage_band(),
    )

    def with_distance(car: Column) -> Column:
        distance = F.abs(car["mileage_km"] - F.col("mileage_km")).alias("distance")
        return F.struct(
            distance, car["id"].alias("id"), car["price_rub"].alias("price_rub")
        )

    by_distance = F.sort_array(F.transform(F.flatten("around"), with_distance))
    return mileage_groups.select(
        *_SEGMENT_MILEAGE_KEY, F.slice(by_distance, 1, k + 1).alias("nearest")
    )


def comparable_listings(ods: DataFrame, k: int = 5) -> DataFrame:
    """Value each listing at the median price of its `k` nearest same-segment neighbours by mileage.

    Ties are broken by lowest id. Listings with equal mileage share one search, and no pairwise
    join is needed.
    """
    listings = ods.select("id", "price_rub", *_SEGMENT_MILEAGE_KEY)
    neighbours = materialize(_nearest_neighbours(listings.dropna(subset=MODEL_KEY), k))
    # Most listings appear in their own mileage's `nearest` array. Only the overflow needs a join.
    self_matches = (
        neighbours.selectExpr("nearest", "inline(nearest)")
        .filter("distance = 0")
        .drop("distance")
    )
    last_neighbour = F.get("nearest", k)
    full_groups = neighbours.filter(last_neighbour["distance"] == 0)
    overflow = (
        join_lookup(listings, full_groups, _SEGMENT_MILEAGE_KEY)
        .filter(F.col("id") > last_neighbour["id"])
        .drop(*_SEGMENT_MILEAGE_KEY)
    )
    missing_model = listings.filter("brand IS NULL OR model IS NULL").drop(
        *_SEGMENT_MILEAGE_KEY
    )
    with_comparables = (
        self_matches.unionByName(overflow)
        .unionByName(missing_model, allowMissingColumns=True)
        .withColumn(
            "others", F.expr(f"slice(filter(nearest, car -> car.id != id), 1, {k})")
        )
        .withColumn("prices", F.sort_array("others.price_rub"))
    )
    median_expr = (
        "(get(prices, (size(prices) - 1) DIV 2) + get(prices, size(prices) DIV 2)) / 2"
    )
    return with_comparables.withColumn(
        "comparable_price", to_money(F.expr(median_expr))
    ).select(
        "id",
        "price_rub",
        F.zeroifnull(F.array_size("others")).alias("comparables_count"),
        F.get("others", 0)["id"].alias("nearest_id"),
        "comparable_price",
        to_money(F.col("price_rub") - F.col("comparable_price")).alias("price_gap"),
    )
