"""Evaluate all saved searches in one batch, without joining each to every offer for its car."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import mean_money
from forecourt.functions.titles import car_name, extract_car_name
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import MAP_SIDE_LIMIT, top_per_group
from forecourt.rules import DEFAULT_RULES, Rules

DEFAULT_RESULTS = 50

_CRITERIA_COLUMNS = ["car", "region", "min_year", "max_year", "wanted"]
_BUCKET_KEY = ["car", "region", "year"]


def _rank_tier_sql(rank_column: str) -> str:
    """Return SQL for a rank's tier. Tier 0 covers ranks up to 255; each next tier doubles that."""
    return f"length(bin(greatest({rank_column}, 255))) - 8"


def _normalize_criteria(searches: DataFrame, rules: Rules) -> DataFrame:
    """Select search criteria with default year bounds and limits. A null region means any."""
    return searches.select(
        "search_id",
        car_name(F.col("brand"), F.col("model")).alias("car"),
        "region",
        F.greatest("min_year", F.lit(rules.min_year)).alias("min_year"),
        F.least("max_year", F.lit(rules.max_year)).alias("max_year"),
        F.coalesce("listings_count", F.lit(DEFAULT_RESULTS)).alias("wanted"),
    )


def _bucket_offers(offers: DataFrame, regions: DataFrame) -> DataFrame:
    """Assign each offer to its region's bucket and to the all-regions bucket (null `region`)."""
    parsed = offers.withColumn("car", extract_car_name(F.col("title"))).filter(
        F.col("car").isNotNull()
    )
    region = F.explode(F.array_distinct(F.array(F.lit(None), "region")))
    return (
        parsed.drop("title").join(regions, "city", "left").withColumn("region", region)
    )


def cheapest_matches(
    searches: DataFrame,
    offers: DataFrame,
    regions: DataFrame,
    key: str = "id",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each search's cheapest matches: `search_id`, `result_rank` and the offer's columns.

    An offer matches on the car name in its `title`, its `year` and the region of its `city`. Null
    year or region criteria apply no filter. Ties are broken by ascending `key`.

    Offers are bucketed by car, region and year. Only buckets that a search probes are kept, each
    truncated to the largest limit among its searches. Identical criteria are evaluated once. The
    rare searches with very large limits are evaluated separately so they don't slow down the rest.
    """
    criteria = _normalize_criteria(searches, rules).filter(
        "car IS NOT NULL AND min_year <= max_year AND wanted > 0"
    )
    output_columns = [name for name in offers.columns if name != "title"]
    get_top_offers = partial(
        _top_offers_per_criteria,
        offers=_bucket_offers(offers, regions),
        shown=output_columns,
        key=key,
    )
    limit = F.col("wanted")
    is_large = F.col("wanted") > MAP_SIDE_LIMIT
    max_small_limit, max_large_limit = criteria.agg(
        F.max(F.when(~is_large, limit)), F.max(F.when(is_large, limit))
    ).first()
    results = get_top_offers(criteria.filter(~is_large), max_small_limit or 0)
    if max_large_limit:
        results = results.unionByName(
            get_top_offers(criteria.filter(is_large), max_large_limit)
        )
    return join_lookup(criteria, results, _CRITERIA_COLUMNS).select(
        "search_id", F.col("result_rank").cast("int"), *output_columns
    )


def _top_offers_per_criteria(
    asked: DataFrame, most_wanted: int, offers: DataFrame, shown: list[str], key: str
) -> DataFrame:
    """Return the cheapest bucketed offers, with `result_rank`, per distinct set of criteria."""
    order_by = ["price_rub", key]
    probes = asked.select(*_CRITERIA_COLUMNS).distinct()
    probes = probes.selectExpr("*", "explode(sequence(min_year, max_year)) AS year")
    limits = probes.groupBy(*_BUCKET_KEY).agg(F.max("wanted").alias("depth"))
    buckets = top_per_group(
        join_lookup(offers, limits, _BUCKET_KEY), _BUCKET_KEY, order_by, most_wanted
    )
    # Add the tier to the join key so small searches skip the rows kept only for a large search.
    buckets = buckets.filter("place <= depth").selectExpr(
        *shown,
        "place",
        f"struct(car, region, year, {_rank_tier_sql('place')} AS tier) AS shelf",
    )
    probes = probes.selectExpr(
        "*", f"explode(sequence(0, {_rank_tier_sql('wanted')})) AS tier"
    )
    probes = probes.selectExpr(
        *_CRITERIA_COLUMNS, "struct(car, region, year, tier) AS shelf"
    )
    candidates = join_lookup(probes, buckets, ["shelf"]).filter("place <= wanted")
    results = top_per_group(
        candidates, _CRITERIA_COLUMNS, order_by, most_wanted, "result_rank"
    )
    return results.filter("result_rank <= wanted").drop("shelf", "place")


def search_results(
    searches: DataFrame, ods: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return the cheapest ODS listings for each saved search, up to its result limit."""
    return cheapest_matches(
        searches, ods.select("id", "price_rub", "year", "city", "title"), regions
    )


def search_coverage(
    searches: DataFrame,
    ods: DataFrame,
    regions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the match count, minimum and mean price, and `shortfall` for each saved search.

    The shortfall is the number of requested results beyond the available matches. Listings are
    pre-aggregated to one row of yearly totals per car and region, which avoids join fan-out for
    popular cars.
    """
    bucket_stats = (
        _bucket_offers(ods, regions)
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.count("*").alias("count"),
            F.min("price_rub").alias("lowest"),
            F.sum("price_rub").alias("total"),
        )
        .groupBy("car", "region")
        .agg(
            F.collect_list(F.struct("year", "count", "lowest", "total")).alias("years")
        )
    )
    joined = join_lookup(
        _normalize_criteria(searches, rules), bucket_stats, ["car", "region"], "left"
    )
    years_in_range = F.filter(
        "years",
        lambda bucket: bucket["year"].between(F.col("min_year"), F.col("max_year")),
    )
    match_count = F.zeroifnull(F.sum("count"))
    return (
        joined.select("search_id", "wanted", F.inline_outer(years_in_range))
        .groupBy("search_id")
        .agg(
            match_count.alias("match_count"),
            F.min("lowest").alias("min_price"),
            mean_money(F.sum("total"), match_count).alias("avg_price"),
            F.greatest(F.max("wanted") - match_count, F.lit(0)).alias("shortfall"),
        )
    )
