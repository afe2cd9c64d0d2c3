"""Detect duplicate listings and relistings of the same car under different URLs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import to_cents
from forecourt.functions.parsing import has_text
from forecourt.operators.graphs import component_roots, resolve_roots
from forecourt.operators.joins import join_lookup
from forecourt.sources.scratch import materialize

# Each car's listings are partitioned into mileage bands of this width for parallel processing.
MILEAGE_BAND_KM = 10_000

_CAR_COLUMNS = ("brand", "model", "year", "city")
_LANE_KEY = ("car", "level", "band")


def _car_key() -> Column:
    """Build the blocking key for listings of one car; null if brand, model or city is missing."""
    return F.when(has_text("brand", "model", "city"), F.struct(*_CAR_COLUMNS))


def price_level(cents: Column, percent: int) -> Column:
    """Bucket a price into log-scale levels `percent` apart. Zero gets its own isolated level.

    Prices in one level are within `percent` of each other; prices two levels apart never are.
    """
    return F.coalesce(F.floor(F.log(cents) / math.log1p(percent / 100)), F.lit(-2))


def duplicate_clusters(
    ods: DataFrame, max_km: int = 100, max_percent: int = 5
) -> DataFrame:
    """Cluster listings with the same brand, model, year and city by similar mileage and price.

    Returns each duplicate listing with its cluster's minimum id and size. To avoid a pairwise
    self-join, each price level is split into runs at mileage gaps above `max_km`. Each mileage then
    adds at most two edges to runs one level below, and the connected components are the clusters.
    """
    cents = to_cents(F.col("price_rub"))
    point_key = ["car", "level", "mileage_km"]
    listings = ods.select(
        "id",
        _car_key().alias("car"),
        price_level(cents, max_percent).alias("level"),
        "mileage_km",
        cents.alias("cents"),
    ).filter("car IS NOT NULL")
    points = listings.groupBy(*point_key).agg(
        F.expr("min(cents) AS cheapest"),
        F.expr("max(cents) AS dearest"),
        F.expr("min(id) AS id"),
        F.expr("count(*) AS count"),
    )
    banded = materialize(_with_run_ids(_explode_mileage_bands(points, max_km), max_km))
    edges = _edges_between_levels(banded, max_km, max_percent)
    components = component_roots(edges.unionByName(_edges_between_bands(banded)))

    points = banded.filter("band = home_band").withColumnRenamed("run", "node")
    points = components.attach(points, "left").withColumn(
        "cluster_id", F.coalesce("root", "node")
    )
    sizes = points.groupBy("cluster_id").agg(F.sum("count").alias("cluster_size"))
    clustered = join_lookup(
        points.select(*point_key, "cluster_id"),
        sizes.filter("cluster_size > 1"),
        ["cluster_id"],
    )
    return join_lookup(listings.drop("cents"), clustered, point_key).drop(*point_key)


def _explode_mileage_bands(points: DataFrame, max_km: int) -> DataFrame:
    """Replicate each point to higher bands within `max_km`, so matches always share a `band`."""
    mileage = F.col("mileage_km")
    band_bounds = {
        "home_band": F.floor(mileage / MILEAGE_BAND_KM),
        "last_band": F.floor((mileage + max_km) / MILEAGE_BAND_KM),
    }
    bands = F.explode(F.sequence("home_band", "last_band"))
    return points.withColumns(band_bounds).withColumn("band", bands)


def _with_run_ids(points: DataFrame, max_km: int) -> DataFrame:
    """Label each run of nearby mileages with its minimum id (gaps and islands).

    Assumes one row per mileage in each window partition.
    """
    window = Window.partitionBy(*_LANE_KEY).orderBy("mileage_km")
    gaps = points.withColumn(
        "gap", F.col("mileage_km") - F.lag("mileage_km").over(window)
    )
    numbered = gaps.withColumn(
        "run", F.count_if(F.col("gap") > max_km).over(window)
    ).drop("gap")
    return numbered.withColumn(
        "run", F.min("id").over(Window.partitionBy(*_LANE_KEY, "run"))
    )


def _edges_between_bands(points: DataFrame) -> DataFrame:
    """Build edges between runs that share a point across mileage bands."""
    replicated = points.filter(F.col("home_band") < F.col("last_band"))
    min_run_id = F.min("run").over(Window.partitionBy("id"))
    return replicated.select(F.col("run").alias("left"), min_run_id.alias("right"))


def _edges_between_levels(
    points: DataFrame, max_km: int, max_percent: int
) -> DataFrame:
    """Build edges from each point to the price level below, at most one per mileage direction.

    All points within `max_km` on one side share a run, so only the highest price needs checking.
    """
    roles_sql = """inline(array(
        struct(level, struct(cheapest, run) AS upper, NULL AS lower),
        struct(level + 1 AS level, NULL AS upper, struct(dearest, run) AS lower)))"""
    window = Window.partitionBy(*_LANE_KEY).orderBy("mileage_km")
    candidates = [
        F.max("lower").over(window.rangeBetween(*frame))
        for frame in ((-max_km, 0), (0, max_km))
    ]
    return (
        points.selectExpr("car", "band", "mileage_km", roles_sql)
        .select("upper", F.array(*candidates).alias("reach"))
        .filter("upper IS NOT NULL")
        .select("upper", F.explode("reach").alias("lower"))
        .filter(f"upper.cheapest * 100 <= lower.dearest * {100 + max_percent}")
        .selectExpr("upper.run AS left", "lower.run AS right")
    )


def relisting_chains(
    observations: DataFrame, max_days: int = 14, max_km: int = 100
) -> DataFrame:
    """Trace each relisting back to the car's original URL.

    A URL is a relisting if it first appears 1 to `max_days` days after another with the same car
    key was last seen, with 0 to `max_km` more mileage. The most recent predecessor is chosen, with
    ties broken by ascending URL.
    """
    snapshot = F.struct(
        F.col("parsing_date").alias("day"), _car_key().alias("car"), "mileage_km"
    )
    lifetimes = observations.groupBy("url").agg(
        F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
    )
    lifetimes = materialize(lifetimes)
    starts = lifetimes.selectExpr("url", "first.*", "last.day AS last_seen").filter(
        "car IS NOT NULL"
    )
    ends = lifetimes.selectExpr("url", "last.*", "first.day AS first_seen").filter(
        "car IS NOT NULL"
    )

    start_key = ["car", "day", "mileage_km"]
    predecessors = _find_predecessors(
        starts.select(*start_key).distinct(), ends, max_days, max_km
    )
    # Include `first_seen` in each node so that the chain's root gives the original listing date.
    edges = join_lookup(starts, predecessors, start_key).selectExpr(
        "struct(url, day AS first_seen) AS node", "parent", "last_seen"
    )
    return edges.join(resolve_roots(edges), "node").selectExpr(
        "node.url",
        "parent.url AS previous_url",
        "root.url AS first_url",
        "steps AS relist_count",
        "datediff(last_seen, root.first_seen) + 1 AS total_days",
    )


def _find_predecessors(
    starts: DataFrame, ends: DataFrame, max_days: int, max_km: int
) -> DataFrame:
    """Find the `parent` listing for each distinct (`car`, `day`, `mileage_km`) in `starts`.

    This is a binned range join: mileages are binned into blocks and dates into periods, so each
    start probes only its own and the previous bin. A block's daily min and max mileage determine
    whether that day has a match, and only the latest matching day is searched for the URL. Ends
    are first deduplicated to their smallest URL, which bounds the work per start on skewed keys.
    """
    mileage = F.col("mileage_km")
    block = F.floor(mileage / (max_km + 1))
    deduplicated_ends = ends.groupBy(
        "car", F.col("day").alias("ended"), "mileage_km"
    ).agg(F.min(F.struct("url", "first_seen")).alias("node"))
    blocks = deduplicated_ends.groupBy("car", block.alias("block"), "ended").agg(
        F.min(mileage).alias("lowest"),
        F.max(mileage).alias("highest"),
        F.collect_list(F.struct("node", "mileage_km")).alias("ends"),
    )

    def to_period(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / max_days)

    latest_end_dates = (
        starts.withColumn("block", _explode_current_and_previous(block))
        .withColumn("period", _explode_current_and_previous(to_period("day")))
        .join(
            blocks.withColumn("period", to_period("ended")), ["car", "block", "period"]
        )
        .filter(F.datediff("day", "ended").between(1, max_days))
        .filter(mileage.between(F.col("lowest"), F.col("highest") + max_km))
        .groupBy(*starts.columns)
        .agg(F.max("ended").alias("ended"))
    )
    ends_in_range = F.filter(
        "ends", lambda end: (mileage - end["mileage_km"]).between(0, max_km)
    )
    return (
        latest_end_dates.withColumn("block", _explode_current_and_previous(block))
        .join(blocks, ["car", "block", "ended"])
        .withColumn("parent", F.array_min(ends_in_range)["node"])
        .groupBy(*starts.columns)
        .agg(F.min("parent").alias("parent"))
    )


def _explode_current_and_previous(bin_index: Column) -> Column:
    return F.explode(F.array(bin_index - 1, bin_index))
