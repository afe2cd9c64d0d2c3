"""Daily and weekly market trends."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.analytics.lifecycle import with_previous_observation
from forecourt.analytics.reports import city_stats, with_descending_price_rank
from forecourt.functions.money import percentage, price_band, to_money
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import first_per_group, with_preceding_aggregates
from forecourt.operators.quantiles import price_summary
from forecourt.schemas import MODEL_KEY, SEGMENT_KEY
from forecourt.sources.scratch import materialize


def _previous_week_window(by: list[str], day: str) -> WindowSpec:
    """Return a window over the group's row from exactly seven days earlier, if any."""
    return Window.partitionBy(*by).orderBy(F.unix_date(day)).rangeBetween(-7, -7)


def daily_market_flow(observations: DataFrame) -> DataFrame:
    """Count active, new, returned and removed listings and price cuts per observed day.

    Each day is compared with the previous observed day, so a missed run does not make listings
    count as removed.
    """
    transitions = (
        with_previous_observation(observations)
        .groupBy("parsing_date", "previous_date")
        .agg(
            F.count("*").alias("count"),
            F.expr("count_if(price_rub < previous_price) AS cuts"),
        )
    )
    daily_counts = transitions.groupBy(F.col("parsing_date").alias("feed_date")).agg(
        F.expr("sum(count) AS active_count"),
        F.expr("sum(IF(previous_date IS NULL, count, 0)) AS new_count"),
        F.expr("sum(cuts) AS cut_count"),
        F.expr("max(struct(previous_date, count)) AS latest"),
    )
    date_window = Window.orderBy(
        "feed_date"
    )  # Unpartitioned, but only one row per day.
    is_consecutive = F.col("latest.previous_date") == F.lag("feed_date").over(
        date_window
    )
    flows = daily_counts.withColumns(
        {
            "stayed": F.when(is_consecutive, F.col("latest.count")).otherwise(0),
            "active_before": F.lag("active_count", default=0).over(date_window),
        }
    )
    return flows.selectExpr(
        "feed_date",
        "active_count",
        "new_count",
        "active_count - new_count - stayed AS returned_count",
        "active_before - stayed AS gone_count",
        "cut_count",
    )


def rolling_model_prices(observations: DataFrame, days: int = 7) -> DataFrame:
    """Compute the rolling mean, exact median and distinct URL count per model and observed day.

    Windows cover the last `days` days. Each observation is exploded into the windows that contain
    it, and counts toward the distinct URLs only until that URL's next observation. Observations
    are first partitioned by model and price band and materialized, so each task holds aggregation
    state only for its own bands. Skewed partitions are split.
    """
    next_seen = F.lead("parsing_date").over(
        Window.partitionBy("url", *MODEL_KEY).orderBy("parsing_date")
    )
    span = F.least(F.datediff(next_seen, "parsing_date"), F.lit(days)).alias("span")
    band = price_band(F.col("price_rub")).alias("band")
    prices = observations.select(*MODEL_KEY, "parsing_date", "price_rub", span, band)
    prices = materialize(prices.hint("rebalance", *MODEL_KEY, "band").drop("band"))
    exploded_prices = prices.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    ).selectExpr(
        *MODEL_KEY,
        "date_add(parsing_date, age) AS feed_date",
        "price_rub",
        "IF(age < span, 1, 0) AS urls",
        "IF(age = 0, 1, 0) AS on_the_day",
    )
    rolling_stats = price_summary(
        exploded_prices, [*MODEL_KEY, "feed_date"], sums=["urls", "on_the_day"]
    )
    week_change = F.col("avg_price") - F.max("avg_price").over(
        _previous_week_window([*MODEL_KEY], "feed_date")
    )
    return rolling_stats.filter("on_the_day > 0").select(
        *MODEL_KEY,
        "feed_date",
        F.col("listings_count").alias("observations"),
        F.col("urls").alias("listings_count"),
        "avg_price",
        "median_price",
        to_money(week_change).alias("week_change"),
    )


def matched_price_index(observations: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per brand from URLs seen on consecutive days."""
    match_condition = "datediff(parsing_date, previous_date) = 1 AND price_rub > 0 AND previous_price > 0"
    log_ratio = F.expr(
        f"IF({match_condition}, ln(double(price_rub) / double(previous_price)), NULL)"
    )
    changes = with_previous_observation(observations).withColumn("change", log_ratio)
    daily_changes = changes.groupBy(
        "brand", F.col("parsing_date").alias("feed_date")
    ).agg(
        F.count("change").alias("matched_count"),
        F.zeroifnull(F.avg("change")).alias("change"),
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("brand").orderBy("feed_date")
    )
    index_columns = {
        "daily_ratio": F.exp("change"),
        "price_index": F.exp(cumulative_change) * 100,
    }
    return daily_changes.withColumns(index_columns).drop("change")


def entry_price_vs_market(observations: DataFrame) -> DataFrame:
    """Compare each URL's first price with its segment's median on the previous observed day.

    A URL's first day is always an observed day for its segment, so keying each day's statistics
    by the segment's next observed day turns the as-of join into an equi-join.
    """
    prices = materialize(
        observations.select("url", "parsing_date", *SEGMENT_KEY, "price_rub")
    )
    daily_stats = price_summary(
        prices.dropna(subset=MODEL_KEY), [*SEGMENT_KEY, "parsing_date"]
    )
    next_day = F.lead("parsing_date").over(
        Window.partitionBy(*SEGMENT_KEY).orderBy("parsing_date")
    )
    market_stats = (
        daily_stats.withColumn("first_seen", next_day)
        .filter("first_seen IS NOT NULL")
        .selectExpr(
            *SEGMENT_KEY,
            "first_seen",
            "parsing_date AS market_date",
            "listings_count AS market_count",
            "median_price AS market_median",
        )
    )
    first_prices = first_per_group(
        prices, ["url"], ["parsing_date"]
    ).withColumnsRenamed({"parsing_date": "first_seen", "price_rub": "first_price"})
    joined = join_lookup(
        first_prices, market_stats, [*SEGMENT_KEY, "first_seen"], "left"
    ).drop(*SEGMENT_KEY)
    return joined.withColumn(
        "price_gap", to_money(F.col("first_price") - F.col("market_median"))
    )


def weekly_city_ranks(weekly: DataFrame) -> DataFrame:
    """Build the city report for each week of `weekly_observations`, with the prior week's rank."""
    cities = materialize(city_stats(weekly, ["week_start"]).drop("avg_mileage"))
    weekly_totals = cities.groupBy("week_start").agg(
        F.sum("listings_count").alias("week_count")
    )
    shares = cities.join(
        F.broadcast(weekly_totals), "week_start"
    ).withColumn(  # Broadcasts one row per week.
        "market_share", percentage(F.col("listings_count"), F.col("week_count"))
    )
    ranked = with_descending_price_rank(shares.drop("week_count"), ["week_start"])
    return ranked.withColumn(
        "previous_rank",
        F.max("price_rank").over(_previous_week_window(["city"], "week_start")),
    )


def weekly_price_drift(weekly: DataFrame) -> DataFrame:
    """Compute the week-over-week Kolmogorov-Smirnov distance of each brand's price distribution."""
    counts = (
        weekly.filter("brand IS NOT NULL")
        .groupBy("brand", "week_start", "price_rub")
        .count()
    )
    explode_weeks_expr = """inline(array(
        struct(week_start, count AS now, 0L AS before),
        struct(date_add(week_start, 7) AS week_start, 0L AS now, count AS before)))"""
    group_key = ["brand", "week_start"]
    price_counts = materialize(
        counts.selectExpr("brand", "price_rub", explode_weeks_expr)
        .groupBy(*group_key, "price_rub")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    sample_sizes = price_counts.groupBy(*group_key).agg(
        F.sum("now").alias("listings_count"), F.sum("before").alias("previous_count")
    )
    cumulative_counts = with_preceding_aggregates(
        price_counts,
        {"cheaper_now": "now", "cheaper_before": "before"},
        by=group_key,
        order_by=["price_rub"],
        band=price_band(F.col("price_rub")),
    )
    joined = join_lookup(
        cumulative_counts,
        sample_sizes.filter("listings_count > 0 AND previous_count > 0"),
        group_key,
    )
    return joined.groupBy(*group_key, "listings_count", "previous_count").agg(
        F.expr(
            "max(abs(cheaper_now / listings_count - cheaper_before / previous_count)) AS drift"
        )
    )
