"""Test the distributed operators on skewed data against pure-Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.operators.graphs import connected_components, resolve_roots
from forecourt.operators.joins import BROADCAST_LIMIT, Lookup, join_lookup
from forecourt.operators.ordering import (
    MAX,
    top_per_group,
    with_neighbours,
    with_preceding_aggregates,
    with_rank,
    with_row_id,
)
from forecourt.operators.quantiles import price_quantiles, price_summary
from forecourt.operators.spread import compute_price_stats
from tests.compare import assert_rows
from tests.rows import create_df

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "id long, key string, price_rub decimal(12,2), weight long"


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            i,
            rng.choice(
                [
                    "hot",
                    "hot",
                    None,
                    f"k{rng.randrange(9)}",
                    f"rare{rng.randrange(400)}",
                ]
            ),
            Decimal(
                rng.choice([100_000_000, rng.randrange(4), rng.randrange(10**9)])
            ).scaleb(-2),
            rng.randrange(1, 4),
        )
        for i in rng.sample(range(-5000, 5000), 3000)
    ]


ROWS = generate_skewed_rows()


def group_by_key(order=lambda row: row[0]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=order):
        groups[row[1]].append(row)
    return groups


def weighted_prices(group: list[tuple]) -> list[Decimal]:
    return sorted(price for _, _, price, weight in group for _ in range(weight))


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_ids_are_contiguous_and_ordered_for_any_partitioning(rows, partitions):
    result = with_row_id(
        rows.repartition(partitions), [F.desc("price_rub"), "id"], "n", start=10
    )
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert_rows(
        result.select("n", "id"), [(n, row[0]) for n, row in enumerate(sorted_rows, 10)]
    )


def test_running_aggregates_span_bands(rows):
    window_args = {
        "by": ["key"],
        "order_by": ["id"],
        "band": F.floor(F.col("id") / 300),
    }
    result = with_preceding_aggregates(rows, {"total": "weight"}, **window_args)
    result = with_preceding_aggregates(
        result, {"dearest": "price_rub"}, fold=MAX, **window_args
    )
    expected = [
        (
            row[0],
            sum(r[3] for r in group[:i]),
            max((r[2] for r in group[:i]), default=None),
        )
        for group in group_by_key().values()
        for i, row in enumerate(group)
    ]
    assert_rows(result.select("id", "total", "dearest"), expected)


def test_ties_share_a_rank_and_leave_a_gap(rows):
    band = F.floor(F.col("price_rub") / 50_000)
    ranked = with_rank(rows, "rank", by=["key"], order_by=["price_rub"], band=band)
    expected = [
        (row[0], 1 + sum(other[2] < row[2] for other in group))
        for group in group_by_key().values()
        for row in group
    ]
    assert_rows(ranked.select("id", "rank"), expected)


def test_neighbours_span_dense_and_sparse_bands(rows):
    window_args = {
        "by": ["key"],
        "order_by": ["id"],
        "band": F.floor(F.col("id") / 120),
    }
    expected = [
        (row[0], [other[0] for other in group[max(i - 3, 0) : i + 4]])
        for group in group_by_key().values()
        for i, row in enumerate(group)
    ]
    assert_rows(
        with_neighbours(rows, "ids", "id", 3, **window_args).select("id", "ids"),
        expected,
    )


@pytest.mark.parametrize("k", [0, 3, 1100])
def test_returns_top_k_rows_per_group(rows, k):
    groups = group_by_key(order=lambda row: (row[2], row[0]))
    assert len(groups["hot"]) > 1100
    expected = [
        (row[0], n) for group in groups.values() for n, row in enumerate(group[:k], 1)
    ]
    assert_rows(
        top_per_group(rows, ["key"], ["price_rub", "id"], k).select("id", "place"),
        expected,
    )


@pytest.mark.usefixtures("either_join")
def test_quantiles_are_exact(rows):
    def quantile(prices: list[Decimal], fraction: float) -> Decimal:
        position = Decimal(str(fraction)) * (len(prices) - 1)
        low = prices[math.floor(position)]
        high = prices[math.ceil(position)]
        return low + (high - low) * (position % 1)

    fractions = {"least": 0, "tenth": 0.1, "median": 0.5, "high": 0.9999, "most": 1}
    result = price_quantiles(rows, ["key"], fractions, weight="weight").select(
        "key", *fractions
    )
    assert {row[0]: row[1:] for row in result.collect()} == {
        key: tuple(quantile(weighted_prices(group), q) for q in fractions.values())
        for key, group in group_by_key().items()
    }


def test_mean_avoids_double_rounding(spark):
    df = create_df(
        spark, SCHEMA, [(1, "a", Decimal("1.01"), 10_000), (2, "a", Decimal(1), 10_001)]
    )
    assert price_summary(df, ["key"], weight="weight").first().avg_price == Decimal(
        "1.00"
    )


def test_sums_do_not_overflow_at_100_billion_listings(spark):
    weight = 5 * 10**10
    df = create_df(
        spark,
        SCHEMA,
        [(1, "a", Decimal(10**7), weight), (2, "a", Decimal("9999999.98"), weight)],
    )
    summary = price_summary(df, ["key"], weight="weight").first()
    assert summary.avg_price == summary.median_price == Decimal("9999999.99")
    assert compute_price_stats(df, weight="weight").first().stddev == pytest.approx(
        0.01
    )


def test_price_stats_match_statistics_module(rows):
    expected = [
        (
            key,
            float(statistics.mean(p)),
            float(statistics.stdev(p)) if len(p) > 1 else None,
        )
        for key, p in (
            (key, weighted_prices(group)) for key, group in group_by_key().items()
        )
    ]
    assert_rows(
        compute_price_stats(rows, ["key"], "weight").select("key", "mean", "stddev"),
        expected,
    )


@pytest.mark.usefixtures("either_join")
def test_lookup_joins_on_null_and_duplicate_keys(spark, rows):
    notes = {"hot": ["a", "b"], None: ["c"], "k1": ["d"], "absent": ["e"]}
    lookup_df = create_df(
        spark, "key string, note string", [(k, n) for k in notes for n in notes[k]]
    )
    lookup = Lookup(lookup_df, ["key"])
    for how, unmatched in (("inner", []), ("left", [None])):
        expected = [
            (row[0], note) for row in ROWS for note in notes.get(row[1], unmatched)
        ]
        assert_rows(lookup.attach(rows, how).select("id", "note"), expected)
    assert_rows(
        lookup.attach(rows, "left_semi"), [row for row in ROWS if row[1] in notes]
    )
    assert_rows(
        lookup.attach(rows, "left_anti"), [row for row in ROWS if row[1] not in notes]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_partitions(rows):
    joined = join_lookup(rows, rows.groupBy("key").count(), ["key"])
    key_partitions = joined.select("key", F.spark_partition_id()).collect()
    hot_key_counts = Counter(
        partition for key, partition in key_partitions if key == "hot"
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark):
    lookup_df = spark.range(100).withColumn(
        "texts", F.array(F.repeat(F.lit("x"), 20_000))
    )
    spark.conf.set(BROADCAST_LIMIT, "1000000")
    try:
        assert not Lookup(lookup_df, ["id"]).is_small
        assert Lookup(lookup_df.filter("id < 10"), ["id"]).is_small
    finally:
        spark.conf.unset(BROADCAST_LIMIT)


def test_resolves_roots_in_chain_and_star_graphs(spark):
    edges = (
        [(i, i - 1) for i in range(1, 70)]
        + [(i, 35) for i in range(100, 200)]
        + [(-1, -2)]
    )
    expected = [(i, 0, i) for i in range(1, 70)] + [(i, 0, 36) for i in range(100, 200)]
    assert_rows(
        resolve_roots(create_df(spark, "node long, parent long", edges)),
        [*expected, (-1, -2, 1)],
    )


def test_finds_connected_components_in_paths_with_random_node_ids(spark):
    nodes = random.Random(2).sample(range(1000), 130)
    paths = [nodes[:100], nodes[100:128], nodes[128:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(nodes[0], nodes[0]), edges[3][::-1]]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert_rows(
        connected_components(create_df(spark, "left long, right long", edges)), expected
    )
