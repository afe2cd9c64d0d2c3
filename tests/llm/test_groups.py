import pytest
from pyspark.sql import functions as F

from forecourt.llm.corpus import num_shuffle_partitions
from forecourt.llm.exact_dedup import find_exact_copies
from forecourt.llm.groups import SkewAwareGroups, group_size
from forecourt.llm.simhash import find_near_copies
from tests.llm.corpora import sort_rows, create_corpus, generate_text


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE so operators must handle skew without adaptive splits or broadcasts."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows split evenly among one hot key, groups of ten, and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 - id % 100 ELSE id END AS key"
    return spark.range(3000).selectExpr("id", key_expr)


def find_duplicate_groups(df) -> SkewAwareGroups:
    return SkewAwareGroups(
        df.groupBy("key").agg(F.min("id"), group_size()).filter("group_size > 1"), "key"
    )


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_attach_matches_plain_join(rows, how):
    groups = find_duplicate_groups(rows)
    expected = rows.join(groups.table, "key", how)
    actual = groups.attach(rows, how)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.collect())


def test_only_hot_key_is_spread_across_partitions(rows, fixed_plans):
    groups = find_duplicate_groups(rows)
    assert [row.key for row in groups.hot.collect()] == [0]
    assert max_partition_size(groups.attach(rows).filter("key = 0")) < 500


@pytest.mark.parametrize("keys", [1, 31, 32, 1000])
def test_broadcast_hot_key_count_is_bounded(spark, keys):
    groups = find_duplicate_groups(
        spark.range(keys * 64).withColumn("key", F.col("id") % keys)
    )
    assert groups.hot.count() < 4 * num_shuffle_partitions(spark)


def test_no_duplicate_groups(rows):
    groups = find_duplicate_groups(rows.filter("key > 0"))
    assert (
        groups.attach(rows).count() == 0 and groups.attach(rows, "anti").count() == 3000
    )


@pytest.mark.parametrize("find", [find_exact_copies, find_near_copies])
def test_heavily_duplicated_text_does_not_skew_partitions(spark, fixed_plans, find):
    docs = create_corpus(
        spark, [(n, generate_text(0, 20)) for n in range(2000)], partitions=1
    )
    assert max_partition_size(find(docs)) < 1000
