import pytest
from pyspark.sql import functions as F

from fleetcast.llm import hot_keys
from fleetcast.llm.hot_keys import salted_join
from tests.helpers import make_df
from tests.llm.corpus import collect_sorted_rows


@pytest.fixture
def tables(spark):
    """Return a skewed table and a lookup table.

    Key 0 has a third of the rows. Keys 1, 2 and null are also hot, and key 2 has no match in the lookup table.
    """
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 < 2 THEN id % 10 + 1 WHEN id % 10 > 2 THEN id END AS key"
    lookup_rows = [
        (0, "a"),
        (1, "b"),
        (1, "c"),
        (4, "d"),
        (4, "d"),
        (None, "e"),
        (-1, "f"),
    ]
    return spark.range(6000).selectExpr("id", key_expr), make_df(
        spark, "key long, value string", lookup_rows
    )


@pytest.mark.parametrize("how, split_keys", [("inner", 10), ("left", 10), ("left", 1)])
def test_salted_join_matches_unsalted_join(tables, monkeypatch, how, split_keys):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", split_keys)
    skewed_df, lookup_df = tables
    joined_df = salted_join(
        skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id", how, part_rows=50
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, tables):
    skewed_df, lookup_df = tables
    joined_df = salted_join(
        skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id", part_rows=50
    )
    spark.conf.set(
        coalesce_conf_key := "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    try:
        partition_counts = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .groupBy("task")
            .count()
            .collect()
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_empty_tables(tables):
    skewed_df, lookup_df = (df.limit(0) for df in tables)
    assert (
        salted_join(
            skewed_df, lookup_df, skewed_df.groupBy("key").count(), "id"
        ).collect()
        == []
    )
