"""Tests for physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinetally.named_queries import named_queries
from cinetally.operators.joins import skew_join
from cinetally.plans import derive, queries
from cinetally.sources.tables import read_table, read_tables
from tests.support import assert_rows, make_df, get_physical_plan

REPORTS = [
    name for name, query in named_queries().items() if ".reports." in query.__module__
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = make_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, left string"
    )
    right = make_df(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key int, right string"
    )
    expected = left.join(right, "key", how)
    joined = skew_join(left, right, "key", how)
    assert joined.columns == expected.columns
    assert_rows(joined, expected.collect())


def test_skew_join_splits_hot_key_when_plain_join_cannot(spark, configure):
    configure(
        {
            # Spark's skew threshold is 5x the median size; reaching it here needs over 8 partitions.
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=9).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts = skewed_df.groupBy("key").count()

    def get_final_plan(joined):
        result = joined.groupBy("key").agg(F.max(col("id") * col("count")))
        result.collect()
        return get_physical_plan(result)

    assert "skew=true" not in get_final_plan(skewed_df.join(key_counts, "key"))
    assert "skew=true" in get_final_plan(skew_join(skewed_df, key_counts, "key"))


def test_movie_stats_prune_columns_and_aggregate_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        derive.movies_with_stats(*read_tables(spark, small_dir, "ratings", "movies"))
    )
    assert "ReadSchema: struct<movieid:bigint,rating:float>" in plan
    assert "partial_max" in plan


def test_top_movies_apply_group_limit_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(
        derive.top_movies_per_user(read_table(spark, small_dir, "ratings"))
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_seeded_sample_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(queries.sample_ratings_seeded(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, small_dir, name):
    plan = get_physical_plan(named_queries()[name](spark, small_dir))
    for operator in ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan
