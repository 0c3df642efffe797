"""Tests for the ranking and sampling operators."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last

from cinetally.operators.joins import union_by_name
from cinetally.operators.ranking import top_n_rows, greatest_per_key, number_rows, top_k
from cinetally.operators.sampling import random_sample, seeded_sample
from cinetally.sources.scratch import materialize
from tests.support import NAN, assert_rows, make_df


@pytest.fixture(scope="module")
def rows():
    """Return rows with a hot key, many null keys, many exact duplicates and many small groups."""
    rng = random.Random(3)
    keys = [1] * 400 + [None] * 200 + [rng.randrange(5, 60) for _ in range(300)]
    return [(key, rng.choice([None, *range(30)])) for key in keys] + [(2, 7)] * 300


@pytest.fixture(scope="module")
def table(spark, rows):
    return materialize(
        make_df(spark, rows, "key int, score int").repartition(6), "rows"
    )


def expected_row_numbers(rows, key_func):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0] or 0)
    ):
        groups[key_func(row)].append(row)
    return [
        (*row, position, len(group))
        for group in groups.values()
        for position, row in enumerate(group, start=1)
    ]


@pytest.mark.parametrize("max_group_rows", [1, 50, 10_000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_are_independent_of_group_splitting(
    table, rows, configure, keys, max_group_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = number_rows(
        table, keys, [desc_nulls_last("score"), "key"], max_group_rows
    )
    assert_rows(numbered, expected_row_numbers(rows, lambda row: row[: len(keys)]))


@pytest.mark.parametrize("pushed_up_to", [2, 1000])
def test_top_k_is_the_same_with_and_without_pushdown(
    table, rows, configure, pushed_up_to
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": pushed_up_to})
    expected = [
        row[:3] for row in expected_row_numbers(rows, lambda row: row[0]) if row[2] <= 4
    ]
    assert_rows(top_k(table, ["key"], [desc_nulls_last("score")], 4), expected)


@pytest.mark.parametrize("count", [3, 1_000])
def test_top_n_rows_numbers_each_union_input_from_one(spark, configure, count):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    top_dfs = [
        top_n_rows(spark.range(end), [desc("id")], count, "place") for end in (40, 50)
    ]
    expected = [
        (n + 1, end - n - 1) for end in (40, 50) for n in range(min(count, end))
    ]
    assert_rows(union_by_name(top_dfs), expected)


def test_greatest_per_key_orders_null_lowest_and_nan_highest(spark):
    rows = [(1, None, 9.0), (1, -5, None), (2, 3, NAN), (2, 3, 9.0), (3, None, None)]
    df = make_df(spark, rows, "key int, time int, score float")
    greatest_rows = greatest_per_key(
        df, ["key"], ["time", "score"], F.count("*").alias("rows")
    )
    assert_rows(greatest_rows, [(1, -5, None, 2), (2, 3, NAN, 2), (3, None, None, 1)])


def test_random_sample_is_uniform_across_skewed_partitions(spark):
    skewed_df = spark.range(9_000, numPartitions=1).union(
        spark.range(9_000, 10_000, numPartitions=9)
    )
    sampled_ids = [row.id for row in random_sample(skewed_df, 2_000).collect()]
    assert len(set(sampled_ids)) == 2_000
    decile_counts = Counter(value // 1_000 for value in sampled_ids)
    assert all(120 < decile_counts[decile] < 280 for decile in range(10))


def test_seeded_sample_depends_on_seed_not_partitioning(spark):
    def sample(partitions, seed):
        return seeded_sample(
            spark.range(500, numPartitions=partitions), ["id"], 10, seed
        ).collect()

    assert sample(1, seed=1) == sample(7, seed=1) != sample(7, seed=2)
