"""Tests for pair operators that shuffle packed batches instead of individual rows."""

import numpy as np

from cinetally.operators import cooccurrence, minhash
from tests.support import assert_rows, make_df, get_physical_plan


def test_only_shared_buckets_are_emitted_regardless_of_set_slicing(spark, monkeypatch):
    monkeypatch.setattr(minhash, "ITEMS_PER_SLICE", 10)
    disjoint_sets = spark.range(3_000).selectExpr(
        "id div 10 AS owner", "id AS item", "10L AS size"
    )
    sliced_duplicate = spark.range(10).selectExpr(
        "-1L AS owner", "id AS item", "40L AS size"
    )
    buckets = minhash._buckets(
        disjoint_sets.union(sliced_duplicate), bands=7, hashes=4, shards=3
    )
    assert_rows(buckets.groupBy("owner").count(), [(-1, 7), (0, 7)])


def test_frequent_pairs_shuffles_batches_and_attaches_stats_to_both_items(spark):
    rows = [(owner, item, float(item)) for owner in range(3) for item in (1, 2)]
    links = make_df(spark, rows, "owner bigint, item bigint, weight float")
    item_stats = make_df(spark, [(1, 7), (2, 8)], "item long, n int")
    pairs = cooccurrence.frequent_pairs(links, 2, item_stats)
    assert "hashpartitioning(address" in get_physical_plan(pairs)
    actual = pairs.select("item", "other", "n", "other_n", "shared", "product")
    assert_rows(actual, [(1, 2, 7, 8, 3, 6.0), (2, 1, 8, 7, 3, 6.0)])
