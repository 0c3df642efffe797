"""Tests for the pair-finding operators against brute-force all-pairs comparisons."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from cinetally.operators import baskets, cooccurrence, minhash
from cinetally.operators.minhash import choose_lsh_params, similar_sets
from cinetally.operators.typos import one_edit_pairs
from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def tiny_parts(monkeypatch):
    """Lower limits so small inputs span many baskets and shards and exceed the dominant-owner cap."""
    monkeypatch.setattr(baskets, "BASKET_SIZE", 6)
    monkeypatch.setattr(cooccurrence, "MEETINGS_PER_BUNDLE", 150)
    monkeypatch.setattr(cooccurrence, "MAX_DOMINANT_OWNERS", 4)


def make_item_weights(wide_owners):
    """Build weights by owner and item. Regular owners all share item 0; wide owners have most items."""
    rng = random.Random(wide_owners)
    items = [-(2**63), 2**63 - 1, *range(150)]
    sets = {
        owner: {0, *rng.sample(items[:40], rng.randint(0, 9))} for owner in range(60)
    }
    sets |= {2**40 + owner: rng.sample(items, 135) for owner in range(wide_owners)}
    return {
        owner: {item: rng.randint(2, 10) / 2 for item in owner_items}
        for owner, owner_items in sets.items()
    }


def make_links_df(spark, weights_by_owner):
    rows = [
        (owner, *entry)
        for owner, weights in weights_by_owner.items()
        for entry in weights.items()
    ]
    return make_df(spark, rows, "owner bigint, item bigint, weight float")


def expected_pair_totals(weights_by_owner):
    pair_counts, products = Counter(), Counter()
    for weights in weights_by_owner.values():
        for item, other in permutations(weights, 2):
            pair_counts[item, other] += 1
            products[item, other] += weights[item] * weights[other]
    return pair_counts, products


@pytest.mark.parametrize(
    ("wide_owners", "min_owners"), [(0, 3), (1, 1), (2, 3), (5, 4)]
)
def test_frequent_pairs_match_brute_force(spark, tiny_parts, wide_owners, min_owners):
    weights_by_owner = make_item_weights(wide_owners)
    pair_counts, products = expected_pair_totals(weights_by_owner)
    expected = [
        (*pair, n, products[pair]) for pair, n in pair_counts.items() if n >= min_owners
    ]
    links = make_links_df(spark, weights_by_owner)
    assert_rows(cooccurrence.frequent_pairs(links, min_owners), expected)
    unweighted = cooccurrence.frequent_pairs(links.drop("weight"), min_owners)
    assert_rows(unweighted, [row[:3] for row in expected])


def test_infrequent_pairs_without_dominant_owner_are_pruned_in_task(spark, monkeypatch):
    captured_totals = []
    original_totals = cooccurrence._lane_totals

    def capture_totals(*args, **kwargs):
        captured_totals.append(original_totals(*args, **kwargs))
        return captured_totals[-1]

    monkeypatch.setattr(cooccurrence, "_lane_totals", capture_totals)
    sets = {0: range(100), 1: [5, 6, -1, -2], 2: [-1], 3: [-2]}
    links = make_links_df(
        spark, {owner: dict.fromkeys(items, 1.0) for owner, items in sets.items()}
    )
    assert_rows(cooccurrence.frequent_pairs(links, 2), [(5, 6, 2, 2), (6, 5, 2, 2)])
    assert captured_totals[0].count() == 1


def test_join_count_does_not_grow_with_dominant_owners(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "DOMINANCE", 4)
    pair_dfs = [
        cooccurrence.frequent_pairs(make_links_df(spark, make_item_weights(n)), 9)
        for n in (1, 7)
    ]
    assert len({get_physical_plan(df).count("Join") for df in pair_dfs}) == 1


@pytest.mark.parametrize("wide_owners", [0, 1, 5])
def test_top_overlaps_match_brute_force(spark, tiny_parts, wide_owners):
    weights_by_owner = make_item_weights(wide_owners)
    overlaps = defaultdict(list)
    for (item, other), count in expected_pair_totals(weights_by_owner)[0].items():
        overlaps[item].append((-count, other))
    expected = [
        (item, other, -n)
        for item in overlaps
        for n, other in sorted(overlaps[item])[:4]
    ]
    assert_rows(
        cooccurrence.top_overlaps(
            make_links_df(spark, weights_by_owner).drop("weight"), 4
        ),
        expected,
    )


def test_owner_of_all_items_does_not_cause_pair_explosion(spark):
    dominant_owner_links = spark.range(300_000).selectExpr("0L AS owner", "id AS item")
    links = dominant_owner_links.union(
        make_df(spark, [(1, 5), (1, 6)], "owner bigint, item bigint")
    )
    assert_rows(cooccurrence.frequent_pairs(links, 2), [(5, 6, 2), (6, 5, 2)])
    overlaps = cooccurrence.top_overlaps(links, 2)
    assert_rows(
        overlaps.filter("item IN (0, 5)"), [(0, 1, 1), (0, 2, 1), (5, 6, 2), (5, 0, 1)]
    )


def test_similar_sets_returns_exact_jaccard_with_high_recall(spark, tiny_parts):
    rng = random.Random(5)
    sets = {}
    for group in range(40):
        base_items = rng.sample(range(1, 300), rng.randint(8, 30))
        for member in range(5):
            subset = (
                base_items
                if member < 2
                else rng.sample(base_items, len(base_items) - rng.randint(1, 4))
            )
            sets[(member - 2) * 2**40 + group] = {0, *subset}
    sets |= {1000 + i: set(range(500, 512)) for i in range(20)}
    true_pairs = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(owner for owner in sets if len(sets[owner]) >= 10), 2
        )
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    actual = collect_sorted_rows(
        similar_sets(make_df(spark, rows, "owner bigint, item bigint"), 0.6, 10)
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[3] == 1} <= set(actual) <= true_pairs


def test_splitting_oversized_buckets_preserves_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    sets = [
        {*range(8), *rng.sample(range(8, 60), rng.randint(0, 7))} for _ in range(250)
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    links = make_df(spark, rows, "owner bigint, item bigint")
    monkeypatch.setattr(minhash, "CROWD", len(sets))
    expected = similar_sets(links, 0.6, 1).collect()
    monkeypatch.setattr(minhash, "CROWD", 2)
    assert_rows(similar_sets(links, 0.6, 1), expected)


def test_popular_items_do_not_cause_pair_explosion(spark):
    skewed_links = spark.range(40_000 * 14).selectExpr(
        "id div 14 AS owner", "if(id % 14 < 7, id % 14, id) AS item"
    )
    near_duplicate = spark.range(13).selectExpr("-1L AS owner", "id AS item")
    assert_rows(
        similar_sets(skewed_links.union(near_duplicate), 0.6, 10),
        [(-1, 0, 13, 13 / 14)],
    )


@pytest.mark.parametrize("set_count", [0, 10**4, 10**9])
def test_lsh_params_meet_target_miss_rate_at_any_scale(set_count):
    bands, hashes = choose_lsh_params(set_count, threshold=0.6, miss_rate=0.01)
    assert (1 - 0.6**hashes) ** bands <= 0.01


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("stretch", [1, 3, 512])
def test_one_edit_pairs_match_brute_force(spark, stretch):
    rng = random.Random(9)
    rows = [
        (key, rng.randrange(2), "".join(rng.choices("aé🎬", k=rng.randint(0, 7))))
        for key in range(-200, 200)
    ]
    expected = [
        (a[0], b[0], a[1])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    df = make_df(spark, rows, "key bigint, year int, name string")
    assert_rows(one_edit_pairs(df, "key", "name", "year", stretch), expected)
