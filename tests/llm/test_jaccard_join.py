"""Test the Jaccard join and its prefix signatures against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cinetally.llm import jaccard_join, link_counts, queries, shingles
from cinetally.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from cinetally.llm.prefix_signatures import compute_signatures
from cinetally.llm.shingles import HASH_BITS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    find_connected_components,
    edited,
    assign_doc_ids,
    make_docs,
    generate_text,
    get_shingles,
    read_column,
    write_corpus,
)
from tests.support import assert_rows


def expected_groups(texts, shingle_size, threshold_pct):
    sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()}
    components = find_connected_components(sets, threshold_pct)
    sizes = Counter(components.values())
    return [
        (doc_id, len(sets[doc_id]), component_id, sizes[component_id])
        for doc_id, component_id in components.items()
    ]


def signed(sets, threshold):
    """Map each set's index to its signatures and the missing-token count that each one implies."""
    tokens = pa.array(map(sorted, sets), pa.list_(pa.int64()))
    signatures = defaultdict(dict)
    sizes = np.array([len(token_set) for token_set in sets])
    for set_index, signature, num_missing in zip(
        *compute_signatures(tokens, sizes, threshold)
    ):
        signatures[set_index][signature] = num_missing
    return signatures


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
@pytest.mark.parametrize("rarities", [[1], [6], [20], [1, 6, 6, 20, 20, 20]])
def test_similar_sets_share_a_signature_that_passes_overlap_filter(percent, rarities):
    rng = random.Random(percent)
    threshold = Fraction(percent, 100)
    for size in [*range(1, 45), 53, 54, 105, 108, 215]:
        tokens = [
            rng.choice(rarities) << HASH_BITS | rng.getrandbits(50) for _ in range(size)
        ]
        min_size = max(1, size * percent // 100)
        sets = [set(rng.sample(tokens, rng.randint(min_size, size))) for _ in range(6)]
        sets += [
            set(tokens),
            set(sorted(tokens)[-min_size:]),
            set(sorted(tokens)[-min_size - 1 :]),
        ]
        signatures = signed(sets, threshold)
        for pair in combinations(range(len(sets)), 2):
            left, right = pair
            overlap = len(sets[left] & sets[right])
            if overlap >= threshold * len(sets[left] | sets[right]):
                assert any(
                    all(
                        len(sets[side]) - signatures[side][signature] >= overlap
                        for side in pair
                    )
                    for signature in signatures[left].keys() & signatures[right].keys()
                )


def test_single_frequent_token_does_not_produce_a_shared_signature():
    rng = random.Random(1)
    frequent_token = 6 << HASH_BITS
    sets = [
        {frequent_token, *(frequent_token | rng.getrandbits(50) for _ in range(40))}
        for _ in range(2)
    ]
    left, right = signed(sets, Fraction(4, 5)).values()
    assert not left.keys() & right.keys()


def expected_degrees(texts, shingle_size, threshold_pct):
    sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()}
    degrees = dict.fromkeys(sets, 0)
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if (
            100 * overlap
            >= threshold_pct * (len(sets[left]) + len(sets[right]) - overlap)
            > 0
        ):
            degrees[left] += 1
            degrees[right] += 1
    return degrees


def test_query_matches_brute_force_connected_components(spark, small_dir, tmp_path):
    tokens = [f"w{i}" for i in range(400)]
    synthetic_texts = [
        *(" ".join(tokens[:end]) for end in (23, 20)),
        *(" ".join(tokens[100:end]) for end in (122, 119)),
        *(" ".join(tokens[start : start + 60]) for start in range(200, 340, 4)),
        *(
            edited(generate_text("long", 20_000), seed, 100 * seed)
            for seed in (0, 1, 9)
        ),
        *(edited(generate_text("base", 120), seed, seed % 7) for seed in range(150)),
    ]
    sample_texts = read_column(small_dir, "documents", "text").values()
    texts = assign_doc_ids([*EDGE_CASE_TEXTS * 2, *synthetic_texts, *sample_texts])
    groups_df = queries.near_duplicate_groups(spark, write_corpus(tmp_path, texts))
    degrees = expected_degrees(texts, 4, 85)
    assert_rows(
        groups_df, [(*row, degrees[row[0]]) for row in expected_groups(texts, 4, 85)]
    )


def test_hot_shingles_and_skewed_buckets_do_not_drop_links(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_SHARD", 300)
    monkeypatch.setattr(shingles, "MIN_HOT_COUNT", 20)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 15)
    monkeypatch.setattr(jaccard_join, "OUTSIDERS_PER_LANE", 5)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = assign_doc_ids(
        [" ".join(rng.sample(vocabulary, rng.randint(1, 22))) for _ in range(300)]
    )
    groups_df, links_df = find_near_duplicates(
        make_edge_case_docs(spark, texts), words=1, threshold=0.55
    )
    assert_rows(groups_df, expected_groups(texts, 1, 55))
    for *ids, jaccard in links_df.collect():
        left, right = (get_shingles(texts[doc_id], 1) for doc_id in ids)
        assert 0.55 <= jaccard == len(left & right) / len(left | right)


@pytest.mark.parametrize("count", [0, 90])
def test_similar_pairs_cover_all_links_and_exclude_identical_sets(
    spark, monkeypatch, count
):
    monkeypatch.setattr(jaccard_join, "OUTSIDERS_PER_LANE", 5)
    near_duplicates = [
        edited(generate_text(seed % 2, 120), seed, seed % 5) for seed in range(count)
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS * 2, *near_duplicates] if count else [])
    sets = {doc_id: get_shingles(text, 5) for doc_id, text in texts.items()}
    links = {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right]) > 0
    }
    class_ids = {
        key: min((left for left in sets if links.get((left, key)) == 1), default=key)
        for key in sets
    }
    degrees = Counter(doc_id for pair in links for doc_id in pair)

    members_df, pairs_df = find_similar_pairs(make_edge_case_docs(spark, texts))
    assert_rows(
        members_df,
        [(key, len(sets[key]), class_ids[key], degrees[key]) for key in sets],
    )
    representative_ids = set(class_ids.values())
    assert_rows(
        pairs_df,
        [
            (*pair, jaccard)
            for pair, jaccard in links.items()
            if representative_ids >= set(pair)
        ],
    )


@pytest.mark.parametrize("sets_per_block", [4, link_counts.SETS_PER_BLOCK])
def test_link_counts_match_brute_force_degrees(
    spark, tmp_path, monkeypatch, sets_per_block
):
    monkeypatch.setattr(link_counts, "SETS_PER_BLOCK", sets_per_block)
    near_duplicates = [
        edited(generate_text(seed % 2, 120), seed, seed % 5) for seed in range(90)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[start : start + 200])
        for start in range(0, 200, 8)
    ]
    long_doc_tokens = generate_text("long", 24_000).split()
    shifted = [
        " ".join(long_doc_tokens[start : start + 19_000])
        for start in range(0, 5_000, 700)
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS * 2, *near_duplicates, *near_duplicates[:9], *chain, *shifted]
    )
    groups_df = queries.near_duplicate_groups(spark, write_corpus(tmp_path, texts))
    assert_rows(groups_df["doc_id", "n_links"], expected_degrees(texts, 4, 85).items())


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("one.doc_id", "other.doc_id").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    base_text = generate_text("base", 80)
    texts = {
        doc_id: edited(base_text, doc_id, min(doc_id % 10, 1))
        for doc_id in range(5_000)
    }
    groups_df = find_near_duplicates(make_docs(spark, texts)).groups
    assert_rows(
        groups_df.groupBy("component_id", "component_size").count(), [(0, 5_000, 5_000)]
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_near_duplicates_not_matching_pivot_are_compared_in_tiles(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    monkeypatch.setattr(link_counts, "SETS_PER_BLOCK", 40)
    # Generate synthetic near-duplicates by corrupting words of a single text.
    rng = random.Random(3)
    edit_positions = [
        rng.sample(range(40), min(i, rng.randint(3, 9))) for i in range(400)
    ]
    texts = assign_doc_ids(
        [
            " ".join(f"w{pos}{pos in positions}" for pos in range(50))
            for positions in edit_positions
        ]
    )
    groups_df, links_df = find_near_duplicates(make_docs(spark, texts), words=1)
    assert_rows(groups_df, expected_groups(texts, 1, 80))
    assert candidate_counts[-1] < 10 * len(texts)
    for *ids, jaccard in links_df.collect():
        left, right = (get_shingles(texts[doc_id], 1) for doc_id in ids)
        assert 0.8 <= jaccard == len(left & right) / len(left | right)
