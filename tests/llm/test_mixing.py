"""Test source mixing against iterative Sainte-Lague apportionment and target rebalancing."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from cinetally.llm import queries
from cinetally.llm.mixing import (
    mixed_documents,
    named_weights,
    plan_mix,
    allocate_sainte_lague,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    assign_doc_ids,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_rows, make_df, get_physical_plan


def test_sainte_lague_allocates_seats_to_highest_quotients(spark):
    rng, rows, expected = random.Random(3), [], []
    for district in range(80):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(999)])
            for _ in range(district % 9 + 1)
        ]
        total_seats, seats = rng.choice([0, 1, 2, 7, 500]), Counter()
        for _ in range(total_seats if any(votes) else 0):
            quotients = [
                Fraction(vote, 2 * seats[party] + 1) for party, vote in enumerate(votes)
            ]
            seats[quotients.index(max(quotients))] += 1
        rows += [
            (district, party, vote, total_seats) for party, vote in enumerate(votes)
        ]
        expected += [(district, party, seats[party]) for party in range(len(votes))]
    parties_df = make_df(spark, rows, "district int, party int, votes long, house long")
    allocated_df = allocate_sainte_lague(
        parties_df, ["district"], "party", "votes", col("house")
    )
    assert_rows(allocated_df.drop("votes", "house"), expected)


def expected_rebalanced_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]
    return targets | {source: scale * weight for source, weight in weights.items()}


def test_sampled_word_counts_approximate_rebalanced_targets(spark, tmp_path):
    rng = random.Random(4)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 40_000),
            *(generate_text(n, 1 + n % 300) for n in range(600)),
        ]
    )
    source_names = ["hot"] * 6 + ["", "Z", "a", "ｚ", "🎬", "é", None]
    sources = {doc_id: rng.choice(source_names) for doc_id in texts} | {
        -100: "tiny",
        -101: "void",
    }
    texts |= {-100: "three small words", -101: None}
    sizes, sampled_counts = Counter(), Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(split_words(text))
    targets = expected_rebalanced_targets(sizes)

    mix_df = queries.source_mix(spark, write_corpus(tmp_path, texts, sources))
    rows = mix_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, size, source_size, target, num_sampled, source in rows:
        assert (size, source_size) == (
            len(split_words(texts[doc_id])),
            sizes[sources[doc_id]],
        )
        assert target == pytest.approx(targets[source])
        assert 0 <= num_sampled <= 2 * size
        sampled_counts[source] += num_sampled
    assert dict(sampled_counts) == pytest.approx(targets, abs=5)
    assert not any(
        node in get_physical_plan(mix_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    texts = {
        n: " ".join(f"{n}-{pos}" for pos in range(20 + n % 50)) for n in range(400)
    }
    docs_df = make_edge_case_docs(
        spark, texts, {n: ["web", "web", "books", "spam"][n % 4] for n in texts}
    )
    weight = named_weights({"web": 1, "books": 3})

    def build_plan(df, seed):
        return plan_mix(df, weight, 1, 2.5, block_words=8, shard_words=1000, seed=seed)

    plan_df = build_plan(docs_df, seed=1)
    rows = sorted(plan_df.collect())
    assert sorted(build_plan(docs_df.repartition(7), seed=1).collect()) == rows
    assert sorted(build_plan(docs_df, seed=2).collect()) != rows

    mixed_df = mixed_documents(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter(
        (row.source, word) for row in mixed_df.collect() for word in row.text.split()
    )
    assert word_counts.total() == sum(row.taken for row in rows)
    assert word_counts.total() == pytest.approx(
        sum(row.size for row in rows), rel=0.005
    )
    epochs = {(source, count) for (source, _), count in word_counts.items()}
    assert epochs == {("web", 1), ("books", 2), ("books", 3)}
