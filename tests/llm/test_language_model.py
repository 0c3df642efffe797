"""Test the language model's token counts, probability normalisation and held-out accuracy."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.language_model import ENDINGS, LanguageModel
from cinetally.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_edge_case_docs,
    assign_doc_ids,
    make_docs,
    generate_text,
    read_column,
    split_words,
)
from tests.support import assert_rows


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def expected_base_metrics(texts, training_texts):
    """Return total training tokens and, per ID, the token count, known count and add-one score."""
    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    metrics = {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in frequencies
        )
        metrics[doc_id] = len(frequencies), np.count_nonzero(frequencies), score
    return counts.total(), metrics


def test_network_learns_token_order_and_stays_normalised():
    symbols = np.tile(np.arange(12), 20_000)
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(np.r_[[1 / 14] * 14, 0, 0], 4, 2, 8, seed=0)
    network.learn(symbols, np.array([0, len(symbols)]), rng)
    continuations = np.array([(3, 4, next_symbol) for next_symbol in range(16)]).ravel()
    probabilities = np.exp(
        network.log_probabilities(continuations, np.arange(17) * 3)[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[5] > 0.8


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = read_column(sample_dir, "documents", "text")
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    train_tokens, metrics = expected_base_metrics(
        texts, (texts[key] for key in texts.keys() - held_out_ids)
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_rows(
        scores_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (doc_id, doc_id in held_out_ids, train_tokens, *metrics[doc_id])
            for doc_id in texts
        ],
    )
    gain = (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert 10**-gain < 0.8


@pytest.fixture(scope="module")
def trained(spark):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *["we go round and round again"] * 3_000,
        ]
    )
    return texts, LanguageModel.fit(make_docs(spark, texts), mixings=2, head_tokens=0)


def test_scores_edge_case_rows_and_tokens_outside_broadcast_vocabulary(spark, trained):
    training_texts, model = trained
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, generate_text(1, 30_000), "never seen"])
    scores_df = model.score(make_edge_case_docs(spark, texts)).filter(
        "score < 0 AND perplexity < 1e30"
    )
    expected = [
        (doc_id, *metrics)
        for doc_id, metrics in expected_base_metrics(texts, training_texts.values())[
            1
        ].items()
    ]
    assert model.vocabulary.distinct > 2 * len(model.vocabulary.head)
    assert_rows(scores_df.drop("score", "perplexity"), expected)


def test_score_depends_on_word_order_but_not_adjacent_documents(spark, trained):
    frequent_text = "we go round and round again"
    texts = {
        1: frequent_text,
        2: "again round we and go round",
        3: generate_text(3, 50),
        4: frequent_text.upper(),
    }
    docs_df = make_docs(spark, texts).coalesce(1)
    scores = dict(trained[1].score(docs_df).select("doc_id", "score").collect())
    assert scores[1] == pytest.approx(scores[4], abs=1e-5)
    assert scores[1] > scores[2] + 3


def test_symbol_masses_sum_to_smoothed_token_count(trained):
    vocabulary = trained[1].vocabulary
    assert vocabulary.masses.sum() == vocabulary.total + vocabulary.distinct + ENDINGS
    assert vocabulary.masses[: ENDINGS + len(vocabulary.head)].min() >= 1
