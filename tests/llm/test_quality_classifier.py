"""Tests for the k-NN quality classifier: held-out accuracy, label leakage and weighted voting."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cinetally.llm import queries
from cinetally.llm.quality_classifier import (
    SHARPNESS,
    NeighbourClassifier,
    term_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    assign_doc_ids,
    generate_text,
    read_column,
    write_corpus,
)
from tests.support import assert_rows, make_df


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    texts = read_column(sample_dir, "documents", "text")
    labels = read_column(sample_dir, "labels", "quality")
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 0}
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: key in held_out for key in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        test_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in test_rows]) > 0.75

    flipped = {
        key: 1 - label if key in held_out else label for key, label in labels.items()
    }
    assert_rows(
        queries.quality_scores(spark, write_corpus(tmp_path, texts, labels=flipped)),
        rows,
    )


def test_score_is_weighted_average_of_nearest_neighbour_labels(spark):
    # Every third text is a synthetic low-quality example.
    examples = {
        n: generate_text(n, 30 + n).replace(" ", " " if n % 3 else " | ")
        for n in range(60)
    }
    label_rows = [(n, int(n % 3 > 0 and n % 7 > 0)) for n in examples] + [
        (0, 1),
        (1, None),
        (99, 1),
    ]
    labels = make_df(spark, label_rows, "doc_id long, label int")
    model = NeighbourClassifier.fit(
        make_edge_case_docs(spark, examples), labels, max_examples=50
    )
    assert model.examples.shape == (50, 32)

    def expected_score(text):
        vector = term_weights(pa.array([text or ""]))[0] @ model.projection
        cosines = model.examples @ vector / max(np.linalg.norm(vector), 1e-6)
        nearest = [index for index in np.argsort(-cosines)[:5] if cosines[index] > 1e-6]
        if not nearest:
            return model.labels.mean()
        return np.average(model.labels[nearest], weights=cosines[nearest] ** SHARPNESS)

    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 50_000),
            *(generate_text(-n, n) for n in range(200)),
        ]
    )
    rows = model.score(make_edge_case_docs(spark, texts), neighbours=5).collect()
    assert len(rows) == len(texts) + 2
    for doc_id, score in rows:
        assert score == pytest.approx(
            expected_score(texts.get(doc_id, "no id")), abs=1e-6
        )


def test_score_includes_all_tied_neighbours(spark):
    docs = make_edge_case_docs(spark, dict.fromkeys(range(4), "the same text"))
    labels = make_df(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], "doc_id long, label int")
    scores = NeighbourClassifier.fit(docs, labels).score(docs, neighbours=1)
    assert {row.score for row in scores.collect()} == {0.75}
