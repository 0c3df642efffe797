"""Per-stage and end-to-end tests of the corpus pipeline on synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from cinetally.sources.scratch import materialize
from tests.llm.support import (
    make_edge_case_docs,
    edited,
    generate_text,
    split_words,
    write_corpus,
)


def test_each_stage_produces_expected_output(spark):
    clean = {doc_id: generate_text(doc_id, 150 + doc_id) for doc_id in range(30)}
    # Synthetic low-quality documents.
    low_quality = {
        40: None,
        41: "",
        42: "short",
        43: "buy now " * 50,
        44: clean[0].replace(" ", " | "),
    }
    duplicates = {
        50: clean[1],
        51: clean[1],
        52: edited(clean[2], 1, 1),
        53: edited(clean[3], 1, 60),
    }
    texts = clean | low_quality | duplicates
    docs = make_edge_case_docs(
        spark, texts, {key: ["a", "b", None][key % 3] for key in texts}
    )

    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert filtered == Counter([0, *clean, *duplicates])
    assert exact_deduped == Counter(filtered.keys() - {1, 50})
    assert near_deduped == Counter(exact_deduped.keys() - {52})
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) >= 2
    assert all(
        row.text in texts[row.doc_id] and row.n_chars == len(row.text)
        for row in outputs[3]
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in outputs[2:4]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert Counter(row.doc_id for row in outputs[4] if row.piece == 0) == mixed


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, {1: None, 2: "too short"})
    )
    assert "sequence_id" in result_df.columns
    assert result_df.collect() == []
