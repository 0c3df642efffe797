"""Tests for substring deduplication against a brute-force reference, and for index compaction."""

import random
import re
from hashlib import sha256

import pytest

from cinetally.llm import queries, substring_dedup
from cinetally.llm.substring_dedup import remove_repeated_substrings
from cinetally.llm.suffix_index import SuffixIndex
from cinetally.sources.scratch import ScratchTables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    edited,
    assign_doc_ids,
    make_docs,
    generate_text,
    read_column,
    write_corpus,
)
from tests.support import assert_rows, get_physical_plan


def expected_substring_dedup(texts, length):
    """Yield (doc_id, retained bytes, removed spans, original size, removed size) per document."""
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, retained, spans, len(data), len(data) - len(retained)


def test_query_matches_brute_force_reference(spark, small_dir, tmp_path):
    passage = generate_text("passage", 80).encode("ascii", "ignore").decode()
    synthetic_texts = [
        *(f"<{length}>{passage[:length]}</{length}>" for length in (99, 100, 101, 250)),
        *(
            passage[300:400],
            passage[300:400],
            passage[300:399],
            passage[:50],
            passage[50:100],
        ),
        *(edited(generate_text("base", 300), seed, seed) for seed in range(8)),
        generate_text("long", 15_000) + passage + generate_text("long", 100),
    ]
    corpus_texts = read_column(small_dir, "documents", "text").values()
    texts = assign_doc_ids([*EDGE_CASE_TEXTS * 2, *synthetic_texts, *corpus_texts])
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(retained).hexdigest())
        for doc_id, retained, spans, n_bytes, n_removed in expected_substring_dedup(
            texts, 100
        )
    ]
    assert_rows(
        queries.repeated_substrings(spark, write_corpus(tmp_path, texts)), expected
    )


@pytest.mark.parametrize(("length", "batches"), [(12, 1), (60, 3)])
def test_dedup_is_exact_with_skewed_anchors_and_repetitive_texts(
    spark, monkeypatch, length, batches
):
    monkeypatch.setattr(substring_dedup, "MAX_PASSAGES_PER_ANCHOR", 3)
    rng = random.Random(length)
    parts = [
        "a",
        "b",
        "\0",
        "é",
        "ab" * 9,
        "a" * 40,
        generate_text(1, 5),
        generate_text(2, 12),
    ]
    texts = assign_doc_ids(
        ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(250)]
    )
    deduped_df = remove_repeated_substrings(
        make_edge_case_docs(spark, texts), length, batches
    )
    assert_rows(deduped_df, expected_substring_dedup(texts, length))


def test_levels_merge_geometrically_and_are_scanned_without_a_shuffle(
    spark, monkeypatch
):
    plans = []
    original_table_method = ScratchTables.table

    def capture_plan(scratch, df, label):
        plans.append(get_physical_plan(df))
        return original_table_method(scratch, df, label)

    monkeypatch.setattr(ScratchTables, "table", capture_plan)
    initial_table_count = len(spark.catalog.listTables())
    sizes = []
    with SuffixIndex(spark, 100) as index:
        for doc_id in range(5):
            matches = index.add(
                make_docs(spark, {doc_id: generate_text(doc_id % 4, 40)})
            )
            sizes.append(index.level_sizes())
        assert {row.doc_id for row in matches.collect()} == {0, 4}
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert "SortMergeJoin" in plans[-1] and "Exchange" not in plans[-1]
    assert len(spark.catalog.listTables()) == initial_table_count
