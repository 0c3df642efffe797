"""Test the vectorised helpers against pure-Python references, and deduplication by document ID."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm.arrays import (
    Texts,
    hash_spans,
    merge_spans,
    text_slices,
    rebatch_by_key,
)
from cinetally.llm.corpus import deduplicate_documents
from tests.llm.support import split_words
from tests.support import assert_rows, make_df

TEXTS = st.lists(st.text("ab\0é🎬 \n\t\x1c ", max_size=40), max_size=8)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(TEXTS)
def test_word_spans_respect_text_boundaries_and_hash_by_content(strings):
    texts = Texts.of(pa.array(["skipped", *strings]).slice(1))
    starts, ends = texts.word_spans()
    words = texts.cut(starts, ends).to_pylist()
    expected = [
        (row, word.encode())
        for row, text in enumerate(strings)
        for word in split_words(text)
    ]
    assert list(zip(texts.owners(starts), words)) == expected
    hashes = hash_spans(texts.data, starts, ends)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = {start + offset for start, length in spans for offset in range(length)}
    assert [
        pos
        for start, end in zip(merged_starts, merged_ends)
        for pos in range(start, end)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@deterministic_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@deterministic_settings
@given(TEXTS)
def test_text_slices_never_split_a_text(strings):
    batch = pa.record_batch({"text": pa.array(strings, pa.string())})
    assert (
        sum((chunk["text"].to_pylist() for chunk in text_slices([batch], 16)), [])
        == strings
    )


def test_deduplicate_documents_keeps_max_text_per_id(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 1, "x"),
        ("z", 2, None),
        ("b", 2, "y"),
        ("c", None, "z"),
    ]
    docs_df = make_df(spark, rows, "`odd.name` string, doc_id int, text string")
    assert_rows(deduplicate_documents(docs_df), [("a", 1, "x"), ("b", 2, "y")])
