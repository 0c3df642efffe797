"""Test exact deduplication across batches, restarts and hash collisions."""

import pytest
from pyspark.sql.functions import length

from cinetally.llm import exact_dedup, queries
from cinetally.llm.exact_dedup import ExactDeduplicator, find_duplicates
from cinetally.named_queries import get_reference_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    assign_doc_ids,
    make_docs,
    generate_text,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows


def test_query_matches_reference_sql(spark, tmp_path):
    long_text = generate_text(1, 50_000)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            long_text,
            long_text,
            f"{long_text} ",
            *["hot"] * 40,
            "Hot",
        ]
    )
    data_dir = write_corpus(tmp_path / "a folder", texts)
    query = queries.exact_copies
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


def test_state_survives_failures_and_hash_collisions_are_resolved_by_content(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")

    def ingest_batch(texts):
        make_docs(spark, texts).coalesce(1).write.parquet(input_dir, mode="append")
        deduplicator = ExactDeduplicator(
            spark, state_dir, lambda text: length(text).cast("string")
        )
        deduplicator.catch_up(input_dir)
        return deduplicator

    def fail_commit(spark, folder):
        raise OSError("stopped by the test")

    ingest_batch({5: "aa", 6: "bb", 7: "c"})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(exact_dedup, "mark_committed", fail_commit)
        ingest_batch({1: "bb", 2: "dd", 9: "aa"})
    decisions_df = ingest_batch({0: "dd", 7: "c", None: "aa"}).decisions()
    expected = [
        (5, 9, 2),
        (9, 9, 2),
        (1, 6, 2),
        (6, 6, 2),
        (0, 2, 2),
        (2, 2, 2),
        (7, 7, 1),
    ]
    assert_rows(decisions_df.select("doc_id", "keep_id", "group_size"), expected)
    assert "RocksDB" in (tmp_path / "state/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_repeated_row_is_not_counted_as_its_own_duplicate(spark):
    decisions_df = find_duplicates(
        make_edge_case_docs(spark, {1: "alone", 2: None, 3: ""})
    )
    assert_rows(
        decisions_df.drop("digest"),
        [(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True)],
    )
