"""Build each document's set of word shingles, keeping only those shared with another document.

A shingle is identified by a 58-bit hash. Its token stores the hash in the low bits and the log2 of
its document frequency in the high bits, so sorting tokens numerically puts rare shingles first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from cinetally.llm.arrays import (
    Batches,
    Texts,
    to_list_array,
    hash_spans,
    ranges,
    run_bounds,
    run_starts,
    mix_hash64,
    text_slices,
    rebatch_by_key,
)
from cinetally.llm.corpus import most_frequent
from cinetally.sources.scratch import ScratchTables

HASH_BITS = 58

# Approximate number of shingles a task counts at a time.
SHINGLES_PER_SHARD = 1_500_000

# Maximum number of hot shingles to broadcast, and the minimum count for a shingle to be hot.
MAX_HOT_SHINGLES = 500_000
MIN_HOT_COUNT = 500


def shingle_sets(
    docs: DataFrame, words: int, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the set `size` of every `doc_id`, and the sorted `tokens` of those with shared shingles.

    Shingles are sharded by hash and counted exactly. A first pass finds hot shingles and estimates
    their counts, which are only used for ordering. Hot shingles need no exact count, so they are
    sharded by document to avoid skew.
    """
    counts = scratch.table(_count_shingles(docs, words), "tally")
    sizes = counts.filter("shingle IS NULL").selectExpr("doc_id", "count AS size")
    recurring = counts.filter("shingle IS NOT NULL").groupBy("shingle")
    hot_shingles = recurring.agg(F.sum("count").alias("count")).filter(
        col("count") >= MIN_HOT_COUNT
    )
    top_shingles = most_frequent(scratch.table(hot_shingles, "hot"), MAX_HOT_SHINGLES)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(top_shingles)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    n_shards = n_partitions * (n_shingles // (n_partitions * SHINGLES_PER_SHARD) + 1)

    def get_hot_counts(shingles: np.ndarray) -> np.ndarray:
        indices = pc.index_in(shingles, broadcast_counts.value["shingle"])
        return broadcast_counts.value["count"].take(indices).fill_null(0).to_numpy()

    def shard_shingles(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            doc_idx, shingles = distinct_shingles(batch["text"], words)
            doc_ids = batch["doc_id"].to_numpy()[doc_idx]
            doc_hashes = mix_hash64(doc_ids.view(np.uint64)).view(np.int64)
            shard = (
                np.where(get_hot_counts(shingles) > 0, doc_hashes, shingles) % n_shards
            )
            order = np.argsort(shard * len(batch) + doc_idx)
            bounds = run_bounds(shard[order])
            yield pa.record_batch(
                {
                    "shard": shard[order[bounds[:-1]]],
                    "doc_ids": to_list_array(doc_ids[order], bounds),
                    "shingles": to_list_array(shingles[order], bounds),
                }
            )

    def count_shingles(batches: Batches) -> Batches:
        for shard in _iter_shards(batches):
            shingles = shard["shingles"].flatten().to_numpy()
            order = np.argsort(shingles)
            bounds = run_bounds(shingles[order])
            shard_counts = np.diff(bounds)
            hot_counts = get_hot_counts(shingles[order[bounds[:-1]]])
            log_counts = np.minimum(
                np.frexp(np.where(hot_counts > 0, hot_counts, shard_counts))[1] - 1, 31
            )
            row_log_counts = np.empty(len(order), np.int64)
            row_log_counts[order] = np.repeat(log_counts, shard_counts)
            tokens = row_log_counts << HASH_BITS | shingles
            rows = pa.record_batch(
                {"doc_id": shard["doc_ids"].flatten(), "token": tokens}
            )
            yield rows.filter(row_log_counts > 0)

    tokens = (
        docs.mapInArrow(
            shard_shingles, "shard long, doc_ids array<long>, shingles array<long>"
        )
        .repartitionById(n_partitions, (col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard")
        .mapInArrow(count_shingles, "doc_id long, token long")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    return sizes, tokens


def distinct_shingles(strings: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each text's distinct shingles, sorted by hash.

    ASCII letters are lowercased. A text with at least one word but fewer than `words` is one shingle.
    """
    content = Texts.of(pc.ascii_lower(strings))
    starts, ends = content.word_spans()
    word_bounds = np.searchsorted(starts, content.bounds)
    word_counts = np.diff(word_bounds)
    pad_positions = np.repeat(word_bounds[1:], words)
    word_hashes = np.insert(hash_spans(content.data, starts, ends), pad_positions, 0)
    window_hashes = np.zeros(len(word_hashes) - words + 1, np.uint64)
    for offset in range(words):
        window_hashes = mix_hash64(
            window_hashes + word_hashes[offset : offset + len(window_hashes)]
        )

    counts = np.maximum(word_counts - words + 1, np.minimum(word_counts, 1))
    doc_offsets = word_bounds[:-1] + words * np.arange(len(counts))
    shingles = (
        window_hashes[ranges(doc_offsets, counts)] >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    doc_idx = np.repeat(np.arange(len(counts)), counts)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    pairs = np.sort(codes << 32 | doc_idx)
    pairs = pairs[run_starts(pairs)]
    return pairs & 0xFFFFFFFF, unique_shingles[pairs >> 32]


def _count_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Count distinct shingles per document, and documents per shingle that recurs within a slice."""

    def count_per_slice(batches: Batches) -> Batches:
        names = ["doc_id", "shingle", "count"]
        for batch in text_slices(batches):
            doc_idx, shingles = distinct_shingles(batch["text"], words)
            sizes = np.bincount(doc_idx, minlength=len(batch))
            yield pa.record_batch(
                [batch["doc_id"], pa.nulls(len(batch), "int64"), sizes], names
            )
            bounds = run_bounds(shingles)
            recurring = np.flatnonzero(np.diff(bounds) > 2)
            columns = [shingles[bounds[recurring]], np.diff(bounds)[recurring]]
            yield pa.record_batch([pa.nulls(len(recurring), "int64"), *columns], names)

    return docs.mapInArrow(count_per_slice, "doc_id long, shingle long, count long")


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "shard"):
        bounds = run_bounds(batch["shard"].to_numpy())
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
