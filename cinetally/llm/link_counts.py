"""Count each document's similarity links without materializing every pair.

Links never cross connected components, so distinct token sets are only compared within a component.
Large components are hash-partitioned into blocks. Each pair of blocks forms a tile, for which one
task computes intersection sizes by matrix multiplication. The cost is quadratic in the number of
distinct sets in a component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cinetally.llm.arrays import Batches, ranges, run_bounds, rebatch_by_key
from cinetally.operators.joins import skew_join, repartition_for_fanout, union_by_name
from cinetally.sources.scratch import ScratchTables

# Upper bounds on the average number of sets and tokens per block.
SETS_PER_BLOCK = 512
TOKENS_PER_BLOCK = 500_000

_TOKENS_PER_PRODUCT = 4096


def links_per_document(
    sets: DataFrame,
    duplicates: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> DataFrame:
    """Return `doc_id` and `n_links` for every document with at least one link.

    `sets` holds the `doc_id`, `size` and shared `tokens` of each distinct set's first occurrence.
    `duplicates` maps each later occurrence (`node`) to that first one (`neighbour`), and `members`
    maps each linked `node` to its `component`.
    """

    def count_tile_links(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            bounds = run_bounds(
                *(batch[key].to_numpy() for key in ("component", "low", "high"))
            )
            tiles = (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )
            counts = np.concatenate(
                [_count_links_in_tile(tile, threshold) for tile in tiles]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_links": counts})

    dup_counts = duplicates.groupBy("neighbour").count().toDF("doc_id", "n_links")
    linked_sets = (
        sets.hint("merge")
        .join(members.withColumnRenamed("node", "doc_id"), "doc_id")
        .join(dup_counts, "doc_id", "left")
        .selectExpr(
            "doc_id", "component", "size", "tokens", "nvl(n_links, 0) + 1 AS weight"
        )
    )
    tiles = _replicate_to_tiles(scratch.table(linked_sets, "linked"))
    partials = union_by_name(
        [dup_counts, tiles.mapInArrow(count_tile_links, "doc_id long, n_links long")]
    )
    counts = scratch.table(
        partials.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")), "counts"
    )
    dup_links = skew_join(
        duplicates, counts.withColumnRenamed("doc_id", "neighbour"), "neighbour"
    )
    return union_by_name([counts, dup_links.selectExpr("node AS doc_id", "n_links")])


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Replicate each set once per block in its component, then partition and sort by `tile`."""
    min_blocks = greatest(count("*") / SETS_PER_BLOCK, F.sum("size") / TOKENS_PER_BLOCK)
    components = sets.groupBy("component").agg(
        count("*").alias("sets"), least(ceil(min_blocks), count("*")).alias("blocks")
    )
    replicated = (
        skew_join(sets.hint("merge"), components.filter("sets > 1"), "component")
        .withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("tile", xxhash64("component", "low", "high"))
        .drop("sets", "blocks", "other")
    )
    return repartition_for_fanout(replicated, "tile").sortWithinPartitions(
        "tile", "component", "low", "high"
    )


def _count_links_in_tile(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """For each set, sum the weights of sets in the paired block that meet the Jaccard threshold.

    A block may be paired with itself, in which case self-matches are excluded.
    """
    sizes, weights, blocks = (
        tile[name].to_numpy() for name in ("size", "weight", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlaps = count_shared_tokens(tile["tokens"], left, right)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_link = overlaps * threshold.denominator >= union_sizes * threshold.numerator
    is_link &= left[:, None] != right
    counts = np.zeros(len(tile), np.int64)
    counts[left], counts[right] = is_link @ weights[right], weights[left] @ is_link
    return counts


def count_shared_tokens(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by `left` and `right`.

    Entries that pair a set with itself are not meaningful.
    """
    tokens = sets.flatten().to_numpy()
    order = np.argsort(tokens)
    set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[order]
    bounds = run_bounds(tokens[order])
    doc_freq = np.diff(bounds)

    # Tokens that occur in every set, or in only one, can skip the matrix multiplication.
    overlaps = np.full(
        (len(left), len(right)), np.count_nonzero(doc_freq == len(sets)), np.int64
    )
    partially_shared = np.flatnonzero((doc_freq > 1) & (doc_freq < len(sets)))
    for start in range(0, len(partially_shared), _TOKENS_PER_PRODUCT):
        token_batch = partially_shared[start : start + _TOKENS_PER_PRODUCT]
        columns = np.repeat(np.arange(len(token_batch)), doc_freq[token_batch])
        incidence = np.zeros((len(sets), len(token_batch)), np.float32)
        incidence[
            set_idx[ranges(bounds[token_batch], doc_freq[token_batch])], columns
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
