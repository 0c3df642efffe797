"""Find links within dense clusters of similar sets without generating a row per pair.

Near-duplicates of one text co-occur in hundreds of buckets. A dense cluster merges the buckets that
share a main component, so each pair of sets is compared once, by tiled matrix multiplication. Sets
in the main component are already connected and are not compared with each other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cinetally.llm import link_counts
from cinetally.operators.joins import skew_join, repartition_for_fanout
from cinetally.sources.scratch import ScratchTables


def find_dense_clusters(
    postings: DataFrame, pairs_per_member: int, scratch: ScratchTables
) -> DataFrame:
    """Materialise `main`, `doc_id`, `size` and `component` for the members of all dense clusters.

    Buckets are merged if they hold at least `pairs_per_member` candidate pairs per distinct member,
    and merging them does not increase the total number of pairs.
    """
    members = postings.groupBy("main", "doc_id", "size", "component").agg(
        F.sum("outsiders").alias("meetings")
    )
    members = scratch.table(members, "pools")
    non_main_count = count_if(col("component") != col("main"))
    merged_cost = count("*").cast("double") * greatest(
        non_main_count, lit(pairs_per_member)
    )
    clusters = members.groupBy("main").agg(
        (merged_cost <= F.sum("meetings")).alias("pays")
    )
    dense_members = skew_join(members, clusters.filter("pays"), "main", "left_semi")
    return scratch.table(dense_members.drop("meetings"), "crowds")


def find_dense_cluster_links(
    clusters: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough (`node`, `neighbour`, `jaccard`) links to connect all similar sets."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        ids, sizes, components, blocks = (
            tile[name].to_numpy() for name in ("doc_id", "size", "component", "block")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        overlaps = link_counts.count_shared_tokens(
            tile["tokens"].combine_chunks(), left, right
        )
        unions = sizes[left, None] + sizes[right] - overlaps
        rows, columns = np.nonzero(
            overlaps * threshold.denominator >= unions * threshold.numerator
        )
        in_forest = _spanning_edges(components, left[rows], right[columns])
        rows = rows[in_forest]
        columns = columns[in_forest]
        endpoints = ids[left[rows]], ids[right[columns]]
        jaccard = overlaps[rows, columns] / unions[rows, columns]
        return pa.table(
            [np.minimum(*endpoints), np.maximum(*endpoints), jaccard], output_columns
        )

    output_columns = ["node", "neighbour", "jaccard"]
    tiles = _replicate_to_tiles(clusters, sets).groupBy("main", "low", "high")
    return tiles.applyInArrow(
        find_tile_links, "node long, neighbour long, jaccard double"
    )


def _replicate_to_tiles(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set once per block it is compared with. Non-main blocks are numbered first."""
    is_main = col("component") == col("main")

    def count_blocks(condition: Column) -> Column:
        set_count = count_if(condition)
        token_count = F.sum(when(condition, col("size")))
        required_blocks = greatest(
            set_count / link_counts.SETS_PER_BLOCK,
            token_count / link_counts.TOKENS_PER_BLOCK,
        )
        return least(ceil(required_blocks), set_count)

    block_counts = clusters.groupBy("main").agg(
        count_blocks(~is_main).alias("outer"), count_blocks(is_main).alias("inner")
    )
    outer = col("outer")
    inner = col("inner")
    doc_hash = xxhash64("doc_id")
    block = when(is_main, outer + pmod(doc_hash, inner)).otherwise(
        pmod(doc_hash, outer)
    )
    last_paired_block = when(is_main, outer).otherwise(outer + inner) - 1
    tokens = sets.select("doc_id", "tokens").hint("merge")
    replicated = (
        skew_join(skew_join(clusters, block_counts, "main"), tokens, "doc_id")
        .withColumn("block", block)
        .withColumn("met", explode(sequence(lit(0), last_paired_block)))
        .withColumns({"low": least("block", "met"), "high": greatest("block", "met")})
    )
    return repartition_for_fanout(
        replicated.drop("outer", "inner", "met"), "main", "low", "high"
    )


def _spanning_edges(
    components: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of edges that form a spanning forest over the existing components."""
    endpoints = np.unique(components, return_inverse=True)[1][np.stack([src, dst])]
    root = np.arange(len(components))
    in_forest = np.zeros(len(src), bool)
    while len(cross_edges := np.flatnonzero(root[endpoints[0]] != root[endpoints[1]])):
        low_roots, high_roots = np.sort(root[endpoints[:, cross_edges]], axis=0)
        order = np.argsort(low_roots, kind="stable")
        selected = order[np.unique(high_roots[order], return_index=True)[1]]
        root[high_roots[selected]], in_forest[cross_edges[selected]] = (
            low_roots[selected],
            True,
        )
        while (root[root] != root).any():
            root = root[root]
    return in_forest
