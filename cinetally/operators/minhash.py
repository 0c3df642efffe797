"""Find owners with near-duplicate item sets using MinHash LSH and exact Jaccard verification."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    xxhash64,
)

from cinetally.operators import parcels
from cinetally.operators.baskets import partner_lists
from cinetally.operators.joins import skew_join, repartition_for_fanout, union_by_name
from cinetally.operators.ranking import number_rows
from cinetally.sources.scratch import materialize

# Assumed Jaccard similarity between unrelated owners, caused by popular items.
BACKGROUND_SIMILARITY = 1 / 12
MIN_HASHES_PER_BAND = 4

# A set with more items than this is hashed in several tasks.
ITEMS_PER_SLICE = 10_000

# A task checks about this many buckets for collisions at a time.
BUCKETS_PER_SHARD = 1_000_000

# A bucket with more sets than this is a hot bucket, which is split before pair generation.
CROWD = 100


def choose_lsh_params(
    set_count: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bands and of hashes per band for searching `set_count` sets.

    Bands get longer with the number of sets, so a set collides with about one unrelated set per
    band. There are enough bands that a pair at the threshold is missed with probability
    `miss_rate`.
    """
    hashes = max(
        MIN_HASHES_PER_BAND,
        math.ceil(math.log(max(set_count, 1), 1 / BACKGROUND_SIMILARITY)),
    )
    return math.ceil(math.log(miss_rate, 1 - threshold**hashes)), hashes


def similar_sets(
    links: DataFrame, threshold: float, min_size: int, miss_rate: float = 0.01
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` with `jaccard` >= `threshold` and exact `shared` counts.

    `links` is a materialized table of distinct (owner, item) rows. Owners with fewer than
    `min_size` items are excluded. Identical sets are deduplicated before the search, and pairs of
    owners with identical sets are never missed.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, not {threshold}")
    members = materialize(_group_equal_sets(links, min_size), "sets")
    sets = members.where(col("owner") == col("set_id")).select("owner", "size")
    candidates = _candidate_pairs(
        links, sets, threshold, *choose_lsh_params(sets.count(), threshold, miss_rate)
    )

    def get_owners(side: str) -> DataFrame:
        return members.select(
            col("set_id").alias(f"set_{side}"), col("owner").alias(side)
        )

    similar = _compute_jaccard(candidates, links).where(col("jaccard") >= threshold)
    near_matches = skew_join(
        get_owners("b"), skew_join(get_owners("a"), similar, "set_a"), "set_b"
    )
    duplicates = members.where(col("copies") > 1).select(
        col("set_id").alias("owner"),
        col("owner").alias("item"),
        col("size").alias("shared"),
    )
    exact_matches = partner_lists(duplicates).select(
        col("item").alias("a"), explode("other_item").alias("b"), "shared"
    )
    return union_by_name(
        [near_matches, exact_matches.withColumn("jaccard", lit(1.0))]
    ).select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        "shared",
        "jaccard",
    )


def _group_equal_sets(links: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size`, with the lowest id (`set_id`) and count (`copies`) of the
    owners that have the same set.
    """
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)
    }
    sets = (
        links.groupBy("owner")
        .agg(
            count("*").alias("size"),
            *(expr.alias(name) for name, expr in digests.items()),
        )
        .where(col("size") >= min_size)
    )
    fingerprint_cols = ["size", *digests]
    groups = sets.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("set_id"), count("*").alias("copies")
    )
    return skew_join(sets, groups, fingerprint_cols).drop(*digests)


def _candidate_pairs(
    links: DataFrame, sets: DataFrame, threshold: float, bands: int, hashes: int
) -> DataFrame:
    """Return pairs of sets that collide in at least one band and whose sizes allow a match."""
    shards = sets.count() * bands // BUCKETS_PER_SHARD + 1
    buckets = _buckets(skew_join(links, sets, "owner"), bands, hashes, shards)
    buckets = materialize(buckets, "buckets")
    members = materialize(_drop_singleton_buckets(buckets), "occupants")
    hot_buckets = members.where(col("count") > CROWD)
    if not hot_buckets.isEmpty():
        small = members.where(col("count") <= CROWD)
        members = materialize(
            union_by_name([small, _split_hot_buckets(hot_buckets, links, threshold)]),
            "occupants",
        )
    by_bucket = members.select("bucket", "owner", "size").toDF("owner", "item", "size")
    partner_cols = inline(arrays_zip("other_item", "other_size")).alias(
        "set_b", "size_b"
    )
    return (
        partner_lists(by_bucket, carry=["size"])
        .select(col("item").alias("set_a"), col("size").alias("size_a"), partner_cols)
        .where(least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold)
        .distinct()
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose `bucket` has more than one member, adding the bucket size as `count`."""
    return skew_join(
        members, members.groupBy("bucket").count().where("count > 1"), "bucket"
    )


def _split_hot_buckets(
    hot_buckets: DataFrame, links: DataFrame, threshold: float
) -> DataFrame:
    """Split each hot bucket into one sub-bucket per rare item, if that yields fewer pairs.

    Hot buckets are caused by popular items. Prefix filtering loses no matches, because two sets
    that reach the threshold also share an item from the rarest (1 - threshold) fraction of both.
    """
    hot_links = skew_join(
        links, hot_buckets.select("owner").distinct(), "owner", "left_semi"
    )
    with_counts = skew_join(hot_links, links.groupBy("item").count(), "item")
    ranked = number_rows(
        materialize(with_counts, "crowded-links"), ["owner"], ["count", "item"]
    )
    max_unmatched = col("group_size") - floor(threshold * col("group_size"))
    prefix_items = ranked.where(col("position") <= max_unmatched + 1).select(
        "owner", "item"
    )

    sub_buckets = skew_join(prefix_items, hot_buckets, "owner").select(
        "owner",
        "size",
        col("bucket").alias("crowd"),
        col("count").alias("crowd_count"),
        xxhash64("bucket", "item").alias("bucket"),
    )
    sub_buckets = materialize(_drop_singleton_buckets(sub_buckets), "crowd-parts")
    # Summing a bucket's size over its members gives its number of ordered pairs.
    pair_counts = sub_buckets.groupBy("crowd", "crowd_count").agg(
        F.sum("count").alias("pairs")
    )
    unsplit_ids = pair_counts.where(col("pairs") >= col("crowd_count") ** 2).select(
        "crowd"
    )
    unsplit = skew_join(hot_buckets, unsplit_ids.toDF("bucket"), "bucket", "left_semi")
    return union_by_name(
        [unsplit, skew_join(sub_buckets, unsplit_ids, "crowd", "left_anti")]
    )


def _buckets(links: DataFrame, bands: int, hashes: int, shards: int) -> DataFrame:
    """Return each owner's `bucket`, a digest of its MinHash values, in every band with a collision.

    Nearly all buckets are singletons, so they are shuffled in packed parcels and only the shared
    ones become rows.
    """
    minhash_cols = [f"least_{index}" for index in range(hashes)]
    # Multiplying by an odd number permutes the 64-bit values, which are already random.
    multipliers = np.random.default_rng(0).integers(2**62, size=(hashes, bands)) * 2 + 1

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values, lengths = (
                batch["values"].flatten().to_numpy(),
                batch["values"].value_lengths(),
            )
            starts = np.cumsum(lengths) - lengths.to_numpy()
            keys = [
                np.tile(batch[name].to_numpy(), bands) for name in ("owner", "size")
            ]
            band = np.repeat(np.arange(bands), len(starts))
            minhashes = [
                np.concatenate(
                    [np.minimum.reduceat(factor * values, starts) for factor in factors]
                )
                for factors in multipliers
            ]
            yield pa.record_batch(
                [*keys, band, *minhashes],
                names=["owner", "size", "band", *minhash_cols],
            )

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, size, bucket, *minhashes = (
                column.to_numpy() for column in batch.columns
            )
            for values in minhashes:
                bucket = pd.util.hash_array(bucket + values).view(np.int64)
            # Send only one owner per batch to a bucket's shard, so a hot bucket can't overload it.
            is_repeat, has_collision = (
                pd.Index(bucket).duplicated(keep) for keep in ("first", False)
            )
            shard_ids = np.where(is_repeat, np.arange(len(bucket)), bucket) % shards
            yield parcels.as_batch(
                {
                    shard: parcels.pack(
                        owner[idx], size[idx], bucket[idx], has_collision[idx]
                    )
                    for shard, idx in parcels.rows_by_value(shard_ids)
                }
            )

    def find_collisions(shard: pa.Table) -> pa.Table:
        owner, size, bucket, has_collision = parcels.unpack(shard["parcel"].to_pylist())
        table = pa.table({"owner": owner, "size": size, "bucket": bucket})
        return table.filter(has_collision | pd.Index(bucket).duplicated(False))

    def collect_hash_slices(df: DataFrame) -> DataFrame:
        slice_id = pmod(xxhash64("item"), ceil(col("size") / ITEMS_PER_SLICE))
        slices = repartition_for_fanout(
            df.withColumn("part", slice_id), "owner", "part", at_least=shards // 4
        )
        item_hashes = collect_list(xxhash64("item")).alias("values")
        return slices.groupBy("owner", "part", "size").agg(item_hashes)

    is_large = col("size") > ITEMS_PER_SLICE
    small = collect_hash_slices(links.where(~is_large)).mapInArrow(
        lambda batches: pack_by_shard(compute_signatures(batches)), parcels.SCHEMA
    )
    large = (
        collect_hash_slices(links.where(is_large))
        .mapInArrow(
            compute_signatures,
            ", ".join(
                f"{name} long" for name in ["owner", "size", "band", *minhash_cols]
            ),
        )
        .groupBy("owner", "size", "band")
        .agg(*(F.min(name).alias(name) for name in minhash_cols))
        .mapInArrow(pack_by_shard, parcels.SCHEMA)
    )
    return (
        repartition_for_fanout(
            union_by_name([small, large]), "address", at_least=shards // 4
        )
        .groupBy("address")
        .applyInArrow(find_collisions, "owner long, size long, bucket long")
    )


def _compute_jaccard(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Add `shared` and `jaccard` by looking up each item of one set in the other."""
    items_a, items_b = (
        links.withColumnRenamed("owner", name) for name in ("set_a", "set_b")
    )
    probes = skew_join(items_a, candidates, "set_a")
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        skew_join(probes, items_b, ["set_b", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .withColumn("jaccard", col("shared") / union_size)
    )
