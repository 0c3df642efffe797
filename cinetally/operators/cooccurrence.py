"""Exact item co-occurrence counts (shared owners): a sparse matrix times its transpose.

No owner is sampled or truncated. Three techniques bound the cost:

- An owner's pairs are never exploded into rows. An item's partner lists are shuffled in compressed
  parcels to one task, which aggregates them and emits only the totals that can still qualify.
- A hot item is salted by owner, and a large owner is split into baskets.
- A dominant owner, whose pairs would outnumber all others, is excluded from pair generation. Their
  contribution is looked up for the pairs that the other owners produce.

`links` is a materialized table of distinct (owner, item) rows with 64-bit ids.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cinetally.operators import parcels
from cinetally.operators.baskets import large_owners, partner_lists
from cinetally.operators.joins import skew_join, repartition_for_fanout, union_by_name
from cinetally.operators.ranking import top_k

# Target number of co-occurrences aggregated at once (a bundle), and of bundles per task.
MEETINGS_PER_BUNDLE = 400_000
BUNDLES_PER_TASK = 200

# Up to this many bundles share a shuffle key (`address`), so parcels are large enough to compress.
BUNDLES_PER_ADDRESS = 16

# An owner is dominant if their squared item count exceeds this multiple of the total link count.
# Each takes one bit of a signed byte; any beyond that limit go through normal pair generation.
DOMINANCE = 16
MAX_DOMINANT_OWNERS = 7


class _Workload(NamedTuple):
    """Dominant owner ids, plus the link count and ordered pair count of all other owners."""

    dominant: list[int]
    links: int
    meetings: int


def frequent_pairs(
    links: DataFrame, min_owners: int, item_metrics: DataFrame | None = None
) -> DataFrame:
    """Return both directions of each (item, other) pair shared by at least `min_owners` owners.

    `shared` counts those owners. If `links` has a `weight`, `product` is the dot product of the two
    items' weights. `item_metrics`, with one metric per `item`, adds the item's value as `<metric>`
    and the other item's as `other_<metric>`. Metrics are joined before the pairs are mirrored.
    """
    carry, measures = [], ["shared"]
    if "weight" in links.columns:
        carry, measures = ["weight"], ["shared", "product"]
    # With fewer than `min_owners` owners excluded, the rest still generate every frequent pair.
    load = _measure_workload(links, min(min_owners - 1, MAX_DOMINANT_OWNERS))
    eligible = skew_join(
        links, _item_stats(links, load).where(col("owners") >= min_owners), "item"
    )
    agg_exprs = {"shared": F.sum("shared") + F.max("held"), "product": F.sum("product")}
    pairs = (
        _lane_totals(
            eligible,
            large_owners(links),
            load,
            [*carry, "holders"],
            min_shared=min_owners,
        )
        .groupBy("item", "other")
        .agg(*(agg_exprs[name].alias(name) for name in measures))
        .where(col("shared") >= min_owners)
    )
    if carry and load.dominant:
        pairs = _add_products(pairs, links, load.dominant)
    swap_map = {"item": "other", "other": "item"}
    if item_metrics is not None:
        _, name = item_metrics.columns
        pairs = skew_join(pairs, item_metrics, "item")
        pairs = skew_join(pairs, item_metrics.toDF("other", f"other_{name}"), "other")
        swap_map |= {name: f"other_{name}", f"other_{name}": name}
    mirrored = struct(*(col(source).alias(name) for name, source in swap_map.items()))
    return pairs.select(inline(array(struct(*swap_map), mirrored)), *measures)


def top_overlaps(links: DataFrame, k: int) -> DataFrame:
    """Return up to `k` co-occurring items per item, those with the most `shared` owners.

    Ties go to the smaller id.
    """
    load = _measure_workload(links, MAX_DOMINANT_OWNERS)
    items = _item_stats(links, load)
    enriched_links = skew_join(links, items, "item")
    candidates = _lane_totals(
        enriched_links, large_owners(links), load, ["holders"], best=k
    )
    if load.dominant:
        candidates = union_by_name(
            [candidates, _dominant_owner_candidates(items, len(load.dominant), k)]
        )
    shared = (F.sum("shared") + F.max("held")).alias("shared")
    totals = candidates.groupBy("item", "other").agg(shared)
    return top_k(totals, ["item"], [desc("shared"), "other"], k).drop("rank")


def _measure_workload(links: DataFrame, max_dominant: int) -> _Workload:
    owner_sizes = links.groupBy("owner").count()
    top_owners = owner_sizes.orderBy(desc("count"), "owner").limit(max_dominant)
    link_count, pair_count, candidates = owner_sizes.agg(
        F.sum("count"),
        F.sum(col("count").cast("decimal(19)") * col("count")),
        top_owners.agg(collect_list(struct("owner", "count"))).scalar(),
    ).first()
    dominant = {
        owner: size for owner, size in candidates if size**2 > DOMINANCE * link_count
    }
    return _Workload(
        sorted(dominant),
        (link_count or 0) - sum(dominant.values()),
        int(pair_count or 0) - sum(size**2 for size in dominant.values()),
    )


def _item_stats(links: DataFrame, load: _Workload) -> DataFrame:
    """Compute each item's owner count (`owners`) and bitmask of dominant owners (`holders`)."""
    bits = [
        when(col("owner") == owner, 1 << bit) for bit, owner in enumerate(load.dominant)
    ]
    return links.groupBy("item").agg(
        count("*").alias("owners"),
        bit_or(coalesce(*bits, lit(0)).cast("byte")).alias("holders"),
    )


def _lane_totals(
    links: DataFrame,
    large: DataFrame,
    load: _Workload,
    carry: Sequence[str],
    min_shared: int = 1,
    best: int | None = None,
) -> DataFrame:
    """Aggregate (item, other) pairs over non-dominant owners. Salted items yield partial totals.

    `held` counts the `holders` bits set for both items. A complete total is emitted only if,
    including `held`, it reaches `min_shared` and, if `best` is given, is in its item's top `best`.
    Pairs are emitted in both directions if `best` is given, otherwise in one.

    Most pairs occur only once, the worst case for a hash aggregate. Sorting them in NumPy, one
    bounded bundle at a time, is several times faster and never spills.
    """

    def aggregate_bundle(bundle: pa.Table) -> pa.Table:
        left = {name: bundle[name].to_numpy() for name in ("item", "split", *carry)}
        partners = {name: bundle[f"other_{name}"] for name in ("item", *carry)}
        right = {
            name: pc.list_flatten(column).to_numpy()
            for name, column in partners.items()
        }
        row = np.repeat(np.arange(len(bundle)), pc.list_value_length(partners["item"]))

        # Encode (item, other) as one sort key that groups equal pairs, in ascending `other` order.
        other_code, other_ids = pd.factorize(right["item"], sort=True)
        pair_code = pd.factorize(left["item"])[0][row] * len(other_ids) + other_code
        order = np.argsort(pair_code)
        starts = np.flatnonzero(np.diff(pair_code[order], prepend=-1))
        first = order[starts]

        totals = pd.DataFrame(
            {name: left[name][row[first]] for name in ("item", "split")}
        )
        totals["other"], totals["shared"] = right["item"][first], np.diff(
            starts, append=len(order)
        )
        totals["product"], totals["held"] = 0.0, 0
        if "weight" in carry:
            products = left["weight"].astype(np.float64)[row] * right["weight"]
            totals["product"] = np.add.reduceat(products[order], starts)
        if "holders" in carry:
            totals["held"] += np.bitwise_count(
                left["holders"][row[first]] & right["holders"][first]
            )

        may_qualify = totals.split | (totals.shared + totals.held >= min_shared)
        totals = totals[may_qualify & (totals.item != totals.other)]
        if best is not None:
            totals = totals.iloc[
                np.argsort(-(totals.shared + totals.held), kind="stable")
            ]
            totals = totals[totals.split | (totals.groupby("item").cumcount() < best)]
        return pa.Table.from_pandas(totals.drop(columns="split"), preserve_index=False)

    def pack_by_address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in parcels.chunks(batches):
            groups = parcels.rows_by_value(chunk["bundle"].to_numpy() % address_count)
            yield parcels.as_batch(
                {address: pack_rows(chunk.take(idx)) for address, idx in groups}
            )

    def pack_rows(batch: pa.RecordBatch) -> bytes:
        columns = [
            *batch.select(scalar_cols).columns,
            *(batch[name].flatten() for name in array_cols),
        ]
        return parcels.pack(
            *map(np.asarray, [batch["other_item"].value_lengths(), *columns])
        )

    def aggregate_parcels(packed: pa.Table) -> pa.Table:
        lengths, *columns = parcels.unpack(packed["parcel"].to_pylist())
        columns, offsets = (
            dict(zip([*scalar_cols, *array_cols], columns)),
            np.r_[0, np.cumsum(lengths)],
        )
        columns |= {
            name: pa.ListArray.from_arrays(offsets, columns[name])
            for name in array_cols
        }
        table = pa.table(columns)
        groups = parcels.rows_by_value(columns["bundle"])
        return pa.concat_tables(aggregate_bundle(table.take(idx)) for _, idx in groups)

    scalar_cols = ["bundle", "item", "split", *carry]
    array_cols = [f"other_{name}" for name in ("item", *carry)]
    bundle_count = max(1, math.ceil(load.meetings / MEETINGS_PER_BUNDLE))
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    address_count = max(4 * parallelism, math.ceil(bundle_count / BUNDLES_PER_ADDRESS))
    salt_count = ceil(col("owners") * (bundle_count / max(1, load.links)))
    salt = pmod(xxhash64("owner"), salt_count)
    routing = {
        "split": salt_count > 1,
        "bundle": pmod(xxhash64("item", salt), lit(bundle_count)),
    }
    regular_links = links.where(~col("owner").isin(load.dominant))
    partners_df = partner_lists(
        regular_links, carry, best is not None, large
    ).withColumns(routing)
    packed_df = partners_df.select(*scalar_cols, *array_cols).mapInArrow(
        pack_by_address, parcels.SCHEMA
    )
    schema = "item long, other long, shared long, product double, held long"
    return (
        repartition_for_fanout(
            packed_df, "address", at_least=bundle_count // BUNDLES_PER_TASK
        )
        .groupBy("address")
        .applyInArrow(aggregate_parcels, schema)
    )


def _add_products(
    pairs: DataFrame, links: DataFrame, owner_ids: Sequence[int]
) -> DataFrame:
    """Add the given owners' weight products to each pair's `product`, with one join per side."""
    weight = col("weight").cast("double")
    owner = col("owner")
    weight_vector = array(
        *(F.max(when(owner == owner_id, weight)) for owner_id in owner_ids)
    )
    weights = links.where(owner.isin(owner_ids)).groupBy("item").agg(weight_vector)
    for side in ("item", "other"):
        pairs = skew_join(pairs, weights.toDF(side, f"{side}_weights"), side, "left")
    terms = (
        f"zeroifnull(item_weights[{i}] * other_weights[{i}])"
        for i in range(len(owner_ids))
    )
    return pairs.withColumn("product", expr(" + ".join(["product", *terms])))


def _dominant_owner_candidates(
    items: DataFrame, dominant_count: int, k: int
) -> DataFrame:
    """Return the pairs that can reach an item's top `k` through dominant owners alone.

    Items with the same dominant owners tie with each other in every such pair. Only the `k` + 1
    smallest ids among them can win that tie, one of which may be the item itself. That leaves at
    most (k + 1) * 2^dominant_count items to broadcast.
    """
    holder = explode(lit(list(range(dominant_count)))).alias("holder")
    dominant_links = items.select("item", "holders", holder).where(
        bit_get("holders", "holder") == 1
    )
    top_items = top_k(dominant_links, ["holders", "holder"], ["item"], k + 1).select(
        "holder", col("item").alias("other"), col("holders").alias("other_holders")
    )
    shared_count = bit_count(col("holders").bitwiseAND(col("other_holders")))
    return (
        dominant_links.join(broadcast(top_items), "holder")
        .where(col("item") != col("other"))
        .select("item", "other", lit(0).alias("shared"), shared_count.alias("held"))
    )
