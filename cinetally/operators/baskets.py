"""List each owner's co-occurring items as bounded arrays instead of individual pairs.

An owner with many items is split into several baskets, and each pair of baskets is processed
separately. This keeps row size and per-task work from growing with an owner's item count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cinetally.operators.joins import (
    broadcast_if_small,
    skew_join,
    repartition_for_fanout,
)
from cinetally.sources.scratch import materialize

BASKET_SIZE = 256

_HASH_RANGE = 2**31


def large_owners(links: DataFrame) -> DataFrame:
    """Materialize owners that need multiple `baskets`, broadcast if small to avoid a shuffle."""
    counts = materialize(_basket_counts(links), "baskets")
    return broadcast_if_small(counts, counts.count())


def partner_lists(
    links: DataFrame,
    carry: Sequence[str] = (),
    symmetric: bool = False,
    basket_counts: DataFrame | None = None,
) -> DataFrame:
    """Pair each of the distinct (owner, item) links with `other_item` arrays of its owner's items.

    Each array holds at most about `BASKET_SIZE` items, and every column in `carry` gets a parallel
    array `other_<column>`. Each item pair is emitted in one direction, consistent across owners.
    With `symmetric`, both directions and self-pairs are emitted. To avoid recounting, pass the
    `large_owners` result for a table containing these links as `basket_counts`.
    """
    index = col("index")
    low_count = col("lows")
    size = F.size("other_item")
    within_basket = low_count == size
    is_low = index < low_count
    start = (
        when(within_basket, 0 if symmetric else index + 1)
        .when(is_low, low_count)
        .otherwise(0)
    )
    end = when(is_low, size).otherwise(low_count if symmetric else 0)
    array_cols = {f"other_{name}": col("entries")[name] for name in ("item", *carry)}
    return (
        _build_tiles(
            links, _basket_counts(links) if basket_counts is None else basket_counts
        )
        .withColumns(array_cols)
        .select("*", posexplode("entries").alias("index", "entry"))
        .filter(start < end)
        .select(
            "owner",
            "entry.*",
            *(F.slice(name, start + 1, end - start).alias(name) for name in array_cols),
        )
        .drop("place")
    )


def _basket_counts(links: DataFrame) -> DataFrame:
    counts = links.groupBy("owner").agg(ceil(count("*") / BASKET_SIZE).alias("baskets"))
    return counts.filter("baskets > 1")


def _build_tiles(links: DataFrame, basket_counts: DataFrame) -> DataFrame:
    """Collect each owner's `entries` into one tile per basket and one per pair of baskets.

    Items are sorted by a hash (`place`) that is the same for all owners, and an owner's baskets
    cover consecutive hash ranges. The first `lows` entries of a tile are therefore its lower basket.
    """
    item_hash = pmod(xxhash64("item"), lit(_HASH_RANGE))
    num_baskets = coalesce("baskets", lit(1))
    entry = struct(
        item_hash.alias("place"), "item", *links.drop("owner", "item").columns
    )
    replicated = (
        skew_join(links, basket_counts, "owner", "left")
        .withColumn("basket", floor(item_hash / _HASH_RANGE * num_baskets))
        .withColumn("met", explode(sequence(lit(0), num_baskets - 1)))
        .withColumns({"low": least("basket", "met"), "high": greatest("basket", "met")})
    )
    return (
        repartition_for_fanout(replicated, "owner", "low", "high")
        .groupBy("owner", "low", "high")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            count_if(col("basket") == col("low")).cast("int").alias("lows"),
        )
    )
