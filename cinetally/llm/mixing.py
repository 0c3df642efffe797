"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Blocks are allocated to sources, then to the shards of each source. A shard's documents form a
circular sequence in seeded order, and its quota is read contiguously from a seeded starting block.
As a result, sampling counts for the words of a source differ by at most one, and each shard splits
at most two documents.

Only built-in Spark functions are used. Large sources are spread across many shards, and only the
table with one row per source is processed in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cinetally.llm.corpus import SPACE, WORD, deduplicate_documents, texts, words
from cinetally.operators.joins import broadcast_if_small, null_safe_join
from cinetally.sources.scratch import materialize

MAX_SHARDS_PER_SOURCE = 65_536

# The block size is reduced so that the smallest target spans at least this many blocks.
MIN_BLOCKS_PER_SOURCE = 200


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using `default` for unlisted and null sources."""
    weight_map = create_map(*map(lit, chain(*weights.items()))).cast(
        "map<string, double>"
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(array(*map(lit, weights)), source_idx % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 128,
    shard_words: int = 131_072,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan for a mix of `budget` times the corpus word count.

    `weight` is an expression over `source` and `source_size`. The budget is split by weight, with
    each source capped at `max_epochs` times its size. Any excess is redistributed to the others.

    Returns `doc_id`, `source`, `size` (in words), `source_size`, the source's `target`, `spans`
    (the `first` word and word `count` of each sampled span) and `taken` (total words sampled). The
    result depends on the seed and the input rows, but not on their partitioning.

    Null is treated as its own source. Null or empty texts and sources without a positive weight are
    never sampled. Quotient ties go to the first source or shard. Duplicate rows count as one
    document.
    """
    if budget < 0 or min(max_epochs, block_words, shard_words) <= 0:
        raise ValueError(
            "budget must not be negative, and epochs, blocks and shards be positive"
        )
    sizes = deduplicate_documents(texts(docs, "source")).withColumn(
        "size", size(words("text"))
    )
    sizes = materialize(
        sizes.select("doc_id", "source", col("size").cast("long")), "sizes"
    )

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(sources.withColumn("weight", weight), budget, max_epochs)
    sources = materialize(_with_blocks(sources, block_words), "sources")

    shard_count = floor(col("source_size") / shard_words) + 1
    sharded_docs = (
        null_safe_join(
            sizes, broadcast_if_small(sources, sources.count()), ["source"], "inner"
        )
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .withColumn(
            "shard", pmod("draw", least(shard_count, lit(MAX_SHARDS_PER_SOURCE)))
        )
    )
    shard_keys = ["source_no", "shard"]
    shards = sharded_docs.groupBy(*shard_keys, "blocks").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = allocate_sainte_lague(
        shards, ["source_no"], "shard", "shard_size", col("blocks")
    )

    shard_window = Window.partitionBy(*shard_keys).orderBy("draw", "doc_id")
    return (
        sharded_docs.join(quotas.select(*shard_keys, "shard_size", "seats"), shard_keys)
        .withColumn("position", F.sum("size").over(shard_window) - col("size"))
        .withColumn("spans", _sampled_spans(max_epochs, seed))
        .withColumn(
            "taken", expr("aggregate(spans.count, 0L, (total, count) -> total + count)")
        )
        .select("doc_id", "source", "size", "source_size", "target", "spans", "taken")
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a plan from `plan_mix`, returning one row per sampled span with the columns of `docs`.

    A document sampled twice appears twice with the same ID. A partially sampled document contains
    only the sampled words.
    """
    rows = deduplicate_documents(docs).select("doc_id", struct("*").alias("row"))
    spans = plan.select("doc_id", "size", inline("spans"))
    spaced_words = regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0)
    span_words = F.slice(
        spaced_words, col("first").cast("int") + 1, col("count").cast("int")
    )
    is_full_doc = col("count") == col("size")
    text = when(is_full_doc, col("row.text")).otherwise(concat_ws("", span_words))
    mixed = rows.join(spans, "doc_id").select(
        col("row").withField("text", text).alias("row")
    )
    return mixed.select("row.*")


def allocate_sainte_lague(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight_col: str,
    total_seats: Column,
) -> DataFrame:
    """Add a `seats` column that apportions `total_seats` among the rows of each group by weight.

    Seats go to the highest quotients, weight / (2 * seat - 1). Instead of allocating iteratively,
    the final divisor is bounded from both sides. This fixes all but about two seats per row, so
    only the quotients between the bounds need to be ranked.
    """
    window = Window.partitionBy(*group_cols)
    share = coalesce(try_divide(weight_col, F.sum(weight_col).over(window)), lit(0.0))
    margin = count("*").over(window) / 2 + 1
    seat_bounds = df.withColumns(
        {
            "_certain": floor(share * greatest(total_seats - margin, lit(0)) + 0.5),
            "_possible": floor(share * (total_seats + margin) + 0.5),
        }
    ).withColumn("_open", total_seats - F.sum("_certain").over(window))

    seat = explode(sequence(col("_certain") + 1, col("_possible") + 1))
    quotient = col(weight_col) / (2 * col("_seat") - 1)
    is_allocated = row_number().over(window.orderBy(quotient.desc(), id_col)) <= col(
        "_open"
    )
    return (
        seat_bounds.withColumn("_seat", seat)
        .withColumn("_wins", is_allocated & (col(weight_col) > 0))
        .groupBy(*df.columns)
        .agg((F.max("_certain") + count_if("_wins")).alias("seats"))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's `target` word count by single-pass water-filling.

    Sources saturate in order of limit / weight. For each source, a candidate level (words per unit
    of weight) is computed assuming that exactly the preceding sources are saturated. Candidates
    never exceed the true level and the first unsaturated source attains it, so the maximum is used.
    """
    weight = when(col("weight") > 0, col("weight").cast("double"))
    limit = col("source_size") * float(max_epochs)
    all_rows = Window.partitionBy()
    saturation_order = Window.orderBy(asc_nulls_last(limit / weight), "source")
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    allocated = coalesce(F.sum(limit).over(preceding), lit(0.0))
    weight_left = F.sum(weight).over(all_rows) - coalesce(
        F.sum(weight).over(preceding), lit(0.0)
    )
    level = try_divide(
        F.sum("source_size").over(all_rows) * float(budget) - allocated, weight_left
    )
    target = least(limit, coalesce(weight * F.max("level").over(all_rows), lit(0.0)))
    return sources.withColumn("level", when(weight.isNotNull(), level)).select(
        "source",
        "source_size",
        target.alias("target"),
        row_number().over(Window.orderBy(asc_nulls_last("source"))).alias("source_no"),
    )


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add the common block size (`block`) and each source's allocated block count (`blocks`)."""
    all_rows = Window.partitionBy()
    min_target = F.min(nullif("target", lit(0.0))).over(all_rows)
    max_block_size = greatest(floor(min_target / MIN_BLOCKS_PER_SOURCE), lit(1))
    with_block_size = sources.withColumn(
        "block", least(max_block_size, lit(block_words))
    )
    total_blocks = F.round(F.sum("target").over(all_rows) / col("block"))
    allocated = allocate_sainte_lague(
        with_block_size, [], "source_no", "target", total_blocks
    )
    return allocated.withColumnRenamed("seats", "blocks")


def _sampled_spans(max_epochs: float, seed: int) -> Column:
    """Intersect a document with its shard's sampled range, once per pass over the shard."""
    shard_size = col("shard_size")
    block = col("block")
    shard_hash = xxhash64(lit(seed), "source", "shard")
    range_start = pmod(shard_hash, greatest(ceil(shard_size / block), lit(1))) * block
    range_end = range_start + least(
        col("seats") * block, floor(shard_size * float(max_epochs))
    )

    def get_span(epoch: int) -> Column:
        start, end = (
            least(
                greatest(bound - epoch * shard_size - col("position"), lit(0)),
                col("size"),
            )
            for bound in (range_start, range_end)
        )
        return struct(start.alias("first"), (end - start).alias("count"))

    spans = array(*map(get_span, range(math.ceil(max_epochs) + 1)))
    return F.filter(spans, lambda span: span["count"] > 0)
