"""Bin-pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The packing patterns chosen for it become a
small slot table, and the n-th piece of each length is assigned to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from cinetally.llm.packing_patterns import Pattern, choose_patterns
from cinetally.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Every `length` must be between 1 and `capacity`. Sequences are numbered from 0 and filled
    contiguously from offset 0. The seed determines how pieces of equal length are assigned to
    sequences. Duplicate rows are packed separately. Existing `sequence_id` and `offset` columns are
    replaced.
    """
    spark = pieces.sparkSession
    # Most pieces may share one length, so rank them in buckets to avoid a skewed partition.
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    df = materialize(df.select("row", "row.length"), "pieces")
    demand = dict(df.groupBy("length").count().limit(capacity + 1).collect())
    if not demand.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    df = df.withColumn("draw", xxhash64(lit(seed), "row"))
    # Each bucket (`lane`) is a contiguous hash range, so the bucket count cannot affect the result.
    df = df.withColumn("lane", shiftright(shiftright("draw", 32) * n_buckets, 32))
    cum_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        df.groupBy("length", "lane")
        .count()
        .withColumn("start", cum_count - col("count"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    ranked = df.join(offsets, ["length", "lane"]).withColumn(
        "rank", col("start") + local_rank
    )

    slots = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _slots(choose_patterns(demand, capacity))
    ]
    schema = pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    slots = spark.createDataFrame(pa.Table.from_pylist(slots, schema))
    return (
        ranked.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed `token_pieces` by `sequence_id` into `doc_ids`, `offsets` and joined `ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", "parts.doc_id", "parts.offset", token_ids)
        .toDF("sequence_id", "doc_ids", "offsets", "ids")
    )


def _slots(patterns: dict[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per (pattern, length), covering every sequence that uses the pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, copies in patterns.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * copies
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += copies
