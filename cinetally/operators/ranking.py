"""Top-k selection and row numbering, per group or global, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from cinetally.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    skew_join,
    union_by_name,
)
from cinetally.sources.scratch import materialize

# Maximum number of rows of one group to sort in a single task.
MAX_GROUP_ROWS = 100_000

Order = Sequence[Column | str]


def top_n_rows(df: DataFrame, order_by: Order, n: int, position_col: str) -> DataFrame:
    """Return the first `n` rows in sort order, numbered from 1 in a leading `position_col`."""
    # Each task keeps its local top rows, and only the global top `n` end up in one partition.
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias(position_col), "*"
    )


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` that is unique per group.

    Spark applies a small `k` in every task before the shuffle, so even the largest group shuffles
    only `k` rows per task. A `k` too large for this pushdown falls back to `number_rows`.
    """
    pushdown_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(pushdown_threshold):
        top_df = number_rows(df, keys, order_by).filter(F.col("position") <= k)
        return top_df.select(*df.columns, F.col("position").cast("int").alias("rank"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.select("*", rank.alias("rank")).filter(F.col("rank") <= k)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_cols` of the greatest row for each key, plus any extra `aggregates`.

    Rows are compared column by column, with null lowest and NaN highest. Using an aggregate rather
    than a window reduces each key to one row per task before the shuffle.
    """
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_winner"), *aggregates
    )
    return max_df.select(
        *("_winner.*" if name == "_winner" else name for name in max_df.columns)
    )


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the `order_cols` of the least row per key, compared column by column, nulls last."""
    sort_key = [
        col for name in order_cols for col in (isnull(name).alias(f"_no_{name}"), name)
    ]
    min_df = df.groupBy(*keys).agg(F.min(struct(*sort_key)).alias("_least"))
    return min_df.select(*keys, *(f"_least.{name}" for name in order_cols))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Groups of up to `max_group_rows` rows use a plain window. Larger groups, or the whole table if
    there are no keys, are range-partitioned and numbered in parallel. Groups are counted eagerly
    and `df` is scanned several times, so it should be materialized.
    """
    if not keys:
        return _number_by_ranges(df, keys, order_by)
    # Groups are identified by hash. A collision only sends a small group down the large-group path.
    hashed = df.withColumn("_group", xxhash64(*keys))
    sizes = hashed.groupBy("_group").count()
    oversized = materialize(
        sizes.filter(F.col("count") > max_group_rows), "oversized-groups"
    )
    if oversized.isEmpty():
        return _number_whole_groups(df, keys, order_by)
    oversized = broadcast_if_small(oversized, oversized.count())
    small, large = (
        skew_join(hashed, oversized, "_group", how).drop("_group")
        for how in ("anti", "semi")
    )
    return union_by_name(
        [
            _number_whole_groups(small, keys, order_by),
            _number_by_ranges(large, keys, order_by),
        ]
    )


def _number_whole_groups(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        row_number().over(window).cast("long").alias("position"),
        count("*").over(unbounded_window).alias("group_size"),
    )


def _number_by_ranges(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Number a group's rows per range partition, offset by its row count in preceding ranges."""
    # The source partition id breaks ties, so many identical rows are split up as well. Spark picks
    # the range bounds by random sampling, so materialize the result before it is used twice.
    ranges = materialize(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "ranges",
    )
    # These windows process only one row per range.
    window = Window.partitionBy(*keys)
    preceding_rows = F.sum("_rows").over(window.orderBy("_range")) - F.col("_rows")
    offsets = (
        ranges.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .withColumn("_offset", preceding_rows + 1 - F.col("_first"))
        .withColumn("group_size", F.sum("_rows").over(window))
    )
    joined = null_safe_join(
        ranges, materialize(offsets, "offsets"), [*keys, "_range"], "left"
    )
    position = (F.col("_row") + F.col("_offset")).alias("position")
    return joined.select(*df.columns, position, "group_size")
