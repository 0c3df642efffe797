"""Join, union and repartitioning helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import IntegralType

# With a few numeric columns, this many rows make a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates skewed join keys in `df`.

    Adaptive query execution (AQE) broadcasts a side that it measures to be small, and otherwise
    splits a skewed partition over many tasks. However, it skips the split whenever the join shares
    its partitioning with an upstream or downstream aggregate or window, as a join with per-key
    totals does. Joining on a derived key avoids this by giving the join its own partitioning.

    The result has the columns of `df`, followed by the non-key columns of `other`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if len(keys) == 1 and isinstance(
        other.select(*keys).schema[0].dataType, IntegralType
    ):
        # Spark sorts and hashes a single integer much faster than two columns.
        key_exprs = [f"~`{keys[0]}`"]
    else:
        key_exprs = [f"`{key}`" for key in (*keys, keys[0])]
    join_keys = [f"_route_{index}" for index in range(len(key_exprs))]
    projection = [
        "*",
        *(f"{expr} AS {name}" for expr, name in zip(key_exprs, join_keys)),
    ]
    left = df.selectExpr(*projection)
    right = other.selectExpr(*projection).drop(*keys)
    return left.join(right, join_keys, how).drop(*join_keys)


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `skew_join`, but with null-safe equality, for which Spark derives its own keys."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{name}`" for key, name in aliases.items())
    joined = df.join(other.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of a few numeric columns if `row_count` is small enough.

    This avoids the shuffle write on the other side of the join, which still happens when AQE only
    discovers the size at runtime.
    """
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def repartition_for_fanout(
    df: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Hash-partition into at least the configured shuffle partition count before a fan-out step.

    AQE sizes tasks by input bytes, so it would allocate too few to a step that multiplies rows.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, adding a leading `label_col` with each row's source name."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
