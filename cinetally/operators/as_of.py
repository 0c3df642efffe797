"""An as-of join with linear cost, regardless of the number of rows and versions per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, struct, unix_seconds

from cinetally.operators.joins import skew_join, union_by_name


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Add a `version` struct with the latest version of each row's key at or before its `time_col`.

    `versions` holds `key`, the timestamp `time_col` and other columns, which break ties in column
    order. `version` is null for unmatched rows; null keys and timestamps never match.

    Only a key's distinct timestamps are sorted, and only within a time bucket. Versions from
    earlier buckets are carried forward by a window over one row per bucket.
    """
    version = struct(time_col, *versions.drop(key, time_col).columns).alias("version")
    timeline = (
        union_by_name(
            [df.select(key, time_col), versions.select(key, time_col, version)]
        )
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(F.max("version").alias("version"))
        .withColumn("_slot", floor(unix_seconds(time_col) / bucket_seconds))
    )
    preceding = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(key, "_slot")
        .agg(F.max("version").alias("version"))
        .select(key, "_slot", F.max("version").over(preceding).alias("_earlier"))
    )
    latest_in_bucket = F.max("version").over(
        Window.partitionBy(key, "_slot").orderBy(time_col)
    )
    latest = coalesce(latest_in_bucket, "_earlier").alias("version")
    as_of_versions = timeline.join(carried_forward, [key, "_slot"]).select(
        key, time_col, latest
    )
    return skew_join(df, as_of_versions, [key, time_col], "left")
