"""A persistent ledger of processed rating updates, used to deduplicate redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinetally.functions.periods import received_day
from cinetally.sources.filesystem import join_path, glob_paths
from cinetally.sources.tables import create_empty_table


class UpdateLedger:
    """Stores each update once, partitioned by batch `version` and the `day` it was received.

    A redelivery has the same `received_at` as the original, so deduplicating a batch scans only its
    own `day` partitions, regardless of age. Entries never expire and no state is held in memory.

    Deduplication only considers entries from earlier versions. A job writes to the ledger before
    committing its own table, so a failure between the two neither loses nor duplicates an update.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def unseen(self, updates_df: DataFrame, version: int) -> DataFrame:
        """Return the distinct updates that were not recorded before `version`."""
        distinct_df = updates_df.distinct()
        if not glob_paths(self._spark, self._path):
            return distinct_df
        # Safe to collect: there is at most one row per calendar day.
        days = [
            day for (day,) in updates_df.select(received_day()).distinct().collect()
        ]
        entries_df = self._entries(f"{{{','.join(map(str, days))}}}")
        seen_df = entries_df.filter(col("day").isin(days) & (col("version") < version))
        return distinct_df.join(seen_df.select("update_id"), "update_id", "left_anti")

    def admit(self, updates_df: DataFrame, version: int) -> DataFrame:
        """Overwrite the `version` partition with updates from `unseen` and read them back."""
        folder = join_path(self._path, f"version={version}")
        # Rebalance so that a small day partition gets one file and a large one is split over tasks.
        rebalanced_df = updates_df.withColumn("day", received_day()).hint(
            "rebalance", "day"
        )
        writer = rebalanced_df.write.partitionBy("day").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite")
        return self._spark.read.schema(self._schema).parquet(folder).drop("day")

    def read(self) -> DataFrame:
        """Read all recorded updates."""
        return self._entries("*").drop("version", "day")

    def _entries(self, day_pattern: str) -> DataFrame:
        schema = f"{self._schema}, version bigint, day int"
        folders = glob_paths(
            self._spark, join_path(self._path, "version=*", f"day={day_pattern}")
        )
        if not folders:
            return create_empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*folders)
        )
