"""Rating history stored as Parquet, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cinetally.functions.periods import month_label_or_unknown, rating_month
from cinetally.schemas import RATINGS
from cinetally.sources.filesystem import is_committed, mark_committed


class MonthlyRatings:
    """Ratings partitioned by the UTC month of `rated_at`, or 'unknown' for invalid timestamps.

    Updates are append-only, so existing files are never modified. Each appended row keeps its
    `update_id`, so the table itself tracks which updates were processed. A retry after a failure,
    even a partial write, appends only the missing rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def create(self, ratings: DataFrame) -> None:
        """Write the full rating history unless the table is already committed."""
        if not is_committed(self._spark, self._path):
            history = ratings.withColumn("update_id", lit(None).cast("long"))
            self._write(_with_month(history), "overwrite")
            mark_committed(self._spark, self._path)

    def apply(self, updates: DataFrame) -> None:
        """Append updates not already in the table, scanning only the affected partitions."""
        if not is_committed(self._spark, self._path):
            raise ValueError(f"{self._path} must be created first")
        incoming = _with_month(updates)
        # The valid date range bounds this collect. Literal month values enable partition pruning.
        months = [
            month for (month,) in incoming.select("rating_month").distinct().collect()
        ]
        existing_ids = (
            self.read().filter(col("rating_month").isin(months)).select("update_id")
        )
        new_updates = incoming.distinct().join(existing_ids, "update_id", "left_anti")
        self._write(new_updates.select(*incoming.columns), "append")

    def read(self) -> DataFrame:
        """Return all ratings with `update_id` (null for historical rows) and `rating_month`."""
        schema = f"{RATINGS.toDDL()}, update_id bigint, rating_month string"
        return self._spark.read.schema(schema).parquet(self._path)

    def summary(self) -> DataFrame:
        """Count total rows, rows added by updates, and distinct users per month."""
        return (
            self.read()
            .groupBy("rating_month")
            .agg(
                count("*").alias("row_count"),
                count("update_id").alias("added_rows"),
                count_distinct("userid").alias("user_count"),
            )
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        writer = df.hint("rebalance", "rating_month").write.partitionBy("rating_month")
        writer.option("partitionOverwriteMode", "static").parquet(self._path, mode=mode)


def _with_month(ratings: DataFrame) -> DataFrame:
    month = month_label_or_unknown(rating_month()).alias("rating_month")
    return ratings.select(*RATINGS.names, "update_id", month)
