"""Movie statistics refreshed incrementally from new ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from cinetally.operators.joins import skew_join, union_by_name
from cinetally.plans.views import drop_null_movie_ids
from cinetally.schemas import RATING_UPDATES
from cinetally.sources.filesystem import join_path
from cinetally.sources.keyed_table import KeyedTable
from cinetally.sources.ledger import UpdateLedger
from cinetally.sources.tables import write_table

TOTALS_SCHEMA = "movieid bigint, rating_count bigint, rating_sum double, max_rating float, min_rating float"


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Compute the count, sum, maximum and minimum of each movie's non-null ratings."""
    return (
        drop_null_movie_ids(ratings)
        .groupBy("movieid")
        .agg(
            count("rating").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.max("rating").alias("max_rating"),
            F.min("rating").alias("min_rating"),
        )
    )


def published_columns() -> list[Column | str]:
    """Return the output columns for the catalog left-joined to `rating_totals`."""
    rating_count = coalesce("rating_count", lit(0)).alias("rating_count")
    avg_rating = try_divide("rating_sum", "rating_count").alias("avg_rating")
    return [
        "movieid",
        "title",
        "genres",
        rating_count,
        "max_rating",
        "min_rating",
        avg_rating,
    ]


class MovieStats:
    """Running totals per movie, used to publish the enriched catalog.

    Incrementing totals is not idempotent, so a ledger records the updates applied in each version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._totals = KeyedTable(
            spark, join_path(path, "totals"), TOTALS_SCHEMA, ["movieid"]
        )
        self._ledger = UpdateLedger(
            spark, join_path(path, "ledger"), RATING_UPDATES.toDDL()
        )

    def create(self, ratings: DataFrame) -> None:
        """Initialize the totals from the rating history, which is never rescanned."""
        self._totals.create(rating_totals(ratings))

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch into the totals, skipping any `update_id` that was already processed."""
        version = self._totals.version() + 1
        deltas = rating_totals(
            self._ledger.admit(self._ledger.unseen(updates, version), version)
        )
        merged = (
            union_by_name([self._totals.rows_for(deltas), deltas])
            .groupBy("movieid")
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("rating_sum").alias("rating_sum"),
                F.max("max_rating").alias("max_rating"),
                F.min("min_rating").alias("min_rating"),
            )
        )
        self._totals.upsert(merged, version)

    def read(self) -> DataFrame:
        """Return the cumulative `rating_totals` for the history and all applied batches."""
        return self._totals.read()

    def publish(self, movies: DataFrame) -> DataFrame:
        """Overwrite `movies_with_stats` with every catalog row and its rating statistics."""
        enriched = skew_join(movies, self.read(), "movieid", "left").select(
            *published_columns()
        )
        return write_table(enriched, join_path(self._path, "movies_with_stats"))
