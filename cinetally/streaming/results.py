"""Streaming versions of the batch job's two output tables. Late ratings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cinetally.incremental.movie_stats import (
    TOTALS_SCHEMA,
    published_columns,
    rating_totals,
)
from cinetally.operators.joins import skew_join, union_by_name
from cinetally.plans.derive import top_movies_per_user
from cinetally.sources.tables import create_empty_table
from cinetally.streaming.job import UpsertJob


class LiveMovieStats(UpsertJob):
    """Maintains rating statistics for every row in the movie catalog.

    Each row stores its movie's running totals, and a batch upserts only the movies rated in it.
    """

    schema = f"{TOTALS_SCHEMA}, title string, genres string"
    keys = ("movieid",)

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame) -> None:
        super().__init__(spark, path)
        self._movies = movies

    def read(self) -> DataFrame:
        return super().read().select(*published_columns())

    def _initial_rows(self) -> DataFrame:
        return union_by_name(
            [create_empty_table(self._spark, self.schema), self._movies]
        )

    def _reduce(self, batch_df: DataFrame, version: int) -> DataFrame:
        return rating_totals(batch_df)

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        batch_totals_df = changes_df.select("movieid", struct("*").alias("added"))
        return skew_join(
            self._table.rows_for(changes_df), batch_totals_df, "movieid"
        ).selectExpr(
            *("movieid", "title", "genres"),
            "zeroifnull(rating_count) + added.rating_count AS rating_count",
            "zeroifnull(rating_sum) + zeroifnull(added.rating_sum) AS rating_sum",
            "greatest(max_rating, added.max_rating) AS max_rating",
            "least(min_rating, added.min_rating) AS min_rating",
        )


class LiveTopMovies(UpsertJob):
    """Maintains each user's three highest ratings.

    The stored top three are the only state needed, since the overall top three must come from
    those rows or the new batch. Unlike per-user streaming state, this never sends all of a highly
    active user's new ratings to a single task.
    """

    schema = "userid bigint, movieid bigint, rating float, rated_at bigint, rank int"
    keys = ("userid",)

    def _reduce(self, batch_df: DataFrame, version: int) -> DataFrame:
        return top_movies_per_user(batch_df)

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return top_movies_per_user(
            union_by_name([self._table.rows_for(changes_df), changes_df]).drop("rank")
        )
