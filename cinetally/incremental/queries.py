"""Incremental jobs that run on a directory of input tables.

Each job initializes its table from historical data, then applies the archived changes. Tables are
written to `output_path`, or to a scratch directory if no path is given.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.incremental.catalog import Catalog, with_entry_as_of
from cinetally.incremental.current_ratings import (
    CurrentRatings,
    TopLists,
    diff_rankings,
)
from cinetally.incremental.monthly_ratings import MonthlyRatings
from cinetally.incremental.movie_stats import MovieStats
from cinetally.sources.archive import split_into_batches
from cinetally.sources.scratch import resolve_output_folder
from cinetally.sources.tables import read_tables


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert new and changed ratings into the current ratings table in batches."""
    ratings, updates = read_tables(spark, data_dir, "ratings", "rating_updates")
    current_ratings = CurrentRatings(spark, resolve_output_folder(spark, output_path))
    current_ratings.create(ratings)
    for batch in split_into_batches(updates):
        current_ratings.apply(batch)
    return current_ratings.read()


def refresh_movie_stats(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish movie statistics, then refresh them incrementally without rescanning the history."""
    ratings, movies, updates = read_tables(
        spark, data_dir, "ratings", "movies", "rating_updates"
    )
    stats = MovieStats(spark, resolve_output_folder(spark, output_path))
    stats.create(ratings)
    stats.publish(movies)
    for batch in split_into_batches(updates):
        stats.apply(batch)
    return stats.publish(movies)


def refresh_top_movies(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Refresh each user's top three movies and return the ranking rows that changed."""
    ratings, updates = read_tables(spark, data_dir, "ratings", "rating_updates")
    rankings = TopLists(spark, resolve_output_folder(spark, output_path))
    rankings.create(ratings)
    previous_snapshot = rankings.read()
    rankings.apply(updates)
    return diff_rankings(previous_snapshot, rankings.read())


def merge_catalog_edits(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the catalog table in batches."""
    movies, edits = read_tables(spark, data_dir, "movies", "movie_updates")
    catalog = Catalog(spark, resolve_output_folder(spark, output_path))
    catalog.create(movies)
    for batch in split_into_batches(edits):
        catalog.apply(batch)
    return catalog.read()


def ratings_with_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating update to its catalog entry as of the time the update was received."""
    tables = read_tables(spark, data_dir, "rating_updates", "movies", "movie_updates")
    return with_entry_as_of(*tables)


def backfill_monthly_ratings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Partition ratings by month, append new and late-arriving rows, and return monthly counts."""
    ratings, updates = read_tables(spark, data_dir, "ratings", "rating_updates")
    monthly_ratings = MonthlyRatings(spark, resolve_output_folder(spark, output_path))
    monthly_ratings.create(ratings)
    monthly_ratings.apply(updates)
    return monthly_ratings.summary()
