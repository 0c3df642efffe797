"""Named queries that train and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.models import (
    audiences,
    genre_suggestions,
    newcomers,
    recommender,
)
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import resolve_output_folder
from cinetally.sources.tables import read_table, read_tables


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen catalogue movies per user, evaluated against their later ratings."""
    return recommender.recommend_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def predict_likes_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict like probabilities for new users from their profiles and other users' ratings."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "user_profiles")
    return newcomers.predict_cold_start_likes(*tables)


def cluster_user_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six audiences by the mix of genres they rate."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "genre_names")
    return audiences.cluster_user_tastes(*tables)


def suggest_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for each movie based on its raters, to fill in and validate manual labels."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "genre_names")
    return genre_suggestions.suggest_genres(*tables)
