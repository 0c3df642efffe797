"""Affinity queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.affinity import rating_graph, related_movies
from cinetally.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten similar movies for each movie by cosine similarity of ratings."""
    return related_movies.similar_movies(read_table(spark, data_dir, "ratings"))


def also_liked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 'also liked' association rules between movies, with confidence and lift."""
    return related_movies.also_liked_rules(read_table(spark, data_dir, "ratings"))


def recommend_from_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unrated movies per user, based on co-occurrence with their top three."""
    return related_movies.recommend_from_favorites(
        read_table(spark, data_dir, "ratings")
    )


def find_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose sets of rated movies have high Jaccard similarity."""
    return rating_graph.similar_users(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies in the k-core of the rating graph, with k = 20."""
    return rating_graph.k_core(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph."""
    return rating_graph.find_components(read_table(spark, data_dir, "ratings"))
