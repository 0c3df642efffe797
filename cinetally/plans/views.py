"""Cleaned views of the raw ratings and catalog, shared by the other packages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, trim

from cinetally.functions.ratings import has_both_ids, is_vote, vote_totals
from cinetally.functions.titles import split_genres
from cinetally.operators.ranking import greatest_per_key
from cinetally.operators.shares import Shares

RATING_KEY = ("userid", "movieid")


def links(ratings: DataFrame) -> DataFrame:
    """Return the distinct (userid, movieid) pairs where both IDs are non-null."""
    pairs = ratings.filter(has_both_ids()).select(*RATING_KEY)
    return Shares(pairs, *RATING_KEY).apply(lambda df: df.distinct(), pairs)


def latest_votes(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest vote per user and movie, breaking ties by highest rating."""
    return greatest_per_key(
        ratings.filter(has_both_ids() & is_vote()), RATING_KEY, ["rated_at", "rating"]
    )


def aggregate_votes(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `vote_count` and `vote_sum` for each group with votes, including duplicate votes."""
    return ratings.filter(is_vote()).groupBy(*keys).agg(*vote_totals())


def drop_null_movie_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null movieid."""
    return df.filter(col("movieid").isNotNull())


def get_catalog_movie_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct non-null movieids in the catalog."""
    return drop_null_movie_ids(movies).select("movieid").distinct()


def movie_titles(movies: DataFrame) -> DataFrame:
    """Return one `title` per catalog movie, taking the smallest by code point on conflict."""
    return (
        drop_null_movie_ids(movies)
        .groupBy("movieid")
        .agg(F.min("title").alias("title"))
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Explode all catalog rows into distinct (movieid, genre) pairs, trimmed and non-empty."""
    return (
        drop_null_movie_ids(movies)
        .select("movieid", explode(split_genres(col("genres"))).alias("piece"))
        .select("movieid", trim("piece").alias("genre"))
        .filter(col("genre") != "")
        .distinct()
    )
