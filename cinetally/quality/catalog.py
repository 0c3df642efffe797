"""Validate the manually entered catalog and cross-check it against the ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    trim,
    when,
)

from cinetally.functions.titles import split_genres, release_year
from cinetally.operators.joins import skew_join
from cinetally.plans.views import drop_null_movie_ids
from cinetally.schemas import MOVIES


def catalog_issues(movies: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Return one row per catalog row and `issue` for an editor to fix. Text is compared exactly."""
    title, genres = col("title"), col("genres")
    has_title = coalesce(trim(title), lit("")) != ""
    has_genres = coalesce(genres, lit("")) != ""
    genre_list = split_genres(genres)
    # The allowed genres are a short, fixed list, so they fit in a single array.
    allowed_genres = genre_names.agg(collect_set("genre")).scalar()
    rules = {
        "null_id": col("movieid").isNull(),
        "repeated_id": col("count").isNotNull(),
        "no_title": ~has_title,
        "no_year": has_title & release_year(title).isNull(),
        "no_genres": ~has_genres,
        "unknown_genre": has_genres
        & (size(array_except(genre_list, allowed_genres)) > 0),
        "repeated_genre": has_genres
        & (size(array_distinct(genre_list)) < size(genre_list)),
    }
    issues = array(*(when(condition, name) for name, condition in rules.items()))
    duplicate_ids = (
        drop_null_movie_ids(movies).groupBy("movieid").count().filter(col("count") > 1)
    )
    return (
        skew_join(movies, duplicate_ids, "movieid", "left")
        .select(*MOVIES.names, explode(issues).alias("issue"))
        .filter(col("issue").isNotNull())
    )


def find_coverage_gaps(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return row counts for movieids only in the ratings ('unlisted') or catalog ('unrated')."""
    rating_counts = (
        drop_null_movie_ids(ratings)
        .groupBy("movieid")
        .agg(
            count("*").alias("rating_rows"),
            count_distinct("userid").alias("user_count"),
        )
    )
    catalog_counts = (
        drop_null_movie_ids(movies)
        .groupBy("movieid")
        .agg(count("*").alias("catalog_rows"))
    )
    is_unlisted = col("catalog_rows").isNull()
    is_unrated = col("rating_rows").isNull()
    status = when(is_unlisted, "unlisted").otherwise("unrated").alias("status")
    return (
        rating_counts.join(catalog_counts, "movieid", "full")
        .filter(is_unlisted | is_unrated)
        .select("movieid", status, "rating_rows", "catalog_rows", "user_count")
        .fillna(0)
    )
