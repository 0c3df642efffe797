"""Detect duplicate movies by exact and fuzzy title matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cinetally.functions.ratings import mean_vote, summed_vote_totals
from cinetally.functions.titles import normalized_title, release_year, strip_year
from cinetally.operators.joins import skew_join
from cinetally.operators.typos import one_edit_pairs
from cinetally.plans.views import movie_titles, aggregate_votes


def merge_duplicates(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movieid with a duplicate title, along with its group's vote count and mean.

    Matching ignores case and spacing, but not accents or the year. The smallest ID in each group
    is its `canonical_id`.
    """
    titles = _normalize_titles(movies)
    duplicate_groups = (
        titles.join(aggregate_votes(ratings, "movieid"), "movieid", "left")
        .groupBy("title")
        .agg(
            F.min("movieid").alias("canonical_id"),
            count("*").alias("entry_count"),
            *summed_vote_totals(),
        )
        .filter(col("entry_count") > 1)
    )
    return skew_join(titles, duplicate_groups, "title").select(
        "movieid", "canonical_id", "entry_count", "vote_count", mean_vote()
    )


def find_typo_pairs(movies: DataFrame) -> DataFrame:
    """Find all pairs of movies with the same release year and a title edit distance of one."""
    title = col("title")
    parsed_titles = _normalize_titles(movies).select(
        "movieid",
        release_year(title).alias("release_year"),
        strip_year(title).alias("name"),
    )
    candidates = parsed_titles.filter(
        col("release_year").isNotNull() & (col("name") != "")
    )
    return one_edit_pairs(candidates, key="movieid", text="name", group="release_year")


def _normalize_titles(movies: DataFrame) -> DataFrame:
    titles = movie_titles(movies).withColumn("title", normalized_title(col("title")))
    return titles.filter(col("title") != "")
