"""Audience reports based on self-reported profiles, which have one row per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping_id,
    least,
    lit,
    sqrt,
    var_samp,
    when,
)

from cinetally.functions.ratings import (
    is_vote,
    mean_vote,
    rating_statistics,
    summed_vote_totals,
)
from cinetally.operators.joins import skew_join
from cinetally.plans.views import drop_null_movie_ids, aggregate_votes
from cinetally.reports.movies import get_top_rated_per_group
from cinetally.schemas import AGE_BANDS, DEMOGRAPHICS, GENDERS


def users_with_stats(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every user who has a profile or a rating, with their vote statistics."""
    vote_cols = {name: when(is_vote(), col(name)) for name in ("movieid", "rating")}
    stats = (
        ratings.filter(col("userid").isNotNull())
        .withColumns(vote_cols)
        .groupBy("userid")
        .agg(
            count("rating").alias("vote_count"),
            count_distinct("movieid").alias("movie_count"),
            *rating_statistics(),
        )
    )
    return (
        profiles.select("userid", lit(True).alias("has_profile"), *DEMOGRAPHICS)
        .join(stats, "userid", "full")
        .fillna({"has_profile": False, "vote_count": 0, "movie_count": 0})
    )


def build_demographic_cube(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a cube of vote count, voter count and mean vote over the demographic columns.

    `rolled_up` is the grouping ID bitmask (gender 4, age 2, occupation 1), which distinguishes
    subtotals from null values. Votes are pre-aggregated per user, so the cube expands one row per
    user rather than per vote, and a plain count gives the distinct voters.
    """
    return (
        aggregate_votes(ratings, "userid")
        .join(profiles, "userid", "left")
        .cube(*DEMOGRAPHICS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("userid").alias("user_count"),
            *summed_vote_totals(),
        )
        .select("rolled_up", *DEMOGRAPHICS, "vote_count", "user_count", mean_vote())
    )


def top_movies_per_age_band(
    ratings: DataFrame,
    profiles: DataFrame,
    movies: DataFrame,
    min_votes: int = 10,
    top_n: int = 10,
) -> DataFrame:
    """Return each age band's top-rated catalog movies with at least `min_votes` votes from it."""
    valid_profiles = profiles.filter(col("age").isin(*AGE_BANDS))
    totals = aggregate_votes(
        skew_join(ratings, valid_profiles, "userid"), "age", "movieid"
    )
    return get_top_rated_per_group(totals, movies, "age", min_votes, top_n)


def compute_gender_gap(
    ratings: DataFrame, profiles: DataFrame, min_votes: int = 10
) -> DataFrame:
    """Compute women's mean vote minus men's for each movie, with its standard error.

    Only movies with at least `min_votes` votes from each gender are included.
    """

    def build_gender_aggs(gender: str) -> list[Column]:
        rating = when(col("gender") == gender, col("rating"))
        agg_funcs = {"count": count, "avg": avg, "variance": var_samp}
        return [
            func(rating).alias(f"{gender.lower()}_{name}")
            for name, func in agg_funcs.items()
        ]

    votes = drop_null_movie_ids(ratings).filter(is_vote())
    std_error = sqrt(
        col("f_variance") / col("f_count") + col("m_variance") / col("m_count")
    )
    return (
        skew_join(votes, profiles.filter(col("gender").isin(*GENDERS)), "userid")
        .groupBy("movieid")
        .agg(*build_gender_aggs("F"), *build_gender_aggs("M"))
        .filter(least("f_count", "m_count") >= min_votes)
        .withColumns({"gap": col("f_avg") - col("m_avg"), "gap_error": std_error})
        .drop("f_variance", "m_variance")
    )
