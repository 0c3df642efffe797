"""Data quality checks and deduplication for the ratings table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from cinetally.functions.periods import has_plausible_time
from cinetally.functions.ratings import (
    has_both_ids,
    is_vote,
    is_whole_star,
    mean_vote,
    summed_vote_totals,
    total,
    vote_totals,
)
from cinetally.operators.joins import union_by_name
from cinetally.operators.ranking import greatest_per_key
from cinetally.plans.derive import rating_stats
from cinetally.plans.views import RATING_KEY, get_catalog_movie_ids
from cinetally.schemas import RATINGS

# Minimum number of ratings per user, as documented by the data source.
MIN_RATINGS_PER_USER = 20


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, with the original `row_count`.

    Null timestamps count as oldest, and ties go to the highest rating. Ranges are not validated.
    """
    latest = greatest_per_key(
        ratings.filter(has_both_ids()),
        RATING_KEY,
        ["rated_at", "rating"],
        F.count("*").alias("row_count"),
    )
    return latest.select(*RATINGS.names, "row_count")


def repeat_vote_effect(ratings: DataFrame) -> DataFrame:
    """Compare the published and deduplicated mean ratings of each movie with repeat votes.

    `published_avg` includes every rating, as the batch job does; `shift` is its difference from
    `latest_avg`, the mean of each user's latest vote. `vote_avg` includes all votes with a userid,
    so its difference from `latest_avg`, `repeat_shift`, isolates the effect of repeat votes.
    """
    votes = ratings.filter(has_both_ids() & is_vote())
    published = rating_stats(ratings).select(
        "movieid", col("avg_rating").alias("published_avg")
    )
    return (
        greatest_per_key(votes, RATING_KEY, ["rated_at", "rating"], *vote_totals())
        .groupBy("movieid")
        .agg(
            *summed_vote_totals(),
            F.count("*").alias("voter_count"),
            avg("rating").alias("latest_avg"),
        )
        .filter(col("vote_count") > col("voter_count"))
        .join(published, "movieid")
        .withColumn("vote_avg", mean_vote())
        .select(
            "movieid",
            "vote_count",
            "voter_count",
            "published_avg",
            "vote_avg",
            "latest_avg",
        )
        .withColumn("shift", col("published_avg") - col("latest_avg"))
        .withColumn("repeat_shift", col("vote_avg") - col("latest_avg"))
    )


def build_violation_report(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the `violations` of each documented data quality rule for ratings.

    Rules are evaluated independently, and every duplicate row is counted. Rows are aggregated by ID
    before the lookups, so all join keys are unique.
    """
    row_count = col("count")
    has_null = reduce(or_, [col(name).isNull() for name in RATINGS.names])
    distinct_rows = ratings.groupBy(*RATINGS.names).count()
    pair_counts = distinct_rows.groupBy(*RATING_KEY).agg(
        F.sum(row_count).alias("count"), F.sum(row_count - 1).alias("copies")
    )
    row_rules = {
        "null_field": has_null,
        "not_whole_star": ~is_whole_star(),
        "bad_time": ~has_plausible_time(),
    }
    movie_counts = ratings.groupBy("movieid").agg(
        F.count("movieid").alias("count"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in row_rules.items()),
    )
    user_counts = ratings.filter(col("userid").isNotNull()).groupBy("userid").count()
    known_users = profiles.select("userid", lit(True).alias("known"))
    known_movies = get_catalog_movie_ids(movies).withColumn("known", lit(True))
    unmatched_count = when(col("known").isNull(), row_count)
    reports = [
        _count_violations(
            movie_counts.join(known_movies, "movieid", "left"),
            **{rule: col(rule) for rule in row_rules},
            unknown_movie=unmatched_count,
        ),
        _count_violations(
            pair_counts,
            repeated_row=col("copies"),
            repeated_pair=when(has_both_ids(), row_count - 1),
        ),
        _count_violations(
            user_counts.join(known_users, "userid", "left"),
            unknown_user=unmatched_count,
            under_20_ratings=(row_count < MIN_RATINGS_PER_USER).cast("int"),
        ),
    ]
    return union_by_name(reports).withColumn("passed", col("violations") == 0)


def _count_violations(df: DataFrame, **violation_counts: Column) -> DataFrame:
    """Sum the per-row violation counts over `df`, returning one row per rule."""
    totals = df.agg(
        *(total(count).alias(rule) for rule, count in violation_counts.items())
    )
    return totals.unpivot([], list(violation_counts), "rule_name", "violations")
