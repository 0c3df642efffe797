"""Reports on activity over time, based on ratings with a plausible timestamp.

Every window here runs over rows pre-aggregated by month, week, day or half hour. Window size is
therefore bounded by the number of periods, regardless of how many ratings a user or movie has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    lit,
)

from cinetally.functions.periods import (
    has_plausible_time,
    month_label,
    rating_day,
    rating_month,
    rating_week,
)
from cinetally.functions.ratings import (
    has_both_ids,
    is_vote,
    mean_vote,
    summed_vote_totals,
    vote,
    vote_totals,
)
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import top_k
from cinetally.operators.sessions import number_sessions, span_bounds, time_slot
from cinetally.operators.shares import Shares
from cinetally.plans.views import drop_null_movie_ids
from cinetally.schemas import HIGHEST_STAR, LOWEST_STAR

# Maximum inactivity gap within a session, in seconds.
SESSION_GAP_SECONDS = 1800


def compute_monthly_activity(ratings: DataFrame) -> DataFrame:
    """Compute the row count, mean vote, and active, new and cumulative users per month."""
    is_new_user = col("userid").isNotNull() & (col("month") == col("first_month"))
    return (
        _aggregate_by_user_month(ratings)
        .groupBy("month")
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            count("userid").alias("active_users"),
            count_if(is_new_user).alias("new_users"),
            *summed_vote_totals(),
        )
        .select(
            month_label(col("month")).alias("rating_month"),
            "rating_rows",
            mean_vote(),
            "active_users",
            "new_users",
            F.sum("new_users").over(Window.orderBy("month")).alias("total_users"),
        )
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly cohort that is active `months_since` months later."""
    # Every cohort member is active in the first month, so peak active users equals cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("first_month"))
    return (
        _aggregate_by_user_month(ratings.filter(col("userid").isNotNull()))
        .groupBy("first_month", "month")
        .agg(count("*").alias("active_users"))
        .select(
            month_label(col("first_month")).alias("cohort_month"),
            (col("month") - col("first_month")).alias("months_since"),
            "active_users",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def movie_stats_history(ratings: DataFrame) -> DataFrame:
    """Compute each movie's monthly votes and its cumulative statistics as of month end."""
    cumulative_window = Window.partitionBy("movieid").orderBy("month")
    return (
        drop_null_movie_ids(ratings)
        .filter(is_vote() & has_plausible_time())
        .groupBy("movieid", rating_month().alias("month"))
        .agg(
            *vote_totals(),
            F.max("rating").alias("highest"),
            F.min("rating").alias("lowest"),
        )
        .select(
            "movieid",
            month_label(col("month")).alias("rating_month"),
            col("vote_count").alias("month_votes"),
            mean_vote().alias("month_avg"),
            F.sum("vote_count").over(cumulative_window).alias("vote_count"),
            F.max("highest").over(cumulative_window).alias("max_rating"),
            F.min("lowest").over(cumulative_window).alias("min_rating"),
            (
                F.sum("vote_sum").over(cumulative_window)
                / F.sum("vote_count").over(cumulative_window)
            ).alias("avg_rating"),
        )
    )


def rank_weekly_trending(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` movies by week-over-week growth in distinct raters."""

    def count_raters(shard: DataFrame) -> DataFrame:
        return shard.groupBy("movieid", "week").agg(
            count_distinct("userid").alias("raters")
        )

    ratings_with_week = ratings.filter(
        has_both_ids() & has_plausible_time()
    ).withColumn("week", rating_week())
    shards = Shares(ratings_with_week, "movieid", "week")
    prior_week_window = (
        Window.partitionBy("movieid").orderBy("week").rangeBetween(-7, -7)
    )
    trending = (
        shards.apply(count_raters, ratings_with_week)
        .repartition(shards.tasks, "movieid")
        .withColumn(
            "prior_raters", coalesce(F.sum("raters").over(prior_week_window), lit(0))
        )
        .withColumn("gain", col("raters") - col("prior_raters"))
        .filter(col("gain") > 0)
    )
    week_start = date_from_unix_date("week").alias("week_start")
    return top_k(trending, ["week"], [desc("gain"), "movieid"], top_n).select(
        week_start, "rank", "movieid", "raters", "prior_raters", "gain"
    )


def detect_rating_spikes(
    ratings: DataFrame,
    min_raters: int = 20,
    spike_factor: int = 5,
    baseline_days: int = 28,
) -> DataFrame:
    """Find days when a movie's raters reach `min_raters` and `spike_factor` times its baseline.

    The baseline is the mean daily rater count over the previous `baseline_days` days.
    `extreme_raters` counts users who gave the lowest or highest star, a sign of vote manipulation.
    """

    def count_raters(shard: DataFrame) -> DataFrame:
        return (
            shard.groupBy("movieid", "day", "userid")
            .agg(
                bool_or(col("rating").isin(LOWEST_STAR, HIGHEST_STAR)).alias("extreme")
            )
            .groupBy("movieid", "day")
            .agg(
                count("*").alias("raters"), count_if("extreme").alias("extreme_raters")
            )
        )

    votes = ratings.filter(has_both_ids() & is_vote() & has_plausible_time())
    votes = votes.withColumn("day", rating_day())
    shards = Shares(votes, "movieid", "day")
    raters = col("raters")
    baseline_window = (
        Window.partitionBy("movieid").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    rating_date = date_from_unix_date("day").alias("rating_date")
    return (
        shards.apply(count_raters, votes)
        .repartition(shards.tasks, "movieid")
        .withColumn(
            "prior_raters", coalesce(F.sum(raters).over(baseline_window), lit(0))
        )
        .filter(
            (raters >= min_raters)
            & (baseline_days * raters >= spike_factor * col("prior_raters"))
        )
        .select("movieid", rating_date, "raters", "prior_raters", "extreme_raters")
    )


def rating_sessions(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's ratings, splitting on gaps longer than `gap_seconds`."""
    timestamped = ratings.filter(col("userid").isNotNull() & has_plausible_time())
    events = timestamped.select("*", time_slot("rated_at", gap_seconds))
    bounds = span_bounds("rated_at", "rated_at")
    intervals = events.groupBy("userid", "slot").agg(*bounds)
    session_lookup = number_sessions(intervals, "userid", gap_seconds).select(
        "userid", "slot", "session_no"
    )
    return (
        skew_join(events, session_lookup, ["userid", "slot"])
        .groupBy("userid", "session_no")
        .agg(
            *bounds,
            count("*").alias("rating_rows"),
            count_distinct("movieid").alias("movie_count"),
            avg(vote()).alias("avg_rating"),
        )
    )


def _aggregate_by_user_month(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by user and `month`, and add each user's `first_month`."""
    return (
        ratings.filter(has_plausible_time())
        .groupBy("userid", rating_month().alias("month"))
        .agg(count("*").alias("rating_rows"), *vote_totals())
        .withColumn("first_month", F.min("month").over(Window.partitionBy("userid")))
    )
