"""Entry points that run the reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.reports import activity, audience, estimates, genres, movies
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import resolve_output_folder
from cinetally.sources.tables import read_table, read_tables, write_table


def top_movies_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three movies with titles and deviations from the movie average."""
    return movies.top_movies_with_titles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def most_favored_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raters who have each movie in their top three, including ties."""
    return movies.count_user_favorites(read_table(spark, data_dir, "ratings"))


def weighted_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by Bayesian average, which smooths means based on few votes."""
    return movies.rank_by_bayesian_average(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's star histogram, median and standard deviation."""
    return movies.compute_star_distribution(read_table(spark, data_dir, "ratings"))


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, vote statistics and most-rated movie per release year."""
    return movies.release_year_stats(*read_tables(spark, data_dir, "ratings", "movies"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, voter count and rating statistics per genre."""
    return genres.compute_genre_stats(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per genre among those with at least 20 votes."""
    return genres.top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def top_genres_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres by like count."""
    return genres.top_genres_per_user(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def occupation_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote count, mean vote and lift per occupation and genre."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "user_profiles")
    return genres.compute_occupation_affinity(*tables)


def users_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vote statistics for every user, with or without a profile."""
    return audience.users_with_stats(
        *read_tables(spark, data_dir, "ratings", "user_profiles")
    )


def demographic_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of vote count, voter count and mean vote by gender, age band and occupation."""
    return audience.build_demographic_cube(
        *read_tables(spark, data_dir, "ratings", "user_profiles")
    )


def top_movies_per_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per age band."""
    tables = read_tables(spark, data_dir, "ratings", "user_profiles", "movies")
    return audience.top_movies_per_age_band(*tables)


def gender_gap_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between women's and men's mean votes per movie, with its standard error."""
    return audience.compute_gender_gap(
        *read_tables(spark, data_dir, "ratings", "user_profiles")
    )


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, active users, new users and mean vote per month."""
    return activity.compute_monthly_activity(read_table(spark, data_dir, "ratings"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each monthly cohort of new raters."""
    return activity.cohort_retention(read_table(spark, data_dir, "ratings"))


def movie_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's cumulative statistics as of each month end."""
    return activity.movie_stats_history(read_table(spark, data_dir, "ratings"))


def weekly_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten movies by week-over-week growth in distinct raters."""
    return activity.rank_weekly_trending(read_table(spark, data_dir, "ratings"))


def vote_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a movie's rater count spiked above its recent baseline."""
    return activity.detect_rating_spikes(read_table(spark, data_dir, "ratings"))


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's ratings into sessions."""
    return activity.rating_sessions(read_table(spark, data_dir, "ratings"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of votes per user, votes per movie and movie averages."""
    return estimates.estimate_vote_percentiles(read_table(spark, data_dir, "ratings"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies that account for an estimated 0.5% or more of all ratings."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches and estimate distinct users and movies from the sketches alone."""
    sketches = estimates.monthly_sketches(read_table(spark, data_dir, "ratings"))
    stored_sketches = write_table(
        sketches,
        join_path(resolve_output_folder(spark, output_path), "monthly_sketches"),
    )
    return estimates.estimate_distinct_per_period(stored_sketches)
