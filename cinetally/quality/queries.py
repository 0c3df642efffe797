"""Entry points that run the data quality jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.quality import (
    accounts,
    catalog,
    duplicates,
    feed,
    profiles,
    quarantine,
    ratings,
)
from cinetally.sources.scratch import resolve_output_folder
from cinetally.sources.tables import read_table, read_tables


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the valid rating lines and return the quarantined ones with their rejection reasons."""
    lines = read_table(spark, data_dir, "rating_lines")
    return quarantine.load_ratings_strictly(
        lines, resolve_output_folder(spark, output_path)
    ).quarantine


def ratings_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the eight documented data quality rules for ratings."""
    return ratings.build_violation_report(
        *read_tables(spark, data_dir, "ratings", "movies", "user_profiles")
    )


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie."""
    return ratings.current_ratings(read_table(spark, data_dir, "ratings"))


def catalog_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List row-level catalog errors for editors to fix."""
    return catalog.catalog_issues(
        *read_tables(spark, data_dir, "movies", "genre_names")
    )


def catalog_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movie IDs missing from the catalog, and catalog movies with no ratings."""
    return catalog.find_coverage_gaps(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def clean_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user profiles with invalid values replaced by null."""
    return profiles.clean_profiles(read_table(spark, data_dir, "user_profiles"))


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies entered under multiple IDs and merge their votes."""
    return duplicates.merge_duplicates(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def title_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of catalog entries from the same year whose titles differ by one typo."""
    return duplicates.find_typo_pairs(read_table(spark, data_dir, "movies"))


def repeat_vote_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeat votes shift each movie's published average."""
    return ratings.repeat_vote_effect(read_table(spark, data_dir, "ratings"))


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with constant ratings, only extreme ratings, or excessive repeat votes."""
    return accounts.suspicious_accounts(read_table(spark, data_dir, "ratings"))


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time, late and duplicate updates per day."""
    return feed.feed_delays(read_table(spark, data_dir, "rating_updates"))


def rating_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of new ratings from the historical star, genre and age distributions."""
    table_names = ("ratings", "rating_updates", "movies", "user_profiles")
    return feed.compute_feed_drift(*read_tables(spark, data_dir, *table_names))
