"""Load a full export into fact and dimension tables with unique keys, and reconcile row counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    when,
)

from cinetally.concurrency import in_parallel
from cinetally.functions.ratings import has_both_ids, is_whole_star
from cinetally.functions.titles import release_year
from cinetally.operators.joins import skew_join, union_by_name, union_with_labels
from cinetally.operators.ranking import greatest_per_key, least_per_key
from cinetally.plans.load import EXPORT_FILES
from cinetally.plans.publish import Tables, write_tables
from cinetally.plans.views import RATING_KEY, movie_genres
from cinetally.sources.delimited import parse_lines, read_lines
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import ScratchTables
from cinetally.sources.tables import logging_failure

logger = logging.getLogger(__name__)


def publish_warehouse(
    spark: SparkSession, input_path: str, output_path: str, encoding: str = "UTF-8"
) -> Tables:
    """Overwrite `ratings`, `movies`, `users`, `movie_genres`, `quarantine` and `account`.

    Records with a null ID and ratings that aren't whole stars are quarantined. Deduplication keeps
    the latest rating per user and movie, and the first dimension record per ID in sort order. IDs
    found only in the ratings get a null-filled dimension row to preserve referential integrity.
    `account` holds the kept, superseded and rejected record counts per file.
    """
    with ScratchTables(spark) as scratch:

        def read_and_validate(name: str) -> DataFrame:
            with logging_failure("read", name):
                lines = read_lines(
                    spark, join_path(input_path, f"{name}.dat"), encoding
                )
                return scratch.table(
                    _validate_records(parse_lines(lines, EXPORT_FILES[name]), name),
                    name,
                )

        staged = dict(
            zip(EXPORT_FILES, in_parallel(spark, read_and_validate, EXPORT_FILES))
        )
        valid = {
            name: records.filter("reason IS NULL").select(*EXPORT_FILES[name].names)
            for name, records in staged.items()
        }
        latest_ratings = greatest_per_key(
            valid["ratings"], RATING_KEY, ["rated_at", "rating"]
        )
        rejected = union_with_labels(staged, "file").filter("reason IS NOT NULL")
        tables = {
            "ratings": latest_ratings.select(*valid["ratings"].columns),
            "quarantine": rejected.select("file", "reason", "raw_line"),
        }
        tables = write_tables(tables, output_path)

        movies = _entries(valid["movies"], tables["ratings"], "listed")
        dimensions = {
            "movies": movies.withColumn("release_year", release_year(col("title"))),
            "users": _entries(valid["users"], tables["ratings"], "has_profile"),
        }
        tables |= write_tables(dimensions, output_path)
        derived = {
            "movie_genres": movie_genres(tables["movies"]),
            "account": _reconcile_row_counts(staged, tables),
        }
        tables |= write_tables(derived, output_path)
    for row in tables["account"].collect():
        logger.info("%s: %d records, %d kept, %d superseded, %d rejected", *row)
    return tables


def denormalize_ratings(tables: Tables) -> DataFrame:
    """Join each warehouse rating to its movie, the movie's sorted genres, and its user."""
    genres = (
        tables["movie_genres"]
        .groupBy("movieid")
        .agg(collect_list("genre").alias("names"))
    )
    sorted_genres = sort_array(coalesce("names", array())).alias("genres")
    movies = tables["movies"].join(genres, "movieid", "left")
    movies = movies.select("movieid", "listed", "title", "release_year", sorted_genres)
    return skew_join(
        skew_join(tables["ratings"], movies, "movieid"), tables["users"], "userid"
    )


def _validate_records(records: DataFrame, name: str) -> DataFrame:
    """Add a rejection `reason` (null if valid) and keep `raw_line` only for rejected records."""
    if name == "ratings":
        is_valid_rating = is_whole_star().eqNullSafe(True)
        reason = when(~has_both_ids(), "null_id").when(
            ~is_valid_rating, "not_whole_star"
        )
    else:
        reason = when(col(EXPORT_FILES[name].names[0]).isNull(), "null_id")
    raw_line = when(reason.isNotNull(), col("raw_line"))
    return records.withColumns({"reason": reason, "raw_line": raw_line}).drop("defect")


def _entries(records: DataFrame, ratings: DataFrame, flag_column: str) -> DataFrame:
    """Build one dimension row per ID in either input. `flag_column` marks IDs in `records`."""
    key, *attributes = records.columns
    deduplicated = least_per_key(records, [key], attributes).withColumn(
        flag_column, lit(True)
    )
    dimension = deduplicated.join(ratings.select(key).distinct(), key, "full")
    return dimension.select(
        key, col(flag_column).isNotNull().alias(flag_column), *attributes
    )


def _reconcile_row_counts(staged: Tables, tables: Tables) -> DataFrame:
    loaded = {
        "ratings": tables["ratings"],
        "movies": tables["movies"].filter("listed"),
        "users": tables["users"].filter("has_profile"),
    }
    return union_by_name(
        records.agg(count("*").alias("records"), count("reason").alias("rejected"))
        .withColumn("kept", loaded[name].agg(count("*")).scalar())
        .withColumn("superseded", col("records") - col("kept") - col("rejected"))
        .select(lit(name).alias("file"), "records", "kept", "superseded", "rejected")
        for name, records in staged.items()
    )
