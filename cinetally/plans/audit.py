"""Validate a published output by checking that its four tables are consistent with each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnan, lit, struct, when

from cinetally.functions.ratings import STATISTICS
from cinetally.operators.joins import union_with_labels
from cinetally.operators.ranking import top_n_rows
from cinetally.plans.derive import TOP_MOVIES, movies_with_stats, top_movies_per_user
from cinetally.plans.publish import PUBLISHED_TABLES, Tables
from cinetally.plans.report import SHOWN_ROWS, show_samples
from cinetally.plans.views import drop_null_movie_ids, get_catalog_movie_ids
from cinetally.sources.tables import open_tables

# Absolute tolerance for comparing means, since floating-point sums depend on summation order.
MEAN_TOLERANCE = 1e-9

_COUNT_CHECKS = """
    WITH measured AS (
        SELECT (SELECT count(DISTINCT userid) FROM ratings) AS raters,
               (SELECT count(DISTINCT userid) FROM top_movies_per_user) AS ranked_users,
               (SELECT count(*) FROM top_movies_per_user) AS top_rows,
               (SELECT count(*) FROM movies) AS movie_rows,
               (SELECT count(*) FROM movies_with_stats) AS enriched_rows
    )
    SELECT stack(
        4,
        'stat_columns', bigint(:wanted), bigint(:found), :found = :wanted,
        'user_coverage', raters, ranked_users, ranked_users = raters,
        'top_bound', :top * raters, top_rows, top_rows <= :top * raters,
        'movie_rows', movie_rows, enriched_rows, enriched_rows = movie_rows
    ) AS (check_name, expected, actual, passed)
    FROM measured
"""


def open_output(spark: SparkSession, output_path: str) -> Tables:
    """Read the four published tables and register them as SQL views named after their folders."""
    return open_tables(spark, output_path, PUBLISHED_TABLES)


def check_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Preview the output's first movies and return `expected`, `actual` and `passed` per check.

    Failed checks are reported as rows; only a missing folder raises. Ratings with a null userid are
    ranked but not counted as a user, so they can fail 'top_bound', which flags the dirty input.
    """
    tables = open_output(spark, output_path)
    stat_columns = [
        name for name in STATISTICS if name in tables["movies_with_stats"].columns
    ]
    _show_first_movies(spark, tables, stat_columns)
    sql_params = {
        "wanted": len(STATISTICS),
        "found": len(stat_columns),
        "top": TOP_MOVIES,
    }
    return spark.sql(_COUNT_CHECKS, sql_params)


def preview_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Show and return the first movies with and without stats. All stat columns must exist."""
    tables = open_tables(spark, output_path, ["movies", "movies_with_stats"])
    return _show_first_movies(spark, tables, STATISTICS)


def summarize_tables(tables: Tables) -> DataFrame:
    """Compute control totals for comparing runs: row count, distinct movies and rating sum."""

    def compute_totals(df: DataFrame) -> DataFrame:
        measures = [
            col(name) for name in ("rating", "avg_rating") if name in df.columns
        ]
        measure = measures[0] if measures else lit(None).cast("double")
        return df.agg(
            count("*").alias("row_count"),
            count_distinct("movieid").alias("movie_count"),
            F.sum(when(~isnan(measure), measure)).alias("rating_sum"),
        )

    return union_with_labels(
        {name: compute_totals(df) for name, df in tables.items()}, "table_name"
    )


def find_mismatches(tables: Tables) -> DataFrame:
    """Recompute the results from the published inputs and return the movies and users that differ.

    After a partial run, the tables can come from different inputs and still pass every count
    check. `differences` is the number of mismatched statistics or ranks for each `entity_id`.
    """
    ratings = tables["ratings"]
    expected_stats = movies_with_stats(ratings, get_catalog_movie_ids(tables["movies"]))
    mismatches = {
        "movies_with_stats": _stat_mismatches(
            tables["movies_with_stats"], expected_stats
        ),
        "top_movies_per_user": _rank_mismatches(
            tables["top_movies_per_user"], top_movies_per_user(ratings)
        ),
    }
    return union_with_labels(mismatches, "table_name")


def _show_first_movies(
    spark: SparkSession, tables: Tables, stat_columns: Sequence[str]
) -> DataFrame:
    base_columns = ["movieid", "title", "genres"]
    view_columns = {
        "movies": base_columns,
        "movies_with_stats": [*base_columns, *stat_columns],
    }
    first_rows = {}
    for view, columns in view_columns.items():
        selected = spark.sql(f"SELECT {', '.join(columns)} FROM {view}")
        first_rows[view] = top_n_rows(selected, base_columns, SHOWN_ROWS, "row_no")
    previews = union_with_labels(first_rows, "table_name")
    show_samples(previews, "row_no", {view: tables[view] for view in view_columns})
    return previews


def _stat_mismatches(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Count mismatched statistics per movie. If a movie is missing on one side, all mismatch."""

    def pack_stats(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            col("movieid").alias("entity_id"), struct(*STATISTICS).alias(alias)
        )

    def flag_mismatch(statistic: str) -> Column:
        actual_stat = col("published")[statistic]
        expected_stat = col("implied")[statistic]
        tolerance = MEAN_TOLERANCE if statistic == "avg_rating" else 0
        is_match = actual_stat.eqNullSafe(expected_stat) | (
            F.abs(actual_stat - expected_stat) <= tolerance
        )
        on_both_sides = col("published").isNotNull() & col("implied").isNotNull()
        return F.max(when(on_both_sides & is_match, 0).otherwise(1))

    return (
        pack_stats(drop_null_movie_ids(published), "published")
        .distinct()
        .join(pack_stats(expected, "implied"), "entity_id", "full")
        .groupBy("entity_id")
        .agg(sum(map(flag_mismatch, STATISTICS)).alias("differences"))
        .filter(col("differences") > 0)
    )


def _rank_mismatches(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Count mismatched ranks per user. Join keys and values use structs for null-safe equality."""

    def pack_ranks(df: DataFrame, alias: str) -> DataFrame:
        values = struct("movieid", "rating", "rated_at")
        return df.select(struct("userid", "rank").alias("place"), values.alias(alias))

    return (
        pack_ranks(published, "published")
        .join(pack_ranks(expected, "implied"), "place", "full")
        .filter(~col("published").eqNullSafe(col("implied")))
        .groupBy(col("place.userid").alias("entity_id"))
        .agg(count("*").cast("int").alias("differences"))
    )
