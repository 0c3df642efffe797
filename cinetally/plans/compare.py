"""Diff two published outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count_if,
    size,
    sort_array,
    struct,
    when,
)

from cinetally.operators.joins import union_with_labels
from cinetally.plans.audit import MEAN_TOLERANCE
from cinetally.plans.views import drop_null_movie_ids
from cinetally.sources.tables import open_table

_RUNS = ("old", "new")


def compare_outputs(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return the movies and users whose results were 'added', 'removed' or 'changed'. Read-only.

    Movie rows include the old and new mean rating; user rows include the old and new top movies.
    The comparison is null-safe, treats NaNs as equal, and ignores file layout and row order.
    """

    def read_both_runs(name: str) -> DataFrame:
        tables = (open_table(spark, path, name) for path in (old_path, new_path))
        return union_with_labels(dict(zip(_RUNS, tables)), "run")

    changes = {
        "movie": _changed_movies(read_both_runs("movies_with_stats")),
        "user": _changed_users(read_both_runs("top_movies_per_user")),
    }
    change_type = when(col("old_rows") == 0, "added").when(
        col("new_rows") == 0, "removed"
    )
    return union_with_labels(changes, "kind").select(
        *("kind", "entity_id"),
        change_type.otherwise("changed").alias("change"),
        *("old_avg", "new_avg", "old_top", "new_top"),
    )


def _changed_movies(movie_stats: DataFrame) -> DataFrame:
    """Find changed movies. Identical rows are counted per run, so duplicates are supported."""
    old, new = col("old_avg"), col("new_avg")
    same_mean = old.eqNullSafe(new) | (F.abs(old - new) <= MEAN_TOLERANCE).eqNullSafe(
        True
    )
    return (
        drop_null_movie_ids(movie_stats)
        .groupBy("movieid", "title", "genres", "max_rating", "min_rating")
        .agg(
            *_row_counts(),
            *(
                F.max(_value_for_run(run, "avg_rating")).alias(f"{run}_avg")
                for run in _RUNS
            ),
        )
        .groupBy(col("movieid").alias("entity_id"))
        .agg(
            bool_and(col("old_rows") == col("new_rows")).alias("same_rows"),
            *(
                F.max(name).alias(name)
                for name in ("old_rows", "new_rows", "old_avg", "new_avg")
            ),
        )
        .filter(~(col("same_rows") & same_mean))
    )


def _changed_users(top_movies: DataFrame) -> DataFrame:
    ranked_movie = struct("rank", "movieid", "rating", "rated_at")
    rankings = [
        sort_array(collect_list(_value_for_run(run, "place"))).alias(run)
        for run in _RUNS
    ]
    top_movie_ids = {
        f"{run}_top": when(size(run) > 0, col(run)["movieid"]) for run in _RUNS
    }
    return (
        top_movies.withColumn("place", ranked_movie)
        .groupBy(col("userid").alias("entity_id"))
        .agg(*_row_counts(), *rankings)
        .filter(col("old") != col("new"))
        .withColumns(top_movie_ids)
    )


def _row_counts() -> list[Column]:
    return [count_if(col("run") == run).alias(f"{run}_rows") for run in _RUNS]


def _value_for_run(run: str, column: str) -> Column:
    return when(col("run") == run, col(column))
