"""Tests that incremental tables converge regardless of batching, ordering, replays or crashes."""

import pytest
from pyspark.sql.functions import lit, pmod, unix_seconds

from cinetally.incremental import queries
from cinetally.incremental.catalog import Catalog
from cinetally.incremental.current_ratings import (
    CurrentRatings,
    TopLists,
    diff_rankings,
)
from cinetally.incremental.monthly_ratings import MonthlyRatings
from cinetally.incremental.movie_stats import MovieStats
from cinetally.named_queries import get_reference_sql
from cinetally.sources.tables import read_tables, write_table
from tests.support import assert_matches_sql, list_data_files


def make_overlapping_batches(changes, key):
    """Split the changes into three overlapping batches, followed by a replay of the first."""
    bucket = pmod(key, lit(3))
    return [
        changes.filter(bucket.isin(bucket_ids))
        for bucket_ids in ([2], [1, 2], [0, 1], [2])
    ]


@pytest.mark.parametrize(
    "table", [CurrentRatings, TopLists, MovieStats, MonthlyRatings, Catalog]
)
def test_apply_raises_before_table_is_created(spark, small_dir, tmp_path, table):
    rating_updates, movie_updates = read_tables(
        spark, small_dir, "rating_updates", "movie_updates"
    )
    with pytest.raises(ValueError, match="must be created first"):
        table(spark, str(tmp_path)).apply(
            movie_updates if table is Catalog else rating_updates
        )
    assert not list_data_files(tmp_path)


def test_current_ratings(spark, awkward_dir, tmp_path):
    ratings, updates = read_tables(spark, awkward_dir, "ratings", "rating_updates")
    for batch in make_overlapping_batches(updates, "update_id"):
        current = CurrentRatings(spark, str(tmp_path))
        current.create(ratings)
        current.apply(batch)
    assert_matches_sql(
        current.read(), awkward_dir, get_reference_sql(queries.upsert_ratings)
    )


def test_catalog(spark, awkward_dir, tmp_path):
    movies, updates = read_tables(spark, awkward_dir, "movies", "movie_updates")
    catalog = Catalog(spark, str(tmp_path))
    catalog.create(movies)
    for batch in make_overlapping_batches(updates, unix_seconds("edited_at")):
        catalog.apply(batch)
    assert_matches_sql(
        catalog.read(), awkward_dir, get_reference_sql(queries.merge_catalog_edits)
    )


def test_movie_stats_refresh_does_not_reread_history(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    ratings, movies, updates = read_tables(
        spark, awkward_dir, "ratings", "movies", "rating_updates"
    )
    stats = MovieStats(spark, str(tmp_path / "stats"))
    stats.create(write_table(ratings, str(tmp_path / "history")))
    write_table(ratings.limit(0), str(tmp_path / "history"))
    with stop_at_commit():
        stats.apply(updates)
    for batch in make_overlapping_batches(updates, "update_id"):
        stats.apply(batch)
    assert_matches_sql(
        stats.publish(movies),
        awkward_dir,
        get_reference_sql(queries.refresh_movie_stats),
    )


def test_top_lists_recover_from_crash_between_commits(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    ratings, updates = read_tables(spark, awkward_dir, "ratings", "rating_updates")
    top_lists = TopLists(spark, str(tmp_path))
    top_lists.create(ratings)
    initial_rankings = top_lists.read()
    _, second_batch, third_batch, _ = make_overlapping_batches(updates, "update_id")
    top_lists.apply(second_batch)
    with stop_at_commit(number=2):
        top_lists.apply(third_batch)
    top_lists.apply(third_batch)
    changes = diff_rankings(initial_rankings, top_lists.read())
    assert_matches_sql(
        changes, awkward_dir, get_reference_sql(queries.refresh_top_movies)
    )


def test_backfill_is_append_only_and_idempotent(spark, awkward_dir, tmp_path):
    ratings, updates = read_tables(spark, awkward_dir, "ratings", "rating_updates")
    monthly = MonthlyRatings(spark, str(tmp_path))
    monthly.create(ratings)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(tmp_path)
    }
    partitions = {path.parent.name for path in initial_mtimes}
    assert {"rating_month=2023-12", "rating_month=unknown"} <= partitions

    for batch in make_overlapping_batches(updates, "update_id"):
        monthly.apply(batch)
    files_after_backfill = list_data_files(tmp_path)
    monthly.create(ratings)
    monthly.apply(updates)
    assert list_data_files(tmp_path) == files_after_backfill
    assert {path: path.stat().st_mtime_ns for path in initial_mtimes} == initial_mtimes
    assert_matches_sql(
        monthly.summary(),
        awkward_dir,
        get_reference_sql(queries.backfill_monthly_ratings),
    )
