"""Tests that the audit checks accept valid output and detect each kind of corruption."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from cinetally.plans import audit
from cinetally.plans.publish import derive_tables, write_tables
from cinetally.schemas import MOVIES, RATINGS
from tests.support import NAN, assert_rows, make_df


@pytest.fixture
def tables(spark):
    rows = [(user, movie, float(movie), 0) for user in (1, 2) for movie in (1, 2, 3, 4)]
    ratings = make_df(spark, [*rows, (1, 5, NAN, None)], RATINGS)
    movies = make_df(
        spark, [(movie, f"Film {movie}", "Drama") for movie in range(1, 7)], MOVIES
    )
    return {"ratings": ratings, "movies": movies} | derive_tables(ratings, movies)


@pytest.mark.parametrize(
    ("name", "damage", "failing"),
    [
        ("movies", lambda df: df, []),
        ("movies_with_stats", lambda df: df.drop("min_rating"), ["stat_columns"]),
        ("movies_with_stats", lambda df: df.dropna(), ["movie_rows"]),
        ("top_movies_per_user", lambda df: df.filter("userid = 1"), ["user_coverage"]),
        ("top_movies_per_user", lambda df: df.union(df), ["top_bound"]),
    ],
)
def test_corruption_fails_only_the_corresponding_check(
    spark, tables, tmp_path, name, damage, failing
):
    write_tables(tables | {name: damage(tables[name])}, str(tmp_path))
    checks = audit.check_output(spark, str(tmp_path)).collect()
    assert len(checks) == 4
    assert [check.check_name for check in checks if not check.passed] == failing


def test_check_raises_on_missing_table(spark, tables, tmp_path):
    del tables["top_movies_per_user"]
    write_tables(tables, str(tmp_path))
    with pytest.raises(AnalysisException, match="top_movies_per_user"):
        audit.check_output(spark, str(tmp_path))


def test_preview_raises_on_missing_stats_column(spark, tables, tmp_path):
    tables["movies_with_stats"] = tables["movies_with_stats"].drop("avg_rating")
    write_tables(tables, str(tmp_path))
    with pytest.raises(AnalysisException, match="avg_rating"):
        audit.preview_output(spark, str(tmp_path))


def test_consistent_output_has_no_mismatches(tables):
    assert audit.find_mismatches(tables).isEmpty()


def test_detects_mismatches_when_row_counts_are_equal(tables):
    modified_rating = when((col("userid") == 2) & (col("movieid") == 3), 5).otherwise(
        col("rating")
    )
    tables["ratings"] = tables["ratings"].withColumn(
        "rating", modified_rating.cast("float")
    )
    tables["movies"] = tables["movies"].replace(6, 7, "movieid")
    assert_rows(
        audit.find_mismatches(tables),
        [
            ("movies_with_stats", 3, 2),
            ("movies_with_stats", 6, 3),
            ("movies_with_stats", 7, 3),
            ("top_movies_per_user", 2, 2),
        ],
    )


def test_control_totals_skip_nan(tables):
    assert_rows(
        audit.summarize_tables(tables),
        [
            ("ratings", 9, 5, 20),
            ("movies", 6, 6, None),
            ("movies_with_stats", 6, 6, 10),
            ("top_movies_per_user", 6, 4, 16),
        ],
    )
