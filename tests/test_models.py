"""Tests for model output completeness, accuracy on held-out data and data leakage."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, mode, when

from cinetally.models import queries
from cinetally.models.genre_space import hashed_genre_mixes
from cinetally.models.genre_suggestions import suggest_genres
from cinetally.models.newcomers import predict_cold_start_likes
from cinetally.named_queries import with_shared_views
from cinetally.plans.views import latest_votes
from cinetally.schemas import MOVIES
from cinetally.sources.tables import read_table, read_tables
from tests.support import assert_rows, make_df, collect_sorted_rows, fetch_sql_rows

TRAIN_TEST_SPLIT_SQL = """
    SELECT userid, movieid, rating,
           row_number() OVER (PARTITION BY userid ORDER BY rated_at DESC NULLS LAST, movieid DESC)
               <= count(*) OVER (PARTITION BY userid) // 5 AS held_out
    FROM latest_votes
"""
NEW_USER_VOTES_SQL = """
    SELECT userid, movieid, rating >= 4 FROM latest_votes SEMI JOIN (
        SELECT userid FROM latest_votes GROUP BY userid
        QUALIFY row_number() OVER (ORDER BY min(rated_at) DESC NULLS LAST, userid DESC)
            <= count(*) OVER () // 5) USING (userid)
"""


@pytest.fixture
def reported(caplog):
    """Return a function that gets the args of the first log record with a given message prefix."""
    caplog.set_level(logging.INFO, "cinetally")
    return lambda prefix: next(
        record.args for record in caplog.records if record.msg.startswith(prefix)
    )


def select(data_dir, statement):
    return fetch_sql_rows(data_dir, with_shared_views(statement))


def load_train_test_split(data_dir):
    rows = select(data_dir, TRAIN_TEST_SPLIT_SQL)
    return [
        [row[:3] for row in rows if row[3] == is_held_out]
        for is_held_out in (False, True)
    ]


def load_labels(data_dir):
    labels = defaultdict(set)
    for movie, genre in select(
        data_dir, "FROM movie_genres SEMI JOIN genre_names USING (genre)"
    ):
        labels[movie].add(genre)
    return labels


def invert_ratings(spark, ratings, pairs):
    """Return the latest votes, inverting the ratings of the given (userid, movieid) pairs."""
    rows = [(user, movie, 6.0) for user, movie, _ in pairs]
    pairs_to_invert = make_df(spark, rows, "userid long, movieid long, six float")
    votes = latest_votes(ratings).join(pairs_to_invert, ["userid", "movieid"], "left")
    return votes.withColumn("rating", expr("coalesce(six - rating, rating)")).drop(
        "six"
    )


def assert_values_close(first, second, column):
    first, second = (
        collect_sorted_rows(df.select("userid", "movieid", column))
        for df in (first, second)
    )
    np.testing.assert_allclose(
        [row[2] for row in first], [row[2] for row in second], atol=1e-4
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.recommend_movies,
        queries.predict_likes_for_new_users,
        queries.cluster_user_tastes,
        queries.suggest_movie_genres,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, data_dir, reported
):
    training, held_out = load_train_test_split(data_dir)
    catalog_ids = {movie for movie, _ in select(data_dir, "FROM movie_titles")}
    rater_counts = Counter(movie for _, movie, _ in training if movie in catalog_ids)
    most_rated = sorted(rater_counts, key=lambda movie: (-rater_counts[movie], movie))
    seen = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, movie, _ in training:
        seen[user].add(movie)
    rows = sorted(queries.recommend_movies(spark, data_dir).collect())
    for row in rows:
        recs_by_user[row.userid].append(row)

    assert set(recs_by_user) <= set(seen)
    baseline = set()
    for user in seen:
        unseen = [movie for movie in most_rated if movie not in seen[user]]
        baseline.update((user, movie) for movie in unseen[:10])
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, len(unseen[:10]) + 1)
        )
        assert len({row.movieid for row in recs_by_user[user]} & set(unseen)) == len(
            recs_by_user[user]
        )
        scores = [row.score for row in recs_by_user[user]]
        assert scores == sorted(scores, reverse=True) and all(
            0 < score <= 1 for score in scores
        )
    held_out_pairs = {row[:2] for row in held_out}
    hits = held_out_pairs & {(row.userid, row.movieid) for row in rows}
    assert reported("Held-out votes found") == (
        len(hits),
        len(held_out_pairs & baseline),
    )
    if len(seen) >= 1000:
        assert len(hits) > 1.2 * len(held_out_pairs & baseline)


def test_hashed_genre_mixes_reflect_every_genre_at_high_cardinality(spark):
    common_genres = "|".join(f"Common {i}" for i in range(20))
    movies = make_df(
        spark,
        [(movie, None, f"{common_genres}|Rare {movie}") for movie in range(300)],
        MOVIES,
    )
    links = spark.range(300).selectExpr("id AS userid", "id AS movieid")
    assert hashed_genre_mixes(links, movies).select("mix").distinct().count() == 300


def test_cold_start_predictions_rank_likes_above_other_votes(spark, sample_dir):
    # After a session uses an Observation, Spark cannot serialize a fitted regression model for tasks.
    spark.range(1).observe(Observation(), count("*")).collect()
    predictions = queries.predict_likes_for_new_users(spark, sample_dir)
    assert_rows(predictions.drop("probability"), select(sample_dir, NEW_USER_VOTES_SQL))
    votes = predictions.toPandas()
    positives = votes.liked.sum()
    negatives = (~votes.liked).sum()
    u_statistic = (
        votes.probability.rank()[votes.liked].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) > 0.68
    assert votes.probability.mean() == pytest.approx(votes.liked.mean(), abs=0.05)


def test_new_user_ratings_do_not_leak_into_predictions(spark, awkward_dir):
    ratings, *other_tables = read_tables(
        spark, awkward_dir, "ratings", "movies", "user_profiles"
    )
    new_user_votes = select(awkward_dir, NEW_USER_VOTES_SQL)
    predictions = predict_cold_start_likes(ratings, *other_tables)
    assert_rows(
        predictions.where("probability BETWEEN 0 AND 1").drop("probability"),
        new_user_votes,
    )
    after_inversion = predict_cold_start_likes(
        invert_ratings(spark, ratings, new_user_votes), *other_tables
    )
    assert_values_close(predictions, after_inversion, "probability")


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_user_clusters_have_lower_inertia_than_single_cluster(spark, data_dir):
    genre_counts_sql = """
        SELECT userid, genre, count(DISTINCT movieid)
        FROM ratings JOIN movie_genres USING (movieid) SEMI JOIN genre_names USING (genre)
        WHERE userid IS NOT NULL
        GROUP BY ALL
    """
    counts = (
        pd.DataFrame(select(data_dir, genre_counts_sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    mixes = counts.div(counts.sum(axis=1), axis=0)
    users = (
        queries.cluster_user_tastes(spark, data_dir)
        .toPandas()
        .set_index("userid")
        .sort_index()
    )
    assert list(users.mention_count.items()) == list(counts.sum(axis=1).items())
    assert set(users.cluster_id) == set(range(6))
    centroids = mixes.groupby(users.cluster_id).transform("mean")
    np.testing.assert_allclose(
        users.distance, ((mixes - centroids) ** 2).sum(axis=1), atol=1e-12
    )
    assert users.distance.sum() < 0.6 * ((mixes - mixes.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"], indirect=True)
def test_genre_suggestions_beat_most_frequent_genre_baseline(spark, data_dir):
    rater_counts_sql = """
        SELECT movieid, count(DISTINCT userid) AS raters FROM ratings
        WHERE movieid IS NOT NULL GROUP BY movieid HAVING raters >= 10
    """
    rows = queries.suggest_movie_genres(spark, data_dir).collect()
    labels = load_labels(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(select(data_dir, rater_counts_sql))
    assert {(row.suggested_genre,) for row in rows} <= set(
        select(data_dir, "FROM genre_names")
    )
    for movie, _, genre, agrees in rows:
        assert agrees == (genre in labels[movie] if labels[movie] else None)
    if len(rows) >= 500:
        baseline_hits = max(
            Counter(genre for row in rows for genre in labels[row.movieid]).values()
        )
        assert sum(row.agrees is True for row in rows) > 3 * baseline_hits


def test_movie_labels_do_not_leak_into_own_suggestion(spark, small_dir):
    ratings, movies, genre_names = read_tables(
        spark, small_dir, "ratings", "movies", "genre_names"
    )
    is_most_rated = (
        col("movieid") == ratings.agg(mode("movieid", deterministic=True)).first()[0]
    )
    suggestions = set()
    for genres in (None, "|".join(row.genre for row in genre_names.head(9))):
        relabelled = movies.withColumn(
            "genres", when(is_most_rated, genres).otherwise(col("genres"))
        )
        suggestions.add(
            suggest_genres(ratings, relabelled, genre_names)
            .where(is_most_rated)
            .first()[2]
        )
    assert len(suggestions) == 1
