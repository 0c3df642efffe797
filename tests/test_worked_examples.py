"""Tests for reports and data quality checks on small edge-case inputs with hand-computed results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from cinetally.named_queries import named_queries
from tests.awkward_tables import SECONDS_PER_DAY, NEW_YEAR_EPOCH
from tests.support import NAN, assert_rows, write_tables

# `NEW_YEAR_EPOCH` is 00:00 UTC on Monday, 1 January 2024.
FEBRUARY = NEW_YEAR_EPOCH + 31 * SECONDS_PER_DAY
MARCH = NEW_YEAR_EPOCH + 60 * SECONDS_PER_DAY
WEEK = 7 * SECONDS_PER_DAY
YEAR_2100 = 4_102_444_800


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a named query on them."""
    return lambda query_name, **tables: named_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def votes(movie_id, rating, user_ids, timestamp=NEW_YEAR_EPOCH):
    return [(user_id, movie_id, rating, timestamp) for user_id in user_ids]


def profile(user_id, gender=None, age=None, occupation=None):
    return user_id, gender, age, occupation, None


def timestamp_at_offset(seconds):
    return datetime.fromtimestamp(NEW_YEAR_EPOCH, timezone.utc) + timedelta(
        seconds=seconds
    )


def test_top_movies_with_titles(run):
    ratings = [(1, 1, 5, 0), (1, 9, 4, 0), (1, 3, 3, 0), (1, 2, 3, 0), (None, 1, 0, 0)]
    movies = [(1, "b", None), (1, "B", None), (2, None, None), (3, "Cut", None)]
    assert_rows(
        run("top_movies_with_titles", ratings=ratings, movies=movies),
        [
            (1, 1, 1, 5, "B", 2.5, 2.5),
            (1, 2, 9, 4, None, None, None),
            (1, 3, 2, 3, None, 3, 0),
            (None, 1, 1, 0, "B", 2.5, -2.5),
        ],
    )


def test_most_favored_movies_includes_ties_for_third_place(run):
    ratings = [
        (1, movie_id, rating, 0) for movie_id, rating in enumerate([5, 4, 3, 3, 2], 1)
    ]
    ratings += [
        (2, movie_id, rating, 0)
        for movie_id, rating in [(1, 1), (2, 5), (2, 1), (3, 5), (6, 4)]
    ]
    assert_rows(
        run("most_favored_movies", ratings=ratings),
        [
            (1, 1, 1, 2, 0.5),
            (2, 2, 1, 2, 1),
            (3, 2, 1, 2, 1),
            (4, 1, 0, 1, 1),
            (6, 1, 0, 1, 1),
        ],
    )


def test_weighted_chart_is_limited_to_100_rows_despite_ties(run):
    ratings = [(1, movie_id, 4, 0) for movie_id in range(101)] + votes(
        None, 2, range(101)
    )
    movies = [(movie_id, None, None) for movie_id in range(102)]
    expected = [
        (movie_id + 1, movie_id, None, 1, 4, (4 + 25 * 3) / 26)
        for movie_id in range(100)
    ]
    assert_rows(run("weighted_movie_chart", ratings=ratings, movies=movies), expected)


def test_star_distribution(run):
    ratings = [(1, 1, rating, 0) for rating in (1, 1, 4, 4, 4.5, 6, None)] + [
        (1, 2, 5, 0)
    ]
    expected = [(1, 4, 2, 0, 0, 2, 0, 2.5, 1.5), (2, 1, 0, 0, 0, 0, 1, 5.0, 0.0)]
    assert_rows(run("movie_star_distribution", ratings=ratings), expected)


def test_release_year_statistics(run):
    titles = [
        (1, "A (1999)  "),
        (2, "B (2005)"),
        (2, "B (1999)"),
        (3, "C (1999) II"),
        (4, "(999)"),
    ]
    ratings = [(1, 2, 5, 0), (1, 1, 2, 0), (1, 2, 0, 0), (1, 9, 1, 0)]
    result_df = run(
        "release_year_stats", ratings=ratings, movies=[(*row, None) for row in titles]
    )
    assert_rows(result_df, [(1999, 2, 2, 3.5, 1), (None, 2, 0, None, None)])


def test_genre_statistics(run):
    movies = [
        (1, None, "A| A |"),
        (1, None, "A|a"),
        (2, None, "A|B"),
        (None, None, "C"),
    ]
    ratings = [(1, 1, 1, 0), (1, 1, 5, 0), (None, 1, 4.5, 0), (2, 1, 5.5, 0)]
    assert_rows(
        run("genre_rating_stats", ratings=ratings, movies=movies),
        [
            ("A", 2, 3, 1, 5, 1, 3.5),
            ("a", 1, 3, 1, 5, 1, 3.5),
            ("B", 1, 0, 0, None, None, None),
        ],
    )


def test_top_movies_per_genre_requires_twenty_votes(run):
    ratings = [row for movie_id in range(10) for row in votes(movie_id, 4, range(20))]
    ratings += votes(10, 4, range(21)) + votes(11, 5, range(19))
    movies = [(movie_id, None, "A") for movie_id in range(12)] * 2
    expected = [
        ("A", 1, 10, None, 21, 4),
        *(("A", n + 2, n, None, 20, 4) for n in range(9)),
    ]
    assert_rows(run("top_movies_per_genre", ratings=ratings, movies=movies), expected)


def test_top_genres_per_user(run):
    movies = [(1, None, "A|B|C|a|b"), (2, None, "A|Z"), (3, None, "b")]
    ratings = [
        (1, 1, 4, 0),
        (1, 2, 3.5, 0),
        (1, 3, 4, 0),
        (2, 2, 3.5, 0),
        (None, 1, 5, 0),
    ]
    expected = [(1, 1, "b", 2, 2, 4), (1, 2, "B", 1, 1, 4), (1, 3, "C", 1, 1, 4)]
    assert_rows(run("top_genres_per_user", ratings=ratings, movies=movies), expected)


def test_occupation_genre_affinity(run):
    result_df = run(
        "occupation_genre_affinity",
        ratings=[(1, 1, 5, 0), (2, 2, 1, 0), (2, 2, 2, 0), (3, 1, 5, 0), (4, 1, 5, 0)],
        movies=[(1, None, "A|B"), (2, None, "A")],
        user_profiles=[
            profile(user_id, occupation=code)
            for user_id, code in enumerate([0, 20, 21, -1], 1)
        ],
    )
    assert_rows(
        result_df,
        [(0, "A", 1, 5, 2 / 3), (0, "B", 1, 5, 2.0), (20, "A", 2, 1.5, 4 / 3)],
    )


def test_user_statistics(run):
    ratings = [
        (1, 1, 1, 0),
        (1, 1, 5, 0),
        (1, None, 3, 0),
        (2, 1, NAN, 0),
        (None, 1, 3, 0),
    ]
    profiles = [profile(1, "x", 2, 99), profile(3)]
    assert_rows(
        run("users_with_stats", ratings=ratings, user_profiles=profiles),
        [
            (1, True, "x", 2, 99, 3, 1, 5, 1, 3),
            (2, False, None, None, None, 0, 0, None, None, None),
            (3, True, None, None, None, 0, 0, None, None, None),
        ],
    )


def test_demographic_cube_distinguishes_null_values_from_subtotals(run):
    ratings = [(1, 1, 5, 0), (1, 2, 3, 0), (None, 1, 1, 0)]
    expected = [(grouping_id, "F", None, None, 2, 1, 4) for grouping_id in range(4)]
    expected += [(grouping_id, None, None, None, 1, 0, 1) for grouping_id in range(4)]
    expected += [
        (grouping_id, None, None, None, 3, 1, 3) for grouping_id in range(4, 8)
    ]
    cube_df = run(
        "demographic_rating_cube", ratings=ratings, user_profiles=[profile(1, "F")]
    )
    assert_rows(cube_df, expected)


def test_top_movies_per_age_band_requires_ten_votes_in_band(run):
    result_df = run(
        "top_movies_per_age_band",
        ratings=votes(1, 3, [1, 2] * 10)
        + votes(2, 5, [1] * 9 + [3])
        + votes(9, 5, [1] * 10),
        movies=[(1, "One", None), (2, "Two", None)],
        user_profiles=[profile(1, age=18), profile(2, age=19), profile(3, age=25)],
    )
    assert_rows(result_df, [(18, 1, 1, "One", 10, 3)])


def test_gender_gap_requires_ten_votes_per_gender(run):
    ratings = votes(1, 5, [1] * 5) + votes(1, 3, [1] * 5) + votes(1, 2, [2] * 10)
    ratings += votes(2, 4, [1] * 9 + [3] + [2] * 10)
    profiles = [profile(1, "F"), profile(2, "M"), profile(3, "f")]
    gaps_df = run("gender_gap_by_movie", ratings=ratings, user_profiles=profiles)
    assert_rows(gaps_df, [(1, 10, 4, 10, 2, 2, 1 / 3)])


def test_monthly_activity(run):
    ratings = [(1, 1, 4, FEBRUARY - 1), (1, 1, 9, FEBRUARY), (None, 1, None, FEBRUARY)]
    ratings += [(2, 1, 1, 0), (2, 1, 2, YEAR_2100 - 1), (3, 1, 1, YEAR_2100)]
    assert_rows(
        run("monthly_rating_activity", ratings=ratings),
        [
            ("2024-01", 1, 4, 1, 1, 1),
            ("2024-02", 2, None, 1, 0, 1),
            ("2099-12", 1, 2, 1, 1, 2),
        ],
    )


def test_cohort_retention_uses_calendar_months(run):
    ratings = votes(1, 3, [1, 2], NEW_YEAR_EPOCH - 1) + votes(
        None, None, [1, 1], NEW_YEAR_EPOCH
    )
    ratings += votes(1, 3, [2, 3], MARCH) + votes(1, 3, [3], 0)
    december_cohort = [
        ("2023-12", 0, 2, 2, 1),
        ("2023-12", 1, 1, 2, 0.5),
        ("2023-12", 3, 1, 2, 0.5),
    ]
    assert_rows(
        run("cohort_retention", ratings=ratings),
        [*december_cohort, ("2024-03", 0, 1, 1, 1)],
    )


def test_stats_history_weights_cumulative_average_by_vote_count(run):
    ratings = (
        votes(1, 5, [1], MARCH)
        + votes(1, 1, [1, 1, 1], FEBRUARY - 1)
        + votes(1, 3, [1], -1)
    )
    expected = [(1, "2024-01", 3, 1, 3, 1, 1, 1), (1, "2024-03", 1, 5, 4, 5, 1, 2)]
    assert_rows(run("movie_stats_history", ratings=ratings), expected)


def test_weekly_trends_treat_missing_week_as_zero(run):
    ratings = votes(1, 3, [1, 2, 2], NEW_YEAR_EPOCH - 1) + votes(
        1, 3, [1, 2, 3], NEW_YEAR_EPOCH
    )
    ratings += votes(1, 3, [4, 5, 6], NEW_YEAR_EPOCH + WEEK) + votes(
        1, None, [1], NEW_YEAR_EPOCH + 3 * WEEK
    )
    assert_rows(
        run("weekly_trending_movies", ratings=ratings),
        [
            (date(2023, 12, 25), 1, 1, 2, 0, 2),
            (date(2024, 1, 1), 1, 1, 3, 2, 1),
            (date(2024, 1, 22), 1, 1, 1, 0, 1),
        ],
    )


def test_vote_campaigns_require_twenty_raters_and_five_times_trailing_28_day_average(
    run,
):
    ratings = votes(3, 1, [0, *range(19)])
    for movie_id in (1, 2):
        ratings += votes(movie_id, 5, range(19)) + votes(movie_id, 2, [19])
        for days_ago in range(22, 29):
            ratings += votes(
                movie_id, 3, range(16), NEW_YEAR_EPOCH - days_ago * SECONDS_PER_DAY
            )
    ratings += votes(1, 3, [99], NEW_YEAR_EPOCH - 28 * SECONDS_PER_DAY - 1) + votes(
        2, 3, [99], NEW_YEAR_EPOCH - 1
    )
    assert_rows(
        run("vote_campaign_days", ratings=ratings), [(1, date(2024, 1, 1), 20, 112, 19)]
    )


def test_session_continues_after_gap_of_exactly_thirty_minutes(run):
    ratings = [
        (1, 1, 2, 100),
        (1, 1, 2, 100),
        (1, 2, 5, 1900),
        (1, None, 0, 3701),
        (1, 1, 1, 0),
    ]
    expected = [(1, 1, 100, 1900, 3, 2, 3), (1, 2, 3701, 3701, 1, 0, None)]
    assert_rows(run("rating_sessions", ratings=ratings), expected)


def test_rule_report(run):
    ratings = [(1, 1, 3, timestamp) for timestamp in range(20)] + [(2, 9, NAN, 5)] * 19
    ratings += [(None, None, None, YEAR_2100)]
    tables = {
        "movies": [(1, None, None)] * 2,
        "user_profiles": [profile(1), profile(2)],
    }
    violation_counts = {
        "null_field": 1,
        "not_whole_star": 19,
        "bad_time": 2,
        "unknown_movie": 19,
        "unknown_user": 0,
        "repeated_row": 18,
        "repeated_pair": 37,
        "under_20_ratings": 1,
    }
    expected = [(rule, count, count == 0) for rule, count in violation_counts.items()]
    assert_rows(run("ratings_rule_report", ratings=ratings, **tables), expected)


def test_current_ratings(run):
    ratings = [
        (1, 1, 5, None),
        (1, 1, None, -1),
        (1, 2, 5, 7),
        (1, 2, NAN, 7),
        (None, 1, 3, 9),
    ]
    assert_rows(
        run("current_ratings", ratings=ratings),
        [(1, 1, None, -1, 2), (1, 2, NAN, 7, 2)],
    )


def test_catalog_issues(run):
    movies = [
        (1, "A (1999) ", "X"),
        (None, " ", ""),
        (3, "C (99)", "X|X|"),
        (4, "(2000)", "x"),
    ]
    movies += [(2, "B (2000)", "X")] * 2
    assert_rows(
        run("catalog_issues", movies=movies, genre_names=[("X",)]).select(
            "movieid", "issue"
        ),
        [
            (None, "null_id"),
            (None, "no_title"),
            (None, "no_genres"),
            *[(2, "repeated_id")] * 2,
        ]
        + [
            (3, "no_year"),
            (3, "unknown_genre"),
            (3, "repeated_genre"),
            (4, "unknown_genre"),
        ],
    )


def test_coverage_gaps(run):
    ratings = [(1, 1, None, 0), (1, None, 3, 0), *votes(9, 3, [1, 1, None])]
    movies = [(movie_id, None, None) for movie_id in (1, 2, 2, None)]
    gaps_df = run("catalog_coverage_gaps", ratings=ratings, movies=movies)
    assert_rows(gaps_df, [(2, "unrated", 0, 2, 0), (9, "unlisted", 3, 0, 1)])


def test_profile_cleaning(run):
    profiles = [
        (1, " f ", 56, 20, " 00123-4567 "),
        (2, "", 57, 21, "00123-456"),
        profile(3),
    ]
    assert_rows(
        run("clean_user_profiles", user_profiles=profiles),
        [(1, "F", 56, 20, "00123", 0), (2, *[None] * 4, 4), (3, *[None] * 4, 0)],
    )


def test_merge_duplicate_movies(run):
    titles = [
        (5, " Été  X "),
        (2, "éTÉ x"),
        (2, "éTÉ x"),
        (3, "Ete X"),
        (6, " "),
        (7, ""),
    ]
    ratings = [(1, 2, 5, 0), (1, 5, 2, 0), (1, 5, 0, 0), (1, 3, 1, 0)]
    merged_df = run(
        "merge_duplicate_movies",
        ratings=ratings,
        movies=[(*row, None) for row in titles],
    )
    assert_rows(merged_df, [(2, 2, 2, 2, 3.5), (5, 2, 2, 2, 3.5)])


def test_repeat_vote_effect_uses_published_average_as_baseline(run):
    ratings = [(1, 1, 1, 1), (1, 1, 5, 2), (2, 1, 3, 1), (2, 1, 10, 2), (None, 1, 4, 1)]
    tables = {"ratings": [*ratings, (1, 2, 3, 1)], "movies": [(1, None, None)]}
    assert_rows(run("movies_with_stats", **tables).select("avg_rating"), [(4.6,)])
    assert_rows(
        run("repeat_vote_effect", **tables), [(1, 3, 2, 4.6, 3.0, 4.0, 0.6, -1.0)]
    )


def test_suspicious_account_detection_requires_twenty_votes(run):
    ratings = [(1, n, 3, 0) for n in range(20)] + [(2, n, 3, 0) for n in range(19)]
    ratings += [(3, n % 10, 1 + n % 2 * 4, 0) for n in range(20)]
    ratings += [(4, n % 11, 1 + n % 3, 0) for n in range(21)]
    expected = [
        (1, "same_stars", 20, 20),
        (3, "only_extremes", 20, 10),
        (3, "repeats", 20, 10),
    ]
    assert_rows(run("suspicious_accounts", ratings=ratings), expected)


def test_feed_delays(run):
    delays = [-1, 0, 3600, 3601, SECONDS_PER_DAY, SECONDS_PER_DAY + 1, NEW_YEAR_EPOCH]
    updates = [
        (update_id, 1, 1, 3, NEW_YEAR_EPOCH - delay, timestamp_at_offset(0.5))
        for update_id, delay in enumerate(delays)
    ]
    updates += [updates[0], (9, 1, 1, 3, None, timestamp_at_offset(-0.5))]
    assert_rows(
        run("feed_delays", rating_updates=updates),
        [
            (date(2024, 1, 1), 7, 1, 1, 2, 2, 1, 1),
            (date(2023, 12, 31), 1, 0, 0, 0, 0, 0, 1),
        ],
    )


def test_feed_drift(run):
    drift_df = run(
        "rating_feed_drift",
        ratings=[(1, 1, 5, 0), (1, 1, 4.5, 0)],
        rating_updates=[(1, 2, 1, 5, 0, timestamp_at_offset(0))] * 2,
        movies=[(1, None, "A|B")],
        user_profiles=[profile(1, age=25)],
    )
    expected = [
        *(("stars", "5", 1, 1, 0.5, 0.5), ("stars", None, 0, 0, 0.5, 0.5)),
        *(("age", "25", 0, 0, 1, 1), ("age", None, 1, 1, 0, 1)),
        *(("genre", "A", 1, 0.5, 0.5, 0), ("genre", "B", 1, 0.5, 0.5, 0)),
    ]
    assert_rows(drift_df, [(date(2024, 1, 1), *row) for row in expected])


def test_catalog_as_of_join_uses_microsecond_precision(run):
    movie_offsets = [
        (1, 9.999999),
        (1, 10),
        (1, SECONDS_PER_DAY - 1),
        (1, SECONDS_PER_DAY),
        (1, 9 * SECONDS_PER_DAY),
        (2, 10),
        (None, 10),
    ]
    rating_updates = [
        (update_id, 1, movie_id, 3, 0, timestamp_at_offset(offset))
        for update_id, (movie_id, offset) in enumerate(movie_offsets)
    ]
    movie_updates = [
        *(
            (7, 1, "Tie", "B", False, timestamp_at_offset(10)),
            (8, 1, "New", None, None, timestamp_at_offset(10)),
        ),
        *(
            (1, 1, "Gone", "C", True, timestamp_at_offset(SECONDS_PER_DAY)),
            (2, 1, None, "D", False, timestamp_at_offset(2 * SECONDS_PER_DAY)),
        ),
        (9, None, "Nobody", "E", False, timestamp_at_offset(0)),
    ]
    tables = {
        "movies": [(1, None, "A"), (1, "Old", None), (1, "Old", "Z")],
        "movie_updates": movie_updates,
    }
    as_of_df = run(
        "ratings_with_catalog_as_of", rating_updates=rating_updates * 2, **tables
    )
    assert_rows(
        as_of_df.select("update_id", "status", "title", "genres", "edit_id"),
        [
            (0, "original", "Old", "Z", None),
            *((update_id, "edited", "New", None, 8) for update_id in (1, 2)),
        ]
        + [(3, "withdrawn", None, None, 1), (4, "edited", None, "D", 2)]
        + [(update_id, "unlisted", None, None, None) for update_id in (5, 6)],
    )
