"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter

import pytest

from cinetally.named_queries import with_shared_views
from cinetally.reports import estimates, queries
from tests.support import fetch_sql_rows


def test_distinct_counts_per_period(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT userid), count(DISTINCT movieid)
        FROM (
            SELECT userid, movieid, unnest(['all', 'unknown']) AS period FROM ratings
            WHERE (rated_at > 0 AND rated_at < 4102444800) IS NOT TRUE
            UNION ALL
            SELECT userid, movieid,
                   unnest(['all', strftime(rating_date, '%Y'), strftime(rating_date, '%Y-%m')])
            FROM timed_ratings)
        GROUP BY period
    """
    exact_counts = {
        period: counts
        for period, *counts in fetch_sql_rows(data_dir, with_shared_views(exact_sql))
    }
    rows = queries.approx_distinct_raters(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(exact_counts)
    for period, row_count, *approx_counts in rows:
        assert row_count == exact_counts[period][0]
        assert approx_counts == pytest.approx(exact_counts[period][1:], rel=0.05, abs=2)


def test_percentiles(spark, data_dir):
    sql_by_measure = {
        "votes_per_user": "SELECT count(*) FROM votes WHERE userid IS NOT NULL GROUP BY userid",
        "votes_per_movie": "SELECT count(*) FROM votes WHERE movieid IS NOT NULL GROUP BY movieid",
        "movie_avg": "SELECT avg(rating) FROM votes WHERE movieid IS NOT NULL GROUP BY movieid",
    }
    rows = sorted(queries.approx_rating_quantiles(spark, data_dir).collect())
    for measure, statement in sql_by_measure.items():
        values = [
            value for (value,) in fetch_sql_rows(data_dir, with_shared_views(statement))
        ]
        actual = [row for row in rows if row.measure == measure]
        assert [row.pct for row in actual] == (
            list(estimates.PERCENTS) if values else []
        )
        assert [row.estimate for row in actual] == sorted(
            row.estimate for row in actual
        )
        for _, pct, population, estimate in actual:
            assert population == len(values)
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (pct + 0.5) / 100 * population + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (pct - 0.5) / 100 * population - 1
            )


def assert_heavy_hitters(actual, ratings):
    total = len(ratings)
    counts = Counter(key for row in ratings for key in zip(("user", "movie"), row))
    approx_counts = {(row.kind, row.entity_id): row.row_estimate for row in actual}
    assert len(approx_counts) == len(actual)
    assert all(row.total_rows == total and row.entity_id is not None for row in actual)
    heavy_hitters = {
        key
        for key, count in counts.items()
        if count >= total / 200 and key[1] is not None
    }
    assert heavy_hitters <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert counts[key] >= total / 250
        assert abs(estimate - counts[key]) <= total / 2000


def test_heavy_hitters(spark, data_dir):
    actual = queries.approx_heavy_hitters(spark, data_dir).collect()
    assert_heavy_hitters(
        actual, fetch_sql_rows(data_dir, "SELECT userid, movieid FROM ratings")
    )


@pytest.mark.parametrize("partitions", [3, 1_000])
def test_heavy_hitters_with_high_cardinality_ids(spark, partitions):
    ratings = spark.range(200_000, numPartitions=partitions).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1790 THEN -2 ELSE id END AS userid",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id >= 199000 THEN NULL ELSE id END AS movieid",
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitters(ratings).collect(), ratings.collect()
    )
