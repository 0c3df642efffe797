"""Tests for the rating graph and user similarity jobs against reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from cinetally.affinity import queries, rating_graph
from cinetally.named_queries import with_shared_views
from cinetally.operators import graphs, joins
from cinetally.schemas import RATINGS
from tests.support import assert_rows, make_df, collect_sorted_rows, fetch_sql_rows

LINKS_SQL = "SELECT DISTINCT userid, movieid FROM {} WHERE userid IS NOT NULL AND movieid IS NOT NULL"


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for user, movie in edges:
        adjacency["user", user].add(("movie", movie))
        adjacency["movie", movie].add(("user", user))
    return adjacency


def expected_k_core(edges, k):
    adjacency = build_adjacency(edges)
    while low_degree_nodes := [node for node in adjacency if len(adjacency[node]) < k]:
        for neighbour in adjacency.pop(low_degree_nodes[0]):
            adjacency[neighbour].remove(low_degree_nodes[0])
    return [(*node, len(neighbours)) for node, neighbours in adjacency.items()]


def expected_components(edges):
    adjacency, rows = build_adjacency(edges), []
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - component
        sizes = Counter(kind for kind, _ in component)
        component_id = min(entity_id for kind, entity_id in component if kind == "user")
        rows += [
            (*node, component_id, sizes["user"], sizes["movie"]) for node in component
        ]
    return rows


def load_vote_lookups(data_dir):
    """Return the latest ratings as two nested dicts, keyed [user][movie] and [movie][user]."""
    by_user = defaultdict(dict)
    by_movie = defaultdict(dict)
    for user, movie, rating, _ in fetch_sql_rows(
        data_dir, with_shared_views("FROM latest_votes")
    ):
        by_user[user][movie] = by_movie[movie][user] = rating
    return by_user, by_movie


def make_ratings_df(spark, edges):
    return make_df(spark, [(user, movie, 3.0, None) for user, movie in edges], RATINGS)


def test_k_core(spark, data_dir):
    edges = fetch_sql_rows(data_dir, with_shared_views(LINKS_SQL.format("votes")))
    assert_rows(queries.dense_rating_core(spark, data_dir), expected_k_core(edges, 20))


def test_k_core_prunes_chain_iteratively(spark):
    cycle = [(0, 0), (0, -1), (-1, 0), (-1, -1)]
    edges = cycle + [
        (user, movie) for user in range(1, 7) for movie in (user - 1, user)
    ]
    core = rating_graph.k_core(make_ratings_df(spark, edges), min_links=2)
    assert_rows(core, expected_k_core(cycle, 2))


def test_connected_components(spark, data_dir):
    edges = fetch_sql_rows(data_dir, LINKS_SQL.format("ratings"))
    assert_rows(
        queries.rating_graph_components(spark, data_dir), expected_components(edges)
    )


def test_connected_components_of_long_chains(spark, monkeypatch, configure):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 300)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_users = random.Random(2).sample(range(1_000), 1_000)
    edges = [
        (user, i + offset) for i, user in enumerate(shuffled_users) for offset in (0, 1)
    ]
    edges += [
        (user, user + offset) for user in range(2_000, 3_000) for offset in (0, 1)
    ]
    assert_rows(
        rating_graph.find_components(make_ratings_df(spark, edges)),
        expected_components(edges),
    )


def test_similar_users(spark, data_dir):
    all_pairs_sql = f"""
        WITH sized AS (
            SELECT *, count(*) OVER (PARTITION BY userid) AS size FROM ({LINKS_SQL.format("ratings")})
            QUALIFY size >= 10)
        SELECT a.userid, b.userid, count(*), count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM sized a JOIN sized b ON a.movieid = b.movieid AND a.userid < b.userid
        GROUP BY a.userid, b.userid, a.size, b.size
        HAVING jaccard >= 0.6
    """
    true_pairs = set(fetch_sql_rows(data_dir, all_pairs_sql))
    actual = collect_sorted_rows(queries.find_similar_user_pairs(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.9 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[3] == 1} <= set(actual) <= true_pairs


@pytest.mark.parametrize("query", [queries.dense_rating_core])
def test_results_are_unchanged_without_broadcast_joins(
    spark, awkward_dir, configure, monkeypatch, query
):
    expected = query(spark, awkward_dir).collect()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_rows(query(spark, awkward_dir), expected)
