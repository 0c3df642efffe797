"""Structural analysis of the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from cinetally.functions.ratings import has_both_ids, is_vote
from cinetally.operators.graphs import bipartite_core, connected_components
from cinetally.operators.joins import skew_join, union_with_labels
from cinetally.operators.minhash import similar_sets
from cinetally.plans.views import links
from cinetally.sources.scratch import materialize


def similar_users(
    ratings: DataFrame, min_jaccard: float = 0.6, min_movies: int = 10
) -> DataFrame:
    """Find user pairs with similar sets of rated movies, such as duplicate accounts.

    Reported metrics are exact, but the MinHash candidate search misses about 1% of pairs at the
    threshold and fewer above it. Pairs with identical movie sets are always found.
    """
    edges = materialize(links(ratings).toDF("owner", "item"), "links")
    pairs = similar_sets(edges, min_jaccard, min_movies)
    return pairs.toDF("userid_a", "userid_b", "shared_movies", "jaccard")


def k_core(ratings: DataFrame, min_links: int = 20) -> DataFrame:
    """Return the k-core of valid ratings by repeatedly pruning nodes of degree < `min_links`."""
    core = bipartite_core(
        materialize(links(ratings.filter(is_vote())), "links"), min_links
    )
    node_type = when(col("side") == 0, "user").otherwise("movie")
    return core.select(node_type, "node", "degree").toDF(
        "kind", "entity_id", "core_links"
    )


def find_components(ratings: DataFrame) -> DataFrame:
    """Label each user and movie with its connected component's ID (minimum userid) and size.

    The graph is contracted first: each movie maps to its minimum userid, and each user to the
    minimum of those IDs across their movies. The search runs only on this much smaller graph.
    """
    edges = ratings.filter(has_both_ids())
    movies = materialize(
        edges.groupBy("movieid").agg(F.min("userid").alias("node")), "movies"
    )
    neighbors = skew_join(edges, movies, "movieid").select(
        "userid", col("node").alias("neighbour")
    )
    users = materialize(
        neighbors.groupBy("userid").agg(F.min("neighbour").alias("node")), "users"
    )
    components = connected_components(skew_join(neighbors, users, "userid"))

    nodes = {
        "user": users.toDF("entity_id", "node"),
        "movie": movies.toDF("entity_id", "node"),
    }
    labeled = skew_join(union_with_labels(nodes, "kind"), components, "node", "left")
    members = materialize(
        labeled.select(
            "kind", "entity_id", coalesce("component", "node").alias("component")
        ),
        "members",
    )
    is_user = col("kind") == "user"
    component_stats = members.groupBy("component").agg(
        F.min(when(is_user, col("entity_id"))).alias("island_id"),
        count_if(is_user).alias("island_users"),
        count_if(~is_user).alias("island_movies"),
    )
    return skew_join(members, component_stats, "component").drop("component")
