"""Recommend to each user the unseen movies that their audience (cluster) is most likely to rate.

No user is scored against the whole catalogue. Movies are ranked once per audience, and a user who
has seen n movies needs only the top n + 10 to find ten unseen ones. The cost is therefore linear in
the number of votes, and the results are identical to exhaustive scoring.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from cinetally.concurrency import in_parallel
from cinetally.models.audiences import assign_clusters
from cinetally.models.genre_space import hashed_genre_mixes
from cinetally.models.holdout import hold_out_latest_votes
from cinetally.operators.joins import skew_join, union_by_name
from cinetally.operators.ranking import number_rows, top_k
from cinetally.plans.views import RATING_KEY, get_catalog_movie_ids
from cinetally.sources.scratch import materialize

# Pseudo-count of average users that smooths an audience's scores towards overall popularity.
PRIOR_USERS = 10

# Cluster id for users whose rated movies have no genres.
UNASSIGNED_CLUSTER = -1

logger = logging.getLogger(__name__)


def recommend_movies(
    ratings: DataFrame, movies: DataFrame, k: int = 10, num_clusters: int = 12
) -> DataFrame:
    """Train on each user's earlier votes and recommend the top `k` unseen catalogue movies.

    `score` is the estimated probability that a member of the user's audience rates the movie. Logs
    the number of hits on held-out votes for both the model and a popularity baseline.
    """
    training, held_out = hold_out_latest_votes(ratings)
    users = training.filter(col("position") == 1).select("userid")
    rater_counts = training.groupBy("movieid").agg(count("*").alias("raters"))
    candidates = materialize(
        rater_counts.join(get_catalog_movie_ids(movies), "movieid"), "candidates"
    )

    clustered = assign_clusters(hashed_genre_mixes(training, movies), num_clusters)
    audience = coalesce("cluster_id", lit(UNASSIGNED_CLUSTER)).alias("audience")
    members = materialize(
        users.join(clustered, "userid", "left").select("userid", audience), "users"
    )

    def recommend_and_evaluate(
        inputs: tuple[DataFrame, DataFrame],
    ) -> tuple[DataFrame, int]:
        recommendations = materialize(top_unseen_movies(*inputs, training, k), "lists")
        return (
            recommendations,
            held_out.join(recommendations, list(RATING_KEY), "left_semi").count(),
        )

    global_audience = lit(UNASSIGNED_CLUSTER).alias("audience")
    baseline_scores = candidates.select(
        global_audience, "movieid", col("raters").alias("score")
    )
    model_inputs = [
        (_audience_scores(training, members, candidates), members),
        (baseline_scores, users.select("userid", global_audience)),
    ]
    (recommendations, hits), (_, baseline_hits) = in_parallel(
        ratings.sparkSession, recommend_and_evaluate, model_inputs
    )
    logger.info(
        "Held-out votes found: model %d, most-rated lists %d", hits, baseline_hits
    )
    return recommendations


def top_unseen_movies(
    scores: DataFrame, members: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` unseen movies, ranked by their audience's scores.

    `scores` holds (audience, movieid, score) and `members` holds (userid, audience). `seen` must
    number each user's movies from 1 in `position`.
    """
    rankings = number_rows(
        materialize(scores, "scores"), ["audience"], [desc("score"), "movieid"]
    )
    top_ranks = members.withColumn("position", explode(sequence(lit(1), lit(k))))
    extra_ranks = skew_join(seen, members, "userid").select(
        *members.columns, (col("position") + k).alias("position")
    )
    candidates = skew_join(
        union_by_name([top_ranks, extra_ranks]), rankings, ["audience", "position"]
    )
    unseen = candidates.join(seen, list(RATING_KEY), "left_anti")
    recommendations = top_k(unseen, ["userid"], ["position"], k)
    return recommendations.select("userid", "rank", "movieid", "score")


def _audience_scores(
    training: DataFrame, members: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute the smoothed share of each audience that rated each candidate movie."""
    sizes = members.groupBy("audience").agg(count("*").alias("users"))
    all_sizes = sizes.agg(collect_list(struct("audience", "users"))).scalar()
    overall_share = col("raters") / members.agg(count("*")).scalar()
    rater_counts = (
        skew_join(training, members, "userid").groupBy("audience", "movieid").count()
    )
    smoothed_count = coalesce("count", lit(0)) + PRIOR_USERS * col("overall_share")
    return (
        candidates.select(
            "movieid", overall_share.alias("overall_share"), all_sizes.alias("sizes")
        )
        .select("movieid", "overall_share", inline("sizes"))
        .join(rater_counts, ["audience", "movieid"], "left")
        .select(
            "audience",
            "movieid",
            (smoothed_count / (col("users") + PRIOR_USERS)).alias("score"),
        )
    )
