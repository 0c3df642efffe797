"""Item-item similarity and recommendations. Highly active users are not capped or excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, sqrt

from cinetally.functions.ratings import has_both_ids, desc_rounded, is_like
from cinetally.operators.cooccurrence import frequent_pairs, top_overlaps
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import top_k
from cinetally.plans.derive import top_movies_per_user
from cinetally.plans.views import RATING_KEY, latest_votes, links
from cinetally.sources.scratch import materialize


def similar_movies(
    ratings: DataFrame, k: int = 10, min_common_raters: int = 5
) -> DataFrame:
    """Return each movie's `k` nearest neighbors by cosine similarity of latest valid ratings."""
    latest = (
        latest_votes(ratings)
        .select(*RATING_KEY, "rating")
        .toDF("owner", "item", "weight")
    )
    valid_ratings = materialize(latest, "votes")
    norms = valid_ratings.groupBy("item").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    cosine = col("product") / (col("norm") * col("other_norm"))
    pairs = frequent_pairs(valid_ratings, min_common_raters, norms).select(
        col("item").alias("movieid"),
        col("other").alias("similar_movieid"),
        col("shared").alias("common_raters"),
        cosine.alias("similarity"),
    )
    order_by = [desc_rounded("similarity"), "similar_movieid"]
    return top_k(pairs, ["movieid"], order_by, k).select(
        "movieid", "rank", "similar_movieid", "common_raters", "similarity"
    )


def also_liked_rules(
    ratings: DataFrame, min_support_count: int = 10, min_confidence: float = 0.25
) -> DataFrame:
    """Mine association rules `movieid -> also_movieid` with at least `min_support_count` users.

    `confidence` is the fraction of users who like the first movie that also like the second.
    `lift` divides it by the second movie's like rate among all users with at least one like.
    """
    likes = materialize(links(ratings.filter(is_like())).toDF("owner", "item"), "likes")
    like_counts = likes.groupBy("item").agg(count("*").alias("fans"))
    user_count = likes.agg(count_distinct("owner")).scalar()
    confidence = col("shared") / col("fans")
    return (
        frequent_pairs(likes, min_support_count, like_counts)
        .filter(confidence >= min_confidence)
        .select(
            col("item").alias("movieid"),
            col("other").alias("also_movieid"),
            col("shared").alias("both_count"),
            confidence.alias("confidence"),
            (confidence / (col("other_fans") / user_count)).alias("lift"),
        )
    )


def recommend_from_favorites(
    ratings: DataFrame, k: int = 5, num_neighbors: int = 20
) -> DataFrame:
    """Recommend up to `k` movies each user has not rated, based on their top three favorites.

    Each favorite contributes its top `num_neighbors` movies by co-occurring likes as candidates.
    A candidate's `score` sums its co-occurrence counts with the favorites that contributed it.
    """
    liked = ratings.filter(has_both_ids() & is_like())
    likes = materialize(
        liked.groupBy(*RATING_KEY).agg(F.max("rating").alias("rating")), "likes"
    )
    neighbors = top_overlaps(
        likes.select(*RATING_KEY).toDF("owner", "item"), num_neighbors
    )
    favorites = top_movies_per_user(likes).select(
        "userid", col("movieid").alias("item")
    )
    candidates = (
        skew_join(favorites, neighbors, "item")
        .groupBy("userid", col("other").alias("movieid"))
        .agg(F.sum("shared").alias("score"))
        .join(links(ratings), list(RATING_KEY), "left_anti")
    )
    recommendations = top_k(candidates, ["userid"], [desc("score"), "movieid"], k)
    return recommendations.select("userid", "rank", "movieid", "score")
