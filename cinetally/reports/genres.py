"""Reports by genre. A vote counts once in each genre of its movie."""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
)

from cinetally.functions.ratings import (
    is_like,
    is_vote,
    mean_vote,
    summed_vote_totals,
    vote_totals,
)
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import top_k
from cinetally.operators.shares import Shares
from cinetally.plans.views import movie_genres, aggregate_votes
from cinetally.reports.movies import get_top_rated_per_group
from cinetally.schemas import OCCUPATIONS
from cinetally.sources.scratch import materialize


def compute_genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie, vote and distinct voter counts and rating statistics per genre.

    Genres with no votes are included.
    """
    movie_counts = (
        movie_genres(movies).groupBy("genre").agg(count("*").alias("movie_count"))
    )
    agg_exprs = [
        *vote_totals(),
        F.max("rating").alias("highest"),
        F.min("rating").alias("lowest"),
    ]
    vote_stats = (
        _aggregate_by_user_genre(
            ratings.filter(is_vote()), movies, lambda grouped: grouped.agg(*agg_exprs)
        )
        .groupBy("genre")
        .agg(
            *summed_vote_totals(),
            count("userid").alias("user_count"),
            F.max("highest").alias("max_rating"),
            F.min("lowest").alias("min_rating"),
        )
        .select(
            "genre", "vote_count", "user_count", "max_rating", "min_rating", mean_vote()
        )
    )
    return movie_counts.join(vote_stats, "genre", "left").fillna(
        0, ["vote_count", "user_count"]
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, min_votes: int = 20, top_n: int = 10
) -> DataFrame:
    """Return the top-rated movies per genre among those with at least `min_votes` votes."""
    totals = skew_join(
        movie_genres(movies), aggregate_votes(ratings, "movieid"), "movieid"
    )
    return get_top_rated_per_group(totals, movies, "genre", min_votes, top_n)


def top_genres_per_user(
    ratings: DataFrame, movies: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each user's `top_n` genres by like count, breaking ties by higher mean vote."""

    def rank_genres(grouped: GroupedData) -> DataFrame:
        genre_stats = grouped.agg(
            count_if(is_like()).alias("liked_count"),
            count("*").alias("vote_count"),
            avg("rating").alias("avg_rating"),
        )
        order_by = [desc("liked_count"), desc("avg_rating"), "genre"]
        return top_k(
            genre_stats.filter(col("liked_count") > 0), ["userid"], order_by, top_n
        )

    votes = ratings.filter(is_vote() & col("userid").isNotNull())
    return _aggregate_by_user_genre(votes, movies, rank_genres).select(
        "userid", "rank", "genre", "liked_count", "vote_count", "avg_rating"
    )


def compute_occupation_affinity(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate votes by occupation and genre. A `lift` above 1 marks an overrepresented genre."""
    valid_profiles = profiles.filter(col("occupation").isin(*OCCUPATIONS))
    by_movie = aggregate_votes(
        skew_join(ratings, valid_profiles, "userid"), "occupation", "movieid"
    )
    by_genre = skew_join(by_movie, movie_genres(movies), "movieid").groupBy(
        "occupation", "genre"
    )
    occupation_genre_totals = materialize(
        by_genre.agg(*summed_vote_totals()), "occupation-genres"
    )
    # There are only 21 occupations, which bounds the size of both windows and the broadcast.
    occupation_totals = (
        occupation_genre_totals.groupBy("occupation")
        .agg(F.sum("vote_count").alias("occupation_votes"))
        .withColumn("all_votes", F.sum("occupation_votes").over(Window.partitionBy()))
    )
    genre_share = F.sum("vote_count").over(Window.partitionBy("genre")) / col(
        "all_votes"
    )
    lift = col("vote_count") / col("occupation_votes") / genre_share
    return occupation_genre_totals.join(
        broadcast(occupation_totals), "occupation"
    ).select("occupation", "genre", "vote_count", mean_vote(), lift.alias("lift"))


def _aggregate_by_user_genre(
    votes: DataFrame, movies: DataFrame, agg_func: Callable[[GroupedData], DataFrame]
) -> DataFrame:
    """Aggregate votes by user and genre using `agg_func`, with a fixed number of votes per task."""

    def aggregate_shard(shard: DataFrame) -> DataFrame:
        return agg_func(
            shard.withColumn("genre", explode("genres")).groupBy("userid", "genre")
        )

    genres = (
        movie_genres(movies)
        .groupBy("movieid")
        .agg(collect_list("genre").alias("genres"))
    )
    shards = Shares(votes, "userid")
    return shards.apply(
        aggregate_shard, skew_join(votes, shards.lookup(genres), "movieid")
    )
