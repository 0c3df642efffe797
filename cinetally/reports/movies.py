"""Movie rankings and rating distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    sqrt,
    struct,
    when,
)

from cinetally.functions.ratings import (
    has_both_ids,
    desc_rounded,
    is_vote,
    is_whole_star,
    mean_vote,
    summed_vote_totals,
)
from cinetally.functions.titles import release_year
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import top_n_rows, top_k
from cinetally.plans.derive import TOP_MOVIES, rating_stats, top_movies_per_user
from cinetally.plans.views import (
    RATING_KEY,
    drop_null_movie_ids,
    movie_titles,
    aggregate_votes,
)
from cinetally.schemas import STARS


def top_movies_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich each user's top movies with the title, mean rating and the user's deviation from it.

    All ratings are included, as in the published tables. Movies missing from the catalog are kept
    with a null title and mean.
    """
    catalog_stats = movie_titles(movies).join(rating_stats(ratings), "movieid", "left")
    above_avg = (col("rating") - col("avg_rating")).alias("above_avg")
    return skew_join(
        top_movies_per_user(ratings), catalog_stats, "movieid", "left"
    ).select("userid", "rank", "movieid", "rating", "title", "avg_rating", above_avg)


def count_user_favorites(ratings: DataFrame, top_n: int = TOP_MOVIES) -> DataFrame:
    """Count the raters who have each movie in their `top_n`, including ties.

    A user's score for a movie is their highest vote. To avoid ranking all of a user's movies, each
    score is compared with a cutoff: the lowest score in that user's `top_n`.
    """
    score = col("score")
    votes = ratings.filter(has_both_ids() & is_vote())
    scores = votes.groupBy(*RATING_KEY).agg(F.max("rating").alias("score"))
    cutoffs = (
        top_k(scores, ["userid"], [score.desc()], top_n)
        .groupBy("userid")
        .agg(F.max(score).alias("first_place"), F.min(score).alias("last_place"))
    )
    return (
        skew_join(scores, cutoffs, "userid")
        .groupBy("movieid")
        .agg(
            count_if(score >= col("last_place")).alias("fan_count"),
            count_if(score == col("first_place")).alias("first_place_count"),
            F.count("*").alias("rater_count"),
        )
        .filter(col("fan_count") > 0)
        .withColumn("fan_share", col("fan_count") / col("rater_count"))
    )


def rank_by_bayesian_average(
    ratings: DataFrame, movies: DataFrame, top_n: int = 100, prior_votes: int = 25
) -> DataFrame:
    """Return the `top_n` catalog movies, smoothed with `prior_votes` votes at the global mean."""
    totals = aggregate_votes(ratings, "movieid")
    global_mean = ratings.filter(is_vote()).agg(avg("rating")).scalar()
    score = (col("vote_sum") + prior_votes * global_mean) / (
        col("vote_count") + prior_votes
    )
    scored = totals.join(movie_titles(movies), "movieid").select(
        "movieid", "title", "vote_count", mean_vote(), score.alias("score")
    )
    return top_n_rows(scored, [desc_rounded("score"), "movieid"], top_n, "rank")


def get_top_rated_per_group(
    totals: DataFrame, movies: DataFrame, group_col: str, min_votes: int, top_n: int
) -> DataFrame:
    """Return the top-rated catalog movies per group, given vote totals by group and movie.

    Ties on the mean are broken by higher vote count, then by lower movie ID.
    """
    eligible = totals.filter(col("vote_count") >= min_votes).withColumn(
        "avg_rating", mean_vote()
    )
    with_titles = skew_join(eligible, movie_titles(movies), "movieid")
    order_by = [desc("avg_rating"), desc("vote_count"), "movieid"]
    return top_k(with_titles, [group_col], order_by, top_n).select(
        group_col, "rank", "movieid", "title", "vote_count", "avg_rating"
    )


def compute_star_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's histogram of whole-star votes, with the median and standard deviation.

    Both statistics are derived exactly from the five counts, without collecting or sorting votes.
    """
    vote_count = col("vote_count")
    counts = {star: col(f"stars_{star}") for star in STARS}

    def get_star_at_rank(rank: Column) -> Column:
        cumulative_counts = [
            sum(counts[level] for level in STARS if level <= star) for star in STARS
        ]
        return coalesce(
            *(
                when(rank <= count, star)
                for star, count in zip(STARS, cumulative_counts)
            )
        )

    median = (
        get_star_at_rank(ceil(vote_count / 2))
        + get_star_at_rank(floor(vote_count / 2) + 1)
    ) / 2
    mean = sum(star * count for star, count in counts.items()) / vote_count
    variance = (
        sum((star - mean) ** 2 * count for star, count in counts.items()) / vote_count
    )
    return (
        drop_null_movie_ids(ratings)
        .filter(is_whole_star())
        .groupBy("movieid")
        .agg(
            F.count("*").alias("vote_count"),
            *(count_if(col("rating") == star).alias(f"stars_{star}") for star in STARS),
        )
        .withColumns({"median_rating": median, "stddev_rating": sqrt(variance)})
    )


def release_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the movie count, vote statistics and most-rated movie per release year.

    Movies with no year are grouped under null. If a movie's rows conflict, the earliest year wins.
    """
    release_years = (
        drop_null_movie_ids(movies)
        .groupBy("movieid")
        .agg(F.min(release_year(col("title"))).alias("release_year"))
    )
    sort_key = when(col("vote_count") > 0, struct(-col("vote_count"), "movieid"))
    return (
        release_years.join(aggregate_votes(ratings, "movieid"), "movieid", "left")
        .groupBy("release_year")
        .agg(
            F.count("*").alias("movie_count"),
            F.min(sort_key)["movieid"].alias("most_rated_movieid"),
            *summed_vote_totals(),
        )
        .select(
            "release_year",
            "movie_count",
            "vote_count",
            mean_vote(),
            "most_rated_movieid",
        )
    )
