"""Predict likes for cold-start users, who have no rating history.

The expected rating is the global mean plus a movie bias (`reception`) and the demographic biases
(`taste`) of the user's gender, age band and occupation towards the movie's genres. Both are damped
means, so fitting them needs only aggregations. A logistic regression then converts the expected
rating into the probability of a like.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    rint,
)

from cinetally.functions.ratings import is_like, mean_vote, summed_vote_totals
from cinetally.models.holdout import hold_out_newest_users
from cinetally.operators.joins import skew_join
from cinetally.plans.views import RATING_KEY, movie_genres, aggregate_votes
from cinetally.quality.profiles import clean_profiles
from cinetally.schemas import DEMOGRAPHICS
from cinetally.sources.scratch import materialize

# Pseudo-counts that shrink the movie and demographic biases towards 0.
MOVIE_PRIOR_VOTES = 5
TASTE_PRIOR_VOTES = 150


def predict_cold_start_likes(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Predict the `probability` of a like for each vote by the newest 20% of users."""
    training, held_out = hold_out_newest_users(ratings)
    liked = is_like().alias("liked")
    if held_out.isEmpty():
        return held_out.select(*RATING_KEY, liked, lit(0.5).alias("probability"))

    totals = materialize(aggregate_votes(training, "movieid"), "movie-totals")
    mean = totals.agg(*summed_vote_totals()).select(mean_vote()).first().avg_rating
    profiles, genres = clean_profiles(profiles), movie_genres(movies)

    def movie_bias(vote_count: Column, vote_sum: Column) -> Column:
        return coalesce(
            (vote_sum - vote_count * mean) / (vote_count + MOVIE_PRIOR_VOTES), lit(0.0)
        )

    def join_features(votes: DataFrame) -> DataFrame:
        return skew_join(
            skew_join(votes, profiles, "userid", "left"), genres, "movieid", "left"
        )

    # Leave each training vote out of its movie's totals, which don't include held-out votes either.
    examples = skew_join(training, totals, "movieid").withColumn(
        "reception", movie_bias(col("vote_count") - 1, col("vote_sum") - col("rating"))
    )
    intercept, slope = _fit_like_log_odds(examples)
    trait_biases = _fit_tastes(
        join_features(examples), col("rating") - mean - col("reception")
    )

    with_bias = (
        skew_join(
            _explode_traits(join_features(held_out)),
            trait_biases,
            ["genre", "trait"],
            "left",
        )
        .groupBy(*RATING_KEY, "rating")
        .agg((len(DEMOGRAPHICS) * avg(coalesce("taste", lit(0.0)))).alias("taste"))
    )
    total_bias = movie_bias(col("vote_count"), col("vote_sum")) + col("taste")
    probability = (1 / (1 + exp(-intercept - slope * total_bias))).alias("probability")
    return skew_join(with_bias, totals, "movieid", "left").select(
        *RATING_KEY, liked, probability
    )


def _fit_like_log_odds(examples: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope of the log odds of a like on counts per 0.01-star bin."""
    bias_bin = rint(col("reception") * 100) / 100
    counts = examples.groupBy(
        bias_bin.alias("step"), is_like().cast("double").alias("label")
    ).count()
    training = materialize(counts, "likes").withColumn(
        "features", array_to_vector(array("step"))
    )
    model = LogisticRegression(family="binomial", weightCol="count", regParam=1e-3).fit(
        training
    )
    return model.intercept, float(model.coefficients[0])


def _fit_tastes(genre_votes: DataFrame, residual: Column) -> DataFrame:
    """Compute `taste`, the damped mean of the rating `residual`, per genre and trait."""
    per_profile = genre_votes.groupBy("genre", *DEMOGRAPHICS).agg(
        count("*").alias("votes"), F.sum(residual).alias("surplus")
    )
    bias = (F.sum("surplus") / (F.sum("votes") + TASTE_PRIOR_VOTES)).alias("taste")
    return materialize(
        _explode_traits(per_profile).groupBy("genre", "trait").agg(bias), "tastes"
    )


def _explode_traits(df: DataFrame) -> DataFrame:
    """Explode to one row per demographic `trait`, such as 'age=25', or just 'age' if it is null."""
    traits = array(*(concat_ws("=", lit(name), name) for name in DEMOGRAPHICS))
    return df.withColumn("trait", explode(traits))
