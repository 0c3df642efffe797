"""Suggest a genre for each movie based on the other movies its raters have rated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    lit,
    when,
)

from cinetally.models.genre_space import GenreSpace
from cinetally.operators.joins import skew_join
from cinetally.plans.views import links
from cinetally.sources.scratch import materialize


def suggest_genres(
    ratings: DataFrame, movies: DataFrame, genre_names: DataFrame, min_raters: int = 10
) -> DataFrame:
    """Return the most over-represented genre among each movie's raters and whether its labels agree.

    Each genre is scored by how far its share among the raters exceeds its share among all users, in
    standard deviations. A movie's own labels are subtracted from both shares to avoid label leakage
    into `agrees`.
    """
    space = GenreSpace.of_allowed_genres(movies, genre_names)
    interactions = materialize(links(ratings), "links")
    movie_labels = materialize(
        interactions.groupBy("movieid")
        .agg(count("*").alias("rater_count"))
        .join(space.movies, "movieid", "left")
        .withColumn("labels", coalesce("labels", space.vector("0")))
        .withColumn("label_count", space.total("labels[{i}]")),
        "own-labels",
    )
    eligible_movies = movie_labels.filter(col("rater_count") >= min_raters)
    user_genre_counts = materialize(space.user_mentions(interactions), "mentions")
    rater_share = (
        "avg(try_divide(mentions[{i}] - labels[{i}], mention_count - label_count))"
    )
    genre_shares = (
        skew_join(
            skew_join(interactions, eligible_movies, "movieid"),
            user_genre_counts,
            "userid",
        )
        .groupBy("movieid")
        .agg(space.vector(rater_share).alias("shares"))
    )

    # Add-one smoothing keeps every genre's baseline share above 0. A movie whose raters provide
    # no signal falls back to the most common genre.
    all_mentions = movie_labels.agg(
        space.vector("sum(rater_count * labels[{i}]) + 1")
    ).scalar()
    scores = space.vector(
        "coalesce((shares[{i}] - usual[{i}]) / sqrt(usual[{i}]), usual[{i}])"
    )
    argmax = array_position("prominence", array_max("prominence")).cast("int")
    return (
        eligible_movies.join(genre_shares, "movieid", "left")
        .withColumn("all_mentions", all_mentions)
        .withColumn(
            "others", space.vector("all_mentions[{i}] - rater_count * labels[{i}]")
        )
        .withColumn("other_count", space.total("others[{i}]"))
        .withColumn("usual", space.vector("others[{i}] / other_count"))
        .withColumn("prominence", scores)
        .select(
            "movieid",
            "rater_count",
            element_at(lit(space.names), argmax).alias("suggested_genre"),
            when(col("label_count") > 0, element_at("labels", argmax) == 1).alias(
                "agrees"
            ),
        )
    )
