"""Detect accounts whose rating patterns suggest manipulation or account sharing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    when,
)

from cinetally.functions.ratings import has_both_ids, is_vote
from cinetally.schemas import HIGHEST_STAR, LOWEST_STAR


def suspicious_accounts(ratings: DataFrame, min_votes: int = 20) -> DataFrame:
    """Flag accounts with at least `min_votes` votes that may bias averages, one row per `sign`.

    'same_stars': all votes are equal. 'only_extremes': votes use both ends of the scale and nothing
    else. 'repeats': the account averages two or more votes per movie, suggesting it is shared.
    """
    min_rating = col("lowest")
    max_rating = col("highest")
    rules = {
        "same_stars": min_rating == max_rating,
        "only_extremes": col("extreme") & (min_rating < max_rating),
        "repeats": col("vote_count") >= 2 * col("movie_count"),
    }
    flags = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return (
        ratings.filter(has_both_ids() & is_vote())
        .groupBy("userid")
        .agg(
            count("*").alias("vote_count"),
            count_distinct("movieid").alias("movie_count"),
            F.min("rating").alias("lowest"),
            F.max("rating").alias("highest"),
            bool_and(col("rating").isin(LOWEST_STAR, HIGHEST_STAR)).alias("extreme"),
        )
        .filter(col("vote_count") >= min_votes)
        .select("userid", explode(flags).alias("sign"), "vote_count", "movie_count")
    )
