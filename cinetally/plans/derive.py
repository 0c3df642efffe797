"""Build the batch job's two derived tables: movie statistics and top movies per user.

Ratings are used as is, including duplicates and out-of-range values. Null ratings are excluded
from the statistics and ranked last. NaN sorts above all other ratings and propagates to the mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from cinetally.functions.ratings import rating_statistics
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import number_rows, top_k

TOP_MOVIES = 3


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the max, min and mean rating per movieid, including IDs not in the catalog."""
    return ratings.groupBy("movieid").agg(*rating_statistics())


def movies_with_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the catalog to `rating_stats`. Unrated movies get null statistics."""
    return skew_join(movies, rating_stats(ratings), "movieid", "left")


def top_movies_per_user(ratings: DataFrame, k: int = TOP_MOVIES) -> DataFrame:
    """Return each user's top `k` ratings with their `rank`. Null userids are grouped together."""
    return top_k(ratings, ["userid"], _rank_order(ratings), k)


def ranked_ratings(ratings: DataFrame) -> DataFrame:
    """Add a per-user `rank` to every rating, using the same ordering as `top_movies_per_user`."""
    numbered = number_rows(ratings, ["userid"], _rank_order(ratings))
    return numbered.select(*ratings.columns, col("position").cast("int").alias("rank"))


def _rank_order(ratings: DataFrame) -> list[Column]:
    """Order by rating descending, then movieid and time (if present) for deterministic ties."""
    time_columns = [
        name for name in ("rated_at", "timestamp") if name in ratings.columns
    ]
    return [desc_nulls_last("rating"), *map(asc_nulls_last, ["movieid", *time_columns])]
