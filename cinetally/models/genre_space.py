"""Genre feature vectors for movies and users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, expr, lit

from cinetally.operators.joins import skew_join
from cinetally.operators.shares import Shares
from cinetally.plans.views import movie_genres
from cinetally.sources.scratch import materialize

MAX_GENRES = 256

# Length of the hashed sign vector that encodes a genre when there is no fixed genre vocabulary.
HASHED_DIMENSIONS = 48


class GenreSpace:
    """A vector space with one dimension per genre, in the order of the `names` attribute.

    `movies` holds a multi-hot `labels` vector for each movie with at least one of these genres.
    """

    def __init__(self, movies: DataFrame, names: Sequence[str]) -> None:
        if not 0 < len(names) <= MAX_GENRES:
            raise ValueError(f"There must be from 1 to {MAX_GENRES} genres")
        self.names = sorted(names)
        dimension = array_position(lit(self.names), col("genre")) - 1
        labelled = (
            movie_genres(movies)
            .withColumn("dimension", dimension)
            .filter("dimension >= 0")
        )
        labels = self.vector("max(int(dimension = {i}))").alias("labels")
        self.movies = materialize(labelled.groupBy("movieid").agg(labels), "labels")

    @classmethod
    def of_allowed_genres(
        cls, movies: DataFrame, genre_names: DataFrame
    ) -> "GenreSpace":
        """Build the space from the genres listed in `genre_names`."""
        return cls(movies, [row.genre for row in genre_names.head(MAX_GENRES + 1)])

    def vector(self, template: str) -> Column:
        """Build an array from a SQL template, optionally an aggregate, over each dimension `{i}`."""
        return expr(
            f"array({', '.join(template.format(i=i) for i in range(len(self.names)))})"
        )

    def total(self, template: str) -> Column:
        """Sum a SQL expression template over all dimensions `{i}`."""
        return expr(" + ".join(template.format(i=i) for i in range(len(self.names))))

    def user_mentions(self, interactions: DataFrame) -> DataFrame:
        """Return each user's movie count per genre (`mentions`) and its sum (`mention_count`).

        Users with no labelled movie are excluded. `interactions` is read several times, so it
        should be materialized.
        """
        mentions = self.vector("sum(labels[{i}])").alias("mentions")
        shares = Shares(interactions, "userid")
        labelled = skew_join(interactions, shares.lookup(self.movies), "movieid")
        users = shares.apply(lambda df: df.groupBy("userid").agg(mentions), labelled)
        return users.withColumn("mention_count", self.total("mentions[{i}]"))


def hashed_genre_mixes(interactions: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's `mix`: the mean of the hashed sign vectors of their movies' genres.

    The signs come from the bits of the genre's hash. These vectors are nearly orthogonal, so
    distances between mixes approximate those under one-hot encoding, for any number of genres.
    """
    dimensions = range(HASHED_DIMENSIONS)
    bit_sums = [
        expr(f"sum(bit_get(xxhash64(genre), {i})) AS bit_{i}") for i in dimensions
    ]
    movie_bits = (
        movie_genres(movies)
        .groupBy("movieid")
        .agg(count("*").alias("genres"), *bit_sums)
    )
    means = ", ".join(f"2 * sum(bit_{i}) / sum(genres) - 1" for i in dimensions)
    joined = skew_join(interactions, movie_bits, "movieid")
    return joined.groupBy("userid").agg(expr(f"array({means})").alias("mix"))
