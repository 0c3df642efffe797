"""Incremental tables for the latest rating per user and movie, and each user's top movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinetally.functions.ratings import has_both_ids, is_vote
from cinetally.operators.ranking import greatest_per_key
from cinetally.plans.derive import top_movies_per_user
from cinetally.plans.views import RATING_KEY
from cinetally.sources.filesystem import join_path
from cinetally.sources.keyed_table import KeyedTable

_PRECEDENCE = ("rated_at", "update_id", "rating")


class CurrentRatings:
    """Table of the latest rating per user and movie, by `rated_at`.

    Ties are broken by highest `update_id` (null for historical rows), then highest rating.
    A late-arriving update never overwrites a newer rating.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "userid bigint, movieid bigint, rating float, rated_at bigint, update_id bigint"
        self._table = KeyedTable(
            spark, path, schema, RATING_KEY, precedence=_PRECEDENCE
        )

    def create(self, ratings: DataFrame) -> None:
        """Initialize the table from the rating history."""
        self._table.create(
            _latest_ratings(ratings.withColumn("update_id", lit(None).cast("long")))
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch by appending its latest row per key, without reading existing data."""
        self._table.upsert(_latest_ratings(updates))

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self._table.read()

    def of_users(self, users: DataFrame) -> DataFrame:
        """Return current ratings for each `userid` in `users`, which should be materialized."""
        return self._table.rows_for(users, ["userid"])


class TopLists:
    """Table of each user's top three movies, ranked by their latest valid ratings.

    Those ratings are stored too, because lowering one can move another movie into the top three.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "userid bigint, rank int, movieid bigint, rating float"
        self._votes = CurrentRatings(spark, join_path(path, "current_votes"))
        self._lists = KeyedTable(spark, join_path(path, "lists"), schema, ["userid"])

    def create(self, ratings: DataFrame) -> None:
        """Initialize the current ratings and rankings from the rating history."""
        self._votes.create(ratings.filter(is_vote()))
        self._lists.create(top_movies_per_user(self._votes.read()))

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch's valid ratings and recompute rankings for the affected users only."""
        valid_updates = updates.filter(has_both_ids() & is_vote())
        self._votes.apply(valid_updates)
        self._lists.upsert(top_movies_per_user(self._votes.of_users(valid_updates)))

    def read(self) -> DataFrame:
        """Return a snapshot of the rankings that is unaffected by later batches."""
        return self._lists.read()


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (userid, rank) rows whose movie or rating differs between `TopLists` snapshots."""

    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("movieid", "rating")}
        )

    same_movie = col("old_movieid").eqNullSafe(col("new_movieid"))
    same_rating = col("old_rating").eqNullSafe(col("new_rating"))
    joined = add_prefix(old, "old").join(
        add_prefix(new, "new"), ["userid", "rank"], "full"
    )
    return joined.filter(~(same_movie & same_rating))


def _latest_ratings(ratings: DataFrame) -> DataFrame:
    return greatest_per_key(ratings.filter(has_both_ids()), RATING_KEY, _PRECEDENCE)
