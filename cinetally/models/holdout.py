"""Time-based train/test splits of the latest votes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import number_rows
from cinetally.plans.views import latest_votes
from cinetally.sources.scratch import materialize

# One in this many votes or users is held out, rounding down.
HELD_OUT_ONE_IN = 5


class HoldoutSplit(NamedTuple):
    """Materialized training and held-out votes, disjoint on (userid, movieid)."""

    training: DataFrame
    held_out: DataFrame


def hold_out_latest_votes(ratings: DataFrame) -> HoldoutSplit:
    """Hold out the last 20% of each user's votes, numbered chronologically in `position`."""
    votes = materialize(latest_votes(ratings), "votes")
    numbered = number_rows(votes, ["userid"], ["rated_at", "movieid"])
    return _split(
        numbered.select("userid", "movieid", "rating", "position", _is_held_out())
    )


def hold_out_newest_users(ratings: DataFrame) -> HoldoutSplit:
    """Hold out all votes of the newest 20% of users, ordered by their earliest vote."""
    votes = materialize(latest_votes(ratings), "votes")
    users = materialize(
        votes.groupBy("userid").agg(F.min("rated_at").alias("started")), "users"
    )
    flags = number_rows(users, [], ["started", "userid"]).select(
        "userid", _is_held_out()
    )
    return _split(skew_join(votes.drop("rated_at"), flags, "userid"))


def _is_held_out() -> Column:
    reverse_position = col("group_size") - col("position") + 1
    return (reverse_position * HELD_OUT_ONE_IN <= col("group_size")).alias("held_out")


def _split(flagged: DataFrame) -> HoldoutSplit:
    votes = materialize(flagged, "split")
    return HoldoutSplit(
        *(
            votes.filter(predicate).drop("held_out")
            for predicate in ("NOT held_out", "held_out")
        )
    )
