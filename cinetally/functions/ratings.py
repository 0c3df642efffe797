"""Predicates and aggregates over the columns of a ratings table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    try_divide,
    when,
)

from cinetally.schemas import HIGHEST_STAR, MIN_LIKED_RATING, LOWEST_STAR, STARS

STATISTICS = ("max_rating", "min_rating", "avg_rating")


def has_both_ids() -> Column:
    """Check whether `userid` and `movieid` are both non-null."""
    return col("userid").isNotNull() & col("movieid").isNotNull()


def is_vote() -> Column:
    """Check that the rating is in the valid range. Fractions pass; NaN sorts above it and fails."""
    return col("rating").between(LOWEST_STAR, HIGHEST_STAR)


def is_like() -> Column:
    """Check whether the rating is valid and at least four stars."""
    return col("rating").between(MIN_LIKED_RATING, HIGHEST_STAR)


def is_whole_star() -> Column:
    """Check whether the rating is a whole number from one to five."""
    return col("rating").isin(*STARS)


def vote() -> Column:
    """Return the rating if it is valid, otherwise null so that aggregates skip it."""
    return when(is_vote(), col("rating"))


def rating_statistics() -> list[Column]:
    """Return max, min and unrounded mean rating aggregates, aliased as in `STATISTICS`."""
    agg_funcs = (F.max, F.min, avg)
    return [
        agg_func("rating").alias(name) for agg_func, name in zip(agg_funcs, STATISTICS)
    ]


def vote_totals() -> list[Column]:
    """Return the `vote_count` and `vote_sum` aggregates, which are additive, unlike a mean."""
    return [count(vote()).alias("vote_count"), F.sum(vote()).alias("vote_sum")]


def summed_vote_totals() -> list[Column]:
    """Return aggregates that roll up `vote_totals` to a coarser grain."""
    return [
        total("vote_count").alias("vote_count"),
        F.sum("vote_sum").alias("vote_sum"),
    ]


def mean_vote() -> Column:
    """Compute `avg_rating` from `vote_totals`, or null if there are no valid ratings."""
    return try_divide("vote_sum", "vote_count").alias("avg_rating")


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(count_col), lit(0))


def desc_rounded(score_col: str) -> Column:
    """Sort descending by score, rounded to nine decimals so floating-point error can't break ties."""
    return floor(col(score_col) * 1e9 + 0.5).desc()
