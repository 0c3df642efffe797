"""Event-time aggregations of the rating update stream. Both jobs count each on-time update once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window

from cinetally.functions.ratings import (
    is_vote,
    mean_vote,
    summed_vote_totals,
    vote_totals,
)
from cinetally.operators.joins import skew_join, union_by_name
from cinetally.operators.sessions import number_sessions, span_bounds, time_slot
from cinetally.plans.views import movie_genres
from cinetally.reports.activity import SESSION_GAP_SECONDS
from cinetally.schemas import RATING_UPDATES
from cinetally.sources.filesystem import join_path
from cinetally.sources.ledger import UpdateLedger
from cinetally.streaming.feeds import is_on_time
from cinetally.streaming.job import UpsertJob

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"


class _OnTimeUpdateJob(UpsertJob):
    """Base class for jobs that deduplicate on-time updates against `<path>/ledger`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._ledger = UpdateLedger(
            spark, join_path(path, "ledger"), RATING_UPDATES.toDDL()
        )

    def _uncounted(self, batch_df: DataFrame, version: int) -> DataFrame:
        return self._ledger.admit(
            self._ledger.unseen(batch_df.filter(is_on_time()), version), version
        )


class GenreActivity(_OnTimeUpdateJob):
    """Maintains vote count and mean per genre over 24-hour windows sliding every six hours (UTC).

    Windows are upserted in each batch, so they are visible before they close. Each batch is
    pre-aggregated by movie before the catalog join, so popular movies don't skew the join.
    """

    schema = "genre string, window_start bigint, vote_count bigint, vote_sum double"
    keys = ("genre", "window_start")

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame) -> None:
        super().__init__(spark, path)
        self._genres = movie_genres(movies)

    def read(self) -> DataFrame:
        return super().read().select(*self.keys, "vote_count", mean_vote())

    def _reduce(self, batch_df: DataFrame, version: int) -> DataFrame:
        votes_df = self._uncounted(batch_df.filter(is_vote()), version)
        step = window(timestamp_seconds("rated_at"), WINDOW_STEP)["start"].alias("step")
        window_start = unix_seconds(window("step", WINDOW_LENGTH, WINDOW_STEP)["start"])
        return (
            skew_join(
                votes_df.groupBy("movieid", step).agg(*vote_totals()),
                self._genres,
                "movieid",
            )
            .groupBy("genre", window_start.alias("window_start"))
            .agg(*summed_vote_totals())
        )

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        totals_df = union_by_name([self._table.rows_for(changes_df), changes_df])
        return totals_df.groupBy(*self.keys).agg(*summed_vote_totals())


class LiveSessions(_OnTimeUpdateJob):
    """Maintains each user's rating sessions, including open sessions.

    Spark's session windows are either emitted only after they close (append mode) or all re-emitted
    in every batch (complete mode). This job instead merges each batch into its users' stored
    sessions, so an out-of-order event can extend a session or merge two sessions.
    """

    schema = (
        "userid bigint, started_at bigint, ended_at bigint, update_count bigint, "
        "vote_count bigint, vote_sum double"
    )
    keys = ("userid",)

    def read(self) -> DataFrame:
        sessions_df = super().read()
        return sessions_df.select(
            "userid", "started_at", "ended_at", "update_count", mean_vote()
        )

    def _reduce(self, batch_df: DataFrame, version: int) -> DataFrame:
        updates_df = self._uncounted(
            batch_df.filter(col("userid").isNotNull()), version
        )
        return updates_df.groupBy(
            "userid", time_slot("rated_at", SESSION_GAP_SECONDS)
        ).agg(
            *span_bounds("rated_at", "rated_at"),
            count("*").alias("update_count"),
            *vote_totals()
        )

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return (
            number_sessions(
                union_by_name([self._table.rows_for(changes_df), changes_df]),
                "userid",
                SESSION_GAP_SECONDS,
            )
            .groupBy("userid", "session_no")
            .agg(
                *span_bounds(),
                F.sum("update_count").alias("update_count"),
                *summed_vote_totals()
            )
        )
