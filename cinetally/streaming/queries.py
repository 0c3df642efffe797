"""Entry points that run the streaming jobs on a folder of input tables.

Each replays an archived table as a stream. Like a scheduled run, the job processes each new batch
of files and stops, then resumes from its checkpoint for the next. The output table and checkpoint
are written to a scratch folder.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.archive import to_text_lines, split_into_batches
from cinetally.sources.scratch import resolve_output_folder, new_scratch_path
from cinetally.sources.tables import read_table, read_tables
from cinetally.streaming.activity import GenreActivity, LiveSessions
from cinetally.streaming.feeds import read_parquet_stream, read_text_stream
from cinetally.streaming.ingest import RatingFileIngest, UpdateLog
from cinetally.streaming.job import StreamJob
from cinetally.streaming.results import LiveMovieStats, LiveTopMovies


def stream_ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delimited rating files into a typed table as they arrive, each line exactly once."""
    job = RatingFileIngest(spark, resolve_output_folder(spark))
    landing_path = new_scratch_path(spark, "inbox")
    for batch_df in split_into_batches(read_table(spark, data_dir, "rating_lines")):
        to_text_lines(batch_df).write.mode("append").text(landing_path)
        job.catch_up(read_text_stream(spark, landing_path))
    return job.read()


def stream_movies_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each movie's rating statistics from the ratings stream."""
    ratings_df, movies_df = read_tables(spark, data_dir, "ratings", "movies")
    job = LiveMovieStats(spark, resolve_output_folder(spark), movies_df)
    return _replay(spark, job, split_into_batches(ratings_df))


def stream_top_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's top three movies from the ratings stream."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return _replay(
        spark,
        LiveTopMovies(spark, resolve_output_folder(spark)),
        split_into_batches(ratings_df),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the update stream, flagging late updates and movies missing from the catalog."""
    updates_df, movies_df = read_tables(spark, data_dir, "rating_updates", "movies")
    job = UpdateLog(spark, resolve_output_folder(spark), movies_df)
    return _replay(spark, job, split_into_batches(updates_df))


def stream_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote count and mean per genre over a sliding 24-hour event-time window."""
    updates_df, movies_df = read_tables(spark, data_dir, "rating_updates", "movies")
    return _replay(
        spark,
        GenreActivity(spark, resolve_output_folder(spark), movies_df),
        split_into_batches(updates_df),
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the update stream by user, merging sessions bridged by out-of-order events."""
    updates_df = read_table(spark, data_dir, "rating_updates")
    return _replay(
        spark,
        LiveSessions(spark, resolve_output_folder(spark)),
        split_into_batches(updates_df),
    )


def _replay(
    spark: SparkSession, job: StreamJob, batches: Iterable[DataFrame]
) -> DataFrame:
    landing_path = new_scratch_path(spark, "inbox")
    for batch_df in batches:
        batch_df.write.parquet(landing_path, mode="append")
        job.catch_up(read_parquet_stream(spark, landing_path, batch_df.schema))
    return job.read()
