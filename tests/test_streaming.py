"""Tests for streaming jobs across micro-batches, restarts and mid-batch failures."""

from datetime import datetime, timezone

import pytest
from cinetally.schemas import MOVIES, RATING_UPDATES, RATINGS
from cinetally.sources.ledger import UpdateLedger
from cinetally.streaming.activity import GenreActivity, LiveSessions
from cinetally.streaming.feeds import read_parquet_stream, read_text_stream
from cinetally.streaming.ingest import RatingFileIngest, UpdateLog
from cinetally.streaming.results import LiveMovieStats, LiveTopMovies
from tests.awkward_tables import SECONDS_PER_DAY, NEW_YEAR_EPOCH
from tests.support import assert_rows, make_df, get_physical_plan, write_export


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input directory and returns a stream over it."""

    def append_rows(rows, schema):
        input_dir = str(tmp_path / "inbox")
        make_df(spark, rows, schema).coalesce(1).write.parquet(input_dir, mode="append")
        return read_parquet_stream(spark, input_dir, schema)

    return append_rows


@pytest.fixture
def movies(spark):
    return make_df(spark, [(1, "Harbor", "Drama"), (2, "Orchard", None)], MOVIES)


def update(update_id, offset_seconds, rating=4.0, delay=0):
    received_at = datetime.fromtimestamp(
        NEW_YEAR_EPOCH + offset_seconds + delay, timezone.utc
    )
    return update_id, 7, 1, rating, NEW_YEAR_EPOCH + offset_seconds, received_at


@pytest.mark.parametrize("committed", [False, True])
def test_movie_stats_process_interrupted_batch_exactly_once(
    spark, tmp_path, deliver, movies, stop_at_commit, committed
):
    job = LiveMovieStats(spark, str(tmp_path), movies)
    job.catch_up(deliver([(7, 1, 5.0, 0)], RATINGS))
    with stop_at_commit(committed=committed):
        job.catch_up(deliver([(8, 1, 2.0, None)], RATINGS))
    job.catch_up(deliver([(8, 1, 2.0, None)], RATINGS))
    assert_rows(
        job.read().drop("title", "genres"), [(1, 3, 5, 2, 3), (2, 0, None, None, None)]
    )
    assert not (tmp_path / "checkpoint/state").exists()


@pytest.mark.parametrize("committed", [False, True])
def test_top_movies_process_interrupted_batch_exactly_once(
    spark, tmp_path, deliver, stop_at_commit, committed
):
    job = LiveTopMovies(spark, str(tmp_path))
    job.catch_up(deliver([(7, 1, 1.0, 0), (7, 2, 2.0, 0), (None, 1, 3.0, 0)], RATINGS))
    with stop_at_commit(committed=committed):
        job.catch_up(deliver([(7, 3, 5.0, 0)], RATINGS))
    job.catch_up(deliver([(7, 4, 4.0, 0)], RATINGS))
    assert_rows(
        job.read(),
        [(7, 3, 5, 0, 1), (7, 4, 4, 0, 2), (7, 2, 2, 0, 3), (None, 1, 3, 0, 1)],
    )


def test_late_event_merges_two_stored_sessions(spark, tmp_path, deliver):
    job = LiveSessions(spark, str(tmp_path))
    job.catch_up(
        deliver([update(1, 0), update(2, 3600), update(3, 5401)], RATING_UPDATES)
    )
    assert job.read().count() == 3
    job.catch_up(
        deliver(
            [update(4, 1800, 1.0, delay=SECONDS_PER_DAY), update(1, 0)], RATING_UPDATES
        )
    )
    assert_rows(
        job.read(),
        [
            (7, NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 3600, 3, 3),
            (7, NEW_YEAR_EPOCH + 5401, NEW_YEAR_EPOCH + 5401, 1, 4),
        ],
    )


def test_windows_accept_event_at_lateness_limit_and_ignore_old_duplicates(
    spark, tmp_path, deliver, movies
):
    job = GenreActivity(spark, str(tmp_path), movies)
    future_dated = update(2, 31 * SECONDS_PER_DAY, delay=-SECONDS_PER_DAY)
    backdated = update(3, 29 * SECONDS_PER_DAY, delay=SECONDS_PER_DAY)
    far_future = update(4, 900 * SECONDS_PER_DAY, delay=-870 * SECONDS_PER_DAY)
    job.catch_up(deliver([update(1, 0), future_dated, far_future], RATING_UPDATES))
    job.catch_up(deliver([update(1, 0), future_dated, backdated], RATING_UPDATES))
    window_starts = [
        NEW_YEAR_EPOCH + day * SECONDS_PER_DAY - slide * SECONDS_PER_DAY // 4
        for day in (0, 29, 31)
        for slide in range(4)
    ]
    assert_rows(job.read(), [("Drama", start, 1, 4) for start in window_starts])


def test_redelivered_updates_are_deduplicated_after_restart(
    spark, tmp_path, deliver, movies
):
    job = UpdateLog(spark, str(tmp_path), movies)
    job.catch_up(
        deliver([update(1, 0), update(2, 400 * SECONDS_PER_DAY)], RATING_UPDATES)
    )
    job.catch_up(
        deliver([update(1, 0), update(3, 0, delay=SECONDS_PER_DAY + 1)], RATING_UPDATES)
    )
    assert_rows(
        job.read().select("update_id", "late"), [(1, False), (2, False), (3, True)]
    )
    assert not (tmp_path / "checkpoint/state").exists()


def test_ledger_prunes_partitions_to_days_in_batch(spark, tmp_path):
    ledger = UpdateLedger(spark, str(tmp_path), RATING_UPDATES.toDDL())
    ledger.admit(
        make_df(
            spark,
            [update(day, day * SECONDS_PER_DAY) for day in range(3)],
            RATING_UPDATES,
        ),
        1,
    )
    ledger.admit(make_df(spark, [update(8, SECONDS_PER_DAY)], RATING_UPDATES), 2)
    unseen = ledger.unseen(
        make_df(
            spark,
            [update(1, SECONDS_PER_DAY), update(8, SECONDS_PER_DAY)] * 2,
            RATING_UPDATES,
        ),
        2,
    )
    assert len(unseen.inputFiles()) == 2
    assert "PartitionFilters: [isnotnull(" in get_physical_plan(unseen)
    assert_rows(unseen.select("update_id"), [(8,)])


def test_running_job_ingests_files_from_input_dir(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "inbox", first=["1::1::5::9"], second=["1::1::5::9", "2::x"]
    )
    job = RatingFileIngest(spark, str(tmp_path))
    query = job.start(
        read_text_stream(spark, input_dir, max_batch_bytes=1),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
    finally:
        query.stop()
    assert_rows(job.read(), [(1, 1, 5, 9, None)] * 2 + [(2, None, None, None, "2::x")])
