"""Tests for the output jobs: user erasure, comparison, warehouse load and research release."""

import shutil
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from cinetally.cli import main
from cinetally.plans import erasure, queries
from cinetally.plans.compare import compare_outputs
from cinetally.plans.publish import publish_tables
from cinetally.plans.release import read_release, release_dataset
from cinetally.schemas import MOVIES, RATINGS
from cinetally.sources.filesystem import mark_committed
from cinetally.sources.tables import open_table, read_tables
from tests.support import (
    assert_rows,
    list_data_files,
    make_df,
    write_export,
    write_tables,
)


@pytest.mark.parametrize("stopping_step", [1, 2])
def test_interrupted_erasure_is_completed_by_next_run(
    spark, tmp_path, monkeypatch, stopping_step
):
    ratings = make_df(
        spark, [(1, 1, 5.0, 0), (2, 1, 1.0, 0), (3, 1, 2.0, 0), (None,) * 4], RATINGS
    )
    publish_tables(
        ratings, make_df(spark, [(1, "Harbor", None)], MOVIES), str(tmp_path)
    )
    steps = count(1)

    def commit_or_fail(spark, folder):
        if next(steps) == stopping_step:
            raise OSError("stopped by the test")
        mark_committed(spark, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "mark_committed", commit_or_fail)
        erasure.erase_users(str(tmp_path), make_df(spark, [(1,)], "userid bigint"))
    # Simulate an incomplete write just before the failure.
    shutil.rmtree(tmp_path / ("_erasure/ratings" if stopping_step == 1 else "ratings"))

    closed_accounts = make_df(spark, [(1,), (2,), (2,), (9,), (None,)], "userid bigint")
    tables = erasure.erase_users(str(tmp_path), closed_accounts)
    assert_rows(tables["ratings"], [(3, 1, 2, 0), (None,) * 4])
    assert_rows(tables["movies_with_stats"], [(1, "Harbor", None, 2, 2, 2)])
    stored_user_ids = spark.read.schema("userid bigint").parquet(
        *map(str, list_data_files(tmp_path))
    )
    assert_rows(stored_user_ids.distinct(), [(3,), (None,)])


def test_identical_outputs_have_no_differences(spark, awkward_dir, tmp_path, caplog):
    ratings, movies = read_tables(spark, awkward_dir, "ratings", "movies")
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    publish_tables(ratings, movies, old_path)
    with pytest.raises(AnalysisException):
        compare_outputs(spark, old_path, new_path)
    assert "Could not read the table movies_with_stats" in caplog.messages
    publish_tables(ratings.repartition(5), movies.repartition(3), new_path)
    assert_rows(compare_outputs(spark, old_path, new_path), [])


def test_warehouse_accounts_for_every_input_record(spark, tmp_path):
    ratings = ["1::1::2::5", "1::1::4::6", "2::7::3::", "1::2::3.5::1", "::1::5::1", ""]
    export = write_export(
        tmp_path / "export", ratings=ratings, users=["1::::25", "1::M", "3::F"]
    )
    (tmp_path / "export/movies.dat").write_text(
        "1::Café (1999)::B| A|B\n2\nx::y\n", "latin-1"
    )
    output = str(tmp_path / "output")
    main(
        [
            "warehouse",
            "--input-path",
            export,
            "--output-path",
            output,
            "--encoding",
            "ISO-8859-1",
        ]
    )
    expected = {
        "ratings": [(1, 1, 4, 6), (2, 7, 3, None)],
        "movies": [
            (1, True, "Café (1999)", "B| A|B", 1999),
            (2, True, None, None, None),
            (7, False, None, None, None),
        ],
        "users": [
            (1, True, "M", None, None, None),
            (2, False, None, None, None, None),
            (3, True, "F", None, None, None),
        ],
        "movie_genres": [(1, "A"), (1, "B")],
        "quarantine": [
            ("ratings", "not_whole_star", "1::2::3.5::1"),
            ("ratings", "null_id", "::1::5::1"),
            ("movies", "null_id", "x::y"),
        ],
        "account": [
            ("ratings", 5, 2, 1, 2),
            ("movies", 3, 2, 0, 1),
            ("users", 3, 2, 1, 0),
        ],
    }
    for name, rows in expected.items():
        assert_rows(open_table(spark, output, name), rows)


def test_release_suppresses_rare_profiles_and_pseudonymizes_user_ids(spark, tmp_path):
    profile_cases = [
        *[(("F", 25, 7, "01234-5"), ("F", 25, 7, "0"))] * 5,
        *[(("M", 25, 7, "12345"), ("M", 25, 7, None))] * 4,
        (("M", 25, 7, "1234"), ("M", 25, 7, None)),
        *(
            (("M", 35, occupation, "99999"), ("M", 35, None, None))
            for occupation in (0, 1, 2, 20, 21)
        ),
        (("F", 1, 3, "55555"), (None, None, None, None)),
        (("f", 2, -1, " 12345"), None),
    ]
    users = {7_000_000 + i: pair for i, pair in enumerate(profile_cases)}
    ratings = [(user, movie, 3.0, None) for user in [*users, 1] for movie in range(19)]
    ratings += [
        (user, 19, rating, rated_at)
        for user in users
        for rating, rated_at in [(5.0, 1), (2.0, 2)]
    ]
    ratings += [(user, 19, 4.5, 3) for user in [*users, 1]]
    profiles = [(user, *stored) for user, (stored, _) in users.items()] + [
        (1, "M", 25, 7, "12345")
    ]
    data_dir = write_tables(tmp_path / "data", ratings=ratings, user_profiles=profiles)

    released = queries.export_research_dataset(spark, data_dir, str(tmp_path))
    votes = [*((movie, 3, None) for movie in range(19)), (19, 2, 2)]
    expected = [
        (user, *vote, *masked)
        for user, (_, masked) in users.items()
        if masked
        for vote in votes
    ]
    assert_rows(released.drop("public_id"), expected)
    public_ids = [
        public_id
        for _, public_id in sorted(set(released["userid", "public_id"].collect()))
    ]
    assert public_ids != sorted(public_ids) == list(range(1, 17))
    assert not any(
        "70000" in part_file.read_text()
        for part_file in (tmp_path / "release").rglob("part-*")
    )


def test_release_handles_empty_input_and_rejects_nested_id_mapping_path(
    spark, empty_dir, tmp_path
):
    tables = read_tables(spark, empty_dir, "ratings", "user_profiles")
    release_path = str(tmp_path / "release")
    mapping_path = str(tmp_path / "release-link")
    with pytest.raises(ValueError, match="apart"):
        release_dataset(*tables, release_path, f"{release_path}/link")
    release_dataset(*tables, release_path, mapping_path)
    assert_rows(read_release(spark, release_path, mapping_path), [])
