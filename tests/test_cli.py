"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import cinetally
from cinetally.cli import main
from cinetally.named_queries import named_queries, get_reference_sql
from tests.support import assert_matches_sql, assert_rows, list_data_files, write_export


@pytest.fixture
def paths(tmp_path):
    export_dir = write_export(
        tmp_path / "in",
        ratings=["1::1::5::9", "1::2::3.5::9"],
        movies=['1::"Harbor"::Drama'],
    )
    return ["--input-path", export_dir, "--output-path", str(tmp_path / "out")]


@pytest.mark.parametrize(
    "given", [[], ["--input-path", "in"], ["--output-path", "out"]]
)
def test_publish_requires_both_paths(given):
    with pytest.raises(SystemExit):
        main(["publish", *given])


def test_publish_runs_as_subprocess(paths, tmp_path):
    command = [sys.executable, "-m", "cinetally", "publish", *paths, "--max-files", "1"]
    project_root = Path(cinetally.__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
    assert "top_movies_per_user holds 2 rows" in result.stderr
    assert len(list_data_files(tmp_path / "out")) == 4


def test_only_deep_check_detects_overwritten_ratings(spark, paths, tmp_path, capsys):
    output_args = paths[2:]
    main(["publish", *paths])
    write_export(tmp_path / "in", ratings=["1::1::2::9", "1::2::3.5::9"])
    main(["load", "ratings", *paths])
    assert main(["check", "--strict", *output_args]) == 0
    assert main(["check", "--strict", "--deep", *output_args]) == 1

    main(
        [
            "sql",
            *output_args,
            "SELECT upper(title) FROM movies_with_stats WHERE movieId = 1",
        ]
    )
    assert "HARBOR" in capsys.readouterr().out


def test_load_forwards_reader_options(spark, paths, tmp_path):
    main(["load", "movies", *paths, "--no-quoting", "--flag-malformed"])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/movies")),
        [(1, '"Harbor"', "Drama", False)],
    )


def test_publish_erase_and_compare_latin_1_export(spark, paths, tmp_path):
    (tmp_path / "in/movies.dat").write_text("1::Café::Drama\n", "latin-1")
    old_dir, new_dir, closures_dir, diff_dir = (
        str(tmp_path / name) for name in ("old", "new", "gone", "diff")
    )
    for output_dir in (old_dir, new_dir):
        main(
            [
                "publish",
                *paths[:2],
                "--output-path",
                output_dir,
                "--encoding",
                "ISO-8859-1",
            ]
        )
    assert_rows(spark.read.parquet(f"{new_dir}/movies"), [(1, "Café", "Drama")])

    spark.range(2).toDF("userid").write.parquet(closures_dir)
    main(["erase", "--output-path", new_dir, "--closures-path", closures_dir])
    main(
        [
            "compare",
            "--old-path",
            old_dir,
            "--new-path",
            new_dir,
            "--result-path",
            diff_dir,
        ]
    )
    assert_rows(
        spark.read.parquet(diff_dir),
        [
            ("movie", 1, "changed", 5, None, None, None),
            ("user", 1, "removed", None, None, [1, 2], None),
        ],
    )


def test_quarantine_writes_rejected_lines(spark, paths, tmp_path):
    main(["quarantine", *paths])
    rejected_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows(rejected_df, [(2, "1::2::3.5::9", "not_whole_star")])


def test_stream_ingests_each_file_once_regardless_of_age(spark, tmp_path):
    input_dir = write_export(tmp_path / "inbox", recent=["1::1::5::9"])
    command = [
        "stream",
        "rating-files",
        "--input-path",
        input_dir,
        "--output-path",
        str(tmp_path),
    ]
    main(command)
    write_export(input_dir, ancient=["2::2::4::8"])
    os.utime(f"{input_dir}/ancient.dat", (1_000_000, 1_000_000))
    main(command)
    output_df = spark.read.parquet(str(tmp_path / "table"))
    assert_rows(output_df, [(1, 1, 5, 9, None), (2, 2, 4, 8, None)])


def test_stream_movie_stats_requires_movies_path(spark, paths):
    with pytest.raises(SystemExit, match="--movies-path"):
        main(["stream", "movie-stats", *paths])


def test_refresh_is_idempotent(spark, small_dir, tmp_path):
    inputs = {"history": "ratings", "batch": "rating_updates", "movies": "movies"}
    options = [
        f"--{option}-path={small_dir}/{table}.parquet"
        for option, table in inputs.items()
    ]
    for _ in range(2):
        main(["refresh", "movie-stats", "--output-path", str(tmp_path), *options])
    published_df = spark.read.parquet(str(tmp_path / "movies_with_stats"))
    assert_matches_sql(
        published_df,
        small_dir,
        get_reference_sql(named_queries()["refresh_movie_stats"]),
    )


def test_named_queries_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(named_queries())

    result_dir = str(tmp_path / "sample")
    main(
        [
            "query",
            "sample_ratings_seeded",
            "--data-dir",
            small_dir,
            "--result-path",
            result_dir,
        ]
    )
    assert spark.read.parquet(result_dir).count() == 10


def test_only_queries_that_write_tables_accept_output_path(spark, small_dir, tmp_path):
    options = ["--data-dir", small_dir, "--output-path", str(tmp_path)]
    main(["query", "movies_with_stats", *options])
    assert list_data_files(tmp_path / "movies_with_stats")
    with pytest.raises(SystemExit, match="--output-path"):
        main(["query", "cohort_retention", *options])
