"""The batch job: read two text files from an export and publish four Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.concurrency import in_parallel
from cinetally.plans.derive import movies_with_stats, top_movies_per_user
from cinetally.plans.load import read_export_file
from cinetally.plans.report import log_row_counts, random_rows, row_counts, show_samples
from cinetally.sources.filesystem import join_path
from cinetally.sources.tables import logging_failure, write_table

INPUT_TABLES = ("ratings", "movies")
DERIVED_TABLES = ("top_movies_per_user", "movies_with_stats")
PUBLISHED_TABLES = INPUT_TABLES + DERIVED_TABLES

Tables = dict[str, DataFrame]


def derive_tables(ratings: DataFrame, movies: DataFrame) -> Tables:
    """Build the two derived tables, keyed by output folder name."""
    return {
        "top_movies_per_user": top_movies_per_user(ratings),
        "movies_with_stats": movies_with_stats(ratings, movies),
    }


def write_tables(
    tables: Tables, output_path: str, max_files: int | None = None
) -> Tables:
    """Overwrite each table's folder in parallel and return the written tables.

    A failed write is logged with its table name, and the error aborts the run.
    """

    def write(name: str) -> DataFrame:
        with logging_failure("write", name):
            return write_table(tables[name], join_path(output_path, name), max_files)

    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, in_parallel(spark, write, tables)))


def publish_tables(
    ratings: DataFrame,
    movies: DataFrame,
    output_path: str,
    max_files: int | None = None,
) -> Tables:
    """Publish the input and derived tables under `output_path` and return the written tables.

    Derived tables are computed from the written inputs, so the text is parsed only once, no
    caching is needed, and each query benefits from column pruning.

    The four writes are not a single transaction. Each overwrites its whole folder, so rerunning
    the job repairs any partial output from an interrupted run.
    """
    inputs = write_tables(
        {"ratings": ratings, "movies": movies}, output_path, max_files
    )
    return inputs | write_tables(derive_tables(**inputs), output_path, max_files)


def publish_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_files: int | None = None,
    encoding: str = "UTF-8",
) -> Tables:
    """Run the full job on `ratings.dat` and `movies.dat`, then report row counts and samples.

    If either file is missing, the job fails before overwriting anything.
    """
    ratings, movies = (
        read_export_file(spark, input_path, name, encoding=encoding)
        for name in INPUT_TABLES
    )
    published = publish_tables(ratings, movies, output_path, max_files)
    counts = log_row_counts(row_counts(published))
    show_samples(random_rows(published, counts), "sample_no", published)
    return published
