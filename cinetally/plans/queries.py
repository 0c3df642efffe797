"""Entry points that run the batch job or its individual steps on a folder of input tables.

Queries that publish take an optional `output_path`, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.joins import union_by_name, union_with_labels
from cinetally.operators.sampling import seeded_sample
from cinetally.plans import audit, derive, erasure, publish, release, report, warehouse
from cinetally.plans.load import load_export_file
from cinetally.sources.archive import restore_export
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import materialize, resolve_output_folder
from cinetally.sources.tables import read_table, read_tables, write_table


def publish_movie_ratings(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run the full batch job on the archived export and return the union of its derived tables."""
    export_path = restore_export(
        spark, data_dir, ratings="rating_lines", movies="movie_lines"
    )
    published = publish.publish_export(
        spark, export_path, resolve_output_folder(spark, output_path), max_files
    )
    return union_with_labels(
        {name: published[name] for name in publish.DERIVED_TABLES}, "table_name"
    )


def load_ratings_file(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load the archived ratings.dat into a typed table."""
    export_path = restore_export(spark, data_dir, ratings="rating_lines")
    return load_export_file(
        spark, export_path, resolve_output_folder(spark, output_path), "ratings"
    )


def load_movies_file(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load the archived movies.dat into a typed table."""
    export_path = restore_export(spark, data_dir, movies="movie_lines")
    return load_export_file(
        spark, export_path, resolve_output_folder(spark, output_path), "movies"
    )


def load_users_file(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load the archived users.dat into a typed table."""
    export_path = restore_export(spark, data_dir, users="user_lines")
    return load_export_file(
        spark, export_path, resolve_output_folder(spark, output_path), "users"
    )


def load_legacy_movies_file(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Load a legacy movies.dat (single-byte encoding, no quoting) and flag malformed lines."""
    return load_export_file(
        spark,
        restore_export(spark, data_dir, movies="legacy_movie_lines"),
        resolve_output_folder(spark, output_path),
        "movies",
        encoding=encoding,
        quoting=False,
        flag_malformed=True,
    )


def movies_with_stats(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish the catalog with each movie's max, min and mean rating."""
    enriched = derive.movies_with_stats(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
    return write_table(
        enriched,
        join_path(resolve_output_folder(spark, output_path), "movies_with_stats"),
    )


def top_movies_per_user(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish each user's three highest ratings."""
    top_movies = derive.top_movies_per_user(read_table(spark, data_dir, "ratings"))
    return write_table(
        top_movies,
        join_path(resolve_output_folder(spark, output_path), "top_movies_per_user"),
    )


def rating_stats_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min and mean rating per movieid, including IDs not in the catalog."""
    return derive.rating_stats(read_table(spark, data_dir, "ratings"))


def ratings_ranked_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's ratings from highest to lowest."""
    return derive.ranked_ratings(read_table(spark, data_dir, "ratings"))


def sample_ratings_seeded(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample ten ratings deterministically for `seed`, regardless of the table's storage layout."""
    ratings = read_table(spark, data_dir, "ratings")
    return seeded_sample(
        ratings, ["userid", "movieid", "rated_at"], report.SHOWN_ROWS, seed
    )


def report_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the row counts of the job's two input and two derived tables."""
    counts = materialize(report.row_counts(_job_tables(spark, data_dir)), "row-counts")
    report.log_row_counts(counts)
    return counts


def report_random_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return ten random rows from each of the job's four tables."""
    tables = _job_tables(spark, data_dir)
    samples = materialize(report.random_rows(tables), "random-rows")
    report.show_samples(samples, "sample_no", tables)
    columns = union_by_name(tables[name] for name in publish.DERIVED_TABLES).columns
    return samples.select("table_name", "sample_no", *columns)


def preview_enriched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with and without statistics, then query its first ten movies."""
    tables = _job_tables(spark, data_dir)
    output_path = resolve_output_folder(spark)
    movie_tables = {name: tables[name] for name in ("movies", "movies_with_stats")}
    publish.write_tables(movie_tables, output_path)
    return audit.preview_output(spark, output_path)


def audit_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables, then check their columns, user coverage and row counts."""
    output_path = resolve_output_folder(spark)
    publish.write_tables(_job_tables(spark, data_dir), output_path)
    return audit.check_output(spark, output_path)


def erase_users(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish the four tables, erase closed accounts, and return the three affected tables."""
    output_path = resolve_output_folder(spark, output_path)
    publish.write_tables(_job_tables(spark, data_dir), output_path)
    tables = erasure.erase_users(
        output_path, read_table(spark, data_dir, "account_closures")
    )
    affected_tables = {
        name: tables[name] for name in ("ratings", *publish.DERIVED_TABLES)
    }
    return union_with_labels(affected_tables, "table_name")


def publish_rating_warehouse(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build the warehouse tables from the archived export and return the denormalized ratings."""
    files = {"ratings": "rating_lines", "movies": "movie_lines", "users": "user_lines"}
    export_path = restore_export(spark, data_dir, **files)
    tables = warehouse.publish_warehouse(
        spark, export_path, resolve_output_folder(spark, output_path)
    )
    return warehouse.denormalize_ratings(tables)


def export_research_dataset(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export pseudonymized ratings and profiles, then read the release back."""
    output_path = resolve_output_folder(spark, output_path)
    paths = join_path(output_path, "release"), join_path(output_path, "link")
    release.release_dataset(
        *read_tables(spark, data_dir, "ratings", "user_profiles"), *paths
    )
    return release.read_release(spark, *paths)


def _job_tables(spark: SparkSession, data_dir: str) -> publish.Tables:
    inputs = {name: read_table(spark, data_dir, name) for name in publish.INPUT_TABLES}
    return inputs | publish.derive_tables(**inputs)
