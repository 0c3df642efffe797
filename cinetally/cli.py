"""Command-line interface. All path arguments accept a plain path or a storage URI."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetally import schemas
from cinetally.incremental.catalog import Catalog
from cinetally.incremental.current_ratings import CurrentRatings, TopLists
from cinetally.incremental.monthly_ratings import MonthlyRatings
from cinetally.incremental.movie_stats import MovieStats
from cinetally.named_queries import named_queries
from cinetally.plans import audit
from cinetally.plans.compare import compare_outputs
from cinetally.plans.erasure import erase_users
from cinetally.plans.load import EXPORT_FILES, load_export_file
from cinetally.plans.publish import publish_export
from cinetally.plans.release import release_dataset
from cinetally.plans.report import log_row_counts, row_counts
from cinetally.plans.warehouse import publish_warehouse
from cinetally.quality.quarantine import load_ratings_strictly, read_numbered_lines
from cinetally.session import job_session
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import materialize
from cinetally.sources.tables import write_table
from cinetally.streaming.activity import GenreActivity, LiveSessions
from cinetally.streaming.feeds import read_parquet_stream, read_text_stream
from cinetally.streaming.ingest import RatingFileIngest, UpdateLog
from cinetally.streaming.results import LiveMovieStats, LiveTopMovies

INCREMENTAL_TABLES = {
    "current-ratings": CurrentRatings,
    "movie-stats": MovieStats,
    "top-movies": TopLists,
    "catalog": Catalog,
    "monthly-ratings": MonthlyRatings,
}

# Job name -> (job class, Parquet source schema or None for text, whether it needs the catalog).
STREAM_JOBS = {
    "rating-files": (RatingFileIngest, None, False),
    "movie-stats": (LiveMovieStats, schemas.RATINGS, True),
    "top-movies": (LiveTopMovies, schemas.RATINGS, False),
    "update-log": (UpdateLog, schemas.RATING_UPDATES, True),
    "genre-activity": (GenreActivity, schemas.RATING_UPDATES, True),
    "sittings": (LiveSessions, schemas.RATING_UPDATES, False),
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:<32} {_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cinetally").setLevel(logging.INFO)
    with job_session(f"cinetally {args.command}") as spark:
        return args.run(spark, args) or 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        for option in path_options:
            subparser.add_argument(option, required=True)
        subparser.set_defaults(run=handler)
        return subparser

    publish = add_command("publish", _publish, "--input-path", "--output-path")
    publish.add_argument(
        "--max-files", type=int, help="most data files per table (default: any)"
    )
    publish.add_argument("--encoding", default="UTF-8")

    check = add_command("check", _check, "--output-path")
    check.add_argument(
        "--deep", action="store_true", help="also recompute and compare the results"
    )
    check.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )

    sql = add_command("sql", _sql, "--output-path")
    sql.add_argument("statement")
    sql.add_argument(
        "--result-path", help="write the result here instead of showing it"
    )

    load = add_command("load", _load, "--input-path", "--output-path")
    load.add_argument("file", choices=EXPORT_FILES)
    load.add_argument("--encoding", default="UTF-8")
    load.add_argument("--quoting", action=argparse.BooleanOptionalAction, default=True)
    load.add_argument("--flag-malformed", action="store_true")

    add_command("quarantine", _quarantine, "--input-path", "--output-path")

    compare = add_command("compare", _compare, "--old-path", "--new-path")
    compare.add_argument(
        "--result-path", help="write the result here instead of showing it"
    )

    add_command("erase", _erase, "--output-path", "--closures-path")

    warehouse = add_command("warehouse", _warehouse, "--input-path", "--output-path")
    warehouse.add_argument("--encoding", default="UTF-8")

    add_command(
        "release",
        _release,
        "--ratings-path",
        "--profiles-path",
        "--output-path",
        "--link-path",
    )

    refresh = add_command("refresh", _refresh, "--output-path")
    refresh.add_argument("table", choices=INCREMENTAL_TABLES)
    refresh.add_argument(
        "--history-path", help="Parquet from which to create a missing table"
    )
    refresh.add_argument("--batch-path", help="Parquet with the changes to apply")
    refresh.add_argument(
        "--movies-path", help="the catalogue, to publish movie-stats with"
    )
    refresh.add_argument(
        "--result-path", help="write the table here instead of showing it"
    )

    stream = add_command("stream", _stream, "--input-path", "--output-path")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--movies-path", help="the catalogue, for the jobs that need it"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )

    subparsers.add_parser("list", help="List the named queries.")
    query = add_command("query", _query, "--data-dir")
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument(
        "--output-path", help="where a query that stores tables keeps them"
    )
    query.add_argument(
        "--result-path", help="write the result here instead of showing it"
    )
    return parser


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish the four output tables from ratings.dat and movies.dat."""
    publish_export(
        spark, args.input_path, args.output_path, args.max_files, args.encoding
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run consistency checks across the four published tables."""
    checks = materialize(audit.check_output(spark, args.output_path), "checks")
    checks.show()
    passed = checks.filter("NOT passed").isEmpty()
    if args.deep:
        tables = audit.open_output(spark, args.output_path)
        audit.summarize_tables(tables).show()
        mismatches = materialize(audit.find_mismatches(tables), "mismatches")
        mismatches.show()
        passed = passed and mismatches.isEmpty()
    return int(args.strict and not passed)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL against the four published tables."""
    audit.open_output(spark, args.output_path)
    _write_or_show(spark.sql(args.statement), args.result_path)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one export file into a typed table."""
    options = {
        name: getattr(args, name) for name in ("encoding", "quoting", "flag_malformed")
    }
    table = load_export_file(
        spark, args.input_path, args.output_path, args.file, **options
    )
    log_row_counts(row_counts({args.file: table}))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load ratings.dat with strict validation and quarantine invalid lines."""
    lines = read_numbered_lines(spark, join_path(args.input_path, "ratings.dat"))
    load_ratings_strictly(lines, args.output_path)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the movies and users whose results differ between two published outputs."""
    _write_or_show(
        compare_outputs(spark, args.old_path, args.new_path), args.result_path
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete closed accounts from the published tables (idempotent)."""
    closed_accounts = spark.read.parquet(args.closures_path)
    log_row_counts(row_counts(erase_users(args.output_path, closed_accounts)))


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build warehouse tables with unique keys from ratings.dat, movies.dat and users.dat."""
    publish_warehouse(spark, args.input_path, args.output_path, args.encoding)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export ratings and profiles for research with pseudonymized user IDs."""
    ratings, profiles = map(spark.read.parquet, (args.ratings_path, args.profiles_path))
    release_dataset(ratings, profiles, args.output_path, args.link_path)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one batch of changes to an incremental table (idempotent)."""
    table = INCREMENTAL_TABLES[args.table](spark, args.output_path)
    if args.history_path:
        table.create(spark.read.parquet(args.history_path))
    if args.batch_path:
        table.apply(spark.read.parquet(args.batch_path))
    if isinstance(table, MovieStats) and args.movies_path:
        _write_or_show(
            table.publish(spark.read.parquet(args.movies_path)), args.result_path
        )
    else:
        _write_or_show(table.read(), args.result_path)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that processes each file in the input directory exactly once."""
    job_class, schema, needs_movies = STREAM_JOBS[args.job]
    if needs_movies and not args.movies_path:
        raise SystemExit(f"The job {args.job} needs --movies-path")
    catalog_args = [spark.read.parquet(args.movies_path)] if needs_movies else []
    job = job_class(spark, args.output_path, *catalog_args)
    path = args.input_path
    source = (
        read_parquet_stream(spark, path, schema)
        if schema
        else read_text_stream(spark, path)
    )
    if args.interval:
        job.start(source, args.interval).awaitTermination()
    else:
        job.catch_up(source)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    query = named_queries()[args.name]
    options = {"output_path": args.output_path} if args.output_path else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"The query {args.name} takes no --output-path")
    _write_or_show(query(spark, args.data_dir, **options), args.result_path)


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        write_table(result, path)
    else:
        result.show()


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
