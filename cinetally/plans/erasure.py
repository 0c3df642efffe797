"""Delete the data of closed user accounts from a published output."""

from pyspark.sql import DataFrame

from cinetally.operators.joins import skew_join
from cinetally.plans.publish import Tables, derive_tables, write_tables
from cinetally.sources.filesystem import (
    join_path,
    list_committed_folders,
    mark_committed,
)
from cinetally.sources.tables import open_table, write_table


def erase_users(output_path: str, closures: DataFrame) -> Tables:
    """Delete all rows for each `userid` in `closures` from the output and return its four tables.

    The published ratings are the only copy, so the retained rows are staged in `_erasure/ratings`
    before the overwrite. A commit log tracks which copy is complete: the staged one after an odd
    number of steps. A rerun therefore recovers from a failure at any point without data loss,
    but it must happen before anything else writes to the output.
    """
    spark = closures.sparkSession
    staging_path = join_path(output_path, "_erasure")
    closed_ids = closures.select("userid").distinct()
    step = len(list_committed_folders(spark, join_path(staging_path, "steps")))

    def copy_retained_ratings(source: str, target: str, step_number: int) -> DataFrame:
        retained = skew_join(
            open_table(spark, source, "ratings"), closed_ids, "userid", "left_anti"
        )
        written = write_tables({"ratings": retained}, target)["ratings"]
        mark_committed(spark, join_path(staging_path, "steps", str(step_number)))
        return written

    movies = open_table(spark, output_path, "movies")
    if step % 2 == 0:
        step += 1
        copy_retained_ratings(output_path, staging_path, step)
    ratings = copy_retained_ratings(staging_path, output_path, step + 1)
    write_table(ratings.limit(0), join_path(staging_path, "ratings"))
    inputs = {"ratings": ratings, "movies": movies}
    return inputs | write_tables(derive_tables(**inputs), output_path)
