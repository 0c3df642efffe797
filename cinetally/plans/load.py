"""Load individual export files into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally import schemas
from cinetally.sources.delimited import read_delimited
from cinetally.sources.filesystem import join_path
from cinetally.sources.tables import logging_failure, write_table

# An export is a folder containing one `<name>.dat` file for each of these schemas.
EXPORT_FILES = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "users": schemas.USER_PROFILES,
}


def read_export_file(
    spark: SparkSession, input_path: str, name: str, **read_options: str | bool
) -> DataFrame:
    """Read `<input_path>/<name>.dat`, passing `read_options` to `read_delimited`."""
    path = join_path(input_path, f"{name}.dat")
    with logging_failure("read", name):
        return read_delimited(spark, path, EXPORT_FILES[name], **read_options)


def load_export_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    name: str,
    **read_options: str | bool,
) -> DataFrame:
    """Overwrite `<output_path>/<name>` with the export file's records and return the table."""
    records = read_export_file(spark, input_path, name, **read_options)
    with logging_failure("write", name):
        return write_table(records, join_path(output_path, name))
