"""Helpers for reading and writing Parquet input and output tables."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from cinetally import schemas
from cinetally.sources.filesystem import join_path

# Write one file per task regardless of session config, with small row groups for parallel reads.
_CAPPED_FILE_OPTIONS = {"maxRecordsPerFile": 0, "parquet.block.size": 8 * 1024**2}

logger = logging.getLogger(__name__)


@contextmanager
def logging_failure(action: str, name: str) -> Iterator[None]:
    """Log the action and table name if the block raises an exception, then re-raise it."""
    try:
        yield
    except Exception:
        logger.error("Could not %s the table %s", action, name)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet` with its schema from `schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def write_table(
    df: DataFrame,
    path: str,
    max_files: int | None = None,
    is_materialized: bool = False,
) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and read the result back.

    `max_files` caps the number of data files. It adds a shuffle so that only the write stage is
    limited to that many tasks and upstream stages keep their parallelism. If `df` is a plain table
    scan, set `is_materialized` to coalesce instead: each task then streams its share of the
    compressed input files without a shuffle.
    """
    if max_files is None:
        writer = df.write
    elif max_files >= 1:
        if is_materialized:
            output_df = df.coalesce(max_files)
        else:
            output_df = df.repartitionById(max_files, spark_partition_id() % max_files)
        writer = output_df.write.options(**_CAPPED_FILE_OPTIONS)
    else:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table `<root>/<name>`, inferring the schema from its files."""
    with logging_failure("read", name):
        return spark.read.parquet(join_path(root, name))


def open_tables(
    spark: SparkSession, root: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read Parquet tables under `root` with inferred schemas and register each as a temp view.

    A missing table raises an error before any view is replaced.
    """
    tables = {name: open_table(spark, root, name) for name in names}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
