"""Report row counts and sample rows for each table of a run."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cinetally.operators.joins import union_with_labels
from cinetally.operators.sampling import random_sample

SHOWN_ROWS = 10

logger = logging.getLogger(__name__)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact `row_count` for each `table_name`."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name")


def log_row_counts(counts: DataFrame) -> dict[str, int]:
    """Log the result of `row_counts`, one line per table, and return it keyed by table name."""
    counts_by_table = dict(counts.collect())
    for name, row_count in counts_by_table.items():
        logger.info("%s holds %d rows", name, row_count)
    return counts_by_table


def random_rows(
    tables: Mapping[str, DataFrame],
    counts: Mapping[str, int] | None = None,
    size: int = SHOWN_ROWS,
) -> DataFrame:
    """Union `size` random rows from each table, labeled with `table_name` and `sample_no`."""
    counts = counts or {}
    samples = {
        name: random_sample(df, size, counts.get(name)) for name, df in tables.items()
    }
    return union_with_labels(samples, "table_name")


def show_samples(
    samples: DataFrame, sort_column: str, tables: Mapping[str, DataFrame]
) -> None:
    """Print the samples per `table_name`, ordered by `sort_column`, with that table's columns."""
    collected = samples.sparkSession.createDataFrame(
        samples.toArrow().sort_by(sort_column)
    )
    for name, df in tables.items():
        columns = [column for column in df.columns if column in samples.columns]
        print(name)
        collected.filter(col("table_name") == name).select(*columns).show()
