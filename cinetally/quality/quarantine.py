"""Strict loading of the ratings file, quarantining each invalid line with a rejection reason."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    when,
)

from cinetally.functions.ratings import is_whole_star
from cinetally.operators.ranking import number_rows
from cinetally.schemas import RATINGS
from cinetally.sources.delimited import parse_lines, read_lines
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import materialize
from cinetally.sources.tables import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StrictLoadResult:
    """The output tables of a strict load and its accepted, rejected and skipped line counts."""

    ratings: DataFrame
    quarantine: DataFrame
    accepted: int
    rejected: int
    skipped: int


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `raw_line` with a 1-based `line_no`. Files in a directory are ordered by name."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    keyed_lines = materialize(
        read_lines(spark, path).withColumn("place", sort_key), "lines"
    )
    return number_rows(keyed_lines, [], ["place"]).select(
        col("position").alias("line_no"), "raw_line"
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines and set `reason` to the first failed check, or null if valid.

    The reasons are 'field_count', 'unreadable', 'missing' (an empty field) and 'not_whole_star'.
    """
    has_null = reduce(or_, [col(name).isNull() for name in RATINGS.names])
    validation_error = when(has_null, "missing").when(
        ~is_whole_star(), "not_whole_star"
    )
    records = parse_lines(lines, RATINGS)
    return records.withColumn("reason", coalesce("defect", validation_error)).drop(
        "defect"
    )


def load_ratings_strictly(lines: DataFrame, output_path: str) -> StrictLoadResult:
    """Split numbered lines into the `ratings` and `quarantine` tables under `output_path`.

    Lines are parsed once, and the raw text is retained only for rejected lines.
    """
    is_rejected = col("reason").isNotNull()
    validated = materialize(
        validate_rating_lines(lines).withColumn(
            "raw_line", when(is_rejected, col("raw_line"))
        ),
        "judged-lines",
    )
    ratings = write_table(
        validated.filter(~is_rejected).select(*RATINGS.names),
        join_path(output_path, "ratings"),
    )
    quarantine = write_table(
        validated.filter(is_rejected).select("line_no", "raw_line", "reason"),
        join_path(output_path, "quarantine"),
    )
    accepted = ratings.count()
    rejected = quarantine.count()
    skipped = lines.count() - accepted - rejected
    logger.info(
        "Accepted %d lines, rejected %d, skipped %d", accepted, rejected, skipped
    )
    return StrictLoadResult(ratings, quarantine, accepted, rejected, skipped)
