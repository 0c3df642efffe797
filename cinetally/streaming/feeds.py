"""Streaming file sources and lateness checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cinetally.functions.periods import SECONDS_PER_DAY
from cinetally.sources.delimited import decode_lines

# Maximum input size per micro-batch. A larger backlog is split across batches.
MAX_BATCH_BYTES = 64 * 1024**3

# An update is on time if it is received within this many seconds of its event time (`rated_at`).
ALLOWED_LATENESS_SECONDS = SECONDS_PER_DAY


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a folder."""
    return _create_stream_reader(spark, max_batch_bytes).schema(schema).parquet(folder)


def read_text_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream lines from the text files that arrive in a folder into a `raw_line` column."""
    return decode_lines(_create_stream_reader(spark, max_batch_bytes).text(folder))


def is_late() -> Column:
    """Check whether an update exceeds the allowed lateness. Null if `rated_at` is null."""
    return col("rated_at") < unix_seconds("received_at") - ALLOWED_LATENESS_SECONDS


def is_on_time() -> Column:
    """Check whether `received_at` is within the allowed lateness before or after `rated_at`."""
    return ~is_late() & (
        col("rated_at") <= unix_seconds("received_at") + ALLOWED_LATENESS_SECONDS
    )


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int
) -> DataStreamReader:
    # By default, Spark silently skips files over a week older than the newest file it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
