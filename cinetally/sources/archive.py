"""Replay archived input in the form that jobs receive it: as text files or as batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cinetally.concurrency import in_parallel
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import read_table


def to_text_lines(lines: DataFrame) -> DataFrame:
    """Convert archived lines to the single column the text writer expects, preserving the bytes."""
    return lines.select(col("raw_line").cast("string").alias("value"))


def restore_export(spark: SparkSession, data_dir: str, **line_tables: str) -> str:
    """Write each archived line table to `<name>.dat` in a new directory and return its path."""
    export_dir = new_scratch_path(spark, "export")

    def restore_table(name: str) -> None:
        lines = read_table(spark, data_dir, line_tables[name])
        to_text_lines(lines).write.text(join_path(export_dir, f"{name}.dat"))

    in_parallel(spark, restore_table, line_tables)
    return export_dir


def split_into_batches(df: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split a file-backed DataFrame into `num_batches` batches, with each row in exactly one.

    Each batch covers an equal range of the per-file row index.
    """
    row_index = col("_metadata.row_index")
    min_index, max_index = (
        bound or 0 for bound in df.agg(F.min(row_index), F.max(row_index)).first()
    )
    boundaries = [
        min_index + (max_index - min_index + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter((row_index >= start) & (row_index < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
