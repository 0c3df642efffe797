"""Corpus table readers and the document and word definitions shared by the operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    max_by,
    regexp_extract_all,
    struct,
)

from cinetally.sources.filesystem import join_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"

# Words are separated by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents_path(data_dir: str) -> str:
    """Return the path of the `documents` table in `data_dir`."""
    return join_path(data_dir, "documents.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENTS).parquet(documents_path(data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which covers a subset of the documents."""
    return spark.read.schema(LABELS).parquet(join_path(data_dir, "labels.parquet"))


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id`, `text` and the given columns, replacing null text with an empty string."""
    text = coalesce("text", lit("")).alias("text")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text, *columns)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, dropping null ids and preserving all columns.

    When rows share an id, the one whose text sorts last is kept. Uniqueness is checked first to
    avoid shuffling the full table when there are no duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct("*")
    max_row = max_by(row, struct("text", row.cast("string"))).alias("row")
    return docs.groupBy("doc_id").agg(max_row).select("row.*")


def words(text: Column | str) -> Column:
    """Split a text into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold` out of `num_folds`. Folds are stable across runs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` rows of a materialised table, ordered by descending `count`.

    Ties that straddle the limit are excluded. The cutoff comes from a histogram of the counts,
    because a plain top-k would send `limit` rows from every task to a single task.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("rows"))
    top_bins = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        top_bins["rows"].to_numpy().cumsum() > limit
    ]
    top_rows = counts.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    sort_keys = [("count", "descending"), (counts.columns[0], "ascending")]
    return top_rows.sort_by(sort_keys).combine_chunks()
