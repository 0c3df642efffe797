"""Exact deduplication as a stateful stream over incoming Parquet files.

State is keyed by text digest, stored in RocksDB and never expires. It holds no text, only the id
and locator (file and row) of the first document with that digest. Later documents with a matching
digest are compared with that document byte by byte to guard against hash collisions.

State is maintained by a streaming aggregation. Unlike `dropDuplicates`, it combines duplicates
map-side before the shuffle, so a text with millions of copies does not become a hot key.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    nullif,
    sha2,
    struct,
    xxhash64,
)

from cinetally.llm.corpus import deduplicate_documents, texts
from cinetally.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    skew_join,
    union_by_name,
)
from cinetally.session import ROCKSDB_STATE_STORE_CONFIG, settings
from cinetally.sources.filesystem import (
    join_path,
    list_committed_folders,
    mark_committed,
)
from cinetally.sources.scratch import ScratchTables, new_scratch_path
from cinetally.sources.tables import create_empty_table, write_table
from cinetally.streaming.feeds import MAX_BATCH_BYTES, read_parquet_stream

_INPUT_SCHEMA = "doc_id bigint, text string"

# `variant` holds the text if it differs from the first with that digest (a collision), else null.
_LOG_SCHEMA = "doc_id bigint, digest string, variant string"

# Share one memory budget across an executor's state stores, and disable disk preallocation.
_STATE_SETTINGS = ROCKSDB_STATE_STORE_CONFIG | {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


class ExactDeduplicator:
    """Streaming deduplicator that checkpoints its state under `path` and resumes after any stop.

    Input files must not be moved or deleted, because the state references their rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._checkpoint_path = join_path(path, "checkpoint")
        self._log_path = join_path(path, "log")
        self._digest = digest

    def catch_up(self, source: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Process all new data in `source`, a Parquet file or directory, then stop."""
        # A streaming source can only read a single file through a glob pattern.
        parent, slash, name = source.rstrip("/").rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
        stream = _texts_with_locators(
            read_parquet_stream(self._spark, pattern, _INPUT_SCHEMA, max_batch_bytes)
        )
        incoming = stream.select(
            self._digest(col("text")).alias("digest"), "doc_id", "locator"
        )
        state = (
            incoming.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("batch_time", "doc_id", "locator")).alias("first"))
        )
        writer = union_by_name([incoming, state]).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._log).trigger(availableNow=True)
        with settings(self._spark, _STATE_SETTINGS):
            query = writer.start(checkpointLocation=self._checkpoint_path)
        query.awaitTermination()

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` per processed document.

        Among identical texts, the largest id is kept regardless of arrival order. Null text is
        treated as empty. Repeated rows count as one document, and rows without an id are dropped.
        """
        batches = list_committed_folders(self._spark, self._log_path)
        log = create_empty_table(self._spark, _LOG_SCHEMA)
        if batches:
            batch_dirs = (join_path(self._log_path, batch) for batch in batches)
            log = self._spark.read.schema(_LOG_SCHEMA).parquet(*batch_dirs).distinct()
        groups = log.groupBy("digest", "variant").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        joined = null_safe_join(log, groups, ["digest", "variant"], "inner")
        return joined.select("doc_id", "keep_id", "group_size", is_kept, "digest")

    def _log(self, batch: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's digest matches and log its documents, overwriting on retry."""
        with ScratchTables(self._spark) as scratch:
            batch.write.parquet(staging_path := scratch.path("batch"))
            rows = self._spark.read.schema(batch.schema).parquet(staging_path)
            is_state = col("first").isNotNull()
            state = rows.filter(is_state).select(
                "digest", col("first.locator").alias("original")
            )
            incoming = skew_join(rows.filter(~is_state).drop("first"), state, "digest")
            incoming = scratch.table(incoming, "arrivals")

            is_match = col("locator") != col("original")
            originals = incoming.filter(~is_match).select("doc_id", "digest")
            batch_dir = join_path(self._log_path, f"{batch_id:010d}")
            write_table(
                union_by_name(
                    [self._compare(incoming.filter(is_match), scratch), originals]
                ),
                batch_dir,
            )
            mark_committed(self._spark, batch_dir)

    def _compare(self, matches: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Compare digest matches with their originals and return their log rows.

        Only the files that contain a match or its original are read.
        """
        locators = matches.select(
            explode(array("locator", "original")).alias("locator")
        )
        counts_by_file = dict(locators.groupBy("locator.file").count().collect())
        if not counts_by_file:
            return create_empty_table(self._spark, _LOG_SCHEMA)
        join_key = xxhash64("locator").alias("key")
        keys = broadcast_if_small(
            locators.select(join_key).distinct(), sum(counts_by_file.values())
        )
        source_docs = _texts_with_locators(
            self._spark.read.schema(_INPUT_SCHEMA).parquet(
                *map(unquote, counts_by_file)
            )
        )
        fetched = source_docs.select(join_key, "locator", "text").join(
            keys, "key", "left_semi"
        )
        fetched = scratch.table(fetched.drop("key"), "texts")

        originals = fetched.toDF("original", "original_text")
        pairs = skew_join(matches.join(fetched, "locator"), originals, "original")
        return pairs.select(
            "doc_id", "digest", nullif("text", "original_text").alias("variant")
        )


def find_duplicates_in_files(
    spark: SparkSession, source: str, batches: int = 2
) -> DataFrame:
    """Stream a Parquet table directly from `source` and return `ExactDeduplicator.decisions`.

    Any micro-batch may have to re-read earlier files, so the number of micro-batches is capped at
    `batches`. With a fixed batch size, it would grow with the table.
    """
    rows = spark.read.schema(_INPUT_SCHEMA).parquet(source)
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    (batch_bytes,) = files.selectExpr(
        f"sum(file_size) DIV {batches:d} + max(file_size)"
    ).first()
    deduplicator = ExactDeduplicator(spark, new_scratch_path(spark, "exact-dedup"))
    deduplicator.catch_up(source, batch_bytes or MAX_BATCH_BYTES)
    return deduplicator.decisions()


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet for streaming and return `ExactDeduplicator.decisions`."""
    with ScratchTables(docs.sparkSession) as scratch:
        write_table(
            deduplicate_documents(texts(docs)), staging_path := scratch.path("inbox")
        )
        return find_duplicates_in_files(docs.sparkSession, staging_path)


def _texts_with_locators(docs: DataFrame) -> DataFrame:
    locator = expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    )
    return texts(docs.withColumn("locator", locator), "locator").filter(
        "doc_id IS NOT NULL"
    )
