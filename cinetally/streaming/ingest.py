"""Jobs that ingest a stream into an append-only table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cinetally.operators.joins import skew_join
from cinetally.plans.views import get_catalog_movie_ids
from cinetally.schemas import RATINGS
from cinetally.sources.delimited import parse_lines
from cinetally.sources.ledger import UpdateLedger
from cinetally.streaming.feeds import is_late
from cinetally.streaming.job import StreamJob


class RatingFileIngest(StreamJob):
    """Parses incoming rating files into typed rows, preserving malformed lines in `bad_line`.

    The file sink's metadata log makes each micro-batch visible exactly once.
    """

    schema = (
        "userid bigint, movieid bigint, rating float, rated_at bigint, bad_line string"
    )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        bad_line = when(col("defect").isNotNull(), col("raw_line")).alias("bad_line")
        parsed_df = parse_lines(stream_df, RATINGS).select(*RATINGS.names, bad_line)
        return parsed_df.writeStream.format("parquet").option("path", self._table_path)


class UpdateLog(StreamJob):
    """Stores deduplicated rating updates with `late` and `listed` (movie is in the catalog) flags.

    Redeliveries can arrive at any time, and late rows are never dropped. The output table also
    serves as the deduplication ledger.
    """

    schema = (
        "update_id bigint, userid bigint, movieid bigint, rating float, rated_at bigint, "
        "listed boolean, late boolean"
    )

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame) -> None:
        super().__init__(spark, path)
        self._listed = get_catalog_movie_ids(movies).withColumn("listed", lit(True))
        self._ledger = UpdateLedger(spark, self._table_path, self.schema)

    def read(self) -> DataFrame:
        return self._ledger.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(stream_df, self._append)

    def _append(self, batch_df: DataFrame, version: int) -> None:
        joined_df = skew_join(
            self._ledger.unseen(batch_df, version), self._listed, "movieid", "left"
        )
        flag_columns = {"listed": col("listed").isNotNull(), "late": is_late()}
        self._ledger.admit(joined_df.withColumns(flag_columns), version)
