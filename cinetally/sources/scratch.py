"""Intermediate tables, written to the shared checkpoint folder so they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager, ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.filesystem import join_path, own_folder, ensure_temp_folder
from cinetally.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER_NAME = f"cinetally-{uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    If none is set, fall back to a temporary folder only in local mode, where tasks share one disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinetally-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable MLlib checkpointing, even if the checkpoint folder was configured after startup."""
    folder = get_checkpoint_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique URI in this run's scratch folder, which is deleted on application exit."""
    return join_path(_get_run_folder(spark), f"{label}-{uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return `output_folder` if given, otherwise a new scratch path."""
    return output_folder or new_scratch_path(spark, "output")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage and pins non-deterministic results. It also gives the optimizer
    accurate size statistics, so a later join broadcasts the table only if it really is small.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


class ScratchTables(AbstractContextManager):
    """A context manager that deletes its intermediate tables on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders = ExitStack()

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete all tables created so far."""
        self._folders.close()

    def path(self, label: str) -> str:
        """Return a unique scratch URI to write to."""
        folder_context = own_folder(self._spark, _get_run_folder(self._spark), label)
        return join_path(self._folders.enter_context(folder_context), label)

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` as a table that must not be read after the context exits."""
        return write_table(df, self.path(label))

    def replace(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df`, then delete all earlier tables. `df` may depend on those tables."""
        with self._folders.pop_all():
            return self.table(df, label)


def _get_run_folder(spark: SparkSession) -> str:
    return ensure_temp_folder(
        spark, join_path(get_checkpoint_folder(spark), _RUN_FOLDER_NAME)
    )
