"""Upserts on plain Parquet, for jobs that update a table incrementally."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from cinetally.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from cinetally.operators.ranking import greatest_per_key
from cinetally.sources.filesystem import (
    join_path,
    list_committed_folders,
    mark_committed,
)

_SNAPSHOT, _PATCH = "snapshot", "patch"


class _Commit(NamedTuple):
    version: int
    kind: str


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts by key.

    Each write goes to a new versioned folder and is visible only once committed, so an interrupted
    run leaves the table unchanged. An upsert writes a patch containing only the changed keys, so
    write volume scales with the change rather than the table. After `max_patches` patches, the next
    write compacts them into a new snapshot. Snapshots are range-partitioned by key, so a lookup on
    a narrow key range reads only the footers of the non-matching files.

    By default, the latest write for a key replaces its earlier rows. If `precedence` is set, it
    must list all non-key columns, and the row that ranks highest by those columns is kept instead.
    This allows changes to be written without reading the existing rows.

    Null is a valid key. Concurrent writers are not supported. Old versions are never deleted; see
    `superseded_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_patches: int = 24,
        precedence: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._max_patches = max_patches
        self._precedence = list(precedence)

    def version(self) -> int:
        """Return the latest committed version."""
        return self._live()[-1].version

    def read(self) -> DataFrame:
        """Read the current version. Later writes don't affect the returned DataFrame."""
        return self._current(lambda df: df)

    def rows_for(self, changes_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match `changes_df` on the table key, or on its prefix `keys`.

        Rows are filtered before versions are merged. A small key set is broadcast to avoid
        shuffling non-matching rows, and a min/max key filter enables data skipping in sorted files.
        This method triggers an action on `changes_df`, so it should be materialized or cached.
        """
        keys = list(keys) or self._keys
        first_key = col(keys[0])
        count, min_key, max_key = changes_df.agg(
            F.count("*"), F.min(first_key), F.max(first_key)
        ).first()
        in_range = first_key.between(min_key, max_key) | first_key.isNull()
        keys_df = broadcast_if_small(changes_df.select(*keys).distinct(), count)
        return self._current(
            lambda df: null_safe_join(df.filter(in_range), keys_df, keys, "semi")
        )

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table at version 0 if it doesn't exist, optionally populated with `df`."""
        if self._committed():
            return
        if df is None:
            mark_committed(self._spark, self._folder(_Commit(0, _SNAPSHOT)))
        else:
            self._commit(df, _Commit(0, _SNAPSHOT))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df` as the next version, or as `version`, which must exceed the current one."""
        commits = self._live()
        latest = commits[-1].version
        if version is None:
            version = latest + 1
        elif version <= latest:
            raise ValueError(
                f"{self._path} is at version {latest} and cannot take {version}"
            )
        if len(commits) <= self._max_patches:
            self._commit(df, _Commit(version, _PATCH))
        else:
            patch_dfs = [
                self._stamped(df, version),
                *([self._scan(commits[1:])] if commits[1:] else []),
            ]
            compacted_df = self._patched(
                self._scan(commits[:1]), union_by_name(patch_dfs)
            )
            self._commit(compacted_df, _Commit(version, _SNAPSHOT))

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot, which a retention job may delete."""
        active_commits = self._live()
        return [
            self._folder(commit)
            for commit in self._committed()
            if commit < active_commits[0]
        ]

    def _current(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        snapshot, *patches = self._live()
        df = filter_rows(self._scan([snapshot]))
        if patches:
            df = self._patched(df, filter_rows(self._scan(patches)))
        return df.select(*self._columns)

    def _patched(self, snapshot_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        max_versions_df = patches_df.groupBy(*self._keys).agg(
            F.max("_version").alias("_newest")
        )
        if self._precedence:
            unchanged_df, matched_df = (
                null_safe_join(snapshot_df, max_versions_df, self._keys, how)
                for how in ("anti", "semi")
            )
            merged_df = greatest_per_key(
                union_by_name([matched_df, patches_df]), self._keys, self._precedence
            )
            return union_by_name([unchanged_df, merged_df])
        is_current = col("_newest").isNull() | (col("_newest") == col("_version"))
        combined_df = union_by_name([snapshot_df, patches_df])
        return null_safe_join(combined_df, max_versions_df, self._keys, "left").filter(
            is_current
        )

    def _commit(self, df: DataFrame, commit: _Commit) -> None:
        df = self._stamped(df, commit.version)
        if commit.kind == _SNAPSHOT:
            # Use the partition ID as a tiebreaker to spread a hot key across multiple files.
            df = df.repartitionByRange(*self._keys, spark_partition_id())
        sorted_df = df.sortWithinPartitions(self._keys[0])
        sorted_df.write.parquet(self._folder(commit), mode="overwrite")
        mark_committed(self._spark, self._folder(commit))

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.select(*self._columns, lit(version).cast("long").alias("_version"))

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, _version bigint")
        return reader.parquet(*map(self._folder, commits))

    def _folder(self, commit: _Commit) -> str:
        return join_path(self._path, f"{commit.version:010d}-{commit.kind}")

    def _committed(self) -> list[_Commit]:
        parts = (
            name.split("-") for name in list_committed_folders(self._spark, self._path)
        )
        return sorted(_Commit(int(version), kind) for version, kind in parts)

    def _live(self) -> list[_Commit]:
        """Return the latest snapshot commit and all subsequent patch commits."""
        commits = self._committed()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        if not snapshot_indices:
            raise ValueError(f"{self._path} must be created first")
        return commits[snapshot_indices[-1] :]
