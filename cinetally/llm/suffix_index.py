"""An incremental index of sparse suffix arrays for finding candidate duplicate substrings.

Only anchors (minimizers) are indexed: in each window of `min_bytes`, the position with the lowest
hash among those at least the sort depth from the window's end. Identical windows select the same
anchor, so they share an indexed suffix up to the sort depth, and no duplicate is missed even though
only about one position in 35 is stored.

Each suffix array is a sorted, bucketed table, so Spark can sort-merge join two of them without a
shuffle. Levels are merged using the Bentley-Saxe logarithmic method: after n batches there are
about log n levels, and each suffix has been rewritten about log n times.
"""

from contextlib import ExitStack
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, struct

from cinetally.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    Texts,
    sliding_uint64,
    ranges,
    run_bounds,
    text_slices,
)
from cinetally.llm.spans import merge_spans_by_document
from cinetally.operators.joins import union_by_name
from cinetally.sources.scratch import ScratchTables

# Number of leading bytes used to sort and compare suffixes.
SORT_DEPTH = 32

# Each row holds a suffix and the span of the windows it anchors. A null suffix marks a match.
_ENTRY_SCHEMA = "suffix binary, doc_id long, start long, end long"
_LOCATION_COLUMNS = ("doc_id", "start", "end")

# Anchors are selected in blocks small enough to pack a hash and a position into 32 bits.
_BLOCK = 2**15
MAX_MIN_BYTES = _BLOCK


class _Level(NamedTuple):
    batches: int
    entries: DataFrame
    storage: ExitStack

    def suffixes(self, alias: str) -> DataFrame:
        indexed = self.entries.filter("suffix IS NOT NULL")
        return indexed.select("suffix", struct(*_LOCATION_COLUMNS).alias(alias)).hint(
            "merge"
        )


class SuffixIndex(ExitStack):
    """A suffix index over all added batches. Use as a context manager to release its storage."""

    def __init__(self, spark: SparkSession, min_bytes: int) -> None:
        super().__init__()
        if not 8 <= min_bytes <= MAX_MIN_BYTES:
            raise ValueError(
                f"min_bytes must be from 8 to {MAX_MIN_BYTES}, not {min_bytes}"
            )
        self._spark = spark
        self._min_bytes = min_bytes
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[_Level] = []
        self._matches = self.enter_context(ScratchTables(spark))

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch of documents with new ids and return the candidate duplicate spans.

        The (`doc_id`, `start`, `end`) rows cover both occurrences of every duplicate within the
        batch or between it and earlier batches, unless an earlier call returned that occurrence.
        """
        while (
            len(self._levels) > 1
            and self._levels[-1].batches == self._levels[-2].batches
        ):
            self._levels.append(self._merged(self._levels.pop(), self._levels.pop()))
        new_level = self._stored(self._sorted_suffixes(docs), batches=1)
        matches = [
            new_level.entries.filter("suffix IS NULL").select(*_LOCATION_COLUMNS)
        ]
        for level in self._levels:
            shared = new_level.suffixes("new").join(level.suffixes("old"), "suffix")
            matches.append(shared.select(inline(array("new", "old"))))
        self._levels.append(new_level)
        return self._matches.table(union_by_name(matches), "matches")

    def _sorted_suffixes(self, docs: DataFrame) -> DataFrame:
        """Sort and deduplicate suffixes, first per slice to avoid hot keys in the shuffle."""
        min_bytes = self._min_bytes
        depth = min(SORT_DEPTH, self._min_bytes)

        def sort_slices(batches: Batches) -> Batches:
            for batch in text_slices(batches):
                content = Texts.of(batch["text"])
                anchors, starts, ends = anchored_spans(content, min_bytes, depth)
                if len(anchors):
                    doc_indices = content.owners(starts)
                    prefixes = sliding_window_view(content.data, depth)[anchors].ravel()
                    entries = {
                        "suffix": Texts(
                            prefixes, np.arange(len(anchors) + 1) * depth
                        ).to_arrow(),
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": starts - content.bounds[doc_indices],
                        "end": ends - content.bounds[doc_indices],
                    }
                    yield from _scan_neighbours(
                        iter([pa.record_batch(entries).sort_by("suffix")])
                    )

        partition_key = coalesce("suffix", col("doc_id").cast("string").cast("binary"))
        return (
            docs.select("doc_id", "text")
            .mapInArrow(sort_slices, _ENTRY_SCHEMA)
            .repartition(self._buckets, partition_key)
            .sortWithinPartitions("suffix")
            .mapInArrow(_scan_neighbours, _ENTRY_SCHEMA)
        )

    def _merged(self, newer: _Level, older: _Level) -> _Level:
        joined = older.suffixes("old").join(newer.suffixes("new"), "suffix", "full")
        entries = joined.select("suffix", coalesce("old", "new").alias("place"))
        level = self._stored(
            entries.select("suffix", "place.*"), older.batches + newer.batches
        )
        older.storage.close()
        newer.storage.close()
        return level

    def _stored(self, entries: DataFrame, batches: int) -> _Level:
        storage = self.enter_context(ExitStack())
        path = storage.enter_context(ScratchTables(self._spark)).path("suffixes")
        name = f"suffix_level_{uuid4().hex}"
        writer = entries.write.bucketBy(self._buckets, "suffix").sortBy("suffix")
        # Parquet v2 delta-encodes byte arrays, so sorted values don't repeat shared prefixes.
        writer = writer.option("parquet.writer.version", "v2")
        writer.saveAsTable(name, "parquet", path=path)
        storage.callback(self._spark.sql, f"DROP TABLE {name}")
        return _Level(batches, self._spark.table(name), storage)


def anchored_spans(
    content: Texts, min_bytes: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor with the start and end of the consecutive windows that select it.

    Every window of `min_bytes` within a single text belongs to one span and contains at least
    `depth` bytes starting at its anchor. Hash ties resolve to the earliest position.
    """
    num_candidates = min_bytes - depth + 1
    words = sliding_uint64(content.data)
    anchors = np.full(len(content.data), -1, np.int32)
    for offset in range(0, len(content.data) - min_bytes + 1, _BLOCK):
        hashes = words[
            offset : offset + _BLOCK + num_candidates - 1
        ] * GOLDEN_RATIO_64 >> np.uint64(48)
        minima = hashes.astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        minima = minima[: len(anchors) - offset]
        anchors[offset : offset + len(minima)] = (minima & 0xFFFF) + offset
    tail_lengths = np.minimum(np.diff(content.bounds), min_bytes - 1)
    anchors[ranges(content.bounds[1:] - tail_lengths, tail_lengths)] = -1

    bounds = run_bounds(anchors)
    runs = np.flatnonzero(anchors[bounds[:-1]] >= 0)
    return (
        anchors[bounds[runs]].astype(np.int64),
        bounds[runs],
        bounds[runs + 1] + min_bytes - 1,
    )


def _scan_neighbours(batches: Batches) -> Batches:
    """Yield the first sorted entry per suffix, plus match rows covering all duplicated suffixes."""
    previous = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*previous, batch])
        is_equal = (
            pc.equal(rows["suffix"][1:], rows["suffix"][:-1])
            .fill_null(False)
            .to_numpy(False)
        )
        equals_prev, equals_next = np.append(False, is_equal), np.append(
            is_equal, False
        )
        yield batch.filter(~equals_prev[len(previous) :])
        previous = [batch.slice(len(batch) - 1)]

        doc_ids, starts, ends = (
            rows[name].to_numpy()[equals_prev | equals_next]
            for name in _LOCATION_COLUMNS
        )
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        doc_indices, starts, ends = merge_spans_by_document(doc_indices, starts, ends)
        null_suffixes = pa.nulls(len(doc_indices), pa.binary())
        yield pa.record_batch(
            [null_suffixes, doc_ids[doc_indices], starts, ends], schema=batch.schema
        )
