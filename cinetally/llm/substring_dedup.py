"""Exact substring deduplication (Lee et al.): remove long substrings seen earlier in the corpus.

A `SuffixIndex` narrows the corpus to candidate spans. Their windows are then sorted by their full
contents, so first occurrences are always determined by comparing bytes rather than hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from cinetally.llm.arrays import (
    Batches,
    Texts,
    hash_spans,
    ranges,
    run_starts,
    text_slices,
    rebatch_by_key,
)
from cinetally.llm.corpus import deduplicate_documents, texts
from cinetally.llm.spans import (
    merge_span_lists,
    remove_spans,
    spans_per_document,
    merge_spans_by_document,
    join_document_lists,
)
from cinetally.llm.suffix_index import SORT_DEPTH, SuffixIndex, anchored_spans
from cinetally.operators.joins import (
    broadcast_if_small,
    skew_join,
    repartition_for_fanout,
    union_by_name,
)
from cinetally.session import SHUFFLE_CLEANUP_CONFIG, settings
from cinetally.sources.scratch import ScratchTables, materialize

# If an anchor has more distinct passages than this, they are repartitioned using longer anchors.
MAX_PASSAGES_PER_ANCHOR = 1_000

_SPAN_SCHEMA = "doc_id long, start long, end long"
_PASSAGE_SCHEMA = "anchor long, text binary, doc_id long, start long"

# A task materializes about this many bytes of overlapping passages or windows at a time.
_WORKING_BYTES = 16 * 1024**2


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, batches: int = 4
) -> DataFrame:
    """Remove all bytes covered by a substring of length `min_bytes` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Substrings
    may overlap, never cross documents, and are matched against the original input. The corpus is
    indexed in `batches` batches, which bounds the size of each shuffle without affecting the result.

    Returns `doc_id`, the `kept` bytes, the removed `spans`, `n_bytes` and `n_removed`. A span may
    split a multi-byte character. Null text is treated as empty, and input rows are deduplicated.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    spark, docs = docs.sparkSession, deduplicate_documents(texts(docs))
    with settings(spark, SHUFFLE_CLEANUP_CONFIG), ScratchTables(spark) as scratch:
        with SuffixIndex(spark, min_bytes) as index:
            batch_id = pmod(xxhash64("doc_id"), batches)
            matches = [index.add(docs.filter(batch_id == i)) for i in range(batches)]
            docs_with_spans = join_document_lists(
                docs, spans_per_document(union_by_name(matches)), "inner"
            )
            regions = scratch.table(_extract_regions(docs_with_spans), "regions")
        passages = union_by_name(_distinct_passages(regions, min_bytes, scratch))
        first_occurrences = spans_per_document(
            _first_occurrence_windows(passages, min_bytes)
        )
        candidates = spans_per_document(regions)
        joined = join_document_lists(
            candidates, first_occurrences.withColumnRenamed("spans", "firsts"), "left"
        )
        duplicate_spans = materialize(_duplicate_windows(joined, min_bytes), "repeats")
    return remove_spans(docs, duplicate_spans)


def _extract_regions(docs_with_spans: DataFrame) -> DataFrame:
    """Merge each document's `spans` and return one row per region, with its bytes as `text`."""

    def slice_regions(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            content = Texts.of(batch["text"])
            rows, starts, ends = merge_span_lists(batch["spans"])
            text = content.cut(
                starts + content.bounds[rows], ends + content.bounds[rows]
            )
            yield _span_rows(batch["doc_id"].take(rows), starts, ends).append_column(
                "text", text
            )

    return docs_with_spans.mapInArrow(slice_regions, f"{_SPAN_SCHEMA}, text binary")


def _distinct_passages(
    regions: DataFrame, min_bytes: int, scratch: ScratchTables
) -> Iterator[DataFrame]:
    """Yield the first occurrence of each distinct passage, splitting hot anchors to avoid skew.

    A passage is a run of windows that share an anchor. If an anchor, such as a common line, has too
    many distinct passages, they are split again with a longer anchor, up to the full window length.
    """
    anchor_bytes = min(SORT_DEPTH, min_bytes)
    while True:
        first_occurrence = F.min(struct("doc_id", "start")).alias("first")
        passages = (
            _split_into_passages(regions, min_bytes, anchor_bytes)
            .groupBy("anchor", "text")
            .agg(first_occurrence)
        )
        passages = scratch.table(
            passages.select("anchor", "text", "first.*"), "passages"
        )
        anchor_counts = passages.groupBy("anchor").count()
        hot_anchors = scratch.table(
            anchor_counts.filter(col("count") > MAX_PASSAGES_PER_ANCHOR), "crowded"
        )
        if anchor_bytes == min_bytes or not (n_hot_anchors := hot_anchors.count()):
            yield passages
            return
        hot_anchors = broadcast_if_small(hot_anchors, n_hot_anchors)
        yield skew_join(passages, hot_anchors, "anchor", "left_anti")
        regions = skew_join(passages, hot_anchors, "anchor", "left_semi")
        anchor_bytes = min_bytes - (min_bytes - anchor_bytes) // 8


def _split_into_passages(
    regions: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    chunk_size = _WORKING_BYTES // (8 * min_bytes)

    def slice_passages(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            content = Texts.of(batch["text"])
            base_offsets = batch["start"].to_numpy() - content.bounds[:-1]
            spans = anchored_spans(content, min_bytes, anchor_bytes)
            for offset in range(0, len(spans[0]), chunk_size):
                anchors, starts, ends = (
                    column[offset : offset + chunk_size] for column in spans
                )
                rows = content.owners(starts)
                yield pa.record_batch(
                    {
                        "anchor": hash_spans(
                            content.data, anchors, anchors + anchor_bytes
                        ).view(np.int64),
                        "text": content.cut(starts, ends),
                        "doc_id": batch["doc_id"].take(rows),
                        "start": base_offsets[rows] + starts,
                    }
                )

    return regions.select("doc_id", "start", "text").mapInArrow(
        slice_passages, _PASSAGE_SCHEMA
    )


def _first_occurrence_windows(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ranges of start offsets at which a window occurs for the first time."""

    def sort_windows(batches: Batches) -> Batches:
        for batch in rebatch_by_key(
            text_slices(batches, _WORKING_BYTES // min_bytes), "anchor"
        ):
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            content = Texts.of(batch["text"])
            window_counts = np.diff(content.bounds) - min_bytes + 1
            _, group, sizes = np.unique(
                batch["anchor"], return_inverse=True, return_counts=True
            )
            singletons = np.flatnonzero(sizes[group] == 1)
            candidates = np.flatnonzero(sizes[group] > 1)

            # Windows are listed in corpus order, which the stable sort preserves among duplicates.
            rows = np.repeat(candidates, window_counts[candidates])
            offsets = ranges(0, window_counts[candidates])
            windows = sliding_window_view(content.data, min_bytes)[
                content.bounds[rows] + offsets
            ]
            windows = windows.view(f"V{min_bytes}").ravel()
            order = np.argsort(windows, kind="stable")
            first_idx = order[run_starts(windows[order])]
            rows, starts, ends = merge_spans_by_document(
                np.append(singletons, rows[first_idx]),
                np.append(np.zeros_like(singletons), offsets[first_idx]),
                np.append(window_counts[singletons], offsets[first_idx] + 1),
            )
            base_offsets = batch["start"].to_numpy()[rows]
            yield _span_rows(
                batch["doc_id"].take(rows), base_offsets + starts, base_offsets + ends
            )

    partitioned = repartition_for_fanout(passages, "anchor").sortWithinPartitions(
        "anchor"
    )
    return partitioned.mapInArrow(sort_windows, _SPAN_SCHEMA)


def _duplicate_windows(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte spans of all windows in the candidate `spans` that do not start in `firsts`."""

    def subtract_first_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            rows, starts, ends = merge_span_lists(batch["spans"])
            first_rows, first_starts, first_ends = merge_span_lists(batch["firsts"])
            rows = np.append(rows, first_rows)
            starts = np.append(starts, first_ends)
            ends = np.append(ends - min_bytes + 1, first_starts)
            starts = starts[np.lexsort((starts, rows))]
            ends = ends[np.lexsort((ends, rows))]
            non_empty = starts < ends
            doc_ids = batch["doc_id"].take(np.sort(rows)[non_empty])
            yield _span_rows(
                doc_ids, starts[non_empty], ends[non_empty] + min_bytes - 1
            )

    return candidates.mapInArrow(subtract_first_occurrences, _SPAN_SCHEMA)


def _span_rows(
    doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends})
