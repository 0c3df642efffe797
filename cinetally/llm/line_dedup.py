"""Deduplicate blocks of lines across the corpus, such as footers, menus and disclaimers.

Each line starts one chunk and ends another, each just large enough to avoid coincidental matches.
Chunks therefore overlap and have content-defined boundaries. Any block of at least that size is
fully covered by the chunks it contains, so it is detected in full regardless of its position.

Chunks are first grouped by fingerprint. Only those that share one are compared byte for byte.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from cinetally.llm.arrays import Batches, Texts, hash_spans, text_slices
from cinetally.llm.corpus import deduplicate_documents, texts
from cinetally.llm.spans import remove_spans, join_document_lists
from cinetally.operators.joins import skew_join
from cinetally.sources.scratch import ScratchTables, materialize


def remove_repeated_chunks(
    docs: DataFrame, *, min_lines: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Remove duplicate line blocks, keeping the first occurrence by `doc_id` and offset.

    Blank lines are attached to the preceding line. Blocks with fewer than `min_lines` lines or
    `min_bytes` bytes are ignored because they repeat by chance. Trailing whitespace is not
    compared, but is removed with its block. A block may overlap an earlier occurrence, so a long
    run of identical lines is reduced to its first line.

    Returns `doc_id`, the remaining `text`, the removed byte `spans`, `n_bytes` and `n_removed`.
    Null text is treated as empty, and duplicate rows count as one document.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")

    def fingerprint_chunks(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            content = Texts.of(batch["text"])
            starts, trimmed_ends, ends = _chunk_offsets(content, min_lines, min_bytes)
            doc_idx = content.owners(starts)
            yield pa.record_batch(
                {
                    "fingerprint": hash_spans(content.data, starts, trimmed_ends).view(
                        np.int64
                    ),
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": (starts - content.bounds[doc_idx]).astype(np.int32),
                    "end": (ends - content.bounds[doc_idx]).astype(np.int32),
                    "compared": (trimmed_ends - starts).astype(np.int32),
                }
            )

    docs = deduplicate_documents(texts(docs))
    with ScratchTables(docs.sparkSession) as scratch:
        schema = "fingerprint long, doc_id long, start int, end int, compared int"
        chunks = scratch.table(docs.mapInArrow(fingerprint_chunks, schema), "chunks")
        duplicate_hashes = (
            chunks.groupBy("fingerprint").count().filter("count > 1").drop("count")
        )
        candidates = (
            skew_join(chunks, duplicate_hashes, "fingerprint", "left_semi")
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "end", "compared")).alias("suspects"))
        )
        candidates = materialize(candidates, "suspects")

    # Group by the raw bytes to confirm exact matches. Each task pre-aggregates its own duplicates.
    first_occurrences = (
        join_document_lists(docs, candidates, "inner")
        .select("doc_id", "suspects", col("text").cast("binary").alias("bytes"))
        .select("doc_id", "bytes", inline("suspects"))
        .groupBy(expr("substring(bytes, start + 1, compared)"))
        .agg(F.min(struct("doc_id", "start", "end")).alias("first"))
        .select("first.*")
    )
    candidate_spans = candidates.select("doc_id", inline("suspects"))
    duplicates = candidate_spans.join(
        first_occurrences, ["doc_id", "start", "end"], "left_anti"
    )
    cleaned = remove_spans(docs, duplicates)
    text = col("kept").cast("string").alias("text")
    return cleaned.select("doc_id", text, "spans", "n_bytes", "n_removed")


def _chunk_offsets(
    content: Texts, min_lines: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return chunk starts (ascending), and chunk ends without and with trailing whitespace."""
    starts, trimmed_ends = _line_offsets(content)
    doc_idx = content.owners(starts)
    lines = np.arange(len(starts))
    ends = np.minimum(
        np.append(starts, len(content.data))[1:], content.bounds[doc_idx + 1]
    )

    lookahead = np.maximum(
        lines + min_lines - 1, np.searchsorted(trimmed_ends, starts + min_bytes)
    )
    # Short lines at the end of a block are only covered by chunks that extend backward from them.
    lookback = np.searchsorted(starts, trimmed_ends - min_bytes, "right") - 1
    lookback = np.minimum(lines - min_lines + 1, lookback)
    is_new = (lookback >= 0) & (lookahead[lookback.clip(0)] != lines)
    in_range = lookahead < len(lines)
    first = np.r_[lines[in_range], lookback[is_new]]
    last = np.r_[lookahead[in_range], lines[is_new]]

    order = np.argsort(first, kind="stable")
    order = order[doc_idx[first[order]] == doc_idx[last[order]]]
    return starts[first[order]], trimmed_ends[last[order]], ends[last[order]]


def _line_offsets(content: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each non-blank line, excluding trailing whitespace."""
    line_bounds = np.union1d(
        np.flatnonzero(content.data == ord("\n")) + 1, content.bounds
    )
    word_ends = np.append(0, content.word_spans()[1])
    trimmed_ends = word_ends[np.searchsorted(word_ends, line_bounds[1:], "right") - 1]
    is_non_blank = trimmed_ends > line_bounds[:-1]
    return line_bounds[:-1][is_non_blank], trimmed_ends[is_non_blank]
