"""Merge and remove byte spans of documents, represented as rows of `doc_id`, `start` and `end`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from cinetally.llm.arrays import Batches, Texts, to_list_array, merge_spans, text_slices

_CLEANED_SCHEMA = (
    "doc_id long, kept binary, spans array<struct<start: long, end: long>>, "
    "n_bytes long, n_removed long"
)

# The document index is packed above these bits to keep positions in different documents distinct.
_POSITION_BITS = 32


def spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect spans into one `spans` array per `doc_id`. Documents without spans have no row."""
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def join_document_lists(docs: DataFrame, doc_lists: DataFrame, how: str) -> DataFrame:
    """Join per-document lists to `docs` on `doc_id`, always using a sort-merge join.

    The lists compress so well that their on-disk size does not bound the size of a broadcast.
    """
    return docs.join(doc_lists.hint("merge"), "doc_id", how)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping spans from each document's UTF-8 bytes.

    Returns each `doc_id`, the `kept` bytes, the merged removed `spans`, `n_bytes` and `n_removed`.
    """

    def remove_from_batches(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            content = Texts.of(batch["text"])
            doc_idx, starts, ends = merge_span_lists(batch["spans"])
            cleaned = content.without(
                starts + content.bounds[doc_idx], ends + content.bounds[doc_idx]
            )
            removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "kept": cleaned.to_arrow(),
                    "spans": to_list_array(
                        removed, np.searchsorted(doc_idx, np.arange(len(batch) + 1))
                    ),
                    "n_bytes": np.diff(content.bounds),
                    "n_removed": np.diff(content.bounds - cleaned.bounds),
                }
            )

    docs_with_spans = join_document_lists(docs, spans_per_document(spans), "left")
    return docs_with_spans.mapInArrow(remove_from_batches, _CLEANED_SCHEMA)


def merge_span_lists(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `merge_spans_by_document` to a `spans_per_document` column, treating null as empty."""
    spans = span_lists.flatten()
    doc_idx = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    return merge_spans_by_document(
        doc_idx, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )


def merge_spans_by_document(
    doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per document. Return sorted document indices, starts and ends."""
    doc_offsets = doc_idx.astype(np.int64) << _POSITION_BITS
    starts, ends = merge_spans(doc_offsets + starts, doc_offsets + ends)
    doc_idx = starts >> _POSITION_BITS
    return (
        doc_idx,
        starts - (doc_idx << _POSITION_BITS),
        ends - (doc_idx << _POSITION_BITS),
    )
