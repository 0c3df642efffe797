"""Tokenize documents and split their token ids into pieces that fit a training sequence.

Most of a corpus consists of a limited set of words. Texts are therefore split into segments at
boundaries where a byte-level tokenizer always splits, and only segments missing from the worker's
cache are passed to the tokenizer.
"""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cinetally.llm.arrays import (
    Batches,
    Texts,
    to_list_array,
    lengths_to_offsets,
    is_space,
    ranges,
    text_slices,
)
from cinetally.llm.corpus import texts

# Size limit for each worker's cache of segments and their token ids.
MAX_MEMO_BYTES = 48 * 1024**2

_MAX_CACHE_PARTS = 256
_SLICE_BYTES = 4 * 1024**2
_SEGMENTS_PER_CALL = 256

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of at most `max_length` tokens.

    Only longer documents are split, with the remainder in the first piece. Returns `doc_id`,
    `piece`, `start` (the token offset in the document), `length`, and `ids` as little-endian
    unsigned 32-bit integers. The tokenizer file must be readable on every executor.

    Duplicate rows and rows with null ids are tokenized too. Null or empty text yields just `end_id`.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1, not {max_length}")

    def tokenize(batches: Batches) -> Batches:
        encoder = _load_encoder(tokenizer_path)
        for batch in text_slices(batches, _SLICE_BYTES):
            ids, bounds = encoder.encode(Texts.of(batch["text"]))
            ids = np.insert(ids.astype("<u4"), bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            pieces = ranges(0, piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - pieces) * max_length
            )
            lengths = np.minimum(ends, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": pieces.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": Texts(
                        ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
                    ).to_arrow(),
                }
            )
            # Arrow would otherwise retain the encoder's working memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts(docs).mapInArrow(tokenize, schema)


class CachingEncoder:
    """Produces the same token ids as a byte-level BPE tokenizer, caching them per segment."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not is_byte_level or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
            raise ValueError(
                "The tokenizer must be byte-level and leave the text as it is"
            )
        self._tokenizer = tokenizer
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._id_type = np.min_scalar_type(len(self._token_bytes))

        # Whitespace followed by one of these bytes is guaranteed to end its whitespace run.
        self._begins_word = np.arange(256) > 0x20
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._begins_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(t.content.encode()[0] for t in added_tokens)]
        ] = False
        self._memo = self._encode_each(pa.array([], pa.binary()))

    def encode(self, content: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        is_boundary = np.zeros(len(content.data) + 1, bool)
        is_boundary[:-2] = (
            is_space(content.data[:-1]) & self._begins_word[content.data[1:]]
        )
        is_boundary[content.bounds - 1] = False
        is_boundary[content.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = Texts(content.data, segment_bounds).to_arrow().dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(segment_bounds, content.bounds)]
        return ids.values.to_numpy(), bounds.astype(np.int64)

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Look up or encode distinct segments. A full cache is reset to just these segments."""
        indices = pc.index_in(self._memo["stretch"], segments)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        encoded = self._encode_each(segments.take(misses))
        requested = pa.concat_tables(
            [self._memo.filter(indices.is_valid()), encoded]
        ).combine_chunks()
        updated = pa.concat_tables([self._memo, encoded])
        is_full = (
            updated.nbytes > MAX_MEMO_BYTES
            or updated["ids"].num_chunks > _MAX_CACHE_PARTS
        )
        self._memo = requested if is_full else updated
        return (
            requested["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )

    def _encode_each(self, segments: pa.Array) -> pa.Table:
        """Encode segments in batches, then split the ids per segment using token byte lengths."""
        id_chunks = [np.empty(0, self._id_type)]
        for offset in range(0, len(segments), _SEGMENTS_PER_CALL):
            strings = segments.slice(offset, _SEGMENTS_PER_CALL).cast(pa.string())
            (encoding,) = self._tokenizer.encode_batch_fast(
                [list(strings.to_numpy(False))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, self._id_type))
        ids = np.concatenate(id_chunks)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), Texts.of(segments).bounds
        )
        return pa.table({"stretch": segments, "ids": to_list_array(ids, bounds)})


@cache
def _load_encoder(tokenizer_path: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_file(tokenizer_path))
