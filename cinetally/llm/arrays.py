"""Vectorised steps that tasks apply to bounded slices of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 1024**2

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

Batches = Iterator[pa.RecordBatch]


class Texts(NamedTuple):
    """Strings laid end to end: number i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """A view of the bytes of a string or binary array without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """The strings as a binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        strings = pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        )
        return strings.cast(pa.binary())

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each of the ascending byte positions lies."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends."""
        inside = ~is_space(self.data)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.bounds] = False
        return (
            np.flatnonzero(inside & ~joined[:-1]),
            np.flatnonzero(inside & ~joined[1:]) + 1,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of each span, as a binary array. Spans may overlap."""
        data = pa.array(self.data)
        pieces = pa.LargeListViewArray.from_arrays(
            starts, ends - starts, data
        ).flatten()
        return Texts(pieces.to_numpy(), lengths_to_offsets(ends - starts)).to_arrow()

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """The texts with the bytes of ascending, disjoint spans taken out."""
        edges = np.r_[0, np.column_stack([starts, ends]).ravel(), len(self.data)]
        kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[kept], self.bounds - removed_before)


def slice_by_size(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Batches:
    """The rows in slices whose sizes add up to at most `limit` plus that of one row."""
    edges = run_bounds(np.cumsum(sizes, dtype=np.int64) // limit)
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """The rows in slices with about `max_bytes` of `text`. No text is cut."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rows that are sorted by an integer `key`, in batches that part no key's rows."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = run_bounds(keys)[-2]
        if last_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The index at which each run of equal rows starts, and then the number of rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and then their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as ascending spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The values between consecutive bounds as one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers mapped one to one to numbers that look random."""
    values = values ^ (values >> np.uint64(30))
    for mixer, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= mixer
        values ^= values >> np.uint64(shift)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position and the end, the eight bytes from there on as a number; zeros follow."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix_hash64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    offsets = 8 * ranges(1, counts)
    rest = blocks[np.repeat(starts[longer], counts) + offsets]
    rest &= _LOW_BYTE_MASKS[np.minimum(np.repeat(lengths[longer], counts) - offsets, 8)]
    rest = mix_hash64(mix_hash64(rest) + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[longer] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64
