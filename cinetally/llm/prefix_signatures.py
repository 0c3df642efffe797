"""Prefix filtering with token combinations (Wang et al., partitioned k-wise signatures).

The similarity threshold bounds how many of a set's tokens can be missing from a matching set.
Standard prefix filtering indexes that many of the rarest tokens plus one, but a frequent token in
the prefix creates a huge bucket. To avoid this skew, frequent tokens are hashed into groups, and
only k-token combinations within each group are indexed.

A candidate that shares no combination from a group contains at most k - 1 of its tokens. The prefix
is extended until such a candidate would miss too many tokens, so there are no false negatives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinetally.llm.arrays import (
    Batches,
    lengths_to_offsets,
    ranges,
    run_bounds,
    run_starts,
    mix_hash64,
    slice_by_size,
)
from cinetally.llm.shingles import HASH_BITS

# Tokens with a document frequency of at least 2^5 are indexed in pairs, and from 2^12 in triples.
CLASS_BORDERS = (5, 12)

_TOKENS_PER_SLICE = 200_000


def prefix_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate prefix signatures from each set's shared `tokens`.

    Returns `signature`, `doc_id`, `size` and `max_partner`. Two sets with a Jaccard similarity of
    at least `threshold` share a signature for which neither size exceeds the other's `max_partner`.
    """

    def generate_signatures(batches: Batches) -> Batches:
        for input_batch in batches:
            for batch in slice_by_size(
                input_batch, input_batch["size"].to_numpy(), _TOKENS_PER_SLICE
            ):
                sizes = batch["size"].to_numpy()
                set_idx, signatures, n_missing = compute_signatures(
                    batch["tokens"], sizes, threshold
                )
                sizes = sizes[set_idx]
                overlap = sizes - n_missing
                max_union = overlap * threshold.denominator // threshold.numerator
                yield pa.record_batch(
                    {
                        "signature": signatures.view(np.int64),
                        "doc_id": batch["doc_id"].take(set_idx),
                        "size": sizes,
                        "max_partner": max_union + overlap - sizes,
                    }
                )

    schema = "signature long, doc_id long, size long, max_partner long"
    return sets.select("doc_id", "size", "tokens").mapInArrow(
        generate_signatures, schema
    )


def compute_signatures(
    tokens: pa.ListArray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices, signatures and missing-token counts.

    Each count is the number of tokens a candidate must be missing if it shares no earlier signature.

    The group count doubles with set size. A pair is matched using the smaller set's group count, so
    each set emits signatures for every group count from its smallest possible match's up to its own.
    """
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    n_groups = _group_count(min_overlaps, threshold)
    max_groups = _group_count(sizes, threshold)
    parts = []
    while len(rows := np.flatnonzero(n_groups <= max_groups)):
        set_idx, *rest = _build_signatures(
            tokens.take(rows), sizes[rows], min_overlaps[rows], n_groups[rows]
        )
        parts.append((rows[set_idx], *rest))
        n_groups = np.maximum(2 * n_groups, 1)
    set_idx, signatures, n_missing = map(np.concatenate, zip(*parts))
    order = np.lexsort((n_missing, signatures, set_idx))
    order = order[run_starts(set_idx[order], signatures[order])]
    return set_idx[order], signatures[order], n_missing[order]


def _group_count(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's group count: a power of two, or 0 if it is too small for combinations.

    The count is high enough to limit the number of combinations, but low enough that the tokens two
    sets can share without sharing a signature stay below the required overlap.
    """
    slack_tokens = sum(range(len(CLASS_BORDERS) + 1))
    rate = min(1 - threshold, threshold / (slack_tokens + 1))
    return (
        1
        << np.frexp(sizes * rate.numerator // rate.denominator)[1].astype(np.int64)
        >> 1
    )


def _build_signatures(
    sets: pa.ListArray,
    sizes: np.ndarray,
    min_overlaps: np.ndarray,
    n_groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = sets.flatten().to_numpy()
    counts = sets.value_lengths().to_numpy()
    set_idx = np.repeat(np.arange(len(sets)), counts)
    n_extra_tokens = np.searchsorted(CLASS_BORDERS, tokens >> HASH_BITS, "right") * (
        n_groups[set_idx] > 0
    )
    group = n_extra_tokens * n_groups[set_idx] + tokens % np.maximum(
        n_groups[set_idx], 1
    ) * (n_extra_tokens > 0)

    order = np.lexsort((group, set_idx))
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    rank_in_group = ranges(0, np.diff(run_bounds(set_idx[order], group[order])))

    # A token completes a combination if enough tokens from its group precede it. Unshared tokens
    # are not listed: they are the rarest tokens and count as missing from every candidate.
    ends_combination = rank_in_group[inverse_order] >= n_extra_tokens
    n_completed = lengths_to_offsets(ends_combination)
    n_missing = (
        n_completed[:-1]
        + (sizes - counts - n_completed[lengths_to_offsets(counts)[:-1]])[set_idx]
    )
    last_idx = np.flatnonzero(
        ends_combination & (n_missing <= (sizes - min_overlaps)[set_idx])
    )

    signatures, positions = (
        mix_hash64(tokens[last_idx].view(np.uint64)),
        inverse_order[last_idx],
    )
    for n_added in range(len(CLASS_BORDERS)):
        needs_token = n_extra_tokens[last_idx] > n_added
        n_choices = np.where(needs_token, rank_in_group[positions], 1)
        last_idx, signatures, needs_token = (
            column.repeat(n_choices) for column in (last_idx, signatures, needs_token)
        )
        positions = np.repeat(positions, n_choices) - ranges(1, n_choices) * needs_token
        extended = mix_hash64(signatures + tokens[order[positions]].view(np.uint64))
        signatures = np.where(needs_token, extended, signatures)
    return set_idx[last_idx], signatures, n_missing[last_idx]
