"""Test tokenization and sequence packing for lossless round trips and packing efficiency."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinetally.llm import queries, tokenizing
from cinetally.llm.arrays import Texts
from cinetally.llm.packing import assemble_sequences, pack_pieces
from cinetally.llm.packing_patterns import best_fit, choose_patterns, solve_relaxation
from cinetally.llm.tokenizing import (
    CachingEncoder,
    default_tokenizer_path,
    token_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    assign_doc_ids,
    generate_text,
    read_column,
    write_corpus,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_caching_encoder_matches_tokenizer_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 4_000)
    fragments = [*" \n\t\r\0\x1c\x85   　a7é€🎬.<", " ", "\n", "'s", "<|endoftext|>"]
    rng = random.Random(0)
    encoder = CachingEncoder(tokenizer)
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(tokenizer, text) for text in texts]


@pytest.mark.parametrize("seed", range(6))
def test_patterns_pack_each_piece_once_within_best_fit_tolerance(seed):
    rng = random.Random(seed)
    capacity = [1, 7, 64][seed % 3]
    demand = {
        rng.randint(1, capacity): rng.randint(1, 10 ** (2 * seed)) for _ in range(30)
    }
    patterns = choose_patterns(demand, capacity)
    packed_counts = Counter()
    for pattern, num_sequences in patterns.items():
        assert 0 < sum(pattern) <= capacity and num_sequences > 0
        packed_counts.update(
            {length: num_sequences * pattern.count(length) for length in pattern}
        )
    assert packed_counts == demand
    assert (
        sum(patterns.values()) <= 1.002 * sum(best_fit(demand, capacity).values()) + 1
    )


def test_linear_program_beats_best_fit_on_worst_case_input():
    demand = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert sum(best_fit(demand, 100).values()) == 11_000
    assert sum(solve_relaxation(demand, 100).values()) == pytest.approx(
        9_000, rel=0.002
    )
    assert sum(choose_patterns(demand, 100).values()) <= 9_010


def test_query_splits_documents_and_packs_sequences_efficiently(
    spark, tokenizer, small_dir, tmp_path
):
    boundary_texts = [" the" * count for count in (1022, 1023, 1024, 2047, 2048)]
    sample_texts = read_column(small_dir, "documents", "text").values()
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 20_000), *sample_texts]
    )
    expected_pieces = []
    for doc_id, text in texts.items():
        ids = np.array([*encode_text(tokenizer, text), 2], "<u4")
        offsets = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            expected_pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    crc32(ids[start:end].tobytes()),
                )
            )

    rows = queries.packed_pieces(spark, write_corpus(tmp_path, texts)).collect()
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in rows) == sorted(expected_pieces)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= sequence_lengths.total() / 1024 * 1.02


def test_packed_sequences_round_trip_every_row(spark, tokenizer):
    texts = assign_doc_ids(
        [
            generate_text(0, 90),
            *EDGE_CASE_TEXTS,
            *(generate_text(n, n) for n in range(40)),
        ]
    )
    pieces_df = token_pieces(
        make_edge_case_docs(spark, texts), default_tokenizer_path(), 32, end_id=50_256
    )
    packed_df = pack_pieces(pieces_df, 32)
    rows = packed_df.collect()
    assert_rows(pack_pieces(pieces_df.repartition(5), 32), rows)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces_by_doc = defaultdict(dict)
    for row in rows:
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        pieces_by_doc[row.doc_id][row.piece] = ids.tolist()
    for doc_id, text in (texts | {None: "no id"}).items():
        ids = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert (tokenizer.decode(ids[:-1]), ids[-1]) == (text or "", 50_256)
    assert sum(row.piece == 0 for row in rows) == len(texts) + 2


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(make_df(spark, [(3,), (length,)], "length int"), 8)
