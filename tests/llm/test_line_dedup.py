"""Test line chunk deduplication against a reference that extends every pair of matching lines."""

import random
import re
from collections import defaultdict

import pytest

from cinetally.llm import line_dedup
from cinetally.llm.line_dedup import remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    assign_doc_ids,
    make_docs,
    generate_text,
)
from tests.support import assert_rows

FOOTER = generate_text("footer", 30 * 12)


def find_common_prefix_lines(lines, other_lines):
    """Return the common leading lines, ignoring trailing whitespace on the last one."""
    prefix = []
    for line, other_line in zip(lines, other_lines):
        if line.rstrip() == other_line.rstrip():
            prefix.append(line)
        if line != other_line:
            break
    return prefix


def expected_deduplicated_texts(texts, min_lines=2, min_bytes=32):
    seen = defaultdict(list)
    for doc_id in sorted(texts):
        data, removed_indices = (texts[doc_id] or "").encode(), set()
        starts = [
            match.start() for match in re.finditer(rb"[^\n]+", data) if match[0].strip()
        ]
        leading_whitespace, *lines = (
            data[start:end] for start, end in zip([0, *starts], [*starts, len(data)])
        )
        for i, line in enumerate(lines):
            for other_lines, other_start in seen[line.rstrip()]:
                block = find_common_prefix_lines(lines[i:], other_lines[other_start:])
                if (
                    len(block) >= min_lines
                    and len(b"".join(block).rstrip()) >= min_bytes
                ):
                    removed_indices.update(range(i, i + len(block)))
            seen[line.rstrip()].append((lines, i))
        deduplicated = leading_whitespace + b"".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduplicated.decode(), len(data), len(data) - len(deduplicated)


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(2, 32), (3, 50), (1, 0)])
def test_removes_duplicate_chunks_and_keeps_first_occurrence(
    spark, min_lines, min_bytes
):
    embedded_footers = [
        f"{generate_text(n, 5 * n)}\n{FOOTER}\n{generate_text(-n, 3 * n)}"
        for n in range(12)
    ]
    footer_variants = [FOOTER, f"\n \n{FOOTER}\n\n" * 3, FOOTER.replace("\n", "\r\n\n")]
    lines = [
        "a\n",
        "bb\n",
        "bb \n\n",
        "Menu bar\n",
        *(f"{generate_text(n, n)}\n" for n in range(1, 7)),
    ]
    random_texts = [
        "".join(random.Random(n).choices(lines, k=n % 15)) for n in range(150)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *embedded_footers,
            *footer_variants,
            *random_texts,
            generate_text(0, 20_000) * 2,
        ]
    )
    docs_df = make_edge_case_docs(spark, texts)
    cleaned_df = remove_repeated_chunks(
        docs_df, min_lines=min_lines, min_bytes=min_bytes
    )
    assert_rows(
        cleaned_df.drop("spans"),
        expected_deduplicated_texts(texts, min_lines, min_bytes),
    )


def test_short_duplicate_blocks_are_fully_removed_at_any_position(spark):
    blocks = [generate_text(f"block {n}", 12 * (2 + n % 5)) for n in range(25)]
    blocks.append(f"Top\nUp\n{generate_text('menu', 12)}\nHome\nHelp\nFAQ")
    texts, expected = {}, {}
    for block in blocks:
        for occurrence, line_counts in enumerate(
            [(2, 2), (0, 3), (3, 3), (1, 1), (3, 0)]
        ):
            doc_id = len(texts)
            before, after = (
                "".join(
                    generate_text(f"{doc_id} {side} {n}", 12) + "\n"
                    for n in range(num_lines)
                )
                for side, num_lines in enumerate(line_counts)
            )
            texts[doc_id] = f"{before}{block}\n{after}"
            expected[doc_id] = before + after if occurrence else texts[doc_id]
    cleaned_df = remove_repeated_chunks(make_docs(spark, texts))
    assert_rows(cleaned_df["doc_id", "text"], expected.items())


def test_keeps_only_first_of_consecutive_identical_lines(spark):
    before, line, after = (
        generate_text(seed, 12) + "\n" for seed in ("before", "run", "after")
    )
    texts = {1: line * 200, 2: before + "ok\n" * 200 + after}
    cleaned_df = remove_repeated_chunks(make_docs(spark, texts))
    assert_rows(cleaned_df["doc_id", "text"], [(1, line), (2, f"{before}ok\n{after}")])


def test_removes_shifted_block_but_keeps_single_shared_line(spark):
    bodies = {n: generate_text(n, 12 * n) for n in range(1, 9)}
    texts = {n: f"{text}\n{FOOTER}" for n, text in bodies.items()}
    texts |= {
        n: f"{generate_text('title', 12)}\n{generate_text(n, 60)}"
        for n in range(20, 30)
    }
    cleaned_texts = dict(
        remove_repeated_chunks(make_docs(spark, texts))["doc_id", "text"].collect()
    )
    for doc_id, text in cleaned_texts.items():
        if 1 < doc_id < 20:
            assert text.startswith(bodies[doc_id])
            assert len(text) - len(bodies[doc_id]) < len(FOOTER) / 4
        else:
            assert text == texts[doc_id]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "hash_spans", lambda data, starts, ends: 0 * starts)
    texts = {1: FOOTER, 2: generate_text(2, 300), 3: FOOTER}
    cleaned_df = remove_repeated_chunks(make_docs(spark, texts))
    assert_rows(cleaned_df.drop("spans"), expected_deduplicated_texts(texts))
