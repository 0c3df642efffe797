"""Test license scans against a naive search, and SPDX expressions against hand-computed results."""

import re

import pytest

from cinetally.llm import queries
from cinetally.llm.license_expressions import evaluate
from cinetally.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_edge_case_docs,
    assign_doc_ids,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows, get_physical_plan

# These notices are synthetic test data and do not grant any license.
NOTICES = [
    "MIT License",
    "submit license, mit licenses, cc byé, ÉMIT LICENSE",
    "cc by cc_by CC\n\n--BY",
    "GNU General\tPublic-License; the (Apache) License, 2.0",
    "gnu general gnu general public license",
    f"{generate_text(1, 50_000)} mit*license",
]


def expected_license_matches(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(tokens), len(matches), *start_bounds, ",".join(labels)


def test_base_phrases_match_on_word_boundaries(spark, tmp_path):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *NOTICES])
    notices_df = queries.license_notices(spark, write_corpus(tmp_path, texts))
    expected = [
        (doc_id, *expected_license_matches(text)) for doc_id, text in texts.items()
    ]
    assert_rows(notices_df.drop("labels", "score"), expected)
    assert "Exchange" not in get_physical_plan(notices_df)


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", "mit", 0.2),
        ("GPL-2.0+ OR MIT */", "gpl mit", 0.2),
        ("GPL-3.0-or-later and MIT, they say", "gpl mit", 0.7),
        ("MIT OR MPL-2.0 AND AGPL-3.0", "agpl mit mpl", 0.2),
        ("AGPL-3.0 AND MPL-2.0 OR MIT", "agpl mit mpl", 0.2),
        ("(MIT OR MPL-2.0) AND AGPL-3.0", "agpl mit mpl", 0.8),
        ("ISC AND GPL-2.0 WITH Classpath-exception-2.0 AND MIT", "gpl isc mit", 0.5),
        ("Apache-2.0 WITH LLVM-exception AND GPL-2.0", "apache gpl", 0.7),
        ("CC-BY-NC-SA-4.0) or so", "cc-by-nc", 0.9),
        ("LicenseRef-Own OR CC0-1.0", "public-domain unknown", 0.05),
        pytest.param("(" * 5000 + "0BSD" + ")" * 5000, "bsd", 0.2, id="deep"),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, restriction):
    assert evaluate(expression) == (labels.split(), restriction)


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "OR MIT",
        "MIT AND",
        "(MIT",
        "MIT WITH (x)",
        "(MIT) WITH x",
        "MIT WITH x WITH y",
    ],
)
def test_malformed_expressions_are_unknown(expression):
    assert evaluate(expression).labels == ["unknown"]


def test_labels_every_row_from_spdx_tags_and_phrases(spark):
    tag = "SPDX-License-Identifier"
    texts = {
        1: f"é🎬 /* {tag}: GPL-2.0 OR MIT */\n# {tag.lower()}:\tISC\nAND AGPL-3.0",
        2: "Licensed under CC BY-NC 4.0.",
        3: f"{tag}:\nMIT",
        4: None,
    }
    scanned_df = scan_licenses(make_edge_case_docs(spark, texts))
    assert_rows(
        scanned_df.select("doc_id", "notices.word", "labels", "score"),
        [(1, [1, 9], ["gpl", "isc", "mit"], 0.2)] * 2
        + [(2, [2, 2], ["cc-by", "cc-by-nc"], 0.9), (3, [0], ["unknown"], 0.85)]
        + [(4, [], [], 0.0), (None, [], [], 0.0)],
    )
