"""Detect license notices and SPDX tags in a single pass with an Aho-Corasick automaton.

Phrases match on whole words, ignoring case and any ASCII punctuation or whitespace between words.
The scan does not require a shuffle.
"""

import re
import string
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally.llm.arrays import Batches, text_slices
from cinetally.llm.corpus import texts
from cinetally.llm.license_expressions import RESTRICTION_SCORES, UNKNOWN, evaluate

# Maps each license notice phrase to its license family.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = BASE_PHRASES | {
    "all rights reserved": "proprietary",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "public-domain",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"

_SCAN_SCHEMA = (
    "doc_id long, n_words long, "
    "notices array<struct<word: long, phrase: string, labels: array<string>, restriction: double>>"
)

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Captures an SPDX tag's value, up to the end of the line or the next tag.
_TAG_VALUE = re.compile(rb"""[ \t:="']*((?:(?!spdx.license)[^\r\n])*)""", re.IGNORECASE)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Scan each document for license notices and score how restrictive they are.

    Returns `doc_id`, `n_words`, `notices`, their sorted distinct `labels`, and a `score`.

    A notice is a phrase or SPDX tag match. It holds the zero-based index of its first `word`, the
    matched `phrase`, and the `labels` and `restriction` derived from the phrase or tag expression.
    Notices may overlap. The score is the maximum restriction, or 0 if there are no notices.

    Rows are scanned independently, so duplicate rows and null IDs are preserved. Null text is
    treated as empty.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Batches) -> Batches:
        automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, TAG: None}.items():
            tokens = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            automaton.add_word(_join_tokens(tokens), (len(tokens), phrase, label))
        automaton.make_automaton()
        for batch in text_slices(batches):
            word_counts, notices = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                tokens = text.translate(_NORMALIZATION_TABLE).split()
                word_counts.append(len(tokens))
                notices.append(
                    list(_find_notices(automaton, text, _join_tokens(tokens)))
                )
            yield pa.record_batch(
                [batch["doc_id"], word_counts, notices], schema=schema
            )

    score = coalesce(array_max("notices.restriction"), lit(0.0))
    scanned = texts(docs).mapInArrow(scan_batches, _SCAN_SCHEMA)
    return scanned.withColumns({"labels": labels_of(col("notices")), "score": score})


def labels_of(notices: Column) -> Column:
    """Return the sorted distinct labels from an array of notices."""
    return sort_array(array_distinct(flatten(notices["labels"])))


def _join_tokens(tokens: list[bytes]) -> str:
    """Join and pad tokens with spaces for whole-word matching, decoding one character per byte."""
    return f" {b' '.join(tokens).decode('latin-1')} "


def _find_notices(
    automaton: ahocorasick.Automaton, text: bytes, normalized: str
) -> Iterator[tuple]:
    position, words_seen, word_ends = 0, 0, None
    for end, (n_tokens, phrase, label) in automaton.iter(normalized):
        words_seen += normalized.count(" ", position, end)
        position = end
        if label:
            terms = [label], RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
        else:
            if word_ends is None:
                word_ends = [
                    word.end()
                    for word in re.finditer(
                        b"[^ ]+", text.translate(_NORMALIZATION_TABLE)
                    )
                ]
            expression = _TAG_VALUE.match(text, word_ends[words_seen - 1])[1]
            terms = evaluate(expression.decode("latin-1"))
        yield words_seen - n_tokens, phrase, *terms
