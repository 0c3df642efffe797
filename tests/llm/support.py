"""Small synthetic test corpora and shared pure-Python reference implementations."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cinetally.llm.corpus import DOCUMENTS, LABELS
from tests.support import make_arrow_table, make_df

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\v\f\r",
        "x",
        "a b",
        "A  B",
        "\0",
        "a\0b \0",
        "É é é é",
    ),
    *(
        "🎬 " * 70,
        "a" * 300,
        "ab " * 120,
        "one\r\ntwo\r\n" * 9,
        " lead and trail \x1c\x85 ",
    ),
]

# Column names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = """
    anchor count digest draw end first ids kept length locator offset rank row score sequence_id
    shard size spans start tokens weight with.dot
""".split()


def generate_text(seed, num_words, words_per_line=12):
    """Generate lines of synthetic text in which about a quarter of the words are stop words."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sä",
        "to",
        "vé",
        "ber",
        "stin",
        "pha",
        "gul",
    ]

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "in", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = (
        "\n" if pos % words_per_line == 0 else " " for pos in range(1, num_words + 1)
    )
    return "".join(generate_word() + separator for separator in separators).rstrip()


def edited(text, seed, num_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        new_word = f"new{rng.randrange(1000)}"
        tokens[pos : pos + 1] = rng.choice(
            [[new_word], [new_word], [], [tokens[pos], new_word]]
        )
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def assign_doc_ids(texts):
    """Return the texts keyed by unordered IDs that include the int64 minimum and maximum."""
    ids = [
        LARGEST,
        SMALLEST,
        *random.Random(0).sample(range(-50, 10 * len(texts)), len(texts)),
    ]
    return dict(zip(ids, texts))


def make_docs(spark, texts, sources=None):
    """Build a documents DataFrame from a mapping of document ID to text."""
    sources = sources or {}
    rows = [
        (doc_id, text, None, sources.get(doc_id), None)
        for doc_id, text in texts.items()
    ]
    return make_df(spark, rows, DOCUMENTS).coalesce(3)


def make_edge_case_docs(spark, texts, sources=None):
    """Build a documents DataFrame with a duplicate row, a null ID and conflicting column names."""
    first_doc = dict(list(texts.items())[:1])
    extra_df = make_docs(spark, first_doc | {None: "no id"}, sources).coalesce(1)
    conflicting_columns = {
        name: lit(None).cast("string") for name in CONFLICTING_COLUMN_NAMES
    }
    return (
        make_docs(spark, texts, sources)
        .union(extra_df)
        .withColumns(conflicting_columns)
    )


def write_corpus(data_dir, texts, sources=None, labels=None):
    """Write the `documents` and `labels` tables as Parquet and return the directory path."""
    sources = sources or {}
    doc_rows = [
        (key, text, "en", sources.get(key), len(text or ""))
        for key, text in texts.items()
    ]
    label_rows = [(doc_id, label, 0) for doc_id, label in (labels or {}).items()]
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows, schema in (
        ("documents", doc_rows, DOCUMENTS),
        ("labels", label_rows, LABELS),
    ):
        pq.write_table(
            make_arrow_table(rows, StructType.fromDDL(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_column(data_dir, table, column):
    """Read a column of a Parquet table into a dict keyed by `doc_id`."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def get_shingles(text, size):
    tokens = split_words(ascii_lower(text))
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + size]) for start in starts}


def find_connected_components(sets, threshold_pct):
    """Map each ID to the smallest ID in its component, using all-pairs Jaccard similarity."""
    components = {doc_id: {doc_id} for doc_id in sets}
    for left_id, left in sets.items():
        for right_id, right in sets.items():
            if (
                left_id < right_id
                and components[left_id] is not components[right_id]
                and (overlap := len(left & right))
            ):
                if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                    merged = components[left_id] | components[right_id]
                    components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
