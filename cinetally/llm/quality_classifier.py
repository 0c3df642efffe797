"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space.

Texts are encoded as TF-IDF vectors of hashed terms and projected with a truncated SVD fitted on the
labelled examples. The examples are broadcast, and each document is compared with all of them using
blockwise matrix multiplication, so scoring requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, xxhash64

from cinetally.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    Texts,
    to_list_array,
    hash_spans,
    mix_hash64,
    text_slices,
)
from cinetally.llm.corpus import texts
from cinetally.operators.joins import broadcast_if_small
from cinetally.sources.scratch import ScratchTables

# Number of features in each group: words, byte trigrams, character-class bigrams, distances between
# repeated words, and text length.
_WIDTHS = _WORDS, _TRIPLES, _SHAPES, _DISTANCES, _SIZES = 256, 512, 64, 12, 12

# Words and trigrams are down-weighted because they mostly capture language and topic, not quality.
_FEATURE_GROUP_WEIGHTS = (0.5, 0.5, 1.0, 1.0, 0.25)

# Votes are weighted by cosine similarity raised to this power, so the closest neighbours dominate.
SHARPNESS = 8

_CLASS_MEMBERS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
)
_TEXTS_PER_BLOCK = 128


@dataclass
class NeighbourClassifier:
    """k-NN classifier. `projection` maps term weights into the space of the unit-length `examples`."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 32,
        seed: int = 0,
    ) -> "NeighbourClassifier":
        """Fit the classifier on a seeded sample of at most `max_examples` labelled documents.

        `labels` contains `doc_id` and a `label` of 0 or 1. Null labels and labels for unknown
        documents are ignored, and multiple labels for one document are averaged. Duplicate rows
        count as one example.
        """

        def extract_features(batches: Batches) -> Batches:
            for block in _blocks(batches):
                weights = term_weights(block["text"]).astype(np.float32)
                terms = to_list_array(
                    weights.ravel(), np.arange(len(block) + 1) * weights.shape[1]
                )
                yield block.select(["doc_id", "label"]).append_column("terms", terms)

        valid_labels = labels.filter("label IS NOT NULL").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
        sampled_labels = mean_labels.orderBy(
            xxhash64(lit(seed), "doc_id"), "doc_id"
        ).limit(max_examples)
        with ScratchTables(docs.sparkSession) as scratch:
            sampled_labels = broadcast_if_small(
                scratch.table(sampled_labels, "examples"), max_examples
            )
            labelled_docs = texts(docs).join(sampled_labels, "doc_id")
            sample = labelled_docs.groupBy("doc_id", "label").agg(
                F.max("text").alias("text")
            )
            schema = "doc_id long, label double, terms array<float>"
            sample = (
                sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
            )

        terms = (
            sample["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, sum(_WIDTHS))
        )
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        # The right singular vectors of a matrix are the eigenvectors of its Gram matrix.
        _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
        projection = idf[:, None] * eigenvectors[:, -dimensions:]
        examples = np.vstack(
            [chunk @ projection for chunk in np.array_split(terms, 16)]
        )
        return cls(projection, _l2_normalize_rows(examples), sample["label"].to_numpy())

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Return each row's `doc_id` and `score`, the cosine-weighted mean label of its neighbours.

        Examples tied with the k-th neighbour are included. A text with no similar example gets the
        mean label, and all texts score 0.5 if there are no examples. Null text is treated as empty.
        Rows are scored on their text alone, so duplicate rows and null ids are preserved.
        """
        if neighbours < 1:
            raise ValueError(f"neighbours must be at least 1, not {neighbours}")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            for block in _blocks(batches):
                scores = broadcast_model.value.vote(block["text"], neighbours)
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        return texts(docs).mapInArrow(score_batches, "doc_id long, score double")

    def vote(self, strings: pa.Array, neighbours: int) -> np.ndarray:
        """Score one block of texts by a weighted vote of their nearest neighbours."""
        if not len(self.labels):
            return np.full(len(strings), 0.5)
        similarities = (
            _l2_normalize_rows(term_weights(strings) @ self.projection)
            @ self.examples.T
        )
        kth = max(len(self.labels) - neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-6
        )
        rows, neighbour_idx = np.nonzero(similarities >= min_similarity[:, None])
        weights = similarities[rows, neighbour_idx] ** SHARPNESS
        weighted_votes = np.bincount(
            rows, weights * self.labels[neighbour_idx], len(strings)
        )
        total_weights = np.bincount(rows, weights, len(strings))
        scores = np.full(len(strings), self.labels.mean())
        return np.divide(
            weighted_votes, total_weights, out=scores, where=total_weights > 0
        ).round(9)


def term_weights(strings: pa.Array) -> np.ndarray:
    """Return one feature row per text: square roots of relative frequencies, weighted by group."""
    content = Texts.of(strings)
    sizes = np.diff(content.bounds)
    doc_idx = np.arange(len(sizes))

    starts, ends = content.word_spans()
    word_doc_idx = content.owners(starts)
    word_hashes = hash_spans(content.data, starts, ends)
    keys = mix_hash64(word_hashes + word_doc_idx.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(word_hashes), np.int64)
    distances[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)

    byte_doc_idx = np.repeat(doc_idx, sizes)
    in_same_doc = byte_doc_idx[2:] == byte_doc_idx[:-2]
    data = content.data.astype(np.uint32)
    classes = _byte_classes()[content.data]
    trigrams = (data[2:] << 16 | data[1:-1] << 8 | data[:-2]) * GOLDEN_RATIO_64.astype(
        np.uint32
    ) >> 23
    class_bigrams = classes[1:-1] * 8 + classes[2:]
    byte_doc_idx = byte_doc_idx[2:][in_same_doc]

    feature_groups = (
        (word_doc_idx, word_hashes % np.uint64(_WORDS)),
        (byte_doc_idx, trigrams[in_same_doc]),
        (byte_doc_idx, class_bigrams[in_same_doc]),
        (word_doc_idx, np.minimum(np.frexp(distances)[1], _DISTANCES - 1)),
        (doc_idx, np.minimum(np.frexp(sizes)[1] // 2, _SIZES - 1)),
    )
    counts = (
        np.bincount(rows * width + terms.astype(np.int64), minlength=len(sizes) * width)
        for (rows, terms), width in zip(feature_groups, _WIDTHS)
    )
    sqrt_frequencies = [
        _l2_normalize_rows(np.sqrt(count.reshape(len(sizes), -1))) for count in counts
    ]
    return np.hstack(sqrt_frequencies) * np.repeat(_FEATURE_GROUP_WEIGHTS, _WIDTHS)


def _byte_classes() -> np.ndarray:
    """Map each byte to a class id: 0 for non-ASCII, 2 and up for `_CLASS_MEMBERS`, otherwise 1."""
    classes = (np.arange(256) < 128).astype(np.uint8)
    for class_id, members in enumerate(_CLASS_MEMBERS, 2):
        classes[list(members.encode())] = class_id
    return classes


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)


def _blocks(batches: Batches) -> Batches:
    for batch in text_slices(batches):
        for offset in range(0, len(batch), _TEXTS_PER_BLOCK):
            yield batch.slice(offset, _TEXTS_PER_BLOCK)
