"""Score texts with a neural language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus an end-of-text token, and Spark counts them exactly. Each
frequent token has its own symbol in the network; the rest are hashed by suffix. Tokens that share
a symbol split its probability using add-one smoothing, with one pseudocount for all unseen tokens.
Token probabilities therefore sum to one in every context, regardless of vocabulary size.

Training reads every text once. Each round uses a new subset of the texts: every task trains a copy
of the model on its partition, and Spark averages the copies (iterative parameter mixing).
"""

from copy import deepcopy
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, pmod, xxhash64

from cinetally.llm.arrays import (
    Batches,
    Texts,
    to_list_array,
    lengths_to_offsets,
    hash_spans,
    is_space,
    text_slices,
)
from cinetally.llm.corpus import deduplicate_documents, most_frequent, texts
from cinetally.llm.log_bilinear import LogBilinear
from cinetally.operators.joins import skew_join
from cinetally.sources.scratch import materialize

CLASSES = 64
SYMBOLS = CLASSES * 64

# The first ENDINGS symbols are hashed suffixes of ENDING_BYTES bytes; the rest are frequent tokens.
ENDINGS, ENDING_BYTES = 1024, 3

_SLICES_PER_COUNT = 16


class Vocabulary(NamedTuple):
    """The full `token` and `count` table, with the frequent tokens and statistics tasks need."""

    table: DataFrame
    head: pa.Table
    total: int
    distinct: int
    masses: np.ndarray


@dataclass
class LanguageModel:
    """Exact token counts and a log-bilinear network over the symbols derived from them."""

    vocabulary: Vocabulary
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        context_size: int = 3,
        dimensions: int = 16,
        mixings: int = 4,
        head_tokens: int = 200_000,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on every row's text. With empty input, the model treats all tokens as unseen.

        During scoring, the counts of up to `head_tokens` frequent tokens are broadcast and the rest
        are joined. Frequency ties are broken by byte order.
        """
        docs = texts(docs)
        vocabulary = _count_tokens(docs, max(head_tokens, SYMBOLS - ENDINGS))
        prior = vocabulary.masses / vocabulary.masses.sum()
        network = LogBilinear.untrained(prior, CLASSES, context_size, dimensions, seed)
        for round_index in range(mixings):
            subset = docs.filter(
                pmod(xxhash64(lit(seed), "doc_id"), mixings) == round_index
            )
            network = _train_and_average(
                network, subset, vocabulary.head, (seed, round_index)
            )
        return cls(vocabulary, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each `doc_id`.

        `score` is the model's log10 probability of the whole text, and `base_score` is the unigram
        baseline with add-one smoothing. Null or empty text is a single end-of-text token. Repeated
        rows count as one document.
        """
        token_counts, head, total, distinct, masses = self.vocabulary
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.network, head, masses)
        )

        def score_partition(batches: Batches) -> Batches:
            network, head, masses = broadcast_model.value
            counts = np.append(head["count"], 0)
            for batch in text_slices(batches):
                tokens, bounds = tokenize(batch["text"])
                ranks, symbols = lookup_tokens(tokens, head)
                in_head = ranks < len(head)
                log_per_count = network.log_probabilities(symbols, bounds) - np.log(
                    masses[symbols]
                )
                tail_indices = np.flatnonzero(~in_head)
                tail_tokens = tokens.take(tail_indices).dictionary_decode()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(bounds),
                        "n_listed": np.add.reduceat(
                            in_head, bounds[:-1], dtype=np.int64
                        ),
                        "listed": np.add.reduceat(
                            np.log10(counts[ranks] + 1), bounds[:-1]
                        ),
                        "per_count": np.add.reduceat(log_per_count, bounds[:-1])
                        / np.log(10),
                        "others": to_list_array(
                            tail_tokens, np.searchsorted(tail_indices, bounds)
                        ),
                    }
                )

        schema = (
            "doc_id long, n_tokens long, n_listed long, listed double, per_count double, "
            "others array<binary>"
        )
        scored = materialize(
            deduplicate_documents(texts(docs)).mapInArrow(score_partition, schema),
            "scores",
        )
        tail_tokens = scored.select("doc_id", explode("others").alias("token"))
        tail_scores = (
            skew_join(tail_tokens, token_counts.select("token", "count"), "token")
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_joined"),
                F.sum(log10(col("count") + 1)).alias("joined"),
            )
        )
        log_counts = col("listed") + col("joined")
        score = log_counts + col("per_count")
        base_score = log_counts - col("n_tokens") * log10(lit(total + distinct + 1))
        return (
            scored.join(tail_scores, "doc_id", "left")
            .fillna(0, ["n_joined", "joined"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_listed") + col("n_joined")).alias("n_known"),
                base_score.alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            )
        )


def tokenize(strings: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end-of-text token is an empty string."""
    content = Texts.of(pc.ascii_lower(strings))
    starts, ends = content.word_spans()
    word_bounds = np.searchsorted(starts, content.bounds)
    lengths = np.insert(ends - starts, word_bounds[1:], 0)
    tokens = Texts(
        content.data[~is_space(content.data)], lengths_to_offsets(lengths)
    ).to_arrow()
    return tokens.dictionary_encode(), word_bounds + np.arange(len(word_bounds))


def lookup_tokens(
    tokens: pa.DictionaryArray, head: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's rank in the vocabulary head (`len(head)` if absent) and its symbol."""
    ranks = (
        pc.index_in(tokens.dictionary, head["token"]).fill_null(len(head)).to_numpy()
    )
    has_own_symbol = ranks < min(len(head), SYMBOLS - ENDINGS)
    symbols = np.where(
        has_own_symbol, ENDINGS + ranks, _hash_suffixes(tokens.dictionary)
    )
    indices = tokens.indices.to_numpy()
    return ranks[indices], symbols[indices]


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    data, bounds = Texts.of(tokens)
    starts = np.maximum(bounds[:-1], bounds[1:] - ENDING_BYTES)
    return (hash_spans(data, starts, bounds[1:]) % np.uint64(ENDINGS)).astype(np.int32)


def _count_tokens(docs: DataFrame, head_tokens: int) -> Vocabulary:
    def count_tokens(batches: Batches) -> Batches:
        tokenized = (tokenize(batch["text"])[0] for batch in text_slices(batches))
        slice_counts = (
            (tokens.dictionary, np.bincount(tokens.indices)) for tokens in tokenized
        )
        while chunk := list(islice(slice_counts, _SLICES_PER_COUNT)):
            tokens = pa.concat_arrays(
                [tokens for tokens, _ in chunk]
            ).dictionary_encode()
            counts = np.bincount(
                tokens.indices, np.concatenate([counts for _, counts in chunk])
            )
            columns = [
                tokens.dictionary,
                _hash_suffixes(tokens.dictionary),
                counts.astype(np.int64),
            ]
            yield pa.record_batch(columns, ["token", "ending", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_tokens, "token binary, ending int, count long"
    )
    token_counts = partial_counts.groupBy("token", "ending").agg(
        F.sum("count").alias("count")
    )
    token_counts = materialize(token_counts, "token-counts")
    head = most_frequent(token_counts, head_tokens)
    suffix_stats = (
        token_counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    )
    suffixes, totals, distinct = np.array(suffix_stats, np.int64).reshape(-1, 3).T

    # A symbol's mass is the sum of count + 1 over its tokens.
    top_tokens = head.slice(0, SYMBOLS - ENDINGS)
    top_masses = top_tokens["count"].to_numpy() + 1
    masses = np.zeros(SYMBOLS)
    masses[:ENDINGS] = 1 - np.bincount(
        top_tokens["ending"].to_numpy(), top_masses, ENDINGS
    )
    masses[suffixes] += totals + distinct
    masses[ENDINGS : ENDINGS + len(top_tokens)] = top_masses
    return Vocabulary(
        token_counts, head, int(totals.sum()), int(distinct.sum()), masses
    )


def _train_and_average(
    network: LogBilinear, docs: DataFrame, head: pa.Table, seed: tuple[int, ...]
) -> LogBilinear:
    """Train a copy of the network per partition and average the copies, weighted by token count."""
    top_tokens = head.take(np.arange(min(len(head), SYMBOLS - ENDINGS)))
    broadcast_model = docs.sparkSession.sparkContext.broadcast((network, top_tokens))
    names = [f"value_{index}" for index in range(network.weights.shape[1] + 1)]

    def train(batches: Batches) -> Batches:
        replica, top_tokens = deepcopy(broadcast_model.value)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        n_tokens = 0
        for batch in text_slices(batches):
            tokens, bounds = tokenize(batch["text"])
            replica.learn(lookup_tokens(tokens, top_tokens)[1], bounds, rng)
            n_tokens += len(tokens)
        if n_tokens:
            rows = np.arange(len(replica.weights))
            values = np.vstack([replica.weights.T, replica.squares])
            columns = {
                "row": rows,
                "seen": np.full_like(rows, n_tokens),
                **dict(zip(names, values)),
            }
            yield pa.record_batch(columns)

    schema = ", ".join(["row long, seen long", *(f"{name} float" for name in names)])
    means = [
        (F.sum(col(name) * col("seen")) / F.sum("seen")).alias(name) for name in names
    ]
    averaged = (
        docs.select("text")
        .mapInArrow(train, schema)
        .groupBy("row")
        .agg(*means)
        .toArrow()
    )
    broadcast_model.unpersist()
    if not len(averaged):
        return network
    values = np.column_stack(averaged.sort_by("row").select(names).columns).astype(
        np.float32
    )
    return replace(network, weights=values[:, :-1].copy(), squares=values[:, -1].copy())
