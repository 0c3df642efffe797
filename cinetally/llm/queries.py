"""Queries that run the corpus operators with production parameters on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from cinetally.llm.corpus import documents_path, in_fold, read_documents, read_labels
from cinetally.llm.exact_dedup import find_duplicates_in_files
from cinetally.llm.jaccard_join import find_near_duplicates
from cinetally.llm.language_model import LanguageModel
from cinetally.llm.licenses import BASE_PHRASES, labels_of, scan_licenses
from cinetally.llm.line_dedup import remove_repeated_chunks
from cinetally.llm.mixing import cyclic_weights, plan_mix
from cinetally.llm.packing import pack_pieces
from cinetally.llm.quality_classifier import NeighbourClassifier
from cinetally.llm.quality_rules import BASE_RULES, evaluate_quality_rules
from cinetally.llm.substring_dedup import remove_repeated_substrings
from cinetally.llm.tokenizing import default_tokenizer_path, token_pieces

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
MIN_QUALITY_SCORE = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 100-byte substrings that also occur earlier in the corpus."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules."""
    results = evaluate_quality_rules(read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on four of five folds and score all documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = (
        read_labels(spark, data_dir)
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = NeighbourClassifier.fit(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, docs: DataFrame | None = None
) -> DataFrame:
    """Tokenize `docs` (by default those in `data_dir`) and pack the pieces into sequences.

    Token ids are replaced with a checksum to avoid shuffling them.
    """
    docs = read_documents(spark, data_dir) if docs is None else docs
    pieces = token_pieces(
        docs, default_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that also occur earlier in the corpus."""
    cleaned = remove_repeated_chunks(read_documents(spark, data_dir))
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively by a Jaccard similarity of at least 0.85 on four-word shingles.

    Also returns the number of direct matches for each document.
    """
    docs = read_documents(spark, data_dir)
    return find_near_duplicates(docs, words=4, threshold=0.85, count_links=True).groups


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the corpus size."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document and score how restrictive they are."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(labels_of(base_notices), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id in each group as the one to keep."""
    duplicates = find_duplicates_in_files(spark, documents_path(data_dir))
    return duplicates.withColumnRenamed("digest", "text_sha256")
