"""From raw documents to packed training sequences, in five stages.

    spark-submit --py-files cinetally.zip corpus_pipeline.py DATA_DIR OUTPUT_PATH

Each stage takes what the one before it kept, and its result is stored as Parquet in the cluster's
shared folder. All stages but the last return rows with the columns that they were given, whatever
those are named and whichever are null. An empty table stays empty.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cinetally.llm import queries
from cinetally.llm.corpus import deduplicate_documents, read_documents
from cinetally.llm.exact_dedup import find_duplicates
from cinetally.llm.jaccard_join import find_near_duplicates
from cinetally.llm.mixing import cyclic_weights, mixed_documents, plan_mix
from cinetally.llm.quality_rules import passes_rules
from cinetally.operators.joins import broadcast_if_small
from cinetally.session import job_session
from cinetally.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules, duplicates included. Null or empty text is too short."""
    return docs.filter(passes_rules("text"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID. Null text is treated as empty.

    From this stage on, duplicate rows count as one document and rows without an ID are dropped.
    """
    docs = deduplicate_documents(docs)
    return _exclude_docs(docs, find_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (five-word shingle Jaccard >= 0.8), keeping each group's smallest ID.

    Documents with null or blank text never match and are always kept.
    """
    docs = deduplicate_documents(docs)
    groups_df = find_near_duplicates(docs, words=5, threshold=0.8).groups
    return _exclude_docs(docs, groups_df.filter("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row each time a document is selected.

    Documents with no words are excluded, and a null source is treated as its own source. If a text
    is truncated to fit a quota, `n_chars` is the truncated length.
    """
    weight = cyclic_weights(queries.SOURCE_WEIGHTS)
    mixed_df = mixed_documents(
        docs, plan_mix(docs, weight, queries.MIX_BUDGET, queries.MAX_EPOCHS)
    )
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, including duplicates, and assign the chunks training sequence positions."""
    return queries.packed_pieces(spark, sf_dir, docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids_df = materialize(excluded_df.select("doc_id"), "dropped")
    remaining_df = docs.join(
        broadcast_if_small(ids_df, ids_df.count()), "doc_id", "left_anti"
    )
    return remaining_df.select(*(f"`{name}`" for name in docs.columns))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    with job_session("corpus pipeline") as session:
        run(session, sys.argv[1]).write.parquet(sys.argv[2])
