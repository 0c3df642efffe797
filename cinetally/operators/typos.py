"""Exact self-join of texts at edit distance 1 (one insertion, deletion or substitution).

Each text is expanded into wildcard patterns, by substituting a wildcard for one character or by
inserting one at any position. Two different texts are one edit apart if and only if a substitution
pattern of one is a pattern of the other. Joining on patterns therefore never compares unrelated
texts, however many share a prefix, a length or a group.

Patterns are generated per segment, and only if another text has the same prefix and suffix around
that segment. This prunes most texts entirely and keeps very long ones cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from cinetally.operators.joins import skew_join, repartition_for_fanout
from cinetally.sources.scratch import materialize

MAX_SEGMENT_LENGTH = 512


def one_edit_pairs(
    df: DataFrame,
    key: str,
    text: str,
    group: str,
    max_segment_length: int = MAX_SEGMENT_LENGTH,
) -> DataFrame:
    """Return `<key>_a` < `<key>_b` and `group` for same-group rows with texts one edit apart."""
    # Deduplicate texts under their smallest key for matching, then expand them again at the end.
    distinct_texts = df.groupBy(group, text).agg(F.min(key).alias("text_id"))
    members = materialize(skew_join(df, distinct_texts, [group, text]), "texts")

    segments = _split_segments(
        members.filter(col(key) == col("text_id")), text, group, max_segment_length
    )
    contexts = segments.groupBy("around").agg(
        ((count("*") > 1) & bool_or("replaces")).alias("promising")
    )
    candidates = skew_join(
        segments, contexts.filter("promising"), "around", "left_semi"
    )
    patterns = _hash_wildcard_patterns(repartition_for_fanout(candidates, "text_id"))
    substitutions = patterns.filter("replaces").select(
        "pattern", col("text_id").alias("other_id")
    )
    text_pairs = (
        patterns.join(substitutions.hint("merge"), "pattern")
        .filter(~col("replaces") | (col("text_id") < col("other_id")))
        .select("text_id", "other_id")
        .distinct()
    )

    other_members = members.select(
        col(key).alias("other"), col("text_id").alias("other_id")
    )
    return skew_join(
        skew_join(members, text_pairs, "text_id"), other_members, "other_id"
    ).select(
        least(key, "other").alias(f"{key}_a"),
        greatest(key, "other").alias(f"{key}_b"),
        group,
    )


def _split_segments(
    texts: DataFrame, text: str, group: str, max_segment_length: int
) -> DataFrame:
    """Split each text's wildcard positions into halves, or shorter segments for long texts.

    `replaces` is true for substitution and false for insertion. Each segment has its position count
    (`places`), its substring (`inside`) and a digest of the surrounding text (`around`).
    """
    full_text, start = col(text), col("start")
    insertions = (~col("replaces")).cast("int")
    length = F.length(full_text) + insertions
    step = least(ceil(length / 2).cast("int"), lit(max_segment_length))
    position_count = least(step, length - start)
    width = position_count - insertions
    context_hash = _digest(
        group,
        length,
        start,
        left(full_text, start),
        substr(full_text, start + width + 1),
    )
    return (
        texts.withColumn("replaces", explode(lit([True, False])))
        .filter(length > 0)
        .withColumn("start", explode(sequence(lit(0), length - 1, step)))
        .select(
            "text_id",
            "replaces",
            position_count.alias("places"),
            full_text.substr(start + 1, width).alias("inside"),
            context_hash.alias("around"),
        )
    )


def _hash_wildcard_patterns(segments: DataFrame) -> DataFrame:
    """Return a `pattern` digest for each wildcard position in each segment."""
    position = col("place")
    suffix = substr("inside", position + col("replaces").cast("int") + 1)
    pattern = _digest("around", position, left("inside", position), suffix)
    exploded = segments.withColumn(
        "place", explode(sequence(lit(0), col("places") - 1))
    )
    return exploded.select("text_id", "replaces", pattern.alias("pattern"))


def _digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible at any table size."""
    return struct(*(xxhash64(lit(seed), *cols) for seed in range(2)))
