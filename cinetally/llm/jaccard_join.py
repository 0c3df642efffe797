"""Group near-duplicate documents by an exact Jaccard self-join on their word shingles.

Documents are bucketed by prefix signature, and every link is verified against the full sets. Pairs
that are already connected need no direct link, so each bucket's members are first compared with a
pivot, and only cross-component pairs remain as candidates. A large group of duplicates therefore
costs about one comparison per member, with no loss of recall. Near-duplicates that differ too much
to link with a pivot are compared with their cluster in tiles (see the `crowds` module).

To get every link rather than just the groups, `find_similar_pairs` verifies all candidate pairs.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from cinetally.llm.corpus import deduplicate_documents, texts
from cinetally.llm.crowds import find_dense_clusters, find_dense_cluster_links
from cinetally.llm.link_counts import links_per_document
from cinetally.llm.prefix_signatures import prefix_signatures
from cinetally.llm.shingles import shingle_sets
from cinetally.operators.graphs import connected_components
from cinetally.operators.joins import broadcast_if_small, skew_join, union_by_name
from cinetally.session import SHUFFLE_CLEANUP_CONFIG, settings
from cinetally.sources.scratch import ScratchTables, materialize

# Pivot rounds continue while unresolved pairs per member exceed this and each round halves them.
MAX_PAIRS_PER_MEMBER = 16

# Each bucket's self-join is salted, with about this many non-main members per salt (`lane`).
OUTSIDERS_PER_LANE = 64

# Up to this many unresolved pairs, direct verification is cheaper than finding dense clusters.
SMALL_PAIR_COUNT = 20_000


class NearDuplicates(NamedTuple):
    """The result of a near-duplicate join, as two materialised tables.

    `groups` holds each `doc_id` with its `n_shingles`, `component_id` and `component_size`.
    `links` holds enough verified pairs (`doc_id`, `other_id`, `jaccard`) to connect every
    component.
    """

    groups: DataFrame
    links: DataFrame


class SimilarPairs(NamedTuple):
    """All links, as two materialised tables. Identical shingle sets form an equivalence class.

    `members` holds each `doc_id` with its `n_shingles`, `class_id` (the smallest id in the class)
    and `n_links` (the number of other documents it links with). `pairs` holds every pair of linked
    classes with their `jaccard`, where `class_id` is less than `other_id`.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = False
) -> NearDuplicates:
    """Group similar documents into connected components.

    Each document is represented by its set of `words`-word shingles after ASCII lowercasing, or by
    its whole word sequence if that is shorter. Two documents are linked if their exact Jaccard
    similarity is at least `threshold`. A component's id is its smallest `doc_id`.

    With `count_links`, the groups also include `n_links`, the number of other documents each one
    links with. This requires comparing all distinct sets within a component.

    Null or blank text has an empty set and no links. Repeated rows count as one document.
    """
    spark = docs.sparkSession
    min_jaccard = _exact_threshold(words, threshold)
    with settings(spark, SHUFFLE_CLEANUP_CONFIG), ScratchTables(spark) as scratch:
        sizes, duplicates, distinct_sets = _distinct_sets(
            docs, words, min_jaccard, scratch
        )
        links = union_by_name(
            [duplicates, *_spanning_links(distinct_sets, min_jaccard, scratch)]
        )
        links = materialize(links, "links")

        members = scratch.table(connected_components(links), "members")
        components = members.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("members")
        )
        linked = skew_join(members, components, "component").withColumnRenamed(
            "node", "doc_id"
        )
        groups = sizes.join(linked, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("smallest", "doc_id").alias("component_id"),
            coalesce("members", lit(1)).alias("component_size"),
        )
        if count_links:
            counts = links_per_document(
                distinct_sets, duplicates, members, min_jaccard, scratch
            )
            groups = groups.join(counts, "doc_id", "left").fillna(0, "n_links")
        links = links.toDF("doc_id", "other_id", "jaccard")
        return NearDuplicates(materialize(groups, "groups"), links)


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs, handling sets, links and edge cases as in `find_near_duplicates`.

    Identical sets are never paired. Distinct sets are, so n near-duplicates of one text may yield
    n^2 / 2 pairs from a salted self-join. To drop duplicates, use `find_near_duplicates`.
    """
    spark = docs.sparkSession
    min_jaccard = _exact_threshold(words, threshold)
    with settings(spark, SHUFFLE_CLEANUP_CONFIG), ScratchTables(spark) as scratch:
        sizes, duplicates, distinct_sets = _distinct_sets(
            docs, words, min_jaccard, scratch
        )
        postings = _postings(distinct_sets, min_jaccard, scratch)
        postings = scratch.table(
            _filter_postings_by_buckets(postings, _unresolved_buckets(postings)),
            "postings",
        )
        pairs = _verify(_candidate_pairs(postings), distinct_sets, min_jaccard)
        pairs = materialize(pairs.toDF("class_id", "other_id", "jaccard"), "pairs")

        canonical_ids = duplicates.selectExpr("node AS doc_id", "neighbour")
        members = sizes.join(canonical_ids, "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "nvl(neighbour, doc_id) AS class_id"
        )
        members = scratch.table(members, "members")
        members = skew_join(members, _link_counts(members, pairs), "class_id")
        return SimilarPairs(materialize(members, "members"), pairs)


def _exact_threshold(words: int, threshold: float) -> Fraction:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and the threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _distinct_sets(
    docs: DataFrame, words: int, threshold: Fraction, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all set sizes, links between identical sets, and the deduplicated candidate sets."""
    sizes, shared_shingles = shingle_sets(
        deduplicate_documents(texts(docs)), words, scratch
    )
    # Most documents are pruned here because too many of their shingles occur nowhere else.
    can_link = _meets_threshold(size("tokens"), col("size"), threshold)
    digest = unhex(sha2(col("tokens").cast("string"), 256))
    sets = shared_shingles.join(sizes, "doc_id").filter(can_link)
    sets = sets.withColumn("digest", when(size("tokens") == col("size"), digest))
    sets = scratch.table(sets, "sets")

    duplicates = scratch.table(_link_identical_sets(sets), "copies")
    duplicate_ids = broadcast_if_small(
        duplicates.selectExpr("node AS doc_id"), duplicates.count()
    )
    return (
        sizes,
        duplicates,
        sets.join(duplicate_ids, "doc_id", "left_anti").drop("digest"),
    )


def _link_counts(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the links per member of each class: its other members plus those of linked classes."""
    class_sizes = members.groupBy("class_id").count()
    symmetric_pairs = union_by_name(
        [pairs, pairs.toDF("other_id", "class_id", "jaccard")]
    )
    neighbour_sizes = skew_join(
        symmetric_pairs, class_sizes.toDF("other_id", "count"), "other_id"
    )
    all_sizes = union_by_name(
        [class_sizes, neighbour_sizes.select(*class_sizes.columns)]
    )
    return all_sizes.groupBy("class_id").agg((F.sum("count") - 1).alias("n_links"))


def _link_identical_sets(sets: DataFrame) -> DataFrame:
    """Link each duplicate to the smallest `doc_id` with an identical shingle set."""
    digests = sets.filter("digest IS NOT NULL").select(
        "digest", col("doc_id").alias("node")
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("node").alias("neighbour"))
    duplicates = skew_join(digests, canonical_ids, "digest").filter("node != neighbour")
    return duplicates.select("node", "neighbour", lit(1.0).alias("jaccard"))


def _spanning_links(
    sets: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> list[DataFrame]:
    """Return verified links that connect every pair of similar sets, directly or transitively."""
    postings = _postings(sets, threshold, scratch)
    links, prev_pair_count = [], math.inf
    while True:
        buckets = scratch.table(_unresolved_buckets(postings), "buckets")
        pair_count, member_count = buckets.selectExpr(
            "nvl(sum(double(outsiders) * members), 0)", "nvl(sum(members), 0)"
        ).first()
        postings = scratch.table(
            _filter_postings_by_buckets(postings, buckets), "postings"
        )
        if (
            links
            and not MAX_PAIRS_PER_MEMBER * member_count
            < pair_count
            <= prev_pair_count / 2
        ):
            return [
                *links,
                *_remaining_links(postings, pair_count, sets, threshold, scratch),
            ]

        pivot_pairs = postings.select(
            _member_struct().alias("one"), col("pivot").alias("other")
        )
        links.append(scratch.table(_verify(pivot_pairs, sets, threshold), "links"))
        prev_pair_count = pair_count
        components = scratch.table(
            connected_components(union_by_name(links)), "components"
        )
        components = broadcast_if_small(
            components.toDF("doc_id", "component"), components.count()
        )
        postings = (
            postings.filter("doc_id != pivot.doc_id")
            .select("signature", "doc_id", "size", "max_partner")
            .join(components, "doc_id", "left")
            .withColumn("component", coalesce("component", "doc_id"))
        )


def _remaining_links(
    postings: DataFrame,
    pair_count: float,
    sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchTables,
) -> list[DataFrame]:
    """Find links missed by the pivot rounds: in tiles for dense clusters, otherwise pairwise."""
    links = []
    if pair_count > SMALL_PAIR_COUNT:
        clusters = find_dense_clusters(postings, MAX_PAIRS_PER_MEMBER, scratch)
        if not clusters.isEmpty():
            links.append(
                scratch.table(
                    find_dense_cluster_links(clusters, sets, threshold), "links"
                )
            )
            postings = skew_join(
                postings, clusters.select("main").distinct(), "main", "left_anti"
            )
    return [
        *links,
        scratch.table(_verify(_candidate_pairs(postings), sets, threshold), "links"),
    ]


def _postings(
    sets: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Materialise the prefix signatures and assign each set to its own component."""
    postings = scratch.table(prefix_signatures(sets, threshold), "postings")
    return postings.withColumn("component", col("doc_id"))


def _filter_postings_by_buckets(postings: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join postings to unresolved buckets, dropping sets too large or small to match any member."""
    joined = skew_join(postings, buckets, "signature")
    return joined.filter("size <= widest AND max_partner >= smallest")


def _unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Return the buckets whose members span multiple components.

    `main` is the largest component and `outsiders` counts the members outside it. `pivot` is the
    member with the highest `max_partner / size`, which among near-duplicates is the one closest to
    the original.
    """
    size_ratio = col("max_partner") / col("size")
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("widest"),
        F.max(struct(size_ratio, _member_struct().alias("member"))).alias("best"),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(struct("members", "component"))["component"].alias("main"),
        F.min("smallest").alias("smallest"),
        F.max("widest").alias("widest"),
        F.max("best")["member"].alias("pivot"),
    )
    return buckets.filter("outsiders > 0 AND smallest <= widest")


def _candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each bucket's members by a salted self-join, skipping pairs within its main component."""
    num_salts = ceil(col("outsiders") / OUTSIDERS_PER_LANE)
    is_main = col("component") == col("main")
    salt = pmod(xxhash64("doc_id"), num_salts).alias("lane")
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("lane")
    non_main = postings.filter(~is_main).select(
        "signature", salt, _member_struct().alias("one")
    )
    members = postings.select(
        "signature", all_salts, _member_struct().alias("other"), "component", "main"
    )
    is_ordered = col("one.doc_id") < col("other.doc_id")
    return members.join(non_main, ["signature", "lane"]).filter(is_main | is_ordered)


def _verify(meetings: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each distinct candidate pair (`one`, `other`) once and return the verified links."""
    ids = col("one.doc_id"), col("other.doc_id")
    pairs = (
        meetings.filter("one.component != other.component")
        .filter("one.size <= other.max_partner AND other.size <= one.max_partner")
        .select(least(*ids).alias("node"), greatest(*ids).alias("neighbour"))
        .distinct()
    )
    for key in ("node", "neighbour"):
        side = sets.selectExpr(
            f"doc_id AS {key}", f"size AS {key}_size", f"tokens AS {key}_tokens"
        )
        # Use a sort-merge join: similar sets compress well, so disk size understates broadcast size.
        pairs = skew_join(pairs, side.hint("merge"), key)
    overlap = size(array_intersect("node_tokens", "neighbour_tokens"))
    # Jaccard >= t if and only if overlap / (|A| + |B|) >= t / (1 + t).
    total_size = col("node_size") + col("neighbour_size")
    is_link = _meets_threshold(overlap, total_size, threshold / (1 + threshold))
    jaccard = (overlap / (total_size - overlap)).alias("jaccard")
    return pairs.filter(is_link).select("node", "neighbour", jaccard)


def _member_struct() -> Column:
    return struct("doc_id", "size", "max_partner", "component")


def _meets_threshold(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return count.cast("long") * min_ratio.denominator >= total * min_ratio.numerator
