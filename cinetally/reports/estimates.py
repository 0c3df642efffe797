"""Approximate reports using fixed-size sketches, for when exact results aren't worth a shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from cinetally.functions.periods import month_label_or_unknown, rating_month, year_label
from cinetally.functions.ratings import mean_vote
from cinetally.operators.joins import union_by_name
from cinetally.plans.views import drop_null_movie_ids, aggregate_votes

# Each HyperLogLog sketch has 2^14 buckets: at most 16 KB, with a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# With this many counters per potential heavy hitter, the error of a frequent-items sketch stays
# below 10% of the frequency threshold.
COUNTERS_PER_HEAVY_HITTER = 40

# Per-partition sketches are merged in two stages: first into this many shards, then globally.
SKETCH_SHARDS = 256


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Build HLL sketches of users and movies per `month` (null for implausible timestamps)."""
    return ratings.groupBy(rating_month().alias("month")).agg(
        count("*").alias("rating_rows"),
        hll_sketch_agg("userid", HLL_BUCKET_BITS).alias("users"),
        hll_sketch_agg("movieid", HLL_BUCKET_BITS).alias("movies"),
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per month, year and 'all' from `monthly_sketches`."""
    month = col("month")
    periods = array(month_label_or_unknown(month), year_label(month), lit("all"))
    return (
        sketches.withColumn("period", explode(array_compact(periods)))
        .groupBy("period")
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("movie_estimate"),
        )
    )


def estimate_vote_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of votes per user, votes per movie and mean vote per movie."""
    vote_count = col("vote_count").cast("double")
    user_totals = aggregate_votes(ratings.filter(col("userid").isNotNull()), "userid")
    movie_totals = aggregate_votes(drop_null_movie_ids(ratings), "movieid")
    measures = [
        user_totals.select(vote_count.alias("votes_per_user")),
        movie_totals.select(
            vote_count.alias("votes_per_movie"), mean_vote().alias("movie_avg")
        ),
    ]
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        union_by_name(df.unpivot([], df.columns, "measure", "value") for df in measures)
        .groupBy("measure")
        .agg(count("*").alias("population"), estimates.alias("estimates"))
        .select(
            "measure", "population", explode(percentile_map).alias("pct", "estimate")
        )
        .select("measure", "pct", "population", "estimate")
    )


def find_heavy_hitters(ratings: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find users and movies that account for at least `min_fraction` of all rows, in one pass.

    Regardless of row order, there are no false negatives, no ID below 80% of the threshold is
    returned, and the error in `row_estimate` is less than 10% of the threshold.
    """
    cutoff = 0.9 * min_fraction
    # Reserve one extra entry, since the sketch tracks null like any other ID.
    max_items = math.ceil(1 / (0.8 * min_fraction)) + 1
    num_counters = math.ceil(COUNTERS_PER_HEAVY_HITTER / min_fraction)
    entity_keys = {"user": "userid", "movie": "movieid"}
    sketches = [
        expr(f"approx_top_k_accumulate({key}, {num_counters}) AS {key}")
        for key in entity_keys.values()
    ]
    frequent_items = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({key}, {num_counters}), {max_items})"
        )
        for key in entity_keys.values()
    ]
    return (
        ratings.withColumn("lane", spark_partition_id() % SKETCH_SHARDS)
        .groupBy("lane")
        .agg(count("*").alias("rows"), *sketches)
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(lit("all"))
        .agg(F.sum("rows"), *frequent_items)
        .toDF("lanes", "total_rows", *entity_keys)
        .unpivot("total_rows", list(entity_keys), "kind", "frequent")
        .select(
            "kind", inline("frequent").alias("entity_id", "row_estimate"), "total_rows"
        )
        .filter(col("entity_id").isNotNull())
        .filter(col("row_estimate") >= cutoff * col("total_rows"))
    )
