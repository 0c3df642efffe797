"""Monitor the rating update feed for delivery delays and distribution drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from cinetally.functions.periods import (
    SECONDS_PER_DAY,
    has_plausible_time,
    received_day,
)
from cinetally.functions.ratings import is_whole_star
from cinetally.operators.joins import skew_join, union_by_name, union_with_labels
from cinetally.plans.views import movie_genres
from cinetally.sources.scratch import materialize

SECONDS_PER_HOUR = 3_600


def feed_delays(updates: DataFrame) -> DataFrame:
    """For each UTC arrival date, count redeliveries and bucket the distinct updates by delay.

    Updates are `early`, `within_hour`, `within_day` or `late` relative to their event time, or
    `undated` if that time is implausible. Use this to size the lookback window for backfills.
    """
    received_seconds = unix_seconds("received_at")
    delay = when(has_plausible_time(), received_seconds - col("rated_at"))
    delay_buckets = {
        "early": delay < 0,
        "within_hour": delay.between(0, SECONDS_PER_HOUR),
        "within_day": delay.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY),
        "late": delay > SECONDS_PER_DAY,
        "undated": delay.isNull(),
    }
    received_date = date_from_unix_date(received_day())
    return (
        updates.groupBy("update_id", "rated_at", "received_at")
        .count()
        .groupBy(received_date.alias("received_date"))
        .agg(
            count("*").alias("updates"),
            F.sum(col("count") - 1).alias("redeliveries"),
            *(
                count_if(condition).alias(bucket)
                for bucket, condition in delay_buckets.items()
            ),
        )
    )


def compute_feed_drift(
    ratings: DataFrame, updates: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compare the feed's daily star, age and genre distributions with the historical baseline.

    `drift` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    Ratings with no value for a dimension are counted in its null category.
    """
    dated_updates = updates.distinct().withColumn(
        "feed_date", date_from_unix_date(received_day())
    )
    counts = materialize(
        _count_daily_categories(
            union_by_name([ratings, dated_updates]), movies, profiles
        ),
        "mentions",
    )
    daily_window = Window.partitionBy("feed_date", "dimension")
    shares = counts.withColumn(
        "share", col("count") / F.sum("count").over(daily_window)
    )

    # Replicate the baseline for each feed date. The array stays small, with one element per day.
    feed_dates = counts.agg(collect_set("feed_date")).scalar()
    baseline = shares.filter("feed_date IS NULL").withColumn("days", feed_dates)
    baseline = baseline.selectExpr(
        "explode(days) AS feed_date", "dimension", "category", "share"
    )
    feed = shares.filter("feed_date IS NOT NULL").withColumnRenamed(
        "share", "feed_share"
    )
    abs_diff = F.abs(col("feed_share") - col("history_share"))
    return (
        union_by_name([feed, baseline])
        .groupBy("feed_date", "dimension", "category")
        .agg(
            zeroifnull(F.max("count")).alias("mention_count"),
            zeroifnull(F.max("feed_share")).alias("feed_share"),
            zeroifnull(F.max("share")).alias("history_share"),
        )
        .withColumn("drift", F.sum(abs_diff).over(daily_window) / 2)
    )


def _count_daily_categories(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count ratings per day, dimension and category, pre-aggregating by ID before lookup joins."""

    def count_daily_by(key: str) -> DataFrame:
        return ratings.groupBy("feed_date", key).count()

    stars = when(is_whole_star(), col("rating").cast("int").cast("string"))
    ages = profiles.select("userid", col("age").cast("string").alias("category"))
    genres = movie_genres(movies).toDF("movieid", "category")
    dimensions = {
        "stars": count_daily_by("rating").withColumn("category", stars),
        "age": skew_join(count_daily_by("userid"), ages, "userid", "left"),
        "genre": skew_join(count_daily_by("movieid"), genres, "movieid", "left"),
    }
    grouped = union_with_labels(dimensions, "dimension").groupBy(
        "feed_date", "dimension", "category"
    )
    return grouped.agg(F.sum("count").alias("count"))
