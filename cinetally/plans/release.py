"""Export pseudonymized ratings and profiles for external research."""

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, sha2, struct, when

from cinetally.functions.ratings import is_whole_star
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import number_rows
from cinetally.plans.views import latest_votes
from cinetally.schemas import AGE_BANDS, GENDERS, OCCUPATIONS
from cinetally.sources.delimited import read_delimited, write_delimited
from cinetally.sources.filesystem import join_path
from cinetally.sources.scratch import ScratchTables
from cinetally.sources.tables import write_table

# Quasi-identifiers, suppressed from last to first for rare profiles.
_PROFILE_COLUMNS = ("gender", "age", "occupation", "zip_area")

RELEASED_FILES = {
    "ratings.dat": "public_id bigint, movieid bigint, rating float, rated_at bigint",
    "users.dat": "public_id bigint, gender string, age int, occupation int, zip_area string",
}


def release_dataset(
    ratings: DataFrame,
    profiles: DataFrame,
    release_path: str,
    id_map_path: str,
    min_ratings: int = 20,
    min_group_size: int = 5,
) -> None:
    """Overwrite the `RELEASED_FILES` under `release_path` and the ID mapping at `id_map_path`.

    Users need at least `min_ratings` deduplicated whole-star ratings and one valid profile field.
    Fields are suppressed one at a time while fewer than `min_group_size` users share the profile.
    `public_id` is assigned in salted hash order. The salt is generated per run and never stored,
    so only the mapping links it back to a `userid`. Never share the mapping with recipients.
    """
    if join_path(id_map_path, "").startswith(join_path(release_path, "")):
        raise ValueError("The link must be stored apart from the release")
    with ScratchTables(ratings.sparkSession) as scratch:
        votes = scratch.table(latest_votes(ratings.filter(is_whole_star())), "votes")
        eligible_users = (
            votes.groupBy("userid").count().filter(col("count") >= min_ratings)
        )
        salted_hash = sha2(concat_ws(":", lit(secrets.token_hex()), "userid"), 256)
        users = _get_valid_profiles(profiles).join(
            eligible_users, "userid", "left_semi"
        )
        users = scratch.table(users.withColumn("draw", salted_hash), "users")
        numbered = number_rows(users, [], ["draw"]).withColumnRenamed(
            "position", "public_id"
        )
        id_map = write_table(numbered.select("userid", "public_id"), id_map_path)

        # Safe to broadcast: the valid codes allow fewer than 6,000 distinct profiles.
        masked_users = numbered.join(
            broadcast(_build_suppression_map(users, min_group_size)), "profile"
        )
        write_delimited(
            masked_users.select("public_id", *_PROFILE_COLUMNS),
            join_path(release_path, "users.dat"),
        )
        columns = ["public_id", "movieid", col("rating").cast("int"), "rated_at"]
        # Repartition and sort so the files don't leak the userid ordering left by the join.
        released = skew_join(votes, id_map, "userid").select(*columns)
        released = released.repartition("public_id", "movieid").sortWithinPartitions(
            *columns[:2]
        )
        write_delimited(released, join_path(release_path, "ratings.dat"))


def read_release(spark: SparkSession, release_path: str, id_map_path: str) -> DataFrame:
    """Join the released ratings to the released profiles, restoring `userid` from the mapping."""
    ratings, users = (
        read_delimited(spark, join_path(release_path, name), schema)
        for name, schema in RELEASED_FILES.items()
    )
    mapped_users = users.join(spark.read.parquet(id_map_path), "public_id")
    return skew_join(ratings, mapped_users, "public_id").select(
        "userid", *ratings.columns, *_PROFILE_COLUMNS
    )


def _get_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Null out invalid raw values and return `userid` and `profile` for users with any left."""
    valid_codes = {"gender": GENDERS, "age": AGE_BANDS, "occupation": OCCUPATIONS}
    valid_fields = {
        name: when(col(name).isin(*codes), col(name))
        for name, codes in valid_codes.items()
    }
    zip_area = when(col("zip_code").rlike(r"\A[0-9]{5}"), col("zip_code").substr(1, 1))
    cleaned = profiles.withColumns(valid_fields | {"zip_area": zip_area}).dropna(
        "all", subset=_PROFILE_COLUMNS
    )
    return cleaned.select("userid", struct(*_PROFILE_COLUMNS).alias("profile"))


def _build_suppression_map(users: DataFrame, min_group_size: int) -> DataFrame:
    """Map each distinct `profile` to its field values after suppression."""
    profiles = users.groupBy("profile").count().select("*", "profile.*")
    meets_min_size = (
        F.sum("count").over(Window.partitionBy(*_PROFILE_COLUMNS)) >= min_group_size
    )
    for name in reversed(_PROFILE_COLUMNS):
        profiles = profiles.withColumn(name, when(meets_min_size, col(name)))
    return profiles
