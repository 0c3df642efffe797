"""Incremental inserts, updates and deletes for the movie catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cinetally.operators.as_of import as_of_join
from cinetally.operators.joins import skew_join
from cinetally.operators.ranking import greatest_per_key, least_per_key
from cinetally.plans.views import drop_null_movie_ids
from cinetally.schemas import MOVIE_UPDATES, MOVIES, RATINGS
from cinetally.sources.keyed_table import KeyedTable

_PRECEDENCE = ("edited_at", "edit_id", "removed", "title", "genres")


class Catalog:
    """Movie catalog table in which a movie's latest edit replaces all of its rows.

    Deleted movies are kept as timestamped tombstones and filtered out on read. This prevents an
    older, late-arriving edit from restoring them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = MOVIE_UPDATES.toDDL()
        self._table = KeyedTable(
            spark, path, schema, ["movieid"], precedence=_PRECEDENCE
        )

    def create(self, movies: DataFrame) -> None:
        """Initialize the table from a catalog snapshot, keeping duplicate rows and null IDs."""
        null_edit_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in MOVIE_UPDATES
            if field.name not in MOVIES.names
        }
        self._table.create(movies.withColumns(null_edit_cols))

    def apply(self, edits: DataFrame) -> None:
        """Upsert a batch of edits, keeping the latest per movie by `edited_at`, then `edit_id`."""
        self._table.upsert(
            greatest_per_key(drop_null_movie_ids(edits), ["movieid"], _PRECEDENCE)
        )

    def read(self) -> DataFrame:
        """Return non-deleted movies with their latest `edit_id` (null if never edited)."""
        active_movies = self._table.read().filter(~col("removed").eqNullSafe(True))
        return active_movies.select(*MOVIES.names, "edit_id")


def with_entry_as_of(
    updates: DataFrame, movies: DataFrame, edits: DataFrame
) -> DataFrame:
    """Join deduplicated rating updates to the catalog as of their `received_at`.

    The movie's latest edit at that time supplies `edit_id` and sets `status` to 'edited' or
    'withdrawn'. Without such an edit, `status` is 'original', using the movie's first row ordered
    by title and genres, or 'unlisted' if the movie is not in the catalog.
    """
    value_cols = ["title", "genres"]
    valid_from = col("edited_at").alias("received_at")
    versions = edits.select("movieid", valid_from, "edit_id", "removed", *value_cols)
    versioned_updates = as_of_join(
        updates.distinct(), versions, "movieid", "received_at"
    )
    originals = least_per_key(drop_null_movie_ids(movies), ["movieid"], value_cols)
    originals = originals.select("movieid", struct(*value_cols).alias("original"))

    edit = col("version")
    original = col("original")
    status = (
        when(edit["removed"], "withdrawn")
        .when(edit.isNotNull(), "edited")
        .when(original.isNotNull(), "original")
        .otherwise("unlisted")
    )
    resolved_cols = [
        when(status == "edited", edit[name])
        .when(edit.isNull(), original[name])
        .alias(name)
        for name in value_cols
    ]
    return skew_join(versioned_updates, originals, "movieid", "left").select(
        "update_id",
        *RATINGS.names,
        status.alias("status"),
        *resolved_cols,
        "version.edit_id"
    )
