"""Expressions for parsing the catalog's manually entered `title` and `genres` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, regexp_replace, split, trim

_YEAR_AT_END = r"\(([0-9]{4})\) *\z"


def release_year(title: Column) -> Column:
    """Extract the year from a title's '(yyyy)' suffix, ignoring trailing spaces; null if absent."""
    return regexp_extract(title, _YEAR_AT_END, 1).try_cast("int")


def strip_year(title: Column) -> Column:
    """Remove the '(yyyy)' suffix and its preceding space from a title."""
    return regexp_replace(title, " ?" + _YEAR_AT_END, "")


def normalized_title(title: Column) -> Column:
    """Lowercase and trim a title, and collapse repeated spaces."""
    return regexp_replace(trim(lower(title)), " {2,}", " ")


def split_genres(genres: Column) -> Column:
    """Split a pipe-delimited genre list, preserving whitespace and empty values."""
    return split(genres, r"\|")
