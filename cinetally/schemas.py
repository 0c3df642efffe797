"""Input table schemas and the valid values of their coded columns."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RATINGS = _schema(
    userid=LongType(), movieid=LongType(), rating=FloatType(), rated_at=LongType()
)
MOVIES = _schema(movieid=LongType(), title=StringType(), genres=StringType())
USER_PROFILES = _schema(
    userid=LongType(),
    gender=StringType(),
    age=IntegerType(),
    occupation=IntegerType(),
    zip_code=StringType(),
)
RATING_UPDATES = _schema(
    update_id=LongType(),
    userid=LongType(),
    movieid=LongType(),
    rating=FloatType(),
    rated_at=LongType(),
    received_at=TimestampType(),
)
MOVIE_UPDATES = _schema(
    edit_id=LongType(),
    movieid=LongType(),
    title=StringType(),
    genres=StringType(),
    removed=BooleanType(),
    edited_at=TimestampType(),
)
ACCOUNT_CLOSURES = _schema(userid=LongType(), closed_at=TimestampType())
GENRE_NAMES = _schema(genre=StringType())
TEXT_LINES = _schema(line_no=LongType(), raw_line=StringType())
BYTE_LINES = _schema(line_no=LongType(), raw_line=BinaryType())

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "user_profiles": USER_PROFILES,
    "rating_updates": RATING_UPDATES,
    "movie_updates": MOVIE_UPDATES,
    "account_closures": ACCOUNT_CLOSURES,
    "genre_names": GENRE_NAMES,
    "rating_lines": TEXT_LINES,
    "movie_lines": TEXT_LINES,
    "user_lines": TEXT_LINES,
    "legacy_movie_lines": BYTE_LINES,
}

# The rating scale and the minimum rating that counts as a like.
STARS = (1, 2, 3, 4, 5)
LOWEST_STAR, HIGHEST_STAR = STARS[0], STARS[-1]
MIN_LIKED_RATING = 4

# Demographic profile columns and their valid codes. Age bands are coded by their lower bound.
DEMOGRAPHICS = ("gender", "age", "occupation")
GENDERS = ("F", "M")
AGE_BANDS = (1, 18, 25, 35, 45, 50, 56)
OCCUPATIONS = tuple(range(21))
