"""Cleaning of self-reported user profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, trim, when

from cinetally.schemas import AGE_BANDS, GENDERS, OCCUPATIONS

_ZIP_CODE_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Replace invalid profile values with null and count them in `rejected_fields`.

    Strings are trimmed first, gender is uppercased, and zip codes are cut to five digits (`zip5`).
    """
    gender = translate(trim("gender"), "fm", "FM")
    zip_code = trim("zip_code")
    age = F.col("age")
    occupation = F.col("occupation")
    valid_cols = {
        "gender": when(gender.isin(*GENDERS), gender),
        "age": when(age.isin(*AGE_BANDS), age),
        "occupation": when(occupation.isin(*OCCUPATIONS), occupation),
        "zip_code": when(zip_code.rlike(_ZIP_CODE_PATTERN), zip_code.substr(1, 5)),
    }
    rejected_flags = [
        (F.col(name).isNotNull() & col.isNull()).cast("int")
        for name, col in valid_cols.items()
    ]
    cleaned = profiles.withColumns(
        valid_cols | {"rejected_fields": sum(rejected_flags)}
    )
    return cleaned.withColumnRenamed("zip_code", "zip5")
