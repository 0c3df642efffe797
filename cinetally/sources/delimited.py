"""Read and write headerless, '::'-delimited text files with one record per line.

Fields map to a fixed schema by position. An empty, missing or unparseable field becomes null
without affecting the other fields. Extra fields are dropped and blank lines are skipped.

Lines are parsed with column expressions instead of the CSV reader. This keeps the raw line with
each record, distinguishes error types, and works the same on files, streams and stored lines.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    get,
    lit,
    make_valid_utf8,
    size,
    when,
)
from pyspark.sql.types import StructType

from cinetally.functions.fields import (
    SEPARATOR,
    is_blank,
    is_only_digits,
    split_fields,
    typed_field,
)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a text file, or a folder of them, into a `raw_line` column. The path must exist."""
    return decode_lines(spark.read.text(path), encoding)


def decode_lines(text_df: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode the raw bytes in the `value` column of Spark's text source into `raw_line`.

    The encoding must use ASCII-compatible line endings. Invalid UTF-8 bytes become U+FFFD.
    """
    if encoding.upper() == "UTF-8":
        line = make_valid_utf8("value")
    else:
        line = decode(col("value").cast("binary"), encoding)
    return text_df.withColumn("raw_line", line).drop("value")


def parse_lines(
    lines_df: DataFrame, schema: StructType, quoting: bool = True
) -> DataFrame:
    """Parse each non-blank `raw_line`, adding the `schema` columns and a `defect` column.

    `defect` is 'field_count' if the line has too few or too many fields. Otherwise it is
    'unreadable' if a non-empty field can't be cast to its type, or null if the line is valid.
    """
    line = col("raw_line")
    raw_fields = {
        field.name: get("_fields", index) for index, field in enumerate(schema)
    }
    typed_fields = {
        field.name: typed_field(
            raw_fields[field.name], field.dataType, col("_only_digits")
        )
        for field in schema
    }
    cast_failed = reduce(
        or_, [(raw != "") & col(name).isNull() for name, raw in raw_fields.items()]
    )
    defect = when(size("_fields") != len(schema), "field_count").when(
        cast_failed, "unreadable"
    )
    return (
        lines_df.filter(~is_blank(line))
        .withColumns(
            {
                "_fields": split_fields(line, quoting),
                "_only_digits": is_only_digits(line),
            }
        )
        .withColumns(typed_fields)
        .withColumn("defect", defect)
        .drop("_fields", "_only_digits")
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    encoding: str = "UTF-8",
    quoting: bool = True,
    flag_malformed: bool = False,
) -> DataFrame:
    """Read a delimited file using `schema` (a StructType or a DDL string).

    `flag_malformed` adds a boolean `malformed` column that flags lines with a parse error.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parsed_df = parse_lines(read_lines(spark, path, encoding), schema, quoting)
    flag_columns = (
        [col("defect").isNotNull().alias("malformed")] if flag_malformed else []
    )
    return parsed_df.select(*schema.names, *flag_columns)


def write_delimited(df: DataFrame, path: str) -> None:
    """Overwrite `path` with delimited text. Values must not contain colons, quotes or newlines."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in df.columns]
    df.select(concat_ws(SEPARATOR, *fields)).write.mode("overwrite").text(path)
