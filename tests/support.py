"""Helpers to build small tables and to compare results."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinetally import schemas

NAN = float("nan")

SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB query over `data_dir` and return its rows and (name, type) column pairs."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        schema = connection.sql(f"DESCRIBE {statement}").fetchall()
        dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema
        ]
        return connection.sql(statement).fetchall(), dtypes


def fetch_sql_rows(data_dir, statement):
    return run_sql(data_dir, statement)[0]


def collect_sorted_rows(df):
    """Collect a DataFrame as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, in any order, with 1e-9 float tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, statement):
    rows, dtypes = run_sql(data_dir, statement)
    assert df.dtypes == dtypes, f"{df.dtypes} != {dtypes}"
    assert_rows(df, rows)


def write_export(export_dir, **files):
    """Write each list of lines as `<name>.dat` and return the directory."""
    Path(export_dir).mkdir(exist_ok=True)
    for name, lines in files.items():
        Path(export_dir, f"{name}.dat").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(export_dir)


def get_physical_plan(df):
    """Return the physical plan as text (the final plan if `df` has been collected)."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*.parquet"))


def _sort_rows(rows):
    def sort_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6f}"))
        return 1, value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
