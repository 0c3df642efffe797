"""Tests for reading '::'-delimited text. All malformed lines are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from cinetally.functions.fields import split_fields
from cinetally.quality.quarantine import load_ratings_strictly, read_numbered_lines
from cinetally.schemas import MOVIES, RATINGS
from cinetally.sources.delimited import read_delimited
from tests.support import NAN, assert_rows, make_df, write_export


def read(spark, tmp_path, lines, schema, **options):
    export_dir = write_export(tmp_path, records=lines)
    return read_delimited(spark, f"{export_dir}/records.dat", schema, **options)


def expected_fields(line):
    fields = []
    while True:
        quoted_text, closing_quote, rest = line[1:].partition('"')
        if (
            line.startswith('"')
            and closing_quote
            and (not rest or rest.startswith("::"))
        ):
            field = quoted_text
            delimiter = rest[:2]
            line = rest[2:]
        else:
            field, delimiter, line = line.partition("::")
        fields.append(field)
        if not delimiter:
            return fields


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(':":a\\ é\u2028', max_size=14), min_size=100, max_size=200))
def test_split_fields_matches_reference_parser(spark, lines):
    df = make_df(spark, [(line,) for line in lines], "line string")
    for line, fields in df.select("line", split_fields(col("line"))).collect():
        assert fields == expected_fields(line)


def test_invalid_number_becomes_null_without_affecting_other_fields(spark, tmp_path):
    records = {
        "1::2::3.5::4": (1, 2, 3.5, 4),
        "007::+2::NaN::-4": (7, 2, NAN, -4),
        " 7::7.0::3,5::4 ": (None, None, None, None),
        "9223372036854775807::9223372036854775808::.5::": (2**63 - 1, None, 0.5, None),
        '"5"::6': (5, 6, None, None),
        "1::2::3::4::extra": (1, 2, 3.0, 4),
    }
    assert_rows(read(spark, tmp_path, [*records, "", " \t"], RATINGS), records.values())


def test_preserves_text_and_flags_malformed_records(spark, tmp_path):
    records = {
        "1:: A, B: C 🎬 ::X|Y": (1, " A, B: C 🎬 ", "X|Y", False),
        "2::Colon:::X:": (2, "Colon", ":X:", False),
        '3::"In::side"::X:': (3, "In::side", "X:", False),
        '4::"Lead" quote::X': (4, '"Lead" quote', "X", False),
        '5::"Open::X': (5, '"Open', "X", False),
        '::""::X': (None, None, "X", False),
        f'6::{"long " * 50_000}"::X': (6, "long " * 50_000 + '"', "X", False),
        "7::Short": (7, "Short", None, True),
        "8::Long::X::": (8, "Long", "X", True),
        "id::Bad::X": (None, "Bad", "X", True),
    }
    assert_rows(
        read(spark, tmp_path, records, MOVIES, flag_malformed=True), records.values()
    )


def test_accepts_custom_ddl_schema(spark, tmp_path):
    df = read(
        spark, tmp_path, ["1::true", "3000000000::maybe"], "userId int, seen boolean"
    )
    assert df.dtypes == [("userId", "int"), ("seen", "boolean")]
    assert_rows(df, [(1, True), (None, None)])


@pytest.mark.parametrize(
    ("encoding", "title"), [("ISO-8859-1", "Café"), ("UTF-8", "Caf\ufffd")]
)
def test_encoding_and_quoting_are_configurable(spark, tmp_path, encoding, title):
    path = tmp_path / "movies.dat"
    path.write_bytes(b'1::"Caf\xe9"::X\r\n')
    df = read_delimited(spark, str(path), MOVIES, encoding=encoding, quoting=False)
    assert_rows(df, [(1, f'"{title}"', "X")])


def test_read_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_delimited(spark, str(tmp_path / "absent.dat"), MOVIES)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 600)]
    lines_df = read_numbered_lines(spark, write_export(tmp_path, ratings=lines))
    assert_rows(lines_df, enumerate(lines, start=1))


def test_strict_load_accounts_for_every_line(spark, tmp_path):
    lines = [
        "1::2::4.0::9",
        "",
        "1::2::4::9::",
        "x::::9::9",
        "::2::9::9",
        "1::2::NaN::9",
        "  ",
    ]
    lines_df = read_numbered_lines(spark, write_export(tmp_path / "in", ratings=lines))
    result = load_ratings_strictly(lines_df, str(tmp_path / "out"))
    assert (result.accepted, result.rejected, result.skipped) == (1, 4, 2)
    assert_rows(spark.read.parquet(str(tmp_path / "out/ratings")), [(1, 2, 4.0, 9)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")).drop("raw_line"),
        [(3, "field_count"), (4, "unreadable"), (5, "missing"), (6, "not_whole_star")],
    )
