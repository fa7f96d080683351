"""Tests for the CSV reader. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from orderlens import schema
from orderlens.sources.csv_pieces import WHOLE_FILE_SETTING
from orderlens.sources.csv_records import NULL_TOKENS, to_typed_rows, unescape_fields
from orderlens.sources.csv_types import profile_columns
from orderlens.sources.extracts import ExtractFolder, list_headers
from tests.support import assert_same_rows, collect_rows, settings, write_files

# The maxLength limit makes Spark fail if a file that should be split is read whole.
SPLIT_FILES_CONF = {
    WHOLE_FILE_SETTING: 100,
    "spark.sql.sources.binaryFile.maxLength": 100,
}


def read(spark, folder, *contents, types=None):
    write_files(folder, {f"t-{index}.csv": text for index, text in enumerate(contents)})
    records_df = ExtractFolder(spark, str(folder), ["t"]).records
    return collect_rows(
        to_typed_rows(records_df, types or {"a": schema.STRING, "b": schema.STRING})
    )


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    actual = read(
        spark, tmp_path, "a,b\n1,2\n", '\N{BYTE ORDER MARK}"b",c,"a"\r\n4,x,3', "b\n6\n"
    )
    assert_same_rows(actual, [("1", "2"), ("3", "4"), (None, "6")])


def test_quoted_text_is_preserved(spark, tmp_path):
    text = 'a,b\r\n"one, ""two""\r\n\r\nthree\n", back\\slash \n\n"""",""\r\n \n'
    expected = [
        ('one, "two"\r\n\r\nthree\n', " back\\slash "),
        ('"', None),
        (" ", None),
    ]
    assert_same_rows(read(spark, tmp_path, text), expected)


def test_only_records_with_too_many_fields_are_dropped(spark, tmp_path):
    assert_same_rows(
        read(spark, tmp_path, "a,b\n1\n1,2,\n1,2,3\n,\n"), [("1", None), (None, None)]
    )


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    actual = read(spark, tmp_path, 'a,b\n5" disk,1\n7" disk,2\n')
    assert_same_rows(actual, [('5" disk', "1"), ('7" disk', "2")])


def test_null_tokens_require_exact_match(spark, tmp_path):
    text = (
        "a,b\n"
        + "".join(f'{token},"{token}"\n' for token in NULL_TOKENS)
        + "Null, NA\n"
    )
    expected = [(None, None)] * len(NULL_TOKENS) + [("Null", " NA")]
    assert_same_rows(read(spark, tmp_path, text), expected)


def test_numbers_are_parsed_strictly(spark, tmp_path):
    invalid = ["+1", " 1", "1e2", '"1\n"', "١", "1.234", "9" * 19]
    text = "a,b\n007,-1.5\n" + "".join(f"{value},{value}\n" for value in invalid)
    actual = read(spark, tmp_path, text, types={"a": schema.BIGINT, "b": schema.MONEY})
    assert actual == [(7, -1.5)] + [(None, None)] * len(invalid)


def test_long_field_is_not_truncated(spark, tmp_path):
    value = 'a "b",\n' * 100_000
    escaped = value.replace('"', '""')
    assert read(spark, tmp_path, f'a,b\n"{escaped}",z') == [(value, "z")]


@pytest.mark.parametrize(
    "options",
    [{}, SPLIT_FILES_CONF, {WHOLE_FILE_SETTING: 13}],
    ids=["whole", "split", "shredded"],
)
def test_random_records_round_trip_from_stdlib_writer(spark, tmp_path, options):
    rng = random.Random(7)
    tokens = ["a", "é", "😀", " ", ",", '"', "\n", "\r\n", "\n\n", "\\", "long\n" * 40]
    files, expected = {}, []
    for index, count in enumerate([0, 1, 40, 60]):
        records = [["x", 'y\n"y"']] + [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(count)
        ]
        buffer = io.StringIO()
        buffer.write(rng.choice(["\N{BYTE ORDER MARK}", "\r\n"]))
        for record in records:
            csv.writer(
                buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"])
            ).writerow(record)
        files[f"in/t-{index}.csv"] = buffer.getvalue()
        expected += [
            (f"in/t-{index}.csv", *indexed_row) for indexed_row in enumerate(records)
        ]
    write_files(tmp_path, files)
    with settings(spark, options):
        records = ExtractFolder(spark, str(tmp_path / "in"), ["t"]).records
        actual = collect_rows(
            records.select("file_path", "record_number", unescape_fields())
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("options", [{}, SPLIT_FILES_CONF], ids=["whole", "split"])
def test_unescaped_and_unclosed_quotes_preserve_record_boundaries(
    spark, tmp_path, options
):
    quoted = '"two\nlines",3\n' * 50
    one_unescaped = f'a,b\n5" disk,1\n{quoted}'
    two_unescaped = f'{one_unescaped}7" disk,2\n'
    unclosed = f'a,b\n{quoted}x,"\n' + "2,3\n" * 200
    with settings(spark, options):
        actual = read(spark, tmp_path, one_unescaped, two_unescaped, unclosed)
    expected = [('5" disk', "1"), ('5" disk', "1"), ('7" disk', "2"), ("x", None)]
    assert_same_rows(
        actual, expected + [("two\nlines", "3")] * 150 + [("2", "3")] * 200
    )


@pytest.mark.parametrize("piece_bytes", [5, 23])
def test_split_read_matches_whole_file_read_with_random_quoting(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = ['"', '"', '""', '"' * 15, ",", ",", "\n", "\n", "\r\n", "\r", "a", "é"]
    files = {
        f"t-{index}.csv": "\N{BYTE ORDER MARK}" * (index % 2)
        + "".join(rng.choices(tokens, k=40))
        for index in range(100)
    }

    def read_records() -> list[tuple]:
        return collect_rows(
            ExtractFolder(spark, write_files(tmp_path, files), ["t"]).records
        )

    expected = read_records()
    with settings(spark, {WHOLE_FILE_SETTING: piece_bytes}):
        assert_same_rows(read_records(), expected)


def test_split_read_handles_special_path_characters_and_fields_spanning_splits(
    spark, tmp_path
):
    value = "line\r\n" * 100
    with settings(spark, SPLIT_FILES_CONF):
        actual = read(
            spark, tmp_path / "é 100%+", f'b,a\r\n1,"{value}"\r\n\r\n2,last', "a\nsmall"
        )
    assert_same_rows(actual, [(value, "1"), ("last", "2"), ("small", None)])


def test_type_inference_uses_all_values_across_files(spark, tmp_path):
    header = "whole,real,flag,time,empty,mixed\n"
    files = {
        "t-1.csv": header + "007,1,TRUE,2018-01-02 03:04:05,,1\nNA,2,false,,NA,2\n",
        "t-2.csv": header + "-3,2.5e1,,,,true\n",
    }
    records_df = ExtractFolder(spark, write_files(tmp_path, files), ["t"]).records
    profile_df = profile_columns(records_df).select(
        "column_name", "inferred_type", "value_count", "min_value", "max_value"
    )
    expected = [
        ("whole", "bigint", 2, -3.0, 7.0),
        ("real", "double", 3, 1.0, 25.0),
        ("flag", "boolean", 2, None, None),
        ("time", "string", 1, None, None),
        ("empty", "double", 0, None, None),
        ("mixed", "string", 3, None, None),
    ]
    assert_same_rows(collect_rows(profile_df), expected)


def test_list_headers_includes_only_top_level_csv_files(spark, tmp_path):
    files = {
        "a.csv": '\N{BYTE ORDER MARK}\n"x\ny", NA,\r\n1,2,3\n',
        "_b 100%.csv": "only",
        "empty.csv": "\n",
        "c.CSV": "upper\n",
        "d.txt": "text\n",
        "deeper/e.csv": "below\n",
    }
    folder = write_files(tmp_path / "with space", files)
    expected = [
        ("a.csv", 0, "x\ny"),
        ("a.csv", 1, " NA"),
        ("a.csv", 2, ""),
        ("_b 100%.csv", 0, "only"),
    ]
    assert_same_rows(collect_rows(list_headers(spark, folder)), expected)
