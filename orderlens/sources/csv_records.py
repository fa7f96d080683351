"""Read CSV files as numbered records, each paired with the header of its source file.

The dialect: UTF-8 with an optional byte-order mark; LF or CRLF line endings; comma delimiters;
double quotes around fields that contain commas, line breaks or doubled quotes; no other escapes and
no trimming. Empty lines are skipped.

``spark.read.csv`` is unsuitable for these extracts. It binds columns by position although their
order differs between files, rewrites line breaks inside quotes, mishandles mixed line endings, and
can't split a file that has multi-line fields. Files are instead read as text and parsed with Spark's
string functions: small files whole, and large files in splits. Neither path shuffles file content.
"""

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parsing import named, parse
from orderlens.schema import STRING
from orderlens.sources.csv_pieces import (
    WHOLE_FILE_BYTES,
    WHOLE_FILE_SETTING,
    compute_splits,
    read_file_heads,
    read_splits,
)

# Field values that are read as null, quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A task holds one split of a large file in memory at a time.
SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 32

# Filter predicates for the rows of ``CsvFiles.records``.
IS_HEADER = "record_number = 0"
IS_MALFORMED = "size(fields) > size(header)"
IS_DATA_ROW = f"NOT ({IS_HEADER} OR {IS_MALFORMED})"

_HEADER_METADATA_KEY = "header"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# Plain text, quoted fields, stray quotes and lone carriage returns, up to an unquoted line ending.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|"|\r(?!\n))++'
# A field and its trailing comma. The group captures the field without its enclosing quotes.
_FIELD_PATTERN = rf'"?((?<="){_QUOTED_TEXT_PATTERN}(?=",)|[^,]*+)"?,'
_FIRST_RECORD_EXPR = f"nullif(regexp_extract(opening, r'{_RECORD_PATTERN}', 0), '')"


class CsvFiles:
    """Reads the CSV files under ``paths`` that match ``condition``, assigning each to a ``table``.

    Both are expressions over a file's ``uri``. The files are listed once, at construction.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        table: Column,
        condition: Column | str = "true",
    ):
        self._table = table
        self._cores = spark.sparkContext.defaultParallelism
        max_whole_file_bytes = int(
            spark.conf.get(WHOLE_FILE_SETTING, str(WHOLE_FILE_BYTES))
        )
        self._is_large = F.col("length") > max_whole_file_bytes
        self._piece_bytes = min(SPLIT_BYTES, max_whole_file_bytes)
        self._files = (
            spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
            .selectExpr(
                "_metadata.file_path AS uri", "_metadata.file_size AS length", "content"
            )
            .filter(condition)
        )

    @property
    def tables(self) -> list[str]:
        """The names of the tables that have at least one non-empty file."""
        return sorted(self._bytes_to_split)

    def records(self, tables: Sequence[str]) -> DataFrame:
        """Return one row per record of the given tables, reading only their files.

        The columns are ``file_path`` (folder and name), ``table_name``, ``header``,
        ``record_number`` and ``fields``. Record 0 is the header itself.
        """
        table_filter = self._table.isin(list(tables))
        small_files_df = self._files.filter(table_filter & ~self._is_large)
        text = "string(content)"
        text_without_bom = f"if(startswith({text}, '{_BYTE_ORDER_MARK}'), substring({text}, 2), {text})"
        record_arrays_df = small_files_df.selectExpr(
            "uri", _extract_records_expr(text_without_bom), "0L AS first_number"
        )
        records_df = self._one_row_each(record_arrays_df, header="get(records, 0)")
        large_file_bytes = sum(self._bytes_to_split.get(table, 0) for table in tables)
        if not large_file_bytes:
            return records_df
        splits_df = read_splits(
            self._pieces.filter(table_filter), self._tasks(large_file_bytes)
        )
        record_arrays_df = _validate_record_counts(
            splits_df.selectExpr("*", _extract_records_expr(text))
        )
        return records_df.union(
            self._one_row_each(record_arrays_df, header=_FIRST_RECORD_EXPR)
        )

    @cached_property
    def _bytes_to_split(self) -> dict[str, int]:
        """The total size of each table's large files. Reads only the listing, not file content."""
        large_file_bytes = F.sum(F.when(self._is_large, F.col("length")).otherwise(0))
        return dict(self._files.groupBy(self._table).agg(large_file_bytes).collect())

    @cached_property
    def _pieces(self) -> DataFrame:
        num_tasks = self._tasks(sum(self._bytes_to_split.values()))
        return compute_splits(
            self._files.filter(self._is_large), self._piece_bytes, num_tasks
        )

    def _tasks(self, total_bytes: int) -> int:
        """Return the task count for ``total_bytes`` of large files, using all cores if possible."""
        num_splits = math.ceil(total_bytes / self._piece_bytes)
        return max(min(num_splits, self._cores), num_splits // SPLITS_PER_TASK)

    def _one_row_each(self, record_arrays_df: DataFrame, header: str) -> DataFrame:
        """Explode ``records`` arrays into rows, computing file-level columns once per array."""
        file_columns = {
            "file_path": F.substring_index("uri", "/", -2),
            "table_name": self._table,
            "header": F.expr(_names(header)),
        }
        # Filters are pushed down through projections but not through generators. Exploding a
        # one-element array therefore stops each downstream filter from parsing the record again.
        fields_expr = f"explode(array({_fields('record')})) AS fields"
        return (
            record_arrays_df.withColumns(file_columns)
            .selectExpr(
                *file_columns,
                "first_number",
                "posexplode_outer(records) AS (place, record)",
            )
            .filter("record IS NOT NULL")
            .selectExpr(
                *file_columns, "first_number + place AS record_number", fields_expr
            )
        )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Read only the ``header`` of each ``uri``. It is null for a file without records."""
    return read_file_heads(files_df).selectExpr(
        "uri", f"{_names(_FIRST_RECORD_EXPR)} AS header"
    )


def field_value_expr(field: str) -> str:
    """Return SQL that unescapes an element of ``fields`` and converts null tokens to null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    is_short = f"octet_length({field}) <= {max(map(len, NULL_TOKENS))}"
    return f"if({is_short} AND {field} IN ({tokens}), NULL, {_unescape_expr(field)})"


def deduplicate_column_names(headers: Iterable[str]) -> dict[str, str]:
    """Map each header to a unique column name.

    Spark is case-insensitive, so ``Note`` after ``note`` becomes ``Note_2``.
    """
    names = {header: header for header in headers}
    used_names = {header.lower() for header in names}
    seen_headers = set()
    for header in names:
        if header.lower() in seen_headers:
            candidates = (f"{header}_{suffix}" for suffix in itertools.count(2))
            names[header] = next(
                name for name in candidates if name.lower() not in used_names
            )
            used_names.add(names[header].lower())
        seen_headers.add(header.lower())
    return names


def get_types_by_header(table: DataFrame) -> dict[str, str]:
    """Return a loaded table's column types, keyed by original CSV header."""
    return {
        field.metadata.get(
            _HEADER_METADATA_KEY, field.name
        ): field.dataType.simpleString()
        for field in table.schema
    }


def extract_string_columns(
    records_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the named CSV columns as strings. Missing fields are null.

    Names come from :func:`deduplicate_column_names`; a renamed column keeps its original header in
    its metadata.
    """
    positions = (F.array_position("header", name).cast("int") - 1 for name in columns)
    temp_names = [f"_field_{index}" for index in range(len(columns))]
    value_columns = (
        F.expr(field_value_expr(field)).alias(
            name, metadata={} if name == header else {_HEADER_METADATA_KEY: header}
        )
        for field, (header, name) in zip(
            temp_names, deduplicate_column_names(columns).items(), strict=True
        )
    )
    return (
        records_df.select(*keep, *(F.get("fields", position) for position in positions))
        .toDF(*keep, *temp_names)
        .select(*keep, *value_columns)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the given types. Invalid values become null."""
    types_by_column = {
        name: types[header] for header, name in deduplicate_column_names(types).items()
    }
    return df.select(
        *(
            parse(named(field.name), types_by_column.get(field.name, STRING)).alias(
                field.name, metadata=field.metadata
            )
            for field in df.schema
        )
    )


def to_typed_rows(
    records_df: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert well-formed records to a DataFrame with the given columns and types."""
    return cast_columns(
        extract_string_columns(records_df.filter(IS_DATA_ROW), list(types), keep), types
    )


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the location and fields of each record that has more fields than its header."""
    return records_df.filter(IS_MALFORMED).select(
        "file_path", "record_number", unescape_fields()
    )


def unescape_fields() -> Column:
    """Return the ``fields`` array with quotes unescaped, for reports on rejected records."""
    return F.expr(f"transform(fields, field -> {_unescape_expr('field')}) AS fields")


def _unescape_expr(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def _fields(record: str) -> str:
    quoted_fields_expr = (
        f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}', 1)"
    )
    return (
        f"""if(contains({record}, '"'), {quoted_fields_expr}, split({record}, ','))"""
    )


def _names(header: str) -> str:
    return f"transform({_fields(header)}, name -> {_unescape_expr('name')})"


def _extract_records_expr(text: str) -> str:
    return f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0) AS records"


def _validate_record_counts(splits_df: DataFrame) -> DataFrame:
    """Fail if a split has an unexpected record count, to avoid misreading a modified file."""
    message = F.format_string("%s changed while it was being read", "uri")
    count_matches = F.size("records") == F.col("record_count")
    validated_records = F.when(count_matches, F.col("records")).otherwise(
        F.raise_error(message)
    )
    return splits_df.withColumn("records", validated_records)
